"""Near duplicates by fingerprint, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from radtrack.llm import simhash


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    """doc_id to smallest reachable doc_id by comparing every pair."""
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_matches_all_pairs_on_odd_texts(spark, documents):
    rng = random.Random(5)
    base = [" ".join(rng.choice("aa Bb cc dd ee é ff".split()) + str(rng.randrange(40)) for _ in range(120)) for _ in range(6)]
    texts = [None, "", " \n\t ", "one", "ONE", "one two three", "x\x1cy z"]
    for text in base:
        texts += [text, text.upper(), text]
        for _ in range(6):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append("  ".join(words))
    found = {r.doc_id: r for r in simhash.near_duplicates(spark, documents(texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert all(len(r.fingerprint) == 16 for r in found.values())
    groups = plain_groups(prints, 4)
    assert {i: r.component_id for i, r in found.items()} == groups
    assert 8 < len(set(groups.values())) < len(texts) - 20


@pytest.mark.parametrize("bits", [0, 1, 3, 4])
@pytest.mark.parametrize("crowded, segments", [(0, None), (3, None), (10_000, None), (10_000, 3)])
def test_links_connect_exactly_what_is_close(spark, bits, crowded, segments):
    rng = random.Random(bits)
    near = {rng.getrandbits(64) for _ in range(12)}
    for seed in list(near):
        for _ in range(8):
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            near.add(seed)
    signed = [x - (1 << 64) if x >> 63 else x for x in near]
    nodes = spark.createDataFrame([(x,) for x in signed], "fp long")
    links = simhash.fingerprint_links(nodes, bits, crowded, segments and min(segments, bits)).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= bits for a, b in links)
    group = {x: x for x in signed}
    for _ in signed:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    plain = {x: x for x in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits:
                    plain[a] = plain[b] = min(plain[a], plain[b])
        if group == plain:
            break
    assert group == plain


def test_one_of_each_group_stays(spark, documents):
    rows = documents([(5, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (9, "other words entirely here now"), (None, "a b c d e")])
    kept = simhash.keep_one_of_each_group(spark, rows)
    assert kept.columns == rows.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "9", "None"]


def test_keys_grow_with_the_number_of_fingerprints():
    assert [simhash.key_segments(n, 4) for n in (0, 10**6, 10**10, 10**11, 10**12)] == [2, 2, 2, 3, 3]
    assert [simhash.key_segments(10**12, bits) for bits in (1, 2)] == [1, 2]


def test_different_texts_under_one_id_are_judged_by_their_own_group(spark, documents):
    text, other = "a b c d e f g", "some other words stand in this one"
    rows = documents([(1, text), (2, text), (2, other), (3, other), (2, other), (4, "long " * 200_000), (5, "long " * 200_000)])
    kept = simhash.keep_one_of_each_group(spark, rows).collect()
    assert sorted((r.doc_id, r.text[:4]) for r in kept) == [(1, text[:4]), (2, other[:4]), (4, "long")]


def test_empty_table(spark, documents):
    rows = documents([(1, "x")]).where(F.lit(False))
    assert simhash.near_duplicates(spark, rows).count() == 0
    assert simhash.keep_one_of_each_group(spark, rows).count() == 0
