"""License scans against a plain search for names, and license texts with changes."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from radtrack.llm import licenses


def plain_names(text: str | None) -> tuple:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(k, label) for name, label in licenses.NAMES.items() for k in range(len(words))
              if words[k:k + len(name.split())] == name.split()]
    starts = [k for k, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_names_match_plain_search(spark, documents):
    rng = random.Random(11)
    parts = ["mit", "MIT-License", "license", "Apache", "general", "GENERAL public", "public", "É", "the", "x9", "_", "\n", "--", "licenses"]
    texts = [None, "", "...", "mit", "mit license", "a" * 9000, "mit license " * 400]
    texts += [" ".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    found = licenses.scan_licenses(spark, documents([*enumerate(texts), (None, "mit license"), (0, "x")]).where("doc_id > 0 OR doc_id IS NULL")).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found}
    assert got == {**{k: plain_names(t) for k, t in enumerate(texts) if k}, None: (2, 1, 0, 0, "mit")}
    assert all(r.score == (1.0 if r.n_base else 0.0) for r in found)


def test_texts_with_changes(spark, documents):
    text = licenses.TEXTS["mit"]
    words = text.split()
    changed = " ".join([*words[:20], "some", "new", *words[20:35], *words[37:]])
    rows = documents([(1, f"Hello. {text.upper()} end"), (2, changed), (3, " ".join(words[:20])), (4, "to the of and " * 99), (5, text), (5, text)])
    found = sorted((r.doc_id, r.labels, r.base_labels, round(r.score, 1)) for r in licenses.scan_licenses(spark, rows).collect())
    assert found == [(1, "mit", "", 1.0), (2, "mit", "", 0.9), (3, "", "", 0.0), (4, "", "", 0.0), (5, "mit", "", 1.0), (5, "mit", "", 1.0)]
    assert licenses.scan_licenses(spark, rows.where(F.lit(False))).count() == 0


def test_repeated_phrases_count_once(spark, documents):
    text = "this work" + " creative commons attribution" * 3
    assert [(r.labels, r.score) for r in licenses.scan_licenses(spark, documents([text])).collect()] == [("", 0.0)]


def longest_in_order(places: dict[int, int]) -> int:
    """Length of the longest rising run of offsets, taken in the order of their places."""
    best = {}
    for place in sorted(places):
        best[place] = 1 + max((n for p, n in best.items() if places[p] < places[place]), default=0)
    return max(best.values(), default=0)


def test_word_pairs_must_stand_in_the_order_of_the_text(spark, documents):
    """Shuffled pieces of a license, scored as a plain search for the longest run in order would."""
    rng = random.Random(4)
    words = licenses.TEXTS["cc-by"].lower().split()
    pairs = [" ".join(p) for p in zip(words, words[1:])]
    backwards = " x ".join(reversed(pairs))
    texts = [backwards, " ".join(reversed(pairs)), " ".join(words)]
    for _ in range(200):
        cut, put = rng.randrange(1, 9), rng.randrange(4)
        texts.append(" ".join([*words[:cut], *["x"] * put, *(words[cut:] if rng.random() < 0.7 else words[cut - 3:])]))
    plain = []
    for text in texts:
        own = text.split()
        places = {k: pairs.index(p) for k, p in enumerate(map(" ".join, zip(own, own[1:]))) if p in pairs}
        share = longest_in_order(places) / len(pairs)
        plain.append(share if share >= licenses.LEAST_SHARE else 0.0)
    found = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(spark, documents(texts)).collect()}
    assert found == {k: ("cc-by" if s else "", s) for k, s in enumerate(plain)}
    assert plain[:3] == [0.0, 0.0, 1.0] and len(set(plain)) > 2


def test_words_far_apart_are_no_license(spark, documents):
    words = licenses.TEXTS["cc-by"].split()
    scattered = " filler text here ".join(" ".join(p) for p in zip(words, words[1:]))
    assert [r.labels for r in licenses.scan_licenses(spark, documents([scattered])).collect()] == [""]


def test_word_pairs_of_each_text_fit_into_62_bits(spark):
    assert licenses._templates(spark).where("pairs > 62").count() == 0
