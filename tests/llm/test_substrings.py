"""Removal of repeated passages, against a plain search for earlier windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from radtrack.llm import substrings


def plain_removal(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, str]]:
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            if window in seen:
                gone.update(range(k, k + size))
            seen.add(window)
        out[doc_id] = len(words), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    return out


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    fresh = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    passage, line = fresh(60), fresh(9)
    texts = [None, "", "  \n", fresh(19), fresh(20), "the " * 300, passage, passage + " end", "start " + passage]
    texts += [f"{fresh(rng.randrange(30))}\t{passage}\n{fresh(25)}" for _ in range(20)]
    texts += [f"{fresh(15)} {line} {fresh(15)}" for _ in range(30)]
    texts += [texts[10], texts[10], "é\x1cü " * 30, fresh(4000)]
    return texts


@pytest.mark.parametrize("size", [20, 7])
def test_matches_plain_search(spark, documents, size, monkeypatch):
    monkeypatch.setattr(substrings, "FREQUENT_SAMPLE", 1.0)
    rows = list(enumerate(odd_texts()))
    random.Random(1).shuffle(rows)
    found = substrings.remove_repeats(documents(rows, 5), size).collect()
    assert {r.doc_id: (r.n_words, r.text) for r in found} == plain_removal(rows, size)
    assert all(r.n_removed == r.n_words - len(r.text.encode().split()) for r in found)
    assert sum(r.n_removed for r in found) > 1000


def test_repeated_rows_and_null_ids(spark, documents):
    text = " ".join(map(str, range(25)))
    rows = documents([(1, text), (1, text), (None, text), (2, "x " + text)], 2)
    found = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in substrings.remove_repeats(rows).collect())
    assert found == [("1", 25, 0), ("1", 25, 0), ("2", 26, 25), ("None", 25, 25)]


def test_empty_table(spark, documents):
    assert substrings.remove_repeats(documents([(1, "x")]).where("false")).count() == 0


def test_windows_with_one_hash_are_told_apart(monkeypatch):
    codes = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3])
    monkeypatch.setattr(substrings, "_runs_hash", lambda values, n: np.zeros(len(values) - n + 1, np.uint64))
    number = substrings._same_windows(codes, np.arange(7), 3)
    assert number[0] == number[6] and len(set(number.tolist())) == 6
