"""Quality rules: counts against a plain version, decoding against all label sequences, held-out accuracy."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from radtrack.llm import quality
from radtrack.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    repeated = {k + n for k, w in enumerate(windows) if windows.count(w) > 1 for n in range(3)}
    lines = text.split("\n")
    again = sum(bool(WORD.search(line)) and line in lines[:k] for k, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    texts = [None, "", "\n\n", " a ", "a b c a b c", "x x x x", "é é\né é\n\né é", "a\r\na\r\na", "<b>|#\x1c \x0b&", "a b\nc a b\nc"]
    return texts + ["".join(rng.choice(["a ", "b ", "cc ", "\n", "é", "# ", "a b c\n"]) for _ in range(rng.randrange(200)))
                    for _ in range(60)]


def test_counts_match_plain_version(spark, documents):
    texts = odd_texts()
    found = quality.judge_documents(documents([*enumerate(texts), (None, "a")]), None).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found}
    assert got == {**{k: plain_counts(t) for k, t in enumerate(texts)}, None: (1, 1, 0, 0, 0)}
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_many_different_words():
    codes = np.array([5, 1 << 22, 7, 5, 1 << 22, 7, 9])
    assert quality._repeated_words(codes, np.array([0, 7])).tolist() == [True] * 6 + [False]
    assert not quality._repeated_words(codes, np.array([0, 3, 7])).any()


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(1)
    looks, first = rng.normal(size=(23, 3)), np.array([0, 6, 6, 7, 15, 23])
    field = quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    labels = field.label(looks, first)
    for a, b in zip(first, first[1:]):
        def score(path):
            own = sum(looks[a + k] @ field.weights for k, y in enumerate(path) if y)
            return own + sum(field.moves[x, y] for x, y in zip(path, path[1:]))
        assert tuple(labels[a:b]) == max(itertools.product((0, 1), repeat=b - a), key=score)


def test_training_sees_every_part_of_long_documents():
    assert quality.training_stretch(30, 12345) == slice(0, 200)
    stretches = [range(1000)[quality.training_stretch(1000, place * 0x9E3779B97F4A7C15 - (1 << 62))] for place in range(300)]
    assert all(len(s) == 200 for s in stretches)
    assert min(s[0] for s in stretches) < 20 and max(s[-1] for s in stretches) > 980


def test_training_learns_from_last_lines(spark, documents):
    story = "\n".join("these are plain words of a story that goes on and on in every line" for _ in range(300))
    junk = "\n".join("# $ % & | < > # $ %" for _ in range(3000))
    rows = documents([(k, story if k % 2 else f"{story}\n{junk}") for k in range(40)])
    field = quality.train_field(rows, rows.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality"))
    seen = quality.measure(pa.array(["# $ % & | < > # $ %"])).looks @ field.weights
    assert seen[0] < -1


def test_held_out_accuracy(spark, sf_small):
    docs, labels = read_table(spark, sf_small, "documents"), read_table(spark, sf_small, "labels")
    field = quality.train_field(docs, labels.where("doc_id % 2 = 0"))
    judged = quality.judge_documents(docs, field).join(labels.where("doc_id % 2 = 1"), "doc_id") \
        .where("NOT base_failed").select("kept", "quality").collect()
    good = [r.kept for r in judged if r.quality == 1]
    poor = [r.kept for r in judged if r.quality == 0]
    assert np.mean(good) > 0.98 and np.mean(poor) < 0.4, (np.mean(good), np.mean(poor), len(good), len(poor))


def test_good_documents_keep_their_columns(spark, documents):
    text = " ".join(f"word{k}" for k in range(60))
    rows = documents([(1, text), (1, text), (2, "short"), (3, None), (None, text)])
    kept = quality.good_documents(rows, None)
    assert kept.columns == rows.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "None"]
    assert quality.judge_documents(rows.where("false"), None).count() == 0
    assert quality.train_field(rows, spark.createDataFrame([(1, 1)], "doc_id long, quality int")) is None
