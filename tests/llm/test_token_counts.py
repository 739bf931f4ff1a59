"""Token counts after edits, against encoding the edited texts from the start."""

from __future__ import annotations

import os
import random

import pytest

from radtrack.llm import bpe, token_counts
from radtrack.llm.personal_data import find_formats


@pytest.fixture(scope="module")
def ranks_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)


def test_edits_give_the_same_counts_as_new_encoding(ranks_path, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_PIECES", 3)
    tokenizer, rng = bpe.Tokenizer(bpe.read_ranks(ranks_path)), random.Random(12)
    signs = ["'", "'s", "'ll", "'re", " ", "  ", "\n", "a", "re", "s", "word", " word", "é", "中", "7", "!", "\t"]
    say = lambda n: "".join(rng.choice(signs) for _ in range(rng.randrange(n)))
    texts = ["", "", *(say(80) for _ in range(400))]
    trees = token_counts.build_trees(tokenizer, texts)
    count = lambda text: len(tokenizer.encode([text]).ids)
    assert [t.total for t in trees] == [count(t) for t in texts]
    for _ in range(6):
        edits = []
        for text in texts:
            cuts = sorted(rng.randrange(len(text) + 1) for _ in range(2 * rng.randrange(3)))
            edits.append([(a, b, say(6)) for a, b in zip(cuts[::2], cuts[1::2])])
        plain = []
        for text, own in zip(texts, edits):
            for a, b, put in reversed(own):
                text = text[:a] + put + text[b:]
            plain.append(text)
        texts, _ = token_counts.apply_edits(tokenizer, texts, trees, edits)
        assert texts == plain
        assert [t.total for t in trees] == [count(t) for t in texts]


def test_only_the_edited_stretch_is_encoded(ranks_path):
    tokenizer = bpe.Tokenizer(bpe.read_ranks(ranks_path))
    text = "some words in a long text. " * 5000
    trees = token_counts.build_trees(tokenizer, [text])
    _, encoded = token_counts.apply_edits(tokenizer, [text], trees, [[(60_000, 60_005, "new")]])
    assert encoded < 500


def test_a_long_insertion_is_split_into_leaves(ranks_path):
    tokenizer = bpe.Tokenizer(bpe.read_ranks(ranks_path))
    trees = token_counts.build_trees(tokenizer, ["short text"])
    texts, _ = token_counts.apply_edits(tokenizer, ["short text"], trees, [[(5, 5, " and a long insertion" * 6000)]])
    texts, encoded = token_counts.apply_edits(tokenizer, texts, trees, [[(70_000, 70_005, "new"), (90_000, 90_000, "x")]])
    assert encoded < 1000
    assert trees[0].total == len(tokenizer.encode(texts).ids)


def test_masked_counts(spark, documents, ranks_path):
    """The addresses are made up for the test."""
    texts = [None, "", "plain", "mail a@b.example or 1.2.3.4, call +1 (555) 555-0100 " * 40]
    rows = documents([*enumerate(texts), (3, texts[3]), (None, "x")])
    found = token_counts.recount_masked(spark, token_counts.with_count_trees(spark, rows, ranks_path), ranks_path).collect()
    tokenizer = bpe.Tokenizer(bpe.read_ranks(ranks_path))
    assert len(found) == 6
    for r in found:
        text = "x" if r.doc_id is None else texts[r.doc_id] or ""
        masked = text
        for kind, a, b in sorted(find_formats(text), key=lambda s: -s[1]):
            masked = f"{masked[:a]}<{kind}>{masked[b:]}"
        assert (r.n_tokens, r.n_tokens_masked) == tuple(len(tokenizer.encode([t]).ids) for t in (text, masked))
    empty = token_counts.with_count_trees(spark, rows.where("false"), ranks_path)
    assert token_counts.recount_masked(spark, empty, ranks_path).count() == 0
