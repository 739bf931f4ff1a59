"""Byte-level BPE against the tiktoken library and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from radtrack.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(ranks_path), special_tokens={})


def odd_texts() -> list[str | None]:
    rng = random.Random(7)
    signs = ["'", "'s", "'ll", "'re", "'r", "'l", "'D", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\u0085", "a", "re", "s",
             "é", "ß", "中文", "٣", "½", "7", "42", "!", "...", "́", "😀", "<|endoftext|>", "\x00", "\x1c", "​", "Ⅷ", "ª"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 14))) for _ in range(4000)]
    return [None, "", "'", "''", "'s", " 's", "\n's", "a's", "'sand", "a  b", "a \n b ", "   ", "x" * 5000, "ab" * 3000,
            "\n" * 3000, " " * 999 + "x", "don't we'll they've I'd", *texts]


def test_encodes_as_the_library(ranks_path, library):
    tokenizer = bpe.Tokenizer(bpe.read_ranks(ranks_path))
    texts = [t or "" for t in odd_texts()]
    out = tokenizer.encode(texts)
    for k, text in enumerate(texts):
        ids = out.ids[out.first[k]:out.first[k + 1]].tolist()
        assert ids == library.encode_ordinary(text), repr(text)
        assert tokenizer.decode(ids).decode() == text
        offsets = out.offsets[out.first[k]:out.first[k + 1]].tolist()
        assert offsets == [len(tokenizer.decode(ids[:n])) for n in range(len(ids))] if len(ids) < 50 else True


def test_long_and_short_merges_agree(ranks_path):
    ranks, rng = bpe.read_ranks(ranks_path), random.Random(1)
    pieces = [bytes(rng.choice(b"aabeinrst\xc3\xa9") for _ in range(rng.randrange(1, 33))) for _ in range(500)]
    assert bpe._ShortMerges(ranks)(pieces) == [bpe._merge_long(piece, ranks) for piece in pieces]


def test_table_round_trip(spark, documents, ranks_path, library):
    texts = odd_texts()[:60]
    rows = documents([*enumerate(texts), (None, "same"), (0, None)])
    encoded = bpe.encode(spark, rows, ranks_path)
    back = sorted((str(r.doc_id), r.text) for r in bpe.decode(spark, encoded, ranks_path).collect())
    assert back == sorted([*((str(k), t or "") for k, t in enumerate(texts)), ("None", "same"), ("0", "")])
    for r in bpe.round_trip(spark, rows.where("doc_id > 0"), ranks_path).collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert bpe.round_trip(spark, rows.where("false"), ranks_path).count() == 0
