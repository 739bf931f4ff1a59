"""Byte-level BPE encoding and decoding of whole texts, many at once.

Texts are first cut into pieces, and merges never cross pieces. Each character has a class: letter,
number, white space or other. Class and neighbours give each character's transition: it opens a piece
here, or leaves the open piece as it is. Such transitions compose associatively, so one running maximum
over the characters finds the piece that each belongs to, without a regular expression. The pieces are
the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each different piece is merged once and kept in a bounded cache. Byte offsets of the tokens are kept,
so any part of a text can be decoded without the rest.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from radtrack.llm.words import slices
from radtrack.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Different pieces whose tokens a task remembers.
CACHED_PIECES = 400_000
#: Text bytes that a task encodes at once; the arrays for them take many times as much.
ENCODED_BYTES = 1 << 20
#: Bytes up to which pieces are merged side by side.
SHORT_PIECE = 32

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Characters with the Unicode property White_Space.
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8)
    table[_WHITE] = _SPACE
    return table


def piece_starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Index of the first character of every piece of several texts.

    `chars` holds the code points of all texts in a row, `first` the start of each text and the end.
    """
    n = len(chars)
    kind = _classes()[chars]
    begins = np.zeros(n + 1, bool)
    begins[first] = True
    opens = begins.copy()
    opens[1:n] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    # The last white space before a word opens a piece of its own, and a blank takes the word in.
    before_word = np.zeros(n, bool)
    before_word[:-1] = space[:-1] & ~space[1:] & ~begins[1:n]
    opens[:n] |= before_word
    opens[1:n][(before_word & (chars == 0x20))[:-1]] = False
    # An apostrophe that opens a piece takes in one of the endings s, t, m, d, re, ve and ll.
    mark = np.flatnonzero(opens[:n] & (chars == 0x27))
    mark = mark[~begins[mark + 1]]
    after = chars[mark + 1]
    second = np.where(begins[mark + 2 - (mark + 2 > n)], 0, np.append(chars, 0)[np.minimum(mark + 2, n)])
    short = np.isin(after, [ord(c) for c in "stmd"])
    long = ((after == ord("r")) | (after == ord("v"))) & (second == ord("e")) | (after == ord("l")) & (second == ord("l"))
    opens[mark[short | long] + 1] = False
    opens[mark[short] + 2] = True
    opens[mark[long] + 3] = True
    place = np.arange(n)
    piece = np.maximum.accumulate(np.where(opens[:n], place, 0))
    return np.flatnonzero(piece == place)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge one piece with a heap, whose time hardly grows faster than the piece."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))
    heap: list[tuple[int, int, int]] = []

    def offer(k: int) -> None:
        if k >= 0 and end[k] < n:
            stop = end[end[k]]
            if (rank := ranks.get(piece[k:stop])) is not None:
                heapq.heappush(heap, (rank, k, stop))

    for k in range(n - 1):
        offer(k)
    while heap:
        _, k, stop = heapq.heappop(heap)
        middle = end[k]
        if not k <= middle < stop or end[middle] != stop:
            continue  # one of its parts has been merged since
        end[k], end[middle] = stop, -1
        if stop < n:
            before[stop] = k
        offer(before[k])
        offer(k)
    out, k = [], 0
    while k < n:
        out.append(ranks[piece[k:end[k]]])
        k = end[k]
    return out


class _ShortMerges:
    """Merges many short pieces side by side: in each step every piece merges its best pair, the leftmost of equals."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.none = len(ranks) + 1
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        keys, values = [], []
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    values.append(rank)
        order = np.argsort(keys)
        self.keys, self.values = np.array(keys)[order], np.array(values)[order]
        self.double = self._rank(self.single[:, None], self.single)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], self.none)

    def __call__(self, pieces: list[bytes]) -> list[list[int]]:
        out: list[list[int]] = [[]] * len(pieces)
        width = max(map(len, pieces)) + 1
        octets = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(-1, width)
        parts = self.single[octets]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        own, column = np.arange(len(pieces)), np.arange(width)
        pairs = np.where(column[:-1] < sizes[:, None] - 1, self.double[octets[:, :-1], octets[:, 1:]], self.none)
        while len(own):
            at = pairs.argmin(axis=1)
            rank = pairs[np.arange(len(own)), at]
            done = rank == self.none
            for k, tokens, size in zip(own[done].tolist(), parts[done].tolist(), sizes[done].tolist()):
                out[k] = tokens[:size]
            own, parts, pairs, sizes, at, rank = (x[~done] for x in (own, parts, pairs, sizes, at, rank))
            row = np.arange(len(own))
            parts[row, at] = rank
            parts = np.take_along_axis(parts, np.minimum(column + (column > at[:, None]), width - 1), 1)
            pairs = np.take_along_axis(pairs, np.minimum(column[:-1] + (column[:-1] >= at[:, None]), width - 2), 1)
            sizes = sizes - 1
            pairs[row, at] = np.where(at < sizes - 1, self._rank(rank, parts[row, at + 1]), self.none)
            left = np.flatnonzero(at)
            pairs[left, at[left] - 1] = self._rank(parts[left, at[left] - 1], rank[left])
        return out


@dataclass
class Encoded:
    """Tokens of several texts in a row, where each text's begin, and each token's first byte in its text."""

    ids: np.ndarray
    first: np.ndarray
    offsets: np.ndarray


class Tokenizer:
    """Encodes and decodes with one vocabulary; lives in a task."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self.merge_short = _ShortMerges(ranks)
        self.known: dict[bytes, list[int]] = {}

    def _merged(self, pieces: list[bytes]) -> list[list[int]]:
        if len(self.known) + len(pieces) > CACHED_PIECES:
            self.known.clear()
        known = self.known
        new = [p for p in pieces if p not in known]
        whole = {p: [self.ranks[p]] for p in new if p in self.ranks}
        short = sorted((p for p in new if p not in whole and len(p) <= SHORT_PIECE), key=len)
        known.update(whole)
        for k in range(0, len(short), 4096):
            known.update(zip(short[k:k + 4096], self.merge_short(short[k:k + 4096])))
        return [known[p] if p in known else _merge_long(p, self.ranks) for p in pieces]

    def piece_counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[int]], np.ndarray]:
        """For all texts in a row: first character and number of tokens of each piece, the pieces' codes
        into a list of token lists, and the first piece of each text."""
        whole = "".join(texts)
        chars = np.frombuffer(whole.encode("utf-32-le"), "<u4")
        first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        starts = piece_starts(chars, first) if len(chars) else np.zeros(0, np.int64)
        data = whole.encode()
        offsets = np.append(starts, len(chars))
        if len(data) != len(chars):
            width = 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
            offsets = np.concatenate([[0], np.cumsum(width)])[offsets]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                       [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        merged = self._merged(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        counts = np.fromiter(map(len, merged), np.int64, len(merged))[codes]
        return starts, counts, codes, merged, np.searchsorted(starts, first)

    def encode(self, texts: list[str]) -> Encoded:
        _, counts, codes, merged, first = self.piece_counts(texts)
        flat = np.array([t for tokens in merged for t in tokens], np.uint32)
        begin = np.concatenate([[0], np.cumsum(np.fromiter(map(len, merged), np.int64, len(merged)))])
        upto = np.concatenate([[0], np.cumsum(counts)])
        ids = flat[np.repeat(begin[codes] - upto[:-1], counts) + np.arange(upto[-1])]
        first = upto[first]
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        return Encoded(ids, first, ends[:-1] - np.repeat(ends[first[:-1]], np.diff(first)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _texts(rows: pa.RecordBatch) -> list[str]:
    return [t or "" for t in rows.column("text").to_pylist()]


def encode(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, offsets) of every row: its token ids and the byte at which each begins in the text.

    A null or empty text has no tokens. Rows stay as often as they come; other columns are left out.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))  # one vocabulary, whatever the corpus
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        for rows in slices(batches, limit=ENCODED_BYTES):
            out = tokenizer.encode(_texts(rows))
            first = pa.array(out.first, pa.int32())
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"),
                "ids": pa.ListArray.from_arrays(first, pa.array(out.ids.astype(np.int32))),
                "offsets": pa.ListArray.from_arrays(first, pa.array(out.offsets, pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, offsets array<int>")


def decode(spark: SparkSession, encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, text) from token ids; bytes that are no valid UTF-8 become replacement characters."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        for rows in batches:
            texts = [tokenizer.decode(ids or ()).decode(errors="replace") for ids in rows.column("ids").to_pylist()]
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def round_trip(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row: digests of its ids and of the text they give.

    Ids count as little-endian unsigned 32-bit integers.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        for rows in slices(batches, limit=ENCODED_BYTES):
            out = tokenizer.encode(_texts(rows))
            own = [out.ids[a:b] for a, b in zip(out.first[:-1].tolist(), out.first[1:].tolist())]
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "n_tokens": pa.array(np.diff(out.first), pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in own]),
                "decoded_sha256": pa.array([hashlib.sha256(tokenizer.decode(ids.tolist())).hexdigest() for ids in own])})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the whole documents table, with the vocabulary in TOKENIZER_DIR."""
    return round_trip(spark, read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
