"""Whole texts as flat word arrays, so that tasks work on many documents at once with numpy.

A word is a run of bytes other than space and the control characters 0x09-0x0D. UTF-8 never uses
those bytes inside a longer character, so the split works on bytes. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once in a task, unless one document alone is longer.
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of several documents. `joined` holds every word followed by one space."""

    joined: bytes
    starts: np.ndarray  # of each word in `joined`
    lengths: np.ndarray
    first: np.ndarray  # first word of each document, and the number of words at the end

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def array(self) -> pa.Array:
        """The words as an Arrow array, without copying text word by word."""
        data = np.frombuffer(self.joined, np.uint8)
        keep = np.ones(len(data), bool)
        keep[self.starts + self.lengths] = False
        offsets = np.zeros(len(self.lengths) + 1, np.int32)
        np.cumsum(self.lengths, out=offsets[1:])
        return pa.Array.from_buffers(
            pa.binary(), len(self.lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about `limit` bytes of text, which bounds a task's memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.cumsum(np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:][:len(sizes) + 1]))
        begin = 0
        while begin < len(ends):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words. `lower` turns A-Z into a-z and leaves every other character."""
    docs = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(b"\n".join([*docs, b""]), np.uint8)
    space = _SPACE[data]
    after_space = np.ones(len(data), bool)
    after_space[1:] = space[:-1]
    begins = np.flatnonzero(~space & after_space)
    ends = np.flatnonzero(space & ~after_space)
    kept = data[~(space & after_space)]
    if lower:
        kept = _LOWER[kept]
    kept = np.where(_SPACE[kept], np.uint8(0x20), kept)
    lengths = ends - begins
    starts = np.cumsum(lengths + 1) - lengths - 1
    sizes = np.fromiter(map(len, docs), np.int64, len(docs)) + 1
    first = np.searchsorted(begins, np.concatenate([[0], np.cumsum(sizes)]))
    return Words(kept.tobytes(), starts, lengths, first)
