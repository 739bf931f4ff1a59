"""Token counts that follow edits without encoding whole documents again.

Each document keeps a segment tree over its pieces, the units that byte-level BPE never merges across.
A leaf covers a few dozen pieces and knows where they begin; every node holds the tokens below it, and
the root those of the document. An edit only changes the leaves it touches. Where a piece begins depends
on four characters before and two after, so the edited stretch runs to the nearest leaves beyond these.
That stretch alone is encoded. Its pieces are shared out among its leaves, or among more leaves where an
insertion has outgrown them, and the sums above are updated.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from radtrack.llm.bpe import ENCODED_BYTES, RANKS_FILE, Tokenizer, read_ranks
from radtrack.llm.personal_data import find_formats
from radtrack.llm.words import slices
from radtrack.sources.tables import read_table

LEAF_PIECES = 32
_BEFORE, _AFTER = 4, 2

#: Start and end in characters of the old text, and the new text between them.
Edit = tuple[int, int, str]


@dataclass
class CountTree:
    """`starts` holds the first character of each leaf, `sums` the nodes in heap order with the root at 1."""

    starts: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, starts: np.ndarray, counts: np.ndarray) -> CountTree:
        level = np.zeros(1 << max(0, len(counts) - 1).bit_length(), np.int64)
        level[:len(counts)] = counts
        levels = [level]
        while len(level) > 1:
            level = level[::2] + level[1::2]
            levels.append(level)
        return cls(starts, np.concatenate([[0], *levels[::-1]]))

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def put(self, leaf: int, end: int, starts: np.ndarray, counts: np.ndarray) -> None:
        """Put new leaves in place of those from `leaf` to `end`, and update the sums above."""
        size = len(self.sums) // 2
        if len(counts) != end - leaf:
            old = self.sums[size:size + len(self.starts)]
            grown = CountTree.build(np.concatenate([self.starts[:leaf], starts, self.starts[end:]]),
                                    np.concatenate([old[:leaf], counts, old[end:]]))
            self.starts, self.sums = grown.starts, grown.sums
            return
        self.starts[leaf:end] = starts
        self.sums[size + leaf:size + end] = counts
        low, high = size + leaf, size + end - 1
        while low > 1:
            low, high = low // 2, high // 2
            nodes = np.arange(low, high + 1)
            self.sums[nodes] = self.sums[2 * nodes] + self.sums[2 * nodes + 1]


def build_trees(tokenizer: Tokenizer, texts: list[str]) -> list[CountTree]:
    """The trees of several texts, encoded together."""
    starts, counts, _, _, first = tokenizer.piece_counts(texts)
    begin = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
    upto = np.concatenate([[0], np.cumsum(counts)])
    out = []
    for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        leaves = np.arange(a, max(b, a + 1), LEAF_PIECES)
        places = starts[leaves] - begin[k] if b > a else np.zeros(1, np.int64)
        out.append(CountTree.build(places, upto[np.minimum(leaves + LEAF_PIECES, b)] - upto[leaves if b > a else [a]]))
    return out


def _stretches(tree: CountTree, length: int, edits: list[Edit]) -> list[tuple[int, int, list[Edit]]]:
    """Ranges of leaves that edits touch, each with its edits. `edits` are sorted and don't overlap."""
    out: list[tuple[int, int, list[Edit]]] = []
    for edit in edits:
        leaf = max(0, int(np.searchsorted(tree.starts, edit[0] - _AFTER, "right")) - 1)
        end = int(np.searchsorted(tree.starts, edit[1] + _BEFORE, "left"))
        while end < len(tree.starts) and tree.starts[end] >= length:
            end += 1
        if out and leaf < out[-1][1]:
            leaf, _, before = out.pop()
            out.append((leaf, max(end, leaf + 1), [*before, edit]))
        else:
            out.append((leaf, max(end, leaf + 1), [edit]))
    return out


def apply_edits(tokenizer: Tokenizer, texts: list[str], trees: list[CountTree], edits: list[list[Edit]]) -> tuple[list[str], int]:
    """Edit several texts and update their trees in place. Returns the new texts and the characters encoded.

    The edits of a text must not overlap.
    """
    new, parts, ends, places = [], [], [], []
    for k, (text, tree, own) in enumerate(zip(texts, trees, edits)):
        if not own:
            new.append(text)
            continue
        own = sorted(own, key=lambda e: e[:2])
        out, done, shift, moved = [], 0, 0, tree.starts.copy()
        for leaf, end, inside in _stretches(tree, len(text), own):
            begin = int(tree.starts[leaf])
            stop = int(tree.starts[end]) if end < len(tree.starts) else len(text)
            pieces, at = [], begin
            for a, b, put in inside:
                pieces += [text[at:a], put]
                at = b
            part = "".join([*pieces, text[at:stop]])
            out += [text[done:begin], part]
            done = stop
            parts.append((part, stop))
            ends.append(len(part))
            places.append((k, leaf, end, begin + shift))
            shift += len(part) - (stop - begin)
            moved[end:] = tree.starts[end:] + shift
        tree.starts = moved
        new.append("".join([*out, text[done:]]))
    if not places:
        return new, 0
    # What follows a stretch decides how white space at its end is cut, so two more characters come along.
    whole = [part + texts[k][stop:stop + _AFTER] for (part, stop), (k, *_) in zip(parts, places)]
    starts, counts, _, _, first = tokenizer.piece_counts(whole)
    begin = np.concatenate([[0], np.cumsum([len(t) for t in whole])])
    starts = np.append(starts, begin[-1])
    upto = np.concatenate([[0], np.cumsum(counts)])
    # From the last stretch to the first, so that new leaves don't move the places of the stretches to come.
    for n, (k, leaf, end, place) in reversed(list(enumerate(places))):
        last = int(np.searchsorted(starts, begin[n] + ends[n]))
        pieces, leaves = last - int(first[n]), end - leaf
        if pieces > 2 * LEAF_PIECES * leaves:
            leaves = -(-pieces // LEAF_PIECES)
        cuts = first[n] + np.arange(leaves + 1) * pieces // leaves
        trees[k].put(leaf, end, place + starts[cuts[:-1]] - begin[n], np.diff(upto[cuts]))
    return new, sum(map(len, whole))


_TREE = "leaf_starts array<int>, sums array<int>"


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.zeros(0)]), pa.int32()))


def with_count_trees(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, text, leaf_starts, sums) of every row: its text and count tree. Null texts count as empty."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        for rows in slices(batches, limit=ENCODED_BYTES):
            trees = build_trees(tokenizer, [t or "" for t in rows.column("text").to_pylist()])
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "text": rows.column("text"),
                                   "leaf_starts": _lists([t.starts for t in trees]), "sums": _lists([t.sums for t in trees])})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text string, {_TREE}")


def recount_masked(spark: SparkSession, counted: DataFrame, ranks_path: str) -> DataFrame:
    """Token counts before and after each span of personal data with a format gives way to its kind.

    Takes rows of `with_count_trees`. Returns doc_id, n_tokens, n_tokens_masked, n_edits and n_chars_encoded,
    the characters that had to be encoded again. Every row counts on its own, repeated ones too.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    kind = counted.schema["doc_id"].dataType.simpleString()
    names = ("n_tokens", "n_tokens_masked", "n_edits", "n_chars_encoded")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        for rows in slices(batches, limit=ENCODED_BYTES):
            found = []
            for text, starts, sums in zip(*(rows.column(c).to_pylist() for c in ("text", "leaf_starts", "sums"))):
                tree, edits, done = CountTree(np.array(starts), np.array(sums)), [], 0
                for name, start, end in sorted(find_formats(text or ""), key=lambda s: s[1]):
                    if start >= done:
                        edits.append((start, end, f"<{name}>"))
                        done = end
                before = tree.total
                encoded = apply_edits(tokenizer, [text or ""], [tree], [edits])[1] if edits else 0
                found.append((before, tree.total, len(edits), encoded))
            yield pa.record_batch({"doc_id": rows.column("doc_id")} | {
                name: pa.array(values, pa.int64()) for name, values in zip(names, zip(*found))})

    return counted.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in names))


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole documents table, before and after personal data is masked."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return recount_masked(spark, with_count_trees(spark, read_table(spark, folder, "documents"), path), path)
