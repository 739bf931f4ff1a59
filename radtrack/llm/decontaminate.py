"""Benchmark decontamination: find short test items inside long documents.

Similarity of whole sets says little here: a document of thousands of shingles that holds all of an
item is still far from it. So only the items are sketched, and their sketches are looked up in each
document's shingles (containment MinHash). Items are partitioned by size. An item's sketch holds its
shingles with the smallest hashes, one more than an item of the partition's largest size may miss.
A document that contains enough of an item therefore always holds a shingle of its sketch, and no
match is lost. Each candidate is then verified by the exact share of the item's shingles it holds.

Items are compared as lower-cased words without punctuation, so changed case, layout or quotes don't
hide a leak. Documents are read once for each block of items, whose size is bounded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from radtrack.llm.words import slices, split_words
from radtrack.session import fresh_path
from radtrack.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Characters of item texts that are sent to all tasks at once.
BLOCK_CHARS = 8 << 20

_PUNCTUATION = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _plain(texts: Iterable[str | None]) -> list[bytes]:
    return [(t or "").lower().encode().translate(_PUNCTUATION) for t in texts]


def _shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of `size` consecutive words for each word; runs past the end are zero."""
    out = np.zeros(len(codes), np.uint64)
    n = len(codes) - size + 1
    if n > 0:
        for k in range(size):
            out[:n] = out[:n] * _MIX + codes[k:k + n]
        out[:n] = (out[:n] ^ out[:n] >> np.uint64(31)) * _MIX
    return out


class ItemIndex:
    """Sketches of a bounded number of items, and the search of documents for them."""

    def __init__(self, items: list[tuple[int, str | None]], size: int, containment: float) -> None:
        split = [(item_id, text.split()) for (item_id, _), text in zip(items, _plain(t for _, t in items))]
        vocabulary = sorted({w for _, words in split for w in words})
        self.vocabulary = pa.array(vocabulary, pa.binary())
        self.codes = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary] + [0], np.uint64)
        number = {w: k for k, w in enumerate(vocabulary)}
        self.containment = containment
        self.items: dict[int, tuple[int, int, set]] = {}
        sketches: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for place, (item_id, words) in enumerate(split):
            if not words:
                continue
            length = min(size, len(words))
            shingles = _shingles(words, length)
            self.items[place] = item_id, length, shingles
            codes = self.codes[[number[w] for w in words]]
            found = np.unique(_hashes(codes, length)[:len(words) - length + 1])
            largest = 1 << (len(shingles) - 1).bit_length()  # sizes up to a power of two share a partition
            missing = int(largest * (1 - containment) + 1e-9)
            for code in found[:missing + 1].tolist():
                sketches[length][code].add(place)
        self.sketches = {n: (np.array(sorted(by), np.uint64), by) for n, by in sketches.items()}

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """(row, item_id, containment) of every text that holds enough of an item."""
        plain = _plain(texts.to_pylist())
        words = split_words(pa.array(plain, pa.binary()))
        known = pc.index_in(words.array(), self.vocabulary).fill_null(len(self.vocabulary)).to_numpy()
        candidates = set()
        for length, (sketch, places) in self.sketches.items():
            outside = np.concatenate([[0], np.cumsum(known == len(self.vocabulary))])
            inside = np.zeros(len(known), bool)
            n = len(known) - length + 1
            if n <= 0:
                continue
            inside[:n] = outside[length:] == outside[:n]
            at = np.flatnonzero(inside)
            if not len(at):
                continue
            codes = _hashes(self.codes[known], length)[at]
            near = np.minimum(np.searchsorted(sketch, codes), len(sketch) - 1)
            hit = sketch[near] == codes
            rows = np.searchsorted(words.first, at[hit], "right") - 1
            for row, code in set(zip(rows.tolist(), codes[hit].tolist())):
                candidates.update((row, place) for place in places[code])
        for row, wanted in groupby(sorted(candidates), key=lambda c: c[0]):
            own, held = plain[row].split(), {}
            for _, place in wanted:
                item_id, length, shingles = self.items[place]
                if length not in held:
                    held[length] = _shingles(own, length)
                share = len(shingles & held[length]) / len(shingles)
                if share >= self.containment:
                    yield row, item_id, share


def _blocks(spark: SparkSession, items: DataFrame, limit: int) -> Iterator[list[tuple[int, str | None]]]:
    """Items in blocks of about `limit` characters. One block is on the driver at a time."""
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = total // limit + 1
    if count == 1:
        yield [tuple(r) for r in items.select("item_id", "text").collect()]
        return
    path = fresh_path(spark, "items")
    items.select("item_id", "text", F.pmod(F.xxhash64("text", "item_id"), F.lit(count)).alias("block")) \
        .repartition("block").write.partitionBy("block").parquet(path)
    for block in range(count):
        yield [tuple(r) for r in spark.read.parquet(path).where(F.col("block") == block)
               .select("item_id", "text").collect()]


def contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 containment: float = CONTAINMENT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, item_id, containment) of documents that hold at least that share of an item's shingles.

    An item shorter than a shingle is one shingle. Items and texts that are null or hold no word match
    nothing. A repeated row gives a repeated match. Columns other than the ids and texts are ignored.
    """
    doc_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    id_type = to_arrow_type(items.schema["item_id"].dataType)
    texts = docs.select("doc_id", "text")

    def searched(block: list[tuple[int, str | None]]) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(sent.value, shingle_words, containment)
            for rows in slices(batches):
                found = list(index.search(rows.column("text")))
                ids = rows.column("doc_id").take(pa.array([f[0] for f in found], pa.int64()))
                yield pa.record_batch({"doc_id": ids, "item_id": pa.array([f[1] for f in found], id_type),
                                       "containment": pa.array([f[2] for f in found], pa.float64())})

        return texts.mapInArrow(run, f"doc_id {doc_type}, item_id {item_type}, containment double")

    return reduce(DataFrame.unionByName, map(searched, _blocks(spark, items, block_chars)))


def without_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, all columns unchanged. Rows without doc_id stay."""
    path = fresh_path(spark, "contaminated")
    contaminated(spark, docs, items).select("doc_id").distinct().write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that was found."""
    return contaminated(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
