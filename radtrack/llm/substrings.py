"""Removal of repeated passages: word windows that already occurred earlier in the corpus.

A window is a fixed number of consecutive words. Its minimiser is the smallest hash among the short
word groups in it. Consecutive windows mostly share one, so they travel together as one packed string
(a super-k-mer) to the bucket that the minimiser names. Equal windows always meet in one bucket. There,
sorting brings equal windows together, and all but the earliest are marked. Windows are sorted by hash
and then compared word by word, so the result is exact.

Two things keep frequent text from crowding one bucket. A task sends each different packed string once
and marks its other copies itself. Word groups that are frequent in a sample of the documents become
minimisers only where a window has no other. The sample decides where windows meet, never the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radtrack.llm.words import Words, slices, split_words
from radtrack.sources.tables import read_table

WINDOW_WORDS = 20
GROUP_WORDS = 4
#: Text bytes that a task packs at once. Larger runs compress better and send fewer copies.
PACK_BYTES = 8 << 20
BUCKETS_PER_PARTITION = 32
#: Share of documents searched for frequent word groups, and the most groups that count as frequent.
FREQUENT_SAMPLE = 0.01
MOST_FREQUENT = 4096

_LAST = np.iinfo(np.int64).max
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_AGAIN = np.uint64(0xBF58476D1CE4E5B9)


def _codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def _runs_hash(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each `length` consecutive values, put together from runs of doubling length."""
    out, done, power, factor = None, 0, values, np.array([_MIX])
    size = 1
    while True:
        if length & size:
            n = len(values) - done - size + 1
            out = power[:n] if out is None else out[:n] * factor + power[done:done + n]
            done += size
        size *= 2
        if size > length:
            return out
        half = size // 2
        power = power[:-half] * factor + power[half:]
        factor = factor * factor


def _minimisers(words: Words, window: int, group: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: first word, end of the last window, minimiser."""
    if len(words.starts) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    codes, distinct = _codes(words.array())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))
    groups = _runs_hash(hashes[codes], group)
    groups = (groups ^ groups >> np.uint64(29)) * _MIX_AGAIN >> np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, groups), len(frequent) - 1)
        groups = groups | (frequent[at] == groups).astype(np.uint64) << np.uint64(63)
    n = len(words.starts) - window + 1
    least = groups[:n].copy()
    for shift in range(1, window - group + 1):
        np.minimum(least, groups[shift:shift + n], out=least)
    changes = np.ones(n, bool)
    changes[1:] = least[1:] != least[:-1]
    whole = np.ones(n, bool)  # windows that don't reach into the next document
    last = words.first[1:-1]
    for back in range(1, window):
        whole[last[(last >= back) & (last - back < n)] - back] = False
    changes[last[last < n]] = True
    changes[1:] |= whole[1:] & ~whole[:-1]
    begins = np.flatnonzero(changes & whole)
    stops = np.append(np.flatnonzero(changes | ~whole), n)
    ends = stops[np.searchsorted(stops, begins, "right")]
    return begins, ends + window - 1, least[begins]


def _frequent_groups(docs: DataFrame, window: int, group: int) -> np.ndarray:
    """Hashes of the word groups that would be minimisers most often, at most MOST_FREQUENT."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found, times = np.unique(_minimisers(split_words(rows.column("text")), window, group, np.zeros(0))[2],
                                     return_counts=True)
            yield pa.record_batch({"code": pa.array(found.view(np.int64)), "times": pa.array(times, pa.int64())})

    counts = docs.select("text").sample(FREQUENT_SAMPLE, seed=1).mapInArrow(run, "code long, times long")
    top = counts.groupBy("code").agg(F.sum("times").alias("times")).where("times > 4") \
        .orderBy(F.desc("times"), "code").limit(MOST_FREQUENT).select("code").collect()
    return np.sort(np.array([r.code for r in top], np.uint64))


def _ranges(begins: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """Union of word ranges that are sorted by owner and begin and belong to the same owner."""
    if not len(begins):
        return begins, ends, owner
    new = np.ones(len(begins), bool)
    new[1:] = (begins[1:] > ends[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return begins[at], ends[np.append(at[1:], len(ends)) - 1], owner[at]


_PACKED = "bucket long, doc_id long, copy long, begin int, end int, packed binary"
_PACKED_ARROW = pa.schema([("bucket", pa.int64()), ("doc_id", pa.int64()), ("copy", pa.int64()),
                           ("begin", pa.int32()), ("end", pa.int32()), ("packed", pa.binary())])


def _pack(rows: pa.RecordBatch, window: int, group: int, frequent: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket with its packed strings, and one for each range that repeats in these rows."""
    words = split_words(rows.column("text"))
    begins, ends, least = _minimisers(words, window, group, frequent)
    doc = np.searchsorted(words.first, begins, "right") - 1
    ids = rows.column("doc_id").fill_null(_LAST).to_numpy()
    copies = rows.column("copy").to_numpy()
    order = np.lexsort((begins, doc, copies[doc], ids[doc]))
    begins, ends, least, doc = begins[order], ends[order], least[order], doc[order]
    stops = words.starts + words.lengths
    joined, seen, keep = words.joined, {}, np.ones(len(begins), bool)
    place = list(zip(ids[doc].tolist(), copies[doc].tolist(), (begins - words.first[doc]).tolist()))
    repeats = keep.copy()
    texts = [joined[a:b] for a, b in zip(words.starts[begins].tolist(), stops[ends - 1].tolist())]
    for k, text in enumerate(texts):
        known = seen.setdefault(text, place[k])
        repeats[k] = known != place[k]  # a repeated row repeats nothing: it is the same document
        keep[k] = not repeats[k]
    offset = words.first[doc]
    again = _ranges((begins - offset)[repeats], (ends - offset)[repeats], doc[repeats])
    # These ranges only pass through, so the many copies of one text spread over all buckets.
    spread = (ids[again[2]].astype(np.uint64) * _MIX ^ copies[again[2]].astype(np.uint64)) * _MIX_AGAIN >> np.uint64(20)
    out = {"bucket": [(spread % np.uint64(buckets)).astype(np.int64)],
           "doc_id": [ids[again[2]]], "copy": [copies[again[2]]], "begin": [again[0]], "end": [again[1]]}
    packed: list[bytes | None] = [None] * len(again[0])

    bucket = (least % np.uint64(buckets)).astype(np.int64)
    kept = np.flatnonzero(keep)
    kept = kept[np.argsort(bucket[kept], kind="stable")]
    cuts = np.flatnonzero(np.diff(bucket[kept], prepend=-1))
    squeeze = zstandard.ZstdCompressor(level=5).compress
    for own in np.split(kept, cuts[1:]) if len(kept) else []:
        head = np.concatenate([ids[doc[own]], copies[doc[own]], (begins - offset)[own]]).astype("<i8")
        # Bytes of equal weight stand together, since the upper ones are mostly zero.
        planes = head.view(np.uint8).reshape(-1, 8).T.tobytes()
        packed.append(squeeze(len(own).to_bytes(8, "little") + planes + b"\n".join([texts[k] for k in own.tolist()]) + b"\n"))
    filler = np.zeros(len(cuts), np.int64)
    out["bucket"].append(bucket[kept][cuts])
    for name in ("doc_id", "copy", "begin", "end"):
        out[name].append(filler)
    columns = [pa.array(np.concatenate(out[f.name]), f.type) for f in _PACKED_ARROW if f.name in out]
    return pa.record_batch([*columns, pa.array(packed, pa.binary())], schema=_PACKED_ARROW)


def _same_windows(codes: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """A number for each window of `codes` starting at `at`; equal exactly where all words are equal."""
    hashes = _runs_hash((codes.astype(np.uint64) + np.uint64(1)) * _MIX_AGAIN, window)[at]
    order = np.argsort(hashes, kind="stable")
    near = hashes[order][1:] == hashes[order][:-1]
    left, right = at[order[:-1][near]], at[order[1:][near]]
    if any((codes[left + k] != codes[right + k]).any() for k in range(window)):
        # Two different windows share a hash: number the windows by their words alone.
        return np.unique(codes[at[:, None] + np.arange(window)], axis=0, return_inverse=True)[1].ravel()
    number = np.empty(len(at), np.int64)
    number[order] = np.concatenate([[0], np.cumsum(~near)])
    return number


def _repeated_in_bucket(blobs: list[bytes], window: int) -> pa.Table:
    heads, bodies = [], []
    for blob in blobs:
        raw = zstandard.ZstdDecompressor().decompress(blob)
        n = int.from_bytes(raw[:8], "little")
        planes = np.frombuffer(raw, np.uint8, 24 * n, 8).reshape(8, 3 * n)
        heads.append(np.ascontiguousarray(planes.T).view("<i8").reshape(3, n))
        bodies.append(raw[8 + 24 * n:])
    ids, copies, begins = np.concatenate(heads, axis=1)
    body = b"".join(bodies)
    # Packed strings end with a line feed and hold no other, so each is a document here.
    separators = np.frombuffer(body, np.uint8)
    separators = np.flatnonzero((separators == 0x20) | (separators == 0x0A))
    lines = np.frombuffer(body, np.uint8)[separators] == 0x0A
    first = np.concatenate([[0], np.flatnonzero(lines) + 1])
    starts = np.concatenate([[0], separators[:-1] + 1])
    codes, _ = _codes(Words(body, starts, separators - starts, first).array())

    counts = np.diff(first) - window + 1  # windows of each string
    row = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    inside = np.arange(len(row)) - before[row]
    number = _same_windows(codes, first[row] + inside, window)
    # Windows in order of document and place: the earliest of each number stays.
    turn = np.lexsort((begins, copies, ids))
    owners = np.stack([ids, copies, begins])[:, turn]
    same = np.zeros(len(turn), bool)  # the same string of a row that comes again
    same[1:] = (owners[:, 1:] == owners[:, :-1]).all(axis=0)
    rank = np.empty(len(counts), np.int64)
    rank[turn] = np.maximum.accumulate(np.where(same, 0, np.cumsum(counts[turn]) - counts[turn]))
    place = rank[row] + inside
    earliest = np.full(int(number.max()) + 1 if len(number) else 0, _LAST)
    np.minimum.at(earliest, number, place)
    again = np.flatnonzero(earliest[number] != place)
    again = again[np.argsort(place[again])]
    begin = begins[row[again]] + inside[again]
    begin, end, own = _ranges(begin, begin + window, row[again])
    return pa.table({"doc_id": pa.array(ids[own]), "copy": pa.array(copies[own]),
                     "begin": pa.array(begin, pa.int32()), "end": pa.array(end, pa.int32())})


def repeated_ranges(docs: DataFrame, window: int = WINDOW_WORDS, group: int = GROUP_WORDS) -> DataFrame:
    """Word ranges (doc_id, copy, begin, end) covered by windows that also start earlier.

    `docs` has columns doc_id (long), copy (long, a hash of the text) and text. Ranges may overlap.
    """
    frequent = _frequent_groups(docs, window, group)
    buckets = BUCKETS_PER_PARTITION * max(1, docs.rdd.getNumPartitions())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, limit=PACK_BYTES):
            yield _pack(rows, window, group, frequent, buckets)

    def find(table: pa.Table) -> pa.Table:
        known = table.column("packed").is_null()
        ranges = table.filter(known).select(["doc_id", "copy", "begin", "end"])
        blobs = table.column("packed").drop_null().to_pylist()
        return pa.concat_tables([ranges, _repeated_in_bucket(blobs, window)]) if blobs else ranges

    return docs.mapInArrow(pack, _PACKED).groupBy("bucket").applyInArrow(
        find, "doc_id long, copy long, begin int, end int")


def _without_ranges(rows: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Kept words joined by one space, number of words, and number of removed words, for each row."""
    words = split_words(rows.column("text"))
    ranges = rows.column("ranges")
    own = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy())
    flat = ranges.flatten()
    depth = np.zeros(len(words.starts) + 1, np.int64)
    if len(flat):
        np.add.at(depth, words.first[own] + flat.field("begin").to_numpy(), 1)
        np.add.at(depth, words.first[own] + flat.field("end").to_numpy(), -1)
    keep = np.cumsum(depth)[:-1] == 0
    sizes = words.lengths + 1
    left = np.frombuffer(words.joined, np.uint8)[np.repeat(keep, sizes)].tobytes()
    upto = np.concatenate([[0], np.cumsum(np.where(keep, sizes, 0))])[words.first].tolist()
    removed = np.concatenate([[0], np.cumsum(~keep)])[words.first]
    return [left[a:max(a, b - 1)] for a, b in zip(upto, upto[1:])], words.counts(), np.diff(removed)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every row, without the words that earlier windows cover.

    Earlier means in a smaller doc_id, or further ahead in the same text. The kept words are joined by one
    space. Windows are judged on the input. Null texts have no words. Rows with one doc_id and one text are
    one document. Different texts under one doc_id come in a fixed order, and a null doc_id comes last.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), "text")
    ranges = repeated_ranges(keyed, window).groupBy("doc_id", "copy").agg(
        F.collect_list(F.struct("begin", "end")).alias("ranges"))
    found = keyed.withColumn("place", F.coalesce("doc_id", F.lit(_LAST))).join(
        ranges.withColumnRenamed("doc_id", "place"), ["place", "copy"], "left").select("doc_id", "text", "ranges")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            texts, total, removed = _without_ranges(rows)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_words": pa.array(total, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()),
                                   "text": pa.array(texts, pa.binary()).cast(pa.string())})

    return found.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once repeated passages are removed, as counts and a digest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
