"""The trie of conversation prefixes: what conversations share, and what sharing it saves.

Every different sequence of first turns is a node. A node is known by its depth and two 64-bit hashes that
grow turn by turn, so texts are only read once and never shuffled. Totals over subtrees are found by
time-forward processing: nodes are sorted by reverse level order, and each sends its totals ahead to its
parent through a priority queue, which gives them back when the parent's turn comes. A queue that outgrows
its memory goes on in a file, like the runs of an external sort.

The trie is cut into shards first. A shard is the largest subtree below a node with too many turns under it.
Shards are processed side by side, then the totals of their roots are summed by parent, and the few nodes above
them follow in the same way. Their number depends on the number of partitions and the depth, not on the data.
"""

from __future__ import annotations

import hashlib
import marshal
import tempfile
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radtrack.session import fresh_path

#: Messages that a priority queue keeps in memory.
QUEUE_ROWS = 500_000
#: Shards for each shuffle partition, about.
SHARDS = 4
#: Characters of joined ids in one row.
PACKED_CHARS = 1 << 16

_NODE = ["depth", "a", "b"]
_TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples that keeps at most `limit` of them in memory and the rest in sorted files.

    The files are nameless and vanish with the task. A repeated task writes its own.
    """

    def __init__(self, limit: int = QUEUE_ROWS):
        self.limit, self.heap, self.files = limit, [], 0
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []  # the least item of each file first

    def push(self, item: tuple) -> None:
        heappush(self.heap, item)
        if len(self.heap) > self.limit:
            self._spill()

    def _spill(self) -> None:
        run = tempfile.TemporaryFile()
        for item in sorted(self.heap):
            marshal.dump(item, run)
        self.heap = []
        run.seek(0)
        self.files += 1
        self._enter(self.files, self._read(run))

    @staticmethod
    def _read(run) -> Iterator[tuple]:
        with run:
            while True:
                try:
                    yield marshal.load(run)
                except EOFError:
                    return

    def _enter(self, number: int, rest: Iterator[tuple]) -> None:
        least = next(rest, None)
        if least is not None:
            heappush(self.runs, (least, number, rest))

    def least(self) -> tuple | None:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            return self.runs[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, number, rest = heappop(self.runs)
            self._enter(number, rest)
            return item
        return heappop(self.heap)


def subtree_totals(nodes: Iterable[tuple], limit: int = QUEUE_ROWS) -> Iterator[tuple]:
    """(n_children, n_leaves, saved_tokens) for nodes sorted by falling depth, then by key.

    A node is (depth, a, b, parent a, parent b, own saving, children, leaves, savings). The last three are what
    it already received from elsewhere. Messages to parents that aren't among the nodes are dropped.
    """
    queue = SpillingQueue(limit)
    for depth, a, b, parent_a, parent_b, saved, children, leaves, savings in nodes:
        key = (-depth, a, b)
        while (least := queue.least()) is not None and least[:3] <= key:
            message = queue.pop()
            if message[:3] == key:
                children, leaves, savings = children + 1, leaves + message[3], savings + message[4]
        totals = children, leaves or 1, savings + saved
        queue.push((1 - depth, parent_a, parent_b, *totals[1:]))
        yield totals


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn as the end of a prefix: conv_id, depth, key, parent's key, bytes of its text, turns from here on.

    One task orders the turns of a conversation, by hashes instead of texts.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", text("role").alias("role"), F.octet_length(text("text")).cast("long").alias("bytes"),
        F.xxhash64(text("role"), text("text")).alias("x"), F.xxhash64(F.lit(1), text("text"), text("role")).alias("y"))
    own = Window.partitionBy("conv_id")
    order = own.orderBy(F.col("turn").asc_nulls_first(), "role", "x", "y")
    placed = said.withColumns({"depth": F.row_number().over(order).cast("long"), "turns": F.count(F.lit(1)).over(own)}) \
        .withColumns({"x": F.xxhash64("x", "depth"), "y": F.xxhash64("y", "depth")})
    so_far = own.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)}).select(
        "conv_id", *_NODE, F.expr("a ^ x").alias("parent_a"), F.expr("b ^ y").alias("parent_b"), "bytes",
        (F.col("turns") - F.col("depth") + 1).alias("left"))


def _process(nodes: DataFrame, queue_rows: int) -> DataFrame:
    """Add the totals of subtrees to nodes that lie in the right partition."""
    columns = [*_NODE, "parent_a", "parent_b", "saved", *_TOTALS]
    others = [c for c in nodes.columns if c not in _TOTALS]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[pa.RecordBatch] = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                seen.append(batch)
                yield from zip(*(batch.column(c).to_pylist() for c in columns))

        totals = subtree_totals(rows(), queue_rows)
        while first := next(totals, None):
            batch = seen.pop()
            found = zip(*[first, *islice(totals, batch.num_rows - 1)])
            yield pa.record_batch([*(batch.column(c) for c in others), *(pa.array(t, pa.int64()) for t in found)],
                                  names=[*others, *_TOTALS])

    schema = ", ".join(f"{c} {t}" for c, t in nodes.select(*others, *_TOTALS).dtypes)
    return nodes.sortWithinPartitions(F.desc("depth"), "a", "b").mapInArrow(run, schema)


def _joined_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conv_ids of each node, joined by commas.

    Ids are packed into long strings where they lie, so a node at which very many conversations end costs few rows.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))

        def packed() -> Iterator[tuple]:
            for node, ids in groupby(rows, itemgetter(0, 1, 2)):
                ids = map(itemgetter(3), ids)
                for first in ids:
                    parts, size = [str(first)], 0
                    while size < PACKED_CHARS and (following := next(ids, None)) is not None:
                        parts.append(str(following))
                        size += len(parts[-1]) + 1
                    yield *node, first, ",".join(parts)

        found = packed()
        while some := list(islice(found, 10_000)):
            yield pa.record_batch([*map(pa.array, zip(*some))], names=[*_NODE, "first", "ids"])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))

        def digests() -> Iterator[tuple]:
            for node, parts in groupby(rows, itemgetter(0, 1, 2)):
                whole = hashlib.sha256(next(parts)[4].encode())
                for part in parts:
                    whole.update(f",{part[4]}".encode())
                yield *node, whole.hexdigest()

        found = digests()
        while some := list(islice(found, 10_000)):
            yield pa.record_batch([*map(pa.array, zip(*some))], names=[*_NODE, "ends_sha256"])

    key = "depth long, a long, b long"
    return ends.repartitionByRange(*_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id") \
        .select(*_NODE, "conv_id").mapInArrow(pack, f"{key}, first long, ids string") \
        .repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(digest, f"{key}, ends_sha256 string")


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None,
                queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """One row for each node of the trie of first turns (role and text); the root has depth 0 and no text.

    `turns` has conv_id (an integer), turn, role and text; other columns are ignored. Turns are taken by turn (null
    first), then role; null roles and texts are empty, and a repeated row is a turn of its own. Rows without conv_id
    are left out. `conversations` (conv_id) may name more conversations, which have no turn. No conversation, no node.

    conv_id is the smallest member, parent_conv_id the parent's. n_convs counts the conversations that start with the
    node, n_children and n_leaves its children and the childless nodes under it, or 1 if it is one. saved_tokens sums
    over the subtree what writing each text once saves: (n_convs - 1) times the UTF-8 bytes of the node's last text.
    ends_sha256 is the digest of the ascending, comma-joined ids of the conversations that end here.
    """
    def stored(table: DataFrame, name: str) -> DataFrame:
        """Joins between stored tables can split a frequent key over many tasks."""
        path = fresh_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    prefixes = stored(_prefixes(turns), "prefixes")
    ids = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL")).distinct()
    ids = stored(ids.select(F.col("conv_id").cast("long")), "conversations")
    zero = lambda *names: [F.lit(0).cast("long").alias(n) for n in names]
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0") \
        .select(*zero(*_NODE, "parent_a", "parent_b"), "conv_id", "n_convs", *zero("saved"), F.lit(None).cast("long").alias("left"))
    nodes = stored(prefixes.groupBy(*_NODE).agg(
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"), F.min("conv_id").cast("long").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), ((F.count(F.lit(1)) - 1) * F.min("bytes")).alias("saved"),
        F.sum("left").alias("left")).unionByName(root), "nodes")

    # Above a shard, every node has more turns under it than a shard may hold.
    most = prefixes.count() // (SHARDS * int(spark.conf.get("spark.sql.shuffle.partitions")))
    above = F.col("left").isNull() | (F.col("left") > most)
    top = stored(nodes.where(above).drop("left"), "top_nodes")
    shards = prefixes.join(top.select(*_NODE), _NODE, "left_anti").groupBy("conv_id").agg(
        F.min(F.struct(*_NODE)).alias("shard"))
    inner = stored(nodes.where(~above).drop("left").join(stored(shards, "shards"), "conv_id")
                   .select("*", *zero(*_TOTALS)).repartition("shard").transform(_process, queue_rows), "inner_nodes")
    roots = inner.where("depth = shard.depth").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"),
                                                       F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    outer = top.join(roots, _NODE, "left").fillna(0, _TOTALS).repartition(1).transform(_process, queue_rows)
    whole = stored(inner.drop("shard").unionByName(outer), "trie")

    ends = prefixes.where("left = 1").select(*_NODE, F.col("conv_id").cast("long")).unionByName(
        ids.join(prefixes.select("conv_id"), "conv_id", "left_anti").select(*zero(*_NODE), "conv_id"))
    digests = stored(_joined_digests(ends), "ends")
    parents = stored(whole.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                                  F.col("conv_id").alias("parent_conv_id")).where("parent_a IS NOT NULL"), "parents")
    return whole.join(digests, _NODE, "left").join(parents, ["depth", "parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *_TOTALS,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
