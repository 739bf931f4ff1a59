"""Connected components of a graph given as an edge table.

Every node ends up pointing at the smallest node of its component. Each round replaces the edges of
a node by edges to its smallest neighbour: first for the larger neighbours, then for the smaller ones.
Both steps keep components whole and roughly halve path lengths, so the number of rounds grows with
the logarithm of the longest path. The loop ends when a round changes nothing; there is no limit.

Edges of each round are written as Parquet to the shared folder and read back. A lost executor
repeats one round at most, and plans and size estimates start afresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radtrack.session import fresh_path


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """One round over edges (node, to) with node > to."""
    smaller = edges.groupBy("node").agg(F.min("to").alias("least"))
    # A node's smallest neighbour, itself included: the larger neighbours link to it.
    roots = smaller.withColumnRenamed("node", "to")
    large = edges.join(roots, "to", "left").select("node", F.coalesce("least", "to").alias("to"))
    large = large.distinct()
    least = large.groupBy("node").agg(F.min("to").alias("least"))
    small = large.join(least, "node").select(
        F.explode(F.array(F.struct("node", F.col("least").alias("to")),
                          F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("e"))
    return small.select("e.*").where("node > to").distinct()


def _signature() -> list[Column]:
    return [F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to")),
            F.sum(F.xxhash64("to", "node") % 1_000_003)]


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge to another node; `component` is its smallest node.

    `edges` has two columns of one orderable type. Direction, repeats, loops and nulls don't matter.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    current = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")) \
        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    before = None
    while True:
        path = fresh_path(spark, "components")
        current.write.parquet(path)
        current = spark.read.parquet(path)
        after = tuple(current.agg(*_signature()).first())
        if after == before or not after[0]:
            return current.select("node", F.col("to").alias("component"))
        before = after
        current = _toward_smallest(current)
