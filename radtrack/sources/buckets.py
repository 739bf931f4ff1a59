"""Tables in hash buckets of a key, so that an update rewrites only the buckets it touches.

A bucket is one folder ``bucket=<n>`` of parquet files.  New versions of some
buckets are written beside the table and then take the old folders' names;
all other folders are never opened for writing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radtrack.schemas import DEVICE_DAYS
from radtrack.sources import files

# Buckets of a new table.  An existing table keeps its own number, so change this only for new ones.
BUCKETS = 32


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, path: str, key: str = "device_id", buckets: int = BUCKETS) -> None:
    """Write ``df`` as a new table with ``buckets`` buckets of ``key``."""
    df.withColumn("bucket", bucket_of(key, buckets)).repartition("bucket").write.partitionBy("bucket").parquet(path)


def read_buckets(spark: SparkSession, path: str, only: list[int] | None = None,
                 schema: T.StructType = DEVICE_DAYS) -> DataFrame:
    """The table with its ``bucket`` column, or some of its buckets; the scan skips all others."""
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)
    return df if only is None else df.where(F.col("bucket").isin(only))


def touched_buckets(keys: DataFrame) -> list[int]:
    """The different buckets in the column ``bucket``: at most as many as the table has."""
    return sorted(r["bucket"] for r in keys.select("bucket").distinct().collect())


def replace_buckets(spark: SparkSession, path: str, rows: DataFrame, touched: list[int]) -> None:
    """Make ``rows`` (with ``bucket``) the whole content of the buckets ``touched``.

    ``rows`` may be computed from the table itself: it is written completely before any bucket is replaced.
    """
    if not touched:
        return
    staging = f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:8]}"
    rows.repartition("bucket").write.partitionBy("bucket").parquet(staging)
    written = [n for n in files.list_names(spark, staging) if n.startswith("bucket=")]
    files.replace_parts(spark, path, {n: f"{staging}/{n}" for n in written}, [f"bucket={b}" for b in touched])
    files.remove_staging(spark, staging)
