"""Reading the source reading table one extract range at a time.

For a database source, ``jdbc_range_read`` gives Spark one predicate per
range, so each range is one read partition fetched in parallel and the
filters run inside the database.  Ranges are half-open there, so every row
is fetched once; a reading at a shared midnight is then given to both its
ranges by ``time_chunks``.

For a parquet source one scan serves every range: the origin bound is pushed
into the scan (row groups before it are skipped) and each reading is tagged
with the ranges holding it, which costs no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radtrack.operators import extract
from radtrack.schemas import MEASUREMENT_COLUMNS
from radtrack.sources.tables import nan_to_null


def range_bounds(origin=extract.ORIGIN, days: int = extract.RANGE_DAYS, as_of=None) -> list[tuple[dt.date, dt.date]]:
    """(start, end) of every range starting before ``as_of``; a few dozen for the whole history."""
    origin = extract._as_date(origin)
    as_of = extract._as_date(as_of or dt.date.today())
    out = []
    start = origin
    while start < as_of:
        out.append((start, start + dt.timedelta(days=days)))
        start += dt.timedelta(days=days)
    return out


def jdbc_range_read(spark: SparkSession, url: str, table: str, properties: dict,
                    origin=extract.ORIGIN, days: int = extract.RANGE_DAYS, as_of=None) -> DataFrame:
    """Read ``table`` over JDBC with one partition per range, then tag each reading with its ranges."""
    preds = [
        f"captured_at >= TIMESTAMP '{s} 00:00:00' AND captured_at < TIMESTAMP '{e} 00:00:00' "
        f"AND (device_id IS NOT NULL OR height IS NOT NULL)"
        for s, e in range_bounds(origin, days, as_of)
    ]
    # The last range is inclusive of its end midnight too.
    if preds:
        last_end = range_bounds(origin, days, as_of)[-1][1]
        preds.append(f"captured_at = TIMESTAMP '{last_end} 00:00:00' "
                     f"AND (device_id IS NOT NULL OR height IS NOT NULL)")
    props = dict(properties)
    props.setdefault("fetchsize", "10000")
    props.setdefault("preferTimestampNTZ", "true")
    df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    return _tag(nan_to_null(df, "height", "value"), origin, days, as_of)


def _tag(df: DataFrame, origin, days, as_of) -> DataFrame:
    tagged = extract.time_chunks(extract.extractable(df), origin, days, as_of)
    return tagged.select(*MEASUREMENT_COLUMNS, "chunk")


def range_partitioned_read(spark: SparkSession, path: str, origin=extract.ORIGIN,
                           days: int = extract.RANGE_DAYS, as_of=None) -> DataFrame:
    """Readings of a parquet table with a device id or a height, tagged with every range holding them."""
    start = dt.datetime.combine(extract._as_date(origin), dt.time())
    df = spark.read.parquet(path).where(F.col("captured_at") >= F.lit(start).cast("timestamp_ntz"))
    return _tag(nan_to_null(df, "height", "value"), origin, days, as_of)
