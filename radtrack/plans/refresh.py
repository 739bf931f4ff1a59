"""Keep chunk files and labelled device-days up to date as readings are uploaded.

Readings may be uploaded long after they were taken, so new ones can fall into
any date range.  A refresh costs as much as what they touch:

* only the date ranges that hold new readings are extracted again, and only
  their chunk files replaced;
* only the days of new readings are summarised again.  All other days of their
  devices keep their stored summary, but get new labels, since a label depends
  on the neighbouring days;
* only the buckets of these devices are replaced in the device-day table.

Each step replaces whole files or buckets after writing them elsewhere, so a
refresh that was stopped can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radtrack.operators import extract, movement
from radtrack.plans import incremental
from radtrack.schemas import DEVICE_DAYS
from radtrack.session import fresh_path
from radtrack.sources import buckets, files
from radtrack.sources.tables import nan_to_null

NUMBERS_EQUAL = 1e-9


@dataclass(frozen=True)
class MovementStore:
    """Where a movement store keeps its chunk files, device-days and set-aside chunk rows."""

    root: str

    @property
    def chunks(self) -> str:
        return f"{self.root}/chunks"

    @property
    def device_days(self) -> str:
        return f"{self.root}/device_days"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def _extract(spark: SparkSession, store: MovementStore, rows: DataFrame, labels: list[str] | None) -> DataFrame | None:
    """Write chunk files, and per range the chunk rows that can't be used, with their reason; return the usable rows.

    The files are read and their locations decoded once for both.  Without any file there are no rows to return.
    """
    files.write_chunk_csv(rows, store.chunks)
    source = store.chunks if labels is None else files.chunk_paths(spark, store.chunks, labels)
    if not source:
        return None
    good, rejected = files.write_judged(movement.judged_chunk_rows(files.read_chunk_csv(spark, source)),
                                        fresh_path(spark, "judged_chunk_rows"))
    staging = f"{store.quarantine}.new-{uuid.uuid4().hex[:8]}"
    rejected.select("text.*", "reason").write.partitionBy("chunk").parquet(staging)
    written = [n for n in files.list_names(spark, staging) if n.startswith("chunk=")]
    files.replace_parts(spark, store.quarantine, {n: f"{staging}/{n}" for n in written},
                        [f"chunk={label}" for label in labels or ()])
    files.remove_staging(spark, staging)
    return good.drop("text")


def start_store(spark: SparkSession, measurements: DataFrame, root: str, origin=extract.ORIGIN,
                days: int = extract.RANGE_DAYS, as_of=None) -> MovementStore:
    """Extract and label all of ``measurements`` into a new store at ``root``."""
    store = MovementStore(root.rstrip("/"))
    good = _extract(spark, store, extract.daily_chunk_rows(measurements, origin, days, as_of), None)
    buckets.write_buckets(movement.label_device_days(movement.device_day_summary(good)), store.device_days)
    return store


def _within(spans: list[tuple[dt.date, dt.date]]) -> Column:
    """Captured in one of the ranges, both end midnights included; ranges that touch become one condition."""
    joined: list[tuple[dt.date, dt.date]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            start = joined.pop()[0]
        joined.append((start, end))
    ts = lambda d: F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz")
    return reduce(Column.__or__, (F.col("captured_at").between(ts(a), ts(b)) for a, b in joined))


def _same(a: Column, b: Column, kind: str) -> Column:
    if kind != "double":
        return a.eqNullSafe(b)
    near = F.abs(a - b) <= NUMBERS_EQUAL * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks ('added') or holds otherwise ('changed'), with the status before.

    Both hold one row per device and day.  Numbers within a relative 1e-9 of each other are equal, as are nulls.
    """
    key = ["device_id", "measurement_day"]
    kinds = {c: t for c, t in after.dtypes if c not in key}
    old = before.select(*key, F.struct(*kinds).alias("old"))
    same = reduce(Column.__and__, (_same(F.col(c), F.col(f"old.{c}"), t) for c, t in kinds.items()))
    return after.join(old, key, "left").where(F.col("old").isNull() | ~same).select(
        *after.columns, F.col("old.status").alias("old_status"),
        F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"))


def refresh(spark: SparkSession, store: MovementStore, measurements: DataFrame, new: DataFrame, origin=extract.ORIGIN,
            days: int = extract.RANGE_DAYS, as_of=None) -> DataFrame:
    """Bring ``store`` up to date with ``new``, which ``measurements`` already includes; return the days that changed.

    ``origin`` and ``days`` must be those the store was started with.  Without new readings nothing is written.
    """
    placed = extract.time_chunks(extract.extractable(nan_to_null(new, "height")).select("device_id", "captured_at"),
                                 origin, days, as_of)
    path = fresh_path(spark, "new_days")
    placed.select("chunk", "range_start", "range_end", "device_id", F.to_date("captured_at").alias("measurement_day")) \
        .distinct().write.parquet(path)
    new_days = spark.read.parquet(path)
    ranges = new_days.select("chunk", "range_start", "range_end").distinct().collect()
    if not ranges:
        return spark.createDataFrame([], DEVICE_DAYS).select("*", F.col("status").alias("old_status"), F.col("status").alias("change"))
    labels = [r["chunk"] for r in ranges]
    inside = measurements.where(_within([(r["range_start"], r["range_end"]) for r in ranges]))
    good = _extract(spark, store, extract.daily_chunk_rows(inside, origin, days, as_of).where(F.col("chunk").isin(labels)), labels)

    keys = new_days.where(F.col("device_id").isNotNull()).select("device_id", "measurement_day").distinct()
    good = good.join(keys, ["device_id", "measurement_day"], "left_semi")
    # The first day of a range may also have rows in the file before it.
    earlier = {f"{r['range_start'] - dt.timedelta(days)}_to_{r['range_start']}" for r in ranges}.difference(labels)
    if untouched := files.chunk_paths(spark, store.chunks, earlier):
        rows = movement.typed_chunk_rows(files.read_chunk_csv(spark, untouched))
        more, _ = movement.split_valid_locations(rows.join(keys, ["device_id", "measurement_day"], "left_semi"))
        good = good.unionByName(more.select(*good.columns))
    touched = keys.select("device_id").distinct()
    some = buckets.touched_buckets(touched.select(buckets.bucket_of("device_id").alias("bucket")))
    before = buckets.read_buckets(spark, store.device_days, some).drop("bucket").join(touched, "device_id", "left_semi")
    summary = before.drop("status").join(keys, ["device_id", "measurement_day"], "left_anti") \
        .unionByName(movement.device_day_summary(good))
    path = fresh_path(spark, "relabelled")
    movement.label_device_days(summary).write.parquet(path)
    after = spark.read.parquet(path)
    path = fresh_path(spark, "changed_days")
    changed_days(before, after).write.parquet(path)
    incremental.replace_devices(spark, store.device_days, touched, after)
    return spark.read.parquet(path)
