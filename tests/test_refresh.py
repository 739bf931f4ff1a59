"""Refreshing stored results: equal to a full run, and untouched files and buckets stay as they are on disk."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

from pyspark.sql import functions as F

from radtrack.operators import elevation, movement
from radtrack.plans import incremental, refresh
from radtrack.session import fresh_path
from radtrack.sources import buckets, files, tables

from compare import assert_same_rows, spark_rows

SINCE = dt.datetime(2016, 7, 1)


def on_disk(folder: str) -> dict[str, tuple]:
    """Data files under ``folder`` with what would change if they were written again."""
    folder = folder.removeprefix("file:")
    found = [p for p in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(p) and "_replaced" not in p]
    return {os.path.relpath(p, folder): (os.stat(p).st_ino, os.stat(p).st_mtime_ns) for p in found}


def equal(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b))


def test_new_chunk_files_touch_only_their_devices(spark, sf_tiny):
    chunks = tables.daily_chunks(spark, sf_tiny)
    devices = [r["device_id"] for r in movement.chunk_movement_days(chunks).select("device_id").distinct().collect()]
    one = chunks.where(F.col("device_id") == str(devices[0])).limit(1) \
        .select(F.lit("measurements_2030-01-01_to_2030-06-30.csv").alias("source_file"), *chunks.columns[1:])
    table = fresh_path(spark, "device_days")
    buckets.write_buckets(movement.chunk_movement_days(chunks), table)
    before = on_disk(table)
    everything = chunks.unionByName(one)
    written = incremental.apply_chunk_files(spark, table, everything, ["measurements_2030-01-01_to_2030-06-30.csv"])
    assert len(written) == 1
    changed = {os.path.dirname(n) for n, at in on_disk(table).items() if before.get(n) != at}
    assert changed - {""} == {f"bucket={written[0]}"}
    assert_same_rows(spark_rows(buckets.read_buckets(spark, table).drop("bucket")), spark_rows(movement.chunk_movement_days(everything)))
    assert incremental.apply_chunk_files(spark, table, everything, ["measurements_2030-01-01_to_2030-06-30.csv"]) == []


def test_new_elevations_touch_only_rows_they_fill(spark):
    at, day = dt.datetime(2020, 1, 1), dt.date(2020, 1, 1)
    rows = [(d, day, None, 0.0 if d % 2 else -0.0, float(d), None, None, "Moving") for d in range(40)]
    days = spark.createDataFrame(rows, "device_id long, measurement_day date, unit string, latitude double, longitude double, "
                                       "height double, average_value double, status string")
    cache = spark.createDataFrame([(0.0, 6.0, 5.0, at)], "latitude double, longitude double, elevation double, resolved_at timestamp_ntz")
    body = '{"results":[{"elevation":9.0}],"status":"OK"}'  # a made-up reply
    replies = spark.createDataFrame([(1, -0.0, 6.0, 200, body, at), (2, 0.0, 7.0, 500, body, at)], elevation.REPLY_SCHEMA)
    table = fresh_path(spark, "filled")
    buckets.write_buckets(elevation.backfill(days, elevation.cache_resolved(cache)), table)
    before = on_disk(table)
    written = incremental.merge_new_elevations(spark, table, cache, replies)
    changed = {os.path.dirname(n) for n, at in on_disk(table).items() if before.get(n) != at}
    assert len(written) == 1 and changed - {""} == {f"bucket={written[0]}"}
    filled = {r["device_id"]: r["height"] for r in buckets.read_buckets(spark, table).collect()}
    assert filled == {d: 9.0 if d == 6 else None for d in range(40)}
    assert incremental.merge_new_elevations(spark, table, cache, replies) == []
