"""Incremental and restartable versions of the stages.

* ``resumable_extract`` writes chunk files batch by batch of ranges and
  records finished ranges in a progress table beside them, so a restart
  skips finished ranges and rewrites any range whose write did not finish.
  Output lives under a folder named for the range grid (origin and length),
  so a run with another grid writes a complete new set.
* ``apply_chunk_files`` recomputes only the devices that have rows in newly
  arrived chunk files.
* ``merge_new_elevations`` fills rows whose coordinate has just become
  resolvable.

The last two work on device-day tables in buckets of devices (``sources.buckets``)
and write only the buckets in which a row changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radtrack.operators import chunks as chunk_reports
from radtrack.operators import elevation, extract, movement
from radtrack.session import fresh_path
from radtrack.sources import buckets, files
from radtrack.sources.ranges import range_bounds


def grid_folder(out_dir: str, origin, days: int) -> str:
    return f"{out_dir.rstrip('/')}/grid={extract._as_date(origin).isoformat()}_{int(days)}"


def resumable_extract(spark: SparkSession, measurements: DataFrame, out_dir: str, origin=extract.ORIGIN,
                      days: int = extract.RANGE_DAYS, as_of=None, ranges_per_batch: int = 8,
                      max_batches: int | None = None) -> str:
    """Write the chunk files of every unfinished range; return the folder holding the chunk set.

    ``max_batches`` stops after that many batches, as an interrupted run would.
    """
    folder = grid_folder(out_dir, origin, days)
    progress = f"{folder}/_progress"
    done: set[str] = set()
    if files.path_exists(spark, progress):
        done = {r["chunk"] for r in spark.read.parquet(progress).select("chunk").distinct().collect()}
    labels = [f"{s.isoformat()}_to_{e.isoformat()}" for s, e in range_bounds(origin, days, as_of)]
    todo = [c for c in labels if c not in done]
    for n, i in enumerate(range(0, len(todo), ranges_per_batch)):
        if max_batches is not None and n >= max_batches:
            break
        batch = todo[i:i + ranges_per_batch]
        # The scan reads only the time from the first range's start to the last one's end.
        start, end = (F.lit(d).cast("timestamp_ntz") for d in (batch[0].split("_to_")[0], batch[-1].split("_to_")[1]))
        rows = extract.daily_chunk_rows(measurements.where(F.col("captured_at").between(start, end)), origin, days, as_of)
        files.write_chunk_csv(rows.where(F.col("chunk").isin(batch)), f"{folder}/chunks")
        marks = spark.createDataFrame([(c,) for c in batch], "chunk string") \
            .withColumn("completed_at", F.current_timestamp())
        marks.write.mode("append").parquet(progress)
    return f"{folder}/chunks"


def replace_devices(spark: SparkSession, table: str, touched: DataFrame, rows: DataFrame) -> list[int]:
    """Make ``rows`` all that the table at ``table`` holds of the devices in ``touched``; return the buckets written."""
    some = buckets.touched_buckets(touched.select(buckets.bucket_of("device_id").alias("bucket")))
    kept = buckets.read_buckets(spark, table, some).join(touched, "device_id", "left_anti")
    new = rows.withColumn("bucket", buckets.bucket_of("device_id"))
    buckets.replace_buckets(spark, table, kept.unionByName(new), some)
    return some


def apply_chunk_files(spark: SparkSession, table: str, all_chunks: DataFrame, new_files: list[str]) -> list[int]:
    """Bring the device-day table at ``table`` up to date with ``new_files`` of ``all_chunks``; return the buckets written.

    Devices with rows in the new files are recomputed from all their rows, old
    and new, because smoothing and the previous-row comparison depend on
    neighbouring days.  Files that were applied before, as recorded beside the
    table, are not applied again.
    """
    record = f"{table.rstrip('/')}_applied"
    fresh = list(new_files)
    if files.path_exists(spark, record):
        seen = {r["source_file"] for r in spark.read.parquet(record).where(F.col("source_file").isin(fresh)).collect()}
        fresh = [f for f in fresh if f not in seen]
    if not fresh:
        return []
    typed = movement.typed_chunk_rows(all_chunks)
    path = fresh_path(spark, "touched_devices")
    typed.where(F.col("source_file").isin(fresh) & F.col("device_id").isNotNull() & F.col("measurement_day").isNotNull()) \
        .select("device_id").distinct().write.parquet(path)
    touched = spark.read.parquet(path)
    written = replace_devices(spark, table, touched, movement.movement_days(typed.join(touched, "device_id", "left_semi")))
    spark.createDataFrame([(f,) for f in fresh], "source_file string").write.mode("append").parquet(record)
    return written


def incremental_movement_update(spark: SparkSession, chunks: DataFrame) -> DataFrame:
    """Label the older chunk files, then apply the files of the latest range start as new arrivals."""
    named = chunk_reports.chunk_files(chunks).where(F.col("range_start").isNotNull())
    latest = named.agg(F.max("range_start").alias("m")).collect()[0]["m"]
    new_files = [] if latest is None else [
        r["source_file"] for r in named.where(F.col("range_start") == F.lit(latest)).select("source_file").collect()]
    old = chunks.where(~F.col("source_file").isin(new_files)) if new_files else chunks
    table = fresh_path(spark, "device_days")
    buckets.write_buckets(movement.chunk_movement_days(old), table)
    apply_chunk_files(spark, table, chunks, new_files)
    return buckets.read_buckets(spark, table).drop("bucket")


def merge_new_elevations(spark: SparkSession, table: str, cache: DataFrame, replies: DataFrame) -> list[int]:
    """Fill rows of the backfilled table at ``table`` whose coordinate only the replies resolve; return the buckets written.

    The elevations are stored first, since finding the buckets and filling them both need them.
    """
    path = fresh_path(spark, "new_elevations")
    elevation.merged_elevations(cache, replies).where("source = 'reply'").write.parquet(path)
    fresh = spark.read.parquet(path)
    days = buckets.read_buckets(spark, table)
    some = buckets.touched_buckets(elevation.fillable_rows(days, fresh))
    buckets.replace_buckets(spark, table, elevation.backfill(buckets.read_buckets(spark, table, some), fresh), some)
    return some


def backfill_merge(spark: SparkSession, device_days: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Backfill a copy of ``device_days`` from the cache, then merge newly usable replies into it."""
    table = fresh_path(spark, "device_days_filled")
    buckets.write_buckets(elevation.backfill(device_days, elevation.cache_resolved(cache)), table)
    merge_new_elevations(spark, table, cache, replies)
    return buckets.read_buckets(spark, table).drop("bucket")
