"""Jobs over a folder of the system's parquet tables, one function per report or stage.

Every function takes ``(spark, folder)``: ``folder`` holds ``measurements``,
``daily_chunks``, ``device_days``, ``elevation_replies`` and
``elevation_cache`` as ``<name>.parquet``.  Functions return a DataFrame;
jobs that also persist something (chunk files, lookup tables, replaced
tables) write under the session's shared folder first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from radtrack.functions.text import shortest_decimal
from radtrack.functions.wkb import with_point
from radtrack.operators import chunks as chunk_reports
from radtrack.operators import elevation, extract, levels, movement, readings, trajectory
from radtrack.plans import incremental, pipelines, refresh
from radtrack.session import fresh_path
from radtrack.sources import files, tables
from radtrack.sources.elevation_service import ElevationService, RecordedReplies, request_missing
from radtrack.sources.ranges import range_partitioned_read

AS_OF = pipelines.AS_OF


# --- extract -----------------------------------------------------------------

def time_range_readings(spark: SparkSession, folder: str, start_day=dt.date(2012, 1, 1),
                        end_day=dt.date(2012, 6, 29)) -> DataFrame:
    """Readings of one extract range, both end midnights included."""
    return extract.time_range_filter(tables.measurements(spark, folder), start_day, end_day)


def extractable_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a device id or a height."""
    return extract.extractable(tables.measurements(spark, folder))


def time_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with every 180-day range containing it (shared midnights in both)."""
    df = extract.time_chunks(tables.measurements(spark, folder).select("id", "captured_at"), as_of=AS_OF)
    return df.select("id", "captured_at", "chunk", "range_start", "range_end")


def chunk_boundary_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings taken exactly at a midnight two ranges share."""
    return extract.boundary_readings(tables.measurements(spark, folder), as_of=AS_OF)


def daily_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean value per device, unit, location, unrounded height and day."""
    return extract.daily_average(tables.measurements(spark, folder))


def export_text_format(spark: SparkSession, folder: str) -> DataFrame:
    """Readings formatted as the extract writes them."""
    return extract.export_text(tables.measurements(spark, folder))


def source_range_read(spark: SparkSession, folder: str) -> DataFrame:
    """Readings read one range at a time in parallel, tagged with their range."""
    return range_partitioned_read(spark, f"{folder.rstrip('/')}/measurements.parquet", as_of=AS_OF)


def extract_daily_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the chunk CSV files, then return their rows as read back from disk."""
    out = fresh_path(spark, "chunks")
    pipelines.extract_to_chunks(spark, tables.measurements(spark, folder), out)
    return pipelines.chunk_text_rows(spark, out)


def extract_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chunked extract with a stop after its first batch of ranges, then restart it."""
    out = fresh_path(spark, "chunks")
    measurements = tables.measurements(spark, folder)
    incremental.resumable_extract(spark, measurements, out, as_of=AS_OF, ranges_per_batch=8, max_batches=1)
    chunk_dir = incremental.resumable_extract(spark, measurements, out, as_of=AS_OF, ranges_per_batch=8)
    return pipelines.chunk_text_rows(spark, chunk_dir)


# --- chunk rows --------------------------------------------------------------

def chunk_rows_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk text rows with typed columns, stored; missing tokens become NULL.

    Fields that do not parse are counted in the same scan, into a one-row table beside the rows.
    """
    path, counts = fresh_path(spark, "typed_chunk_rows"), Observation()
    movement.observed_chunk_rows(tables.daily_chunks(spark, folder), counts).write.parquet(path)
    spark.createDataFrame([counts.get]).write.parquet(f"{path}_parse_failures")
    return spark.read.parquet(path)


def chunk_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return chunk_reports.load_summary(tables.daily_chunks(spark, folder))


def device_id_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return chunk_reports.device_id_texts(tables.daily_chunks(spark, folder))


def valid_device_chunk_rows(spark: SparkSession, folder: str) -> DataFrame:
    return movement.valid_device_rows(tables.daily_chunks(spark, folder))


def chunk_overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    return chunk_reports.overlap_groups(tables.daily_chunks(spark, folder))


def stale_chunk_files(spark: SparkSession, folder: str) -> DataFrame:
    return chunk_reports.chunk_files(tables.daily_chunks(spark, folder))


def device_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day over usable chunk rows: unit, medians, mean average, rows used."""
    typed = movement.typed_chunk_rows(tables.daily_chunks(spark, folder))
    keyed = typed.where(F.col("device_id").isNotNull() & F.col("measurement_day").isNotNull())
    good, _ = movement.split_valid_locations(keyed)
    return movement.device_day_summary(good, with_count=True)


def chunk_movement_days(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled device-days from all chunk rows, also written as CSV; unusable rows go to a quarantine table."""
    good, _ = files.write_judged(movement.judged_chunk_rows(tables.daily_chunks(spark, folder)), fresh_path(spark, "judged_chunk_rows"))
    path = fresh_path(spark, "device_days")
    movement.label_device_days(movement.device_day_summary(good)).write.parquet(path)
    stored = spark.read.parquet(path)
    files.write_device_days_csv(device_day_text(stored), fresh_path(spark, "device_days_csv"))
    return stored


def device_day_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk rows that movement labelling can't use, with the reason, written to a quarantine table."""
    path = fresh_path(spark, "device_day_quarantine")
    movement.quarantined_chunk_rows(tables.daily_chunks(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def refresh_after_uploads(spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2016, 7, 1)) -> DataFrame:
    """Device-days that the readings uploaded from ``since`` on added or changed.

    Chunk files and device-days of the readings uploaded before are built
    first, then refreshed.  Readings without an upload time count as new.
    """
    readings_table = tables.measurements(spark, folder)
    old = F.coalesce(F.col("uploaded_at") < F.lit(since).cast("timestamp_ntz"), F.lit(False))
    store = refresh.start_store(spark, readings_table.where(old), fresh_path(spark, "movement_store"), as_of=AS_OF)
    return refresh.refresh(spark, store, readings_table, readings_table.where(~old), as_of=AS_OF)


def incremental_movement_update(spark: SparkSession, folder: str) -> DataFrame:
    """Label the older chunk files, then merge in the newest ones device by device."""
    return incremental.incremental_movement_update(spark, tables.daily_chunks(spark, folder))


# --- device-day tables -----------------------------------------------------------

def sensor_day_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings straight to labelled device-days; daily rows with an invalid location are set aside in a table."""
    days, _ = pipelines.sensor_day_movement_with_quarantine(tables.measurements(spark, folder), fresh_path(spark, "daily_rows"))
    return days


def previous_position(spark: SparkSession, folder: str) -> DataFrame:
    return trajectory.previous_position(tables.device_days(spark, folder))


def step_distance(spark: SparkSession, folder: str) -> DataFrame:
    return trajectory.step_distance(tables.device_days(spark, folder))


def height_change(spark: SparkSession, folder: str) -> DataFrame:
    return trajectory.height_change(tables.device_days(spark, folder))


def raw_movement_status(spark: SparkSession, folder: str) -> DataFrame:
    return trajectory.raw_movement_status(tables.device_days(spark, folder))


def status_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    return trajectory.status_smoothing(tables.device_days(spark, folder))


def status_recheck(spark: SparkSession, folder: str) -> DataFrame:
    return trajectory.status_recheck(tables.device_days(spark, folder))


def device_distance_travelled(spark: SparkSession, folder: str) -> DataFrame:
    return trajectory.device_distance(tables.device_days(spark, folder))


def monthly_moving_share(spark: SparkSession, folder: str) -> DataFrame:
    return trajectory.monthly_moving_share(tables.device_days(spark, folder))


def status_runs(spark: SparkSession, folder: str) -> DataFrame:
    return trajectory.status_runs(tables.device_days(spark, folder))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return trajectory.reporting_gaps(tables.device_days(spark, folder))


def device_day_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return trajectory.key_conflicts(tables.device_days(spark, folder))


def device_day_text(device_days: DataFrame) -> DataFrame:
    """Device-day rows as CSV text, with sort keys ``__order_device`` and ``__order_day``."""
    def num(c: str):
        return F.coalesce(shortest_decimal(F.col(c)), F.lit(""))

    return device_days.select(
        F.coalesce(F.col("device_id").cast("string"), F.lit("")).alias("device_id"),
        F.coalesce(F.date_format("measurement_day", "yyyy-MM-dd"), F.lit("")).alias("measurement_day"),
        F.coalesce(F.col("unit"), F.lit("")).alias("unit"),
        num("latitude").alias("latitude"), num("longitude").alias("longitude"),
        num("height").alias("height"), num("average_value").alias("average_value"),
        F.coalesce(F.col("status"), F.lit("")).alias("status"),
        F.col("device_id").alias("__order_device"), F.col("measurement_day").alias("__order_day"),
    )


def device_days_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the device-day table as one ordered CSV and return the text rows read back."""
    path = fresh_path(spark, "device_days_csv")
    files.write_device_days_csv(device_day_text(tables.device_days(spark, folder)), path)
    back = spark.read.option("header", True).option("escape", '"').schema(
        ", ".join(f"`{h}` string" for h in files.DEVICE_DAY_HEADERS)).csv(path)
    names = ["device_id", "measurement_day", "unit", "latitude", "longitude", "height", "average_value", "status"]
    return back.select(*[F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(n)
                         for h, n in zip(files.DEVICE_DAY_HEADERS, names)])


# --- elevations and backfill -----------------------------------------------------

def reply_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return elevation.reply_outcomes(tables.elevation_replies(spark, folder)).select(
        "request_id", "latitude", "longitude", "outcome", "elevation", "result_count")


def elevation_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the coordinate-to-elevation lookup table from raw replies."""
    path = fresh_path(spark, "elevations")
    elevation.elevation_table(tables.elevation_replies(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def elevation_cache_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge usable replies into a copy of the cache and replace it; safe to rerun."""
    cache_path = fresh_path(spark, "elevation_cache")
    tables.elevation_cache(spark, folder).write.parquet(cache_path)
    replies = tables.elevation_replies(spark, folder)
    merged = elevation.merged_elevations(spark.read.parquet(cache_path), replies)
    files.replace_table(spark, merged, cache_path)
    return spark.read.parquet(cache_path)


def missing_height_rows(spark: SparkSession, folder: str) -> DataFrame:
    return elevation.missing_height_rows(tables.device_days(spark, folder))


def lookup_keys_to_request(spark: SparkSession, folder: str) -> DataFrame:
    return elevation.lookup_keys(tables.device_days(spark, folder), tables.elevation_cache(spark, folder))


def elevation_requests(spark: SparkSession, folder: str, service: ElevationService | None = None) -> DataFrame:
    """Ask once for every coordinate without an elevation and store the replies.

    Without a live ``service``, the recorded replies of the folder answer.
    """
    service = service or RecordedReplies(tables.elevation_replies(spark, folder))
    return request_missing(spark, tables.device_days(spark, folder), tables.elevation_cache(spark, folder), service,
                           fresh_path(spark, "elevation_requests"))


def height_backfill_join(spark: SparkSession, folder: str) -> DataFrame:
    lookup = elevation.cache_resolved(tables.elevation_cache(spark, folder))
    return elevation.backfill(tables.device_days(spark, folder), lookup)


def backfill_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a copy of the device-day table from the cache and replies, replacing it when written."""
    table = fresh_path(spark, "device_days")
    tables.device_days(spark, folder).write.parquet(table)
    return pipelines.backfill_table(spark, table, tables.elevation_cache(spark, folder),
                                    tables.elevation_replies(spark, folder), fresh_path(spark, "elevations"))


def backfill_merge_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill from the cache, then merge newly usable replies into the filled table."""
    return incremental.backfill_merge(
        spark, tables.device_days(spark, folder), tables.elevation_cache(spark, folder),
        tables.elevation_replies(spark, folder))


def backfill_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    days = tables.device_days(spark, folder)
    lookup = elevation.resolved_elevations(tables.elevation_cache(spark, folder),
                                           tables.elevation_replies(spark, folder))
    missing = elevation.missing_height(days)
    coord = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    fill = elevation.fillable_rows(days, lookup).groupBy("device_id").agg(F.count(F.lit(1)).alias("fillable"))
    base = days.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"),
        F.count_if(missing & ~coord).alias("no_coordinate"))
    out = base.join(fill, "device_id", "left").withColumn("fillable", F.coalesce("fillable", F.lit(0)).cast("long"))
    return out.select("device_id", "rows", "missing", "fillable", (F.col("missing") - F.col("fillable"))
                      .alias("remaining"), "no_coordinate")


def elevation_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    replies = elevation.usable_replies(tables.elevation_replies(spark, folder)) \
        .select(*elevation.COORD, "elevation", F.lit("reply").alias("src"))
    cache = tables.elevation_cache(spark, folder).where(F.col("elevation").isNotNull()) \
        .select(*elevation.COORD, "elevation", F.lit("cache").alias("src"))
    cands = replies.unionByName(cache)
    agg = elevation.with_zero_signs(cands).groupBy(*elevation.EXACT).agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct("elevation").alias("distinct_values"),
        F.min("elevation").alias("min_elevation"), F.max("elevation").alias("max_elevation"),
        F.count_distinct("src").alias("__k"), F.min("src").alias("__s"))
    return elevation.without_zero_signs(agg.where(F.col("distinct_values") >= 2)).select(
        *elevation.COORD, "answers", "distinct_values", "min_elevation", "max_elevation",
        F.when(F.col("__k") == 2, F.lit("both")).otherwise(F.col("__s")).alias("sources"))


def reply_retry_profile(spark: SparkSession, folder: str) -> DataFrame:
    parsed = elevation.with_zero_signs(elevation.reply_outcomes(tables.elevation_replies(spark, folder)))
    ok = F.col("outcome") == "ok"
    first_ok = F.min(F.when(ok, F.struct("requested_at", "request_id"))).over(Window.partitionBy(*elevation.EXACT))
    before = F.col("__f").isNull() | (F.struct("requested_at", "request_id") < F.col("__f"))
    profile = parsed.select(*elevation.EXACT, "requested_at", "request_id", first_ok.alias("__f")) \
        .groupBy(*elevation.EXACT).agg(
            F.count(F.lit(1)).alias("attempts"), F.count("__f").cast("boolean").alias("resolved"),
            F.min("requested_at").alias("first_request"), F.min("__f.requested_at").alias("first_success"),
            F.count_if(before).alias("failures_before"))
    return elevation.without_zero_signs(profile)


def measurements_to_filled_days(spark: SparkSession, folder: str) -> DataFrame:
    return pipelines.measurements_to_filled_days(spark, folder)


# --- readings ------------------------------------------------------------------

def decode_locations(spark: SparkSession, folder: str) -> DataFrame:
    decoded = with_point(tables.measurements(spark, folder).select("id", "location"))
    return decoded.select("id", "latitude", "longitude", "srid", F.col("location_valid").alias("valid"))


def measurements_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected readings with their reason; one pass writes them and, unchanged, all others to a table."""
    judged = readings.with_quarantine_reason(tables.measurements(spark, folder))
    return files.write_judged(judged, fresh_path(spark, "judged_readings"))[1].select("id", "device_id", "reason")


def reading_dedup(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_path(spark, "readings_dedup")
    readings.first_upload_per_id(tables.measurements(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings.duplicate_report(tables.measurements(spark, folder))


def location_encoding_profile(spark: SparkSession, folder: str) -> DataFrame:
    return readings.location_profile(tables.measurements(spark, folder))


def unit_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return readings.unit_inventory(tables.measurements(spark, folder))


def device_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return readings.device_activity(tables.measurements(spark, folder))


def multi_unit_device_days(spark: SparkSession, folder: str) -> DataFrame:
    return readings.multi_unit_days(tables.measurements(spark, folder))


def late_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return readings.late_uploads(tables.measurements(spark, folder))


def out_of_span_readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings.out_of_span(tables.measurements(spark, folder))


def top_devices_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return readings.top_devices_monthly(tables.measurements(spark, folder))


def monthly_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return readings.monthly_value_percentiles(tables.measurements(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return readings.approx_value_quantiles(tables.measurements(spark, folder))


def approx_distinct_devices_daily(spark: SparkSession, folder: str) -> DataFrame:
    return readings.approx_distinct_devices_daily(tables.measurements(spark, folder))


def grid_monthly_average(spark: SparkSession, folder: str) -> DataFrame:
    return readings.grid_monthly_average(tables.measurements(spark, folder))


def hourly_tumbling_average(spark: SparkSession, folder: str) -> DataFrame:
    return readings.hourly_average(tables.measurements(spark, folder))


def weekly_sliding_average(spark: SparkSession, folder: str) -> DataFrame:
    return readings.weekly_sliding_average(tables.measurements(spark, folder))


def device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return readings.device_sessions(tables.measurements(spark, folder))


def streaming_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings.late_stream_rows(tables.measurements(spark, folder))


def daily_average_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Daily averages of readings that arrive within three days of the stream's progress.

    Each reading's watermark (three days before the latest plausible capture
    time among the readings uploaded before it) comes from a bucketed prefix
    scan in upload order; late readings and readings without an upload time
    are dropped before averaging.  A reading without a capture time is never late.
    """
    marked = readings.stream_watermarks(tables.measurements(spark, folder))
    return extract.daily_average(extract.extractable(readings.on_time_rows(marked)))


def site_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each device-day position with the site it belongs to (chains of steps of at most 20 m)."""
    from radtrack.operators.sites import site_clusters as clusters
    return clusters(spark, tables.device_days(spark, folder))


def site_dwell_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: first and last day, days present, rows and positions, for fixed-station upkeep."""
    from radtrack.operators.sites import site_dwell
    return site_dwell(spark, tables.device_days(spark, folder))


def unresolved_height_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Heights for coordinates nobody resolved, estimated from resolved coordinates nearby."""
    from radtrack.operators.height_model import estimate_unresolved
    return estimate_unresolved(tables.device_days(spark, folder), tables.elevation_cache(spark, folder),
                               tables.elevation_replies(spark, folder))


# --- levels ----------------------------------------------------------------------

def elevated_level_days(spark: SparkSession, folder: str) -> DataFrame:
    """Device-days with an unusual rise over the sensor's recent level at the same place."""
    return levels.elevated_days(tables.device_days(spark, folder))


def colocated_sensor_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of sensors that stood side by side, to find units that read too high or too low."""
    return levels.colocated_ratios(tables.device_days(spark, folder))


def radiation_trend_map(spark: SparkSession, folder: str) -> DataFrame:
    """How fast levels fall or rise in each 0.1-degree cell."""
    return levels.trend_map(tables.measurements(spark, folder))
