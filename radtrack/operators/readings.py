"""Checks and reports over raw readings.

Validation (quarantine with a reason), repeated readings (duplicates and
deduplication), encodings and units in use, capture-time problems, and
per-device, per-month or per-cell summaries.  Every report is a grouped
aggregate whose partial step runs on the map side, so a device holding a
large share of the readings is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radtrack.functions.wkb import rows_where, with_point
from radtrack.operators.extract import ORIGIN

ORIGIN_TS = dt.datetime.combine(ORIGIN, dt.time())
READING_COLUMNS = ["id", "device_id", "unit", "location", "height", "captured_at", "value", "uploaded_at"]
# Order among rows tied on upload time: the reading's own fields, NULLs first.
TIE_ORDER = ["captured_at", "device_id", "unit", "location", "height", "value"]


def _origin() -> Column:
    return F.lit(ORIGIN_TS).cast("timestamp_ntz")


def micros(c: str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp (the session zone is UTC)."""
    return F.unix_micros(F.col(c).cast("timestamp"))


def has_value(c: str = "value") -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def with_quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first reason a reading cannot be used, or NULL.

    In order: no device and no height; captured before the extract origin;
    no device; location not a decodable point.
    """
    no_height = F.col("height").isNull() | F.isnan("height")
    no_device = F.col("device_id").isNull()
    decoded = with_point(df.withColumnRenamed("location", "__location"), "__location")
    reason = (
        F.when(no_device & no_height, F.lit("no_device_no_height"))
        .when(F.col("captured_at") < _origin(), F.lit("before_origin"))
        .when(no_device, F.lit("no_device"))
        .when(~F.col("location_valid"), F.lit("bad_location"))
    )
    return decoded.withColumn("reason", reason).select(
        *[F.col("__location").alias(c) if c == "location" else F.col(c) for c in df.columns], "reason")


def usable(df: DataFrame) -> DataFrame:
    """Readings without a quarantine reason, columns unchanged.

    Selects through ``rows_where``: a plain ``where`` on the reason would be
    pushed below the point decode and inline all of it.
    """
    flagged = with_quarantine_reason(df).withColumn("__ok", F.col("reason").isNull())
    return rows_where(flagged, "__ok").select(*df.columns)


def first_upload_per_id(df: DataFrame) -> DataFrame:
    """One row per reading id: the earliest upload, NULL upload last, ties by the reading's fields.

    Implemented as ``min`` over a struct whose fields sort in the wanted
    order, which aggregates partially; no per-id window or sort is needed.
    """
    key = F.struct(F.col("uploaded_at").isNull().alias("__late"), "uploaded_at", *TIE_ORDER)
    picked = df.groupBy("id").agg(F.min(key).alias("__k"))
    return picked.select("id", *[F.col(f"__k.{c}").alias(c) for c in READING_COLUMNS if c != "id"])


def duplicate_report(df: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """Reading ids on two or more rows: copies, distinct versions, versions ignoring upload time."""
    values = [c for c in READING_COLUMNS if c not in ("id", "uploaded_at")]
    # One shuffle by id serves all three groupings, which compare NaN equal to NaN and NULL equal to NULL.
    # A task holds its readings in all of them at once, so the number of tasks follows the number of readings.
    tasks = math.ceil(df.count() / rows_per_task) or 1
    per_version = df.repartition(tasks, "id").groupBy("id", *values, "uploaded_at").agg(F.count(F.lit(1)).alias("copies"))
    per_value = per_version.groupBy("id", *values).agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"),
        F.min("uploaded_at").alias("first_upload"), F.max("uploaded_at").alias("last_upload"))
    return per_value.groupBy("id").agg(
        F.sum("copies").alias("copies"), F.sum("versions").alias("versions"),
        F.count(F.lit(1)).alias("value_versions"),
        F.min("first_upload").alias("first_upload"), F.max("last_upload").alias("last_upload"),
    ).where(F.col("copies") >= 2)


def letter_case(c: Column) -> Column:
    upper = c.rlike("[A-F]")
    lower = c.rlike("[a-f]")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(upper & lower, F.lit("mixed")).when(upper, F.lit("upper"))
            .when(lower, F.lit("lower")).otherwise(F.lit("none")))


def location_profile(df: DataFrame) -> DataFrame:
    """Counts of readings and devices per location encoding class."""
    classed = with_point(df.select("location", "device_id")).select(
        F.col("location_valid").alias("valid"), "byte_order", "has_srid", "has_z",
        letter_case(F.col("location")).alias("letter_case"), "device_id")
    return classed.groupBy("valid", "byte_order", "has_srid", "has_z", "letter_case").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("device_id").alias("devices"))


def unit_inventory(df: DataFrame) -> DataFrame:
    return df.groupBy("unit").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("device_id").alias("devices"),
        F.min("captured_at").alias("first_captured"),
        F.max("captured_at").alias("last_captured"),
        F.count_if(has_value()).alias("valued"),
    )


def device_activity(df: DataFrame) -> DataFrame:
    return df.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct(F.to_date("captured_at")).alias("days"),
        F.min("captured_at").alias("first_captured"),
        F.max("captured_at").alias("last_captured"),
        F.count_distinct("unit").alias("units"),
        F.count_if(has_value()).alias("valued"),
    )


def multi_unit_days(df: DataFrame) -> DataFrame:
    """Device-days whose readings carry two or more distinct unit texts."""
    per_unit = df.where(F.col("device_id").isNotNull() & F.col("unit").isNotNull()) \
        .withColumn("measurement_day", F.to_date("captured_at")) \
        .groupBy("device_id", "measurement_day", "unit").agg(F.count(F.lit(1)).alias("__n"))
    return per_unit.groupBy("device_id", "measurement_day").agg(
        F.count(F.lit(1)).alias("unit_count"),
        F.sort_array(F.collect_list("unit")).alias("unit_list"),
        F.sum("__n").alias("readings"),
    ).where(F.col("unit_count") >= 2)


def late_uploads(df: DataFrame, max_lag_days: int = 7) -> DataFrame:
    lag = F.floor((micros("uploaded_at") - micros("captured_at")) / 1_000_000)
    return df.where(F.col("captured_at").isNotNull() & F.col("uploaded_at").isNotNull()) \
        .withColumn("lag_seconds", lag.cast("long")) \
        .where(F.col("uploaded_at") > F.col("captured_at") + F.expr(f"INTERVAL {int(max_lag_days)} DAYS")) \
        .select("id", "device_id", "captured_at", "uploaded_at", "lag_seconds")


def out_of_span(df: DataFrame) -> DataFrame:
    problem = (F.when(F.col("captured_at") < _origin(), F.lit("before_origin"))
               .when(F.col("uploaded_at") < F.col("captured_at"), F.lit("after_upload")))
    return df.withColumn("problem", problem).where(F.col("problem").isNotNull()) \
        .select("id", "device_id", "captured_at", "uploaded_at", "problem")


def month_of(ts: str) -> Column:
    return F.trunc(F.to_date(F.col(ts)), "month")


def top_devices_monthly(df: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` devices by readings per month; the window holds one row per device and month."""
    counts = df.where(F.col("device_id").isNotNull() & (F.col("captured_at") >= _origin())) \
        .groupBy(month_of("captured_at").alias("month"), "device_id").agg(F.count(F.lit(1)).alias("readings"))
    w = Window.partitionBy("month").orderBy(F.col("readings").desc(), F.col("device_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top) \
        .select("month", "rank", "device_id", "readings")


def exact_percentiles(df: DataFrame, keys: list[str], value: str, qs: list[float]) -> DataFrame:
    """Exact interpolated percentiles per group, computed from value counts.

    Values are first counted per group and value (a partial aggregate), and
    ``percentile`` then weighs each distinct value by its count, so a group's
    buffer holds its distinct values rather than every reading.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    return counted.groupBy(*keys).agg(
        F.expr(f"percentile({value}, array({', '.join(map(str, qs))}), __n)").alias("__p"),
        F.sum("__n").alias("n"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def monthly_value_percentiles(df: DataFrame) -> DataFrame:
    usable = df.where(F.col("device_id").isNotNull() & F.col("captured_at").isNotNull() & has_value()) \
        .withColumn("month", month_of("captured_at"))
    p = exact_percentiles(usable, ["device_id", "month"], "value", [0.5, 0.9])
    return p.select("device_id", "month", "n", F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p90"),
                    "min_value", "max_value")


def approx_value_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per unit and month with a bounded-size sketch per group."""
    usable = df.where(F.col("captured_at").isNotNull() & has_value()).withColumn("month", month_of("captured_at"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return usable.groupBy("unit", "month").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "unit", "month", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"))


def approx_distinct_devices_daily(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Readings and an HLL estimate of distinct devices per day.

    The sketch keeps exact coupons while a day has few devices, so small
    counts are exact; sketches merge, so days can be rolled up further.
    """
    usable = df.where(F.col("captured_at").isNotNull()).withColumn("measurement_day", F.to_date("captured_at"))
    agg = usable.groupBy("measurement_day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_agg("device_id", lg_k).alias("__s"),
    )
    return agg.select("measurement_day", "readings",
                      F.coalesce(F.hll_sketch_estimate("__s"), F.lit(0)).cast("double").alias("approx_devices"))


def grid_monthly_average(df: DataFrame, unit: str = "cpm", cell_deg: float = 0.1) -> DataFrame:
    """Count-rate readings per 0.1-degree cell and month."""
    usable = df.where((F.col("unit") == unit) & has_value()).select("location", "captured_at", "device_id", "value")
    cells = rows_where(with_point(usable), "location_valid")
    scale = 1.0 / cell_deg
    cells = cells.select(
        F.floor(F.col("latitude") * scale).cast("int").alias("lat_index"),
        F.floor(F.col("longitude") * scale).cast("int").alias("lon_index"),
        month_of("captured_at").alias("month"), "device_id", "value")
    return cells.groupBy("lat_index", "lon_index", "month").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("device_id").alias("devices"),
        F.avg("value").alias("mean_value"), F.max("value").alias("max_value"))


def hourly_average(df: DataFrame) -> DataFrame:
    """Per device and clock hour: readings, valued readings, mean and maximum value."""
    usable = df.where(F.col("device_id").isNotNull() & F.col("captured_at").isNotNull())
    v = F.when(has_value(), F.col("value"))
    agg = usable.groupBy("device_id", F.window("captured_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(v).alias("valued"),
        F.avg(v).alias("mean_value"), F.max(v).alias("max_value"))
    return agg.select("device_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "readings", "valued", "mean_value", "max_value")


def weekly_sliding_average(df: DataFrame) -> DataFrame:
    """Per device, 7-day windows starting at every midnight; each reading lies in seven.

    Readings are summed per device and day first, so only days are spread over windows.
    """
    usable = df.where(F.col("device_id").isNotNull() & F.col("captured_at").isNotNull())
    v = F.when(has_value(), F.col("value"))
    daily = usable.groupBy("device_id", F.to_date("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(v).alias("valued"), F.sum(v).alias("total"))
    first_days = F.explode(F.sequence(F.date_sub("day", 6), F.col("day"))).alias("first_day")
    return daily.select("device_id", "readings", "valued", "total", first_days).groupBy(
        "device_id", F.col("first_day").cast("timestamp_ntz").alias("window_start")).agg(
        F.sum("readings").alias("readings"), F.sum("valued").alias("valued"),
        F.try_divide(F.sum("total"), F.sum("valued")).alias("mean_value"))


def device_sessions(df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Recording sessions per device, split where readings are more than ``gap_minutes`` apart.

    Two passes keep every window small even for a device holding a large
    share of the readings: sessions are first found within each clock hour
    of a device (window per device and hour), then the hour-local sessions,
    at most a few per hour, are chained per device.
    """
    gap = gap_minutes * 60 * 1_000_000
    usable = df.where(F.col("device_id").isNotNull() & F.col("captured_at").isNotNull()) \
        .select("device_id", "captured_at", has_value().alias("__valued")) \
        .withColumn("__hour", F.date_trunc("hour", F.col("captured_at")).cast("timestamp_ntz"))
    w1 = Window.partitionBy("device_id", "__hour").orderBy("captured_at")
    starts = usable.withColumn("__new", F.coalesce(micros("captured_at") - F.lag(micros("captured_at")).over(w1) > gap,
                                                   F.lit(True)).cast("int"))
    starts = starts.withColumn("__local", F.sum("__new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    local = starts.groupBy("device_id", "__hour", "__local").agg(
        F.min("captured_at").alias("s"), F.max("captured_at").alias("e"),
        F.count(F.lit(1)).alias("readings"), F.count_if("__valued").alias("valued"))
    w2 = Window.partitionBy("device_id").orderBy("s")
    chained = local.withColumn(
        "__new", F.coalesce(micros("s") - F.lag(micros("e")).over(w2) > gap,
                            F.lit(True)).cast("int"))
    chained = chained.withColumn("__sid", F.sum("__new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.groupBy("device_id", "__sid").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"),
        F.sum("readings").alias("readings"), F.sum("valued").alias("valued")).drop("__sid")


def progress_time() -> Column:
    """The capture time of readings that advance the stream: on or after the origin, not after their own upload."""
    counts = (F.col("captured_at") >= _origin()) & (F.col("captured_at") <= F.col("uploaded_at"))
    return F.when(counts, F.col("captured_at"))


def stream_watermarks(df: DataFrame, lateness_days: int = 3, latest: dt.datetime | None = None) -> DataFrame:
    """Each row's watermark in upload order: ``lateness_days`` before the largest earlier capture time.

    ``latest`` is the largest capture time before the first row, if any.  Only rows captured on or after the origin and not after their own upload
    advance it.  The running maximum is a bucketed prefix scan: rows are
    grouped by upload hour, each hour's maximum is carried forward over the
    (small) table of hours, and within an hour a window adds the rows before.
    Rows with a NULL upload time get a NULL watermark.
    """
    judged = df.where(F.col("uploaded_at").isNotNull())
    staged = judged.withColumn("__c", progress_time()) \
        .withColumn("__b", F.date_trunc("hour", F.col("uploaded_at")).cast("timestamp_ntz"))
    per_bucket = staged.groupBy("__b").agg(F.max("__c").alias("__bmax"))
    wb = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("__carry", F.max("__bmax").over(wb)).select("__b", "__carry")
    w = Window.partitionBy("__b").orderBy("uploaded_at", "id").rowsBetween(Window.unboundedPreceding, -1)
    inside = staged.withColumn("__in", F.max("__c").over(w))
    joined = inside.join(carry, "__b", "left")
    top = F.greatest(F.col("__in"), F.col("__carry"), F.lit(latest).cast("timestamp_ntz"))
    return joined.withColumn("watermark", top - F.expr(f"INTERVAL {int(lateness_days)} DAYS")) \
        .drop("__b", "__c", "__in", "__carry")


def on_time_rows(marked: DataFrame) -> DataFrame:
    """Rows of ``stream_watermarks`` that aren't late; a reading without a capture time never is."""
    return marked.where(~F.coalesce(F.col("captured_at") < F.col("watermark"), F.lit(False)))


def late_rows(marked: DataFrame) -> DataFrame:
    """Late rows of ``stream_watermarks`` with their watermark and the whole days they lie before it."""
    late = marked.where(F.col("captured_at") < F.col("watermark"))
    lag_days = F.floor((micros("watermark") - micros("captured_at")) / 86_400_000_000).cast("long")
    return late.select("id", "device_id", "captured_at", "uploaded_at", "watermark", lag_days.alias("lag_days"))


def late_stream_rows(df: DataFrame, lateness_days: int = 3) -> DataFrame:
    return late_rows(stream_watermarks(df, lateness_days))
