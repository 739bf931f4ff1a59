"""Reports over a stored device-day table, per device in day order.

A stored table may hold exact copies of a row; they count once.  Several
rows of one device on one day go in order of latitude, longitude, height,
average value, unit and status, NULLs first.  All per-device windows share
one specification, so Spark sorts each device's rows once; a device's
window holds one row per reported day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radtrack.functions import geodesy
from radtrack.operators import movement


def _ordered(device_days: DataFrame):
    return movement.stored_device_days(device_days), movement.stored_window()


def previous_position(device_days: DataFrame) -> DataFrame:
    df, w = _ordered(device_days)
    return movement.with_previous(df, w).select(
        "device_id", "measurement_day", "latitude", "longitude", "height",
        "prev_latitude", "prev_longitude", "prev_height")


def with_steps(device_days: DataFrame) -> DataFrame:
    """Deduplicated rows with prev_* columns, ``movement_m`` (0 on a first row) and ``__first``."""
    df, w = _ordered(device_days)
    out = movement.with_previous(df, w).withColumn("__first", F.row_number().over(w) == 1)
    dist = geodesy.geodesic_m(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return out.withColumn("movement_m", F.when(F.col("__first") & known, F.lit(0.0))
                          .when(~F.col("__first"), dist))


def step_distance(device_days: DataFrame) -> DataFrame:
    return with_steps(device_days).select("device_id", "measurement_day", "latitude", "longitude", "movement_m")


def height_change(device_days: DataFrame) -> DataFrame:
    df, w = _ordered(device_days)
    out = movement.with_previous(df, w)
    h = F.when(~F.isnan("height"), F.col("height"))
    return out.select("device_id", "measurement_day", "height",
                      F.abs(h - F.col("prev_height")).alias("height_difference"))


def raw_movement_status(device_days: DataFrame) -> DataFrame:
    df, w = _ordered(device_days)
    return movement.raw_status(df, w).select(
        "device_id", "measurement_day", "latitude", "longitude", "height", "raw_status")


def status_smoothing(device_days: DataFrame) -> DataFrame:
    df, w = _ordered(device_days)
    return movement.smooth(df, w, "status", "smoothed_status").select(
        "device_id", "measurement_day", "status", "smoothed_status")


def status_recheck(device_days: DataFrame) -> DataFrame:
    """Rows whose stored status differs from the label recomputed from positions and heights."""
    df, w = _ordered(device_days)
    relabelled = movement.smooth(movement.raw_status(df, w), w, "raw_status", "recomputed")
    return relabelled.where(F.col("status") != F.col("recomputed")).select(
        "device_id", "measurement_day", "status", "recomputed", F.col("raw_status").alias("raw"))


def device_distance(device_days: DataFrame) -> DataFrame:
    steps = with_steps(device_days).withColumn(
        "__step", F.when(~F.col("__first"), F.col("movement_m")))
    return steps.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("__step"), F.lit(0.0)).alias("total_m"),
        F.max("__step").alias("max_step_m"),
        F.count_if(F.col("status") == movement.MOVING).alias("moving_days"),
        F.min("measurement_day").alias("first_day"),
        F.max("measurement_day").alias("last_day"),
    )


def monthly_moving_share(device_days: DataFrame) -> DataFrame:
    df = movement.stored_device_days(device_days)
    agg = df.groupBy("device_id", F.trunc("measurement_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("status") == movement.MOVING).alias("moving"))
    return agg.withColumn("share", F.col("moving") / F.col("days"))


def status_runs(device_days: DataFrame) -> DataFrame:
    """Maximal runs of equal status per device (gaps between days do not break a run)."""
    df, w = _ordered(device_days)
    change = F.coalesce(F.lag("status").over(w) != F.col("status"), F.lit(True))
    staged = df.withColumn("__new", change.cast("int"))
    staged = staged.withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return staged.groupBy("device_id", "__run").agg(
        F.first("status").alias("status"),
        F.min("measurement_day").alias("run_start"),
        F.max("measurement_day").alias("run_end"),
        F.count(F.lit(1)).alias("rows"),
    ).drop("__run")


def reporting_gaps(device_days: DataFrame) -> DataFrame:
    days = device_days.select("device_id", "measurement_day").distinct()
    w = Window.partitionBy("device_id").orderBy("measurement_day")
    nxt = days.withColumn("next_day", F.lead("measurement_day").over(w))
    gap = F.datediff("next_day", "measurement_day")
    return nxt.where(gap > 1).select("device_id", F.col("measurement_day").alias("last_day"), "next_day",
                                     (gap - 1).cast("int").alias("missing_days"))


def key_conflicts(device_days: DataFrame) -> DataFrame:
    """Device and day pairs held by several rows: rows, distinct versions, distinct statuses."""
    others = [c for c in device_days.columns if c not in ("device_id", "measurement_day")]
    per_version = device_days.groupBy("device_id", "measurement_day", F.struct(*others).alias("__v")) \
        .agg(F.count(F.lit(1)).alias("__n"))
    return per_version.groupBy("device_id", "measurement_day").agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("__v.status").alias("statuses"),
    ).where(F.col("rows") >= 2)
