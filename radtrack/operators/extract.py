"""Extract stage: raw readings to daily averages, one text chunk per date range.

Readings are sliced into consecutive date ranges of ``days`` days from an
origin.  Ranges share their end midnights, so a reading taken exactly at a
shared midnight belongs to two ranges, as the extract has always counted it.
Each range is reduced to one row per device, unit, location, unrounded height
and day with the mean of the values, and written as CSV text.

All work is column expressions and one partially aggregated ``groupBy``:
the per-range slicing is an ``explode`` of at most two range numbers per
reading, so no driver-side loop over ranges is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radtrack.functions.text import empty_if_null, two_decimals
from radtrack.sources.tables import nan_to_null

# Extract defaults: ranges of 180 days counted from 2010-01-01.
ORIGIN = dt.date(2010, 1, 1)
RANGE_DAYS = 180

DAILY_KEYS = ["device_id", "unit", "location", "height", "measurement_day"]


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def extractable(df: DataFrame) -> DataFrame:
    """Readings the extract can use: a device id or a height (NaN counts as missing)."""
    height = F.col("height")
    return df.where(F.col("device_id").isNotNull() | (height.isNotNull() & ~F.isnan(height)))


def time_range_filter(df: DataFrame, start_day, end_day) -> DataFrame:
    """Readings from ``start_day`` 00:00 up to and including ``end_day`` 00:00.

    Both bounds are literals on the raw column, so the filter reaches the
    parquet scan as pushed predicates.
    """
    start = dt.datetime.combine(_as_date(start_day), dt.time())
    end = dt.datetime.combine(_as_date(end_day), dt.time())
    ts = F.col("captured_at")
    return df.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts <= F.lit(end).cast("timestamp_ntz")))


def range_label(start: Column, end: Column) -> Column:
    """``YYYY-MM-DD_to_YYYY-MM-DD`` label of a range."""
    return F.concat(F.date_format(start, "yyyy-MM-dd"), F.lit("_to_"), F.date_format(end, "yyyy-MM-dd"))


def time_chunks(
    df: DataFrame,
    origin=ORIGIN,
    days: int = RANGE_DAYS,
    as_of=None,
    ts: str = "captured_at",
    inclusive_end: bool = True,
) -> DataFrame:
    """Add ``chunk``, ``range_start`` and ``range_end`` for every range holding the reading.

    Range ``k`` runs from midnight ``origin + days*k`` to midnight
    ``origin + days*(k+1)``.  With ``inclusive_end`` (the extract's rule) a
    reading at a shared midnight is emitted once for each of its two ranges.
    Only ranges with ``k >= 0`` that start before ``as_of`` exist; readings in
    no existing range, or with a null time, are dropped.
    """
    origin_d = _as_date(origin)
    day = F.to_date(F.col(ts))
    offset = F.datediff(day, F.lit(origin_d))
    k = F.floor(offset / F.lit(days)).cast("int")
    at_boundary = (
        (F.col(ts) == day.cast("timestamp_ntz")) & (F.pmod(offset, F.lit(days)) == 0) & F.lit(inclusive_end)
    )
    candidates = F.when(at_boundary, F.array(k - 1, k)).otherwise(F.array(k))
    out = df.where(F.col(ts).isNotNull() & (F.col(ts) >= F.lit(dt.datetime.combine(origin_d, dt.time())).cast("timestamp_ntz")))
    out = out.withColumn("__k", F.explode(candidates))
    start = F.date_add(F.lit(origin_d), F.col("__k") * days)
    out = out.withColumn("range_start", start).withColumn("range_end", F.date_add(F.col("range_start"), days))
    keep = F.col("__k") >= 0
    if as_of is not None:
        keep = keep & (F.col("range_start") < F.lit(_as_date(as_of)))
    return out.where(keep).drop("__k").withColumn("chunk", range_label(F.col("range_start"), F.col("range_end")))


def boundary_readings(df: DataFrame, origin=ORIGIN, days: int = RANGE_DAYS, as_of=None) -> DataFrame:
    """Readings exactly at a midnight two existing ranges share, with both range labels."""
    origin_d = _as_date(origin)
    day = F.to_date(F.col("captured_at"))
    offset = F.datediff(day, F.lit(origin_d))
    k = F.floor(offset / F.lit(days)).cast("int")
    out = df.where(
        (F.col("captured_at") == day.cast("timestamp_ntz")) & (offset > 0) & (F.pmod(offset, F.lit(days)) == 0)
    )
    later_start = F.date_add(F.lit(origin_d), k * days)
    if as_of is not None:
        out = out.where(later_start < F.lit(_as_date(as_of)))
    earlier_start = F.date_add(F.lit(origin_d), (k - 1) * days)
    return out.select(
        "id", "device_id", "captured_at",
        range_label(earlier_start, later_start).alias("earlier_chunk"),
        range_label(later_start, F.date_add(later_start, days)).alias("later_chunk"),
    )


def daily_average(df: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Mean value per device, unit, location, unrounded height and day.

    NaN heights and values count as NULL; NULL forms its own group in every
    key.  ``avg`` and ``count`` aggregate partially on the map side, so a
    device holding a large share of the readings ships one partial row per
    task and group, not its raw readings.
    """
    keys = list(extra_keys or []) + [k if k != "height" else "__height" for k in DAILY_KEYS]
    clean = nan_to_null(df, "height", "value").withColumn("measurement_day", F.to_date("captured_at")) \
        .withColumn("__height", F.col("height"))
    # Grouping treats -0.0 and 0.0 as one height; the output keeps the readings' own value.
    out = clean.groupBy(*keys).agg(
        F.min("height").alias("height"),
        F.avg("value").alias("average_value"),
        F.count(F.lit(1)).alias("readings"),
        F.count("value").alias("valued"),
    )
    return out.select(*(list(extra_keys or []) + DAILY_KEYS), "average_value", "readings", "valued")


def daily_sums(df: DataFrame) -> DataFrame:
    """The groups of ``daily_average`` with the sum of their values, so that several parts can be put together."""
    clean = nan_to_null(df, "height", "value").withColumn("measurement_day", F.to_date("captured_at"))
    return _summed(clean, F.sum("value"), F.count(F.lit(1)), F.count("value"))


def average_of_sums(parts: DataFrame) -> DataFrame:
    """``daily_average`` of all readings that went into parts of ``daily_sums``."""
    return _summed(parts, F.sum("total"), F.sum("readings"), F.sum("valued")).select(
        *DAILY_KEYS, F.try_divide("total", "valued").alias("average_value"), "readings", "valued")


def _summed(df: DataFrame, total: Column, readings: Column, valued: Column) -> DataFrame:
    keys = [k if k != "height" else "__height" for k in DAILY_KEYS]
    return df.withColumn("__height", F.col("height")).groupBy(*keys).agg(
        F.min("height").alias("height"), total.alias("total"), readings.alias("readings"), valued.alias("valued")) \
        .select(*DAILY_KEYS, "total", "readings", "valued")


def export_text(df: DataFrame, value: str = "value") -> DataFrame:
    """Text form of readings as the extract writes them.

    Integer ids, two-decimal height and value (``%.2f``: the exact binary
    value rounded half to even), ISO day, unit and location unchanged; NULL
    and NaN become the empty string.
    """
    return df.select(
        "id",
        empty_if_null(F.col("device_id")).alias("device_id"),
        empty_if_null(F.col("unit")).alias("unit"),
        empty_if_null(F.col("location")).alias("location"),
        F.coalesce(two_decimals(F.col("height")), F.lit("")).alias("height"),
        F.coalesce(F.date_format(F.to_date("captured_at"), "yyyy-MM-dd"), F.lit("")).alias("measurement_day"),
        F.coalesce(two_decimals(F.col(value)), F.lit("")).alias("value"),
    )


def daily_chunk_rows(measurements: DataFrame, origin=ORIGIN, days: int = RANGE_DAYS, as_of=None) -> DataFrame:
    """The extract's output rows: daily averages per range, as text.

    Columns: chunk, device_id, unit, location, height, measurement_day,
    average_value, all strings (the CSV fields).  The range becomes one more
    grouping key, so a shared-midnight reading weighs in both its ranges.
    """
    if as_of is None:
        as_of = dt.date.today()
    rows = time_chunks(extractable(nan_to_null(measurements, "height", "value")), origin, days, as_of)
    daily = daily_average(rows.select("chunk", "device_id", "unit", "location", "height", "captured_at", "value"),
                          extra_keys=["chunk"])
    return daily.select(
        "chunk",
        empty_if_null(F.col("device_id")).alias("device_id"),
        empty_if_null(F.col("unit")).alias("unit"),
        empty_if_null(F.col("location")).alias("location"),
        F.coalesce(two_decimals(F.col("height")), F.lit("")).alias("height"),
        F.date_format("measurement_day", "yyyy-MM-dd").alias("measurement_day"),
        F.coalesce(two_decimals(F.col("average_value")), F.lit("")).alias("average_value"),
    )
