"""Radiation levels compared: with a sensor's own past, with sensors beside it, and over the years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radtrack.functions.wkb import rows_where
from radtrack.functions.wkb import with_point as with_decoded_point
from radtrack.operators import readings
from radtrack.operators.proximity import near_pairs, surface_m, with_point

SAME_PLACE_M = 20.0
BASELINE_DAYS = 28
FEWEST_BASELINE_ROWS = 7
UNUSUAL = 5.0
# Days of one device that a task looks at together.
BLOCK_DAYS = 364
FEWEST_MONTHS = 12


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def _median(values: Column) -> Column:
    """Median of a sorted array, NULL if it is empty; of an even number, the mean of the middle two."""
    n = F.size(values)
    middle = lambda shift: F.try_element_at(values, F.floor((n + shift) / 2).cast("int"))
    return F.when(n > 0, (middle(1) + middle(2)) / 2)


def elevated_days(device_days: DataFrame, within_m: float = SAME_PLACE_M, days: int = BASELINE_DAYS,
                  fewest: int = FEWEST_BASELINE_ROWS, unusual: float = UNUSUAL) -> DataFrame:
    """Each device-day's level beside the same device's levels at the same place in the ``days`` days before.

    The baseline is the median of those levels; a level is elevated if it lies
    more than ``unusual`` median deviations above it.  With fewer than
    ``fewest`` levels there is no baseline.  Exact copies of a row count once;
    rows without position or finite level are left out.

    A device's days are cut into blocks of ``BLOCK_DAYS``, and each block also
    gets the last days of the one before.  So the window of a device that has
    reported very often is spread over tasks.
    """
    judged = with_point(device_days.distinct().where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & _finite("average_value")))
    number = F.unix_date("measurement_day")
    own = F.floor(number / BLOCK_DAYS)
    shown = judged.select("device_id", "measurement_day", "unit", "average_value", "__point", number.alias("__day"), own.alias("__own"),
                          F.explode(F.array_distinct(F.array(own, F.floor((number + days) / BLOCK_DAYS)))).alias("__block"))
    w = Window.partitionBy("device_id", "unit", "__block").orderBy("__day").rangeBetween(-days, -1)
    recent = shown.withColumn("__recent", F.collect_list(F.struct("__point", "average_value")).over(w)) \
        .where(F.col("__block") == F.col("__own"))
    near = F.filter("__recent", lambda r: surface_m(r["__point"], F.col("__point")) <= within_m)
    levels = recent.withColumn("__levels", F.sort_array(F.transform(near, lambda r: r["average_value"])))
    enough = F.size("__levels") >= fewest
    based = levels.withColumn("baseline_median", F.when(enough, _median(F.col("__levels"))))
    apart = based.withColumn("__apart", F.sort_array(F.transform("__levels", lambda x: F.abs(x - F.col("baseline_median")))))
    return apart.withColumn("baseline_mad", F.when(enough, _median(F.col("__apart")))).select(
        "device_id", "measurement_day", "unit", "average_value", F.size("__levels").cast("long").alias("baseline_rows"),
        "baseline_median", "baseline_mad",
        (F.col("average_value") > F.col("baseline_median") + unusual * F.col("baseline_mad")).alias("elevated"))


def colocated_ratios(device_days: DataFrame, within_m: float = SAME_PLACE_M) -> DataFrame:
    """For every two devices that stood at one place on one day: how the levels they measured there compare.

    ``median_ratio`` is the median of the first device's level divided by the
    second's, over all days and rows in which they were at most ``within_m``
    metres apart.  Only positive levels in the same unit are compared, and exact
    copies of a row count once.
    """
    used = device_days.distinct().where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("unit").isNotNull()
        & _finite("average_value") & (F.col("average_value") > 0)) \
        .select("device_id", "measurement_day", "unit", "latitude", "longitude", "average_value")
    pairs = near_pairs(used, within_m, differ="device_id", same=["measurement_day", "unit"])
    # Two devices seldom match twice on a day, so matches are shuffled as they are, once, and then summarised.
    return pairs.select(
        F.col("a.device_id").alias("device_a"), F.col("b.device_id").alias("device_b"), F.col("a.unit").alias("unit"),
        F.col("a.measurement_day").alias("day"), (F.col("a.average_value") / F.col("b.average_value")).alias("ratio")) \
        .repartition("device_a", "device_b", "unit").groupBy("device_a", "device_b", "unit").agg(
            F.count(F.lit(1)).alias("matches"), F.size(F.collect_set("day")).cast("long").alias("days"), F.min("day").alias("first_day"),
            F.max("day").alias("last_day"), F.median("ratio").alias("median_ratio"))


def trend_map(measurements: DataFrame, unit: str = "cpm", fewest: int = FEWEST_MONTHS) -> DataFrame:
    """How levels develop in each 0.1-degree cell: a line fitted to the logarithm of its monthly medians.

    ``yearly_factor`` is what a level is multiplied by each year.  Months weigh
    equally, so a station that reports more often has no more say.  Cells with
    fewer than ``fewest`` months are left out, as are readings that can't have
    been taken when they say.
    """
    upload = F.col("uploaded_at").isNull() | (F.col("captured_at") <= F.col("uploaded_at"))
    used = measurements.where((F.col("unit") == unit) & _finite("value") & (F.col("value") > 0) & upload
                              & (F.col("captured_at") >= F.lit(readings.ORIGIN_TS).cast("timestamp_ntz")))
    placed = rows_where(with_decoded_point(used.select("location", "captured_at", "value")), "location_valid").select(
        F.floor(F.col("latitude") * 10).cast("int").alias("lat_index"), F.floor(F.col("longitude") * 10).cast("int").alias("lon_index"),
        readings.month_of("captured_at").alias("month"), "value")
    monthly = readings.exact_percentiles(placed, ["lat_index", "lon_index", "month"], "value", [0.5])
    number = lambda month: 12 * (F.year(month) - readings.ORIGIN_TS.year) + F.month(month) - readings.ORIGIN_TS.month
    level, at = F.ln(F.col("__p")[0]), number("month").cast("double")
    lines = monthly.groupBy("lat_index", "lon_index").agg(
        F.count(F.lit(1)).alias("months"), F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.regr_slope(level, at).alias("__slope"), F.regr_intercept(level, at).alias("__start")).where(F.col("months") >= fewest)
    fitted = lambda month: F.exp(F.col("__start") + F.col("__slope") * number(month))
    return lines.select("lat_index", "lon_index", "months", "first_month", "last_month", fitted("first_month").alias("first_level"),
                        fitted("last_month").alias("last_level"), F.exp(12 * F.col("__slope")).alias("yearly_factor"))
