"""Movement stage: daily-average rows to one labelled row per device and day.

Steps, all DataFrame operations:

1. type the chunk text (missing tokens to NULL, float-looking ids truncated);
2. decode each row's hex point; rows with an undecodable location are set
   aside with a reason instead of aborting the run;
3. summarise per device and day: smallest unit, exact medians of latitude,
   longitude and height, mean of the daily averages;
4. per device in day order, compare each row with the previous one: Moving
   when the WGS-84 geodesic step exceeds 20 m or the height change exceeds
   5 m, the first row Stationary;
5. smooth one-row flickers left to right, each row seeing its predecessor's
   already smoothed label.

Step 5 is sequential as stated, but has an exact closed form: call row ``i``
*marked* when its raw neighbours agree with each other and differ from it.
Unmarked rows keep their label.  In a run of consecutive marked rows the 1st,
3rd, 5th ... take the label of the row before them and the others keep
theirs.  That needs only ``lag``, ``lead`` and a running ``max`` over one
per-device window, so it runs in the JVM with any number of labels.

Windows are partitioned by device and hold one row per device-day, so their
size grows with the number of days a device reported, not with its readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from radtrack.functions import geodesy
from radtrack.functions.text import parse_day, parse_device_id, parse_double, present
from radtrack.functions.wkb import rows_where, with_point

MOVING = "Moving"
STATIONARY = "Stationary"
MOVE_M = 20.0
HEIGHT_M = 5.0

# Order of several rows of one device on one day, after the day itself.
DAY_TIE_ORDER = ["latitude", "longitude", "height", "average_value", "unit", "status"]


def typed_chunk_rows(chunks: DataFrame) -> DataFrame:
    """Chunk rows with typed columns; missing tokens become NULL.

    device_id is a finite number truncated toward zero, height and
    average_value doubles, measurement_day a valid ISO date; text that does
    not parse becomes NULL.  unit, location and source_file keep their text.
    """
    return chunks.select(
        "source_file",
        parse_device_id(F.col("device_id")).alias("device_id"),
        present(F.col("unit")).alias("unit"),
        present(F.col("location")).alias("location"),
        parse_double(F.col("height")).alias("height"),
        parse_day(F.col("measurement_day")).alias("measurement_day"),
        parse_double(F.col("average_value")).alias("average_value"),
    )


def observed_chunk_rows(chunks: DataFrame, counts: Observation) -> DataFrame:
    """``typed_chunk_rows`` that count into ``counts`` while they are computed.

    ``rows`` counts all rows, ``bad_<column>`` the fields that are present but do not parse.
    """
    parsed = {"device_id": parse_device_id, "height": parse_double, "measurement_day": parse_day, "average_value": parse_double}
    staged = chunks.withColumns({f"__{c}": parse(F.col(c)) for c, parse in parsed.items()})
    failed = [F.count_if(present(F.col(c)).isNotNull() & F.col(f"__{c}").isNull()).alias(f"bad_{c}") for c in parsed]
    return staged.observe(counts, F.count(F.lit(1)).alias("rows"), *failed).select(
        "source_file", F.col("__device_id").alias("device_id"), present(F.col("unit")).alias("unit"),
        present(F.col("location")).alias("location"), F.col("__height").alias("height"),
        F.col("__measurement_day").alias("measurement_day"), F.col("__average_value").alias("average_value"))


def valid_device_rows(chunks: DataFrame) -> DataFrame:
    """Chunk rows whose device id is usable, the id as an integer and the rest as text."""
    return (
        chunks.withColumn("device_id", parse_device_id(F.col("device_id")))
        .where(F.col("device_id").isNotNull())
        .select("source_file", "device_id", "unit", "location", "height", "measurement_day", "average_value")
    )


def with_position(df: DataFrame) -> DataFrame:
    """Add latitude, longitude and ``location_valid`` decoded from ``location``."""
    return with_point(df).drop("srid", "byte_order", "has_srid", "has_z")


def judged_chunk_rows(chunks: DataFrame) -> DataFrame:
    """Typed chunk rows with their position and the first ``reason`` that keeps them from becoming device-days.

    ``bad_device``: no usable device id; ``bad_day``: no valid date;
    ``bad_location``: no decodable point; NULL: the row can be used.  ``text``
    holds the fields of unusable rows as they were.
    """
    reason = (
        F.when(F.col("device_id").isNull(), "bad_device")
        .when(F.col("measurement_day").isNull(), "bad_day")
        .when(~F.col("location_valid"), "bad_location")
    )
    typed = typed_chunk_rows(chunks.withColumn("source_file", F.struct(*chunks.columns)))
    return with_position(typed).withColumn("reason", reason) \
        .withColumn("text", F.when(F.col("reason").isNotNull(), F.col("source_file"))).drop("source_file", "location", "location_valid")


def quarantined_chunk_rows(chunks: DataFrame) -> DataFrame:
    """Chunk rows that can't become device-days, text unchanged, with their ``reason``."""
    judged = judged_chunk_rows(chunks).withColumn("__bad", F.col("reason").isNotNull())
    return rows_where(judged, "__bad").select("text.*", "reason")


def split_valid_locations(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a decodable point, the others tagged ``reason='bad_location'``)."""
    decoded = with_position(df)
    good = rows_where(decoded, "location_valid").drop("location_valid")
    bad = rows_where(decoded.withColumn("__bad", ~F.col("location_valid")), "__bad") \
        .drop("__bad", "location_valid", "latitude", "longitude") \
        .withColumn("reason", F.lit("bad_location"))
    return good, bad


def device_day_summary(rows: DataFrame, with_count: bool = False) -> DataFrame:
    """Per device and day: smallest unit, medians of position and height, mean average.

    ``rows`` carries device_id, measurement_day, unit, latitude, longitude,
    height and average_value; rows with a NULL device or day are dropped.
    ``median`` is exact and interpolates even counts; every aggregate skips
    NULLs.  Medians are per column, so the position may be one no row had.
    """
    keyed = rows.where(F.col("device_id").isNotNull() & F.col("measurement_day").isNotNull())
    aggs = [
        F.min("unit").alias("unit"),
        F.median("latitude").alias("latitude"),
        F.median("longitude").alias("longitude"),
        F.median("height").alias("height"),
        F.avg("average_value").alias("average_value"),
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return keyed.groupBy("device_id", "measurement_day").agg(*aggs)


def device_window(order: list[str] | None = None) -> Window:
    cols = ["measurement_day"] + (order or [])
    return Window.partitionBy("device_id").orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def _clean_height(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def with_previous(df: DataFrame, w: Window) -> DataFrame:
    """Previous row's latitude, longitude and height (NaN read as NULL), however far back."""
    return df.withColumns({
        "prev_latitude": F.lag("latitude").over(w),
        "prev_longitude": F.lag("longitude").over(w),
        "prev_height": _clean_height(F.lag("height").over(w)),
    })


def exceeds(move_m: float) -> Column:
    """Whether the step from the previous position is longer than ``move_m`` metres.

    Needs the staged straight-line distance in ``__chord``.  NULL when a
    coordinate is unknown.
    """
    return geodesy.short_geodesic_m(F.col("__chord")) > move_m


def raw_status(df: DataFrame, w: Window, move_m: float = MOVE_M, height_m: float = HEIGHT_M) -> DataFrame:
    """Add prev_*, ``height_difference`` and ``raw_status`` (unsmoothed label)."""
    out = with_previous(df, w).withColumn("__first", F.row_number().over(w) == 1)
    out = out.withColumn("__chord", geodesy.chord_m(F.col("prev_latitude"), F.col("prev_longitude"),
                                                    F.col("latitude"), F.col("longitude")))
    dh = F.abs(_clean_height(F.col("height")) - F.col("prev_height"))
    out = out.withColumn("height_difference", dh)
    moving = F.coalesce(exceeds(move_m), F.lit(False)) | F.coalesce(F.col("height_difference") > height_m, F.lit(False))
    label = F.when(F.col("__first"), F.lit(STATIONARY)).when(moving, F.lit(MOVING)).otherwise(F.lit(STATIONARY))
    return out.withColumn("raw_status", label).drop("__first", "__chord")


def smooth(df: DataFrame, w: Window, raw: str = "raw_status", out: str = "status") -> DataFrame:
    """Left-to-right smoothing of ``raw`` into ``out`` (see the module docstring)."""
    s = F.col(raw)
    prev_s, next_s = F.lag(s).over(w), F.lead(s).over(w)
    marked = F.coalesce((prev_s == next_s) & (s != prev_s), F.lit(False))
    idx = F.row_number().over(w)
    staged = df.withColumns({"__prev": prev_s, "__marked": marked, "__idx": idx})
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("__anchor", F.max(F.when(~F.col("__marked"), F.col("__idx"))).over(running))
    flip = F.col("__marked") & (F.pmod(F.col("__idx") - F.col("__anchor"), F.lit(2)) == 1)
    return staged.withColumn(out, F.when(flip, F.col("__prev")).otherwise(s)) \
        .drop("__prev", "__marked", "__idx", "__anchor")


def label_device_days(days: DataFrame, move_m: float = MOVE_M, height_m: float = HEIGHT_M,
                      order: list[str] | None = None) -> DataFrame:
    """Label summarised device-days Moving or Stationary and smooth the labels."""
    w = device_window(order)
    labelled = smooth(raw_status(days, w, move_m, height_m), w, "raw_status", "status")
    return labelled.select("device_id", "measurement_day", "unit", "latitude", "longitude", "height",
                           "average_value", "status")


def movement_days(rows: DataFrame, move_m: float = MOVE_M, height_m: float = HEIGHT_M) -> DataFrame:
    """Typed daily-average rows (with ``location`` text) to labelled device-days.

    Rows without a device or day are dropped, rows with an undecodable
    location quarantined (see ``split_valid_locations``).
    """
    keyed = rows.where(F.col("device_id").isNotNull() & F.col("measurement_day").isNotNull())
    good, _ = split_valid_locations(keyed)
    return label_device_days(device_day_summary(good), move_m, height_m)


def chunk_movement_days(chunks: DataFrame, move_m: float = MOVE_M, height_m: float = HEIGHT_M) -> DataFrame:
    """Chunk text rows (every row counts, repeats included) to labelled device-days."""
    return movement_days(typed_chunk_rows(chunks), move_m, height_m)


def stored_device_days(df: DataFrame) -> DataFrame:
    """A stored device-day table with exact copies counted once."""
    return df.distinct()


def stored_window() -> Window:
    """Per-device order of a stored device-day table: day, then the tie columns, NULLs first."""
    return device_window(DAY_TIE_ORDER)
