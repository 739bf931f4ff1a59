"""Height backfill: resolve coordinates to elevations and fill missing heights.

The elevation service is asked once per coordinate, and its replies are
kept as a table (request id, requested coordinate, status, body).  This
module turns replies and an existing cache into a lookup table with exactly
one elevation per coordinate, and joins it onto device-days whose height is
unknown.

* Replies are parsed with Spark's VARIANT functions: ``try_parse_json``
  rejects truncated or non-JSON bodies, and ``schema_of_variant`` tells a
  numeric elevation from text, so ``"12"`` in quotes is not a height.
* "Earliest answer" per coordinate is a ``min`` over a struct that sorts by
  time then tie-breaker; it aggregates partially on the map side, so a
  coordinate asked many times costs one partial row per task.
* Coordinates match as exact doubles: the reply carries the coordinate that
  was requested, never the rounded one the service echoes.
* The backfill join touches only rows with an unknown height, and joins
  them against distinct coordinates first; the lookup side is unique per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORD = ["latitude", "longitude"]
_ZERO = "__zero"
EXACT = [*COORD, _ZERO]
NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_numeric_variant(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")


def _judged(replies: DataFrame) -> DataFrame:
    """Replies with ``__outcome``, ``__elevation`` and ``__n``, the number of results, from status and body."""
    staged = replies.withColumn("__v", F.expr("try_parse_json(body)"))
    is_object = F.coalesce(F.schema_of_variant(F.col("__v")).startswith("OBJECT"), F.lit(False))
    results = F.expr("try_variant_get(__v, '$.results', 'array<variant>')")
    staged = staged.withColumn("__results", F.when(is_object, results))
    first = F.expr("try_variant_get(__results[0], '$.elevation')")
    staged = staged.withColumn("__n", F.size("__results")).withColumn("__e", F.when(F.col("__n") > 0, first))
    numeric = F.coalesce(_is_numeric_variant(F.col("__e")), F.lit(False))
    outcome = (
        F.when(F.col("status_code") != 200, F.lit("http_error"))
        .when(F.col("__results").isNull(), F.lit("bad_body"))
        .when(F.col("__n") == 0, F.lit("empty"))
        .when(~numeric, F.lit("no_elevation"))
        .otherwise(F.lit("ok"))
    )
    return staged.withColumns({
        "__outcome": outcome,
        "__elevation": F.when(numeric & (F.col("status_code") == 200), F.expr("try_variant_get(__e, '$', 'double')")),
        "__n": F.when(F.col("__results").isNotNull(), F.col("__n")).cast("int")})


def reply_outcomes(replies: DataFrame) -> DataFrame:
    """Classify each reply and extract the first result's elevation.

    outcome: ``http_error`` (status not 200), ``bad_body`` (NULL, not a JSON
    object, or no results list), ``empty`` (empty results),
    ``no_elevation`` (first result without a numeric elevation) or ``ok``.
    """
    return _judged(replies).select(
        "request_id", "latitude", "longitude", F.col("__outcome").alias("outcome"), F.col("__elevation").alias("elevation"),
        F.col("__n").alias("result_count"), "requested_at", "status_code")


def with_elevation(answers: DataFrame) -> DataFrame:
    """Add the ``elevation`` that each answer's status and body give, or NULL."""
    return _judged(answers).select(*answers.columns, F.col("__elevation").alias("elevation"))


def usable_replies(replies: DataFrame) -> DataFrame:
    """Replies with status 200 and a numeric first elevation: request_id, coordinate, elevation, requested_at."""
    return reply_outcomes(replies).where(F.col("outcome") == "ok") \
        .select("request_id", "latitude", "longitude", "elevation", "requested_at")


def with_zero_signs(df: DataFrame) -> DataFrame:
    """Add the signs of zero coordinates as a key, since groups and joins take -0.0 and 0.0 as one."""
    negative = lambda c: ((F.col(c) == 0) & F.col(c).cast("string").startswith("-")).cast("int")
    return df.withColumn(_ZERO, negative("latitude") + 2 * negative("longitude"))


def without_zero_signs(df: DataFrame) -> DataFrame:
    """Give grouped coordinates the signs of their zeros back."""
    signed = lambda c, bit: F.when(F.col(_ZERO).bitwiseAND(bit) != 0, -0.0).otherwise(F.col(c))
    return df.withColumns({"latitude": signed("latitude", 1), "longitude": signed("longitude", 2)}).drop(_ZERO)


def elevation_table(replies: DataFrame) -> DataFrame:
    """One row per coordinate with a usable reply: its earliest usable answer.

    Columns: latitude, longitude, elevation, request_id, resolved_at (the
    reply's requested_at) and replies (all replies for the coordinate).
    Ties in time go to the smaller request id.
    """
    parsed = reply_outcomes(replies)
    ok = F.col("outcome") == "ok"
    first = F.min(F.when(ok, F.struct("requested_at", "request_id", "elevation")))
    agg = with_zero_signs(parsed).groupBy(*EXACT).agg(first.alias("__f"), F.count(F.lit(1)).alias("replies"))
    return without_zero_signs(agg.where(F.col("__f").isNotNull())).select(
        *COORD,
        F.col("__f.elevation").alias("elevation"),
        F.col("__f.request_id").alias("request_id"),
        F.col("__f.requested_at").alias("resolved_at"),
        "replies",
    )


def cache_resolved(cache: DataFrame) -> DataFrame:
    """The cache's answer per coordinate: earliest entry with a non-NULL elevation (ties: smaller).

    A ``source`` column is kept if the cache has one.
    """
    more = [c for c in cache.columns if c == "source"]
    first = F.min(F.struct("resolved_at", "elevation", *more))
    known = with_zero_signs(cache.where(F.col("elevation").isNotNull()))
    return without_zero_signs(known.groupBy(*EXACT).agg(first.alias("__f"))).select(
        *COORD, F.col("__f.elevation").alias("elevation"), F.col("__f.resolved_at").alias("resolved_at"), *[F.col(f"__f.{c}").alias(c) for c in more])


def merged_elevations(cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Cache merged with usable replies; a coordinate the cache resolved keeps that answer.

    Columns: latitude, longitude, elevation, resolved_at, source ('cache' or
    'reply').  Rerunning the merge on its own output with the same replies
    returns the same table: every output coordinate is then resolved by the
    cache, and entries that already name their source keep it.
    """
    c = cache_resolved(cache)
    c = c.withColumn("source", F.coalesce("source", F.lit("cache")) if "source" in c.columns else F.lit("cache"))
    r = elevation_table(replies).select(*COORD, "elevation", "resolved_at").withColumn("source", F.lit("reply"))
    fresh = with_zero_signs(r).join(with_zero_signs(c).select(*EXACT), EXACT, "left_anti").select(*r.columns)
    return c.unionByName(fresh)


def missing_height(df: DataFrame) -> Column:
    return F.col("height").isNull() | F.isnan("height")


def missing_height_rows(device_days: DataFrame) -> DataFrame:
    """Device-day rows whose height is unknown (NULL or NaN); NaN returned as NULL."""
    return device_days.where(missing_height(device_days)).withColumn("height", F.lit(None).cast("double"))


def lookup_keys(device_days: DataFrame, cache: DataFrame | None = None) -> DataFrame:
    """Distinct coordinates with an unknown height that the cache has not resolved, with row counts."""
    need = device_days.where(missing_height(device_days) & F.col("latitude").isNotNull()
                             & F.col("longitude").isNotNull())
    keys = with_zero_signs(need).groupBy(*EXACT).agg(F.count(F.lit(1)).alias("rows"))
    if cache is not None:
        known = with_zero_signs(cache.where(F.col("elevation").isNotNull())).select(*EXACT)
        keys = keys.join(known, EXACT, "left_anti")
    return without_zero_signs(keys).select(*COORD, "rows")


def backfill(device_days: DataFrame, elevations: DataFrame) -> DataFrame:
    """Fill unknown heights from ``elevations`` (unique per coordinate) by exact coordinate.

    Known heights, 0 included, and every other column stay as they are; the
    row count never changes.  Rows with a known height bypass the join.
    """
    cols = device_days.columns
    gap = missing_height(device_days) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    todo = device_days.where(gap)
    done = device_days.where(~gap).withColumn(
        "height", F.when(~F.isnan("height"), F.col("height")))
    lookup = with_zero_signs(elevations).select(*EXACT, F.col("elevation").alias("__elevation"))
    # With a stored lookup, both sides are shuffled for this join alone, so a coordinate with many rows can be split.
    filled = with_zero_signs(todo).join(lookup, EXACT, "left").select(
        *[F.col("__elevation").alias(c) if c == "height" else F.col(c) for c in cols])
    return done.select(*cols).unionByName(filled)


def fillable_rows(device_days: DataFrame, elevations: DataFrame) -> DataFrame:
    """Rows with an unknown height whose coordinate is among ``elevations``."""
    gap = device_days.where(missing_height(device_days) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return with_zero_signs(gap).join(with_zero_signs(elevations).select(*EXACT), EXACT, "left_semi").select(*device_days.columns)


def resolved_elevations(cache: DataFrame, replies: DataFrame | None) -> DataFrame:
    """Elevation per coordinate: the cache's earliest answer, else the earliest usable reply."""
    if replies is None:
        return cache_resolved(cache)
    return merged_elevations(cache, replies)


REPLY_SCHEMA = "request_id long, latitude double, longitude double, status_code int, body string, requested_at timestamp_ntz"


def request_elevations(keys: DataFrame, fetch, concurrency: int = 8) -> DataFrame:
    """Ask the elevation service once per coordinate of ``keys``; return the replies as a table.

    ``fetch(latitude, longitude) -> (status_code, body)`` performs one
    request (with its own timeout and retries); it runs on executors inside
    ``mapInPandas``, ``concurrency`` tasks at a time at most.  The replies
    carry the requested coordinates, so they join back bit for bit.  Store
    the result before using it: recomputing it would ask again.
    """
    import datetime as _dt

    import pandas as pd

    def ask(batches):
        for pdf in batches:
            out = []
            for lat, lon, rid in zip(pdf["latitude"], pdf["longitude"], pdf["request_id"]):
                status, body = fetch(float(lat), float(lon))
                out.append((int(rid), float(lat), float(lon), int(status), body, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=["request_id", "latitude", "longitude", "status_code", "body",
                                             "requested_at"])

    distinct = without_zero_signs(with_zero_signs(keys).select(*EXACT).distinct()).select(
        *COORD, F.xxhash64(*[F.col(c).cast("string") for c in COORD]).alias("request_id"))
    return distinct.repartition(concurrency).mapInPandas(ask, REPLY_SCHEMA)
