"""Ask an elevation service once for every coordinate that lacks an elevation, and keep what it says.

A service is anything with ``ask(keys)``: it takes a table of coordinates and
returns one answer for each, as latitude, longitude, request_id, status_code
and body.  ``LiveService`` calls a function for each coordinate;
``RecordedReplies`` answers from replies that were stored earlier.

Answers are stored before anything reads them, since reading an unstored table
twice would ask twice.  Every coordinate that was asked once, whatever the
answer, is found in the stored requests and not asked again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radtrack.operators import elevation
from radtrack.sources import files

ANSWER = "latitude double, longitude double, request_id long, status_code int, body string"


class ElevationService(Protocol):
    def ask(self, keys: DataFrame) -> DataFrame:
        """One answer for each coordinate of ``keys``, which are all different."""


class LiveService:
    """A service that is called on executors, in at most ``concurrency`` tasks at a time.

    ``fetch(latitude, longitude)`` performs one request, with its own timeout
    and retries, and returns its status code and body.
    """

    def __init__(self, fetch: Callable[[float, float], tuple[int, str | None]], concurrency: int = 8):
        self.fetch, self.concurrency = fetch, concurrency

    def ask(self, keys: DataFrame) -> DataFrame:
        return elevation.request_elevations(keys, self.fetch, self.concurrency).drop("requested_at")


class RecordedReplies:
    """Answers with the first reply that was recorded for a coordinate; without one, all fields are NULL."""

    def __init__(self, replies: DataFrame):
        self.replies = replies

    def ask(self, keys: DataFrame) -> DataFrame:
        first = F.min(F.struct("requested_at", "request_id", "status_code", "body")).alias("__first")
        known = elevation.with_zero_signs(self.replies).groupBy(*elevation.EXACT).agg(first)
        return elevation.with_zero_signs(keys).join(known, elevation.EXACT, "left").select(
            *keys.columns, *[F.col(f"__first.{c}").alias(c) for c in ("request_id", "status_code", "body")])


def request_missing(spark: SparkSession, device_days: DataFrame, cache: DataFrame, service: ElevationService,
                    stored: str) -> DataFrame:
    """Ask for coordinates with an unknown height that neither ``cache`` resolved nor ``stored`` has a request for.

    The answers are added to the table at ``stored``, which is returned with
    the elevation that each answer gives, if any.
    """
    keys = elevation.lookup_keys(device_days, cache).select(*elevation.COORD)
    if files.path_exists(spark, stored):
        asked = elevation.with_zero_signs(spark.read.schema(ANSWER).parquet(stored)).select(*elevation.EXACT)
        keys = elevation.with_zero_signs(keys).join(asked, elevation.EXACT, "left_anti").select(*elevation.COORD)
    names = [c.split()[0] for c in ANSWER.split(", ")]
    service.ask(keys).select(*names).write.mode("append").parquet(stored)
    return elevation.with_elevation(spark.read.schema(ANSWER).parquet(stored))
