"""The elevation service is asked once for each coordinate, also over several runs."""

from __future__ import annotations

import datetime as dt

from radtrack.operators import elevation
from radtrack.schemas import DEVICE_DAYS
from radtrack.session import fresh_path
from radtrack.sources.elevation_service import LiveService, RecordedReplies, request_missing

DAY = dt.date(2020, 1, 1)


def days(spark, *coordinates):
    return spark.createDataFrame([(1, DAY, None, *c, None, None, "Moving") for c in coordinates], DEVICE_DAYS)


def no_cache(spark):
    return spark.createDataFrame([], "latitude double, longitude double, elevation double, resolved_at timestamp_ntz")


def test_live_service_is_never_asked_twice(spark):
    asked = spark.sparkContext.accumulator(0)

    def fetch(lat, lon):
        # A made-up service that fails south of the equator.
        asked.add(1)
        return (503, None) if lat < 0 else (200, '{"results":[{"elevation":%s}]}' % (lat + lon))

    stored, service = fresh_path(spark, "requests"), LiveService(fetch, 2)
    first = request_missing(spark, days(spark, (1.0, 2.0), (1.0, 2.0), (-1.0, 2.0), (None, 3.0), (0.0, 5.0), (-0.0, 5.0)),
                            no_cache(spark), service, stored)
    found = {(str(r["latitude"]), r["elevation"]) for r in first.collect()}
    assert found == {("1.0", 3.0), ("-1.0", None), ("0.0", 5.0), ("-0.0", 5.0)} and asked.value == 4
    again = request_missing(spark, days(spark, (1.0, 2.0), (-1.0, 2.0), (7.0, 2.0), (-0.0, 5.0)), no_cache(spark), service, stored)
    assert again.count() == 5 and asked.value == 5


def test_recorded_replies_answer_with_the_first(spark):
    at = [dt.datetime(2024, 1, d) for d in (1, 2)]
    body = '{"results":[{"elevation":%s}]}'  # made-up replies
    replies = spark.createDataFrame([(3, 1.0, 2.0, 200, body % 8, at[1]), (2, 1.0, 2.0, 429, None, at[0]),
                                     (5, 4.0, 4.0, 200, body % 1, at[0]), (4, 4.0, 4.0, 200, body % 2, at[0])], elevation.REPLY_SCHEMA)
    stored = fresh_path(spark, "requests")
    found = request_missing(spark, days(spark, (1.0, 2.0), (4.0, 4.0), (9.0, 9.0)), no_cache(spark), RecordedReplies(replies), stored)
    assert {(r["latitude"], r["request_id"], r["status_code"], r["elevation"]) for r in found.collect()} == {
        (1.0, 2, 429, None), (4.0, 4, 200, 2.0), (9.0, None, None, None)}
