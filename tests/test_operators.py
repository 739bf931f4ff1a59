"""Hand-worked cases for the building blocks, on small rows built here."""

from __future__ import annotations

import datetime as dt
import itertools
import struct

import pytest
from pyspark.sql import functions as F

from radtrack.functions import geodesy
from radtrack.functions.text import parse_device_id, shortest_decimal, two_decimals
from radtrack.functions.wkb import with_point
from radtrack.operators import elevation, extract, movement, trajectory
from radtrack.sources import files

D0 = dt.date(2024, 1, 1)


def smooth_by_recurrence(s: list[str]) -> list[str]:
    """The left-to-right rule, written as the loop it describes."""
    t = list(s)
    for i in range(1, len(s) - 1):
        if t[i - 1] == s[i + 1]:
            t[i] = t[i - 1]
    return t


def _smoothed(spark, sequences: list[str]) -> dict[int, str]:
    rows = [(dev, D0 + dt.timedelta(days=2 * i), lab) for dev, seq in enumerate(sequences) for i, lab in enumerate(seq)]
    df = spark.createDataFrame(rows, "device_id long, measurement_day date, status string")
    w = movement.device_window()
    out = movement.smooth(df, w, "status", "smoothed").orderBy("device_id", "measurement_day").collect()
    got: dict[int, str] = {}
    for r in out:
        got[r["device_id"]] = got.get(r["device_id"], "") + r["smoothed"]
    return got


def test_smoothing_examples(spark):
    cases = {"SMS": "SSS", "SMMS": "SMMS", "SMSM": "SSSM", "SMSMS": "SSSSS", "SMMSMS": "SMMMMS", "M": "M"}
    got = _smoothed(spark, list(cases))
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_smoothing_matches_recurrence_for_three_labels(spark):
    seqs = ["".join(p) for n in range(1, 7) for p in itertools.product("ABC", repeat=n)]
    got = _smoothed(spark, seqs)
    for i, s in enumerate(seqs):
        assert got[i] == "".join(smooth_by_recurrence(list(s))), s


@pytest.mark.parametrize("a,b,metres", [
    ((35.0, 139.0), (35.00018, 139.0), 19.969),
    ((35.0, 139.0), (35.0, 139.00022), 20.083),
    ((0.0, 0.0), (0.0, 1.0), 111319.491),
    ((-16.5, 179.99995), (-16.5, -179.99995), 10.676),
    ((0.0, 0.0), (0.5, 179.5), 19936288.579),
    ((0.0, 0.0), (0.0, 180.0), 20003931.459),
])
def test_geodesic_examples(spark, a, b, metres):
    df = spark.createDataFrame([(*a, *b)], "a double, b double, c double, d double")
    got = df.select(geodesy.geodesic_m(*[F.col(c) for c in "abcd"])).first()[0]
    assert got == pytest.approx(metres, abs=5e-4)


def _hex_point(x: float, y: float, little=True, srid=None, z=None, upper=True) -> str:
    e = "<" if little else ">"
    kind = 1 | (0x20000000 if srid is not None else 0) | (0x80000000 if z is not None else 0)
    raw = bytes([1 if little else 0]) + struct.pack(e + "I", kind)
    if srid is not None:
        raw += struct.pack(e + "I", srid)
    raw += struct.pack(e + "dd", x, y)
    if z is not None:
        raw += struct.pack(e + "d", z)
    text = raw.hex()
    return text.upper() if upper else text


def test_point_decoding_round_trip_and_rejects(spark):
    good = [
        (_hex_point(139.0001234, 35.5, True, 4326), 35.5, 139.0001234, 4326),
        (_hex_point(-179.99995, -16.5, False, None, upper=False), -16.5, -179.99995, None),
        (_hex_point(12.5, 90.0, True, 4326, z=100.0), 90.0, 12.5, 4326),
        (_hex_point(5e-324, -0.0, True), -0.0, 5e-324, None),
    ]
    bad = [None, "", "zz", _hex_point(1.0, 91.0), _hex_point(181.0, 1.0), _hex_point(1.0, 2.0)[:-2],
           _hex_point(1.0, 2.0) + "00", "0102000000" + "00" * 16, _hex_point(float("nan"), 1.0),
           "02" + _hex_point(1.0, 2.0)[2:]]
    rows = [(i, loc) for i, loc in enumerate([g[0] for g in good] + bad)]
    df = spark.createDataFrame(rows, "id long, location string")
    out = {r["id"]: r for r in with_point(df).collect()}
    for i, (_, lat, lon, srid) in enumerate(good):
        r = out[i]
        assert r["location_valid"] and r["latitude"] == lat and r["longitude"] == lon and r["srid"] == srid
    for j in range(len(good), len(rows)):
        assert out[j]["location_valid"] is False and out[j]["latitude"] is None


def test_device_id_text(spark):
    cases = {"7": 7, "7.0": 7, "7.9": 7, "-3.5": -3, " 12 ": 12, "1e3": 1000, "inf": None, "-Infinity": None,
             "9.99999999e0": 9, "1.29e1": 12, "-0.5": 0, "NA": None, "": None, "abc": None, "99999999999999999999": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_device_id(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_two_decimals(spark):
    cases = {0.125: "0.12", 0.375: "0.38", 2.675: "2.67", 1.005: "1.00", -0.001: "-0.00",
             1234567.891: "1234567.89", float("inf"): "+Inf", float("-inf"): "-Inf"}
    df = spark.createDataFrame([(k,) for k in cases], "x double")
    got = {r["x"]: r["t"] for r in df.select("x", two_decimals(F.col("x")).alias("t")).collect()}
    assert got == cases


def test_time_chunks_count_shared_midnights_twice(spark):
    rows = [(1, dt.datetime(2010, 6, 30)), (2, dt.datetime(2010, 6, 30, 0, 0, 1)), (3, dt.datetime(2009, 12, 31)),
            (4, dt.datetime(2010, 1, 1)), (5, None)]
    df = spark.createDataFrame(rows, "id long, captured_at timestamp_ntz")
    got = sorted((r["id"], r["chunk"]) for r in extract.time_chunks(df, as_of=dt.date(2027, 1, 1)).collect())
    assert got == [(1, "2010-01-01_to_2010-06-30"), (1, "2010-06-30_to_2010-12-27"),
                   (2, "2010-06-30_to_2010-12-27"), (4, "2010-01-01_to_2010-06-30")]


def test_chunk_csv_round_trip(spark, tmp_path):
    rows = [("2010-01-01_to_2010-06-30", "7", "cpm ", "01ab", "1.50", "2010-01-02", "3.25"),
            ("2010-01-01_to_2010-06-30", "", "", "", "", "2010-01-01", ""),
            ("2010-06-30_to_2010-12-27", "8", 'a "quoted", unit', "x", "-0.00", "2010-07-01", "NaN")]
    df = spark.createDataFrame(rows, "chunk string, device_id string, unit string, location string, height string, "
                                     "measurement_day string, average_value string")
    out = str(tmp_path / "chunks")
    files.write_chunk_csv(df, out)
    back = files.read_chunk_csv(spark, out).select("chunk", *files.CHUNK_FIELDS).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_backfill_keeps_rows_and_known_heights(spark):
    nan = float("nan")
    days = spark.createDataFrame([
        (1, D0, "cpm", 35.0, 139.0, None, 1.0, "Stationary"),
        (1, D0, "cpm", 35.0, 139.0, None, 1.0, "Stationary"),
        (2, D0, "cpm", 35.0, 139.00000000000003, nan, 1.0, "Moving"),
        (3, D0, "cpm", 35.0, 139.0, 0.0, 1.0, "Stationary"),
        (4, D0, None, None, None, None, None, "Stationary"),
    ], movement_schema())
    cache = spark.createDataFrame([(35.0, 139.0, 12.5, dt.datetime(2020, 1, 2)), (35.0, 139.0, 9.0, dt.datetime(2020, 1, 3)),
                                   (35.0, 139.00000000000003, None, dt.datetime(2020, 1, 1))],
                                  "latitude double, longitude double, elevation double, resolved_at timestamp_ntz")
    out = elevation.backfill(days, elevation.cache_resolved(cache)).collect()
    heights = sorted((r["device_id"], r["height"]) for r in out)
    assert heights == [(1, 12.5), (1, 12.5), (2, None), (3, 0.0), (4, None)]


def movement_schema() -> str:
    return ("device_id long, measurement_day date, unit string, latitude double, longitude double, height double, "
            "average_value double, status string")


def test_raw_status_thresholds_and_first_row(spark):
    days = [D0 + dt.timedelta(days=i) for i in range(5)]
    rows = [
        (1, days[0], "cpm", 35.0, 139.0, 10.0, 1.0, "x"),
        (1, days[1], "cpm", 35.00018, 139.0, 10.0, 1.0, "x"),    # 19.97 m: Stationary
        (1, days[2], "cpm", 35.00018, 139.00022, 10.0, 1.0, "x"),  # about 20.08 m: Moving
        (1, days[3], "cpm", 35.00018, 139.00022, 15.0, 1.0, "x"),  # exactly 5 m up: Stationary
        (1, days[4], "cpm", 35.00018, 139.00022, None, 1.0, "x"),  # unknown height: Stationary
        (2, days[0], "cpm", None, None, 100.0, 1.0, "x"),
    ]
    df = spark.createDataFrame(rows, movement_schema())
    got = {(r["device_id"], r["measurement_day"]): r["raw_status"]
           for r in trajectory.raw_movement_status(df).collect()}
    assert [got[(1, d)] for d in days] == ["Stationary", "Stationary", "Moving", "Stationary", "Stationary"]
    assert got[(2, days[0])] == "Stationary"


def test_request_elevations_asks_each_coordinate_once(spark):
    asked = spark.sparkContext.accumulator(0)

    def fake_fetch(lat, lon):
        # A made-up service: fails for one coordinate, answers the others.
        asked.add(1)
        if lat < 0:
            return 503, ""
        return 200, '{"results":[{"elevation":%s}],"status":"OK"}' % (lat + lon)

    keys = spark.createDataFrame([(35.0, 139.0), (35.0, 139.0), (-1.0, 2.0), (1.5, 2.25)],
                                 "latitude double, longitude double")
    replies = elevation.request_elevations(keys, fake_fetch, concurrency=2).cache()
    assert replies.count() == 3
    table = {(r["latitude"], r["longitude"]): r["elevation"] for r in elevation.elevation_table(replies).collect()}
    assert table == {(35.0, 139.0): 174.0, (1.5, 2.25): 3.75}
    assert asked.value == 3


def test_failed_swap_gives_the_old_table_back(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "table")
    spark.range(3).write.parquet(target)
    real = files._fs

    class SecondRenameFails:
        renames = 0

        def __init__(self, fs):
            self.fs = fs

        def exists(self, path):
            return self.fs.exists(path)

        def rename(self, old, new):
            SecondRenameFails.renames += 1
            return SecondRenameFails.renames != 2 and self.fs.rename(old, new)

    monkeypatch.setattr(files, "_fs", lambda *a: (SecondRenameFails(real(*a)[0]), real(*a)[1]))
    with pytest.raises(OSError):
        files.replace_table(spark, spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


def test_shortest_decimal_reads_back_as_the_same_double(spark):
    values = [2e-20, 5e-324, 1.7976931348623157e308, -1.25e-7, 0.1, 1e7, 123456789.125, 1e22, -0.0, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r[0] for r in df.select(shortest_decimal(F.col("x"))).collect()]
    assert [float(t) for t in texts] == values
    assert all("." in t and "E" not in t for t in texts)


def test_zero_signs_keep_coordinates_apart_and_merges_repeat(spark):
    at = dt.datetime(2020, 1, 1)
    cache = spark.createDataFrame([(0.0, 1.0, 5.0, at)], "latitude double, longitude double, elevation double, resolved_at timestamp_ntz")
    body = '{"results":[{"elevation":9.0}],"status":"OK"}'  # a made-up reply
    replies = spark.createDataFrame([(1, -0.0, 1.0, 200, body, at)], elevation.REPLY_SCHEMA)
    once = elevation.merged_elevations(cache, replies)
    rows = sorted((str(r.latitude), r.elevation, r.source) for r in once.collect())
    assert rows == [("-0.0", 9.0, "reply"), ("0.0", 5.0, "cache")]
    again = elevation.merged_elevations(once, replies)
    assert sorted((str(r.latitude), r.elevation, r.source) for r in again.collect()) == rows
    days = spark.createDataFrame([(1, D0, None, -0.0, 1.0, None, None, "Moving"), (2, D0, None, 0.0, 1.0, None, None, "Moving")],
                                 movement_schema())
    assert {(r.device_id, r.height) for r in elevation.backfill(days, once).collect()} == {(1, 9.0), (2, 5.0)}
    assert elevation.lookup_keys(days, cache).count() == 1


def test_quarantined_and_used_chunk_rows_are_all_rows(spark):
    good = _hex_point(139.0, 35.0)
    rows = [("f", "7.0", "cpm", good, "", "2024-01-01", "1.00"), ("f", "inf", "cpm", "zz", "", "x", "1.00"),
            ("f", "8", "cpm", good, "", "2024-02-31", ""), ("f", "8", None, "NA", "", "2024-02-01", ""),
            ("f", "8", None, None, "", "2024-02-01", ""), ("f", "8", None, None, "", "2024-02-01", "")]
    chunks = spark.createDataFrame(rows, "source_file string, device_id string, unit string, location string, "
                                         "height string, measurement_day string, average_value string")
    out = movement.quarantined_chunk_rows(chunks).collect()
    assert sorted(r.reason for r in out) == ["bad_day", "bad_device", "bad_location", "bad_location", "bad_location"]
    assert {tuple(r)[:-1] for r in out} == set(rows[1:])
    assert movement.chunk_movement_days(chunks).count() == 1
