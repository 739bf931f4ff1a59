"""Level comparisons against plain versions that look at every pair of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from radtrack.functions.geodesy import geodesic_metres
from radtrack.functions.wkb import rows_where
from radtrack.operators import levels, proximity
from radtrack.operators.movement import with_position
from radtrack.schemas import DEVICE_DAYS
from radtrack.sources import tables

from compare import assert_same_rows, norm, spark_rows


def judged(rows):
    rows = {tuple(map(norm, r)) for r in rows}
    number = lambda x: isinstance(x, float)
    return [r for r in rows if number(r[3]) and number(r[4]) and number(r[6])]


def near(one, others):
    lat, lon = (np.array([r[k] for r in others], float) for k in (3, 4))
    return geodesic_metres(np.full(len(lat), one[3]), np.full(len(lat), one[4]), lat, lon) <= 20


def plain_elevated(rows):
    series = defaultdict(list)
    for r in judged(rows):
        series[r[0], r[2]].append(r)
    for own in series.values():
        for r in own:
            past = [o for o in own if 1 <= (r[1] - o[1]).days <= 28]
            base = [o[6] for o, close in zip(past, near(r, past)) if close] if past else []
            mid = median(base) if len(base) >= 7 else None
            mad = None if mid is None else median(abs(b - mid) for b in base)
            yield r[0], r[1], r[2], r[6], len(base), mid, mad, None if mid is None else r[6] > mid + 5 * mad


def plain_ratios(rows):
    days, found = defaultdict(list), defaultdict(list)
    for r in judged(rows):
        if r[2] is not None and r[6] > 0:
            days[r[1], r[2]].append(r)
    for (day, unit), there in days.items():
        for r in there:
            others = [o for o in there if o[0] > r[0]]
            for o, close in zip(others, near(r, others) if others else []):
                if close:
                    found[r[0], o[0], unit].append((day, r[6] / o[6]))
    return [(*k, len(m), len({d for d, _ in m}), min(m)[0], max(m)[0], median(x for _, x in m)) for k, m in found.items()]


def made_up_days():
    """Sensors side by side, also across the antimeridian and at a pole, with levels that jump."""
    rng = np.random.default_rng(2)
    rows = []
    for device, (lat, lon) in enumerate([(35.0, 139.0), (35.0001, 139.0), (35.00025, 139.0), (10.0, 179.99995), (10.0, -179.99995),
                                         (90.0, 10.0), (89.9999, 170.0), (35.0, 139.0)]):
        for day in range(0, 900, 1 + device % 3):
            unit = None if device == 7 else "cpm"
            level = float(rng.lognormal(3, 0.1) * (3 if day % 97 == 0 else 1))
            rows.append((device, dt.date(2015, 1, 1) + dt.timedelta(day), unit, lat, lon, None, level, "Moving"))
    odd = [(0, dt.date(2015, 1, 5), "cpm", 35.0, 139.0, 1.0, v, "Moving") for v in (float("nan"), float("inf"), None, 0.0, -4.0)]
    return rows + odd + rows[:300]


def test_elevated_days(spark, odd_folder, sf_tiny):
    tables_ = [spark.createDataFrame(made_up_days(), DEVICE_DAYS), tables.device_days(spark, odd_folder), tables.device_days(spark, sf_tiny)]
    for days in tables_:
        want = list(plain_elevated(days.select(*DEVICE_DAYS.names).collect()))
        assert_same_rows(spark_rows(levels.elevated_days(days)), want)
    assert any(r[7] for r in plain_elevated(made_up_days()))


def test_colocated_ratios(spark, odd_folder, sf_tiny):
    tables_ = [spark.createDataFrame(made_up_days(), DEVICE_DAYS), tables.device_days(spark, odd_folder), tables.device_days(spark, sf_tiny)]
    for days in tables_:
        assert_same_rows(spark_rows(levels.colocated_ratios(days)), plain_ratios(days.select(*DEVICE_DAYS.names).collect()))
    assert {r[:2] for r in plain_ratios(made_up_days())} == {(0, 1), (1, 2), (3, 4), (5, 6)}


def test_crowded_cells_are_dealt_out(spark):
    day = dt.date(2020, 1, 1)
    rows = [(d, day, "cpm", 35.0 + d * 1e-7, 139.0, None, 1.0, "Moving") for d in range(120)]
    days = spark.createDataFrame(rows, DEVICE_DAYS).select("device_id", "measurement_day", "unit", "latitude", "longitude")
    pairs = proximity.near_pairs(days, 20.0, "device_id", ["measurement_day", "unit"], crowd=7)
    found = [(r["a"], r["b"]) for r in pairs.select("a.device_id", "b.device_id").toDF("a", "b").collect()]
    assert len(found) == len(set(found)) == 120 * 119 // 2 and all(a < b for a, b in found)


@pytest.mark.parametrize("times", [1, 2])
def test_trend_map(spark, odd_folder, times):
    m = tables.measurements(spark, odd_folder)
    rows = rows_where(with_position(m.where("unit = 'cpm' AND value > 0 AND NOT isnan(value) AND captured_at >= '2010-01-01' "
                                 "AND (uploaded_at IS NULL OR captured_at <= uploaded_at)")), "location_valid").select(
        "latitude", "longitude", "captured_at", "value").collect()
    cells = defaultdict(lambda: defaultdict(list))
    for lat, lon, at, value in rows:
        if math.isfinite(value):
            cells[math.floor(lat * 10), math.floor(lon * 10)][at.year * 12 + at.month - 1 - 2010 * 12].append(value)
    want = []
    for cell, months in cells.items():
        if len(months) >= 12:
            x = np.array(sorted(months))
            slope, start = np.polyfit(x, np.log([median(months[k]) for k in x]), 1)
            first, last = (dt.date(2010 + int(k) // 12, int(k) % 12 + 1, 1) for k in (x[0], x[-1]))
            want.append((*cell, len(x), first, last, math.exp(start + slope * x[0]), math.exp(start + slope * x[-1]), math.exp(12 * slope)))
    assert want
    table = m if times == 1 else m.unionByName(m)
    assert_same_rows(spark_rows(levels.trend_map(table)), want, rel=1e-7)
