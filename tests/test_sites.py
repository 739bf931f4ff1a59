"""Sites equal the connected components found by comparing every pair of positions."""

from __future__ import annotations

import datetime as dt
import math
import random

from radtrack.operators.sites import site_clusters, site_dwell

A, F_ = 6378137.0, 1 / 298.257223563


def vincenty(lat1, lon1, lat2, lon2):
    """Plain Vincenty inverse, for the check only."""
    if (lat1, lon1) == (lat2, lon2):
        return 0.0
    b = A * (1 - F_)
    u1, u2 = math.atan((1 - F_) * math.tan(math.radians(lat1))), math.atan((1 - F_) * math.tan(math.radians(lat2)))
    big_l = math.radians(lon2 - lon1)
    lam = big_l
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(math.cos(u2) * sl, math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * cl)
        cs = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * cl
        sigma = math.atan2(ss, cs)
        sa = math.cos(u1) * math.cos(u2) * sl / ss
        ca2 = 1 - sa * sa
        c2 = cs - 2 * math.sin(u1) * math.sin(u2) / ca2 if ca2 else 0.0
        c = F_ / 16 * ca2 * (4 + F_ * (4 - 3 * ca2))
        prev, lam = lam, big_l + (1 - c) * F_ * sa * (sigma + c * ss * (c2 + c * cs * (-1 + 2 * c2 * c2)))
        if abs(lam - prev) < 1e-13:
            break
    u = ca2 * (A * A - b * b) / (b * b)
    ka = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    kb = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    ds = kb * ss * (c2 + kb / 4 * (cs * (-1 + 2 * c2 * c2) - kb / 6 * c2 * (-3 + 4 * ss * ss) * (-3 + 4 * c2 * c2)))
    return b * ka * (sigma - ds)


def brute_groups(rows):
    rows = sorted(set(r for r in rows if r[2] is not None and r[3] is not None))
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            if rows[i][0] == rows[j][0] and vincenty(rows[i][2], rows[i][3], rows[j][2], rows[j][3]) <= 20.0:
                parent[find(i)] = find(j)
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(find(i), []).append(r)
    return list(groups.values())


def brute_sites(rows):
    out = set()
    for members in brute_groups(rows):
        first = min(m[1] for m in members)
        days = len({m[1] for m in members})
        for m in members:
            out.add((m[0], m[1], m[2], m[3], first, len(members), days))
    return out


def sample_rows():
    d0 = dt.date(2024, 1, 1)
    rows = []
    # A chain of 19 m steps (one site), then a jump of 25 m (a new site).
    lat = 35.0
    for i in range(8):
        rows.append((1, d0 + dt.timedelta(days=i), lat, 139.0))
        lat += 19.0 / 111_000 if i != 4 else 25.0 / 111_000
    # Repeats of one position, a position across the antimeridian, a null position.
    rows += [(2, d0, -16.5, 179.99995), (2, d0 + dt.timedelta(days=1), -16.5, -179.99995),
             (2, d0 + dt.timedelta(days=2), -16.5, 179.99995), (2, d0 + dt.timedelta(days=2), -16.5, 179.99995),
             (3, d0, None, None), (3, d0 + dt.timedelta(days=1), 89.99999, 10.0),
             (3, d0 + dt.timedelta(days=2), 89.99999, -170.0), (4, d0, 35.0, 139.0),
             # A second stay at the first site of device 1, days later.
             (1, d0 + dt.timedelta(days=20), 35.0, 139.0)]
    return rows


def sample_frame(spark, rows):
    full = [(dev, day, la, lo, None, 1.0, "cpm", "Stationary") for dev, day, la, lo in rows]
    return spark.createDataFrame(full, "device_id long, measurement_day date, latitude double, longitude double, "
                                       "height double, average_value double, unit string, status string")


def test_sites_match_pairwise_components(spark):
    rows = sample_rows()
    got = {tuple(r) for r in site_clusters(spark, sample_frame(spark, rows)).collect()}
    assert got == brute_sites(rows)


def test_site_dwell_matches_pairwise_components(spark):
    rows = sample_rows()
    want = set()
    for members in brute_groups(rows):
        first = min((m[1], m[2], m[3]) for m in members)
        want.add((members[0][0], first[1], first[2], first[0], max(m[1] for m in members),
                  len({m[1] for m in members}), len(members), len({(m[2], m[3]) for m in members})))
    got = {tuple(r) for r in site_dwell(spark, sample_frame(spark, rows)).collect()}
    assert got == want


def test_a_long_chain_is_one_site(spark):
    rows = [(1, dt.date(2024, 1, 1), 35.0 + k * 15 / 111_000, 139.0) for k in range(1000)]
    random.Random(3).shuffle(rows)
    out = site_clusters(spark, sample_frame(spark, rows)).collect()
    assert len(out) == 1000 and {r[5] for r in out} == {1000}
