"""Distances on the WGS-84 ellipsoid.

* ``chord_m``: the straight line between two surface points, plain arithmetic
  that Spark compiles.
* ``short_geodesic_m``: the distance along the surface of a step whose chord
  is known.  Its error stays below a micrometre up to a kilometre and below a
  millimetre up to 20 km, so thresholds on steps are decided with it.
* ``geodesic_m``: the shortest distance between any two points, on Arrow
  batches with NumPy, for reports in metres.  Vincenty's inverse formula
  (Survey Review 23(176), 1975) settles for all but nearly antipodal points.
  For those, the direction in which the geodesic leaves is found by bisection.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# WGS-84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)
MEAN_RADIUS = 6371008.8

_SECOND_E2 = WGS84_E2 / (1 - WGS84_E2)
# Points and weights that integrate over a geodesic to full double precision.
_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(16)


def _ecef(lat: Column, lon: Column):
    phi = F.radians(lat)
    lam = F.radians(lon)
    sin_phi = F.sin(phi)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * sin_phi * sin_phi)
    return (
        n * F.cos(phi) * F.cos(lam),
        n * F.cos(phi) * F.sin(lam),
        n * F.lit(1 - WGS84_E2) * sin_phi,
    )


def chord_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Straight-line distance in metres between two points on the ellipsoid surface."""
    x1, y1, z1 = _ecef(lat1, lon1)
    x2, y2, z2 = _ecef(lat2, lon2)
    return F.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2) + (z1 - z2) * (z1 - z2))


def short_geodesic_m(chord: Column) -> Column:
    """Distance along the surface in metres of a step with this chord; for long steps it is too small."""
    return chord + chord * chord * chord / (24 * MEAN_RADIUS ** 2)


def _vincenty(u1: np.ndarray, u2: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances from reduced latitudes and longitude differences, and which of them have settled."""
    f = WGS84_F
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = lon
    for _ in range(20):
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        cs = su1 * su2 + cu1 * cu2 * cl
        sigma = np.arctan2(ss, cs)
        sin_alpha = cu1 * cu2 * sl / np.where(ss == 0, 1, ss)
        ca2 = 1 - sin_alpha ** 2
        c2sm = cs - 2 * su1 * su2 / np.where(ca2 == 0, 1, ca2)
        c = f / 16 * ca2 * (4 + f * (4 - 3 * ca2))
        before = lam
        lam = lon + (1 - c) * f * sin_alpha * (sigma + c * ss * (c2sm + c * cs * (2 * c2sm ** 2 - 1)))
        settled = np.abs(lam - before) <= 1e-12
        if settled.all():
            break
    k2 = ca2 * _SECOND_E2
    big_a = 1 + k2 / 16384 * (4096 + k2 * (-768 + k2 * (320 - 175 * k2)))
    big_b = k2 / 1024 * (256 + k2 * (-128 + k2 * (74 - 47 * k2)))
    shift = big_b * ss * (c2sm + big_b / 4 * (
        cs * (2 * c2sm ** 2 - 1) - big_b / 6 * c2sm * (4 * ss ** 2 - 3) * (4 * c2sm ** 2 - 3)))
    return WGS84_B * big_a * (sigma - shift), settled & (lam <= np.pi) & ((ss > 0) | (cs > 0))


def _leaving(u1: np.ndarray, u2: np.ndarray, azimuth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Longitude difference and length of the geodesic that leaves latitude u1 at this azimuth and ends at u2."""
    at_equator = np.sin(azimuth) * np.cos(u1)
    north1 = np.cos(azimuth) * np.cos(u1)
    north2 = np.sqrt(np.maximum(north1 ** 2 + np.cos(u2) ** 2 - np.cos(u1) ** 2, 0))
    sigma1, sigma2 = np.arctan2(np.sin(u1), north1), np.arctan2(np.sin(u2), north2)
    omega1, omega2 = (np.arctan2(at_equator * np.sin(u), north) for u, north in ((u1, north1), (u2, north2)))
    half = (sigma2 - sigma1) / 2
    along = (sigma1 + half)[:, None] + half[:, None] * _POINTS
    root = np.sqrt(1 + (_SECOND_E2 * (1 - at_equator ** 2))[:, None] * np.sin(along) ** 2)
    less = WGS84_F * at_equator * half * ((2 - WGS84_F) / (1 + (1 - WGS84_F) * root) @ _WEIGHTS)
    return omega2 - omega1 - less, WGS84_B * half * (root @ _WEIGHTS)


def _by_bisection(u1: np.ndarray, u2: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Distances of nearly antipodal points. Starts from the one farther from the equator, turned south."""
    swap = np.abs(u1) < np.abs(u2)
    u1, u2 = np.where(swap, u2, u1), np.where(swap, u1, u2)
    u1, u2 = -np.abs(u1), np.where(u1 > 0, -u2, u2)
    low, high = np.zeros(len(u1)), np.full(len(u1), np.pi)
    for _ in range(60):  # halves the interval down to the last bit
        middle = (low + high) / 2
        short = _leaving(u1, u2, middle)[0] < lon
        low, high = np.where(short, middle, low), np.where(short, high, middle)
    return _leaving(u1, u2, high)[1]


def geodesic_metres(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Shortest distances in metres between points in degrees; NaN where a coordinate is NaN."""
    u1, u2 = (np.arctan((1 - WGS84_F) * np.tan(np.radians(lat))) for lat in (lat1, lat2))
    turn = np.radians(lon2 - lon1)
    lon = np.abs(np.arctan2(np.sin(turn), np.cos(turn)))
    out, settled = _vincenty(u1, u2, lon)
    rest = np.flatnonzero(~settled & ~np.isnan(u1 + u2 + lon))
    out[rest] = _by_bisection(u1[rest], u2[rest], lon[rest])
    return out


def _batch(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    return pd.Series(geodesic_metres(*(c.to_numpy("float64", na_value=np.nan) for c in (lat1, lon1, lat2, lon2))))


def geodesic_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Shortest distance in metres along the ellipsoid between any two points, NULL if a coordinate is NULL."""
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(known, F.pandas_udf(_batch, DoubleType())(lat1, lon1, lat2, lon2))
