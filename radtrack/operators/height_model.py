"""Estimating heights the elevation service could not resolve, from nearby resolved coordinates.

The model is inverse-distance weighting: a coordinate's height is the mean
of the resolved elevations within ``radius_m``, each weighted by
``1 / distance ** power``.  ``power`` is trained by holding out a share of
the resolved coordinates, predicting them from the rest, and keeping the
power with the smallest mean absolute error.

Neighbours are found through a grid over Earth-centred coordinates with
cells of ``radius_m``: every resolved point within the radius lies in one of
the 27 cells around the target, so targets are joined only with points of
those cells, never with the whole table.  Every point within the radius is
used; none is dropped.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radtrack.functions import geodesy
from radtrack.operators import elevation

RADIUS_M = 2000.0
POWERS = (1.0, 2.0, 3.0)


def _cells(df: DataFrame, cell_m: float) -> DataFrame:
    x, y, z = geodesy._ecef(F.col("latitude"), F.col("longitude"))
    return df.withColumns({"__x": x, "__y": y, "__z": z}).withColumns({
        "cx": F.floor(F.col("__x") / cell_m), "cy": F.floor(F.col("__y") / cell_m),
        "cz": F.floor(F.col("__z") / cell_m)}).drop("__x", "__y", "__z")


def neighbour_pairs(targets: DataFrame, points: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """(latitude, longitude, elevation, dist_m) for every target and resolved point within ``radius_m``."""
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                        for a, b, c in itertools.product((-1, 0, 1), repeat=3)])
    t = _cells(targets.select(*elevation.COORD).distinct(), radius_m).select(
        *elevation.COORD, F.explode(offsets).alias("o"), "cx", "cy", "cz").select(
        *elevation.COORD, (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"),
        (F.col("cz") + F.col("o.dz")).alias("cz"))
    p = _cells(points.select(F.col("latitude").alias("plat"), F.col("longitude").alias("plon"), "elevation")
               .withColumnRenamed("plat", "latitude").withColumnRenamed("plon", "longitude"), radius_m) \
        .select(F.col("latitude").alias("plat"), F.col("longitude").alias("plon"), "elevation", "cx", "cy", "cz")
    pairs = t.join(p, ["cx", "cy", "cz"])
    dist = geodesy.chord_m(F.col("latitude"), F.col("longitude"), F.col("plat"), F.col("plon"))
    return pairs.withColumn("dist_m", dist).where(F.col("dist_m") <= radius_m) \
        .where((F.col("plat") != F.col("latitude")) | (F.col("plon") != F.col("longitude"))) \
        .select(*elevation.COORD, "elevation", "dist_m")


def idw(pairs: DataFrame, power: float) -> DataFrame:
    """Weighted estimate per coordinate: estimated_height and the number of neighbours used."""
    w = F.lit(1.0) / F.pow(F.greatest(F.col("dist_m"), F.lit(0.01)), F.lit(power))
    return pairs.groupBy(*elevation.COORD).agg(
        (F.sum(w * F.col("elevation")) / F.sum(w)).alias("estimated_height"),
        F.count(F.lit(1)).alias("neighbours"))


def train_power(resolved: DataFrame, radius_m: float = RADIUS_M, holdout: float = 0.2, seed: int = 7,
                powers=POWERS) -> tuple[float, DataFrame]:
    """The power with the smallest held-out mean absolute error, and the error of every power tried."""
    split = resolved.withColumn(
        "__h", F.pmod(F.xxhash64("latitude", "longitude", F.lit(seed)), F.lit(1000)) < int(holdout * 1000))
    test = split.where(F.col("__h")).drop("__h")
    train = split.where(~F.col("__h")).drop("__h")
    pairs = neighbour_pairs(test, train, radius_m).cache()
    truth = test.select(*elevation.COORD, F.col("elevation").alias("truth"))
    rows = []
    for p in powers:
        est = idw(pairs, p).join(truth, elevation.COORD)
        rows.append(est.agg(F.lit(p).alias("power"), F.avg(F.abs(F.col("estimated_height") - F.col("truth")))
                            .alias("mae"), F.count(F.lit(1)).alias("scored")))
    scores = rows[0]
    for r in rows[1:]:
        scores = scores.unionByName(r)
    scores = scores.cache()
    best = scores.where(F.col("mae").isNotNull()).orderBy("mae", "power").first()
    pairs.unpersist()
    return (best["power"] if best else 2.0), scores


def estimate_unresolved(device_days: DataFrame, cache: DataFrame, replies: DataFrame,
                        radius_m: float = RADIUS_M) -> DataFrame:
    """Coordinates with a missing height that neither the cache nor a reply resolves, with estimates.

    Columns: latitude, longitude, rows (device-day rows waiting for the
    height), estimated_height, neighbours, power.  Coordinates with no
    resolved point within the radius get a NULL estimate and 0 neighbours.
    """
    resolved = elevation.resolved_elevations(cache, replies).select(*elevation.COORD, "elevation")
    waiting = elevation.lookup_keys(device_days).join(resolved.select(*elevation.COORD), elevation.COORD, "left_anti")
    power, _ = train_power(resolved, radius_m)
    est = idw(neighbour_pairs(waiting, resolved, radius_m), power)
    return waiting.join(est, elevation.COORD, "left").select(
        *elevation.COORD, "rows", "estimated_height",
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.lit(power).alias("power"))
