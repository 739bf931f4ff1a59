"""Sites: each device's positions linked by chains of steps of at most 20 metres.

Two positions of one device are linked when the WGS-84 geodesic between them
is at most ``link_m``; a site is a connected component of that relation.

* Rows at the same coordinate are one node, so a fixed sensor repeating one
  position over thousands of days is a single node.
* Candidate links come from a grid over Earth-centred coordinates (x, y, z
  in metres) with cells of ``link_m``: the straight chord never exceeds the
  geodesic, so two linked positions always lie in the same or neighbouring
  cells (27 in all).  This holds near the poles and across the antimeridian,
  and only positions in neighbouring cells are ever compared.
* Candidates are confirmed with their distance along the surface.
* Components are found in rounds that end when nothing changes, so chains of
  any length become one site.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radtrack.functions import geodesy
from radtrack.operators.components import connected_components
from radtrack.session import fresh_path

LINK_M = 20.0


def _ecef_cells(df: DataFrame, cell_m: float) -> DataFrame:
    x, y, z = geodesy._ecef(F.col("latitude"), F.col("longitude"))
    staged = df.withColumns({"__x": x, "__y": y, "__z": z})
    return staged.withColumns({
        "cx": F.floor(F.col("__x") / cell_m), "cy": F.floor(F.col("__y") / cell_m),
        "cz": F.floor(F.col("__z") / cell_m),
    }).drop("__x", "__y", "__z")


def position_links(nodes: DataFrame, link_m: float = LINK_M) -> DataFrame:
    """Edges (src, dst) with src < dst between node positions of one device at most ``link_m`` apart."""
    cells = _ecef_cells(nodes, link_m)
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                        for a, b, c in itertools.product((-1, 0, 1), repeat=3)])
    probe = cells.select(
        F.col("node").alias("src"), "device_id", F.col("latitude").alias("lat1"),
        F.col("longitude").alias("lon1"), "cx", "cy", "cz", F.explode(offsets).alias("o"),
    ).select("src", "device_id", "lat1", "lon1", (F.col("cx") + F.col("o.dx")).alias("cx"),
             (F.col("cy") + F.col("o.dy")).alias("cy"), (F.col("cz") + F.col("o.dz")).alias("cz"))
    target = cells.select(F.col("node").alias("dst"), "device_id", F.col("latitude").alias("lat2"),
                          F.col("longitude").alias("lon2"), "cx", "cy", "cz")
    pairs = probe.join(target, ["device_id", "cx", "cy", "cz"]).where(F.col("src") < F.col("dst"))
    lat1, lon1, lat2, lon2 = (F.col(c) for c in ("lat1", "lon1", "lat2", "lon2"))
    pairs = pairs.withColumn("__chord", geodesy.chord_m(lat1, lon1, lat2, lon2))
    return pairs.where(geodesy.short_geodesic_m(F.col("__chord")) <= link_m).select("src", "dst")


def _site_rows(spark: SparkSession, device_days: DataFrame, link_m: float) -> DataFrame:
    """Distinct device-day rows with a position, each tagged with its site ``label``."""
    rows = device_days.distinct().where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    positions = rows.select("device_id", "latitude", "longitude").distinct()
    path = fresh_path(spark, "positions")
    positions.withColumn("node", F.monotonically_increasing_id()).write.parquet(path)  # from here on, ids are fixed
    nodes = spark.read.parquet(path)
    parts = connected_components(spark, position_links(nodes, link_m))
    labels = nodes.join(parts, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    return rows.join(labels, ["device_id", "latitude", "longitude"])


def site_clusters(spark: SparkSession, device_days: DataFrame, link_m: float = LINK_M) -> DataFrame:
    """Each distinct device-day row with a position, with its site's first day, rows and days."""
    tagged = _site_rows(spark, device_days, link_m)
    per_site = tagged.groupBy("label").agg(
        F.min("measurement_day").alias("site_first_day"), F.count(F.lit(1)).alias("site_rows"),
        F.count_distinct("measurement_day").alias("site_days"))
    return tagged.join(per_site, "label").select(
        "device_id", "measurement_day", "latitude", "longitude", "site_first_day", "site_rows", "site_days")


def site_dwell(spark: SparkSession, device_days: DataFrame, link_m: float = LINK_M) -> DataFrame:
    """One row per site: where it was first seen, its first and last day, days present and rows.

    A site is named by the device and its first-seen position (earliest day,
    then smallest latitude and longitude), which does not depend on how node
    ids were assigned.  Rows are distinct device-day rows with a position.
    """
    tagged = _site_rows(spark, device_days, link_m)
    first = F.min(F.struct("measurement_day", "latitude", "longitude"))
    return tagged.groupBy("device_id", "label").agg(
        first.alias("first_seen"), F.max("measurement_day").alias("site_last_day"),
        F.count_distinct("measurement_day").alias("site_days"), F.count(F.lit(1)).alias("site_rows"),
        F.count_distinct("latitude", "longitude").alias("site_positions"),
    ).select(
        "device_id", F.col("first_seen.latitude").alias("site_latitude"),
        F.col("first_seen.longitude").alias("site_longitude"),
        F.col("first_seen.measurement_day").alias("site_first_day"), "site_last_day", "site_days",
        "site_rows", "site_positions")
