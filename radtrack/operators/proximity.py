"""Pairs of rows that lie close together on the ellipsoid.

Positions become Earth-centred points in a grid of cells a few times as wide as
the distance looked for.  The straight line is never longer than the way along
the surface, so whatever is close to a row lies in the cells that a box around
its point touches, also near the poles and across the antimeridian.  Of each two
rows one stays in its own cell and the other visits, so no pair is met twice.

Where very many rows share a cell, they are dealt into slots of ``CROWD`` rows,
and whoever visits the cell visits every slot.  All pairs are still found, but a
crowded cell is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radtrack.functions import geodesy

CROWD = 1000
# Width of a cell in distances: wider cells have fewer visitors, narrower ones fewer rows that are not near.
CELL_WIDTH = 4
_CELL = {"x": "__cx", "y": "__cy", "z": "__cz"}


def with_point(df: DataFrame, name: str = "__point") -> DataFrame:
    """Add the Earth-centred point (x, y, z in metres) of latitude and longitude."""
    x, y, z = geodesy._ecef(F.col("latitude"), F.col("longitude"))
    return df.withColumn(name, F.struct(x.alias("x"), y.alias("y"), z.alias("z")))


def surface_m(a: Column, b: Column) -> Column:
    """Distance along the surface between two near points of ``with_point``."""
    squares = [(a[c] - b[c]) * (a[c] - b[c]) for c in "xyz"]
    return geodesy.short_geodesic_m(F.sqrt(squares[0] + squares[1] + squares[2]))


def near_pairs(rows: DataFrame, within_m: float, differ: str, same: list[str], crowd: int = CROWD) -> DataFrame:
    """(a, b): each two rows at most ``within_m`` metres apart, as structs of all columns.

    Both have equal, known values in the columns ``same`` and other values in ``differ``; a has the smaller one.
    """
    placed = with_point(rows.select(F.struct("*").alias("row"), *{*same, "latitude", "longitude"}))
    cell = lambda c, shift=0.0: F.floor((F.col(f"__point.{c}") + shift) / (CELL_WIDTH * within_m))
    keys = [*same, *_CELL.values()]
    cells = placed.select(*same, *[cell(c).alias(name) for c, name in _CELL.items()], F.col("row").alias("a"), F.col("__point").alias("__p"))
    crowded = cells.groupBy(*keys).count().where(F.col("count") > crowd) \
        .select(*keys, F.ceil(F.col("count") / crowd).cast("int").alias("__slots"))
    slots = F.coalesce("__slots", F.lit(1))
    here = cells.join(crowded, keys, "left").select(
        *keys, F.pmod(F.xxhash64("a"), slots).cast("int").alias("__slot"), "a", "__p")
    reach = within_m + 1e-6  # positions are rounded to nanometres at this distance from the centre
    visits = placed
    for c, name in _CELL.items():
        visits = visits.withColumn(name, F.explode(F.sequence(cell(c, -reach), cell(c, reach))))
    there = visits.join(crowded, keys, "left").select(
        *keys, F.explode(F.sequence(F.lit(0), slots - 1)).alias("__slot"), F.col("row").alias("b"), F.col("__point").alias("__q"))
    return here.join(there, [*keys, "__slot"]).where(F.col(f"a.{differ}") < F.col(f"b.{differ}")) \
        .where(surface_m(F.col("__p"), F.col("__q")) <= within_m).select("a", "b")
