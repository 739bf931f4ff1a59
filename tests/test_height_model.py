"""The spatial height model beats a constant guess on held-out points of a smooth surface."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from radtrack.operators import height_model


def test_held_out_error_beats_the_mean(spark):
    rnd = random.Random(3)
    pts = []
    for _ in range(1500):
        lat, lon = 35.0 + rnd.random() * 0.2, 139.0 + rnd.random() * 0.2
        # A made-up smooth terrain with a little noise.
        h = 100 + 800 * (lat - 35.0) + 300 * math.sin((lon - 139.0) * 30) + rnd.gauss(0, 1)
        pts.append((lat, lon, h))
    resolved = spark.createDataFrame(pts, "latitude double, longitude double, elevation double")
    power, scores = height_model.train_power(resolved, radius_m=2000.0)
    best = scores.where(F.col("power") == power).first()
    mean = sum(p[2] for p in pts) / len(pts)
    baseline = sum(abs(p[2] - mean) for p in pts) / len(pts)
    assert best["scored"] > 100
    assert best["mae"] < baseline / 5


def test_every_neighbour_within_radius_is_used(spark):
    pts = spark.createDataFrame([(0.0, 0.0, 10.0), (0.0, 0.001, 20.0), (0.0, 0.5, 99.0)],
                                "latitude double, longitude double, elevation double")
    target = spark.createDataFrame([(0.0, 0.0005)], "latitude double, longitude double")
    est = height_model.idw(height_model.neighbour_pairs(target, pts, 2000.0), 2.0).first()
    assert est["neighbours"] == 2
    assert abs(est["estimated_height"] - 15.0) < 1e-6
