"""Approximate reports stay within their error bounds; incremental updates equal full recomputation."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from radtrack.operators import movement
from radtrack.plans import incremental, jobs
from radtrack.sources import tables

from compare import assert_same_rows, spark_rows


def test_distinct_device_estimates(spark, sf_small):
    m = tables.measurements(spark, sf_small).where(F.col("captured_at").isNotNull())
    exact = m.groupBy(F.to_date("captured_at").alias("measurement_day")).agg(
        F.count_distinct("device_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    got = jobs.approx_distinct_devices_daily(spark, sf_small).join(exact, "measurement_day").collect()
    assert got and all(r["readings"] == r["n"] for r in got)
    err = [abs(r["approx_devices"] - r["exact"]) / max(r["exact"], 1) for r in got]
    assert all(r["approx_devices"] == r["exact"] for r in got if r["exact"] < 10)
    assert sum(e <= 0.05 for e in err) >= 0.95 * len(err)
    assert max(err) <= 0.15


def test_value_quantiles_within_rank_bounds(spark, sf_small):
    m = tables.measurements(spark, sf_small).where(
        F.col("captured_at").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")) \
        .withColumn("month", F.trunc(F.to_date("captured_at"), "month"))
    w = Window.partitionBy("unit", "month")
    ranked = m.select("unit", "month", "value").withColumn("n", F.count(F.lit(1)).over(w))
    est = jobs.approx_value_quantiles(spark, sf_small)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        joined = ranked.join(est.select("unit", "month", col), ["unit", "month"], "inner")
        counts = joined.groupBy("unit", "month", "n", col).agg(
            F.count_if(F.col("value") < F.col(col)).alias("below"),
            F.count_if(F.col("value") <= F.col(col)).alias("upto")).collect()
        for r in counts:
            target = q * r["n"]
            if r["n"] <= 100:
                # Exact: the smallest value whose 1-based rank is at least q * n.
                assert r["upto"] >= target and r["below"] < target, (col, r)
            else:
                tol = 0.01 * r["n"]
                assert r["below"] - tol <= target <= r["upto"] + tol, (col, r)


def test_incremental_update_equals_full_recomputation(spark, sf_small):
    chunks = tables.daily_chunks(spark, sf_small)
    updated = incremental.incremental_movement_update(spark, chunks)
    full = movement.chunk_movement_days(chunks)
    assert_same_rows(spark_rows(updated), spark_rows(full))
