"""Accepted and rejected rows are all rows, and parse failures are counted by the scan that types the rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Observation

from radtrack.functions.text import MISSING_TOKENS
from radtrack.operators import movement, readings
from radtrack.session import fresh_path
from radtrack.sources import files, tables

from compare import assert_same_rows, norm, spark_rows


def all_rows(*parts) -> Counter:
    return Counter(tuple(map(norm, r)) for part in parts for r in part.collect())


def test_readings_are_split_without_loss(spark, odd_folder):
    m = tables.measurements(spark, odd_folder)
    good, bad = files.write_judged(readings.with_quarantine_reason(m), fresh_path(spark, "judged"))
    assert bad.where("reason IS NULL").isEmpty() and not good.isEmpty()
    assert all_rows(good.select(m.columns), bad.select(m.columns)) == all_rows(m)


def test_chunk_rows_are_split_without_loss(spark, odd_folder):
    chunks = tables.daily_chunks(spark, odd_folder)
    good, bad = files.write_judged(movement.judged_chunk_rows(chunks), fresh_path(spark, "judged"))
    assert good.count() + bad.count() == chunks.count() and good.where("text IS NOT NULL").isEmpty()
    assert not all_rows(bad.select("text.*")) - all_rows(chunks)


def test_parse_failures_are_counted_on_the_way(spark, odd_folder):
    chunks, counts = tables.daily_chunks(spark, odd_folder), Observation()
    path = fresh_path(spark, "typed")
    movement.observed_chunk_rows(chunks, counts).write.parquet(path)
    assert_same_rows(spark_rows(spark.read.parquet(path)), spark_rows(movement.typed_chunk_rows(chunks)))
    given, typed = chunks.collect(), movement.typed_chunk_rows(chunks)
    want = {"rows": len(given)}
    for c in ("device_id", "height", "measurement_day", "average_value"):
        want[f"bad_{c}"] = sum(r[c] is not None and r[c] not in MISSING_TOKENS for r in given) - typed.where(f"{c} IS NOT NULL").count()
    assert counts.get == want
