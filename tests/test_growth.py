"""Steps whose cost must not outgrow their input."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from radtrack.operators import levels, movement, readings
from radtrack.schemas import DEVICE_DAYS, MEASUREMENTS
from radtrack.streaming.movement_state import SUMMARY, DeviceLabels

from compare import plan_text


class _Entry:
    """A state entry that counts how often it is read and stored."""

    def __init__(self):
        self.value, self.calls = None, 0

    def exists(self):
        return self.value is not None

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value


def test_days_of_a_device_are_read_and_stored_together():
    entry = _Entry()
    labels = DeviceLabels()
    labels.init(type("Handle", (), {"getValueState": lambda self, name, schema: entry})())
    day = lambda k: dt.date(2015, 1, 1) + dt.timedelta(k)
    frame = lambda days, batch: pd.DataFrame([(7, day(k), "cpm", 50.0, 10.0 + k, None, 1.0, batch) for k in days],
                                             columns=[*SUMMARY.names, "batch_id"])
    first = pd.concat(labels.handleInputRows((7,), [frame(range(0, 100, 2), 0)], None))
    second = pd.concat(labels.handleInputRows((7,), [frame([51], 1)], None))
    assert len(first) == 50 and entry.calls == 3
    assert second["measurement_day"].tolist() == [day(51)] and len(entry.value[0]) == 51


def test_matches_are_shuffled_once(spark):
    days = spark.createDataFrame([(d, dt.date(2015, 1, k + 1), "cpm", 50.0, 10.0, None, float(d + k), "Stationary")
                                  for d in (1, 2, 3) for k in range(4)], DEVICE_DAYS)
    found = levels.colocated_ratios(days)
    assert [(r["device_a"], r["device_b"], r["matches"], r["days"]) for r in found.orderBy("device_a", "device_b").collect()] \
        == [(1, 2, 4, 4), (1, 3, 4, 4), (2, 3, 4, 4)]
    above_join = plan_text(found).split("Join")[0]
    assert above_join.count("Exchange") == 1


def test_tasks_for_repeated_readings_follow_their_number(spark):
    rows = spark.range(1000).select(F.col("id") % 400, *[F.lit(None).cast(f.dataType).alias(f.name) for f in MEASUREMENTS.fields[1:]]) \
        .toDF(*MEASUREMENTS.names)
    report = readings.duplicate_report(rows, rows_per_task=50)
    assert "hashpartitioning(id" in plan_text(report) and ", 20)" in plan_text(report)
    assert report.count() == 400 and report.agg(F.sum("copies")).first()[0] == 1000


def test_ties_on_upload_keep_all_columns(spark):
    at = dt.datetime(2015, 1, 1)
    rows = [(1, 7, "cpm", "b", None, at, 2.0, at), (1, 7, "cpm", "a", 3.0, at, None, at), (2, None, None, None, None, None, None, None)]
    kept = readings.first_upload_per_id(spark.createDataFrame(rows, MEASUREMENTS)).orderBy("id").collect()
    assert [tuple(r) for r in kept] == [rows[1], rows[2]]


def test_code_for_chunk_rows_is_short_enough_to_compile(spark):
    names = ["source_file", "chunk", "device_id", "unit", "location", "height", "measurement_day", "average_value"]
    rows = spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in names])
    plan = movement.judged_chunk_rows(rows)._jdf.queryExecution().executedPlan()
    stages = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package").codegenStringSeq(plan)
    # The JVM never compiles methods of more than 8,000 bytes, but interprets them for each row.
    sizes = [stages.apply(k)._3().maxMethodCodeSize() for k in range(stages.size())]
    assert sizes and max(sizes) < 8000
