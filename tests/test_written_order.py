"""Rows of written CSV files stand in the order that readers rely on."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from radtrack.plans import jobs
from radtrack.session import fresh_path
from radtrack.sources import files, tables


def lines(path: str) -> list[dict]:
    with open(path, newline="") as f:
        return list(csv.DictReader(f))


def test_device_days_are_in_device_and_day_order(spark, odd_folder):
    path = fresh_path(spark, "days")
    files.write_device_days_csv(jobs.device_day_text(tables.device_days(spark, odd_folder).repartition(7)), path)
    (only,) = glob.glob(f"{path}/part-*.csv")
    keys = [(int(r["Device ID"]), r["Measurement Day"]) for r in lines(only)]
    assert keys == sorted(keys) and len(keys) == tables.device_days(spark, odd_folder).count()
