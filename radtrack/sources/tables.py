"""Parquet tables of the sensor system, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "measurements")


def daily_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_chunks")


def device_days(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_days")


def elevation_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "elevation_replies")


def elevation_cache(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "elevation_cache")


def nan_to_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN by NULL so comparisons and aggregates skip it.

    In Spark ``NaN > 5`` is true and ``avg`` does not skip NaN, while the
    pipeline treats NaN as missing throughout.
    """
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})


def measurements_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with NaN heights and values read as NULL."""
    return nan_to_null(measurements(spark, folder), "height", "value")
