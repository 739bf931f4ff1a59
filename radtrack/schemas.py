"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

MEASUREMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("unit", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

# Chunk rows as the CSV files hold them: every field is text.
CHUNK_TEXT = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("height", T.StringType()),
    T.StructField("measurement_day", T.StringType()),
    T.StructField("average_value", T.StringType()),
])

CHUNK_TYPED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("unit", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("measurement_day", T.DateType()),
    T.StructField("average_value", T.DoubleType()),
])

DEVICE_DAYS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("measurement_day", T.DateType()),
    T.StructField("unit", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("average_value", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

DEVICE_DAY_COLUMNS = [f.name for f in DEVICE_DAYS.fields]
MEASUREMENT_COLUMNS = [f.name for f in MEASUREMENTS.fields]

ELEVATION_REPLIES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

ELEVATION_CACHE = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("resolved_at", T.TimestampNTZType()),
])

# CSV headers of the chunk files and of the device-day table.
CHUNK_HEADERS = ["Device ID", "Unit", "Location", "Height", "Measurement Day", "Average Value"]
DEVICE_DAY_HEADERS = [
    "Device ID", "Measurement Day", "Unit", "Latitude", "Longitude", "Height", "Average Value", "Status",
]
