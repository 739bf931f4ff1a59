"""CSV chunk files and table writes.

* Chunk files: one CSV with the extract's header per date range, named
  ``measurements_<start>_to_<end>.csv``, as the movement stage expects.  Spark
  writes them to a fresh folder first and they are then moved into place, so
  nobody reads a half-written file and a rewrite of some ranges leaves the
  files of all others alone.
* Tables are replaced by writing the new version to a fresh path and then
  swapping folders, so a failed job leaves the old version readable.
* Replaced versions are kept: those of tables under a name with ``.old-``, those
  of single files and folders under ``_replaced-...``, which readers skip.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radtrack.functions.text import parse_device_id
from radtrack.schemas import CHUNK_HEADERS, DEVICE_DAY_HEADERS

CHUNK_FIELDS = ["device_id", "unit", "location", "height", "measurement_day", "average_value"]

# Extract CSV header names mapped to column names.
_CHUNK_HEADER_TO_COLUMN = dict(zip(CHUNK_HEADERS, CHUNK_FIELDS))


# The range in a chunk file's name; a range written as several files numbers them.
CHUNK_IN_NAME = r"^measurements_(.+?)(?:\.\d+)?\.csv(?:\.csv)?$"


def write_chunk_csv(rows: DataFrame, out_dir: str, single_file: bool = True) -> None:
    """Write text rows with a ``chunk`` column as one CSV file per range, replacing the files of these ranges.

    With ``single_file`` each range is one file in day order, which puts a
    whole range in one write task; otherwise ranges are range-partitioned by
    day, giving files ``measurements_<range>.<number>.csv`` in day order.
    """
    spark = rows.sparkSession
    if single_file:
        laid_out = rows.repartition("chunk")
    else:
        laid_out = rows.repartitionByRange("chunk", "measurement_day")
    laid_out = laid_out.sortWithinPartitions("chunk", "measurement_day")
    renamed = laid_out.select("chunk", *[F.col(c).alias(h) for h, c in _CHUNK_HEADER_TO_COLUMN.items()])
    staging = f"{out_dir.rstrip('/')}.new-{uuid.uuid4().hex[:8]}"
    (renamed.write
     .option("header", True)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "")
     .option("nullValue", "")
     .partitionBy("chunk")
     .csv(staging))
    moves, written = {}, set()
    for folder in list_names(spark, staging):
        if folder.startswith("chunk="):
            label = folder[len("chunk="):]
            parts = [n for n in list_names(spark, f"{staging}/{folder}") if n.endswith(".csv")]
            numbers = [""] if len(parts) == 1 else [f".{k:05d}" for k in range(len(parts))]
            moves |= {f"measurements_{label}{k}.csv": f"{staging}/{folder}/{n}" for k, n in zip(numbers, parts)}
            written.add(label)
    stale = [n for n in list_names(spark, out_dir) if (m := re.match(CHUNK_IN_NAME, n)) and m[1] in written]
    replace_parts(spark, out_dir, moves, stale)
    remove_staging(spark, staging)


def write_judged(judged: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows and the ``reason`` that some were rejected for in one pass: (accepted rows, rejected rows).

    Both are parts of the table at ``path``, so together they are all rows, each judged once.
    """
    judged.withColumn("accepted", F.col("reason").isNull()).write.partitionBy("accepted").parquet(path)
    stored = judged.sparkSession.read.schema(judged.schema.add("accepted", T.BooleanType())).parquet(path)
    return stored.where("accepted").drop("accepted", "reason"), stored.where("NOT accepted").drop("accepted")


CHUNK_FILE_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h in CHUNK_HEADERS])


def chunk_paths(spark: SparkSession, folder: str, labels: Iterable[str]) -> list[str]:
    """The chunk files under ``folder`` whose range is one of ``labels``."""
    wanted = set(labels)
    return [f"{folder.rstrip('/')}/{n}" for n in list_names(spark, folder)
            if (m := re.match(CHUNK_IN_NAME, n)) and m[1] in wanted]


def read_chunk_csv(spark: SparkSession, source: str | list[str], glob: str = "measurements_*.csv") -> DataFrame:
    """Read every chunk CSV in a folder, or the files of a list, as text rows with a ``source_file`` column.

    All fields stay text (the typed view is ``movement.typed_chunk_rows``);
    an empty field reads as the empty string.  ``source_file`` is the file's
    own name, and ``chunk`` the range in it.
    """
    df = (spark.read.schema(CHUNK_FILE_SCHEMA)
          .option("header", True)
          .option("escape", '"')
          .option("emptyValue", "")
          .option("nullValue", None)
          .option("pathGlobFilter", glob)
          .csv(source))
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return df.select(
        name.alias("source_file"), F.regexp_extract(name, CHUNK_IN_NAME, 1).alias("chunk"),
        *[F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(c) for h, c in _CHUNK_HEADER_TO_COLUMN.items()])


def write_device_days_csv(text_rows: DataFrame, path: str) -> None:
    """Write device-day text rows as one CSV with the table's header, ordered by device and day.

    ``text_rows`` must carry ``__order_device`` and ``__order_day`` sort keys;
    a global sort range-partitions the rows, and one output file is produced
    by collapsing the sorted partitions in order.
    """
    cols = ["device_id", "measurement_day", "unit", "latitude", "longitude", "height", "average_value", "status"]
    ordered = text_rows.orderBy("__order_device", "__order_day").select(
        *[F.col(c).alias(h) for c, h in zip(cols, DEVICE_DAY_HEADERS)])
    (ordered.coalesce(1).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("emptyValue", "").option("nullValue", "")
     .csv(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly under ``folder``, sorted; none if it does not exist."""
    fs, p = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def replace_parts(spark: SparkSession, target: str, moves: dict[str, str], stale: Iterable[str] = ()) -> None:
    """Give each path in ``moves`` its name (the key) under the folder ``target``, and set ``stale`` names aside.

    What had one of these names before goes to a new folder ``_replaced-...`` there.  Only names are changed, no
    data is copied, and everything else under ``target`` stays as it is.
    """
    target = target.rstrip("/")
    fs, root = _fs(spark, target)
    fs.mkdirs(root)
    path = lambda p: _fs(spark, p)[1]
    aside = f"{target}/_replaced-{uuid.uuid4().hex[:8]}"
    for name in sorted({*moves, *stale}):
        old = path(f"{target}/{name}")
        had = fs.exists(old)
        if had:
            fs.mkdirs(path(aside))
            if not fs.rename(old, path(f"{aside}/{name}")):
                raise OSError(f"could not move {target}/{name} aside")
        if name in moves:
            moved = False
            try:
                moved = fs.rename(path(moves[name]), old)
            finally:
                if had and not moved:
                    fs.rename(path(f"{aside}/{name}"), old)
            if not moved:
                raise OSError(f"could not move {moves[name]} to {target}/{name}")


def remove_staging(spark: SparkSession, staging: str) -> None:
    """Delete what is left of a folder that this run wrote and then emptied by ``replace_parts``."""
    fs, made_here = _fs(spark, staging)
    fs.delete(made_here, True)


def _swap_in(spark: SparkSession, staging: str, target: str) -> str:
    """Give the folder ``staging`` the name ``target``; if that fails, the old version gets its name back."""
    fs, tgt = _fs(spark, target)
    _, stg = _fs(spark, staging)
    previous, moved = "", False
    if fs.exists(tgt):
        previous = f"{target.rstrip('/')}.old-{uuid.uuid4().hex[:8]}"
        _, old = _fs(spark, previous)
        if not fs.rename(tgt, old):
            raise OSError(f"could not move {target} aside")
    try:
        moved = fs.rename(stg, tgt)
    finally:
        if previous and not moved:
            fs.rename(old, tgt)
    if not moved:
        raise OSError(f"could not move {staging} to {target}")
    return previous


def replace_table(spark: SparkSession, df: DataFrame, target: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new sibling folder, then swap it in place of ``target``.

    The old version is renamed aside (not deleted) before the new one takes
    its name, so a failure at any step leaves a complete version readable.
    Returns the path of the previous version, or '' if there was none.
    """
    staging = f"{target.rstrip('/')}.new-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).mode("errorifexists").save(staging)
    return _swap_in(spark, staging, target)


def read_chunk_csv_stream(spark: SparkSession, folder: str, files_per_batch: int = 10) -> DataFrame:
    """Chunk CSV files arriving in ``folder`` as a stream of text rows with ``source_file``."""
    df = (spark.readStream.schema(CHUNK_FILE_SCHEMA)
          .option("header", True).option("escape", '"').option("emptyValue", "").option("nullValue", None)
          .option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", "*.csv*")
          .csv(folder))
    return df.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
        *[F.col(f"`{h}`").alias(c) for h, c in _CHUNK_HEADER_TO_COLUMN.items()],
    )


# Typed columns of a device-day CSV, by header; any other column passes through as text.
DEVICE_DAY_CSV_TYPES = {
    "Device ID": ("device_id", "bigint"), "Measurement Day": ("measurement_day", "date"),
    "Unit": ("unit", "string"), "Latitude": ("latitude", "double"), "Longitude": ("longitude", "double"),
    "Height": ("height", "double"), "Average Value": ("average_value", "double"), "Status": ("status", "string"),
}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a device-day CSV with its header, all columns as text; empty fields are NULL."""
    raw = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    lacking = [h for h in ("Latitude", "Longitude", "Height") if h not in raw.columns]
    if lacking:
        raise ValueError(f"{path} lacks columns {lacking}")
    return raw


def read_device_days_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a device-day CSV with typed columns; an id such as ``7.0`` is 7.

    Only Latitude, Longitude and Height are required; other columns are kept
    under their header names as text.
    """
    def typed(header: str) -> Column:
        if header not in DEVICE_DAY_CSV_TYPES:
            return F.col(f"`{header}`")
        name, kind = DEVICE_DAY_CSV_TYPES[header]
        text = F.col(f"`{header}`")
        return (parse_device_id(text) if name == "device_id" else text.try_cast(kind)).alias(name)

    raw = read_csv_text(spark, path)
    return raw.select(*map(typed, raw.columns))


def replace_csv_table(spark: SparkSession, df: DataFrame, target: str) -> str:
    """Replace the CSV table at ``target`` with ``df`` (header row, no index), old version kept aside."""
    staging = f"{target.rstrip('/')}.new-{uuid.uuid4().hex[:8]}"
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("nullValue", "").csv(staging))
    return _swap_in(spark, staging, target)
