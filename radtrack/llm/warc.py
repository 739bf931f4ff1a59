"""WARC archives of web pages: writing with revisit records, and reading that isn't fooled by payloads.

A page may quote a WARC record, so the text that opens a record also occurs inside payloads. Reading
cuts the files at every such place, in parallel and wherever a split begins. Each piece is a candidate
record and states by its length where its successor must begin. Only candidates that a chain of
successors reaches from the start of the file are records. Stretches in which each candidate's successor
is simply the next one are joined first, and pointer jumping over the stretches finds those reached,
in a number of rounds that grows with the logarithm of the quotes in a file.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radtrack.session import fresh_path
from radtrack.sources.tables import read_table

OPENING = "WARC/1.0\r\n"
#: Smallest payload in bytes that is stored once and revisited.
LEAST_REVISITED = 0

_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 as 32 base32 characters: five hex digits hold the bits of four of them."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(written_at: str) -> Column:
    """The text of a record after its opening. Its last line feed is left to the writer."""
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    body = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    return F.concat(
        F.lit(OPENING), F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"),
        F.lit(f"\r\nWARC-Date: {written_at}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), name("refers_to"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit(_END), body, F.lit(_END[:-1]))


def write_archives(spark: SparkSession, pages: DataFrame, path: str, least_revisited: int = LEAST_REVISITED) -> None:
    """Write a record for every row of `pages` (page_id, url, html) to uncompressed archives under `path`.

    Of equal payloads, the one with the largest page_id is stored and the others refer to it. Payloads
    shorter than `least_revisited` bytes are all stored. A null html is an empty payload. A repeated row
    becomes a record each time. A row without page_id is never referred to.
    """
    whole = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")) \
        .withColumn("digest", base32_sha1(F.col("payload")))
    known = whole.where(F.octet_length("payload") >= least_revisited).select("page_id", "digest")
    stored = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written first, so that its size is known: where few pages repeat, no page has to be shuffled.
    revisits = fresh_path(spark, "revisits")
    known.join(stored.drop("n"), "digest").where("NOT page_id <=> refers_to").distinct().write.parquet(revisits)
    small = spark.read.parquet(revisits).select(
        F.col("page_id").alias("own"), F.col("digest").alias("same"), "refers_to")
    joined = whole.join(small, F.col("page_id").eqNullSafe(F.col("own")) & (F.col("digest") == F.col("same")), "left")
    joined.select(_record(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))).write.text(path)


def _field(name: str) -> Column:
    return F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)


def _parsed(pieces: DataFrame) -> DataFrame:
    """Fields of candidate records from `value`, the text after the opening."""
    after = F.octet_length("head") + 4
    cut = pieces.withColumn("head", F.substring_index("value", _END, 1)) \
        .withColumn("length", _field("Content-Length").try_cast("long")) \
        .withColumn("block", F.expr("substring(cast(value AS binary), octet_length(head) + 5, cast(length AS int))")) \
        .withColumn("http", F.octet_length(F.substring_index(F.col("block").cast("string"), _END, 1)) + 4)
    payload = F.expr("substring(block, http + 1)")
    number = lambda name: F.regexp_extract(_field(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return cut.select(
        "file", "block_start", "id", F.octet_length("value").alias("size"),
        (len(OPENING) + after + F.col("length") + 4).alias("span"),
        F.lower(_field("WARC-Type")).alias("record_type"), number("WARC-Record-ID").alias("page_id"),
        number("WARC-Refers-To").alias("refers_to"), _field("WARC-Target-URI").alias("url"),
        F.regexp_extract(_field("WARC-Payload-Digest"), r"sha1:(\w+)", 1).alias("stated_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"),
        payload.cast("string").alias("payload"))


def _stretches(candidates: DataFrame) -> DataFrame:
    """Candidates (file, id, at, next) with the start of the stretch that each belongs to, as `stretch`.

    A stretch is entered only at its start: it ends before a candidate that another one points at from afar.
    """
    in_file = Window.partitionBy("file").orderBy("at")
    marked = candidates.withColumn("regular", F.coalesce(F.lag("next").over(in_file) == F.col("at"), F.lit(False)))
    far = candidates.withColumn("following", F.lead("at").over(in_file)).where("next <> following") \
        .select("file", F.col("next").alias("at"), F.lit(True).alias("entered")).distinct()
    starts = F.when(F.coalesce("entered", ~F.col("regular")), F.col("at"))
    return marked.join(far, ["file", "at"], "left").withColumn("stretch", F.last(starts, True).over(in_file))


def reached(spark: SparkSession, candidates: DataFrame) -> DataFrame:
    """The candidates (file, id, at, next) that a chain of successors reaches from position 0 of their file."""
    path = fresh_path(spark, "stretches")
    _stretches(candidates).select("file", "id", "at", "next", "stretch").write.parquet(path)
    members = spark.read.parquet(path)
    jumps = members.groupBy("file", "stretch").agg(F.max_by("next", "at").alias("next")) \
        .withColumn("found", F.col("stretch") == 0)
    count = -1
    while True:
        path = fresh_path(spark, "jumps")
        jumps.write.parquet(path)
        jumps = spark.read.parquet(path)
        now = jumps.where("found").count()
        if now == count:
            break
        count = now
        target = jumps.select("file", F.col("stretch").alias("next"), F.col("next").alias("beyond"))
        hit = jumps.where("found").select("file", F.col("next").alias("stretch"), F.lit(True).alias("hit")).distinct()
        jumps = jumps.join(target, ["file", "next"], "left").join(hit, ["file", "stretch"], "left") \
            .select("file", "stretch", F.col("beyond").alias("next"), (F.col("found") | F.coalesce("hit", F.lit(False))).alias("found"))
    return members.join(jumps.where("found").select("file", "stretch"), ["file", "stretch"], "left_semi")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under `path`: page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload.

    The size and digest of a revisit are those of the payload it refers to; its own payload is empty.
    """
    pieces = spark.read.option("lineSep", OPENING).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("id"), "value")
    stored = fresh_path(spark, "pieces")
    pieces.write.option("compression", "zstd").parquet(stored)  # from here on, ids are fixed
    pieces = spark.read.parquet(stored)
    parsed = _parsed(pieces)
    in_file = Window.partitionBy("file").orderBy("block_start", "id")
    before = F.sum(F.col("size") + len(OPENING)).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    # What stands before the first opening of a file is no candidate.
    candidates = parsed.select("file", "block_start", "id", "size", "span").withColumn("at", before - len(OPENING)) \
        .where("at IS NOT NULL").select("file", "id", "at", (F.col("at") + F.col("span")).alias("next"), "size")
    records = fresh_path(spark, "records")
    true = reached(spark, candidates.drop("size")).select("file", "id", "at", "next")
    every = candidates.select("file", "id", "at", "size").join(true.select("id", "next"), "id", "left")
    owner = F.last(F.when(F.col("next").isNotNull(), F.col("id")), True).over(Window.partitionBy("file").orderBy("at"))
    every.withColumn("owner", owner).withColumn("whole", F.col("at") + F.col("size") + len(OPENING) >= F.col("next")) \
        .select("id", "owner", "whole").write.parquet(records)
    records = spark.read.parquet(records)
    fields = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "stated_digest", "payload"]
    simple = parsed.join(records.where("whole").select("id"), "id", "left_semi").select(fields)
    # Records whose payload holds openings come in several pieces, which are put together again.
    # They are written first, so that their number is known: where few records are cut, no piece is shuffled.
    cut = fresh_path(spark, "cut")
    records.select("id", "owner").join(records.where("NOT whole").select(F.col("id").alias("owner")), "owner", "left_semi") \
        .write.parquet(cut)
    joined = pieces.join(spark.read.parquet(cut), "id") \
        .groupBy("owner").agg(F.sort_array(F.collect_list(F.struct("block_start", "id", "value"))).alias("parts"), F.first("file").alias("file")) \
        .select("file", F.lit(0).alias("block_start"), F.col("owner").alias("id"), F.array_join("parts.value", OPENING).alias("value"))
    found = simple.unionByName(_parsed(joined).select(fields))
    full = found.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("stated_digest"), F.col("payload_bytes").alias("full")).distinct()
    return found.join(full, ["refers_to", "stated_digest"], "left").select(
        "page_id", "url", "record_type", F.coalesce("full", "payload_bytes").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("stated_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "refers_to", "payload")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole pages table to archives and return what reading them back finds."""
    path = fresh_path(spark, "archives")
    write_archives(spark, read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
