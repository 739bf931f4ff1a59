"""Personal data in texts: fixed formats first, then identifiers found by the words that introduce them.

E-mail addresses, IP addresses, card numbers and phone numbers have formats of their own. They are the
seeds of a bootstrapped search for identifiers that no format covers, such as customer or account
numbers. The one or two words before an identifier are a lexical pattern ("account number"). Patterns
and the identifiers they introduce form a graph, which Spark scores in rounds: a pattern is as good as
the share of its uses that introduce known identifiers, and an identifier is as credible as the patterns
that introduce it. Each round reaches one step farther from the seeds, and rounds go on until no score
changes noticeably. Patterns that stay credible and have introduced enough different identifiers mark
all that they introduce. Everyday words before an address don't qualify, since most of their uses
introduce nothing. That only shows in the whole corpus, so uses are counted in every text, also in those
without any identifier.

All graph tables are grouped before they are joined, and none is sent to the driver. It only gets a filter
of fixed size, which spares the tasks from counting word pairs that can't qualify.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radtrack.llm.words import slices
from radtrack.session import fresh_path
from radtrack.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that a pattern found.
FOUND_KIND = "identifier"
CREDIBLE = 0.7
#: Rounds end when no pattern's score has changed by more than this. No score can then jump any more.
NOTICEABLE = 0.01
FEWEST_IDENTIFIERS = 5
#: Bits of the filter for patterns whose uses are counted. Patterns that share a bit are counted in vain.
FILTER_BITS = 1 << 24

Span = tuple[str, int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^\s=:\"'(),;<>]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield begin, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def find_formats(text: str) -> list[Span]:
    """Spans (kind, start, end) in characters, by kind and start. Spans of one kind don't overlap."""
    if not _TELLING.search(text):
        return []
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def _introductions(text: str, seeds: list[Span]) -> list[tuple[str, str, bool, int, int]]:
    """Each identifier with a pattern before it: pattern, identifier, known, start, end."""
    known = {start: end for _, start, end in seeds}
    before: list[str] = []
    found, covered = [], 0
    for token in _TOKEN.finditer(text):
        start, end = token.span()
        if start < covered:
            continue
        patterns = [" ".join(before[-n:]) for n in (1, 2) if len(before) >= n]
        word = token[0].rstrip(".!?")
        seed = next((s for s in (start, start - 1) if s in known), None)
        if seed is not None:
            covered = known[seed]
            found += [(p, text[seed:covered].lower(), True, seed, covered) for p in patterns]
            before = []
            continue
        if len(word) >= 6 and sum(c.isdigit() for c in word) >= 3:
            found += [(p, word.lower(), False, start, start + len(word)) for p in patterns]
        before = [*before[-1:], word.lower()]
    return found


def _runs(text: str, seeds: list[Span]) -> Iterator[list[str]]:
    """Tokens that are followed by another token or a known identifier. Each such identifier ends a run."""
    at = 0
    for start, end in sorted({start: end for _, start, end in seeds}.items()):
        if start >= at and (start == 0 or not _TOKEN.match(text, start - 1)):
            yield _TOKEN.findall(text, at, start)
            rest = _TOKEN.match(text, end)
            at = rest.end() if rest else end
    yield _TOKEN.findall(text, at)[:-1]


def count_uses(texts: Iterable[str | None], counted: np.ndarray) -> Counter:
    """How often anything follows each pattern in these texts, for patterns with a bit in `counted`."""
    bits = counted.tobytes()

    def wanted(pattern: str) -> bool:
        bit = zlib.crc32(pattern.encode()) % FILTER_BITS
        return bool(bits[bit >> 3] >> (bit & 7) & 1)

    runs = [run for text in texts if text for run in _runs(text, find_formats(text))]
    tokens, pairs, uses = Counter(chain.from_iterable(runs)), Counter(), Counter()
    words = {token: word for token in tokens if wanted(word := token.rstrip(".!?").lower())}
    for token, word in words.items():
        uses[word] += tokens[token]
    # Two words introduce no more than the second one alone, so they only count if that one does.
    for run in runs:
        pairs.update(compress(zip(run, run[1:]), map(words.__contains__, run[1:])))
    for (first, second), n in pairs.items():
        pattern = f"{first.rstrip('.!?').lower()} {words[second]}"
        if wanted(pattern):
            uses[pattern] += n
    return uses


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_USES = "array<struct<pattern:string,identifier:string,known:boolean,start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_USE_TYPE = pa.list_(pa.struct([("pattern", pa.string()), ("identifier", pa.string()), ("known", pa.bool_()),
                                ("start", pa.int32()), ("end", pa.int32())]))


def _records(names: tuple[str, ...], rows: Iterable[tuple]) -> list[dict]:
    return [dict(zip(names, row)) for row in rows]


def _scan(docs: DataFrame) -> DataFrame:
    """Spans with a format, and what the patterns of each text introduce."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            spans, found = [], []
            for text in rows.column("text").to_pylist():
                own = find_formats(text or "")
                used = _introductions(text, own) if text and _TELLING.search(text) else []
                spans.append(_records(("kind", "start", "end"), own))
                found.append(_records(("pattern", "identifier", "known", "start", "end"), used))
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "copy": rows.column("copy"),
                                   "spans": pa.array(spans, _SPAN_TYPE), "found": pa.array(found, _USE_TYPE)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("copy"), "text").mapInArrow(
        run, f"doc_id {kind}, copy long, spans {_SPANS}, found {_USES}")


def _filter(patterns: DataFrame) -> np.ndarray:
    """FILTER_BITS bits as bytes, with one set for each pattern."""
    bit = F.crc32(F.col("pattern").cast("binary")) % FILTER_BITS
    rows = patterns.select(bit.alias("bit")).groupBy(F.expr("bit div 32").alias("place")) \
        .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 32 AS int)))").alias("bits")).toArrow()
    counted = np.zeros(FILTER_BITS // 32, "<u4")
    counted[rows.column("place").to_numpy()] = rows.column("bits").to_numpy()
    return counted.view(np.uint8)


def pattern_uses(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, uses) over all texts. Some patterns that aren't in `patterns` may be there too.

    `patterns` must hold the second word of each of its word pairs, as every table of introductions does.
    """
    counted = _filter(patterns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            uses = count_uses(rows.column("text").to_pylist(), counted)
            yield pa.record_batch({"pattern": pa.array(uses.keys(), pa.string()), "uses": pa.array(uses.values(), pa.int64())})

    return docs.select("text").mapInArrow(run, "pattern string, uses long").groupBy("pattern").agg(F.sum("uses").alias("uses"))


def credible_patterns(spark: SparkSession, docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """(pattern) that mark identifiers, scored over the whole corpus from the known ones."""
    def stored(table: DataFrame) -> DataFrame:
        """Joins between stored tables can split a frequent pattern over many tasks."""
        path = fresh_path(spark, "patterns")
        table.write.parquet(path)
        return spark.read.parquet(path)

    edges = stored(scanned.select(F.inline("found")).groupBy("pattern", "identifier").agg(
        F.count(F.lit(1)).alias("n"), F.max("known").alias("known")))
    # A pattern that has introduced few different identifiers can't qualify in any round.
    enough = stored(edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("different"))
                    .where(F.col("different") >= FEWEST_IDENTIFIERS))
    edges = stored(edges.join(stored(enough.join(pattern_uses(docs, enough), "pattern")), "pattern"))
    scored = edges.withColumns({"belief": F.col("known").cast("double"), "before": F.lit(0.0)})
    while True:
        patterns = stored(scored.groupBy("pattern").agg(
            (F.sum(F.col("belief") * F.col("n")) / (F.first("uses") + 1)).alias("score"), F.first("before").alias("before")))
        if patterns.where(F.abs(F.col("score") - F.col("before")) > NOTICEABLE).isEmpty():
            return patterns.where(F.col("score") >= CREDIBLE).select("pattern")
        patterns = patterns.select("pattern", F.col("score").alias("before"))
        identifiers = edges.join(patterns, "pattern").groupBy("identifier").agg(
            F.when(F.max("known"), 1.0).otherwise(F.max("before")).alias("belief"))
        scored = edges.join(identifiers, "identifier").join(patterns, "pattern")


def _introduced(spark: SparkSession, docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """(doc_id, copy, added) of the texts in which a credible pattern introduces a new identifier."""
    new = scanned.select("doc_id", "copy", F.inline("found")).where("NOT known")
    return new.join(credible_patterns(spark, docs, scanned), "pattern").groupBy("doc_id", "copy").agg(
        F.sort_array(F.collect_set(F.struct(F.lit(FOUND_KIND).alias("kind"), "start", "end"))).alias("added"))


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) of every row: spans with a format, and all spans, by kind and start.

    Positions count characters, and ends are exclusive. Null and empty texts have no spans. Repeated rows
    have equal spans; rows with one doc_id and other texts have their own. Other columns are left out.
    """
    path = fresh_path(spark, "spans")
    _scan(docs).write.parquet(path)
    scanned = spark.read.parquet(path)
    added = _introduced(spark, docs, scanned).select(F.col("doc_id").alias("own"), F.col("copy").alias("twin"), "added")
    return scanned.select("doc_id", "copy", "spans").join(
        added, F.col("doc_id").eqNullSafe(F.col("own")) & (F.col("copy") == F.col("twin")), "left") \
        .select("doc_id", F.col("spans").alias("base"), F.concat("spans", F.coalesce("added", F.array())).alias("spans"))


def mask_text(text: str, spans: Iterable[Span]) -> str:
    """Put the kind in angle brackets in place of each span; spans that overlap become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data masked in `text`; null texts stay null.

    If there is a column `n_chars`, it is set to the new length of the text.
    """
    path = fresh_path(spark, "spans")
    _scan(docs).write.parquet(path)
    added = _introduced(spark, docs, spark.read.parquet(path)).select(
        F.struct(F.col("doc_id").alias("own"), F.col("copy").alias("twin"), "added").alias("added"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = whole.join(added, F.col("doc.doc_id").eqNullSafe(F.col("added.own"))
                        & (F.xxhash64("doc.text") == F.col("added.twin")), "left") \
        .select("doc.*", F.col("added.added").alias("__added"))

    columns = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            texts = []
            for text, more in zip(rows.column("text").to_pylist(), rows.column("__added").to_pylist()):
                spans = find_formats(text or "") + [(s["kind"], s["start"], s["end"]) for s in more or ()]
                texts.append(mask_text(text, spans) if spans else text)
            new = {"text": pa.array(texts, pa.string())}
            if "n_chars" in columns:
                new["n_chars"] = pa.array([None if t is None else len(t) for t in texts], rows.column("n_chars").type)
            yield pa.record_batch({c: new[c] if c in new else rows.column(c) for c in columns})

    return joined.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of the whole documents table: counts by kind, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(spark, read_table(spark, folder, "documents")).select(
        "doc_id", *map(number, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
