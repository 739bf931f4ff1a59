"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints that are equal become one node first, so a group of exact copies costs one row. Links
between different fingerprints are found by pigeonring filtering. The 64 bits form a ring of one
segment more than the allowed number of differing bits. If two fingerprints are close enough, some
segment starts a chain in which every prefix of k segments differs in at most k - 1 bits. The first
segments of each possible chain become a join key, and one side tries out the bits that may differ in
them. The longer prefixes are checked next, and the full distance last. No pair is missed. A key covers
two segments, about 26 bits. From some 25 billion fingerprints on, it covers three: then the pairs that
meet by chance under two would cost more than the twenty times as many keys that three need.

A very large family of near copies can still crowd one key. Its fingerprints are linked through the
points halfway between them instead: two fingerprints differ in at most d bits exactly when some
point lies within d/2 of both. At most a few thousand fingerprints lie around a point, so no group
grows with the data, and no pairs are made.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radtrack.llm.words import slices, split_words
from radtrack.operators.components import connected_components
from radtrack.session import fresh_path
from radtrack.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Pairs that a join compares in the time it takes to shuffle one more key.
PAIRS_PER_KEY = 20
#: Different fingerprints under one join key from which on they are linked through halfway points.
CROWDED = 2000

_SEED = 42
_LANES = np.arange(8) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _majority(hashes: np.ndarray) -> int:
    """The 64 bits that are set in more than half of the hashes, as a signed integer."""
    octets = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _LANES).ravel(), minlength=2048)
    set_in = (octets.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(texts: pa.Array, size: int) -> Iterator[int]:
    words = split_words(texts, lower=True)
    joined, starts, ends = words.joined, words.starts, words.starts + words.lengths
    digest = xxhash.xxh64_intdigest
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if a == b:
            yield 0
            continue
        begins = starts[a:max(b - size, a) + 1].tolist()
        stops = ends[min(a + size, b) - 1:b].tolist()
        yield _majority(np.array([digest(joined[x:y], _SEED) for x, y in zip(begins, stops)], "<u8"))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, copy, fingerprint) of every row: a hash of the text, and the fingerprint as a signed 64-bit integer.

    A-Z are lower-cased. A text shorter than one shingle counts as one shingle. Texts without words,
    null ones included, have fingerprint zero. Other columns are ignored; repeated rows stay.
    """
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = pa.array(list(_fingerprints(rows.column("text"), shingle_words)), pa.int64())
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "copy": rows.column("copy"), "fingerprint": found})

    return docs.select("doc_id", F.xxhash64("text").alias("copy"), "text").mapInArrow(
        run, f"doc_id {kind.simpleString()}, copy long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _chains(max_bits: int) -> list[tuple[int, list[int]]]:
    """For each start: how far to rotate right, and the bits that the first 1, 2, ... segments cover."""
    edges = [round(64 * k / (max_bits + 1)) for k in range(max_bits + 2)]
    out = []
    for k, start in enumerate(edges[:-1]):
        widths = np.diff(edges)
        out.append((start, np.cumsum(np.roll(widths, -k)).tolist()))
    return out


def _turned(column: str) -> str:
    """SQL that rotates a fingerprint right, so that the chain's first segment comes lowest."""
    return f"(shiftrightunsigned({column}, turn) | if(turn = 0, 0L, shiftleft({column}, 64 - turn)))"


def _flips(covered: list[int]) -> list[int]:
    """The ways in which a key may differ: at most k - 1 bits in each prefix of k segments, as bit masks."""
    ways = [flips for n in range(len(covered)) for flips in combinations(range(covered[0], covered[-1]), n)
            if all(sum(bit < end for bit in flips) <= k for k, end in enumerate(covered))]
    return [sum(1 << bit for bit in flips) for flips in ways]


def key_segments(fingerprints: int, max_bits: int) -> int:
    """How many segments a join key should cover, so that keys and the pairs they bring cost least together."""
    covered = _chains(max_bits)[0][1]
    cost = lambda n: len(_flips(covered[:n])) * (PAIRS_PER_KEY + fingerprints / 2 ** covered[n - 1])
    return min(range(min(2, max_bits), min(3, max_bits) + 1), key=cost)


def _keys(nodes: DataFrame, max_bits: int, segments: int, flips: bool) -> DataFrame:
    """Join keys (fp, chain, turn, flip, key): one for each chain and, with `flips`, for each way to differ."""
    chains = []
    for k, (turn, covered) in enumerate(_chains(max_bits)):
        tries = _flips(covered[:segments]) if flips else [0]
        chains.append(F.struct(F.lit(k).alias("chain"), F.lit(turn).alias("turn"),
                               F.lit((1 << covered[segments - 1]) - 1).cast("long").alias("mask"),
                               F.lit(np.array(tries, np.int64)).alias("tries")))
    keys = nodes.select("fp", F.inline(F.array(*chains))) \
        .select("fp", "chain", "turn", F.expr(f"{_turned('fp')} & mask").alias("key"), F.explode("tries").alias("flip"))
    # Of two keys that differ, the side with a zero at the lowest of these bits tries the other's.
    return keys.where("key & flip & -flip = 0").withColumn("key", F.expr("key ^ flip"))


def _links_by_key(probes: DataFrame, own: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Pairs that meet under a key, pass the budget of every longer chain and then the full distance."""
    pairs = probes.join(own.select(F.col("fp").alias("other"), "chain", "key"), ["chain", "key"]) \
        .where("flip <> 0 OR fp < other").withColumn("x", F.expr("fp ^ other"))
    chains = _chains(max_bits)
    for n in range(segments, max_bits):
        masks = ", ".join(f"{(1 << covered[n]) - 1}L" for _, covered in chains)
        pairs = pairs.where(f"bit_count({_turned('x')} & element_at(array({masks}), chain + 1)) <= {n}")
    return pairs.where(f"bit_count(x) <= {max_bits}").select("fp", "other")


def _links_by_halfway_point(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links to the smallest fingerprint around each halfway point, which connect all that are close.

    With an odd distance d, two fingerprints around a point may be d + 1 bits apart. So the smallest is
    taken from those within d // 2 bits of the point, to which all others around it are close enough.
    """
    inner, outer = max_bits // 2, (max_bits + 1) // 2
    ways = [_signed(sum(1 << bit for bit in bits)) for n in range(outer + 1) for bits in combinations(range(64), n)]
    around = nodes.select("fp", F.explode(F.lit(np.array(ways, np.int64))).alias("way"))
    near = F.min(F.when(F.bit_count("way") <= inner, F.col("fp"))).over(Window.partitionBy("point"))
    return around.select("fp", "way", F.expr("fp ^ way").alias("point")).select("fp", near.alias("other")) \
        .where("fp <> other").distinct()


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED,
                      segments: int | None = None) -> DataFrame:
    """Pairs of different fingerprints (column `fp`, no repeats) with at most `max_bits` differing bits.

    The pairs connect all such fingerprints. Under crowded keys some pairs are left to a third one's links.
    Join keys cover `segments` segments, chosen by the number of fingerprints if not given.
    """
    if not max_bits:
        return nodes.select("fp", F.col("fp").alias("other")).limit(0)
    segments = segments or key_segments(nodes.count(), max_bits)
    own, probes = _keys(nodes, max_bits, segments, False), _keys(nodes, max_bits, segments, True)
    full = own.groupBy("chain", "key").count().where(F.col("count") > crowded).select("chain", "key")
    if full.isEmpty():
        return _links_by_key(probes, own, max_bits, segments)
    rest = own.join(full, ["chain", "key"], "left_anti")
    crowd = probes.join(full, ["chain", "key"], "left_semi").select("fp").distinct()
    return _links_by_key(probes, rest, max_bits, segments).unionByName(_links_by_halfway_point(crowd, max_bits))


def _grouped(spark: SparkSession, docs: DataFrame, shingle_words: int, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, copy, fingerprint, head) of every row, with a hash of its text and the head of its group.

    The head is the document (doc_id, copy) with the smallest doc_id, or null if the group has none.
    """
    path = fresh_path(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    prints = spark.read.parquet(path)
    head = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "copy"))
    nodes = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(head).alias("head"))
    links = fingerprint_links(nodes.select("fp"), max_bits, crowded)
    parts = connected_components(spark, links).withColumnRenamed("node", "fp")
    nodes = nodes.join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    # A join with a stored table can split a large component over many tasks.
    path = fresh_path(spark, "heads")
    nodes.groupBy("component").agg(F.min("head").alias("head")).write.parquet(path)
    nodes = nodes.drop("head").join(spark.read.parquet(path), "component").select("fp", "head")
    return prints.join(nodes, F.col("fingerprint") == F.col("fp"), "left").drop("fp")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: its 64 bits in hex and its group of near duplicates.

    A group is what links of at most `max_bits` differing bits connect, named by its smallest doc_id.
    A null doc_id never names a group unless the group has no other. An empty table gives no rows.
    """
    return _grouped(spark, docs, shingle_words, max_bits, crowded).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of each group, all columns unchanged.

    Of repeated rows one stays. Different texts under one doc_id are documents of their own: each stays
    unless its group has another. Rows without doc_id have no identity to compare and all stay.
    """
    path = fresh_path(spark, "surplus")
    leads = F.expr("head.doc_id = doc_id AND head.copy = copy")
    _grouped(spark, docs, shingle_words, max_bits).where("doc_id IS NOT NULL") \
        .groupBy("doc_id", "copy", leads.alias("leads")).agg(F.count(F.lit(1)).alias("rows")) \
        .where("NOT leads OR rows > 1").select(F.col("doc_id").alias("own"), F.col("copy").alias("twin"), "leads") \
        .write.partitionBy("leads").parquet(path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    surplus = spark.read.schema(f"own {kind}, twin long, leads boolean").parquet(path)
    same = (docs["doc_id"] == F.col("own")) & (F.xxhash64(docs["text"]) == F.col("twin"))
    # Rows that come again leave with the others, and one of each comes back. Only their texts are shuffled for it.
    again = docs.join(surplus.where("leads"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(surplus, same, "left_anti").unionByName(again)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return near_duplicates(spark, read_table(spark, folder, "documents"))
