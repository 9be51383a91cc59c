"""SimHash near duplicates: fingerprints that differ in few bits, found by deletion variants.

Two fingerprints that differ in at most three bits, cut into two segments,
differ in at most one bit of one segment. Each fingerprint is therefore listed
under every variant of a segment that leaves one bit out: similar ones meet
under an equal variant and are compared on the remaining bits.

Equal fingerprints are one node, however many texts share them. Under each
variant all nodes are first compared with the one that most texts have; only
nodes that are then in different groups are compared with each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.config import fresh_dir
from meteoflow.llm.components import connected_components
from meteoflow.llm.corpus import read_corpus
from meteoflow.llm.fingerprints import text_blocks

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints link if they differ in at most this many bits; two segments suffice for up to three.
MOST_BITS = 3
_BREAK = re.compile(rb"[\x20\x09-\x0D]")
#: Bits that a variant leaves open: the one left out and the other segment.
_OPEN = (1 << 33) - 1


def _shingle_hashes(text: bytes, block: int = 1 << 20) -> Iterator[np.ndarray]:
    """XXH64 of every shingle, repeats included, for runs of words of about ``block`` bytes."""
    import xxhash

    begin, kept, several = 0, [], False
    while begin < len(text):
        gap = _BREAK.search(text, begin + block)
        end = gap.start() if gap else len(text)
        words = kept + text[begin:end].lower().split()
        begin = end
        if len(words) >= SHINGLE_WORDS:
            shingles = map(b" ".join, zip(*[words[k:] for k in range(SHINGLE_WORDS)]))
            count = len(words) - SHINGLE_WORDS + 1
            yield np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
            several = True
        kept = words[1 - SHINGLE_WORDS :]
    if kept and not several:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(kept), HASH_SEED)], np.uint64)


def _bit_counts(values: np.ndarray) -> np.ndarray:
    """How many values have each of the 64 bits, lowest first.

    Every eighth bit is added up at once; 255 values cannot overflow a byte.
    """
    rows = np.zeros(-(-len(values) // 255) * 255, dtype="<u8")
    rows[: len(values)] = values
    rows = rows.reshape(-1, 255)
    lanes = np.uint64(0x0101010101010101)
    sums = [((rows >> np.uint64(k)) & lanes).sum(axis=1, dtype="<u8") for k in range(8)]
    return np.stack([s.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64) for s in sums], axis=1).ravel()


def fingerprint(text: bytes) -> int:
    """Bits that more than half of the shingles' hashes have; zero for a text without words."""
    counts, total = np.zeros(64, dtype=np.int64), 0
    for hashes in _shingle_hashes(text):
        counts += _bit_counts(hashes)
        total += len(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint), one row per input row; a NULL text counts as empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            found = [fingerprint(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            bits = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(describe, "doc_id long, fingerprint long")


def _variants(nodes: DataFrame) -> DataFrame:
    """(variant, open, rank): 64 rows per node.

    ``variant`` holds the number of the bit left out and the rest of its
    segment, ``open`` that bit and the other segment; together they are the
    fingerprint. ``rank`` orders the nodes of a variant by their copies.
    """
    listed = nodes.select("fingerprint", "copies", F.explode(F.expr("sequence(0, 63)")).alias("bit"))
    low = F.expr("bit < 32")
    half = F.lit((1 << 32) - 1)
    upper, lower = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(half)
    own, other = F.when(low, lower).otherwise(upper), F.when(low, upper).otherwise(lower)
    mask = F.expr("shiftleft(1L, bit % 32)")
    left_out = F.when(own.bitwiseAND(mask) == 0, F.lit(0)).otherwise(F.lit(1 << 32))
    open_bits = left_out.bitwiseOR(other)
    return listed.select(
        F.shiftleft(F.col("bit").cast("long"), 32).bitwiseOR(own.bitwiseAND(F.bitwise_not(mask))).alias("variant"),
        F.shiftleft(F.least("copies", F.lit((1 << 29) - 1)), 33).bitwiseOR(open_bits).alias("open"),
    )


def _whole(open_bits: str) -> Column:
    """The fingerprint of a row of ``_variants``."""
    return F.expr(
        f"""CASE WHEN variant < {32 << 32}
        THEN shiftleft({open_bits} & {(1 << 32) - 1}, 32) | (variant & {(1 << 32) - 1})
             | shiftleft(shiftright({open_bits}, 32) & 1L, CAST(shiftright(variant, 32) AS INT))
        ELSE ({open_bits} & {(1 << 32) - 1}) | shiftleft(variant & {(1 << 32) - 1}, 32)
             | shiftleft(shiftright({open_bits}, 32) & 1L, CAST(shiftright(variant, 32) AS INT)) END"""
    )


def _close(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)).bitwiseAND(F.lit(_OPEN))) <= MOST_BITS


def _meetings(nodes: DataFrame) -> DataFrame:
    """(variant, open, hub): rows of ``_variants`` that share their variant, with its most frequent node.

    Spark expects no more rows of the listing than there are nodes and would
    send all of them through the driver for a join that looks small.
    """
    # Each node becomes 64 rows, so the nodes are spread over all tasks first.
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = _variants(nodes.repartition(parts, "fingerprint"))
    hubs = listed.groupBy("variant").agg(F.max("open").alias("hub"), F.min("open").alias("least"))
    return listed.hint("merge").join(hubs.where("least < hub").drop("least"), "variant")


def linked_fingerprints(nodes: DataFrame) -> DataFrame:
    """(vertex, component) of all fingerprints that another one is close to.

    ``nodes`` has each fingerprint once, with the number of its copies.
    """
    spark = nodes.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "simhash")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    meeting = stored(_meetings(nodes))
    near_hub = meeting.where((F.col("open") != F.col("hub")) & _close("open", "hub"))
    edges = stored(near_hub.select(_whole("open").alias("a"), _whole("hub").alias("b")).distinct())
    grouped = connected_components(edges)

    placed = meeting.select("variant", "open", _whole("open").alias("vertex")).join(grouped, "vertex", "left")
    placed = placed.select("variant", "open", F.coalesce("component", "vertex").alias("component"))
    several = placed.groupBy("variant").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    apart = stored(placed.join(several.where("x < y").select("variant"), "variant", "left_semi"))
    other = apart.select("variant", F.col("open").alias("open_b"), F.col("component").alias("component_b"))
    between = apart.join(other, "variant").where((F.col("component") < F.col("component_b")) & _close("open", "open_b"))
    more = between.select(_whole("open").alias("a"), _whole("open_b").alias("b")).distinct()
    return connected_components(edges.unionByName(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per input row.

    ``component_id`` is the smallest id reachable over links. Texts without
    words share the fingerprint zero and link like any other. Documents
    without an id link too but never give their group its id; a group of only
    such documents has a NULL ``component_id``.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "simhash")
    fingerprints(docs).write.parquet(path)
    found = spark.read.parquet(path)
    nodes = found.groupBy("fingerprint").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    groups = linked_fingerprints(nodes).withColumnRenamed("vertex", "fingerprint")
    placed = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "component").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_corpus(spark, folder))
