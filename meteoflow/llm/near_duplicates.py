"""Near-duplicate groups: a Jaccard join on word shingles, filtered under many token orders.

Sets with a Jaccard similarity of at least t differ in few shingles, so few
that if all shingles are dealt into one class more than that, both sets agree
on a whole class. Each class stands for one global order, in which its shingles
come first: similar sets share their leading shingles under at least one order.
Where a class is empty in a set, the set sends the shingles of its ordinary
prefix instead, of which similar sets share at least one. For low thresholds
classes would hold too little: there a longer prefix alone is sent, and sets that
share less of it than similar ones must are left out.

Sets that agree are first compared with one hub per agreement. Sets that are
then in the same group need no further comparison. The others must also share
a shingle early in one more order, rare ones first; all pairs that pass both
filters are compared, so no link between groups is lost. Before any comparison
short outlines of both sets tell how much they differ at least, which leaves
out most pairs that are not similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.config import fresh_dir
from meteoflow.llm.components import connected_components
from meteoflow.llm.corpus import read_corpus
from meteoflow.llm.fingerprints import LOWER, Sequence, find_words, mix, text_blocks
from meteoflow.llm.shared_names import shared_rows
from meteoflow.sources.tables import remove_own_folder

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 90
#: A prefix this share of a set longer holds that many more shingles of every similar set.
LONGER = 10
#: Below this similarity so many classes are needed that most hold a shingle or two and many none.
CLASS_PERCENT = 88
#: 64-bit words in a set's outline.
OUTLINE_WORDS = 4


def size_classes(percent: int, most: int) -> np.ndarray:
    """Upper ends of size ranges; a set's similar sets lie in its own range or a neighbouring one."""
    ends, low = [], 1
    while low <= most:
        ends.append(low * 100 // percent)
        low = ends[-1] + 1
    return np.array([*ends, low * 100 // percent])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text; a shorter text is one shingle."""
    words = find_words(data, offsets, fold=LOWER)
    sequence = Sequence(words.names)
    windows = sequence.windows(width)
    sets = []
    for low, high in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if high - low >= width:
            sets.append(np.unique(windows[low : high - width + 1]))
        elif high > low:
            sets.append(mix(sequence.parts(np.array([low]), np.array([high])), high - low))
        else:
            sets.append(windows[:0])
    return sets


def _set_names(sets: list[np.ndarray]) -> pa.Array:
    """One fingerprint per set, the same for equal sets."""
    names = np.array([mix(s, 9).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
    return pa.array(mix(names).view(np.int64))


def agreement_keys(shingles: np.ndarray, ends: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two similar, unequal sets share at least one."""
    size = len(shingles)
    if not size:
        return shingles
    if percent < CLASS_PERCENT:
        return mix(np.sort(mix(shingles, 6))[: size - -(-size * percent // 100) + 1 + size // LONGER], 8)
    own = int(np.searchsorted(ends, size))
    place, value = mix(shingles, 5) >> np.uint64(32), mix(shingles, 6)
    keys = []
    for scheme in (own, own + 1):
        # |x| + |y| - 2 |x & y| is at most this for similar sets up to the range's end.
        differ = 2 * int(ends[scheme]) * (100 - percent) // (100 + percent)
        if not differ:
            continue
        classes = differ + 1
        dealt = ((place * np.uint64(classes)) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(classes, dtype=np.uint64)
        np.add.at(sums, dealt, value)
        empty = np.bincount(dealt, minlength=classes) == 0
        orders = mix(np.arange(classes, dtype=np.uint64), 1_000 + scheme)
        keys.append(mix(sums + orders, 7)[~empty])
        if empty.any():
            prefix = np.sort(value)[: size - -(-size * percent // 100) + 1]
            keys.append(mix(prefix[:, None] + orders[empty][None, :], 8).ravel())
    return np.concatenate(keys) if keys else shingles[:0]


def outline(shingles: np.ndarray) -> np.ndarray:
    """Which bits an odd number of shingles fall on; every shingle that two sets do not share flips one bit."""
    bits = (mix(shingles, 10) % np.uint64(64 * OUTLINE_WORDS)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=64 * OUTLINE_WORDS) & 1).view(np.int64)


def _can_be_similar(percent: int, size_a: str, outline_a: str, size_b: str, outline_b: str) -> Column:
    """Whether two sets differ by few enough shingles, as far as their sizes and outlines tell."""
    flipped = sum(F.bit_count(F.col(outline_a)[k].bitwiseXOR(F.col(outline_b)[k])) for k in range(OUTLINE_WORDS))
    return F.greatest(flipped, F.abs(F.col(size_a) - F.col(size_b))) * (100 + percent) <= (
        F.col(size_a) + F.col(size_b)
    ) * (100 - percent)


def _share_rare_shingle(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that can be similar by their rarest shingles.

    Under the order that puts rare shingles first, similar sets share one early
    enough in both for the rest to reach the needed overlap. Copies of one text
    with different edits begin with their own edits and drop out here.
    """
    listed = sets.select("node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    early = F.expr(f"size - CAST(ceil(size * {percent} / 100) AS INT) + 1")
    leading = (
        listed.join(listed.groupBy("shingle").count(), "shingle")
        .groupBy("node", "component", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ordered"))
        .select("node", "component", "size", F.posexplode(F.slice("ordered", 1, early)).alias("place", "found"))
        .where("found.count > 1")
        .select("node", "component", (F.col("size") - F.col("place")).alias("left"), "size", "found.shingle")
        .join(sets.select("node", "outline"), "node")
    )
    other = leading.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "component", "left", "size", "outline")])
    reachable = F.least("left", "left_b") * (100 + percent) >= (F.col("size") + F.col("size_b")) * percent
    return (
        leading.join(
            other,
            (leading["shingle"] == other["shingle"])
            & (F.col("component") < F.col("component_b"))
            & reachable
            & _can_be_similar(percent, "size", "outline", "size_b", "outline_b"),
        )
        .select(F.col("node").alias("a"), F.col("node_b").alias("b"))
        .distinct()
    )


def similar_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """(doc_id, n_shingles, component_id): one row per input row.

    Two documents link when their shingle sets have a Jaccard similarity of at
    least ``percent``; ``component_id`` is the smallest id reachable by links.
    A text without words, or NULL, links with nothing. Documents without an id
    link like others but never give their group its id; a group of only such
    documents has a NULL ``component_id``.
    """
    spark = docs.sparkSession
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(
        doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(-1)).alias("doc"), F.coalesce("text", F.lit("")).alias("text")
    )
    ends = size_classes(percent, 1 << 31)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("doc"), pa.array([len(s) for s in sets]), _set_names(sets)],
                ["doc_id", "doc", "n_shingles", "node"],
            )

    def send_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            keys = [agreement_keys(s, ends, percent) for s in shingle_sets(data, offsets, width)]
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(rows)), pa.array(np.concatenate(keys).view(np.int64))], ["doc", "name"]
            )

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets, width)
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(sets).view(np.int64)))
            outlines = pa.array([outline(s) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([_set_names(sets), shingles, outlines], ["node", "shingles", "outline"])

    def stored(rows: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "near-duplicates")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    described = stored(texts.mapInArrow(describe, "doc_id long, doc long, n_shingles long, node long"))
    # Keys travel with ids, which compress better than set names.
    keys = texts.select("doc", "text").mapInArrow(send_keys, "doc long, name long")
    sized = described.select("doc", "node", F.col("n_shingles").alias("size"))
    first_agreeing = fresh_dir(spark, "near-duplicates")
    shared_rows(keys).join(sized, "doc").select(F.col("name").alias("key"), "node", "size").distinct().write.parquet(
        first_agreeing
    )
    agreeing = spark.read.parquet(first_agreeing)
    # The text that others were edited from shares most with them, so it makes the best hub.
    shared = agreeing.groupBy("node", "size").agg(F.count("*").alias("n_shared"))
    if percent < CLASS_PERCENT:
        # A similar set has at least ``percent`` of this one's size, and a prefix to match.
        shared = shared.where(f"n_shared > floor(size * {percent} / 100 / {LONGER})")
    agreeing = agreeing.select("key", "node").join(shared.select("node", "n_shared"), "node")
    hubs = agreeing.groupBy("key").agg(
        F.max(F.struct("n_shared", "node")).alias("most"), F.min("node").alias("first"), F.max("node").alias("last")
    )
    hubs = hubs.where("first < last").select("key", F.col("most.node").alias("hub"))
    agreeing = stored(agreeing.join(hubs, "key").select("key", "node", "hub"))
    remove_own_folder(spark, first_agreeing)

    involved = agreeing.select("node").distinct()
    holders = described.join(involved, "node", "left_semi").groupBy("node").agg(F.min("doc").alias("doc"))
    sets = stored(
        texts.join(holders.select("doc"), "doc", "left_semi")
        .select("text")
        .mapInArrow(list_shingles, "node long, shingles array<long>, outline array<long>")
        .dropDuplicates(["node"])
    )

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of nodes that are similar."""
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
        common = F.size(F.array_intersect("of_a", "of_b"))
        union = F.size("of_a") + F.size("of_b") - common
        return pairs.join(left, "a").join(right, "b").where(common * 100 >= union * percent).select("a", "b")

    with_hub = agreeing.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    for side in ("a", "b"):
        short = [F.size("shingles").alias(f"size_{side}"), F.col("outline").alias(f"outline_{side}")]
        with_hub = with_hub.join(sets.select(F.col("node").alias(side), *short), side)
    similar = _can_be_similar(percent, "size_a", "outline_a", "size_b", "outline_b")
    by_hub = stored(links(with_hub.where(similar).select("a", "b")))
    grouped = connected_components(by_hub)
    apart = agreeing.join(grouped, agreeing["node"] == grouped["vertex"], "left").select(
        "key", "node", F.coalesce("component", "node").alias("component")
    )
    several = apart.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    open_nodes = apart.join(several.select("key"), "key", "left_semi").select("node", "component").distinct()
    rest = _share_rare_shingle(sets.join(open_nodes, "node"), percent)
    groups = connected_components(by_hub.unionByName(links(rest)))
    placed = described.select("doc_id", "n_shingles", "node").join(
        groups.withColumnRenamed("vertex", "node"), "node", "left"
    )
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    least = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return similar_groups(read_corpus(spark, folder))
