"""Shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash. The directory starts with a
single bucket; a bucket over the byte limit splits on its next bit, all others
stay as they are. Byte counts per prefix are summed before anything is joined,
several bits at a time, and only oversized buckets are looked at again.

A document over the limit gets a shard of its own. Rows equal in id and text
have one hash, so no bit can split them: they are counted out over as many
shards as they need. NULL texts have no bytes; NULL ids hash like any value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.config import fresh_dir
from meteoflow.llm.corpus import read_corpus

SHARD_BYTES = 128 << 20
BITS_PER_ROUND = 8
HASH_BITS = 64


def _prefix(bits: int) -> Column:
    """The first ``bits`` (1 to 64) bits of the hash."""
    return F.shiftrightunsigned("hash", HASH_BITS - bits)


def place_in_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, n_bytes, shard, n_bits): one row per input row.

    ``shard`` is the bucket's prefix as a string of ``n_bits`` bits, with a
    number behind a dash where equal rows fill several shards.
    """
    spark = docs.sparkSession
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    path = fresh_dir(spark, "shards")
    docs.select(
        F.col("doc_id"), n_bytes.alias("n_bytes"), F.xxhash64("doc_id", "text").alias("hash")
    ).groupBy("doc_id", "n_bytes", "hash").agg(F.count("*").alias("copies")).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")

    def fits() -> Column:
        return (F.col("bytes") <= max_bytes) | (F.col("low") == F.col("high"))

    sums = [F.sum(F.col("n_bytes") * F.col("copies")).alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")]
    whole = rows.agg(*sums).where(fits() | F.col("bytes").isNull()).count()
    if whole:
        return _numbered(rows.withColumn("n_bits", F.lit(0)), max_bytes)
    placed, depth = None, 0
    while depth < HASH_BITS:
        reach = min(depth + BITS_PER_ROUND, HASH_BITS)
        cells = rows.groupBy(_prefix(reach).alias("cell")).agg(*sums)
        levels = F.explode(F.sequence(F.lit(depth + 1), F.lit(reach))).alias("n_bits")
        buckets = (
            cells.select("*", levels)
            .withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {reach} - n_bits)"))
            .groupBy("n_bits", "prefix")
            .agg(F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
            .where(fits())
        )
        # The first level at which a cell's bucket fits.
        directory = (
            cells.select("cell", levels)
            .withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {reach} - n_bits)"))
            .join(buckets.select("n_bits", "prefix"), ["n_bits", "prefix"])
            .groupBy("cell")
            .agg(F.min("n_bits").alias("n_bits"))
        )
        found = rows.withColumn("cell", _prefix(reach)).join(directory, "cell", "left").drop("cell")
        found.write.parquet(f"{path}/{reach}")
        found = spark.read.parquet(f"{path}/{reach}")
        done = found.where("n_bits IS NOT NULL")
        placed = done if placed is None else placed.unionByName(done)
        rows, depth = found.where("n_bits IS NULL").drop("n_bits"), reach
        if rows.isEmpty():
            break
    return _numbered(placed, max_bytes)


def _numbered(placed: DataFrame, max_bytes: int) -> DataFrame:
    """One row per copy; copies that overfill a bucket alone go to numbered parts of it."""
    bits = F.expr("substring(lpad(bin(hash), 64, '0'), 1, n_bits)")
    per_part = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest("n_bytes", F.lit(1)))).cast("long")
    part = F.floor((F.col("copy") - 1) / per_part).cast("long")
    return (
        placed.withColumn("copy", F.explode(F.expr("sequence(1L, copies)")))
        .withColumn("part", part)
        .select(
            "doc_id",
            "n_bytes",
            F.when(F.col("part") > 0, F.concat(bits, F.lit("-"), "part")).otherwise(bits).alias("shard"),
            "n_bits",
        )
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return place_in_shards(read_corpus(spark, folder))
