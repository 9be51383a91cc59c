"""Reading corpus tables and joining per-document findings back to texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(row_key, doc_id, text) with NULL texts as empty ones.

    ``row_key`` fingerprints id and text, so that findings can be joined back
    when ids are NULL or repeated; rows equal in both share key and findings.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("row_key"), "doc_id", text.alias("text"))
