"""Prepares a folder's documents for training, stage by stage.

Each stage works on all that the one before it kept and returns the columns of
``documents``; the last one returns the encoded texts. ``run`` writes every
stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.config import fresh_dir
from meteoflow.llm.contamination import find_leaks
from meteoflow.llm.corpus import read_corpus
from meteoflow.llm.near_duplicates import similar_groups
from meteoflow.llm.personal_data import find_personal_data, redacted, train_span_model
from meteoflow.llm.tokens import default_ranks, encode_texts
from meteoflow.llm.toxicity import reject_toxic, train_chain


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a chain trained on the folder's labels does not find toxic."""
    chain = train_chain(docs, read_corpus(spark, sf_dir, "labels"))
    return docs if chain is None else reject_toxic(docs, chain)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(key, row): every row with a key of its own, whatever its id.

    Written out, so that a key stays with its row however often it is read.
    """
    path = fresh_dir(spark, "corpus-keys")
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row"))
    keyed.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def texts_by_key(keyed: DataFrame) -> DataFrame:
    """(doc_id, text) with the row's key as its id."""
    return keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id of every group of near duplicates.

    Five-word shingles, similarity of at least 0.8. Rows without an id come
    last, and of rows with one id the first stays. Texts without words resemble
    nothing; of those only rows with the same id and text form a group.
    """
    keyed = with_row_keys(spark, docs)
    path = fresh_dir(spark, "corpus-groups")
    similar_groups(texts_by_key(keyed), width=5, percent=80).write.parquet(path)
    groups = spark.read.parquet(path)
    ids = keyed.select("key", F.col("row.doc_id").alias("id"))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "key")

    # A group is known by its smallest key, so all other members and that key go, but for the row that stays.
    alike = groups.where("n_shingles > 0").select(F.col("doc_id").alias("key"), F.col("component_id").alias("first"))
    others = alike.where("key <> first")
    members = others.unionByName(others.select(F.col("first").alias("key"), "first").distinct())
    stay = members.join(ids, "key").groupBy("first").agg(F.min(order).alias("least")).select("least.key")
    dropped = members.select("key").join(stay, "key", "left_anti")

    wordless = groups.where("n_shingles = 0").select(F.col("doc_id").alias("key"))
    contents = keyed.select("key", F.xxhash64("row.doc_id", F.coalesce("row.text", F.lit(""))).alias("content"))
    empty = contents.join(wordless, "key", "left_semi")
    first = empty.groupBy("content").agg(F.min("key").alias("key"))
    dropped = dropped.unionByName(empty.select("key").join(first, "key", "left_anti"))
    return keyed.join(dropped, "key", "left_anti").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that leak no test item."""
    keyed = with_row_keys(spark, docs)
    leaks = find_leaks(texts_by_key(keyed), read_corpus(spark, sf_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the text.

    Texts without any, NULL ones included, stay as they are.
    """
    whole_rows = docs.select(F.struct("*").alias("row"), "text")
    found = find_personal_data(whole_rows, train_span_model(docs), keep=["row"])
    clean = F.when(F.size("spans") > 0, redacted()).otherwise(F.col("row.text"))
    columns = {name: F.col(f"row.`{name}`") for name in docs.columns} | {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("clean").cast(docs.schema["n_chars"].dataType)
    return found.select("row", clean.alias("clean")).select(*[c.alias(name) for name, c in columns.items()])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids): token ids of every document, checked by decoding them."""
    return encode_texts(docs, default_ranks(), decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("text_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("contamination", drop_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
