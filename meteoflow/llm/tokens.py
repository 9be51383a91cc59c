"""Byte-level BPE encoding and decoding of whole texts.

A text longer than one chunk is cut into overlapping chunks that are
pre-tokenised in parallel. The split pattern only looks ahead, so once two
neighbouring chunks share a pre-token boundary inside their overlap they agree
on everything after it; the text is cut at the first such boundary that follows
a visible character, as white space at the end of a piece would be split
otherwise. Chunks without a common boundary stay joined. The pieces are encoded
in parallel, decoded again where wanted, and put together per document.

NULL texts are encoded as empty ones: no ids, empty bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.llm.corpus import keyed_texts, read_corpus
from meteoflow.llm.fingerprints import text_blocks

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The longest alternative that a cut text could still change spans two more characters.
UNSETTLED = 3


def read_ranks(path: str) -> bytes:
    """The rank file's content; a vocabulary has a fixed size of about a megabyte."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def pre_token_starts(text: str) -> list[int]:
    import regex

    return [match.start() for match in regex.finditer(SPLIT_PATTERN, text)]


def _pieces(long_texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """(row_key, piece, text): consecutive pieces whose ids add up to those of the text."""
    chunks = (
        long_texts.withColumn("length", F.length("text").cast("long"))
        .withColumn("start", F.explode(F.expr(f"sequence(0L, length - 1L, {chunk_chars}L)")))
        .withColumn("text", F.expr(f"substring(text, CAST(start AS INT) + 1, {chunk_chars + overlap_chars})"))
        .repartition("row_key", "start")
    )

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk = batch.slice(row, 1)
                text, start, length = (chunk.column(name)[0].as_py() for name in ("text", "start", "length"))
                end = len(text) if start + len(text) == length else len(text) - UNSETTLED
                cuts = [at for at in pre_token_starts(text) if at < end and at and not text[at - 1].isspace()]
                head = [start + at for at in cuts if at < overlap_chars]
                tail = [start + at for at in cuts if at >= chunk_chars]
                columns = [*chunk.columns, pa.array([head], pa.list_(pa.int64())), pa.array([tail], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["row_key", "text", "start", "length", "head", "tail"])

    settled = chunks.select("row_key", "text", "start", "length").mapInArrow(
        settle, "row_key long, text string, start long, length long, head array<long>, tail array<long>"
    )
    in_text = Window.partitionBy("row_key").orderBy("start")
    cut = F.array_min(F.array_intersect("tail", F.lead("head").over(in_text)))
    return (
        settled.withColumn("cut", cut)
        .withColumn("begin", F.coalesce(F.lag("cut").over(in_text), F.col("start")))
        .withColumn("end", F.coalesce("cut", F.least(F.col("start") + chunk_chars, F.col("length"))))
        .withColumn("after_cut", F.lag("cut").over(in_text).isNotNull().cast("int"))
        .withColumn("piece", F.sum("after_cut").over(in_text))
        .withColumn("text", F.expr("substring(text, CAST(begin - start AS INT) + 1, CAST(end - begin AS INT))"))
        .groupBy("row_key", "piece")
        .agg(F.sort_array(F.collect_list(F.struct("start", "text"))).alias("parts"))
        .withColumn("text", F.expr("array_join(transform(parts, p -> p.text), '')"))
        .drop("parts")
    )


def encode_texts(
    docs: DataFrame, ranks: bytes, chunk_chars: int = 32_768, overlap_chars: int = 1_024, decode: bool = False
) -> DataFrame:
    """(doc_id, ids): ids as little-endian unsigned 32-bit integers, one row per input row.

    With ``decode`` a third column holds the bytes that the ids stand for, made in
    the same pass. Tasks take texts in blocks of about a megabyte.
    """
    if overlap_chars >= chunk_chars:
        raise ValueError("chunks must be longer than their overlap")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    results = ["ids", "decoded"] if decode else ["ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch, _, _ in text_blocks(batches):
            keys = [name for name in batch.schema.names if name != "text"]
            lists = [encoding.encode_ordinary(text.as_py()) for text in batch.column("text")]
            made = [pa.array([np.array(ids, dtype="<u4").tobytes() for ids in lists], pa.binary())]
            if decode:
                made.append(pa.array([encoding.decode_bytes(ids) for ids in lists], pa.binary()))
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in keys], *made], keys + results)

    schema = ", ".join(f"{name} binary" for name in results)
    texts = keyed_texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    is_long = F.length("text") > chunk_chars
    short = texts.where(~is_long).select("doc_id", "text").mapInArrow(encode, f"doc_id long, {schema}")
    long_texts = texts.where(is_long)
    joined = [F.expr(f"unhex(array_join(transform(pieces, p -> hex(p.{name})), ''))").alias(name) for name in results]
    encoded = (
        _pieces(long_texts.dropDuplicates(["row_key"]).select("row_key", "text"), chunk_chars, overlap_chars)
        .select("row_key", "piece", "text")
        .mapInArrow(encode, f"row_key long, piece long, {schema}")
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(F.struct("piece", *results))).alias("pieces"))
        .select("row_key", *joined)
    )
    long = long_texts.select("row_key", "doc_id").join(encoded, "row_key").select("doc_id", *results)
    return short.unionByName(long)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, decoded): the raw bytes of all ids, concatenated."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                decoded = [encoding.decode_bytes(np.frombuffer(ids.as_py(), "<u4").tolist()) for ids in part.column("ids")]
                columns = [*part.columns, pa.array(decoded, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def token_digests(decoded: DataFrame) -> DataFrame:
    """Token count and digests of ids and decoded bytes, to compare encodings without moving them."""
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_ranks() -> bytes:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of a folder of tables."""
    return token_digests(encode_texts(read_corpus(spark, folder), default_ranks(), decode=True))
