"""Benchmark decontamination by greedy string tiling.

Texts and test items are compared as lower-cased words of letters and digits.
Karp-Rabin fingerprints of five words give the seeds that a text shares with an
item. Seeds on one diagonal join into matches; the longest match of unmarked
words becomes a tile again and again until none of five words is left. An item
leaks if tiles cover enough of its words, in whatever order the text has them.

NULL texts and items have no words. Items of fewer than five words never match.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.corpus import read_corpus
from meteoflow.llm.fingerprints import LOWER, Sequence, Words, find_words, inner_windows, text_blocks

SEED_WORDS = 5
LEAK_COVERAGE = 0.8
BLOCK_BYTES = 32 << 20

#: All ASCII characters but letters and digits end a word.
PUNCTUATION = np.array([value < 128 and not chr(value).isalnum() for value in range(256)])
SCHEMA = "doc_id long, item_id long, coverage double, n_tiles long"


class Items:
    """Seeds of a block of test items, sorted by fingerprint."""

    def __init__(self, items: pd.DataFrame, seed: int):
        self.ids = items["item_id"].tolist()
        texts = pa.array(items["text"].fillna(""), pa.string())
        self.lengths, names, places, owners = [], [], [], []
        for k, text in enumerate(texts.to_pylist()):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            words = find_words(data, np.array([0, len(data)]), PUNCTUATION, LOWER)
            windows = Sequence(words.names).windows(seed)
            self.lengths.append(len(words.names))
            names.append(windows)
            places.append(np.arange(len(windows)))
            owners.append(np.full(len(windows), k))
        names = np.concatenate(names)
        order = np.argsort(names, kind="stable")
        self.names = names[order]
        self.places, self.owners = np.concatenate(places)[order], np.concatenate(owners)[order]


def tile(item_at: np.ndarray, text_at: np.ndarray, item_length: int, seed: int) -> tuple[int, int]:
    """(words covered, tiles) of an item, given the places of the seeds that a text shares with it."""
    order = np.lexsort((item_at, text_at - item_at))
    item_at, text_at = item_at[order], text_at[order]
    breaks = np.flatnonzero((np.diff(text_at - item_at) != 0) | (np.diff(item_at) != 1)) + 1
    firsts = np.concatenate([[0], breaks])
    lengths = np.diff(np.append(firsts, len(item_at))) + seed - 1
    queue = [(-int(n), int(t), int(i)) for n, t, i in zip(lengths, text_at[firsts], item_at[firsts])]
    heapq.heapify(queue)
    item_marked, text_marked = np.zeros(item_length, dtype=bool), set()
    tiles = 0
    while queue and not item_marked.all():
        length, text_start, item_start = heapq.heappop(queue)
        length = -length
        free = [
            not item_marked[item_start + k] and text_start + k not in text_marked for k in range(length)
        ]
        if all(free):
            item_marked[item_start : item_start + length] = True
            text_marked.update(range(text_start, text_start + length))
            tiles += 1
            continue
        # Parts of the match that are still unmarked compete again with their own length.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.array(free, dtype=np.int8), [0]])))
        for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if high - low >= seed:
                heapq.heappush(queue, (low - high, text_start + low, item_start + low))
    return int(item_marked.sum()), tiles


def _leaks(words: Words, items: Items, seed: int, coverage: float) -> Iterator[tuple[int, int, float, int]]:
    """(text, item, coverage, tiles) of a block of texts."""
    windows = Sequence(words.names).windows(seed)
    if not len(windows) or not len(items.names):
        return
    low = np.searchsorted(items.names, windows)
    hits = np.flatnonzero(
        (items.names[np.minimum(low, len(items.names) - 1)] == windows) & inner_windows(words.offsets, seed, len(words.names))
    )
    low = low[hits]
    counts = np.searchsorted(items.names, windows[hits], side="right") - low
    # One row per seed that text and item share.
    at = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.repeat(hits, counts)
    text = np.searchsorted(words.offsets, place, side="right") - 1
    owner = items.owners[at]
    order = np.lexsort((owner, text))
    text, owner, place, at = text[order], owner[order], place[order], at[order]
    bounds = np.flatnonzero((np.diff(text) != 0) | (np.diff(owner) != 0)) + 1
    for first, last in zip(np.append(0, bounds).tolist(), np.append(bounds, len(text)).tolist()):
        if first == last:
            continue
        length = items.lengths[owner[first]]
        item_at = items.places[at[first:last]]
        reach = np.zeros(length + 1, dtype=np.int64)
        np.add.at(reach, item_at, 1)
        np.add.at(reach, item_at + seed, -1)
        if (np.cumsum(reach[:-1]) > 0).sum() < coverage * length:
            continue
        covered, tiles = tile(item_at, place[first:last] - words.offsets[text[first]], length, seed)
        if covered >= coverage * length:
            yield int(text[first]), int(owner[first]), covered / length, tiles


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    coverage: float = LEAK_COVERAGE,
    seed: int = SEED_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(doc_id, item_id, coverage, n_tiles) for every text that holds enough of a test item.

    Items go to all tasks in blocks of about ``block_bytes``; a larger
    benchmark takes several passes over the texts.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = spark.createDataFrame([], SCHEMA)
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        if not len(chosen):
            continue
        shared = spark.sparkContext.broadcast(Items(chosen, seed))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, data, offsets in text_blocks(batches):
                leaks = list(_leaks(find_words(data, offsets, PUNCTUATION, LOWER), shared.value, seed, coverage))
                rows = pa.array([leak[0] for leak in leaks], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(rows),
                        pa.array([shared.value.ids[leak[1]] for leak in leaks], pa.int64(), from_pandas=True),
                        pa.array([leak[2] for leak in leaks], pa.float64()),
                        pa.array([leak[3] for leak in leaks], pa.int64()),
                    ],
                    ["doc_id", "item_id", "coverage", "n_tiles"],
                )

        found = found.unionByName(texts.mapInArrow(scan, SCHEMA))
    return found


def find_document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a test item that it leaks."""
    return find_leaks(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
