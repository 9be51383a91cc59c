"""Removal of repeated word passages, found by recompression.

Rounds of recompression give names to runs of equal words and then to pairs of
neighbours: names fall into two sides by their bits, and a left name followed
by a right one becomes one new name. Names are fingerprints of what they stand
for, so every task gives equal passages equal names without asking the others.
A name in the interior of a passage depends only on words nearby, and each
keeps that range. A window that holds the whole range of a name found only once
in the corpus cannot repeat; what is left is verified by its own fingerprint.

NULL texts have no words. A document shorter than the window keeps everything.
Rows that are equal in all columns count as separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.corpus import read_corpus
from meteoflow.llm.fingerprints import Sequence, find_words, inner_windows, mix, text_blocks
from meteoflow.llm.shared_names import name_rows, seen_again, shared_names

WINDOW_WORDS = 35
ROUNDS = 6
FAR = 1 << 40


def recompress(words: np.ndarray, texts: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(names, first, end): what remains of ``words`` after some rounds.

    ``first`` and ``end`` bound the words that a name's existence depends on;
    beyond the edge of a text they lie out of reach of any window.
    """
    n = len(words)
    if not n:
        return words, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at = np.arange(n)
    opens = np.ones(n, dtype=bool)
    opens[1:] = texts[1:] != texts[:-1]
    closes = np.append(opens[1:], True)
    # Runs: equal neighbours become one name with their count.
    heads = np.flatnonzero(opens | np.append(True, words[1:] != words[:-1]))
    lengths = np.diff(np.append(heads, n))
    names = np.where(lengths > 1, mix(words[heads] + lengths.astype(np.uint64), 1), words[heads])
    tails = heads + lengths - 1
    first = np.where(opens[heads], -FAR, at[heads] - 1)
    end = np.where(closes[tails], FAR, tails + 2)
    texts = texts[heads]
    for number in range(rounds):
        right = (mix(names, 100 + number) & np.uint64(1)).astype(bool)
        neighbours = texts[1:] == texts[:-1]
        pair = neighbours & ~right[:-1] & right[1:]
        starts_pair, ends_pair = np.append(pair, False), np.append(False, pair)
        # A name also depends on the neighbour it did, or did not, pair with.
        before_first, before_end = np.append(-FAR, first[:-1]), np.append(FAR, end[:-1])
        after_first, after_end = np.append(first[1:], -FAR), np.append(end[1:], FAR)
        alone_left = np.append(True, ~neighbours)
        alone_right = np.append(~neighbours, True)
        low = np.where(right, np.where(alone_left, -FAR, before_first), np.where(alone_right, -FAR, after_first))
        high = np.where(right, np.where(alone_left, FAR, before_end), np.where(alone_right, FAR, after_end))
        first, end = np.minimum(first, low), np.maximum(end, high)
        joined = mix(names * np.uint64(3) + mix(np.append(names[1:], np.uint64(0)), 2), 3)
        names = np.where(starts_pair, joined, names)
        names, first, end, texts = (x[~ends_pair] for x in (names, first, end, texts))
    return names, first, end


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): one row per input row.

    Removes every word covered by a window of ``width`` words whose sequence
    also starts anywhere else. ``kept`` joins the other words with one space.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def name_interiors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            words = find_words(data, offsets)
            names, first, end = recompress(words.names, words.texts)
            fits = end - first <= width
            yield name_rows(batch.column("doc"), words.texts[first[fits]], names[fits])

    def name_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            words = find_words(data, offsets)
            windows = Sequence(words.names).windows(width)
            open_ = inner_windows(words.offsets, width, len(words.names))
            if not open_.any():
                continue
            names, first, end = recompress(words.names, words.texts)
            fits = end - first <= width
            names, first, end = names[fits], first[fits], end[fits]
            single = ~seen_again(names, words.texts[first], batch)
            edges = np.zeros(len(windows) + 1, dtype=np.int64)
            np.add.at(edges, np.clip(end[single] - width, 0, len(windows)), 1)
            np.add.at(edges, np.clip(first[single] + 1, 0, len(windows)), -1)
            open_ &= np.cumsum(edges[:-1]) == 0
            yield name_rows(batch.column("doc"), words.texts[: len(windows)][open_], windows[open_])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            words = find_words(data, offsets)
            windows = Sequence(words.names).windows(width)
            inner = inner_windows(words.offsets, width, len(words.names))
            covered = np.zeros(len(words.names), dtype=bool)
            if inner.any():
                starts = np.flatnonzero(inner)
                starts = starts[seen_again(windows[starts], words.texts[starts], batch)]
                edges = np.zeros(len(covered) + 1, dtype=np.int64)
                edges[starts] += 1
                np.add.at(edges, starts + width, -1)
                covered = np.cumsum(edges[:-1]) > 0
            raw = data.tobytes()
            kept = []
            for k in range(len(offsets) - 1):
                own = raw[offsets[k] : offsets[k + 1]].split()
                keep = ~covered[words.offsets[k] : words.offsets[k + 1]]
                kept.append(b" ".join(own if keep.all() else compress(own, keep)))
            n_removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.offsets])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(words.offsets)),
                    pa.array(n_removed),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    interiors = shared_names(texts.select("doc", "text").mapInArrow(name_interiors, "name long, doc long"))
    candidates = texts.join(interiors, "doc", "left").mapInArrow(name_candidates, "name long, doc long")
    repeats = shared_names(candidates)
    return texts.join(repeats, "doc", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string"
    )


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages are gone, as counts and a digest."""
    return remove_repeated_passages(read_corpus(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
