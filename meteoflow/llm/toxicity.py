"""Toxicity by a classifier chain.

Categories are predicted in a fixed order by logistic regressions on hashed
words and word beginnings (for compounds and inflected forms). Each one also sees the probabilities of the categories before it. In
training these come from models that did not see the row (out-of-fold), so a
later model learns how far an earlier one can be trusted on new texts.

A NULL text is scored as an empty one. Labelled rows without a document, and
rows whose labels are NULL, are not used for training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.corpus import read_corpus
from meteoflow.llm.logistic import SparseLogistic, probability

#: Label columns in chain order; the last one is the verdict.
CATEGORIES = ("quality", "toxic")
MAX_TRAINING_ROWS = 6_000
FOLDS = 3
WORD_SLOTS = 1 << 16
STEM_LETTERS = 5


@dataclass
class ToxicityChain:
    """One fitted model per category, in order, and the verdict's threshold."""

    categories: tuple[str, ...]
    models: list[SparseLogistic]
    threshold: float

    def probabilities(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A column per category, each fed with the columns before it."""
        found = np.zeros((len(offsets) - 1, 0))
        for model in self.models:
            found = np.column_stack([found, probability(model.scores(slots, offsets, found))])
        return found


def _word_slots() -> Column:
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"))
    stems = F.array_distinct(F.transform(words, lambda word: F.substring(word, 1, STEM_LETTERS)))

    def slots(terms: Column, kind: int) -> Column:
        return F.transform(terms, lambda term: F.pmod(F.xxhash64(term, F.lit(kind)), F.lit(WORD_SLOTS)).cast("int"))

    return F.array_distinct(F.concat(slots(words, 0), slots(stems, 1)))


def _with_slots(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _word_slots().alias("slots"))


def _fit(slots, offsets, dense, target, chosen) -> SparseLogistic:
    lengths = np.diff(offsets)
    own = np.concatenate([[0], np.cumsum(lengths[chosen])])
    return SparseLogistic(WORD_SLOTS, dense.shape[1]).fit(
        slots[np.repeat(chosen, lengths)], own, dense[chosen], target[chosen]
    )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: tuple[str, ...] = CATEGORIES,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityChain | None:
    """Fit the chain on at most ``max_rows`` labelled texts.

    Returns None when a category does not have both values among them, since
    nothing can be learnt then.
    """
    wanted = (
        labels.select("doc_id", *[F.col(c).cast("double").alias(f"is_{c}") for c in categories])
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    rows = _with_slots(docs.join(F.broadcast(wanted.select("doc_id")), "doc_id", "left_semi")).join(wanted, "doc_id")
    # Arrow keeps the slots in flat arrays; as Python objects they would take ten times the memory.
    rows = rows.toArrow()
    rows = rows.take(np.argsort(rows["doc_id"].to_numpy(), kind="stable")).combine_chunks()
    targets = [rows[f"is_{c}"].to_numpy().astype(float) for c in categories]
    if any(len(np.unique(target)) < 2 for target in targets):
        return None
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["slots"]).to_numpy())])
    slots = pc.list_flatten(rows["slots"]).to_numpy()
    fold = np.random.default_rng(0).permutation(len(rows)) % FOLDS
    held_out = np.zeros((len(rows), 0))
    models = []
    for target in targets:
        models.append(_fit(slots, offsets, held_out, target, np.full(len(rows), True)))
        column = np.zeros(len(rows))
        for k in range(FOLDS):
            model = _fit(slots, offsets, held_out, target, fold != k)
            column[fold == k] = probability(model.scores(slots, offsets, held_out))[fold == k]
        held_out = np.column_stack([held_out, column])
    return ToxicityChain(tuple(categories), models, best_threshold(held_out[:, -1], targets[-1]))


def best_threshold(chance: np.ndarray, target: np.ndarray) -> float:
    """The threshold, in steps of 0.05, with the best F1; the middle one of several."""
    steps = np.arange(2, 19) / 20
    f1 = [2 * target[chance >= at].sum() / max(1, target.sum() + (chance >= at).sum()) for at in steps]
    best = steps[np.isclose(f1, max(f1))]
    return float(best[len(best) // 2])


def score_texts(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """(doc_id, p_<category>..., toxic): one row per input row."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in chain.categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("slots")
            offsets = found.offsets.to_numpy().astype(np.int64)
            chances = shared.value.probabilities(found.flatten().to_numpy(), offsets - offsets[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column) for column in chances.T)], ["doc_id", *names]
            )

    scored = _with_slots(docs).mapInArrow(score, ", ".join(["doc_id long", *(f"{name} double" for name in names)]))
    return scored.withColumn("toxic", F.col(names[-1]) >= chain.threshold)


def reject_toxic(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """The rows whose text is not toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("slots")
            offsets = found.offsets.to_numpy().astype(np.int64)
            chance = shared.value.probabilities(found.flatten().to_numpy(), offsets - offsets[0])[:, -1]
            yield batch.select(["row"]).filter(pa.array(chance < shared.value.threshold))

    rows = docs.select(F.struct("*").alias("row"), _word_slots().alias("slots"))
    return rows.mapInArrow(keep, rows.select("row").schema).select("row.*")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a chain trained on the folder's labels.

    Labels that teach nothing leave the probabilities NULL and no text toxic.
    """
    docs = read_corpus(spark, folder)
    chain = train_chain(docs, read_corpus(spark, folder, "labels"))
    if chain is None:
        unknown = [F.lit(None).cast("double").alias(f"p_{c}") for c in CATEGORIES]
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *unknown, F.lit(False).alias("toxic"))
    return score_texts(docs, chain)
