"""Which fingerprints of a document does another one have too?

A document sends each of its fingerprints once. They are dealt by value, and
those that several documents sent return as one list per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.fingerprints import mix


def name_rows(docs: pa.Array, texts: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
    """Each name once per text."""
    order = np.lexsort((names, texts))
    texts, names = texts[order], names[order]
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (texts[1:] != texts[:-1])
    return pa.RecordBatch.from_arrays(
        [pa.array(names[new].view(np.int64)), docs.take(pa.array(texts[new]))], ["name", "doc"]
    )


def shared_rows(rows: DataFrame) -> DataFrame:
    """(name, doc, first) of all rows whose name another row has too; ``first`` is its smallest doc.

    Rows are read in order of name, so that a name of any frequency takes no
    memory: only the last row waits for the next batch.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen(rows: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column) for column in rows], ["name", "doc", "first"])

        held, held_shared = np.zeros((3, 0), dtype=np.int64), False
        for batch in batches:
            if not len(batch):
                continue
            name = np.concatenate([held[0], batch.column("name").to_numpy()])
            doc = np.concatenate([held[1], batch.column("doc").to_numpy()])
            opens = np.append(True, name[1:] != name[:-1])
            first = doc[opens]
            first[: held.shape[1]] = held[2]
            shared = np.append(~opens[1:], False) | ~opens
            shared[0] |= held_shared
            table = np.stack([name, doc, first[np.cumsum(opens) - 1]])
            held, held_shared = table[:, -1:], bool(shared[-1])
            yield chosen(table[:, :-1][:, shared[:-1]])
        if held_shared:
            yield chosen(held)

    dealt = rows.select("name", "doc").repartition("name").sortWithinPartitions("name", "doc")
    return dealt.mapInArrow(keep, "name long, doc long, first long")


def shared_names(rows: DataFrame) -> DataFrame:
    """(doc, names): the names of each document that other documents have too."""
    return shared_rows(rows).groupBy("doc").agg(F.collect_list("name").alias("names"))


def seen_again(names: np.ndarray, texts: np.ndarray, batch: pa.RecordBatch, within: bool = True) -> np.ndarray:
    """Whether each name is listed for its text in ``names`` of the batch or, ``within`` it, occurs twice."""
    column = batch.column("names")
    counts = column.value_lengths().fill_null(0).to_numpy()
    owners = np.repeat(np.arange(len(counts)), counts).astype(np.uint64)
    own = mix(names + texts.astype(np.uint64))
    again = np.isin(own, mix(column.flatten().to_numpy().view(np.uint64) + owners))
    if within:
        _, inverse, found = np.unique(own, return_inverse=True, return_counts=True)
        again |= found[inverse] > 1
    return again
