"""Keyed merges: upsert, last-tag-wins batches and change audits.

Upsert rule: a key in both inputs takes the incoming update columns, NULLs
included; a key only in the incoming batch is inserted (other columns NULL);
a key only in the target is kept. Nothing is deleted, so applying the same
batch twice gives the same table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.schemas import TableSpec

_IN_SOURCE = "_in_source"


def upsert(target: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge ``source`` into ``target`` by ``spec.keys``.

    A full outer join on the keys: Spark shuffles both sides by key (or
    broadcasts a side that adaptive execution measures as small). The
    source must hold each key once; see ``last_wins``.
    """
    keys = list(spec.keys)
    incoming = source.select(
        *keys,
        *[F.col(c).alias(f"_src_{c}") for c in spec.update_columns],
        F.lit(True).alias(_IN_SOURCE),
    )
    joined = target.join(incoming, keys, "full_outer")
    out = []
    for column in spec.columns:
        if column in spec.keys:
            out.append(F.col(column))
        elif column in spec.update_columns:
            out.append(
                F.when(F.col(_IN_SOURCE), F.col(f"_src_{column}"))
                .otherwise(F.col(column))
                .alias(column)
            )
        else:
            out.append(F.col(column))
    return joined.select(*out)


def last_wins(batch: DataFrame, spec: TableSpec, tag: str) -> DataFrame:
    """One row per key: the row whose ``tag`` sorts last in binary order.

    ``max_by`` is an ordinary aggregate, so it is computed partially before
    the shuffle and a hot key never gathers its rows in one task.
    """
    keys = list(spec.keys)
    payload = F.struct(*[F.col(c) for c in spec.update_columns])
    picked = batch.groupBy(*keys).agg(F.max_by(payload, F.col(tag)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in spec.update_columns])


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def change_counts(target: DataFrame, source: DataFrame, spec: TableSpec, by: str) -> DataFrame:
    """Per value of ``by``: rows inserted, updated and left unchanged.

    ``source`` holds one row per key, tagged with ``by``; a row counts as
    updated when any update column differs (NULL equals NULL).
    """
    keys = list(spec.keys)
    stored = target.select(
        *keys,
        *[F.col(c).alias(f"_old_{c}") for c in spec.update_columns],
        F.lit(True).alias("_stored"),
    )
    joined = source.join(stored, keys, "left")
    differs = reduce(
        or_,
        [null_safe_differs(F.col(c), F.col(f"_old_{c}")) for c in spec.update_columns],
    )
    kind = (
        F.when(F.col("_stored").isNull(), F.lit("inserted"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.groupBy(by).agg(
        F.count(F.when(kind == "inserted", 1)).alias("inserted"),
        F.count(F.when(kind == "updated", 1)).alias("updated"),
        F.count(F.when(kind == "unchanged", 1)).alias("unchanged"),
    )
