"""Checks that a would-be primary key holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values on two or more rows, with ``n`` the number of rows.

    Identical rows count separately and NULLs group together. The count is
    aggregated partially before the shuffle, so a hot key costs one row per
    task.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
