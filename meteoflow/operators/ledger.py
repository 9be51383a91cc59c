"""The ledger of loaded files: which names went into which table.

Pairs (file_name, target_table) are compared byte for byte. The ledger is
append-only; recording is insert-if-absent, so a pair never appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.parsing import is_station_file_name


def recorded_names(ledger: DataFrame, target_table: str) -> DataFrame:
    return (
        ledger.where(F.col("target_table") == F.lit(target_table))
        .select("file_name")
        .distinct()
    )


def pending_files(files: DataFrame, ledger: DataFrame, target_table: str) -> DataFrame:
    """Station-named files whose name is not yet recorded for the table.

    Every arrival of a pending name is kept. The anti-join side is one row
    per recorded name.
    """
    station = files.where(is_station_file_name(F.col("file_name")))
    return station.join(recorded_names(ledger, target_table), "file_name", "left_anti")


def new_ledger_rows(ledger: DataFrame, names: DataFrame, target_table: str) -> DataFrame:
    """The pairs of ``names`` (column ``file_name``) not yet in the ledger."""
    pairs = names.select("file_name").distinct().withColumn(
        "target_table", F.lit(target_table)
    )
    return pairs.join(ledger, ["file_name", "target_table"], "left_anti")


def ledger_with(ledger: DataFrame, names: DataFrame, target_table: str) -> DataFrame:
    """The ledger after recording ``names`` under ``target_table``."""
    return ledger.unionByName(new_ledger_rows(ledger, names, target_table))
