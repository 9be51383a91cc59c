"""Keeping the stored yearly statistics in step with the observations.

A refresh recomputes station-years and upserts them: recomputed keys take
the new values (NULLs included), new keys are inserted, and stored rows the
observations no longer produce are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators.stats import yearly_stats
from meteoflow.schemas import OBSERVATIONS, YEARLY_STATS
from meteoflow.sources import tables

TOUCHED_SCHEMA = "station_id STRING, year INT"


def waiting_folder(warehouse: str) -> str:
    """Where loads leave the station-years that a refresh has yet to recompute."""
    return f"{warehouse.rstrip('/')}/_to_refresh"


def refresh_yearly_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recompute every station-year and upsert into the statistics table.

    Returns the statistics table after the refresh. Running it twice gives
    the same table. A load that stopped while publishing is completed first.
    """
    tables.recover(spark, warehouse, OBSERVATIONS)
    observations = tables.read_table(spark, warehouse, OBSERVATIONS)
    tables.merge_into(spark, warehouse, YEARLY_STATS, yearly_stats(observations))
    return tables.read_table(spark, warehouse, YEARLY_STATS)


def refresh_after_loads(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recompute the station-years of all loads whose statistics are not stored yet.

    Loads run with ``track_touched`` queue their station-years, which leave the
    queue once this job has stored them, so a stop between a load and its refresh
    leaves nothing stale. Past loads cost nothing. No load may run at the same time.
    """
    waiting = tables.subfolders(spark, waiting_folder(warehouse))
    if not waiting:
        return tables.read_table(spark, warehouse, YEARLY_STATS)
    touched = spark.read.schema(TOUCHED_SCHEMA).parquet(*[f"{waiting_folder(warehouse)}/{run}" for run in waiting])
    stats = refresh_touched_yearly_stats(spark, warehouse, touched)
    for run in waiting:
        tables.move_folder(spark, f"{waiting_folder(warehouse)}/{run}", f"{warehouse.rstrip('/')}/_refreshed/{run}")
    return stats


def refresh_touched_yearly_stats(spark: SparkSession, warehouse: str, touched: DataFrame) -> DataFrame:
    """Recompute only the station-years in ``touched`` (station_id, year).

    Each touched pair is recomputed from its whole year of stored
    observations, reading only the folders of those stations and years. A load
    that stopped while publishing is completed first.
    """
    tables.recover(spark, warehouse, OBSERVATIONS)
    pairs = touched.select("station_id", F.col("year").cast("int").alias("year")).distinct()
    days = pairs.select("station_id", F.make_date("year", F.lit(1), F.lit(1)).alias("date"))
    observations = tables.read_folders_of(spark, warehouse, OBSERVATIONS, days)
    scoped = (
        observations.withColumn("year", F.year("date"))
        .join(pairs, ["station_id", "year"], "left_semi")
        .select(*OBSERVATIONS.columns)
    )
    tables.merge_into(spark, warehouse, YEARLY_STATS, yearly_stats(scoped))
    return tables.read_table(spark, warehouse, YEARLY_STATS)
