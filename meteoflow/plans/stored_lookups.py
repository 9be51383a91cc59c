"""Lookups of warehouse tables that read only the folders which can hold the answer.

A station narrows the scan to its bucket folder of each year, a date or year to
the folders of that year, both to a single folder, however the stored table was
laid out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import lookup
from meteoflow.schemas import OBSERVATIONS, YEARLY_STATS
from meteoflow.sources import tables


def stored_observations(
    spark: SparkSession, warehouse: str, station_id=None, date=None, limit=None, offset=None, after=None
) -> DataFrame:
    """``lookup_observations`` on a warehouse."""
    rows = tables.read_equal(spark, warehouse, OBSERVATIONS, lookup.observation_filters(station_id, date))
    return lookup.lookup_observations(rows, station_id, date, limit, offset, after)


def stored_yearly_stats(
    spark: SparkSession, warehouse: str, station_id=None, year=None, limit=None, offset=None, after=None
) -> DataFrame:
    """``lookup_yearly_stats`` on a warehouse."""
    rows = tables.read_equal(spark, warehouse, YEARLY_STATS, lookup.stats_filters(station_id, year))
    return lookup.lookup_yearly_stats(rows, station_id, year, limit, offset, after)
