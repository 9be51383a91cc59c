"""Physical plans: pushed filters, pruned folders, top-k, no Python UDFs."""

from __future__ import annotations

import datetime as dt

import pytest
from meteoflow.plans import jobs
from meteoflow.plans.stored_lookups import stored_observations
from meteoflow.schemas import OBSERVATION_SCHEMA, OBSERVATIONS
from meteoflow.sources import tables
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def partitions_read(df) -> int:
    """Folders that the scan of a frame reads; Spark counts them on its first run."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()


def test_walking_pages_by_key_gives_every_match_once(spark, workdir):
    rows = [("S%d" % (i % 3), dt.date(2000 + i % 7, 1 + i % 11, 1), 1.0, None, None) for i in range(231)]
    tables.write_table(spark.createDataFrame(rows, OBSERVATION_SCHEMA), workdir, OBSERVATIONS)
    for filters in ({"station_id": "S1"}, {"date": "2003-04-01"}):
        seen, after = [], None
        while page := stored_observations(spark, workdir, **filters, limit=10, after=after).collect():
            seen += page
            after = (page[-1].station_id, page[-1].date)
        assert seen == stored_observations(spark, workdir, **filters, limit=1000).collect() and seen
    late = stored_observations(spark, workdir, station_id="S1", limit=10, after=("S1", "2006-01-01"))
    assert "limit=10" in plan(late)  # not the rows before it as well


def test_cleaning_stays_in_the_jvm(spark):
    df = jobs.clean_observations(spark, data_dir())
    text = plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text
    assert "ReadSchema: struct<file_id:bigint,line_no:int,line:string>" in text
