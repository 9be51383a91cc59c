"""Upsert rules, last-tag-wins batches and change counts."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meteoflow.operators.merge import change_counts, last_wins, upsert
from meteoflow.schemas import OBSERVATION_SCHEMA, OBSERVATIONS, TableSpec
from meteoflow.sources import tables
from tests.helpers import rows

D = dt.date


def test_upsert_rule_table(spark):
    target = spark.createDataFrame(
        [("A", D(2000, 1, 1), 1.0, 2.0, 3.0), ("A", D(2000, 1, 2), 4.0, 5.0, 6.0)], OBSERVATION_SCHEMA
    )
    source = spark.createDataFrame(
        [("A", D(2000, 1, 1), None, 9.0, None), ("B", D(2000, 1, 1), 7.0, None, 8.0)], OBSERVATION_SCHEMA
    )
    got = rows(upsert(target, source, OBSERVATIONS))
    assert got == [
        ("A", D(2000, 1, 1), None, 9.0, None),
        ("A", D(2000, 1, 2), 4.0, 5.0, 6.0),
        ("B", D(2000, 1, 1), 7.0, None, 8.0),
    ]


def test_columns_outside_the_update_set_are_kept_or_null(spark):
    spec = TableSpec("t", OBSERVATION_SCHEMA, ("station_id", "date"), ("max_temp",))
    target = spark.createDataFrame([("A", D(2000, 1, 1), 1.0, 2.0, 3.0)], OBSERVATION_SCHEMA)
    source = spark.createDataFrame(
        [("A", D(2000, 1, 1), 5.0, 0.0, 0.0), ("B", D(2000, 1, 1), 6.0, 1.0, 1.0)], OBSERVATION_SCHEMA
    )
    assert rows(upsert(target, source, spec)) == [
        ("A", D(2000, 1, 1), 5.0, 2.0, 3.0),
        ("B", D(2000, 1, 1), 6.0, None, None),
    ]


def test_last_tag_wins_with_nulls(spark):
    batch = spark.createDataFrame(
        [("b", "A", D(2000, 1, 1), 1.0, 1.0, 1.0), ("a", "A", D(2000, 1, 1), 2.0, 2.0, 2.0),
         ("c", "A", D(2000, 1, 1), None, None, None)],
        "tag string, station_id string, date date, max_temp double, min_temp double, precipitation double",
    )
    assert rows(last_wins(batch, OBSERVATIONS, "tag")) == [("A", D(2000, 1, 1), None, None, None)]


def test_change_counts(spark):
    target = spark.createDataFrame(
        [("A", D(2000, 1, 1), 1.0, None, 3.0), ("A", D(2000, 1, 2), 4.0, 5.0, 6.0)], OBSERVATION_SCHEMA
    )
    source = spark.createDataFrame(
        [("f", "A", D(2000, 1, 1), 1.0, None, 3.0), ("f", "A", D(2000, 1, 2), 4.0, None, 6.0),
         ("f", "A", D(2000, 1, 3), 0.0, 0.0, 0.0)],
        "file string, station_id string, date date, max_temp double, min_temp double, precipitation double",
    )
    assert rows(change_counts(target, source, OBSERVATIONS, "file")) == [("f", 1, 1, 1)]


measure = st.one_of(st.none(), st.integers(-500, 500).map(lambda v: v / 10.0))
row = st.tuples(st.sampled_from(["A", "B", "Ł"]), st.integers(0, 5).map(lambda d: D(2000, 1, 1 + d)), measure, measure, measure)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(base=st.lists(row, max_size=12, unique_by=lambda r: r[:2]), delta=st.lists(row, max_size=12, unique_by=lambda r: r[:2]))
def test_warehouse_merge_is_idempotent_and_keeps_keys_unique(spark, base, delta):
    from meteoflow.config import fresh_dir

    warehouse = fresh_dir(spark, "merge-property")
    tables.write_table(spark.createDataFrame(base, OBSERVATION_SCHEMA), warehouse, OBSERVATIONS)
    source = spark.createDataFrame(delta, OBSERVATION_SCHEMA)
    tables.merge_into(spark, warehouse, OBSERVATIONS, source)
    once = rows(tables.read_table(spark, warehouse, OBSERVATIONS))
    tables.merge_into(spark, warehouse, OBSERVATIONS, source)
    twice = rows(tables.read_table(spark, warehouse, OBSERVATIONS))
    assert once == twice
    keys = [r[:2] for r in once]
    assert len(keys) == len(set(keys))
    expected = {r[:2]: r for r in base}
    expected.update({r[:2]: r for r in delta})
    assert sorted(once, key=str) == sorted(expected.values(), key=str)


def test_bucket_count_chosen_at_creation_is_kept_by_merges(spark):
    from meteoflow.config import fresh_dir

    warehouse = fresh_dir(spark, "layout")
    base = [("S%02d" % i, D(2000, 1, 1), 1.0, 1.0, 1.0) for i in range(30)]
    tables.write_table(spark.createDataFrame(base, OBSERVATION_SCHEMA), warehouse, OBSERVATIONS, buckets=5)
    assert tables.stored_spec(spark, warehouse, OBSERVATIONS).buckets == 5
    delta = [("S%02d" % i, D(2000, 1, 1), 2.0, None, 2.0) for i in range(0, 30, 3)]
    tables.merge_into(spark, warehouse, OBSERVATIONS, spark.createDataFrame(delta, OBSERVATION_SCHEMA))
    folders = tables.subfolders(spark, f"{warehouse}/weather_data/folder_year=2000")
    assert set(folders) <= {f"station_id_bucket={k}" for k in range(5)}
    stored = tables.read_table(spark, warehouse, OBSERVATIONS)
    got = {r[0]: r[2] for r in stored.collect()}
    assert len(got) == 30 and stored.count() == 30
    assert all(got["S%02d" % i] == (2.0 if i % 3 == 0 else 1.0) for i in range(30))


def stored_files(warehouse):
    base = warehouse.removeprefix("file:")
    names = [os.path.join(d, f) for d, _, files in os.walk(f"{base}/weather_data") for f in files if f.startswith("part-")]
    return {name: os.stat(name).st_mtime_ns for name in names}


def test_a_merge_leaves_files_of_other_years_and_buckets_alone(spark, workdir):
    base = [("S%02d" % i, D(year, 3, 1), 1.0, 1.0, 1.0) for i in range(20) for year in range(1990, 1996)]
    tables.write_table(spark.createDataFrame(base, OBSERVATION_SCHEMA), workdir, OBSERVATIONS)
    before = stored_files(workdir)
    delta = [("S03", D(1993, 3, 1), 2.0, 2.0, 2.0), ("S03", D(1995, 7, 1), 3.0, 3.0, 3.0)]
    tables.merge_into(spark, workdir, OBSERVATIONS, spark.createDataFrame(delta, OBSERVATION_SCHEMA))
    after = stored_files(workdir)
    gone = {os.path.dirname(name) for name in before if after.get(name) != before[name]}
    assert len(gone) == 2 and {name.split("folder_year=")[1][:4] for name in gone} == {"1993", "1995"}
    got = {r[:2]: r[2] for r in tables.read_table(spark, workdir, OBSERVATIONS).collect()}
    assert len(got) == 121 and got["S03", D(1993, 3, 1)] == 2.0 and got["S04", D(1993, 3, 1)] == 1.0


def test_tables_stored_before_year_folders_existed_keep_their_layout(spark, workdir):
    old = dataclasses.replace(OBSERVATIONS, year_column=None, buckets=3)
    base = [("S%02d" % i, D(1990 + i, 3, 1), 1.0, 1.0, 1.0) for i in range(20)]
    tables.write_table(spark.createDataFrame(base, OBSERVATION_SCHEMA), workdir, old)
    tables.write_text(spark, f"{workdir}/weather_data/_layout", "buckets=3\n")
    delta = spark.createDataFrame([("S03", D(1993, 3, 1), 2.0, 2.0, 2.0)], OBSERVATION_SCHEMA)
    tables.merge_into(spark, workdir, OBSERVATIONS, delta)
    assert {name[:17] for name in tables.subfolders(spark, f"{workdir}/weather_data")} == {"station_id_bucket"}
    got = {r[0]: r[2] for r in tables.read_table(spark, workdir, OBSERVATIONS).collect()}
    assert len(got) == 20 and got["S03"] == 2.0


def test_a_load_rewrites_only_the_folders_of_its_stations(spark, workdir):
    spec = tables.for_station_loads(OBSERVATIONS, 40 * tables.ROWS_PER_STATION_FOLDER)
    base = [("S%02d" % i, D(year, 3, 1), 1.0, 1.0, 1.0) for i in range(40) for year in range(1990, 1996)]
    tables.write_table(spark.createDataFrame(base, OBSERVATION_SCHEMA), workdir, spec)
    before = stored_files(workdir)
    delta = [("S03", D(year, 3, 1), 2.0, 2.0, 2.0) for year in range(1990, 1999)]
    tables.merge_into(spark, workdir, OBSERVATIONS, spark.createDataFrame(delta, OBSERVATION_SCHEMA))
    after = stored_files(workdir)
    assert len({os.path.dirname(name) for name in before}) > 20
    assert len({os.path.dirname(name) for name in before if after.get(name) != before[name]}) == 1
    got = {r[:2]: r[2] for r in tables.read_table(spark, workdir, OBSERVATIONS).collect()}
    assert len(got) == 243 and got["S03", D(1998, 3, 1)] == 2.0 and got["S04", D(1993, 3, 1)] == 1.0
