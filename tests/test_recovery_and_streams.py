"""Interrupted loads, streams across restarts and the statistics stream."""

from __future__ import annotations

from unittest import mock

import pytest

from meteoflow.config import fresh_dir
from meteoflow.plans import ingest
from meteoflow.plans.stats_jobs import refresh_after_loads, refresh_yearly_stats
from meteoflow.schemas import OBSERVATION_SCHEMA, OBSERVATIONS
from meteoflow.sources import tables
from meteoflow.streaming.stats_stream import yearly_stats_stream
from tests.helpers import rows, tsv, write_files
from tests.test_ingest_golden import FIRST, SECOND

THIRD = {
    "ST_B.txt": tsv("19840229|   11|   12|   13"),
    "ST_D.txt": tsv("20000101|    1|    2|    3", "20000102|    4|    5|    6"),
    "ST_E.txt": tsv("20000101|    x|    2|    3"),
}


def table_rows(spark, warehouse):
    return rows(tables.read_table(spark, warehouse, OBSERVATIONS))


def seeded(spark, root):
    warehouse = f"{root}/wh"
    base = spark.createDataFrame(
        [("ST_A", __import__("datetime").date(1970, 1, 1), 1.0, None, 2.0)], OBSERVATION_SCHEMA
    )
    tables.write_table(base, warehouse, OBSERVATIONS)
    return warehouse


@pytest.mark.parametrize("stop_at", ["publish", "ledger"])
def test_interrupted_load_then_rerun_equals_clean_run(spark, workdir, stop_at):
    write_files(f"{workdir}/in/d1", FIRST)
    clean_wh = seeded(spark, f"{workdir}/clean")
    ingest.ingest_delivery(spark, f"{workdir}/in/d1", clean_wh)

    broken_wh = seeded(spark, f"{workdir}/broken")
    if stop_at == "publish":
        def half_publish(spark_, warehouse_, spec, run_folder):
            year = tables.subfolders(spark_, f"{run_folder}/merged")[0]
            touched = f"{year}/{tables.subfolders(spark_, f'{run_folder}/merged/{year}')[0]}"
            tables.remove_own_folder(spark_, f"{tables.table_path(warehouse_, spec.name)}/{touched}")
            raise RuntimeError("stopped")
        patch = mock.patch.object(tables, "_publish", half_publish)
    else:
        patch = mock.patch.object(tables, "append_ledger", side_effect=RuntimeError("stopped"))
    with patch, pytest.raises(RuntimeError):
        ingest.ingest_delivery(spark, f"{workdir}/in/d1", broken_wh)
    ingest.ingest_delivery(spark, f"{workdir}/in/d1", broken_wh)
    assert table_rows(spark, broken_wh) == table_rows(spark, clean_wh)
    ledger = rows(tables.read_ledger(spark, broken_wh))
    assert ledger == rows(tables.read_ledger(spark, clean_wh))
    assert len(ledger) == len(set(ledger))


@pytest.mark.parametrize("reprocess", [False, True])
def test_a_replay_merges_all_its_loads_at_once_even_after_a_stop(spark, workdir, reprocess):
    for name, files in (("d1", FIRST), ("d2", SECOND), ("d3", THIRD)):
        write_files(f"{workdir}/in/{name}", files)
    one_by_one = seeded(spark, f"{workdir}/one-by-one")
    for name in ("d1", "d2", "d3"):
        ingest.ingest_delivery(spark, f"{workdir}/in/{name}", one_by_one, reprocess=reprocess)

    whole = seeded(spark, f"{workdir}/whole")
    with mock.patch.object(tables, "_merge", wraps=tables._merge) as merge:
        ingest.ingest_all_deliveries(spark, f"{workdir}/in", whole, reprocess=reprocess)
    assert merge.call_count == 1
    assert table_rows(spark, whole) == table_rows(spark, one_by_one)
    assert tables.subfolders(spark, f"{whole}/_waiting/{OBSERVATIONS.name}") == []

    stopped = seeded(spark, f"{workdir}/stopped")
    with mock.patch.object(tables, "_merge", side_effect=RuntimeError("stopped")), pytest.raises(RuntimeError):
        ingest.ingest_all_deliveries(spark, f"{workdir}/in", stopped, reprocess=reprocess)
    assert rows(tables.read_ledger(spark, stopped)) == rows(tables.read_ledger(spark, one_by_one))
    # Nothing is pending any more but for rejected files, and the next load still brings the rows in.
    ingest.ingest_delivery(spark, f"{workdir}/in/d1", stopped)
    assert table_rows(spark, stopped) == table_rows(spark, one_by_one)


def test_the_history_of_a_replay_has_one_run_per_delivery(spark, workdir):
    # "d1" sorts before "d1-late", but "d1/ST_B.txt" after "d1-late/ST_B.txt".
    for name, files in (("d1", FIRST), ("d1-late", THIRD), ("d2", THIRD)):
        write_files(f"{workdir}/in/{name}", files)
    ingest.ingest_all_deliveries(spark, f"{workdir}/in", f"{workdir}/wh")
    history = ingest.load_history(spark, f"{workdir}/wh").orderBy("run_no", "file_key").collect()
    assert [(r.run_no, r.file_key, r.status) for r in history] == [
        (1, "d1/ST_A.txt", "loaded"), (1, "d1/ST_B.txt", "loaded"), (1, "d1/notes.csv", "ignored"),
        (2, "d1-late/ST_B.txt", "skipped"), (2, "d1-late/ST_D.txt", "loaded"), (2, "d1-late/ST_E.txt", "rejected"),
        (3, "d2/ST_B.txt", "skipped"), (3, "d2/ST_D.txt", "skipped"), (3, "d2/ST_E.txt", "rejected"),
    ]
    starts = [r.run_at for r in history]
    assert starts == sorted(starts) and len({(r.run_no, r.run_at) for r in history}) == 3


def files_opened(scans):
    opened = 0
    for lines in scans:
        lines.collect()
        scan = lines._jdf.queryExecution().executedPlan().collectLeaves().head()
        opened += scan.metrics().apply("numFiles").value()
    return opened


def test_a_rerun_opens_only_new_files(spark, workdir):
    names = ["ST A+1%20é.txt", "ST_#?[x].txt", "ST_B.txt"]
    write_files(f"{workdir}/in/d1", {name: tsv("20000101|    1|    2|    3") for name in names})
    folder, warehouse = f"{workdir}/in/d1", f"{workdir}/wh"
    assert files_opened(ingest.delivery_to_load(spark, folder, warehouse)[1]) == 3
    first = ingest.ingest_delivery(spark, folder, warehouse).report
    assert [(r.status, r.row_count) for r in first.collect()] == [("loaded", 1)] * 3
    assert ingest.delivery_to_load(spark, folder, warehouse)[1] == []
    with mock.patch.object(tables, "merge_into", side_effect=AssertionError("nothing is left to load")):
        again = ingest.ingest_delivery(spark, folder, warehouse).report
    assert [(r.status, r.row_count) for r in again.collect()] == [("skipped", 0)] * 3
    write_files(folder, {"ST_C.txt": tsv("20000101|    1|    2|    3")})
    assert files_opened(ingest.delivery_to_load(spark, folder, warehouse)[1]) == 1
    assert files_opened(ingest.delivery_to_load(spark, folder, warehouse, reprocess=True)[1]) == 4


def test_a_folder_loads_alike_in_several_scans(spark, workdir):
    write_files(f"{workdir}/in/d1", FIRST | THIRD)
    whole = ingest.ingest_delivery(spark, f"{workdir}/in/d1", f"{workdir}/whole")
    with mock.patch.object(ingest, "FILES_PER_SCAN", 1):
        scans = ingest.delivery_to_load(spark, f"{workdir}/in/d1", f"{workdir}/parts")[1]
        parts = ingest.ingest_delivery(spark, f"{workdir}/in/d1", f"{workdir}/parts")
    assert len(scans) > 1
    assert rows(parts.report) == rows(whole.report)
    assert rows(spark.read.parquet(parts.quarantine)) == rows(spark.read.parquet(whole.quarantine))
    assert table_rows(spark, f"{workdir}/parts") == table_rows(spark, f"{workdir}/whole")
    assert rows(tables.read_ledger(spark, f"{workdir}/parts")) == rows(tables.read_ledger(spark, f"{workdir}/whole"))


def test_statistics_after_a_replay_equal_those_after_single_loads(spark, workdir):
    for name, files in (("d1", FIRST), ("d2", SECOND), ("d3", THIRD)):
        write_files(f"{workdir}/in/{name}", files)
        ingest.ingest_delivery(spark, f"{workdir}/in/{name}", f"{workdir}/single")
    ingest.ingest_all_deliveries(spark, f"{workdir}/in", f"{workdir}/replay")
    stats = rows(refresh_yearly_stats(spark, f"{workdir}/replay"))
    assert stats and stats == rows(refresh_yearly_stats(spark, f"{workdir}/single"))


def test_statistics_catch_up_after_a_stop_before_their_refresh(spark, workdir):
    write_files(f"{workdir}/in/d1", FIRST)
    write_files(f"{workdir}/in/d2", THIRD)
    warehouse = f"{workdir}/wh"
    # The first run stops once its files are in the ledger; the next finds them loaded.
    ingest.ingest_delivery(spark, f"{workdir}/in/d1", warehouse, track_touched=True)
    ingest.ingest_delivery(spark, f"{workdir}/in/d1", warehouse, track_touched=True)
    ingest.ingest_delivery(spark, f"{workdir}/in/d2", warehouse, track_touched=True)
    caught_up = rows(refresh_after_loads(spark, warehouse))
    assert caught_up and caught_up == rows(refresh_yearly_stats(spark, warehouse))
    with mock.patch.object(tables, "merge_into", side_effect=AssertionError("nothing is left to refresh")):
        assert rows(refresh_after_loads(spark, warehouse)) == caught_up
