"""Folder loads on small hand-made deliveries: statuses, values, ledger,
reruns, reprocessing and edge-case files."""

from __future__ import annotations

import datetime as dt
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from meteoflow.operators import clean
from meteoflow.plans import ingest
from meteoflow.plans.stats_jobs import refresh_yearly_stats
from meteoflow.schemas import OBSERVATIONS, YEARLY_STATS
from meteoflow.sources import tables
from tests.helpers import rows, tsv, write_files

D = dt.date

FIRST = {
    "ST_A.txt": tsv(
        "19850101|  -22| -128|   94",
        "19850102|  100|-9999|    0",
        "19850103|-9999|-9999|-9999",
        "19851231|   30|  -72|    6",
        "19860101|  255|  150|-9999",
    ),
    "ST_B.txt": tsv("19840229|-9999|   10|    3", "19850101|-9999|-9999|-9999"),
    "notes.csv": tsv("19850101|1|1|1"),
}

OBSERVATIONS_1 = [
    ("ST_A", D(1985, 1, 1), -2.2, -12.8, 9.4),
    ("ST_A", D(1985, 1, 2), 10.0, None, 0.0),
    ("ST_A", D(1985, 1, 3), None, None, None),
    ("ST_A", D(1985, 12, 31), 3.0, -7.2, 0.6),
    ("ST_A", D(1986, 1, 1), 25.5, 15.0, None),
    ("ST_B", D(1984, 2, 29), None, 1.0, 0.3),
    ("ST_B", D(1985, 1, 1), None, None, None),
]

SECOND = {"ST_A.txt": tsv("19850101|   20|-9999|   94", "19860101|-9999|-9999|-9999", "19870101|   10|    0|    5")}

OBSERVATIONS_2 = [
    ("ST_A", D(1985, 1, 1), 2.0, None, 9.4),
    ("ST_A", D(1985, 1, 2), 10.0, None, 0.0),
    ("ST_A", D(1985, 1, 3), None, None, None),
    ("ST_A", D(1985, 12, 31), 3.0, -7.2, 0.6),
    ("ST_A", D(1986, 1, 1), None, None, None),
    ("ST_A", D(1987, 1, 1), 1.0, 0.0, 0.5),
    ("ST_B", D(1984, 2, 29), None, 1.0, 0.3),
    ("ST_B", D(1985, 1, 1), None, None, None),
]


def approx_rows(actual, expected):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert a[:2] == e[:2]
        for x, y in zip(a[2:], e[2:]):
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-12, abs=1e-12)


def observations(spark, warehouse):
    return rows(tables.read_table(spark, warehouse, OBSERVATIONS).orderBy("station_id", "date"), order=True)


def report_of(result):
    return {r["file_name"]: (r["status"], r["row_count"]) for r in result.report.collect()}


def test_first_delivery_loads_station_files_only(spark, workdir):
    input_root = f"{workdir}/in"
    write_files(f"{input_root}/d1", FIRST)
    warehouse = f"{workdir}/wh"
    result = ingest.ingest_delivery(spark, f"{input_root}/d1", warehouse)
    approx_rows(observations(spark, warehouse), OBSERVATIONS_1)
    assert report_of(result) == {
        "ST_A.txt": ("loaded", 5),
        "ST_B.txt": ("loaded", 2),
        "notes.csv": ("ignored", 0),
    }
    ledger = rows(tables.read_ledger(spark, warehouse))
    assert ledger == [("ST_A.txt", "weather_data"), ("ST_B.txt", "weather_data")]


def test_statistics_after_first_and_second_delivery(spark, workdir):
    write_files(f"{workdir}/in/d1", FIRST)
    write_files(f"{workdir}/in/d2", SECOND)
    warehouse = f"{workdir}/wh"
    ingest.ingest_delivery(spark, f"{workdir}/in/d1", warehouse)
    stats_1 = rows(refresh_yearly_stats(spark, warehouse).orderBy("station_id", "year"), order=True)
    approx_rows(
        stats_1,
        [("ST_A", 1985, 3.6, -10.0, 10.0), ("ST_A", 1986, 25.5, 15.0, 0.0), ("ST_B", 1984, None, 1.0, 0.3)],
    )
    ingest.ingest_delivery(spark, f"{workdir}/in/d2", warehouse, reprocess=True)
    approx_rows(observations(spark, warehouse), OBSERVATIONS_2)
    stats_2 = rows(refresh_yearly_stats(spark, warehouse).orderBy("station_id", "year"), order=True)
    approx_rows(
        stats_2,
        [
            ("ST_A", 1985, 5.0, -7.2, 10.0),
            ("ST_A", 1986, 25.5, 15.0, 0.0),
            ("ST_A", 1987, 1.0, 0.0, 0.5),
            ("ST_B", 1984, None, 1.0, 0.3),
        ],
    )


def test_ledger_skips_a_resent_name_and_reruns_change_nothing(spark, workdir):
    write_files(f"{workdir}/in/d1", FIRST)
    write_files(f"{workdir}/in/d2", SECOND)
    warehouse = f"{workdir}/wh"
    ingest.ingest_delivery(spark, f"{workdir}/in/d1", warehouse)
    second = ingest.ingest_delivery(spark, f"{workdir}/in/d2", warehouse)
    assert report_of(second) == {"ST_A.txt": ("skipped", 0)}
    rerun = ingest.ingest_delivery(spark, f"{workdir}/in/d1", warehouse)
    assert {s for s, _ in report_of(rerun).values()} == {"skipped", "ignored"}
    approx_rows(observations(spark, warehouse), OBSERVATIONS_1)
    assert tables.read_ledger(spark, warehouse).count() == 2


EDGE = {
    "dup_date.txt": tsv("19850101|1|1|1", "19850101|1|1|1"),
    "empty_date.txt": tsv("|1|1|1"),
    "bad_day.txt": tsv("19850230|1|1|1"),
    "bad_measure.txt": tsv("19850101|x|1|1"),
    "fifth_field.txt": tsv("19850101|1|1|1|see note"),
    "three_fields.txt": tsv("19850101|1|2"),
    "tokens.txt": tsv("19850101||NA|NaN", "19850102|-9999.0|nan|N/A", "19850103|NULL|null|  7"),
    "odd_values.txt": tsv("19850101|-9998|50|0", "19850102|10|20|0"),
    "crlf_blank.txt": "19850101\t1\t2\t3\r\n\n   \n19850102\t4\t5\t6\r\n",
    "a.b.txt": tsv("19850101|1|1|1"),
    "sp ace+%.txt": tsv("19850101|1|1|1"),
    "Łąka.txt": tsv("19850101|1|1|1"),
    "U.TXT": tsv("19850101|1|1|1"),
    "_u.txt": tsv("19850101|1|1|1"),
    ".h.txt": tsv("19850101|1|1|1"),
    "zero.txt": "",
    "sub/S.txt": tsv("19850101|1|1|1"),
}


def test_edge_case_files(spark, workdir):
    write_files(f"{workdir}/in/d1", EDGE)
    warehouse = f"{workdir}/wh"
    result = ingest.ingest_delivery(spark, f"{workdir}/in/d1", warehouse)
    report = report_of(result)
    for name in ("dup_date.txt", "empty_date.txt", "bad_day.txt", "bad_measure.txt", "fifth_field.txt"):
        assert report[name] == ("rejected", 0), name
    for name in ("U.TXT", "_u.txt", ".h.txt", "zero.txt"):
        assert report[name] == ("ignored", 0), name
    assert "sub" not in report and "S.txt" not in report
    assert report["three_fields.txt"] == ("loaded", 1)
    assert report["crlf_blank.txt"] == ("loaded", 2)
    stored = {(r[0], r[1]): r[2:] for r in observations(spark, warehouse)}
    assert stored[("three_fields", D(1985, 1, 1))] == (0.1, 0.2, None)
    assert stored[("tokens", D(1985, 1, 1))] == (None, None, None)
    assert stored[("tokens", D(1985, 1, 2))] == (None, None, None)
    assert stored[("tokens", D(1985, 1, 3))] == (None, None, 0.7)
    assert stored[("odd_values", D(1985, 1, 1))] == (-999.8, 5.0, 0.0)
    assert stored[("crlf_blank", D(1985, 1, 2))] == (0.4, 0.5, 0.6)
    stations = {k[0] for k in stored}
    assert {"a.b", "sp ace+%", "Łąka"} <= stations
    assert not stations & {"dup_date", "empty_date", "bad_day", "bad_measure", "fifth_field", "U", "S"}
    ledger_names = {r[0] for r in tables.read_ledger(spark, warehouse).collect()}
    assert "dup_date.txt" not in ledger_names and "sp ace+%.txt" in ledger_names


def test_rejected_name_loads_on_a_later_clean_arrival(spark, workdir):
    write_files(f"{workdir}/in/d1", {"ST_C.txt": tsv("19850101|x|1|1")})
    write_files(f"{workdir}/in/d2", {"ST_C.txt": tsv("19850101|5|1|1")})
    warehouse = f"{workdir}/wh"
    reports = ingest.ingest_all_deliveries(spark, f"{workdir}/in", warehouse)
    statuses = sorted((r["delivery"], r["status"]) for r in reports.collect())
    assert statuses == [("d1", "rejected"), ("d2", "loaded")]
    assert observations(spark, warehouse) == [("ST_C", D(1985, 1, 1), 0.5, 0.1, 0.1)]


def test_a_replay_parses_the_lines_of_all_deliveries_together(spark, workdir):
    for day in (1, 2, 3):
        write_files(f"{workdir}/in/d{day}", {f"ST_{day}.txt": tsv(f"1985010{day}|5|1|1"), "ST_0.txt": tsv(f"1985010{day}|7|1|1")})
    real = clean.assessed_station_lines
    with mock.patch.object(clean, "assessed_station_lines", side_effect=real) as parse:
        reports = ingest.ingest_all_deliveries(spark, f"{workdir}/in", f"{workdir}/wh")
    assert parse.call_count == 1
    statuses = sorted((r["delivery"], r["file_name"], r["status"]) for r in reports.collect())
    assert statuses == [
        ("d1", "ST_0.txt", "loaded"), ("d1", "ST_1.txt", "loaded"), ("d2", "ST_0.txt", "skipped"),
        ("d2", "ST_2.txt", "loaded"), ("d3", "ST_0.txt", "skipped"), ("d3", "ST_3.txt", "loaded"),
    ]


def test_a_replay_takes_as_many_jobs_for_many_deliveries_as_for_few(spark, workdir):
    def writes(deliveries):
        root = f"{workdir}/{deliveries}"
        for k in range(deliveries):
            write_files(f"{root}/in/d{k}", {f"ST_{k}.txt": tsv("19850101|5|1|1"), "bad.txt": tsv("19850101|x|1|1")})
        real = DataFrameWriter.parquet
        with mock.patch.object(DataFrameWriter, "parquet", autospec=True, side_effect=real) as write:
            reports = ingest.ingest_all_deliveries(spark, f"{root}/in", f"{root}/wh")
        assert reports.where("status = 'loaded'").count() == reports.where("status = 'rejected'").count() == deliveries
        return write.call_count

    assert writes(5) == writes(2)


def test_a_file_is_judged_by_a_few_rows_however_many_days_it_has(spark):
    # 400 days across 1970; the second file has one of them on two lines.
    lines = spark.range(400).selectExpr("explode(array('a', 'b')) AS file_key", "date_add(DATE'1969-06-01', CAST(id AS INT)) AS date")
    lines = lines.unionByName(spark.sql("SELECT 'b' AS file_key, DATE'1969-12-31' AS date")).selectExpr("*", "CAST(NULL AS INT) AS fault")
    assert clean._day_spans(lines).count() <= 2 * 8
    verdicts = {r["file_key"]: (r["n_lines"], r["reason"]) for r in clean.file_verdicts(lines).collect()}
    assert verdicts == {"a": (400, None), "b": (401, "date on two lines")}


def test_generic_loader_rejects_repeated_and_null_keys(spark, workdir):
    from meteoflow.schemas import CORN_YIELD

    batch = spark.createDataFrame(
        [("good.txt", 1990, 5), ("good.txt", 1991, None), ("twice.txt", 1992, 1), ("twice.txt", 1992, 1),
         ("nullkey.txt", None, 3)],
        "file_name string, year int, corn_yield long",
    )
    warehouse = f"{workdir}/wh"
    report = {r["file_name"]: (r["status"], r["row_count"]) for r in
              ingest.load_keyed_batch(spark, warehouse, batch, CORN_YIELD).collect()}
    assert report == {"good.txt": ("loaded", 2), "twice.txt": ("rejected", 0), "nullkey.txt": ("rejected", 0)}
    stored = rows(tables.read_table(spark, warehouse, CORN_YIELD))
    assert stored == [(1990, 5), (1991, None)]
    assert rows(tables.read_ledger(spark, warehouse)) == [("good.txt", "corn_yield")]


def test_rejected_files_and_faulty_lines_are_set_aside(spark, workdir):
    write_files(f"{workdir}/in/d1", {**FIRST, "bad.txt": tsv("19850101|1|1|1", "19850101|2|2|2", "19850102|x|1|1")})
    result = ingest.ingest_delivery(spark, f"{workdir}/in/d1", f"{workdir}/wh")
    assert result.quarantine is not None
    assert [r["file_name"] for r in result.report.where("status = 'rejected'").collect()] == ["bad.txt"]
    lines = sorted(r["line"] for r in spark.read.parquet(result.quarantine).collect())
    assert lines == ["19850101\t1\t1\t1", "19850101\t2\t2\t2", "19850102\tx\t1\t1"]
    write_files(f"{workdir}/in/d2", FIRST)
    assert ingest.ingest_delivery(spark, f"{workdir}/in/d2", f"{workdir}/wh2").quarantine is None
