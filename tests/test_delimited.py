"""Delimited export and the all-or-nothing staging load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from meteoflow.plans import ingest
from meteoflow.schemas import LEDGER_SCHEMA, OBSERVATION_SCHEMA, TableSpec
from meteoflow.sources import delimited, tables
from tests.helpers import rows, tsv, write_files

D = dt.date


def test_round_trip_keeps_nulls_and_names(spark, workdir):
    data = [("Łąka 1", D(2000, 1, 1), -2.2, None, 0.0), ("sp+%", D(2000, 2, 29), None, None, None)]
    delimited.write_delimited(spark.createDataFrame(data, OBSERVATION_SCHEMA), f"{workdir}/out")
    lines = rows(delimited.read_text_fields(spark, f"{workdir}/out", ["s", "d", "a", "b", "c"]))
    assert lines == [("sp+%", "2000-02-29", "", "", ""), ("Łąka 1", "2000-01-01", "-2.2", "", "0.0")]
    loaded = delimited.bulk_load(spark, f"{workdir}/out", OBSERVATION_SCHEMA, f"{workdir}/staging")
    assert rows(loaded) == sorted(data, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_a_bad_line_loads_nothing(spark, workdir):
    # Made-up text with one line whose date does not convert.
    write_files(f"{workdir}/bad", {"part-0.csv": tsv("A|2000-01-01|1.0||2.0", "B|2000-13-45|1.0|1.0|1.0")})
    with pytest.raises(Exception):
        delimited.bulk_load(spark, f"{workdir}/bad", OBSERVATION_SCHEMA, f"{workdir}/staging")
    assert not tables.path_exists(spark, f"{workdir}/staging")


def test_staging_table_must_be_fresh(spark, workdir):
    write_files(f"{workdir}/src", {"part-0.csv": tsv("A|2000-01-01|1.0||2.0")})
    delimited.bulk_load(spark, f"{workdir}/src", OBSERVATION_SCHEMA, f"{workdir}/staging")
    with pytest.raises(ValueError):
        delimited.bulk_load(spark, f"{workdir}/src", OBSERVATION_SCHEMA, f"{workdir}/staging")


def test_strings_survive_export_and_load_as_stored(spark, workdir):
    data = [(name, D(2000, 1, 1), 1.0, 2.0, 3.0) for name in (" a", "a ", "#a", 'a"b', "a\rb", "a\r")]
    delimited.write_delimited(spark.createDataFrame(data, OBSERVATION_SCHEMA), f"{workdir}/out")
    loaded = delimited.bulk_load(spark, f"{workdir}/out", OBSERVATION_SCHEMA, f"{workdir}/staging")
    assert sorted(r.station_id for r in loaded.collect()) == sorted(r[0] for r in data)


PRICES = TableSpec(
    name="prices",
    schema=T.StructType(
        [
            T.StructField("item", T.StringType()),
            T.StructField("day", T.DateType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("sold", T.IntegerType()),
            T.StructField("note", T.StringType()),
        ]
    ),
    keys=("item", "day"),
    update_columns=("price", "sold"),
)
FIELDS = ["day", "item", "sold", "price"]


def load(spark, workdir, **options):
    report = ingest.ingest_delimited_files(spark, f"{workdir}/in", f"{workdir}/wh", PRICES, FIELDS, sep="|", **options)
    return {r.file_name: (r.status, r.row_count) for r in report.collect()}


def stored_prices(spark, workdir):
    return {(r.item, r.day.isoformat()): (r.price, r.sold, r.note) for r in tables.read_table(spark, f"{workdir}/wh", PRICES).collect()}


def test_good_files_load_beside_bad_ones(spark, workdir):
    # Made-up files, most of them with one deliberate fault.
    write_files(f"{workdir}/in", {
        "a.txt": "2000-01-01|tea|3|1.5\n2000-01-02|tea|\\N|\\N\n",
        "b +1%20.csv": "2000-01-01|tea|4|2\r\n2000-01-01|a\\|b\\\\|5|1e3\r\n",
        "word.txt": "2000-01-03|tea|many|1\n",
        "decimal.txt": "2000-01-03|tea|1.5|1\n",
        "suffix.txt": "2000-01-03|tea|1|1.5d\n",
        "day.txt": "2000-02-30|tea|1|1\n",
        "short.txt": "2000-01-03|tea|1\n",
        "long.txt": "2000-01-03|tea|1|1|1\n",
        "blank.txt": "2000-01-03|tea|1|1\n\n",
        "null.txt": "2000-01-03|\\N|1|1\n",
        "twice.txt": "2000-01-03|tea|1|1\n2000-01-03|tea|2|2\n",
        "known.txt": "2000-01-04|tea|1|1\n",
        "none.txt": "",
        "_hidden.txt": "2000-01-05|tea|1|1\n",
    })
    before = [("tea", D(2000, 1, 1), 9.0, 9, "kept"), ("milk", D(2000, 1, 1), 8.0, 8, "kept")]
    tables.write_table(spark.createDataFrame(before, PRICES.schema), f"{workdir}/wh", PRICES)
    tables.write_ledger(spark, f"{workdir}/wh", spark.createDataFrame([("known.txt", "prices"), ("a.txt", "other")], LEDGER_SCHEMA))
    report = load(spark, workdir)
    assert {name for name, (status, _) in report.items() if status == "rejected"} == {
        "word.txt", "decimal.txt", "suffix.txt", "day.txt", "short.txt", "long.txt", "blank.txt", "null.txt", "twice.txt"
    }
    assert report["a.txt"] == report["b +1%20.csv"] == ("loaded", 2)
    assert report["known.txt"] == ("skipped", 0)
    assert report["none.txt"] == report["_hidden.txt"] == ("ignored", 0)
    expected = {
        ("tea", "2000-01-01"): (2.0, 4, "kept"),
        ("tea", "2000-01-02"): (None, None, None),
        ("a|b\\", "2000-01-01"): (1000.0, 5, None),
        ("milk", "2000-01-01"): (8.0, 8, "kept"),
    }
    assert stored_prices(spark, workdir) == expected

    again = load(spark, workdir)
    assert again["a.txt"] == again["b +1%20.csv"] == ("skipped", 0) and again["word.txt"] == ("rejected", 0)
    assert stored_prices(spark, workdir) == expected
    runs = ingest.load_history(spark, f"{workdir}/wh", "prices")
    assert runs.select("run_no").distinct().count() == 2 and runs.count() == len(report) + len(again)
    assert ingest.load_history(spark, f"{workdir}/wh").count() == 0
    write_files(f"{workdir}/in", {"known.txt": "2000-01-04|tea|7|7\n"})
    assert load(spark, workdir, reprocess=True)["known.txt"] == ("loaded", 1)
    assert stored_prices(spark, workdir)["tea", "2000-01-04"] == (7.0, 7, None)


@pytest.mark.parametrize("sep", ["|", "\t", ",", ";;"])
def test_any_string_comes_back_from_an_escaped_line(spark, workdir, sep):
    signs = ["\\", "\n", "\r", "\t", "|", ",", ";", "N", "n", '"', " ", "é", ""]
    texts = {a + b + c for a in signs for b in signs for c in signs} | {"\\N", "\\" * 9 + "|", "x" * 40_000 + "\\|" * 9_000}
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    rows = [(text, text[::-1]) for text in texts] + [(None, "x"), ("x", None)]
    line = delimited.delimited_line(["a", "b"], sep=sep).alias("value")
    spark.createDataFrame(rows, schema).select(line).write.text(f"{workdir}/out")
    found = delimited.read_typed_lines(spark, f"{workdir}/out", schema, sep=sep).collect()
    assert all(r.fault is None for r in found)
    assert {(r.a, r.b) for r in found} == set(rows) and len(found) == len(rows)
