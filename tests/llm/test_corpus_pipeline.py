"""Stages of the corpus pipeline on rows without ids, with shared ids, and delivered twice."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, key string"


def rows_of(docs):
    return sorted((str(r.doc_id), r.text, r.key) for r in docs.collect())


def numbered(word, count=40):
    return " ".join(f"{word}{k}" for k in range(count))


def test_one_row_of_each_group_stays(spark, tmp_path):
    copy, single, late = numbered("a"), numbered("b"), numbered("c")
    rows = [
        (None, copy, "x"), (7, copy, "x"), (3, copy + " end", "x"), (3, copy, "y"),
        (3, single, "x"), (None, late, "x"), (None, late, "x"),
        (5, "", "x"), (5, "", "x"), (6, "", "x"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    expected = [("3", copy + " end", "x"), ("3", single, "x"), ("None", late, "x"), ("5", "", "x"), ("6", "", "x")]
    assert rows_of(kept) == sorted(expected)


def test_only_the_leaking_rows_go(spark, tmp_path):
    item = numbered("w")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item}", "x"), (4, f"{item} so", "x"), (4, "clean text", "x"), (None, "other text", "x")]
    kept = corpus_pipeline.drop_leaks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert rows_of(kept) == [("4", "clean text", "x"), ("None", "other text", "x")]


def test_redaction_keeps_other_columns_and_missing_texts(spark, tmp_path):
    # Made-up addresses; columns are named like those that the operator adds.
    schema = "doc_id long, text string, base string, spans string, row string, clean string, n_chars int"
    rows = [(1, "to a@b.de now", "b", "s", "r", "c", 13), (None, None, "b", "s", "r", None, None), (1, "", None, "s", "r", "c", 0)]
    kept = corpus_pipeline.redact_personal_data(spark, spark.createDataFrame(rows, schema), str(tmp_path))
    expected = [(1, "to [email] now", *rows[0][2:6], 14), *rows[1:]]
    assert kept.schema.simpleString() == spark.createDataFrame(rows, schema).schema.simpleString()
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
