"""Split, assess and clean station-file lines; reject faulty files whole.

A line is bad when it has fewer than three fields, text after the fourth
field, a first field that is not a ``yyyyMMdd`` calendar date, or a measure
that is neither a missing token nor a plain number. A file is rejected when
it has a bad line or the same date on two lines; none of its rows load.

Plan shape: the per-file verdict comes from two partial aggregations over
narrow columns (file, date, fault). The first keeps one bit for every day of a
file, 64 days to a row, so neither a task's memory nor the shuffle holds a row per line.
Clean rows are the good lines minus rejected files, an anti-join against a
set that holds only the rejected files. Every group is at most one file, and
a file holds at most one line per day of its span, so no group is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import parsing as P
from meteoflow.schemas import MEASURES, RAW_FIELDS


def split_fields(station_lines: DataFrame) -> DataFrame:
    """Raw fields of every non-blank line; nothing is cast.

    Adds ``date_text``, ``max_text``, ``min_text``, ``precip_text`` (spaces
    trimmed, NULL when the line lacks the field), ``overflow`` (text after
    the fourth tab) and ``n_fields``.
    """
    text = P.strip_one_cr(F.col("line"))
    keep = [c for c in station_lines.columns]
    return (
        station_lines.where(~P.is_blank(text))
        .select(
            *keep,
            *P.field_columns(text),
            F.size(F.split(text, "\t", 5)).alias("n_fields"),
        )
    )


def assess_lines(fields: DataFrame) -> DataFrame:
    """Typed values and the first fault of each split line.

    Adds ``date`` and the three measures (whole units, NULL when missing or
    unreadable) and ``fault``, the code of the first fault (NULL for a good
    line; ``parsing.fault_text`` gives its description).
    """
    measures = [
        P.decode_measure(F.col(text)).alias(name)
        for name, text in P.MEASURE_TEXT.items()
    ]
    typed = fields.select("*", P.parse_date(F.col("date_text")).alias("date"), *measures)
    return typed.withColumn("fault", P.line_fault_code(F.col("n_fields")))


def assessed_station_lines(station_lines: DataFrame) -> DataFrame:
    return assess_lines(split_fields(station_lines))


def day_counts(assessed: DataFrame) -> DataFrame:
    """Lines per file and date (NULL dates grouped together), with faults."""
    return assessed.groupBy("file_key", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("fault").alias("n_bad"),
        F.min("fault").alias("fault"),
    )


def repeated_dates(days: DataFrame) -> DataFrame:
    """(file_key, date) pairs that occur on two or more lines."""
    return days.where(F.col("date").isNotNull() & (F.col("n") > 1)).select(
        "file_key", "date"
    )


def _day_spans(assessed: DataFrame) -> DataFrame:
    """Per file and 64 days (lines without a date together): counts, the first fault and repeats.

    ``n_repeats`` counts the lines whose date another line of the span has too,
    less one for each such date.
    """
    day = F.unix_date("date")
    seen = F.bit_or(F.when(day.isNotNull(), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(64)))))
    return (
        assessed.groupBy("file_key", F.shiftright(day, 6).alias("span"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("fault").alias("n_bad"),
            F.min("fault").alias("fault"),
            F.count("date").alias("n_dated"),
            seen.alias("days"),
        )
        .withColumn("n_repeats", F.col("n_dated") - F.coalesce(F.bit_count("days"), F.lit(0)))
    )


def file_verdicts(assessed: DataFrame) -> DataFrame:
    """One row per file with kept lines: counts and the rejection reason.

    ``reason`` is NULL for an accepted file.
    """
    per_file = _day_spans(assessed).groupBy("file_key").agg(
        F.sum("n").alias("n_lines"),
        F.sum("n_bad").alias("n_bad_lines"),
        F.sum("n_repeats").alias("n_repeats"),
        F.min("fault").alias("first_fault"),
    )
    reason = F.coalesce(
        F.when(
            F.col("n_bad_lines") > 0,
            F.concat(F.lit("bad line: "), P.fault_text(F.col("first_fault"))),
        ),
        F.when(F.col("n_repeats") > 0, F.lit("date on two lines")),
    )
    return per_file.withColumn("reason", reason)


def rejected_keys(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("reason").isNotNull()).select("file_key", "reason")


def clean_rows(assessed: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Typed rows of the good lines of accepted files.

    Columns: file_key, line_no, file_name, station_id, date and measures.
    """
    if verdicts is None:
        verdicts = file_verdicts(assessed)
    # Every line of an accepted file is good, so removing rejected files is
    # the whole filter. A filter on ``fault`` here would be pushed below the
    # projection and re-evaluate the parse for each use inside the filter.
    kept = assessed.join(rejected_keys(verdicts).select("file_key"), "file_key", "left_anti")
    return kept.select(
        "file_key",
        "line_no",
        "file_name",
        P.station_from_file_name(F.col("file_name")).alias("station_id"),
        "date",
        *MEASURES,
    )


def faulty_lines(assessed: DataFrame) -> DataFrame:
    """Every bad line and every line whose date repeats in its file.

    Keeps the raw ``line`` so a rejected file can be fixed and resent.
    """
    dupes = repeated_dates(day_counts(assessed)).withColumn("_repeated", F.lit(True))
    flagged = assessed.join(dupes, ["file_key", "date"], "left")
    reason = F.coalesce(
        P.fault_text(F.col("fault")),
        F.when(F.col("_repeated"), F.lit("date also on another line")),
    )
    return flagged.where(reason.isNotNull()).select(
        "file_key", "line_no", "file_name", "line", reason.alias("reason")
    )


def key_problems(assessed: DataFrame) -> DataFrame:
    """Files whose lines would break the key (station, date).

    One row per file and problem: ``null_key`` when a line's date is not a
    date, ``duplicate_key`` when two lines share a date.
    """
    per_file = _day_spans(assessed).groupBy("file_key").agg(
        F.max(F.col("span").isNull()).alias("null_key"),
        F.max(F.col("n_repeats") > 0).alias("duplicate_key"),
    )
    problems = F.filter(
        F.array(
            F.when(F.col("null_key"), F.lit("null_key")),
            F.when(F.col("duplicate_key"), F.lit("duplicate_key")),
        ),
        lambda p: p.isNotNull(),
    )
    return per_file.select("file_key", F.explode(problems).alias("problem"))


def raw_field_frame(fields: DataFrame) -> DataFrame:
    return fields.select("file_key", "line_no", *RAW_FIELDS, "overflow")
