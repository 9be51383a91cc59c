"""Jobs over a folder of Parquet tables, one function per report or check.

Each function takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet`` (``station_files``, ``station_lines``, ``weather_data``,
``weather_yearly_stats``, ``checkpoints``, ``api_requests``) and returns a
lazy DataFrame. Jobs that write (refreshing statistics, recording files)
work in a fresh warehouse below ``spark.checkpoint.dir`` seeded from the
folder, and never touch the folder itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.config import fresh_dir
from meteoflow.functions import parsing as P
from meteoflow.functions.records import json_record
from meteoflow.operators import clean, ledger, lookup, stats
from meteoflow.plans.stats_jobs import refresh_yearly_stats
from meteoflow.schemas import (
    MEASURES,
    OBSERVATIONS,
    YEARLY_STATS,
)
from meteoflow.sources import delimited, tables
from meteoflow.sources import station_files as sf


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_named(spark, folder, name)


def _station_lines(spark: SparkSession, folder: str) -> DataFrame:
    files = sf.files_from_tables(_t(spark, folder, "station_files"))
    lines = sf.lines_from_tables(_t(spark, folder, "station_lines"))
    return sf.station_lines_of(files, lines)


def assessed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank station-file line, split, typed and assessed."""
    return clean.assessed_station_lines(_station_lines(spark, folder))


def _with_file_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("file_key", "file_id")


# --- reading and assessing station files --------------------------------------

def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tab-separated fields of every non-blank station-file line."""
    fields = clean.split_fields(_station_lines(spark, folder))
    return _with_file_id(clean.raw_field_frame(fields))


def station_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Station identifier of every distinct station file name."""
    names = _t(spark, folder, "station_files").select("file_name").distinct()
    return names.where(P.is_station_file_name(F.col("file_name"))).select(
        "file_name", P.station_from_file_name(F.col("file_name")).alias("station_id")
    )


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar date of every line's date field, NULL when it is not one."""
    fields = clean.split_fields(_station_lines(spark, folder))
    return _with_file_id(
        fields.select("file_key", "line_no", "date_text", P.parse_date(F.col("date_text")).alias("date"))
    )


def decode_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The three measures in whole units with unreadable fields flagged."""
    fields = clean.split_fields(_station_lines(spark, folder))
    bad = F.lit(False)
    for text in P.MEASURE_TEXT.values():
        bad = bad | P.measure_is_unreadable(F.col(text))
    return _with_file_id(
        fields.select(
            "file_key",
            "line_no",
            *[P.decode_measure(F.col(t)).alias(m) for m, t in P.MEASURE_TEXT.items()],
            bad.alias("bad"),
        )
    )


def validate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Station files with a line whose date is missing or repeated."""
    problems = clean.key_problems(assessed_lines(spark, folder))
    names = _t(spark, folder, "station_files").select(F.col("file_id").alias("file_key"), "file_name")
    return _with_file_id(problems.join(names, "file_key").select("file_key", "file_name", "problem"))


def _set_aside(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh quarantine folder and read it back."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every station file the load rejects whole, with the reason, written
    to a quarantine folder apart from the loaded table."""
    verdicts = clean.rejected_keys(clean.file_verdicts(assessed_lines(spark, folder)))
    files = _t(spark, folder, "station_files").select(
        F.col("file_id").alias("file_key"), "file_name", "delivery_id"
    )
    rejected = verdicts.join(files, "file_key").select("file_key", "file_name", "delivery_id", "reason")
    return _set_aside(_with_file_id(rejected), "quarantine-files")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Faulty lines with their raw text, written to a quarantine folder for
    fixing and resending."""
    return _set_aside(_with_file_id(clean.faulty_lines(assessed_lines(spark, folder))), "quarantine-lines")


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily rows of every accepted station file."""
    rows = clean.clean_rows(assessed_lines(spark, folder))
    return _with_file_id(rows.select("file_key", "line_no", "station_id", "date", *MEASURES))


def duplicate_keys_across_files(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days carried by two or more accepted files.

    ``n_versions`` counts distinct measure triples, NULL equal to NULL. An
    accepted file has a date on one line only, so a day's rows are its files.
    """
    rows = clean.clean_rows(assessed_lines(spark, folder))
    # Rows meet by key before they are counted: few repeat within a task's input,
    # and counting there first would hold all of it in memory.
    versions = rows.repartition("station_id", "date").groupBy("station_id", "date", *MEASURES).agg(F.count("*").alias("n"))
    per_key = versions.groupBy("station_id", "date").agg(F.sum("n").alias("n_files"), F.count("*").alias("n_versions"))
    return per_key.where(F.col("n_files") > 1)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Station-file arrivals whose name the ledger lacks for weather_data."""
    files = _t(spark, folder, "station_files").select("file_id", "delivery_id", "file_name")
    pending = ledger.pending_files(files, _t(spark, folder, "checkpoints"), OBSERVATIONS.name)
    return pending.select("file_id", "delivery_id", "file_name")


def stations_never_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Stations of which no file could be loaded, with what was wrong with the latest one."""
    files = sf.files_from_tables(_t(spark, folder, "station_files"))
    pending = ledger.pending_files(files, _t(spark, folder, "checkpoints"), OBSERVATIONS.name)
    verdicts = clean.file_verdicts(assessed_lines(spark, folder)).select("file_key", "reason")
    with_lines = _t(spark, folder, "station_lines").select(F.col("file_id").alias("file_key"), F.lit(True).alias("filled"))
    judged = pending.join(verdicts, "file_key", "left").join(with_lines.distinct(), "file_key", "left")
    rejected = F.col("reason").isNotNull()
    latest = F.max_by(
        F.struct("file_key", "delivery_id", F.coalesce("reason", F.lit("file has no lines")).alias("reason")),
        F.struct(rejected, "arrival"),
    )
    per_name = judged.groupBy("file_name").agg(
        F.count("*").alias("arrivals"), F.bool_or(F.col("filled").isNotNull() & ~rejected).alias("loads"), latest.alias("latest")
    )
    return per_name.where(~F.col("loads")).select(
        P.station_from_file_name(F.col("file_name")).alias("station_id"),
        "arrivals",
        F.col("latest.file_key").alias("file_id"),
        "latest.delivery_id",
        "latest.reason",
    )


def accepted_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names with at least one arrival that the load accepts."""
    assessed = assessed_lines(spark, folder)
    verdicts = clean.file_verdicts(assessed)
    files = _t(spark, folder, "station_files").where(
        P.is_station_file_name(F.col("file_name"))
    )
    with_lines = _t(spark, folder, "station_lines").select(F.col("file_id")).distinct()
    station = files.join(with_lines, "file_id", "left_semi").select(
        F.col("file_id").cast("string").alias("file_key"), "file_name"
    )
    accepted = station.join(clean.rejected_keys(verdicts).select(F.col("file_key").cast("string")), "file_key", "left_anti")
    return accepted.select("file_name").distinct()


def record_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after recording every accepted station file name.

    Seeds a fresh ledger from ``checkpoints``, appends the new pairs and
    reads the ledger back.
    """
    warehouse = fresh_dir(spark, "record-files")
    tables.write_ledger(spark, warehouse, _t(spark, folder, "checkpoints"))
    current = tables.read_ledger(spark, warehouse)
    fresh = ledger.new_ledger_rows(current, accepted_file_names(spark, folder), OBSERVATIONS.name)
    staged = f"{warehouse}/_new_pairs"
    fresh.write.mode("overwrite").parquet(staged)
    tables.append_ledger(spark, warehouse, spark.read.parquet(staged))
    return tables.read_ledger(spark, warehouse)


# --- statistics ----------------------------------------------------------------

def yearly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly statistics per station over the stored observations."""
    return stats.yearly_stats(_t(spark, folder, "weather_data"))


def station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Days stored and days carrying each measure, per station and year."""
    return stats.station_year_coverage(_t(spark, folder, "weather_data"))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a station sent nothing, to ask for the missing days."""
    return stats.reporting_gaps(_t(spark, folder, "weather_data"))


def corn_yield_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's corn yield beside that year's weather over all stations."""
    yields = _t(spark, folder, "corn_yield").select("year", "corn_yield").distinct()
    return yields.join(stats.weather_of_years(_t(spark, folder, "weather_data")), "year", "left").select(
        "year",
        "corn_yield",
        F.coalesce("stations", F.lit(0)).alias("stations"),
        *[f"avg_{m}" for m in MEASURES],
    )


def filter_any_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Stored observations with at least one measure."""
    return stats.filter_any_measure(_t(spark, folder, "weather_data"))


def stale_yearly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stored station-years that the observations no longer produce."""
    return stats.stale_yearly_stats(
        _t(spark, folder, "weather_yearly_stats"), _t(spark, folder, "weather_data")
    )


def stats_out_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """Station-years whose stored statistics are new, stale or changed."""
    return stats.stats_out_of_date(
        _t(spark, folder, "weather_yearly_stats"), _t(spark, folder, "weather_data")
    )


def refresh_stored_yearly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored statistics from the stored observations.

    Works on a fresh warehouse seeded with both tables; returns the stored
    statistics table afterwards.
    """
    warehouse = fresh_dir(spark, "refresh-stats")
    tables.write_table(_t(spark, folder, "weather_data"), warehouse, OBSERVATIONS)
    tables.write_table(_t(spark, folder, "weather_yearly_stats"), warehouse, YEARLY_STATS)
    refresh_yearly_stats(spark, warehouse)
    return tables.read_table(spark, warehouse, YEARLY_STATS)


# --- lookups and rendering ---------------------------------------------------

def busiest_station(observations: DataFrame) -> str | None:
    """The station with the most stored rows (ties: smallest id)."""
    top = (
        observations.groupBy("station_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("station_id"))
        .limit(1)
        .collect()
    )
    return top[0]["station_id"] if top else None


def lookup_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Third page (rows 11-35) of the busiest station's observations."""
    obs = _t(spark, folder, "weather_data")
    return lookup.lookup_observations(obs, station_id=busiest_station(obs), limit=25, offset=10)


def lookup_yearly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """First page of stored statistics of the busiest station."""
    obs = _t(spark, folder, "weather_data")
    return lookup.lookup_yearly_stats(
        _t(spark, folder, "weather_yearly_stats"), station_id=busiest_station(obs)
    )


def observations_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored observation as the JSON record the service returns."""
    obs = _t(spark, folder, "weather_data")
    return obs.select("station_id", "date", json_record(OBSERVATIONS).alias("record"))


def yearly_stats_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored statistics row as the JSON record the service returns."""
    st = _t(spark, folder, "weather_yearly_stats")
    return st.select("station_id", "year", json_record(YEARLY_STATS).alias("record"))


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each logged call is valid, or its first failing check."""
    return lookup.request_validation(_t(spark, folder, "api_requests"))


def answer_observation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of every valid logged observation call."""
    return lookup.answer_requests(
        _t(spark, folder, "api_requests"), _t(spark, folder, "weather_data"), lookup.OBSERVATIONS_ENDPOINT
    )


def answer_stats_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of every valid logged statistics call."""
    return lookup.answer_requests(
        _t(spark, folder, "api_requests"), _t(spark, folder, "weather_yearly_stats"), lookup.STATS_ENDPOINT
    )


def render_request_responses(spark: SparkSession, folder: str) -> DataFrame:
    """HTTP status and body for every logged call."""
    return lookup.render_responses(
        _t(spark, folder, "api_requests"),
        _t(spark, folder, "weather_data"),
        _t(spark, folder, "weather_yearly_stats"),
    )


def export_observations_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored observations as headerless TSV and read the lines
    back split into their text fields."""
    out = fresh_dir(spark, "export-tsv")
    delimited.write_delimited(_t(spark, folder, "weather_data"), out)
    return delimited.read_text_fields(
        spark, out, ["station_id", "date_text", "max_text", "min_text", "precip_text"]
    )
