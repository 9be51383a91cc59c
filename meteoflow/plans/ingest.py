"""Checkpointed loads of station files and of generic keyed batches.

``load_station_files`` is the core job; the folder, replay and stream jobs
feed it. For each file of the batch it decides one status:

* ``ignored``  – not a station file name, or a file with no lines;
* ``skipped``  – the name is already in the ledger for the target (unless
  reprocessing), or an earlier arrival of the same name in this batch loads;
* ``rejected`` – a bad line or a date on two lines; nothing of it loads;
* ``loaded``   – its clean rows are upserted.

Order of work, chosen so a crash at any point can be redone by rerunning:
the lines are parsed once and their typed values written, then the report made
from them (two small aggregations); only then is the table merged and
published, and last the loaded names are appended to the ledger. A folder load
opens only files whose names are not in the ledger yet. Only file names,
bucket numbers and counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.config import run_id
from meteoflow.functions import parsing as P
from meteoflow.functions.parsing import is_station_file_name
from meteoflow.operators import clean
from meteoflow.operators.ledger import new_ledger_rows, pending_files, recorded_names
from meteoflow.operators.merge import change_counts, last_wins
from meteoflow.plans.stats_jobs import TOUCHED_SCHEMA, waiting_folder
from meteoflow.schemas import MEASURES, OBSERVATIONS, TableSpec
from meteoflow.sources import delimited, tables
from meteoflow.sources import station_files as sf

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("arrival", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("reason", T.StringType(), True),
    ]
)

#: A report in the history also says which run it belongs to.
HISTORY_SCHEMA = T.StructType([*REPORT_SCHEMA.fields, T.StructField("run", T.StringType())])

#: Most file names that one scan is told to open; a folder with more pending files takes several scans.
FILES_PER_SCAN = 10_000


@dataclass
class LoadResult:
    """Outcome of one load: the per-file report, the (station_id, year)
    pairs its rows touched, per-file change counts when audited, and the
    folder holding the faulty lines of rejected files, if any."""

    report: DataFrame
    touched: DataFrame | None = None
    changes: DataFrame | None = None
    quarantine: str | None = None


def _load_folder(warehouse: str, run: str) -> str:
    return f"{warehouse.rstrip('/')}/_loads/{run}"


def _history_folder(warehouse: str, target_table: str) -> str:
    return f"{warehouse.rstrip('/')}/_history/{target_table}"


def _remember(warehouse: str, target_table: str, report: DataFrame) -> None:
    """Add reports, with the ``run`` of each row, to the history of their target table."""
    report.select(*HISTORY_SCHEMA.names).write.mode("append").parquet(_history_folder(warehouse, target_table))


def _why_ignored() -> Column:
    """Why a listed file is no station file to load; NULL if it is one."""
    return F.when(~is_station_file_name(F.col("file_name")), F.lit("not a station file name")).when(
        ~F.col("has_lines"), F.lit("file has no lines")
    )


def _statuses(files: DataFrame, verdicts: DataFrame, recorded: DataFrame, reprocess: bool) -> DataFrame:
    """The report: what happens to each file and how many rows it loads.

    ``files`` may belong to several runs, whose names sort in their order. Each
    run finds the names recorded that an earlier one loads.
    """
    df = files.join(verdicts.select("file_key", "n_lines", F.col("reason").alias("fault")), "file_key", "left")
    if not reprocess:
        df = df.join(recorded.withColumn("_recorded", F.lit(True)), "file_name", "left")
        loads = F.when(_why_ignored().isNull() & F.col("fault").isNull(), F.col("run"))
        loaded_in = F.min(loads).over(Window.partitionBy("file_name"))
        df = df.withColumn("_recorded", F.when(F.col("_recorded") | (loaded_in < F.col("run")), F.lit(True)))
    else:
        df = df.withColumn("_recorded", F.lit(None).cast("boolean"))
    status = (
        F.when(_why_ignored().isNotNull(), F.lit("ignored"))
        .when(F.col("_recorded").isNotNull(), F.lit("skipped"))
        .when(F.col("fault").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    reason = F.coalesce(_why_ignored(), F.when(F.col("_recorded").isNull(), F.col("fault")))
    df = df.select("file_key", "file_name", "arrival", status.alias("status"), "n_lines", reason.alias("reason"), "run")
    if not reprocess:
        # Only the first pending, non-rejected arrival of a name loads: arrivals
        # are ranked among the loadable ones of the same name in this batch.
        first = Window.partitionBy("file_name", "status").orderBy("arrival", "file_key")
        later = (F.col("status") == "loaded") & (F.row_number().over(first) > 1)
        df = df.withColumn("status", F.when(later, F.lit("skipped")).otherwise(F.col("status")))
    # Every line of a file that loads is good, so its lines are its rows.
    rows = F.when(F.col("status") == "loaded", F.coalesce("n_lines", F.lit(0))).otherwise(F.lit(0))
    return df.select("file_key", "file_name", "arrival", "status", rows.cast("long").alias("row_count"), "reason", "run")


def load_station_files(
    spark: SparkSession,
    warehouse: str,
    files: DataFrame,
    lines: DataFrame | list[DataFrame],
    *,
    reprocess: bool = False,
    audit: bool = False,
    track_touched: bool = False,
    quarantine: bool = True,
    spec: TableSpec = OBSERVATIONS,
    sink: Callable[[DataFrame], None] | None = None,
) -> LoadResult:
    """Load one batch of station files into ``spec``'s table.

    ``files``: file_key, file_name, arrival, has_lines. ``lines``: file_key,
    file_name, line_no, line; files that are skipped anyway need none. Several
    such frames are parsed one after the other and load as one batch. Keys are
    stringified in the report. With ``audit`` the
    rows are compared with the stored ones before the merge; with
    ``track_touched`` the (station_id, year) pairs of the loaded rows are
    kept. With ``quarantine`` every faulty line of the rejected files (raw
    text, file name and reason) is written to ``<warehouse>/_quarantine/<run>``;
    the rejected files themselves are the report's ``rejected`` rows. ``sink`` replaces the
    warehouse merge (for example a database upsert); it gets one row per key.
    """
    tables.recover(spark, warehouse, spec)
    run = run_id()
    work = _load_folder(warehouse, run)
    lines = lines if isinstance(lines, list) else [lines]
    parsed = _parsed_lines(spark, lines, f"{work}/parsed")
    judged = JudgedLines(parsed, clean.file_verdicts(parsed), lines)
    result = _load_judged(
        spark, warehouse, run, files.withColumn("run", F.lit(run)), judged, reprocess=reprocess, audit=audit,
        track_touched=track_touched, quarantine=quarantine, spec=spec, sink=sink,
    )
    tables.remove_own_folder(spark, f"{work}/parsed")
    return result


@dataclass(frozen=True)
class JudgedLines:
    """The typed values of station files, the verdict on each file, and the lines as they were read."""

    parsed: DataFrame
    verdicts: DataFrame
    lines: list[DataFrame]


def _assessed(lines: DataFrame) -> DataFrame:
    return clean.assessed_station_lines(
        lines.where(is_station_file_name(F.col("file_name"))).select(
            F.col("file_key").cast("string").alias("file_key"), "file_name", "line_no", "line"
        )
    )


def _parsed_lines(spark: SparkSession, lines: list[DataFrame], path: str) -> DataFrame:
    """Typed values of every line, parsed once and written to ``path``."""
    for part in lines:
        typed = _assessed(part).select(
            "file_key", P.station_from_file_name(F.col("file_name")).alias("station_id"), "date", *MEASURES, "fault"
        )
        typed.write.mode("append").parquet(path)
    return spark.read.schema(typed.schema).parquet(path)


def _load_judged(
    spark: SparkSession,
    warehouse: str,
    run: str,
    files: DataFrame,
    judged: JudgedLines,
    *,
    reprocess: bool,
    audit: bool = False,
    track_touched: bool = False,
    quarantine: bool = True,
    spec: TableSpec = OBSERVATIONS,
    sink: Callable[[DataFrame], None] | None = None,
    queue: Callable[[DataFrame], None] | None = None,
) -> LoadResult:
    """Everything a load does once its lines are parsed; see ``load_station_files``.

    ``files`` have a ``run``, the load that each belongs to: a replay does the loads of
    many deliveries together. ``queue`` replaces the merge by storing the rows, with
    their ``run`` and ``arrival``, for a later one.
    """
    work = _load_folder(warehouse, run)
    files = files.select(
        F.col("file_key").cast("string").alias("file_key"), "file_name", "arrival", "has_lines", "run"
    )

    # 1. The report, materialized before the ledger changes.
    recorded = recorded_names(tables.read_ledger(spark, warehouse), spec.name)
    _statuses(files, judged.verdicts, recorded, reprocess).write.parquet(f"{work}/report")
    report = spark.read.schema(HISTORY_SCHEMA).parquet(f"{work}/report")
    totals = report.agg(
        F.sum("row_count").alias("rows"),
        F.count_if(F.col("status") == "loaded").alias("files"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    ).first()
    loaded_rows, loaded_files = totals["rows"] or 0, totals["files"]

    set_aside = None
    if quarantine and totals["rejected"]:
        set_aside = f"{warehouse.rstrip('/')}/_quarantine/{run}"
        rejected = report.where(F.col("status") == "rejected").select("file_key")
        # A filter on few names lets a scan leave out all other files.
        names = None
        if totals["rejected"] <= FILES_PER_SCAN:
            names = [row.file_name for row in report.where(F.col("status") == "rejected").select("file_name").collect()]
        for part in judged.lines:
            part = part if names is None else part.where(F.col("file_name").isin(names))
            faulty = clean.faulty_lines(_assessed(part).join(rejected, "file_key", "left_semi"))
            faulty.write.mode("append").parquet(set_aside)

    # 2. Rows of the files that load.
    loading = report.where(F.col("status") == "loaded").select("file_key", "arrival", "run")
    rows = judged.parsed.select("file_key", "station_id", "date", *MEASURES).join(loading, "file_key")
    touched = None
    if track_touched:
        queued = f"{waiting_folder(warehouse)}/{run}"
        rows.select("station_id", F.year("date").cast("int").alias("year")).distinct().write.parquet(queued)
        touched = spark.read.schema(TOUCHED_SCHEMA).parquet(queued)
    changes = None
    if audit:
        before = tables.read_table(spark, warehouse, spec)
        change_counts(before, rows, spec, "file_key").write.mode("overwrite").parquet(f"{work}/changes")
        changes = spark.read.parquet(f"{work}/changes")

    # 3. Merge and publish, then 4. record the loaded names.
    if loaded_rows > 0 and queue is not None:
        queue(rows)
    elif loaded_rows > 0:
        # Without reprocessing one file of a name loads, and it has each date once.
        source = last_wins(rows, spec, "arrival") if reprocess else rows.select(*spec.keys, *spec.update_columns)
        if sink is None:
            tables.merge_into(spark, warehouse, spec, source, staged=True)
        else:
            sink(source)
    _remember(warehouse, spec.name, report)
    if loaded_files:
        loaded = report.where(F.col("status") == "loaded").select("file_name")
        tables.append_ledger(
            spark, warehouse, new_ledger_rows(tables.read_ledger(spark, warehouse), loaded, spec.name)
        )
    return LoadResult(report.select(*REPORT_SCHEMA.names), touched, changes, set_aside)


def _files_of(listing: DataFrame) -> DataFrame:
    return listing.select("file_key", "file_name", "arrival", (F.col("size") > 0).alias("has_lines"))


def _pending_names(spark: SparkSession, warehouse: str, listing: DataFrame, reprocess: bool = False) -> list[str]:
    """Names (as in file metadata) of the listed station files to open: those the ledger lacks, or all."""
    filled = listing.where("size > 0")
    if reprocess:
        waiting = filled.where(is_station_file_name(F.col("file_name")))
    else:
        waiting = pending_files(filled, tables.read_ledger(spark, warehouse), OBSERVATIONS.name)
    return sorted({row.uri_name for row in waiting.select("uri_name").collect()})


def _scans(names: list[str]) -> list[list[str]]:
    return [names[k : k + FILES_PER_SCAN] for k in range(0, len(names), FILES_PER_SCAN)]


def delivery_to_load(
    spark: SparkSession, delivery_folder: str, warehouse: str, reprocess: bool = False
) -> tuple[DataFrame, list[DataFrame]]:
    """All files of a folder, and the lines of those that the ledger does not hold yet.

    The lines come as one frame for every ``FILES_PER_SCAN`` pending files, none if
    no file is pending. The names of one folder pass through the driver, as in
    Spark's own listing, but no query plan holds more than those of one scan.
    """
    listing = sf.folder_listing(spark, delivery_folder)
    files = _files_of(listing)
    if reprocess:
        return files, [sf.read_station_text(spark, delivery_folder)]
    pending = _pending_names(spark, warehouse, listing)
    return files, [sf.read_station_text(spark, delivery_folder, uri_names=names) for names in _scans(pending)]


def _nothing_pending(spark: SparkSession, warehouse: str, files: DataFrame, audit: bool, track: bool) -> LoadResult:
    """The outcome of a load that finds every file recorded, without reading any; ``files`` have their ``run``."""
    why = _why_ignored()
    status = F.when(why.isNull(), F.lit("skipped")).otherwise(F.lit("ignored"))
    report = files.coalesce(1).select(
        "file_key", "file_name", "arrival", status.alias("status"), F.lit(0).cast("long").alias("row_count"), why.alias("reason"), "run"
    )
    _remember(warehouse, OBSERVATIONS.name, report)
    counts = "file_key STRING, inserted LONG, updated LONG, unchanged LONG"
    return LoadResult(
        report.select(*REPORT_SCHEMA.names),
        spark.createDataFrame([], TOUCHED_SCHEMA) if track else None,
        spark.createDataFrame([], counts) if audit else None,
    )


def ingest_delivery(
    spark: SparkSession,
    delivery_folder: str,
    warehouse: str,
    *,
    reprocess: bool = False,
    audit: bool = False,
    track_touched: bool = False,
) -> LoadResult:
    """Load one delivery folder of station files into the observation table.

    Only pending files are opened; the listing (names and sizes only) also
    reports files a station scan skips.
    """
    files, lines = delivery_to_load(spark, delivery_folder, warehouse, reprocess)
    if not lines:
        tables.recover(spark, warehouse, OBSERVATIONS)
        return _nothing_pending(spark, warehouse, files.withColumn("run", F.lit(run_id())), audit, track_touched)
    return load_station_files(
        spark, warehouse, files, lines, reprocess=reprocess, audit=audit, track_touched=track_touched
    )


def ingest_delivery_to_database(
    spark: SparkSession,
    delivery_folder: str,
    ledger_warehouse: str,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
) -> LoadResult:
    """As ``ingest_delivery``, but the keyed table lives in a database.

    The ledger stays in ``ledger_warehouse``. Rows go to a fresh staging
    table in the database and one MERGE applies them.
    """
    from meteoflow.sources import jdbc

    files, lines = delivery_to_load(spark, delivery_folder, ledger_warehouse)
    if not lines:
        tables.recover(spark, ledger_warehouse, OBSERVATIONS)
        files = files.withColumn("run", F.lit(run_id()))
        return _nothing_pending(spark, ledger_warehouse, files, audit=False, track=False)

    def upsert(source: DataFrame) -> None:
        jdbc.upsert_rows(spark, source, url, table, OBSERVATIONS, properties)

    return load_station_files(spark, ledger_warehouse, files, lines, sink=upsert)


def ingest_all_deliveries(
    spark: SparkSession, input_root: str, warehouse: str, *, reprocess: bool = False
) -> DataFrame:
    """Replay every delivery folder of ``input_root`` in arrival order.

    Each delivery is a run of its own, with its own rows in the history, and sees the
    ledger that the runs before it leave. Which of them loads a name first follows
    from the order of the deliveries and the verdicts on their files, so Spark does the same
    step of all runs in one job, however many there are. Of several rows for a key the
    latest run's wins. The rows are stored and the names recorded before the table is merged;
    if the replay stops before that, the next load merges them. Returns the
    reports of all runs with a ``delivery`` column (the folder name).
    """
    root = input_root.rstrip("/")
    names = sf.delivery_folders(spark, root)
    listing = sf.listed_files(spark, [row for name in names for row in sf.folder_rows(spark, f"{root}/{name}")])
    pending = _pending_names(spark, warehouse, listing, reprocess)
    tables.recover(spark, warehouse, OBSERVATIONS)

    runs = spark.createDataFrame(list(zip(names, sorted(run_id() for _ in names))), "delivery STRING, run STRING")
    delivery = F.substring_index("file_key", "/", 1).alias("delivery")
    files = _files_of(listing).select("*", delivery).join(F.broadcast(runs), "delivery")
    if not pending:
        return _nothing_pending(spark, warehouse, files, audit=False, track=False).report.select("*", delivery)

    run = run_id()
    parsed_folder = f"{_load_folder(warehouse, run)}/parsed"
    lines = [sf.read_station_text(spark, [f"{root}/{name}" for name in names], uri_names=scan) for scan in _scans(pending)]
    parsed = _parsed_lines(spark, lines, parsed_folder)
    queued = []

    def queue(rows: DataFrame) -> None:
        sent = rows.withColumn("sent", F.concat_ws("/", "run", "arrival"))
        queued.append(tables.queue_rows(spark, warehouse, OBSERVATIONS, run, sent, "sent"))

    judged = JudgedLines(parsed, clean.file_verdicts(parsed), lines)
    report = _load_judged(spark, warehouse, run, files, judged, reprocess=reprocess, queue=queue).report
    tables.recover(spark, warehouse, OBSERVATIONS)
    for folder in [*queued, parsed_folder]:
        tables.remove_own_folder(spark, folder)
    return report.select("*", delivery)


def load_history(spark: SparkSession, warehouse: str, target_table: str = OBSERVATIONS.name) -> DataFrame:
    """What every load into a table did with each file, with ``run_no`` and ``run_at``."""
    path = _history_folder(warehouse, target_table)
    if tables.path_exists(spark, path):
        reports = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    else:
        reports = spark.createDataFrame([], HISTORY_SCHEMA)
    # One row per run: names sort by start time and begin with it, in UTC.
    runs = reports.select("run").distinct().withColumn("run_no", F.row_number().over(Window.orderBy("run")))
    started = F.to_timestamp(F.concat(F.substring_index("run", "-", 1), F.lit("Z")), "yyyyMMdd'T'HHmmssSSSSSSX")
    return reports.join(runs, "run").select("run_no", started.alias("run_at"), *REPORT_SCHEMA.names)


# --- any keyed table -------------------------------------------------------------

KEYED_REPORT = ("file_name", "status", "row_count", "reason")


def _load_rows(
    spark: SparkSession, warehouse: str, rows: DataFrame, spec: TableSpec, others: DataFrame | None
) -> DataFrame:
    """Load rows (file_name, _tag, fault, keys and update columns) of pending files.

    ``others`` are report rows of files that do not load.
    """
    run = run_id()
    work = _load_folder(warehouse, run)
    rows.write.parquet(f"{work}/batch")
    rows = spark.read.parquet(f"{work}/batch")

    null_key = F.greatest(F.lit(False), *[F.col(k).isNull() for k in spec.keys])
    per_key = rows.groupBy("file_name", *spec.keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("fault").alias("fault"), F.max(null_key).alias("null_key")
    )
    per_file = per_key.groupBy("file_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(
            F.min("fault"),
            F.when(F.max("null_key"), F.lit("a key is NULL")),
            F.when(F.max("n") > 1, F.lit("a key occurs on two rows")),
        ).alias("reason"),
    )
    report = per_file.select(
        "file_name",
        F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("reason").isNull(), F.col("rows")).otherwise(F.lit(0)).cast("long").alias("row_count"),
        "reason",
    )
    if others is not None:
        report = report.unionByName(others.select(*KEYED_REPORT))
    report.write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")

    loaded = report.where(F.col("status") == "loaded").select("file_name")
    any_loaded = not loaded.isEmpty()
    if any_loaded:
        source = rows.join(loaded, "file_name", "left_semi")
        tables.merge_into(spark, warehouse, spec, last_wins(source, spec, "_tag"), staged=True)
    unkeyed = {"file_key": F.col("file_name"), "arrival": F.lit(None).cast("string"), "run": F.lit(run)}
    _remember(warehouse, spec.name, report.withColumns(unkeyed))
    if any_loaded:
        tables.append_ledger(
            spark, warehouse, new_ledger_rows(tables.read_ledger(spark, warehouse), loaded, spec.name)
        )
    tables.remove_own_folder(spark, f"{work}/batch")
    return report


def load_keyed_batch(
    spark: SparkSession,
    warehouse: str,
    batch: DataFrame,
    spec: TableSpec,
    *,
    file_column: str = "file_name",
    tag_column: str | None = None,
    reprocess: bool = False,
) -> DataFrame:
    """The generic checkpointed loader for any keyed table.

    ``batch`` holds the keys and update columns plus ``file_column``, the name
    the ledger records. A file whose rows have a NULL key or repeat a key is
    rejected whole. Between the remaining files the row whose ``tag_column``
    (default: the file name) sorts last wins each key. Returns one report
    row per file: file_name, status, row_count, reason.
    """
    tables.recover(spark, warehouse, spec)
    rows = batch.select(
        F.col(file_column).alias("file_name"),
        F.col(tag_column or file_column).cast("string").alias("_tag"),
        F.lit(None).cast("string").alias("fault"),
        *[F.col(c).cast(spec.schema[c].dataType) for c in (*spec.keys, *spec.update_columns)],
    )
    skipped = None
    if not reprocess:
        recorded = recorded_names(tables.read_ledger(spark, warehouse), spec.name)
        skipped = _not_loading(rows.select("file_name").distinct().join(recorded, "file_name", "left_semi"), "skipped")
        rows = rows.join(recorded, "file_name", "left_anti")
    return _load_rows(spark, warehouse, rows, spec, skipped)


def _not_loading(names: DataFrame, status: str, reason: str | None = None) -> DataFrame:
    return names.select(
        "file_name",
        F.lit(status).alias("status"),
        F.lit(0).cast("long").alias("row_count"),
        F.lit(reason).cast("string").alias("reason"),
    )


def ingest_delimited_files(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    spec: TableSpec,
    columns: list[str],
    *,
    sep: str = "\t",
    null_value: str = delimited.NULL_MARKER,
    reprocess: bool = False,
) -> DataFrame:
    """Load the headerless text files of a folder into any keyed table, each file once.

    ``columns`` names the fields of a line, which must include the keys and update
    columns of ``spec`` and take their types from it. A file is rejected whole
    if a line does not fit them, has a NULL key or repeats a key; the others
    load, and where they share a key the file whose name sorts last wins. Files
    in the ledger are not opened. Returns one report row per file.
    """
    tables.recover(spark, warehouse, spec)
    listing = sf.folder_listing(spark, folder)
    hidden = F.col("file_name").startswith("_") | F.col("file_name").startswith(".")
    ignored = _not_loading(listing.where(hidden), "ignored", "hidden file")
    ignored = ignored.unionByName(_not_loading(listing.where(~hidden & (F.col("size") == 0)), "ignored", "file has no lines"))
    present = listing.where(~hidden & (F.col("size") > 0))
    others, pending = ignored, present
    if not reprocess:
        recorded = recorded_names(tables.read_ledger(spark, warehouse), spec.name)
        others = ignored.unionByName(_not_loading(present.join(recorded, "file_name", "left_semi"), "skipped"))
        pending = present.join(recorded, "file_name", "left_anti")
    names = [row.uri_name for row in pending.select("uri_name").collect()]
    if not names:
        _remember(warehouse, spec.name, others.withColumns(
            {"file_key": F.col("file_name"), "arrival": F.lit(None).cast("string"), "run": F.lit(run_id())}
        ))
        return others
    schema = T.StructType([T.StructField(name, spec.schema[name].dataType) for name in columns])
    lines = delimited.read_typed_lines(spark, folder, schema, sep, null_value, names)
    rows = lines.select(
        "file_name", F.col("file_name").alias("_tag"), "fault", *spec.keys, *spec.update_columns
    )
    return _load_rows(spark, warehouse, rows, spec, others)
