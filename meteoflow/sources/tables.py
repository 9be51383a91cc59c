"""Keyed Parquet tables in a warehouse folder, and folders of named tables.

Layout of a warehouse::

    <warehouse>/<table>/                 the table, large ones as folder_year=*/<column>_bucket=*/
    <warehouse>/checkpoints/             the ledger, append-only
    <warehouse>/_staging/<table>/<run>/  one merge: incoming/, merged/, PUBLISHED
    <warehouse>/_waiting/<table>/<run>/  rows of a load that the next ``recover`` merges
    <warehouse>/_history/                per-file outcome of every load, by target table

A merge never overwrites a path it reads. It writes the incoming batch and
then the merged folders to a fresh staging folder, and only then replaces
the matching folders of the table with ``partitionOverwriteMode=dynamic``.
A staging folder whose merged output is complete (``_SUCCESS``) but lacks
``PUBLISHED`` belongs to an interrupted publish; ``recover`` republishes it
before anything else reads the table. The merge is idempotent, so redoing a
load after a crash at any point gives the same table. This assumes one
writer per table and gives readers no snapshot isolation.

Loads in quick succession need not rewrite the table each: ``queue_rows`` stores a
load's rows safely, and ``recover`` merges those of all such loads at once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.config import run_id
from meteoflow.operators.merge import last_wins, upsert
from meteoflow.schemas import LEDGER_SCHEMA, LEDGER_TABLE, TableSpec

SUCCESS_MARKER = "_SUCCESS"
PUBLISHED_MARKER = "PUBLISHED"
# Written beside a bucketed table's folders: the bucket count it was created
# with. Spark skips names starting with '_' when reading the table.
LAYOUT_FILE = "_layout"
MAX_RECORDS_PER_FILE = 5_000_000
#: Folders of a table that station files load into hold about this many rows, up to a number of folders.
ROWS_PER_STATION_FOLDER = 25_000
MOST_STATION_FOLDERS = 1_000


# --- file-system helpers (metadata only, on the driver) -------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    fs, p = _fs(spark, source)
    to = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(to.getParent())
    if not fs.rename(p, to):
        raise OSError(f"cannot move {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never a caller's path)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


# --- folders of named Parquet tables --------------------------------------

def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# --- warehouse tables ------------------------------------------------------

def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def bucket_of(spec: TableSpec, value: Column) -> Column:
    """The bucket folder a value of ``spec.bucket_column`` is stored in."""
    return F.pmod(F.xxhash64(value), F.lit(spec.buckets)).cast("int")


def folders_of(spec: TableSpec, values: dict[str, Column]) -> dict[str, Column]:
    """The folder columns that follow from the given key values.

    Values may be literals: their folders fold to constants, so scans prune.
    """
    found = {}
    if spec.year_column in values:
        is_date = isinstance(spec.schema[spec.year_column].dataType, T.DateType)
        value = values[spec.year_column]
        found["folder_year"] = (F.year(value) if is_date else value).cast("int")
    if spec.bucket_column in values:
        found[f"{spec.bucket_column}_bucket"] = bucket_of(spec, values[spec.bucket_column])
    return found


def stored_spec(spark: SparkSession, warehouse: str, spec: TableSpec) -> TableSpec:
    """``spec`` with the folder layout the stored table was created with.

    The layout is fixed when a table is first written (``write_table`` takes a
    bucket count for large tables); every later read, filter and merge follows it.
    """
    path = f"{table_path(warehouse, spec.name)}/{LAYOUT_FILE}"
    if not spec.folder_columns or not path_exists(spark, path):
        return spec
    fields = dict(line.split("=", 1) for line in read_text(spark, path).split() if "=" in line)
    return replace(spec, buckets=int(fields["buckets"]), year_column=fields.get("year_column") or None)


def _record_layout(spark: SparkSession, warehouse: str, spec: TableSpec) -> None:
    if spec.folder_columns:
        text = f"buckets={spec.buckets}\nyear_column={spec.year_column or ''}\n"
        write_text(spark, f"{table_path(warehouse, spec.name)}/{LAYOUT_FILE}", text)


def stored_schema(spec: TableSpec) -> T.StructType:
    """The declared columns plus the folder columns, if any."""
    folders = [T.StructField(name, T.IntegerType(), False) for name in spec.folder_columns]
    return T.StructType(list(spec.schema.fields) + folders)


def _stored_rows(spark: SparkSession, warehouse: str, spec: TableSpec) -> DataFrame:
    """All columns of a table whose layout ``spec`` describes; empty if never written."""
    path = table_path(warehouse, spec.name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], stored_schema(spec))
    return spark.read.schema(stored_schema(spec)).parquet(path)


def read_table(spark: SparkSession, warehouse: str, spec: TableSpec) -> DataFrame:
    """A warehouse table with its declared schema; empty if never written."""
    return _stored_rows(spark, warehouse, stored_spec(spark, warehouse, spec)).select(*spec.columns)


def read_equal(spark: SparkSession, warehouse: str, spec: TableSpec, values: dict[str, object]) -> DataFrame:
    """Rows whose columns equal ``values``, read from only the folders that can hold them."""
    spec = stored_spec(spark, warehouse, spec)
    rows = _stored_rows(spark, warehouse, spec)
    literals = {name: F.lit(value).cast(spec.schema[name].dataType) for name, value in values.items()}
    for name, value in {**folders_of(spec, literals), **literals}.items():
        rows = rows.where(F.col(name) == value)
    return rows.select(*spec.columns)


def read_folders_of(spark: SparkSession, warehouse: str, spec: TableSpec, keys: DataFrame) -> DataFrame:
    """Rows in the folders that rows with ``keys`` fall in.

    The names of these folders reach the driver, and no other folder is listed.
    """
    spec = stored_spec(spark, warehouse, spec)
    if not spec.folder_columns:
        return _stored_rows(spark, warehouse, spec).select(*spec.columns)
    given = folders_of(spec, {name: F.col(name) for name in keys.columns})
    touched = keys.select(*[given[name].alias(name) for name in spec.folder_columns]).distinct().collect()
    path = table_path(warehouse, spec.name)
    folders = ["/".join([path, *(f"{name}={row[name]}" for name in spec.folder_columns)]) for row in touched]
    folders = [folder for folder in folders if path_exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], spec.schema)
    rows = spark.read.schema(stored_schema(spec)).option("basePath", path).parquet(*folders)
    return rows.select(*spec.columns)


def _layout(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows arranged for writing: one task per folder where it fits (the
    rebalance lets adaptive execution split a hot folder) and sorted by folder
    and key so Parquet row-group statistics serve key lookups."""
    df = df.withColumns(folders_of(spec, {name: F.col(name) for name in spec.columns}))
    df = df.hint("rebalance", *spec.folder_columns)
    return df.sortWithinPartitions(*spec.folder_columns, *(spec.sort_columns or spec.keys))


def _write(df: DataFrame, spec: TableSpec, path: str, mode: str = "overwrite", dynamic: bool = False) -> None:
    writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if spec.folder_columns:
        writer = writer.partitionBy(*spec.folder_columns)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def for_station_loads(spec: TableSpec, rows: int) -> TableSpec:
    """``spec`` with the layout for a table of ``rows`` rows that station files load into.

    A file holds many years of one station. Without year folders, and with more
    station folders the larger the table is, a load rewrites only the folders of
    its own stations, however much else is stored.
    """
    buckets = min(rows // ROWS_PER_STATION_FOLDER, MOST_STATION_FOLDERS)
    return replace(spec, year_column=None, buckets=max(spec.buckets, buckets))


def write_table(df: DataFrame, warehouse: str, spec: TableSpec, buckets: int | None = None) -> None:
    """Create or replace a table from rows that do not read from it.

    ``buckets`` overrides the spec's folder count for this table (raise it
    with volume so a load rewrites a small share of the table).
    """
    if buckets:
        spec = replace(spec, buckets=buckets)
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
    _write(_layout(rows, spec), spec, table_path(warehouse, spec.name))
    _record_layout(df.sparkSession, warehouse, spec)


def _staging_root(warehouse: str, spec: TableSpec) -> str:
    return f"{warehouse.rstrip('/')}/_staging/{spec.name}"


def _publish(spark: SparkSession, warehouse: str, spec: TableSpec, run_folder: str) -> None:
    merged = f"{run_folder}/merged"
    staged = spark.read.schema(stored_schema(spec)).parquet(merged)
    staged = staged.sortWithinPartitions(*spec.folder_columns, *(spec.sort_columns or spec.keys))
    _write(staged, spec, table_path(warehouse, spec.name), dynamic=bool(spec.folder_columns))
    touch(spark, f"{run_folder}/{PUBLISHED_MARKER}")


def recover(spark: SparkSession, warehouse: str, spec: TableSpec) -> int:
    """Finish publishes that an interrupted run left half done, and merge queued rows.

    Returns how many staged merges were republished.
    """
    redone = _republish(spark, warehouse, spec)
    _merge_queued(spark, warehouse, spec)
    return redone


def _republish(spark: SparkSession, warehouse: str, spec: TableSpec) -> int:
    spec = stored_spec(spark, warehouse, spec)
    root = _staging_root(warehouse, spec)
    redone = 0
    for name in subfolders(spark, root):
        folder = f"{root}/{name}"
        complete = path_exists(spark, f"{folder}/merged/{SUCCESS_MARKER}")
        published = path_exists(spark, f"{folder}/{PUBLISHED_MARKER}")
        if complete and not published:
            _publish(spark, warehouse, spec, folder)
            redone += 1
    return redone


def _waiting_root(warehouse: str, spec: TableSpec) -> str:
    return f"{warehouse.rstrip('/')}/_waiting/{spec.name}"


def queue_rows(
    spark: SparkSession, warehouse: str, spec: TableSpec, run: str, source: DataFrame, tag: str
) -> str:
    """Store a load's rows for the next ``recover`` to merge; returns their folder.

    Of several rows for a key the one of the latest run wins, and within a
    run the one whose ``tag`` sorts last.
    """
    folder = f"{_waiting_root(warehouse, spec)}/{run}"
    order = F.concat(F.lit(f"{run}/"), F.coalesce(F.col(tag), F.lit("")))
    source.select(*spec.keys, *spec.update_columns, order.alias("_order")).write.parquet(folder)
    return folder


def _merge_queued(spark: SparkSession, warehouse: str, spec: TableSpec) -> None:
    root = _waiting_root(warehouse, spec)
    waiting = [
        f"{root}/{run}"
        for run in subfolders(spark, root)
        if path_exists(spark, f"{root}/{run}/{SUCCESS_MARKER}") and not path_exists(spark, f"{root}/{run}/{PUBLISHED_MARKER}")
    ]
    if not waiting:
        return
    fields = [spec.schema[name] for name in (*spec.keys, *spec.update_columns)]
    rows = spark.read.schema(T.StructType([*fields, T.StructField("_order", T.StringType())])).parquet(*waiting)
    _merge(spark, warehouse, spec, last_wins(rows, spec, "_order"), staged=False)
    for folder in waiting:
        touch(spark, f"{folder}/{PUBLISHED_MARKER}")


def merge_into(
    spark: SparkSession, warehouse: str, spec: TableSpec, source: DataFrame, staged: bool = False
) -> None:
    """Upsert ``source`` (one row per key) into the warehouse table.

    Steps: stage the incoming rows (this also cuts their lineage; skipped
    when the caller says ``source`` already reads staged files), merge them
    with only the year and bucket folders they touch, stage the result, publish
    it over the same folders, and release this run's staging folder.
    """
    recover(spark, warehouse, spec)
    _merge(spark, warehouse, spec, source, staged)


def _merge(spark: SparkSession, warehouse: str, spec: TableSpec, source: DataFrame, staged: bool) -> None:
    spec = stored_spec(spark, warehouse, spec)
    folder = f"{_staging_root(warehouse, spec)}/{run_id()}"
    cols = [F.col(c) for c in spec.keys] + [F.col(c) for c in spec.update_columns]
    if staged:
        incoming = source.select(*cols)
    else:
        incoming_path = f"{folder}/incoming"
        source.select(*cols).write.mode("overwrite").parquet(incoming_path)
        incoming = spark.read.parquet(incoming_path)

    merged = upsert(read_folders_of(spark, warehouse, spec, incoming), incoming, spec)
    _write(_layout(merged, spec), spec, f"{folder}/merged")
    _publish(spark, warehouse, spec, folder)
    _record_layout(spark, warehouse, spec)
    remove_own_folder(spark, folder)


# --- the ledger -------------------------------------------------------------

def ledger_path(warehouse: str) -> str:
    return table_path(warehouse, LEDGER_TABLE)


def read_ledger(spark: SparkSession, warehouse: str) -> DataFrame:
    path = ledger_path(warehouse)
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def append_ledger(spark: SparkSession, warehouse: str, new_pairs: DataFrame) -> None:
    """Append pairs (already checked to be absent); creates the ledger.

    New files become visible only when the write commits, so the anti-join
    that chose the pairs can read the same ledger in this job.
    """
    new_pairs.select("file_name", "target_table").write.mode("append").parquet(
        ledger_path(warehouse)
    )


def write_ledger(spark: SparkSession, warehouse: str, pairs: DataFrame) -> None:
    """Start a warehouse's ledger from existing pairs (each kept once)."""
    pairs.select("file_name", "target_table").distinct().write.mode("overwrite").parquet(
        ledger_path(warehouse)
    )
