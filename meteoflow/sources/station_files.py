"""Station files as two DataFrames: one row per file and one row per line.

Both sources below give the same shapes, so cleaning, validation and loading
do not care where the text came from:

* ``files``: ``file_key`` (one arrival of a file), ``file_name`` and
  ``arrival`` (a string that sorts in arrival order).
* ``lines``: ``file_key``, ``line_no`` (NULL when the source has none) and
  ``line``, the text without its newline.

A delivery folder is a directory of files; an input root holds one
sub-folder per delivery whose names sort in arrival order. Inside a folder a
name occurs once, so ``<folder>/<file name>`` identifies an arrival and also
orders arrivals of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions.parsing import is_station_file_name

LINE_SEPARATOR = "\n"

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("arrival", T.StringType(), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("uri_name", T.StringType(), False),
    ]
)


@dataclass(frozen=True)
class FolderEntry:
    name: str
    uri_name: str
    size: int
    is_dir: bool


def _hadoop_path(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def list_folder(spark: SparkSession, folder: str) -> list[FolderEntry]:
    """Names and sizes in one folder, not recursive, hidden names included.

    Only metadata passes through the driver, as in Spark's own file listing.
    """
    fs, path = _hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    entries = []
    for st in fs.listStatus(path):
        uri_name = st.getPath().toUri().getRawPath().rsplit("/", 1)[-1]
        entries.append(FolderEntry(st.getPath().getName(), uri_name, int(st.getLen()), bool(st.isDirectory())))
    return entries


def delivery_folders(spark: SparkSession, input_root: str) -> list[str]:
    """Sub-folders of an input root, in arrival (name) order."""
    names = sorted(e.name for e in list_folder(spark, input_root) if e.is_dir)
    return [n for n in names if not n.startswith(("_", "."))]


def folder_rows(spark: SparkSession, folder: str) -> list[Row]:
    """One row of ``LISTING_SCHEMA`` for every file of a delivery folder."""
    base = folder.rstrip("/").rsplit("/", 1)[-1]
    row = Row(*LISTING_SCHEMA.names)
    return [
        row(f"{base}/{e.name}", e.name, f"{base}/{e.name}", e.size, e.uri_name)
        for e in list_folder(spark, folder)
        if not e.is_dir
    ]


def listed_files(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Rows of ``folder_rows`` as a ``files`` frame.

    Adds ``size`` and ``uri_name``, the percent-encoded name that Spark's file
    metadata holds.
    """
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of one delivery folder, see ``listed_files``."""
    return listed_files(spark, folder_rows(spark, folder))


def _decoded(uri_part: Column) -> Column:
    # Spark percent-encodes metadata paths but leaves '+' alone, which a
    # URL decoder would turn into a space.
    return F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))


def file_name_of_row() -> Column:
    """The decoded name of the file that a scanned row comes from."""
    return _decoded(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))


def read_station_text(
    spark: SparkSession,
    path: str | list[str],
    streaming: bool = False,
    uri_names: list[str] | None = None,
) -> DataFrame:
    """Lines of the ``*.txt`` files under ``path`` as a ``lines`` frame.

    ``path`` is one folder, a list or a glob of folders (``root/*``). Spark skips
    names starting with ``_`` or ``.``; the glob filter is case-sensitive.
    The separator is a bare newline so a CR stays on its line, and the
    schema is declared, never inferred. With ``uri_names`` (see
    ``folder_listing``) only files of these names are opened.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("text")
        .schema("value STRING")
        .option("lineSep", LINE_SEPARATOR)
        .option("pathGlobFilter", "*.txt")
    )
    if streaming:
        # Files copied with an old modification time must still be read.
        reader = reader.option("maxFileAge", "36500d")
    raw = reader.load(path)
    if uri_names is not None:
        raw = raw.where(F.col("_metadata.file_name").isin(uri_names))
    folder = _decoded(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2))
    name = file_name_of_row()
    return raw.select(
        F.concat_ws("/", folder, name).alias("file_key"),
        name.alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def station_lines_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of station files only, tagged with ``file_name``.

    Files whose names a station scan skips drop out here. The file side is
    one row per file; adaptive execution broadcasts it when it is small.
    """
    station_files = files.where(is_station_file_name(F.col("file_name"))).select(
        "file_key", "file_name"
    )
    return lines.select("file_key", "line_no", "line").join(station_files, "file_key")


def files_from_tables(station_files: DataFrame) -> DataFrame:
    """The ``files`` frame of the station file inventory table.

    Arrival order is ``arrived_at``, ties broken by ``file_id``.
    """
    arrival = F.concat(
        F.date_format("arrived_at", "yyyyMMddHHmmssSSSSSS"),
        F.lit("-"),
        F.lpad(F.col("file_id").cast("string"), 20, "0"),
    )
    return station_files.select(
        F.col("file_id").alias("file_key"),
        "file_name",
        arrival.alias("arrival"),
        "delivery_id",
    )


def lines_from_tables(station_lines: DataFrame) -> DataFrame:
    """The ``lines`` frame of the line table."""
    return station_lines.select(F.col("file_id").alias("file_key"), "line_no", "line")
