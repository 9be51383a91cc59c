"""Delimited text: exports, bulk loads of one table, and typed reads of many files.

Export writes headerless text with a chosen separator; NULL becomes the chosen
marker (empty by default) and nothing is quoted. ``delimited_line`` also escapes
with backslashes, as databases do in their text exports, so that any string
comes back unchanged.

Bulk load reads text with a declared schema into a fresh staging folder, which
is only handed back once every line converted: a bad line leaves no partial
table behind. ``read_typed_lines`` judges each line instead, so that a caller
can turn down single files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions.parsing import strip_one_cr
from meteoflow.sources.station_files import file_name_of_row
from meteoflow.sources.tables import path_exists, remove_own_folder, SUCCESS_MARKER

NULL_MARKER = r"\N"
# Stand-ins for an escaped backslash and an escaped separator while a line is
# split; both end in code points that Unicode reserves for internal use.
_BACKSLASH, _SEPARATOR = "\\\ufdd0", "\\\ufdd1"


def write_delimited(df: DataFrame, path: str, sep: str = "\t", null_value: str = "") -> None:
    """Headerless delimited text; dates as yyyy-MM-dd, strings exactly as stored."""
    fields = [F.coalesce(df[f"`{name}`"].cast("string"), F.lit(null_value)) for name in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode("overwrite").text(path)


def read_text_fields(spark: SparkSession, path: str, names: list[str], sep: str = "\t") -> DataFrame:
    """Every line of a text folder split on ``sep`` into named string fields."""
    lines = spark.read.schema("value STRING").option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), sep, -1)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def delimited_line(columns: list[str], sep: str = "\t", null_value: str = NULL_MARKER) -> Column:
    """One line of text per row, which ``read_typed_lines`` reads back unchanged.

    Backslashes, separators and line breaks in values are escaped, so no value
    can look like the default NULL marker.
    """

    def escaped(text: Column) -> Column:
        for sign, written in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r"), (sep[0], "\\" + sep[0])):
            text = F.replace(text, F.lit(sign), F.lit(written))
        return text

    return F.concat_ws(sep, *[F.coalesce(escaped(F.col(c).cast("string")), F.lit(null_value)) for c in columns])


def _raw_fields(line: Column, sep: str) -> Column:
    # Backslashes in a row pair up from the left, so literal replacements find every escape.
    text = F.replace(strip_one_cr(line), F.lit(r"\\"), F.lit(_BACKSLASH))
    return F.split(F.replace(text, F.lit("\\" + sep[0]), F.lit(_SEPARATOR)), rf"\Q{sep}\E", -1)


def _unescaped(field: Column, sep: str) -> Column:
    for written, sign in ((r"\n", "\n"), (r"\r", "\r"), (r"\t", "\t"), (_SEPARATOR, sep[0])):
        field = F.replace(field, F.lit(written), F.lit(sign))
    return F.replace(F.regexp_replace(field, r"\\([^\uFDD0])", "$1"), F.lit(_BACKSLASH), F.lit("\\"))


def _typed(text: Column, kind: T.DataType) -> Column:
    """The value, or NULL if the text is not one of this type."""
    if isinstance(kind, T.DateType):
        text = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text)
    elif isinstance(kind, (T.FloatType, T.DoubleType)):
        text = F.when(~text.rlike(r"[0-9.][dDfF]\s*\z"), text)  # a suffix of Java's numbers
    return text.try_cast(kind)


def read_typed_lines(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = "\t",
    null_value: str = NULL_MARKER,
    uri_names: list[str] | None = None,
) -> DataFrame:
    """(file_name, fault, columns of ``schema``): every line of the text files below ``path``.

    ``fault`` says why a line does not fit the schema, NULL if it does. With
    ``uri_names`` (see ``folder_listing``) only files of these names are opened.
    """
    lines = spark.read.schema("value STRING").option("lineSep", "\n").text(path)
    if uri_names is not None:
        lines = lines.where(F.col("_metadata.file_name").isin(uri_names))
    raw = lines.select(file_name_of_row().alias("file_name"), _raw_fields(F.col("value"), sep).alias("_raw"))
    fields = [F.get("_raw", F.lit(i)) for i in range(len(schema))]
    texts = [F.when(f != null_value, _unescaped(f, sep)).alias(f"_{i}") for i, f in enumerate(fields)]
    split = raw.select("file_name", F.size("_raw").alias("_count"), *texts)
    typed = [_typed(F.col(f"_{i}"), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    faults = [F.when(F.col("_count") != len(schema), F.concat("_count", F.lit(f" fields instead of {len(schema)}")))]
    for i, f in enumerate(schema.fields):
        unreadable = F.col(f"_{i}").isNotNull() & _typed(F.col(f"_{i}"), f.dataType).isNull()
        faults.append(F.when(unreadable, F.lit(f"{f.name} is not of type {f.dataType.simpleString()}")))
    return split.select("file_name", F.coalesce(*faults).alias("fault"), *typed)


def bulk_load(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    staging: str,
    sep: str = "\t",
    null_value: str = "",
) -> DataFrame:
    """Load delimited text into a new typed table at ``staging``.

    ``staging`` must not exist yet: each load gets a fresh table. Any line
    that does not convert fails the job, and the half-written staging
    folder is removed, so the table is all or nothing.
    """
    if path_exists(spark, staging):
        raise ValueError(f"staging table already exists: {staging}")
    rows = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("lineSep", "\n")
        .option("header", "false")
        .option("nullValue", null_value)
        .option("quote", "")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", "true")
        .csv(source)
    )
    try:
        rows.write.parquet(staging)
    except Exception:
        if path_exists(spark, staging):
            remove_own_folder(spark, staging)
        raise
    if not path_exists(spark, f"{staging}/{SUCCESS_MARKER}"):
        raise RuntimeError(f"staging load did not complete: {staging}")
    return spark.read.schema(schema).parquet(staging)
