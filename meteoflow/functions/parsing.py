"""Column expressions that read station files: names, fields, dates, measures.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoflow.schemas import MEASURES, RAW_FIELDS

STATION_SUFFIX = ".txt"

# Spellings of a missing measure that are not numbers: empty, NA, N/A, NaN,
# nan, NULL and null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# A missing measure written as a number, in tenths like every other measure.
MISSING_SENTINEL = -9999.0

# Measures are stored in tenths of a degree or millimetre.
TENTHS = 10.0

# A plain decimal number: optional sign, digits, optional fraction; no
# exponent, no thousands separator.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# The date field: exactly eight ASCII digits, year, month and day.
DATE_DIGITS = r"^[0-9]{8}\z"
DATE_PATTERN = "yyyyMMdd"


def is_station_file_name(name: Column) -> Column:
    """True for names a station scan reads: ``*.txt`` (case matters), not
    starting with ``_`` or ``.``."""
    return (
        name.endswith(STATION_SUFFIX)
        & ~name.startswith("_")
        & ~name.startswith(".")
    )


def station_from_file_name(name: Column) -> Column:
    """The file name without its final ``.txt``, byte for byte."""
    return F.when(
        name.endswith(STATION_SUFFIX),
        name.substr(F.lit(1), F.length(name) - len(STATION_SUFFIX)),
    )


def strip_one_cr(line: Column) -> Column:
    """Drop a single trailing carriage return left by CRLF line endings."""
    return F.when(
        line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)
    ).otherwise(line)


def is_blank(text: Column) -> Column:
    """A line that holds nothing but spaces."""
    return F.trim(text) == ""


def field_columns(text: Column) -> list[Column]:
    """The four raw fields (spaces trimmed, NULL when the line lacks them)
    and the overflow after the fourth tab, unchanged."""
    parts = F.split(text, "\t", 5)
    n = F.size(parts)
    fields = [
        F.when(n > i, F.trim(F.get(parts, i))).alias(name)
        for i, name in enumerate(RAW_FIELDS)
    ]
    overflow = F.when(n == 5, F.get(parts, 4)).alias("overflow")
    return fields + [overflow]


def parse_date(text: Column) -> Column:
    """Calendar date of an eight-digit ``yyyyMMdd`` field, else NULL; there is no year 0000."""
    return F.when(text.rlike(DATE_DIGITS) & ~text.startswith("0000"), F.try_to_date(text, DATE_PATTERN))


def is_missing_token(text: Column) -> Column:
    return text.isin(*MISSING_TOKENS)


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)


def decode_measure(text: Column) -> Column:
    """Value in whole units: NULL when absent, a missing token or -9999,
    otherwise the number divided by ten (unrounded)."""
    number = F.when(is_plain_decimal(text), text.cast("double"))
    return F.when(number != F.lit(MISSING_SENTINEL), number / F.lit(TENTHS))


def measure_is_unreadable(text: Column) -> Column:
    """A present field that is neither a missing token nor a number."""
    return (
        text.isNotNull() & ~is_missing_token(text) & ~is_plain_decimal(text)
    )


def overflow_has_text(overflow: Column) -> Column:
    """Fields past the fourth carry something other than spaces."""
    return overflow.isNotNull() & (F.regexp_replace(overflow, "[ \t]", "") != "")


MEASURE_TEXT = dict(zip(MEASURES, RAW_FIELDS[1:]))


# Line faults in the order they are checked; aggregations carry the code
# (a small integer keeps them on hash aggregation) and reports show the text.
LINE_FAULTS = (
    "fewer than three fields",
    "text after the fourth field",
    "not a yyyyMMdd calendar date",
    "unreadable max_temp",
    "unreadable min_temp",
    "unreadable precipitation",
)


def line_fault_code(n_fields: Column) -> Column:
    """1-based code of the first fault of a split line, NULL for a good line.

    Expects the columns of ``field_columns`` plus ``date``; ``n_fields`` is
    the number of tab-separated fields (at most five counted).
    """
    checks = [
        n_fields < 3,
        overflow_has_text(F.col("overflow")),
        F.col("date").isNull(),
        *[measure_is_unreadable(F.col(text)) for text in MEASURE_TEXT.values()],
    ]
    return F.coalesce(*[F.when(c, F.lit(i + 1)) for i, c in enumerate(checks)])


def fault_text(code: Column) -> Column:
    """The description of a fault code."""
    return F.element_at(F.array(*[F.lit(t) for t in LINE_FAULTS]), code)
