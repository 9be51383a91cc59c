"""Table layouts: column types, keys and the columns an upsert overwrites."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """How a keyed table is stored and merged.

    ``keys`` are non-null and unique together. An upsert overwrites
    ``update_columns`` of existing keys; other non-key columns keep their
    stored value. A large table is written in folders, one per year of
    ``year_column`` (a date or a number) and, below it, ``buckets`` folders by
    ``pmod(xxhash64(bucket_column), buckets)``, so an upsert rewrites and a
    lookup reads only the folders its keys fall in. The layout is fixed when the
    table is first written.
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    update_columns: tuple[str, ...]
    bucket_column: str | None = None
    buckets: int = 0
    sort_columns: tuple[str, ...] = field(default=())
    year_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def folder_columns(self) -> list[str]:
        """Columns that name the folders, outer ones first."""
        year = ["folder_year"] if self.year_column else []
        return year + ([f"{self.bucket_column}_bucket"] if self.bucket_column else [])


OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("max_temp", T.DoubleType(), True),
        T.StructField("min_temp", T.DoubleType(), True),
        T.StructField("precipitation", T.DoubleType(), True),
    ]
)

YEARLY_STATS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("avg_max_temp", T.DoubleType(), True),
        T.StructField("avg_min_temp", T.DoubleType(), True),
        T.StructField("total_precipitation", T.DoubleType(), True),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("target_table", T.StringType(), False),
    ]
)

MEASURES = ("max_temp", "min_temp", "precipitation")
STAT_COLUMNS = ("avg_max_temp", "avg_min_temp", "total_precipitation")

OBSERVATIONS = TableSpec(
    name="weather_data",
    schema=OBSERVATION_SCHEMA,
    keys=("station_id", "date"),
    update_columns=MEASURES,
    bucket_column="station_id",
    buckets=4,
    sort_columns=("station_id", "date"),
    year_column="date",
)

YEARLY_STATS = TableSpec(
    name="weather_yearly_stats",
    schema=YEARLY_STATS_SCHEMA,
    keys=("station_id", "year"),
    update_columns=STAT_COLUMNS,
    bucket_column="station_id",
    buckets=2,
    sort_columns=("station_id", "year"),
    year_column="year",
)

CORN_YIELD = TableSpec(
    name="corn_yield",
    schema=T.StructType(
        [
            T.StructField("year", T.IntegerType(), False),
            T.StructField("corn_yield", T.LongType(), True),
        ]
    ),
    keys=("year",),
    update_columns=("corn_yield",),
    sort_columns=("year",),
)

LEDGER_TABLE = "checkpoints"

# Line layout of a station text file: tab-separated, no header.
RAW_FIELDS = ("date_text", "max_text", "min_text", "precip_text")
