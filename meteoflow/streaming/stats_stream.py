"""Yearly statistics kept current while observation rows stream in.

A streaming aggregation per (station_id, year) keeps sums and counts in the
state store; each micro-batch emits the station-years it changed (update
mode) and upserts them into the statistics table. No watermark applies, so
a row for any old year still counts; the state is bounded by the number of
station-years. Restarting from the checkpoint resumes the state, and the
upsert of a replayed batch writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meteoflow.operators.stats import yearly_stats
from meteoflow.schemas import OBSERVATION_SCHEMA, YEARLY_STATS
from meteoflow.sources import tables


def yearly_stats_stream(
    spark: SparkSession,
    source_path: str,
    warehouse: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream Parquet observation files from ``source_path`` into the
    warehouse's statistics table."""
    reader = spark.readStream.schema(OBSERVATION_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stats = yearly_stats(reader.parquet(source_path))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        tables.merge_into(spark, warehouse, YEARLY_STATS, batch)

    writer = (
        stats.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
