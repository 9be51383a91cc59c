"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the jobs rely on; callers that build their own session may apply
# them with ``tune_session``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the settings in RECOMMENDED_CONF to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Work folders of the jobs (staging output, stream checkpoints) live below
    it, so every executor can reach them. The setting must be present.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach"
        )
    return value.rstrip("/")


def run_id() -> str:
    """A name for one run that sorts by start time and never repeats."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below the shared folder."""
    return f"{shared_dir(spark)}/meteoflow/{purpose}/{run_id()}"
