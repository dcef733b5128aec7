"""Session settings the export relies on, and the shared scratch location."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every contactflow job assumes.  Timestamps in the landing tables are
# UTC; AQE re-plans joins from measured sizes (broadcasting only sides whose
# shuffle output is proven small) and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Hide 32-byte-or-longer hex literals (key material) in plans and logs.
    "spark.sql.redaction.string.regex": "(?i)0x[0-9a-f]{32,}|[0-9a-f]{64,}",
}


def build_session(app_name: str = "contactflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime-modifiable recommended settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    Raises when neither is set: staging data on a machine-local folder would
    not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for staged data")
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder below the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"contactflow-{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new shared folder and read again: computed once, and safe from lost executors."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
