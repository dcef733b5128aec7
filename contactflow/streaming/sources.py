"""Streaming readers for landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.sources.landed import LANDED_SCHEMA

# RocksDB keeps large operator state (seen line ids, one row per id) on local
# disk with incremental checkpoints, instead of in executor heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already chose one."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        for key, value in STREAMING_CONF.items():
            spark.conf.set(key, value)


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed-line records as a stream, oldest files first."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(landing_dir)
    return df.select("line_id", "src_file", "line_no", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
                     "line")
