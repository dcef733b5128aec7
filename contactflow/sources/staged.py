"""Staged records left by earlier export runs.

One row per shard line: ``rec_id`` (unique per line), ``run_id``, ``stage``
(``joined``, ``contacts`` or ``phones``), ``shard``, ``line_no``,
``written_at`` and the record text ``line``.  Re-written shards repeat rows
exactly, so readers keep one row per ``rec_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.sources.landed import table_path

STAGES = ("joined", "contacts", "phones")


def read_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "staged_records"))


def read_protected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text kept from protected runs; same columns as the staged records."""
    return spark.read.parquet(table_path(tables_dir, "protected_records"))


def staged_lines(staged: DataFrame, stage: str | None = None) -> DataFrame:
    """Staged lines of one stage (or all), once per ``rec_id``."""
    if stage is not None:
        staged = staged.filter(F.col("stage") == stage)
    return staged.dropDuplicates(["rec_id"])
