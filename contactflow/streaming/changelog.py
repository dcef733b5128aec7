"""Update-mode results kept as an append-only changelog.

A streaming aggregate in update mode emits, per micro-batch, the rows whose
value changed.  Each batch is appended with its ``batch_id``; the current table
is the row with the highest ``batch_id`` per key.  A micro-batch replayed after
a failure recomputes the same rows from the same state version, so a repeated
append only adds identical copies, which the read collapses: the result is
exactly-once without ever deleting files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


def append_batches(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch, tagged, to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    return write


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with ``schema``; an empty table before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row with the highest ``batch_id`` per ``key`` (a partial aggregate)."""
    values = [c for c in df.columns if c not in key and c != BATCH]
    best = F.max_by(F.struct(*values), F.col(BATCH)).alias("__row")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"__row.{c}").alias(c) for c in values])
