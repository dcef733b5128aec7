"""The cipher key table: ``key_id, key_b64, created_at, retired_at``.

Keys are 32 random bytes in URL-safe base64.  The key in use is the one with
no ``retired_at``.  The table holds a handful of rows and does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactflow.sources.landed import table_path


def read_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "cipher_keys"))
