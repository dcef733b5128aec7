"""Reconciling what an export was meant to write with what its files hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.plans.jobs import ExportResult, run_export
from contactflow.session import scratch_dir
from contactflow.sources.landed import read_identity_lines, read_profile_lines

# Outputs with one record a line; the CSVs hold the contacts and phones again.
COUNTED = {"valid": "valid", "invalid": "invalid", "rejects": "profile_rejects", "joined": "joined", "contacts": "contacts", "phones": "phones"}


def output_counts(spark: SparkSession, result: ExportResult) -> DataFrame:
    """``output, row_count``: records found in each output of a finished export, zero included."""
    counts = [spark.read.option("lineSep", "\n").text(result.paths[name]).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(output).alias("output"), "row_count")
              for output, name in COUNTED.items()]
    return reduce(DataFrame.unionByName, counts)


def export_run_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the export once and count the records that its files hold."""
    result = run_export(spark, read_identity_lines(spark, tables_dir), read_profile_lines(spark, tables_dir), scratch_dir(spark, "export"))
    return output_counts(spark, result)
