"""Routing lines by a predicate: two outputs, each line in exactly one.

A NULL predicate would drop a row from both ``filter(p)`` and ``filter(~p)``;
the predicate is therefore coalesced to false, so such rows go to the second
output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag(df: DataFrame, predicate: Column, name: str = "is_valid") -> DataFrame:
    """``df`` with a non-NULL boolean column ``name``."""
    return df.withColumn(name, F.coalesce(predicate, F.lit(False)))


def route(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where ``predicate`` holds, all other rows)."""
    tagged = tag(df, predicate, "__route")
    return (tagged.filter(F.col("__route")).drop("__route"),
            tagged.filter(~F.col("__route")).drop("__route"))


def annotate(text: Column, predicate: Column, label: str, separator: str = ",") -> Column:
    """``text`` with ``separator + label`` appended where ``predicate`` holds."""
    return F.when(F.coalesce(predicate, F.lit(False)), F.concat(text, F.lit(separator + label))).otherwise(text)
