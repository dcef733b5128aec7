"""Skew-proof counting.

Counting distinct items per group in one aggregate sends every distinct item of
a group to the group's reducer: a hot group (say, a placeholder id on a third of
all lines) then lands on one task.  These helpers count in two levels instead.
The first level is keyed by (group, item), which spreads a hot group over all
reducers; the second is keyed by group alone, but its partial aggregation has
already folded each map task's rows of a group into one, so only one row per
group and task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_distinct_per_group(df: DataFrame, group: Sequence[str], item: str, name: str,
                             extra: dict[str, Column] | None = None) -> DataFrame:
    """``group`` columns plus ``name`` = number of distinct non-NULL ``item``.

    ``extra`` maps names to aggregates over the per-(group, item) rows, which
    carry ``__n`` (rows of that item) for convenience.
    """
    first = df.filter(F.col(item).isNotNull()).groupBy(*group, item).agg(F.count(F.lit(1)).alias("__n"))
    aggs = [F.count(F.lit(1)).alias(name)] + [agg.alias(alias) for alias, agg in (extra or {}).items()]
    return first.groupBy(*group).agg(*aggs)
