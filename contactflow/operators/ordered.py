"""Order within groups of any size.

A window over a group sends all of its rows to one task.  Here the rows are sorted in ranges of the
whole order instead, so a large group spans several ranges; windows stay inside a range, and what a
range needs to know of the others is one row for each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.session import stored

_ROW_BITS = 33  # of a row's number within its range


def _in_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` in order, with their range ``__range`` and a number ``__at`` that rises with it."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    return stored(ordered, "ordered").withColumn("__range", F.shiftright("__at", _ROW_BITS))


def with_position(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with their place, from 1, among the rows of the same ``group`` in ``order``."""
    placed = _in_ranges(rows, [*group, *order]).withColumn("__group", F.struct("__range", *group))
    sizes = placed.groupBy("__group").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*[F.col(f"__group.{c}") for c in group]).orderBy("__group.__range").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a range can have begun in an earlier one, so at most one row a range remains.
    begun = sizes.withColumn("__before", F.sum("__n").over(before)).filter("__before > 0").select("__group", "__before")
    here = F.row_number().over(Window.partitionBy("__group").orderBy("__at"))
    return (placed.withColumn("__here", here).join(F.broadcast(begun), "__group", "left")
            .withColumn(name, F.col("__here") + F.coalesce("__before", F.lit(0)))
            .drop("__group", "__range", "__at", "__here", "__before"))


def with_neighbour(rows: DataFrame, order: Sequence[str], name: str, following: bool = False) -> DataFrame:
    """``rows`` with the row before (or after) each in the whole ``order``, as a struct ``name``; NULL at the end."""
    row = F.struct(*rows.columns)
    placed = _in_ranges(rows, order)
    step, pick = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    edges = placed.groupBy("__range").agg(pick(row, F.col("__at")).alias("__edge"))
    # One row for each range.
    edges = edges.select("__range", step("__edge").over(Window.orderBy("__range")).alias("__edge"))
    inside = step(row).over(Window.partitionBy("__range").orderBy("__at"))
    return (placed.withColumn("__inside", inside).join(F.broadcast(edges), "__range")
            .withColumn(name, F.coalesce("__inside", "__edge")).drop("__range", "__at", "__inside", "__edge"))
