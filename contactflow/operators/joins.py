"""First-match enrichment join and co-grouping.

The export join is not a SQL left join: every left row appears exactly once,
enriched with *one* right row per key -- the first by a caller-given order --
and on a match the right side's values overwrite same-named left values, even
when the right value is empty or NULL.

Plan shape, chosen for skewed keys (one id may hold a large share of rows):

1. ``first_per_key`` reduces the right side to one row per key with ``min`` over
   a struct that starts with the ordering columns.  The aggregate is partial:
   every map task emits at most one row per key before the shuffle, so a hot
   key costs one row per task, never a task holding all of its rows.
2. The left side is joined to that one-row-per-key table.  No broadcast is
   forced: AQE measures the reduced right side at runtime and broadcasts it only
   when it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise
   a sort-merge join runs.
3. Hot keys on the left are salted explicitly.  AQE's skew-join rule cannot
   help here: it only splits joins whose both inputs are plain shuffles, and
   the right side is an aggregate sitting on its own shuffle.  So the keys
   holding more rows than one shuffle partition should are found first (a
   partial aggregate; there can be at most as many as there are partitions,
   which bounds the broadcast), each hot key's left rows are spread over
   several salt values, and only that key's single right row is copied once
   per salt.  Cold keys keep salt 0 and are joined as before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIGHT = "__right"


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the least ``order_by`` tuple.

    Returns ``key`` plus the ``carry`` columns of that row.  Exact copies of a
    row tie on every column and give the same answer, so the input need not be
    de-duplicated first.
    """
    cols = list(dict.fromkeys([*order_by, *carry]))
    best = F.min(F.struct(*[F.col(c) for c in cols])).alias("__first")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"__first.{c}").alias(c) for c in carry])


def hot_keys(df: DataFrame, key: str, share: float | None = None, max_copies: int | None = None) -> DataFrame:
    """Keys with more than ``share`` of ``df``'s rows, and how many ways to split each.

    Returns ``key, __copies`` where ``__copies`` is the key's row count divided
    by the per-partition target, rounded up and capped at ``max_copies``.  By
    default ``share`` is one shuffle partition's fair share, so at most
    ``spark.sql.shuffle.partitions`` keys qualify: the table is small by
    construction and safe to broadcast.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = share if share is not None else 1.0 / partitions
    max_copies = max_copies or partitions
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    target = F.greatest(counts.select(F.sum("__n")).scalar() * F.lit(share), F.lit(1.0))
    copies = F.least(F.ceil(F.col("__n") / target), F.lit(max_copies)).cast("int")
    return counts.filter(F.col("__n") > target).select(key, copies.alias("__copies"))


def _salted(left: DataFrame, right: DataFrame, key: str, spread_by: str, hot: DataFrame):
    hot = F.broadcast(hot)
    salt = F.coalesce(F.pmod(F.xxhash64(F.col(spread_by)), F.col("__copies")), F.lit(0)).cast("int")
    left = left.join(hot, key, "left").withColumn("__salt", salt).drop("__copies")
    copies = F.sequence(F.lit(0), F.coalesce(F.col("__copies"), F.lit(1)) - 1)
    right = right.join(hot, key, "left").withColumn("__salt", F.explode(copies)).drop("__copies")
    return left, right


def left_join_first(left: DataFrame, right_first: DataFrame, key: str, spread_by: str | None = None,
                    hot: DataFrame | None = None, how: str = "left") -> DataFrame:
    """Left rows, each with the single right row of its key packed in ``__right``.

    ``right_first`` must hold at most one row per ``key`` (see
    ``first_per_key``), so the output has exactly as many rows as ``left``.
    ``__right`` is NULL when the key has no right row.

    With ``spread_by`` (a column that varies between the left rows of a key,
    such as a line id), hot keys of ``left`` -- ``hot``, or else those found by
    ``hot_keys`` -- are salted so that no key's rows meet on a single task.
    ``how`` may also be ``inner``.
    """
    right_cols = [c for c in right_first.columns if c != key]
    packed = right_first.select(F.col(key), F.struct(*[F.col(c) for c in right_cols]).alias(RIGHT))
    if spread_by is None:
        packed = packed.withColumnRenamed(key, "__rkey")
        return left.join(packed, left[key] == packed["__rkey"], how).drop("__rkey")
    hot = hot if hot is not None else hot_keys(left, key)
    salted_left, salted_right = _salted(left, packed, key, spread_by, hot)
    salted_right = salted_right.withColumnRenamed(key, "__rkey").withColumnRenamed("__salt", "__rsalt")
    cond = (salted_left[key] == salted_right["__rkey"]) & (salted_left["__salt"] == salted_right["__rsalt"])
    return salted_left.join(salted_right, cond, how).drop("__rkey", "__rsalt", "__salt")


def right_wins(name: str, left_value: Column | None = None) -> Column:
    """Value of column ``name`` after the merge: the right value on a match.

    A matched right value wins even when it is NULL or empty, which is why this
    is not ``coalesce(right, left)``.
    """
    right_value = F.col(f"{RIGHT}.{name}")
    if left_value is None:
        return right_value.alias(name)
    return F.when(F.col(RIGHT).isNotNull(), right_value).otherwise(left_value).alias(name)


def is_matched() -> Column:
    return F.col(RIGHT).isNotNull()


def cogroup(inputs: dict[str, DataFrame], key: str, value: str) -> DataFrame:
    """For every key on any input, the ascending list of ``value`` per input.

    Returns ``key`` plus one ``<name>`` array column per input, empty (not
    NULL) when that input lacks the key.  One union and one shuffle by key; the
    values travel as single longs, not whole records.
    """
    tagged = None
    for name, df in inputs.items():
        part = df.select(F.col(key), F.lit(name).alias("__side"), F.col(value).alias("__value"))
        tagged = part if tagged is None else tagged.unionByName(part)
    aggs = [F.sort_array(F.collect_list(F.when(F.col("__side") == name, F.col("__value")))).alias(name)
            for name in inputs]
    return tagged.groupBy(key).agg(*aggs)
