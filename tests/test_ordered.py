"""Positions and neighbours must not depend on how the order is cut into ranges."""

from pyspark.sql import functions as F

from contactflow.operators.ordered import with_neighbour, with_position


def hot_rows(spark):
    """Three quarters of the rows belong to one group; one group has no name."""
    group = F.when(F.col("id") % 4 > 0, "hot").when(F.col("id") % 3 > 0, F.col("id").cast("string"))
    return spark.range(4_000).select(group.alias("g"), (F.col("id") * 7919 % 4_001).alias("n")).repartition(5)


def test_positions_in_a_group_over_many_ranges(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = with_position(hot_rows(spark), ["g"], ["n"], "place").collect()
        numbered = with_neighbour(hot_rows(spark), ["g", "n"], "before").collect()
        following = with_neighbour(hot_rows(spark), ["g", "n"], "after", following=True).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    groups = {}
    for r in rows:
        groups.setdefault(r.g, []).append((r.n, r.place))
    assert len(groups["hot"]) == 3_000 and len(groups[None]) > 300
    assert all([place for _, place in sorted(group)] == list(range(1, len(group) + 1)) for group in groups.values())
    key = lambda r: (r.g is not None, r.g or "", r.n)
    ordered = sorted(((r.g, r.n) for r in rows), key=lambda x: (x[0] is not None, x[0] or "", x[1]))
    assert [r.before and tuple(r.before) for r in sorted(numbered, key=key)] == [None, *ordered[:-1]]
    assert [r.after and tuple(r.after) for r in sorted(following, key=key)] == [*ordered[1:], None]


def test_no_rows(spark):
    assert with_position(hot_rows(spark).limit(0), ["g"], ["n"], "place").count() == 0
    assert with_neighbour(hot_rows(spark).limit(0), ["n"], "before").count() == 0
