"""Connected components of a graph by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.common import attach, staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``) but the least of each component.

    ``component`` is that least node.  Each step links every node's neighbours to the least of
    them, first the larger neighbours and then the smaller, until nothing changes; the number of
    steps grows with the logarithm of the graph's size.  Self-links and repeated links are allowed.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = staged(links.where("a != b").select(high.alias("u"), low.alias("v")).distinct(), "stars")
    state, before = _fingerprint(edges), None
    while state != before and state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count(F.lit(1)).alias("n"))
        grown = staged(attach(both.where("v > u"), least, "u", "n", 2 * state[0])
                       .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "stars")
        least = grown.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
        lower = attach(grown, least, "u", "n", state[0]).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(lower.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "stars")
        state, before = _fingerprint(edges), state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
