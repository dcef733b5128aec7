"""Approximate sizing of the export: distinct counts, per-id quantiles, hot ids.

These feed capacity planning for the join (how many keys, how skewed).  Each
one is a single distributed aggregate whose state per task is a fixed-size
sketch (a DataSketches HyperLogLog sketch, a quantile summary), so the cost does
not grow with the number of keys on any one task.  Partial sketches are merged
after the shuffle; only sketches, never the keys, cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.text import field
from contactflow.plans.diagnostics import profile_counts, usable_profile_rows
from contactflow.sources.landed import (
    EMAIL_INDEX, header_skipped, identity_is_valid, is_blank, read_identity_lines, read_profile_lines,
)

# log2 of the HyperLogLog register count: 2^16 registers give a relative
# standard error of about 0.4%, so a 2% error bound holds at five standard
# errors, for a sketch of about 64 KB per task.
HLL_LG_K = 16
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def _valid_identity_fields(identity: DataFrame) -> DataFrame:
    # Distinct counts ignore copies, so no de-duplication pass is needed.
    lines = header_skipped(identity)
    return lines.filter(~is_blank(F.col("text")) & identity_is_valid(F.col("text"))).select(
        field(F.col("text"), 0).alias("myid"), field(F.col("text"), EMAIL_INDEX).alias("email"))


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-NULL values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(F.col(col)), lg_k)).cast("double")


def distinct_valid_emails(identity: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return _valid_identity_fields(identity).agg(approx_distinct("email", lg_k).alias("distinct_emails"))


def approx_distinct_valid_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct e-mails the export would reach."""
    return distinct_valid_emails(read_identity_lines(spark, tables_dir))


def distinct_ids(identity: DataFrame, profile_lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    ident = _valid_identity_fields(identity).agg(approx_distinct("myid", lg_k).alias("distinct_ids"))
    prof = usable_profile_rows(profile_lines).agg(approx_distinct("myid", lg_k).alias("distinct_ids"))
    return ident.select(F.lit("identity").alias("source"), F.col("distinct_ids").cast("double")).unionByName(
        prof.select(F.lit("profile").alias("source"), F.col("distinct_ids").cast("double")))


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids on the identity (valid) and profile (usable) sides."""
    return distinct_ids(read_identity_lines(spark, tables_dir), read_profile_lines(spark, tables_dir))


def profiles_per_id_quantiles(profile_lines: DataFrame, quantiles: list[float] = QUANTILES,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of lines per id, plus the exact maximum as q = 1.0."""
    counts = profile_counts(profile_lines)
    summary = counts.agg(F.percentile_approx("n", quantiles, accuracy).alias("v"), F.max("n").alias("top"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles + [1.0]]).alias("q"),
                         F.concat(F.col("v"), F.array(F.col("top"))).alias("value"))
    return summary.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("double").alias("lines_per_id"))


def approx_profiles_per_id_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th, 99th percentile and maximum of profile lines per id."""
    return profiles_per_id_quantiles(read_profile_lines(spark, tables_dir))


def heavy_ids(profile_lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Ids holding at least ``share`` of all usable profile lines.

    Counts per id are exact (a partial aggregate, so hot ids are folded before
    the shuffle); the threshold comes from a scalar subquery over the same
    counts.  At most ``1 / share`` ids can qualify, so the result is bounded.
    """
    counts = profile_counts(profile_lines)
    total = counts.select(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= F.lit(share) * total).select(
        "myid", F.col("n").cast("double").alias("lines"))


def approx_heavy_profile_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot keys of the export join: ids with at least 1% of profile lines."""
    return heavy_ids(read_profile_lines(spark, tables_dir))
