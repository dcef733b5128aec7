from pyspark.sql import functions as F

from contactflow.llm.common import attach, maybe_in, staged


def test_the_filter_flags_every_member_and_few_others(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "n")
    flagged = maybe_in(rows, "n", rows.where("n % 7 = 0").withColumnRenamed("n", "m"), "hit")
    assert flagged.columns == ["n", "hit"] and flagged.where("n % 7 = 0 and not hit").count() == 0
    assert flagged.where("n % 7 != 0 and hit").count() < 20
    assert maybe_in(rows, "n", rows.limit(0), "hit").where("hit").count() == 0


def test_attach_gives_the_join_with_and_without_heavy_keys(spark):
    rows = spark.range(1_000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"))
    facts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    joined = attach(rows, staged(facts, "facts"), "key", "n", 1_000)
    assert joined.count() == 1_000 and joined.where("first != key").count() == 0
