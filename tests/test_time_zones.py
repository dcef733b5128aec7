"""Results must not depend on the session time zone: landed_at is UTC wall-clock time."""

from pyspark.sql import functions as F

from contactflow.plans import diagnostics, export
from contactflow.sources.landed import read_identity_lines
from contactflow.streaming.jobs import arrival_hour


def collect_under(spark, zone, make):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return sorted(tuple(r) for r in make().collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_queries_independent_of_session_zone(spark, sf_small):
    queries = [
        lambda: export.first_profile_per_id(spark, sf_small),
        lambda: diagnostics.late_landed_files(spark, sf_small),
        lambda: read_identity_lines(spark, sf_small).select(
            arrival_hour(F.col("landed_at")).alias("h"), F.date_format("landed_at", "yyyy-MM-dd HH").alias("t")),
    ]
    for make in queries:
        assert collect_under(spark, "UTC", make) == collect_under(spark, "America/New_York", make)
    hours = collect_under(spark, "Asia/Kolkata", queries[2])
    assert all(h.strftime("%Y-%m-%d %H") == t for h, t in hours)
