from pyspark.sql import functions as F

from contactflow.operators.joins import cogroup, first_per_key, hot_keys, left_join_first, right_wins
from contactflow.plans.export import first_profiles, join_first_profile, joined_records, valid_identity_lines
from tests.helpers import IDENTITY_HEADER, PROFILE_HEADER, landed


def test_first_per_key_picks_least_order(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 5, "x"), ("k", 1, "a")],
                               "key string, o int, v string")
    out = {r.key: r.v for r in first_per_key(df, "key", ["o"], ["v"]).collect()}
    assert out == {"k": "a", "j": "x"}


def test_left_rows_kept_once_each_with_first_right(spark):
    left = spark.createDataFrame([(1, "k", "l1"), (2, "k", "l2"), (3, "", "e"), (4, "z", "keep")],
                                 "id int, key string, attr string")
    right = spark.createDataFrame([("k", 2, "second"), ("k", 1, ""), ("", 1, "empty-key"), ("q", 1, "orphan")],
                                  "key string, o int, attr string")
    first = first_per_key(right, "key", ["o"], ["attr"])
    joined = left_join_first(left, first, "key").select("id", right_wins("attr", F.col("attr")))
    assert sorted(tuple(r) for r in joined.collect()) == [(1, ""), (2, ""), (3, "empty-key"), (4, "keep")]


def test_right_null_value_still_wins(spark):
    left = spark.createDataFrame([(1, "k", "left")], "id int, key string, attr string")
    right = spark.createDataFrame([("k", None)], "key string, attr string")
    joined = left_join_first(left, right, "key").select(right_wins("attr", F.col("attr")))
    assert joined.collect()[0][0] is None


def test_cogroup_lists_both_sides(spark):
    a = spark.createDataFrame([("k", 3), ("k", 1), ("a", 2)], "key string, v long")
    b = spark.createDataFrame([("k", 9), ("b", 4)], "key string, v long")
    out = {r.key: (r.a, r.b) for r in cogroup({"a": a, "b": b}, "key", "v").collect()}
    assert out == {"k": ([1, 3], [9]), "a": ([2], []), "b": ([], [4])}


def golden_inputs(spark):
    # People, addresses and phone numbers made up for the test: a profile without an identity line,
    # a repeated id, an address with a long last label and one with a space.
    identity = landed(spark, {"landing/identity/2026/03/01/a.csv": [
        IDENTITY_HEADER,
        "wren007,Ilse,Okoro,i-okoro@post.example.net,7.25,north",
        "lark300,Tomas,,tomas@home page.test,0,south",
        "finch52,Mei,Varga,varga@reading.library,18,",
        "wren007,Noor,Okoro,noor@post.example.net,,west",
        "crow881,Udo,Lind,udo.lind@works.example.org,310,east",
    ]})
    profiles = landed(spark, {"landing/profile/2026/03/01/b.csv": [
        PROFILE_HEADER,
        "heron11,0,basic,2026-02-09,0,tram,+1 212-555-0141",
        "wren007,1,Trial,8/30/2025,1,ferry,+1 303-555-0160",
        "finch52,0,basic,,0,foot,+1 404-555-0172",
        "wren007,0,basic,9/1/2025,0,bike,+1 303-555-0199",
    ]}, first_id=5000)
    return identity, profiles


def test_golden_join(spark):
    identity, profiles = golden_inputs(spark)
    rows = sorted(tuple(r) for r in joined_records(identity, profiles).drop("line_id").collect())
    assert [row[:6] for row in rows] == [
        ("crow881", "Udo", "Lind", "udo.lind@works.example.org", "310", "east"),
        ("wren007", "Ilse", "Okoro", "i-okoro@post.example.net", "7.25", "ferry"),
        ("wren007", "Noor", "Okoro", "noor@post.example.net", "", "ferry"),
    ]
    profile = ("1", "Trial", "8/30/2025", "1", "+1 303-555-0160")
    assert [row[6:] for row in rows] == [(None,) * 5, profile, profile]


def test_first_profile_by_arrival_not_by_name(spark):
    profiles = landed(spark, {
        "landing/profile/2026/03/02/late.csv": [PROFILE_HEADER, "k1,1,late,1/1/2020,0,x,+1"],
        "landing/profile/2026/03/01/early.csv": [PROFILE_HEADER, "k1,0,early,1/1/2020,0,y,+2", "k1,0,early2,,,z,+3"],
    }, landed_minutes={"landing/profile/2026/03/02/late.csv": 0, "landing/profile/2026/03/01/early.csv": 5})
    first = {r.myid: r.tier for r in first_profiles(profiles).collect()}
    assert first == {"k1": "late"}


def test_unmatched_line_keeps_own_attr(spark):
    identity = landed(spark, {"f.csv": [IDENTITY_HEADER, "zz,A,B,a@b.co,1,own"]})
    profiles = landed(spark, {"g.csv": [PROFILE_HEADER]}, first_id=50)
    row = join_first_profile(valid_identity_lines(identity), first_profiles(profiles)).collect()[0]
    assert (row.attr1, row.sex, row.attr2) == ("own", None, None)


def test_result_independent_of_partitioning(spark):
    identity, profiles = golden_inputs(spark)
    a = sorted(tuple(r) for r in joined_records(identity.repartition(1), profiles.repartition(1)).collect())
    b = sorted(tuple(r) for r in joined_records(identity.repartition(7), profiles.repartition(5)).collect())
    assert a == b


def test_salted_join_equals_plain_join(spark):
    # One key holds a third of the left rows; force it to be salted.
    left = spark.createDataFrame([(i, "hot" if i % 3 == 0 else f"k{i % 7}") for i in range(300)] + [(999, None)],
                                 "line_id long, key string")
    right = spark.createDataFrame([("hot", "H"), ("k1", "one"), ("k5", None)], "key string, v string")
    hot = hot_keys(left, "key", share=0.05)
    assert {r.key for r in hot.collect()} >= {"hot"}
    salted = left_join_first(left, right, "key", spread_by="line_id", hot=hot).select("line_id", right_wins("v"))
    plain = left_join_first(left, right, "key").select("line_id", right_wins("v"))
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    assert salted.count() == left.count()
    inner = left_join_first(left, right, "key", spread_by="line_id", hot=hot, how="inner")
    assert inner.count() == left.filter("key in ('hot', 'k1', 'k5')").count()


def test_salted_join_spreads_hot_key_over_tasks(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        left = spark.createDataFrame([(i, "hot") for i in range(400)], "line_id long, key string").repartition(1)
        right = spark.createDataFrame([("hot", "H")], "key string, v string")
        joined = left_join_first(left, right, "key", spread_by="line_id", hot=hot_keys(left, "key", share=0.05))
        per_task = [n for n in joined.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(per_task) == 400 and max(per_task) < 400


def test_hot_key_table_is_bounded_by_partitions(spark):
    # Many equally heavy keys: none may exceed one partition's share, so at
    # most spark.sql.shuffle.partitions keys can ever be broadcast.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.range(0, 5000).selectExpr("id as line_id", "cast(id % 50 as string) as key")
    assert hot_keys(df, "key").count() <= partitions
    skewed = df.selectExpr("line_id", "case when line_id % 3 = 0 then 'hot' else key end as key")
    hot = {r["key"]: r["__copies"] for r in hot_keys(skewed, "key").collect()}
    assert "hot" in hot and 1 < hot["hot"] <= partitions
