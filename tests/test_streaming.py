"""Streaming jobs on small landing folders built by the tests, with restarts."""

import os


from contactflow.plans.export import first_profiles
from contactflow.plans.lines import validation
from contactflow.streaming import jobs as SJ
from contactflow.streaming.sources import landed_stream, use_rocksdb_state
from tests.helpers import IDENTITY_HEADER, PROFILE_HEADER, landed


def identity_batches(spark):
    # Invented lines, made up for the test.  Batch 2 re-delivers a.csv and
    # brings a late file with an earlier batch date.
    a = {"landing/identity/2026/03/01/a.csv": [IDENTITY_HEADER, "k1,A,B,a@b.co,1,x", "", "k2,C,D,bad mail,2,y",
                                                "k3,E,F,e@f.org,3,z"]}
    b = {"landing/identity/2026/02/20/late.csv": [IDENTITY_HEADER, "k3,G,H,g@h.net,4,w"]}
    first = landed(spark, a, first_id=100)
    second = landed(spark, a, first_id=100).unionByName(landed(spark, b, first_id=200, landed_minutes={
        "landing/identity/2026/02/20/late.csv": 60 * 24 * 20}))
    return first, second


def profile_batches(spark):
    # The k3 profile lands after its identity line; a later-landing file then
    # brings another k3 profile that must not replace it.
    first = landed(spark, {"landing/profile/2026/03/01/p.csv": [PROFILE_HEADER, "k1,0,gold,1/1/2020,1,p1,+1 1"]},
                   first_id=500)
    second = landed(spark, {"landing/profile/2026/03/02/q.csv": [PROFILE_HEADER, "k3,1,red,2/2/2020,0,p3,+1 3"],
                            "landing/profile/2026/03/03/r.csv": [PROFILE_HEADER, "k3,0,blue,3/3/2020,0,p4,+1 4"]},
                    first_id=600, landed_minutes={"landing/profile/2026/03/02/q.csv": 10,
                                                  "landing/profile/2026/03/03/r.csv": 20})
    return first, second


def run_twice(spark, root, batches_by_source, start):
    use_rocksdb_state(spark)
    landings = {name: os.path.join(root, f"landing-{name}") for name in batches_by_source}
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    for step in range(2):
        for name, batches in batches_by_source.items():
            batches[step].write.parquet(os.path.join(landings[name], f"batch-{step}"))
        streams = {name: landed_stream(spark, os.path.join(path, "*")) for name, path in landings.items()}
        query = start(streams, out, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    return out


def all_rows(batches):
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def test_validate_stream_equals_batch(spark, workdir):
    batches = identity_batches(spark)
    out = run_twice(spark, workdir, {"identity": batches},
                    lambda s, o, c: SJ.start_validate_identity(s["identity"], o, c))
    got = sorted(tuple(r) for r in SJ.read_validated(spark, out).collect())
    assert got == sorted(tuple(r) for r in validation(all_rows(batches)).collect())
    assert len(got) == 4


def test_dedup_stream_lands_each_line_once(spark, workdir):
    batches = identity_batches(spark)
    out = run_twice(spark, workdir, {"identity": batches},
                    lambda s, o, c: SJ.start_dedup_landed(s["identity"], o, c))
    assert SJ.read_landed_once(spark, out).count() == all_rows(batches).select("line_id").distinct().count()


def test_daily_counts_update_past_dates(spark, workdir):
    batches = identity_batches(spark)
    out = run_twice(spark, workdir, {"identity": batches},
                    lambda s, o, c: SJ.start_daily_batch_counts(s["identity"], o, c))
    got = {str(r.batch_date): (r.valid_lines, r.invalid_lines) for r in SJ.read_daily_batch_counts(spark, out).collect()}
    assert got == {"2026-03-01": (2, 1), "2026-02-20": (1, 0)}


def test_first_profile_stream_keeps_earliest(spark, workdir):
    batches = profile_batches(spark)
    out = run_twice(spark, workdir, {"profile": batches},
                    lambda s, o, c: SJ.start_first_profile_per_id(s["profile"], o, c))
    got = sorted(tuple(r) for r in SJ.read_first_profile_per_id(spark, out).collect())
    assert got == sorted(tuple(r) for r in first_profiles(all_rows(batches)).collect())


def late_originals(spark):
    """The second batch brings lines that landed 20 days before those of the first, and copies of both."""
    first, second = identity_batches(spark)
    late = second.filter("line_id >= 200")
    return late, second.unionByName(first)


def test_bounded_state_dedup_drops_late_copies(spark, workdir):
    for at, batches in enumerate([identity_batches(spark), late_originals(spark)]):
        out = run_twice(spark, os.path.join(workdir, str(at)), {"identity": batches},
                        lambda s, o, c: SJ.start_dedup_landed(s["identity"], o, c, bounded_state=True))
        landed = SJ.read_landed_once(spark, out)
        assert landed.count() == landed.select("line_id").distinct().count() == \
            all_rows(batches).select("line_id").distinct().count()


def test_bounded_state_validation_keeps_late_originals(spark, workdir):
    batches = late_originals(spark)
    out = run_twice(spark, workdir, {"identity": batches},
                    lambda s, o, c: SJ.start_validate_identity(s["identity"], o, c, bounded_state=True))
    assert sorted(map(tuple, SJ.read_validated(spark, out).collect())) == sorted(map(tuple, validation(all_rows(batches)).collect()))
