import os

import pytest

from contactflow.operators.shape import PROTECTED
from contactflow.plans import jobs, refresh
from contactflow.plans.refresh import current_export, published_exports, refresh_export, replaced_exports
from tests.helpers import IDENTITY_HEADER, PROFILE_HEADER, landed
from tests.test_jobs import part_lines

# People made up for the tests.
PEOPLE = ["k1,Ada,North,ada@b.co,1,x", "k2,Bo,East,bo@b.co,1,x", "k3,Cy,West,cy@b.co,1,x"]


def inputs(spark, people, profiles):
    return (landed(spark, {"a.csv": [IDENTITY_HEADER, *people]}, copies={"a.csv": 2}),
            landed(spark, {"b.csv": [PROFILE_HEADER, *profiles]}, first_id=5000))


def changes(spark, result):
    rows = spark.read.schema("first_name string, change string, gender string").json(result.paths["changes"]).collect()
    return sorted((r.first_name, r.change, r.gender) for r in rows)


def test_a_second_export_replaces_the_first_and_lists_changes(spark, workdir):
    first = refresh_export(spark, *inputs(spark, PEOPLE[:2], ["k1,0,t,d,1,a,+1"]), workdir)
    assert changes(spark, first) == [("Ada", "added", "0"), ("Bo", "added", None)]
    # Bo gets a profile whose values are empty, which is a change from none at all.
    second = refresh_export(spark, *inputs(spark, PEOPLE, ["k1,0,t,d,1,a,+1", "k2,,t,d,1,a,"]), workdir)
    assert changes(spark, second) == [("Bo", "changed", ""), ("Cy", "added", None)]
    assert current_export(spark, workdir) == second.out_dir
    assert len(part_lines(second.paths["valid"])) == 3
    assert [os.path.join(workdir, r.folder) for r in replaced_exports(spark, workdir).collect()] == [first.out_dir]
    assert changes(spark, refresh_export(spark, *inputs(spark, PEOPLE, ["k1,0,t,d,1,a,+1", "k2,,t,d,1,a,"]), workdir)) == []


def test_an_export_that_stopped_midway_is_never_current(spark, workdir, monkeypatch):
    first = refresh_export(spark, *inputs(spark, PEOPLE[:1], []), workdir)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(jobs, "write_shaped", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh_export(spark, *inputs(spark, PEOPLE[:2], []), workdir)
    assert current_export(spark, workdir) == first.out_dir
    after = refresh_export(spark, *inputs(spark, PEOPLE, []), workdir)
    assert [name for name, *_ in changes(spark, after)] == ["Bo", "Cy"] and current_export(spark, workdir) == after.out_dir
    assert published_exports(spark, workdir).count() == 2


def test_new_tokens_are_no_change(spark, workdir):
    # A key made up for the test (bytes 0..31).
    keys = spark.createDataFrame([(1, "AAECAwQFBgcICQoLDA0ODxAREhMUFRYXGBkaGxwdHh8=", None, None)],
                                 "key_id long, key_b64 string, created_at timestamp, retired_at timestamp")
    refresh_export(spark, *inputs(spark, PEOPLE[:2], ["k1,0,t,d,1,a,+1"]), workdir, PROTECTED, keys)
    again = refresh_export(spark, *inputs(spark, PEOPLE, ["k1,1,t,d,1,a,+1"]), workdir, PROTECTED, keys)
    assert changes(spark, again) == [("Ada", "changed", "F"), ("Cy", "added", None)]


def test_root_without_exports(spark, workdir):
    assert refresh.current_export(spark, workdir) is None and replaced_exports(spark, workdir).count() == 0
