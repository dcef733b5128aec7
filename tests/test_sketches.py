"""Approximate queries against exact answers computed by DuckDB."""

import os

import pytest

from contactflow.plans import sketches as S
from contactflow.plans.sql_common import LINES_PRELUDE, PROFILE_COUNTS_CTE
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_distinct_estimates_within_two_percent(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    con = duck(tables)
    exact_emails = con.execute(LINES_PRELUDE + "SELECT count(DISTINCT f[4]) FROM idv WHERE is_valid").fetchone()[0]
    got = S.approx_distinct_valid_emails(spark, tables).collect()[0].distinct_emails
    assert abs(got - exact_emails) <= 0.02 * exact_emails
    exact = dict(con.execute(LINES_PRELUDE + """
        SELECT 'identity', count(DISTINCT f[1]) FROM idv WHERE is_valid
        UNION ALL SELECT 'profile', count(DISTINCT f[1]) FROM pru""").fetchall())
    for row in S.approx_distinct_ids(spark, tables).collect():
        assert abs(row.distinct_ids - exact[row.source]) <= 0.02 * exact[row.source]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    counts = [n for (n,) in duck(tables).execute(LINES_PRELUDE + PROFILE_COUNTS_CTE + " SELECT n FROM pcount").fetchall()]
    total = len(counts)
    rows = S.approx_profiles_per_id_quantiles(spark, tables).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99, 1.0]
    for r in rows:
        v = r.lines_per_id
        if r.q == 1.0:
            assert v == max(counts)
        else:
            assert sum(n <= v for n in counts) >= (r.q - 0.01) * total
            assert sum(n < v for n in counts) <= (r.q + 0.01) * total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_ids(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    counts = dict(duck(tables).execute(LINES_PRELUDE + PROFILE_COUNTS_CTE + " SELECT myid, n FROM pcount").fetchall())
    total = sum(counts.values())
    got = {r.myid: r.lines for r in S.approx_heavy_profile_ids(spark, tables).collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert not {k for k, n in counts.items() if n < 0.009 * total} & set(got)
    assert all(abs(got[k] - counts[k]) <= 0.001 * total for k in got)
