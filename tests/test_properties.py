"""Properties over random, deliberately dirty landing tables.

The generated lines are made up for the test: ids from a small pool so keys
collide, e-mails assembled from valid and invalid pieces, CRLF endings, blank
and short lines, extra fields, repeated deliveries and files that land late.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from contactflow.plans import diagnostics, export, lines
from tests.oracle import assert_same_rows

IDS = ["k1", "k2", "K1", " k1", "", "0000000", "k3"]
LOCALS = ["a", "a.b", "a-b", "a_b", "A", "a+t", "a..b", ".a", "é", "a b"]
DOMAINS = ["x.co", "x.com", "x-y.org", "x.info", "x", "x.c", "x .com", "x@y.co", "x.co.uk"]
WORDS = ["", "w", " pad ", "O'Neil", "\"q", "José"]

line_kind = st.sampled_from(["identity", "short", "long", "blank", "crlf"])


@st.composite
def identity_line(draw):
    kind = draw(line_kind)
    if kind == "blank":
        return ""
    email = draw(st.sampled_from(LOCALS)) + "@" + draw(st.sampled_from(DOMAINS))
    fields = [draw(st.sampled_from(IDS)), draw(st.sampled_from(WORDS)), draw(st.sampled_from(WORDS)), email,
              draw(st.sampled_from(["49.", "1e3", ""])), draw(st.sampled_from(WORDS))]
    if kind == "short":
        fields = fields[:draw(st.integers(1, 5))]
    if kind == "long":
        fields.append("extra")
    text = ",".join(fields)
    return text + "\r" if kind == "crlf" else text


@st.composite
def profile_line(draw):
    kind = draw(line_kind)
    if kind == "blank":
        return ""
    fields = [draw(st.sampled_from(IDS)), draw(st.sampled_from(["0", "1", "", "00", "M"])),
              draw(st.sampled_from(WORDS)), "1/2/2020", draw(st.sampled_from(["0", "1", ""])),
              draw(st.sampled_from(WORDS)), draw(st.sampled_from(["+1 555-0100", "", "(555) 0101"]))]
    if kind == "short":
        fields = fields[:draw(st.integers(1, 6))]
    if kind == "long":
        fields.append("extra")
    text = ",".join(fields)
    return text + "\r" if kind == "crlf" else text


@st.composite
def landing(draw, line, header, kind):
    files = draw(st.lists(st.lists(line(), max_size=6), min_size=1, max_size=4))
    rows, next_id = [], draw(st.integers(0, 10)) * 1000
    base = dt.datetime(2026, 3, 1)
    for i, body in enumerate(files):
        name = f"landing/{kind}/2026/03/0{i + 1}/f{i}.csv"
        when = base + dt.timedelta(hours=draw(st.integers(0, 3)))
        copies = draw(st.integers(1, 2))
        for no, text in enumerate([header] + body):
            rows.extend([(next_id, name, no, when, text)] * copies)
            next_id += 1
    return rows


def write_table(folder, name, rows):
    table = pa.table({
        "line_id": pa.array([r[0] for r in rows], pa.int64()),
        "src_file": pa.array([r[1] for r in rows], pa.string()),
        "line_no": pa.array([r[2] for r in rows], pa.int64()),
        "landed_at": pa.array([r[3] for r in rows], pa.timestamp("us")),
        "line": pa.array([r[4] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(landing(identity_line, "id,first_name,last_name,email,engagement,attr1", "identity"),
       landing(profile_line, "id,sex,tier,lastcontact,pets,attr1,attr2", "profile"))
def test_export_and_reconciliation_match_sql(spark, identity_rows, profile_rows):
    folder = tempfile.mkdtemp(prefix="contactflow-prop-")
    write_table(folder, "identity_lines", identity_rows)
    write_table(folder, "profile_lines", profile_rows)
    for query, sql in [(export.join_stage, export.JOINED_RECORDS_SQL),
                       (diagnostics.join_match_summary, diagnostics.MATCH_SUMMARY_SQL),
                       (lines.validate_identity_stage, lines.VALIDATION_SQL),
                       (diagnostics.shadowed_profile_lines, diagnostics.SHADOWED_PROFILES_SQL)]:
        assert_same_rows(query(spark, folder), folder, sql)
    # Every non-blank data line lands in exactly one of the two outputs, and the
    # export has one row per valid line.
    checked = lines.validate_identity_stage(spark, folder)
    valid = checked.filter("is_valid").count()
    assert export.export_flat(spark, folder).count() == valid
