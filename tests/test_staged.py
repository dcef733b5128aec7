"""Staged record parsing against a brute-force Python decoder."""

import ast
import json
import os

import pytest
from pyspark.sql import functions as F

from contactflow.operators.shape import CONTACT_COLUMNS
from contactflow.plans import staged as S
from contactflow.plans.diagnostics import path_batch_date
from contactflow.plans.export import JOINED_COLUMNS
from contactflow.streaming.jobs import batch_date


def decode(line: str):
    """Independent decoder: JSON, else a Python-2 dict literal with UTF-8 byte escapes."""
    text = line.strip()
    if not (text.startswith("{") and text.endswith("}")):
        return None
    try:
        value = json.loads(text)
    except ValueError:
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return None
        if not isinstance(value, dict):
            return None
        fixed = {}
        for k, v in value.items():
            if isinstance(v, str) and "\\x" in line and all(ord(c) < 256 for c in v):
                try:
                    v = v.encode("latin-1").decode("utf-8")
                except UnicodeDecodeError:
                    pass
            fixed[k] = v
        value = fixed
    return value if isinstance(value, dict) else None


def expected_joined(spark, tables):
    staged = spark.read.parquet(os.path.join(tables, "staged_records.parquet"))
    rows = {r.rec_id: r for r in staged.filter("stage = 'joined'").collect()}
    out = []
    for rec_id, r in rows.items():
        rec = decode(r.line)
        if rec is not None:
            out.append((rec_id, r.run_id, *[rec.get(k) for k in JOINED_COLUMNS]))
    return sorted(out, key=lambda t: t[0])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parse_staged_joined_matches_decoder(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = sorted((tuple(r) for r in S.parse_staged_joined(spark, tables).collect()), key=lambda t: t[0])
    assert got == expected_joined(spark, tables)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarantine_is_the_complement(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    staged = spark.read.parquet(os.path.join(tables, "staged_records.parquet"))
    bad = {r.rec_id for r in staged.collect() if decode(r.line) is None}
    assert {r.rec_id for r in S.quarantine_staged_lines(spark, tables).collect()} == bad


def test_edge_lines(spark):
    # Invented records, made up for the test: apostrophes, byte escapes,
    # an escaped backslash before 'x', JSON with a list, and a cut line.
    lines = [
        (1, "{'name': \"O'Brien\", 'myid': 'a1'}"),
        (2, "{'name': 'Jos\\xc3\\xa9', 'myid': 'a2'}"),
        (3, "{'name': 'back\\\\x41slash', 'myid': 'a3'}"),
        (4, '{"name": "Luñsa", "myid": "a4"}'),
        (5, "{'name': 'cut', 'myid': 'a"),
        (6, "{'name': 'q\\'s', 'myid': 'a6'}"),
        (7, ""),
        (8, "{'myid': 'a'}{'myid': 'b'}"),
        (9, "{'myid': 'a'} junk}"),
        (10, "{'myid': 5}"),
        (11, "{'name': 'Zoé', 'lastname': 'Mu\\xc3\\xb1o', 'myid': 'b1'}"),
        (12, "{'name': '" + "\\xc3\\xa9{}" * 5000 + "', 'myid': 'b2'}"),
    ]
    df = spark.createDataFrame([(i, "run-1", "joined", "Data-00000-of-00001.json", i, None, t) for i, t in lines],
                               "rec_id long, run_id string, stage string, shard string, line_no long, "
                               "written_at timestamp, line string")
    got = {r.rec_id: r.name for r in S.joined_from_staged(df).collect()}
    assert got == {1: "O'Brien", 2: "José", 3: "back\\x41slash", 4: "Luñsa", 6: "q's", 11: "Zoé", 12: "é{}" * 5000}
    assert {r.rec_id for r in S.unreadable(df).collect()} == {5, 7, 8, 9, 10}


def test_contacts_csv_rows_normalize_phone_lists(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = S.contacts_csv_from_staged(spark, tables).collect()
    assert rows and all(r.rec_id is not None for r in rows)
    nested = [r.phone_numbers for r in rows if r.phone_numbers and r.phone_numbers.startswith("[")]
    for cell in nested:
        items = json.loads(cell)
        assert all(list(item) == ["phone_number", "phone_type"] for item in items)
        assert " " not in cell.replace("+1 ", "").split('"phone_number":"')[0]


def test_resume_is_union_of_stages(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    resumed = {r.rec_id for r in S.resume_stopped_runs(spark, tables).collect()}
    joined = {r.rec_id for r in S.contacts_from_staged_joined(spark, tables).collect()}
    contacts = {r.rec_id for r in S.contacts_csv_from_staged(spark, tables).collect()}
    assert resumed == joined | contacts and not joined & contacts


def test_protected_contacts_from_staged(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = S.protected_contacts_from_staged_joined(spark, tables).collect()
    assert rows
    for r in rows:
        assert r.gender in ("M", "F", None)
        assert len(r.phone_numbers) == 1 and r.phone_numbers[0].phone_type == "mobile"
        assert (r.state, r.locale, r.external_id) == (" ", "    ", "   ")
    assert list(rows[0].asDict())[2:] == CONTACT_COLUMNS


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_run_status_matches_brute_force(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = spark.read.parquet(os.path.join(tables, "staged_records.parquet")).collect()
    runs = {}
    for r in rows:
        run = runs.setdefault(r.run_id, {"stages": set(), "lines": {}, "copies": {}})
        run["stages"].add(r.stage)
        run["lines"][r.rec_id] = (r.stage, r.shard, decode(r.line) is not None)
        key = (r.stage, r.shard, r.rec_id)
        run["copies"][key] = run["copies"].get(key, 0) + 1
    expected = {}
    for run_id, run in runs.items():
        shards = {(st, sh) for st, sh, _ in run["lines"].values()}
        records = sum(ok for _, _, ok in run["lines"].values())
        rewritten = {(st, sh) for (st, sh, _), n in run["copies"].items() if n > 1}
        expected[run_id] = (",".join(sorted(run["stages"])), len(shards), records,
                            len(run["lines"]) - records, len(rewritten))
    got = {r.run_id: tuple(r)[1:] for r in S.staged_run_status(spark, tables).collect()}
    assert got == expected


def staged_by_stage(spark, tables, stage):
    staged = spark.read.parquet(os.path.join(tables, "staged_records.parquet"))
    rows = {r.rec_id: r for r in staged.filter(f"stage = '{stage}'").collect()}
    return [(rec_id, r.run_id, decode(r.line)) for rec_id, r in rows.items() if decode(r.line) is not None]


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: t[0])


PLACEHOLDERS = ["external_id", "external_id_type", "locale", "ip", "dob", "address", "city", "state", "zip",
                "country", "referral", "custom_1", "custom_2"]
SPACES = {"state": 1, "external_id_type": 2, "city": 2, "referral": 2, "custom_1": 2, "custom_2": 2,
          "external_id": 3, "dob": 3, "address": 3, "zip": 3, "country": 3, "locale": 4, "ip": 4}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stage_queries_match_brute_force(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    joined = staged_by_stage(spark, tables, "joined")

    def flat(rec):
        values = {c: "NONE" for c in PLACEHOLDERS}
        values.update(opted_in="true", email=rec.get("email"), first_name=rec.get("name"),
                      last_name=rec.get("lastname"), gender=rec.get("sex"), phone_numbers=rec.get("attr2"))
        return tuple(values[c] for c in CONTACT_COLUMNS)

    expected = sorted(((i, run, *flat(rec)) for i, run, rec in joined), key=lambda t: t[0])
    assert sorted_rows(S.contacts_from_staged_joined(spark, tables)) == expected

    phones = sorted(((i, run, rec.get("attr2"), "mobile") for i, run, rec in joined), key=lambda t: t[0])
    assert sorted_rows(S.phones_from_staged_joined(spark, tables)) == phones

    def protected(rec):
        values = {c: " " * SPACES[c] for c in PLACEHOLDERS}
        sex = rec.get("sex")
        values.update(opted_in="true", email=rec.get("email"), first_name=rec.get("name"),
                      last_name=rec.get("lastname"), gender=None if sex is None else ("M" if sex == "0" else "F"),
                      phone_numbers=[(rec.get("attr2"), "mobile")])
        return tuple(values[c] for c in CONTACT_COLUMNS)

    got = [(r[0], r[1], *[([tuple(p) for p in v] if isinstance(v, list) else v) for v in r[2:]])
           for r in sorted_rows(S.protected_contacts_from_staged_joined(spark, tables))]
    assert got == sorted(((i, run, *protected(rec)) for i, run, rec in joined), key=lambda t: t[0])

    def csv_cell(value):
        if isinstance(value, list):
            return json.dumps([{"phone_number": p.get("phone_number"), "phone_type": p.get("phone_type")}
                               for p in value], separators=(",", ":"), ensure_ascii=False)
        return value

    contacts = staged_by_stage(spark, tables, "contacts")
    expected_csv = sorted(((i, run, *[csv_cell(rec.get(c)) for c in CONTACT_COLUMNS]) for i, run, rec in contacts),
                          key=lambda t: t[0])
    assert sorted_rows(S.contacts_csv_from_staged(spark, tables)) == expected_csv

    phone_rows = staged_by_stage(spark, tables, "phones")
    expected_phones = sorted(((i, run, rec.get("phone_numbers"), rec.get("phone_type")) for i, run, rec in phone_rows),
                             key=lambda t: t[0])
    assert sorted_rows(S.phones_csv_from_staged(spark, tables)) == expected_phones


def test_impossible_batch_dates_are_null(spark):
    # Made-up paths.
    paths = ["landing/identity/2026/02/28/a.csv", "landing/identity/2026/02/31/b.csv", "elsewhere/c.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "src_file string")
    for parse in (path_batch_date, batch_date):
        assert [str(r[0]) for r in df.select(parse(F.col("src_file"))).collect()] == ["2026-02-28", "None", "None"]
