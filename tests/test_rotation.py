"""Keys found and rotated, checked with Python's own HMAC."""

import base64
import hashlib
import hmac
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contactflow.functions.crypto import decrypted
from contactflow.plans import rotation
from contactflow.sources.keys import read_keys
from contactflow.sources.staged import read_protected, read_staged


def key_of(token: str, keys: dict[int, bytes]):
    try:
        raw = base64.b64decode(token, altchars=b"-_", validate=True)
    except ValueError:
        return None
    return next((i for i, k in sorted(keys.items()) if len(raw) >= 57 and raw[0] == 0x80 and hmac.new(k[:16], raw[:-32], hashlib.sha256).digest() == raw[-32:]), None)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_usage_counts_each_token_under_its_key(spark, tables):
    keys = {r.key_id: base64.urlsafe_b64decode(r.key_b64) for r in read_keys(spark, tables).collect()}
    tokens = {(name, r.rec_id): (r.run_id, key_of(r.token, keys)) for name, records in
              (("s", read_staged(spark, tables)), ("p", read_protected(spark, tables))) for r in rotation.staged_tokens(records).collect()}
    counts, runs = Counter(k for _, k in tokens.values()), Counter(k for _, k in {*tokens.values()})
    found = {r.key_id: (r.tokens, r.runs) for r in rotation.token_key_usage(spark, tables).collect()}
    assert found == {k: (counts[k], runs[k]) for k in [*keys, None]} and counts[None] and len(counts) > 3


def test_rotated_records_differ_in_their_tokens_alone_and_rotating_again_changes_nothing(spark, tables, workdir):
    records, keys = read_protected(spark, tables), read_keys(spark, tables)
    secrets = {r.key_id: base64.urlsafe_b64decode(r.key_b64) for r in keys.collect()}
    current = keys.filter("retired_at is null").first().key_id
    paths = rotation.run_rotation({"records": records}, keys, os.path.join(workdir, "a"))
    before, after = ({r.rec_id: r.line for r in t.collect()} for t in (records, spark.read.parquet(paths["records"])))
    tokens = {r.rec_id: r for r in spark.read.parquet(paths["records-tokens"]).collect()}
    old = {r.rec_id: r.token for r in rotation.staged_tokens(records).collect()}
    assert tokens.keys() == old.keys()
    for rec_id, row in tokens.items():
        assert row.old_key_id == key_of(old[rec_id], secrets)
        if row.old_key_id is None:
            assert row.email_token is None and rec_id not in after
        else:
            assert key_of(row.email_token, secrets) == current and (row.email_token == old[rec_id]) == (row.old_key_id == current)
            assert after[rec_id] == before[rec_id].replace(old[rec_id], row.email_token)
    assert all(after[i] == before[i] for i in after.keys() - tokens.keys())
    aside = {r.rec_id for kind in ("-unverified", "-unreadable") for r in spark.read.json(paths["records" + kind]).collect()}
    assert aside == before.keys() - after.keys()

    again = rotation.run_rotation({"records": spark.read.parquet(paths["records"])}, keys, os.path.join(workdir, "b"))
    assert {r.rec_id: r.line for r in spark.read.parquet(again["records"]).collect()} == after


def test_the_address_stays_the_same(spark, tables):
    keys = read_keys(spark, tables)
    ring = keys.selectExpr("key_id as k", "substring(unbase64(translate(key_b64, '-_', '+/')), 17, 16) as enc")
    new = keys.filter("retired_at is null").selectExpr("substring(unbase64(translate(key_b64, '-_', '+/')), 17, 16) as new_enc")
    rows = rotation.rotated_tokens(read_protected(spark, tables), keys).join(ring, F.col("k") == F.col("old_key_id")).crossJoin(new)
    pairs = rows.select(decrypted(rows.token, rows.enc).alias("was"), decrypted(rows.email_token, rows.new_enc).alias("now")).collect()
    assert pairs and all(p.was == p.now and re.fullmatch("[^@]+@[^@]+", p.now) for p in pairs)


def test_keys_stay_out_of_plans(spark, tables):
    plans = rotation.key_usage([read_protected(spark, tables)], read_keys(spark, tables))._jdf.queryExecution().toString()
    for row in read_keys(spark, tables).collect():
        raw = base64.urlsafe_b64decode(row.key_b64)
        assert row.key_b64 not in plans and raw[:16].hex().upper() not in plans and raw[16:].hex().upper() not in plans
