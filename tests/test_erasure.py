"""Erased rows, checked with a plain Python version of the rules."""

import base64
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from contactflow.functions.crypto import fernet_token, with_cipher_key
from contactflow.plans import erasure
from contactflow.plans.rotation import rotated_tokens
from contactflow.sources.keys import read_keys

LANDED = "line_id bigint, src_file string, line_no bigint, landed_at timestamp_ntz, line string"
STAGED = "rec_id bigint, run_id string, stage string, shard string, line_no bigint, written_at timestamp_ntz, line string"


def landed(spark, *lines):
    return spark.createDataFrame([(i, "f.csv", i, None, line) for i, line in enumerate(lines)], LANDED)


def staged(spark, *rows):
    return spark.createDataFrame([(i, run, stage, "s", i, None, line if isinstance(line, str) else json.dumps(line))
                                  for i, (run, stage, line) in enumerate(rows)], STAGED)


def erased(spark, paths):
    return sorted(tuple(r) for r in spark.read.parquet(paths["erased"]).select("source", "row_id").collect())


def test_people_are_found_by_address_id_and_number(spark, workdir, sf_small):
    keys = read_keys(spark, sf_small)
    keyed, key = with_cipher_key(spark.range(1), keys, keys.agg(F.min("key_id")).first()[0])
    token = keyed.select(fernet_token(F.lit("Ann@Example.com"), key)).first()[0]
    # All people, addresses and numbers here are made up for the test.
    tables = {
        "identity_lines": landed(spark, "id,first_name,last_name,email,engagement,attr1", "a1,Ann,A, ANN@example.com ,1,\r", "b2,Bo,B,bo@gone.org,1,",
                                 "b2,Other,B,other@example.com,1,", ",No,Id,x@Gone.org,1,", "c3,Shifted,\"A, Jr.\",c@x.org,1,ann@example.com", "d4,Dan,D,dan@example.com,1,", None),
        "profile_lines": landed(spark, "id,sex", "a1,0", "A1,0", "b2,1", ",1", "c3,1\r", "d4,0", None),
        "staged_records": staged(
            spark, ("r1", "contacts", {"email": "ann@example.com", "phone_numbers": "1"}), ("r1", "contacts", {"email": "ann@example.com", "phone_numbers": "2"}),
            ("r1", "contacts", {"email": "dan@example.com", "phone_numbers": "2"}), ("r1", "phones", {"phone_numbers": "1"}), ("r1", "phones", {"phone_numbers": "2"}),
            ("r2", "phones", {"phone_numbers": "1"}), ("r2", "joined", {"email": None}), ("r2", "joined", "{'email': 'ann@exam")),
        "protected_records": staged(
            spark, ("p1", "contacts", {"email": token, "phone_numbers": [{"phone_type": "mobile", "phone_number": "3"}]}), ("p1", "phones", {"phone_numbers": "3"}),
            ("p1", "joined", {"email": token[:-8] + "AAAAAAA="})),
    }
    paths = erasure.run_erasure(tables, keys, os.path.join(workdir, "a"), ["ann@EXAMPLE.com", "@gone.org"])
    assert erased(spark, paths) == sorted([
        *(("identity_lines", i) for i in (1, 2, 4, 5)), ("profile_lines", 1), ("profile_lines", 5),
        *(("staged_records", i) for i in (0, 1, 3)), ("protected_records", 0), ("protected_records", 1)])
    unchecked = spark.read.parquet(paths["unchecked"]).collect()
    assert sorted((r.source, r.rec_id, r.reason) for r in unchecked) == [
        ("protected_records", 2, "no key reads the token"), ("staged_records", 7, "unreadable line")]
    with pytest.raises(ValueError):
        erasure.run_erasure(tables, keys, os.path.join(workdir, "b"), [" "])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_written_again_lack_the_rows_and_erasing_again_finds_nothing(spark, data_root, workdir, folder):
    place = os.path.join(data_root, folder)
    tables, keys = erasure.read_personal_tables(spark, place), read_keys(spark, place)
    paths = erasure.run_erasure(tables, keys, os.path.join(workdir, "a"))
    gone = defaultdict(set)
    for source, row_id in erased(spark, paths):
        gone[source].add(row_id)
    texts = {r.line_id: (r.line or "").removesuffix("\r").split(",") for r in tables["identity_lines"].collect()}
    own = {i for i, fields in texts.items() if any(f.strip(" ").lower().endswith(erasure.REQUESTS[0]) for f in fields)}
    ids = {texts[i][0] for i in own} - {texts[i][0] for i in texts.keys() - own} - {""}
    assert gone["identity_lines"] == own and own
    assert gone["profile_lines"] == {r.line_id for r in tables["profile_lines"].collect() if (r.line or "").removesuffix("\r").split(",")[0] in ids}
    assert gone["staged_records"] and gone["protected_records"]
    left = {name: spark.read.parquet(paths[name]) for name in tables}
    for name, rows in left.items():
        row_id = rows.columns[0]
        kept = tables[name].filter(~F.coalesce(F.col(row_id).isin(list(gone[name])), F.lit(False)))
        assert rows.columns == tables[name].columns and rows.exceptAll(kept).isEmpty() and kept.exceptAll(rows).isEmpty()
    assert erased(spark, erasure.run_erasure(left, keys, os.path.join(workdir, "b"))) == []


def test_a_rotated_token_is_still_found(spark, sf_small):
    tables, keys = erasure.read_personal_tables(spark, sf_small), read_keys(spark, sf_small)
    records = tables["protected_records"]
    before = erasure.records_to_erase(records, keys, erasure.REQUESTS, "r")
    fresh = rotated_tokens(records, keys).filter("email_token is not null").select(
        "rec_id", "run_id", F.lit("joined").alias("stage"), F.to_json(F.struct(F.col("email_token").alias("email"))).alias("line"))
    after = erasure.records_to_erase(fresh, keys, erasure.REQUESTS, "r")
    tokens = {r.rec_id for r in fresh.select("rec_id").collect()}
    assert {r.row_id for r in after.collect()} == {r.row_id for r in before.collect()} & tokens != set()


def test_keys_stay_out_of_plans(spark, sf_small):
    keys = read_keys(spark, sf_small)
    plan = erasure.records_to_erase(erasure.read_personal_tables(spark, sf_small)["protected_records"], keys, erasure.REQUESTS, "r")._jdf.queryExecution().toString()
    for row in keys.collect():
        raw = base64.urlsafe_b64decode(row.key_b64)
        assert row.key_b64 not in plan and raw[:16].hex().upper() not in plan and raw[16:].hex().upper() not in plan
