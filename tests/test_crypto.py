import base64
import hashlib
import hmac
import os
import shutil
import subprocess

import pytest
from pyspark.sql import functions as F

from contactflow.functions.crypto import drop_cipher_key, fernet_token, with_cipher_key
from contactflow.plans import protect as P
from contactflow.plans.export import export_flat
from tests.oracle import assert_same_rows

# The published test vector of the Fernet specification.
SPEC_TOKEN = ("gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA==")
SPEC_SECRET = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TEXT = "hello"
# A key made up for the tests.
TEST_SECRET = base64.urlsafe_b64encode(bytes(range(32))).decode()


def keys_table(spark, secret=TEST_SECRET, key_id=1):
    return spark.createDataFrame([(key_id, secret, None, None)],
                                 "key_id long, key_b64 string, created_at timestamp, retired_at timestamp")


def test_spec_vector_verifies_and_decrypts(spark):
    tokens = spark.createDataFrame([(1, SPEC_TOKEN)], "line_id long, email_token string")
    row = P.verified_tokens(tokens, keys_table(spark, SPEC_SECRET)).collect()[0]
    assert (row.mac_ok, row.email) == (True, SPEC_TEXT)


def test_altered_token_fails(spark):
    raw = bytearray(base64.urlsafe_b64decode(SPEC_TOKEN))
    variants = []
    for pos in (0, 5, 20, 40, len(raw) - 1):
        changed = bytearray(raw)
        changed[pos] ^= 0x01
        variants.append(base64.urlsafe_b64encode(bytes(changed)).decode())
    variants += ["not a token", "", SPEC_TOKEN[:-8]]
    tokens = spark.createDataFrame(list(enumerate(variants)), "line_id long, email_token string")
    rows = P.verified_tokens(tokens, keys_table(spark, SPEC_SECRET)).collect()
    assert all(r.mac_ok is False and r.email is None for r in rows)


def make_tokens(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "line_id long, email string")
    df, key = with_cipher_key(df, keys_table(spark))
    return drop_cipher_key(df.withColumn("email_token", fernet_token(F.col("email"), key)))


@pytest.mark.parametrize("elimination", ["true", "false"])
def test_tokens_verify_with_independent_hmac(spark, elimination):
    spark.conf.set("spark.sql.subexpressionElimination.enabled", elimination)
    try:
        values = ["a@b.co", "a@b.co", "dorjör@x.example.net", "x" * 300]
        rows = make_tokens(spark, values).collect()
    finally:
        spark.conf.unset("spark.sql.subexpressionElimination.enabled")
    key = base64.urlsafe_b64decode(TEST_SECRET)
    tokens = [r.email_token for r in rows]
    assert tokens[0] != tokens[1]
    for r in rows:
        raw = base64.urlsafe_b64decode(r.email_token)
        assert raw[0] == 0x80
        assert hmac.compare_digest(hmac.new(key[:16], raw[:-32], hashlib.sha256).digest(), raw[-32:])
        assert len(r.email_token) == 4 * ((len(raw) + 2) // 3)
        if shutil.which("openssl"):
            clear = subprocess.run(["openssl", "enc", "-d", "-aes-128-cbc", "-K", key[16:].hex(),
                                    "-iv", raw[9:25].hex()], input=raw[25:-32], capture_output=True, check=True)
            assert clear.stdout.decode() == r.email


def test_roundtrip_on_landing_tables(spark, sf_small):
    rows = P.verify_email_tokens(spark, sf_small).collect()
    assert rows and all(r.mac_ok for r in rows)
    assert_same_rows(P.verify_email_tokens(spark, sf_small), sf_small, P.VERIFIED_TOKENS_SQL)


def test_key_not_in_plan(spark, sf_small):
    secret = spark.read.parquet(os.path.join(sf_small, "cipher_keys.parquet")).filter("retired_at is null")
    key = base64.urlsafe_b64decode(secret.collect()[0].key_b64)
    df = P.export_protected(spark, sf_small)
    plan = df._jdf.queryExecution().toString()
    df.collect()
    plan_after = df._jdf.queryExecution().executedPlan().toString()
    for text in (plan, plan_after):
        for fragment in (key.hex(), key.hex().upper(), key[:16].hex().upper(), key[16:].hex().upper()):
            assert fragment not in text


def test_chosen_key_by_id(spark, sf_small):
    keys = spark.read.parquet(os.path.join(sf_small, "cipher_keys.parquet")).orderBy("key_id").collect()
    old = keys[0]
    tokens = P.encrypt_identity_emails(spark, sf_small, key_id=old.key_id).limit(3).collect()
    key = base64.urlsafe_b64decode(old.key_b64)
    for t in tokens:
        raw = base64.urlsafe_b64decode(t.email_token)
        assert hmac.compare_digest(hmac.new(key[:16], raw[:-32], hashlib.sha256).digest(), raw[-32:])


def test_protected_export_shape(spark, sf_small):
    prot = P.export_protected(spark, sf_small)
    assert prot.count() == export_flat(spark, sf_small).count()
    assert prot.schema["phone_numbers"].dataType.simpleString() == \
        "array<struct<phone_number:string,phone_type:string>>"
    for r in prot.limit(50).collect():
        assert r.gender in ("M", "F", None)
        assert r.email.startswith("gAAAAA")
