"""Which key each staged token was made under, and moving tokens to the key in use.

Protected runs staged e-mails as tokens under the key of their day, so a key can only be retired for
good once no stored token needs it.  A token does not name its key; its HMAC is checked under each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.crypto import decrypted, drop_cipher_key, fernet_token, with_cipher_key, with_verifying_key
from contactflow.functions.records import with_records
from contactflow.operators.aggregate import count_distinct_per_group
from contactflow.plans.staged import unreadable
from contactflow.session import scratch_dir
from contactflow.sinks.files import write_records
from contactflow.sources.keys import read_keys
from contactflow.sources.staged import read_protected, read_staged, staged_lines

EMAIL_STAGES = ["joined", "contacts"]


def staged_tokens(records: DataFrame) -> DataFrame:
    """``rec_id, run_id, token`` of the records whose e-mail is a token: neither empty nor with an ``@``."""
    lines = staged_lines(records.filter(F.col("stage").isin(EMAIL_STAGES)))
    emails = with_records(lines, "line", ["email"], prefix="__rec_").filter(F.col("__rec_is_record"))
    return emails.select("rec_id", "run_id", F.col("__rec_email").alias("token")).filter(
        (F.col("token") != "") & ~F.contains("token", F.lit("@")))


def key_usage(tables: list[DataFrame], keys: DataFrame) -> DataFrame:
    """Per key, and once for none (NULL): the tokens that verify under it and the runs that hold them."""
    tokens = staged_tokens(tables[0])
    for records in tables[1:]:
        tokens = tokens.unionByName(staged_tokens(records))
    found = with_verifying_key(tokens, F.col("token"), keys, "key").select(F.col("key.key_id").alias("found_id"), "run_id")
    used = count_distinct_per_group(found, ["found_id"], "run_id", "runs", extra={"tokens": F.sum("__n")})
    nothing = keys.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("key_id"),
                                                F.lit(None).cast(keys.schema["retired_at"].dataType).alias("retired_at"))
    listed = keys.select("key_id", "retired_at").unionByName(nothing)
    return listed.join(used, F.col("key_id").eqNullSafe(F.col("found_id")), "left").select(
        "key_id", "retired_at", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tokens", "runs")])


def token_key_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many staged tokens, of how many runs, each cipher key still has to read."""
    return key_usage([read_staged(spark, tables_dir), read_protected(spark, tables_dir)], read_keys(spark, tables_dir))


def rotated_tokens(records: DataFrame, keys: DataFrame, key_id: int | None = None) -> DataFrame:
    """``rec_id, run_id, token, old_key_id, email_token``: each staged token and the one to replace it.

    ``email_token`` holds the same address under the key in use (or ``key_id``).  It is ``token`` itself if that
    is under the key already, so a second rotation changes nothing, and NULL if no key reads ``token``.
    """
    tokens = with_verifying_key(staged_tokens(records), F.col("token"), keys, "old")
    bound, new = with_cipher_key(tokens, keys, key_id)
    fresh = fernet_token(F.when(F.col("old").isNotNull(), decrypted(F.col("token"), F.col("old.enc"))), new)
    rotated = F.when(F.col("old.key_id") == new.key_id, F.col("token")).otherwise(fresh)
    return drop_cipher_key(bound.withColumn("email_token", rotated)).select(
        "rec_id", "run_id", "token", F.col("old.key_id").alias("old_key_id"), "email_token")


def run_rotation(tables: dict[str, DataFrame], keys: DataFrame, out_dir: str, key_id: int | None = None) -> dict[str, str]:
    """Write record tables again with their tokens under one key.

    For each table ``name``: ``name.parquet`` has its records with new tokens and all else as it was,
    once per record; ``name-tokens.parquet`` says which key each token had and what it became;
    ``name-unverified`` has the records whose token no key reads; ``name-unreadable`` has the lines that
    are not records.
    """
    paths = {}
    for name, records in tables.items():
        spark = records.sparkSession
        place = lambda kind, name=name: os.path.join(out_dir, name + kind)
        # Tokens are drawn at random, so they are written first and every other output takes them from there.
        paths[name + "-tokens"] = place("-tokens.parquet")
        rotated_tokens(records, keys, key_id).drop("token").write.parquet(paths[name + "-tokens"])
        tokens = spark.read.parquet(paths[name + "-tokens"]).select("rec_id", "old_key_id", "email_token")
        parsed = with_records(staged_lines(records), "line", ["email"], prefix="__rec_")
        matched = parsed.filter(F.col("__rec_is_record")).join(tokens.withColumn("is_token", F.lit(True)), "rec_id", "left")
        # A token that a key reads is plain base64, so it can stand in a pattern as it is.
        email = F.concat(F.lit(r"""(['"]email['"]\s*:\s*['"])"""), F.col("__rec_email"))
        line = F.when(F.col("email_token").isNull(), F.col("line")).otherwise(
            F.regexp_replace(F.col("line"), email, F.concat(F.lit("$1"), F.col("email_token"))))
        unverified = F.col("is_token") & F.col("old_key_id").isNull()
        paths[name] = place(".parquet")
        matched.filter(~F.coalesce(unverified, F.lit(False))).withColumn("line", line).select(records.columns).write.parquet(paths[name])
        paths[name + "-unverified"] = write_records(matched.filter(unverified).select(records.columns), place("-unverified"))
        paths[name + "-unreadable"] = write_records(unreadable(records), place("-unreadable"))
    return paths


def rotate_token_keys(spark: SparkSession, tables_dir: str, key_id: int | None = None) -> DataFrame:
    """Every staged token's old key and its token under the key in use, from tables written again."""
    tables = {"staged_records": read_staged(spark, tables_dir), "protected_records": read_protected(spark, tables_dir)}
    paths = run_rotation(tables, read_keys(spark, tables_dir), scratch_dir(spark, "rotation"), key_id)
    staged, protected = (spark.read.parquet(paths[name + "-tokens"]).select(F.lit(name).alias("source"), "rec_id", "run_id", "old_key_id", "email_token")
                         for name in tables)
    return staged.unionByName(protected)
