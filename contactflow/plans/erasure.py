"""Erasing people on request: every stored row about given e-mail addresses.

An address stands in landed identity lines and, in plain or as a token, in the records that runs
staged.  Rows about the same person that don't name the address are found through those: profile
lines by their id, phone records by their number, unless a row that stays shares it.
"""

from __future__ import annotations

import os
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.crypto import decrypted, with_verifying_key
from contactflow.functions.records import PHONE_LIST_SCHEMA, with_records
from contactflow.functions.text import field, split_fields, strip_cr
from contactflow.operators.joins import left_join_first
from contactflow.plans.rotation import EMAIL_STAGES
from contactflow.session import scratch_dir
from contactflow.sources.keys import read_keys
from contactflow.sources.landed import once_per_line, read_identity_lines, read_profile_lines
from contactflow.sources.staged import read_protected, read_staged, staged_lines

REQUESTS = ("@mail-ume.example.org",)
LANDED, RECORDS = ("identity_lines", "profile_lines"), ("staged_records", "protected_records")
_FOLDED = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def is_requested(text: Column, requests: Sequence[str]) -> Column:
    """Whether ``text`` is one of the addresses or ends with one of the ``@domain`` entries.

    ASCII case and outer spaces don't count; NULL is never requested.
    """
    wanted = [r.strip(" ").translate(_FOLDED) for r in requests]
    if not all(wanted):
        raise ValueError("an empty request would erase rows without an address")
    folded = F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
    ends = [folded.endswith(w) for w in wanted if w.startswith("@")]
    return F.coalesce(reduce(Column.__or__, ends, folded.isin([w for w in wanted if not w.startswith("@")])), F.lit(False))


def _only_erased(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The values of ``key`` whose ``rows`` are all to be erased."""
    return rows.groupBy(*key).agg(F.bool_and("erased").alias("gone")).filter("gone")


def landed_to_erase(identity: DataFrame, profiles: DataFrame, requests: Sequence[str]) -> DataFrame:
    """``source, row_id, place`` of identity lines with a requested address in any field, and of their profiles."""
    text = strip_cr(F.col("line"))
    lines = once_per_line(identity).select("line_id", "src_file", field(text, 0).alias("myid"), F.coalesce(
        F.exists(split_fields(text), lambda value: is_requested(value, requests)), F.lit(False)).alias("erased"))
    ids = _only_erased(lines.filter("myid != ''"), ["myid"])
    own = once_per_line(profiles).select("line_id", "src_file", field(text, 0).alias("myid")).filter("myid != ''")
    matched = left_join_first(own, ids, "myid", spread_by="line_id", how="inner")
    found = zip(LANDED, (lines.filter("erased"), matched), strict=True)
    return reduce(DataFrame.unionByName, [rows.select(
        F.lit(name).alias("source"), F.col("line_id").alias("row_id"), F.col("src_file").alias("place")) for name, rows in found])


def _numbers(value: Column) -> Column:
    """The phone numbers of a record: one text, or those of a list."""
    listed = F.transform(F.from_json(value, PHONE_LIST_SCHEMA), lambda phone: phone["phone_number"])
    return F.when(F.ltrim(value).startswith("["), listed).otherwise(F.array(value))


def _checked_emails(records: DataFrame, keys: DataFrame, requests: Sequence[str]) -> DataFrame:
    """Joined and contact records with ``erased``, and ``unverified`` for tokens that no key reads."""
    lines = staged_lines(records.filter(F.col("stage").isin(EMAIL_STAGES)))
    parsed = with_records(lines, "line", ["email", "phone_numbers"], prefix="__rec_").filter("__rec_is_record")
    email = F.col("__rec_email")
    keyed = with_verifying_key(parsed, email, keys, "__key")
    plain = F.when(F.col("__key").isNull(), email).otherwise(decrypted(email, F.col("__key.enc")))
    unverified = F.col("__key").isNull() & (email != "") & ~F.contains(email, F.lit("@"))
    return keyed.select("rec_id", "run_id", "stage", _numbers(F.col("__rec_phone_numbers")).alias("numbers"),
                        is_requested(plain, requests).alias("erased"), F.coalesce(unverified, F.lit(False)).alias("unverified"))


def records_to_erase(records: DataFrame, keys: DataFrame, requests: Sequence[str], source: str) -> DataFrame:
    """``source, row_id, place`` of records with a requested address, in plain or as a token, and of their phones."""
    checked = _checked_emails(records, keys, requests)
    held = checked.filter("stage = 'contacts'").select("run_id", F.explode("numbers").alias("number"), "erased")
    lines = staged_lines(records, "phones")
    phones = with_records(lines, "line", ["phone_numbers"], prefix="__rec_").filter("__rec_is_record").select(
        "rec_id", "run_id", F.explode(_numbers(F.col("__rec_phone_numbers"))).alias("number"))
    matched = phones.join(_only_erased(held, ["run_id", "number"]), ["run_id", "number"], "left_semi").select("rec_id", "run_id").distinct()
    return checked.filter("erased").select("rec_id", "run_id").unionByName(matched).select(
        F.lit(source).alias("source"), F.col("rec_id").alias("row_id"), F.col("run_id").alias("place"))


def unchecked_records(records: DataFrame, keys: DataFrame, source: str) -> DataFrame:
    """``source, rec_id, run_id, reason`` of records that may name anyone: cut lines and tokens without a key."""
    cut = with_records(staged_lines(records), "line", [], prefix="__rec_").filter("not __rec_is_record")
    tokens = _checked_emails(records, keys, []).filter("unverified")
    return reduce(DataFrame.unionByName, [rows.select(F.lit(source).alias("source"), "rec_id", "run_id", F.lit(reason).alias("reason"))
                                          for rows, reason in ((cut, "unreadable line"), (tokens, "no key reads the token"))])


def run_erasure(tables: dict[str, DataFrame], keys: DataFrame, out_dir: str, requests: Sequence[str] = REQUESTS) -> dict[str, str]:
    """Write the four tables again without the rows about ``requests``; erasing again finds nothing.

    ``tables`` holds identity_lines, profile_lines, staged_records and protected_records.  Each becomes
    ``name.parquet``; ``erased.parquet`` lists the rows left out and ``unchecked.parquet`` the records that
    could not be checked, which stay.  The tables given are not touched; removing them is up to their owner.
    """
    paths = {name: os.path.join(out_dir, f"{name}.parquet") for name in [*tables, "erased", "unchecked"]}
    found = [landed_to_erase(*(tables[name] for name in LANDED), requests)]
    found += [records_to_erase(tables[name], keys, requests, name) for name in RECORDS]
    reduce(DataFrame.unionByName, found).write.parquet(paths["erased"])
    reduce(DataFrame.unionByName, [unchecked_records(tables[name], keys, name) for name in RECORDS]).write.parquet(paths["unchecked"])
    erased = keys.sparkSession.read.parquet(paths["erased"])
    for name, rows in tables.items():
        row_id = "line_id" if name in LANDED else "rec_id"
        own = erased.filter(F.col("source") == name).select(F.col("row_id").alias(row_id))
        rows.join(own, row_id, "left_anti").select(rows.columns).write.parquet(paths[name])
    return paths


def read_personal_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The tables that hold personal data, by name."""
    readers = (read_identity_lines, read_profile_lines, read_staged, read_protected)
    return {name: read(spark, tables_dir) for name, read in zip([*LANDED, *RECORDS], readers, strict=True)}


def erase_contacts(spark: SparkSession, tables_dir: str, requests: Sequence[str] = REQUESTS) -> DataFrame:
    """Every stored row about the requested addresses, from tables written again without them."""
    paths = run_erasure(read_personal_tables(spark, tables_dir), read_keys(spark, tables_dir), scratch_dir(spark, "erasure"), requests)
    return spark.read.parquet(paths["erased"])
