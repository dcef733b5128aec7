"""Finishing stopped runs from their staged records.

An export run stages its intermediate records; a run that stopped after the
join left ``joined`` shards, one that stopped before the CSV export left
``contacts`` and ``phones`` shards.  These queries run the remaining stages
from those files alone, set aside lines that are not records, and together
resume every stopped run without redoing earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.records import normalize_phone_list, with_records
from contactflow.operators.shape import CONTACT_COLUMNS, FLAT, PHONE_COLUMNS, PROTECTED, ContactProfile
from contactflow.operators.shape import project_contacts, project_phones
from contactflow.plans.export import JOINED_COLUMNS
from contactflow.sources.staged import read_staged, staged_lines

KEYS = ["rec_id", "run_id"]


def records(staged: DataFrame, stage: str | None, keys: list[str]) -> DataFrame:
    """Lines of ``stage`` with the keys parsed into ``__rec_<key>`` and ``__rec_is_record``."""
    return with_records(staged_lines(staged, stage), "line", keys, prefix="__rec_")


def parsed_records(staged: DataFrame, stage: str, keys: list[str]) -> DataFrame:
    """Only the lines that are records, as ``rec_id, run_id`` plus ``keys``."""
    rec = records(staged, stage, keys).filter(F.col("__rec_is_record"))
    return rec.select(*KEYS, *[F.col(f"__rec_{k}").alias(k) for k in keys])


def unreadable(staged: DataFrame, stage: str | None = None) -> DataFrame:
    """Lines that are not records (e.g. cut short by a crash)."""
    rec = records(staged, stage, [])
    return rec.filter(~F.col("__rec_is_record")).select("rec_id", "run_id", "stage", "shard", "line_no", "line")


def joined_from_staged(staged: DataFrame) -> DataFrame:
    return parsed_records(staged, "joined", JOINED_COLUMNS)


def parse_staged_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged joined records as a table of the eleven joined fields."""
    return joined_from_staged(read_staged(spark, tables_dir))


def contacts_from_joined(staged: DataFrame, profile: ContactProfile = FLAT) -> DataFrame:
    return project_contacts(joined_from_staged(staged), profile, keep=KEYS)


def contacts_from_staged_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage three alone: flat contact records from staged joined records."""
    return contacts_from_joined(read_staged(spark, tables_dir), FLAT)


def protected_contacts_from_staged_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage three of the protected variant: nested contacts, recoded gender, space placeholders."""
    return contacts_from_joined(read_staged(spark, tables_dir), PROTECTED)


def phones_from_joined(staged: DataFrame) -> DataFrame:
    return project_phones(joined_from_staged(staged), keep=KEYS)


def phones_from_staged_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage four alone: one mobile phone record per staged joined record."""
    return phones_from_joined(read_staged(spark, tables_dir))


def staged_contacts(staged: DataFrame) -> DataFrame:
    """Staged contact records in CSV column order; a phone list becomes compact JSON."""
    rec = parsed_records(staged, "contacts", CONTACT_COLUMNS)
    return rec.select(*KEYS, *[normalize_phone_list(F.col(c)).alias(c) if c == "phone_numbers" else F.col(c)
                               for c in CONTACT_COLUMNS])


def contacts_csv_from_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage five alone: the rows of the contacts CSV from staged contact records."""
    return staged_contacts(read_staged(spark, tables_dir))


def staged_phones(staged: DataFrame) -> DataFrame:
    rec = parsed_records(staged, "phones", PHONE_COLUMNS)
    return rec.select(*KEYS, F.col("phone_numbers").alias("phone_number"), "phone_type")


def phones_csv_from_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage five alone: the rows of the phones CSV from staged phone records."""
    return staged_phones(read_staged(spark, tables_dir))


def resumed_contacts(staged: DataFrame) -> DataFrame:
    """Contact rows of every stopped run, finished from wherever it stopped.

    Runs that stopped after the join are projected from their joined records;
    runs that stopped before the CSV export contribute their staged contact
    records.  Both branches read only their own stage, so the union is a
    simple concatenation; re-written shards count once via ``rec_id``.
    """
    return contacts_from_joined(staged, FLAT).unionByName(staged_contacts(staged))


def resume_stopped_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact records of all stopped runs, without redoing finished stages."""
    return resumed_contacts(read_staged(spark, tables_dir))


def quarantine_staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines of any stage that are not readable records."""
    return unreadable(read_staged(spark, tables_dir))


def run_status(staged: DataFrame) -> DataFrame:
    """Per staged run: stages reached, shards, records, unreadable lines, re-written shards.

    Copies are counted in a first aggregate keyed by ``rec_id`` (spread
    evenly), and the per-run figures in a second, partial one.
    """
    parsed = with_records(staged, "line", [], prefix="__")
    per_line = parsed.groupBy("run_id", "stage", "shard", "rec_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("__is_record").cast("int")).alias("ok"))
    per_shard = per_line.groupBy("run_id", "stage", "shard").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("ok").alias("records"), F.max("copies").alias("copies"))
    return per_shard.groupBy("run_id").agg(
        F.array_join(F.sort_array(F.collect_set("stage")), ",").alias("stages"),
        F.count(F.lit(1)).alias("shards"),
        F.sum("records").cast("bigint").alias("records"),
        (F.sum("lines") - F.sum("records")).cast("bigint").alias("unreadable_lines"),
        F.count(F.when(F.col("copies") > 1, 1)).cast("bigint").alias("rewritten_shards"))


def staged_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each stopped run stopped and how healthy its staged shards are."""
    return run_status(read_staged(spark, tables_dir))
