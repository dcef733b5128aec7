"""End-to-end export jobs and single-stage runs, writing every output.

``run_export`` is the whole job for one batch of landed lines: it writes the
valid and invalid identity lines, the profile rejects, the joined records, the
contact and phone records and the two CSV files.  The contact and phone
outputs are derived from the written joined records, not recomputed.  That cuts
the lineage (a lost executor recomputes from the written records, not from the
landing tables) and, for the protected profile, guarantees that a line carries
the same token in every output, since re-running the encryption would draw new
random IVs.

Each output lands in its own sub-folder of ``out_dir``; the folder must not
exist yet, so a run never overwrites another run's files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from contactflow.operators.shape import (
    CONTACT_COLUMNS, FLAT, PHONE_COLUMNS, PHONE_CSV_COLUMNS, PROTECTED, ContactProfile, project_contacts,
    project_phones,
)
from contactflow.operators.routing import route
from contactflow.plans.export import JOINED_COLUMNS, first_profiles, join_first_profile, valid_identity_lines
from contactflow.plans.lines import profile_rejects, validation
from contactflow.plans.protect import encrypt_column
from contactflow.plans.staged import (
    contacts_from_joined, phones_from_joined, staged_contacts, staged_phones, unreadable,
)
from contactflow.sinks.files import csv_header, csv_lines, write_csv, write_lines, write_records

JOINED_SCHEMA = T.StructType([T.StructField("line_id", T.LongType())] +
                             [T.StructField(c, T.StringType()) for c in JOINED_COLUMNS])

@dataclass
class ExportResult:
    out_dir: str
    paths: dict[str, str] = field(default_factory=dict)


def _path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def _write_routes(checked: DataFrame, out_dir: str) -> dict[str, str]:
    valid, invalid = route(checked, F.col("is_valid"))
    return {"valid": write_lines(valid, _path(out_dir, "valid")),
            "invalid": write_lines(invalid, _path(out_dir, "invalid"))}


def write_validation(identity: DataFrame, out_dir: str) -> dict[str, str]:
    """Stage one: valid and invalid identity lines, verbatim, in two folders.

    The validated lines are persisted so the two writes share one scan and one
    de-duplication; both folders exist even when one of them is empty.
    """
    checked = validation(identity).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _write_routes(checked, out_dir)
    finally:
        checked.unpersist()


def _write_joined_from_valid(valid_lines: DataFrame, profile_lines: DataFrame, out_dir: str,
                             profile: ContactProfile, keys: DataFrame | None, key_id: int | None) -> str:
    joined = join_first_profile(valid_lines, first_profiles(profile_lines))
    if profile.name == PROTECTED.name:
        if keys is None:
            raise ValueError("the protected export needs the cipher key table")
        joined = encrypt_column(joined, "email", keys, key_id)
    return write_records(joined, _path(out_dir, "joined"))


def write_joined(identity: DataFrame, profile_lines: DataFrame, out_dir: str,
                 profile: ContactProfile = FLAT, keys: DataFrame | None = None,
                 key_id: int | None = None) -> str:
    """Stage two: joined records as JSON Lines (NULL fields omitted)."""
    return _write_joined_from_valid(valid_identity_lines(identity), profile_lines, out_dir, profile, keys, key_id)


def read_joined(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(JOINED_SCHEMA).json(path)


def write_shaped(joined: DataFrame, out_dir: str, profile: ContactProfile, phones_csv: bool) -> dict[str, str]:
    """Stages three to five from joined records: records, then CSVs."""
    contact_rows = project_contacts(joined, profile)
    phone_rows = project_phones(joined)
    paths = {
        "contacts": write_records(contact_rows, _path(out_dir, "contacts")),
        "phones": write_records(phone_rows, _path(out_dir, "phones")),
        "contacts_csv": write_csv(contact_rows, _path(out_dir, "contacts_csv"), CONTACT_COLUMNS),
    }
    if phones_csv:
        paths["phones_csv"] = write_csv(phone_rows, _path(out_dir, "phones_csv"), PHONE_COLUMNS,
                                        rename=dict(zip(PHONE_COLUMNS, PHONE_CSV_COLUMNS)))
    return paths


def run_export(spark: SparkSession, identity: DataFrame, profile_lines: DataFrame, out_dir: str,
               profile: ContactProfile = FLAT, keys: DataFrame | None = None,
               key_id: int | None = None) -> ExportResult:
    """The whole export.  ``profile`` is ``FLAT`` (canonical) or ``PROTECTED``.

    The protected export encrypts e-mails with the key table's key in use (or
    ``key_id``), recodes gender, nests phones, uses space placeholders and
    writes no phones CSV; its valid and invalid line folders hold plain text,
    as the stage-one output always does.
    """
    result = ExportResult(out_dir)
    # Identity lines are de-duplicated and validated once, for both the
    # stage-one outputs and the join.
    checked = validation(identity).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result.paths.update(_write_routes(checked, out_dir))
        result.paths["joined"] = _write_joined_from_valid(checked.filter(F.col("is_valid")), profile_lines,
                                                          out_dir, profile, keys, key_id)
    finally:
        checked.unpersist()
    result.paths["profile_rejects"] = write_records(profile_rejects(profile_lines), _path(out_dir, "profile_rejects"))
    # Later stages start from the written records (lineage cut there); they are
    # parsed once and shared by the four outputs.
    joined = read_joined(spark, result.paths["joined"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result.paths.update(write_shaped(joined, out_dir, profile, phones_csv=profile.name == FLAT.name))
    finally:
        joined.unpersist()
    return result


def run_stage_from_joined(spark: SparkSession, joined_path: str, out_dir: str,
                          profile: ContactProfile = FLAT) -> ExportResult:
    """Stages three to five alone, from the joined records of an earlier run."""
    result = ExportResult(out_dir)
    result.paths.update(write_shaped(read_joined(spark, joined_path), out_dir, profile,
                                     phones_csv=profile.name == FLAT.name))
    return result


def run_staged_joined(staged: DataFrame, out_dir: str, profile: ContactProfile = FLAT) -> ExportResult:
    """Stages three and four from staged joined records: contact and phone records.

    Lines that are not records go to ``quarantine`` with their ``rec_id`` and ``run_id``.
    """
    result = ExportResult(out_dir)
    result.paths["quarantine"] = write_records(unreadable(staged, "joined"), _path(out_dir, "quarantine"))
    result.paths["contacts"] = write_records(contacts_from_joined(staged, profile), _path(out_dir, "contacts"))
    result.paths["phones"] = write_records(phones_from_joined(staged), _path(out_dir, "phones"))
    return result


def run_staged_csv(staged: DataFrame, out_dir: str) -> ExportResult:
    """Stage five from staged contact and phone records: the two CSVs."""
    result = ExportResult(out_dir)
    result.paths["quarantine"] = write_records(
        unreadable(staged).filter(F.col("stage").isin("contacts", "phones")), _path(out_dir, "quarantine"))
    result.paths["contacts_csv"] = write_csv(staged_contacts(staged), _path(out_dir, "contacts_csv"),
                                             CONTACT_COLUMNS)
    result.paths["phones_csv"] = write_csv(staged_phones(staged), _path(out_dir, "phones_csv"), PHONE_CSV_COLUMNS)
    return result


def _held(spark: SparkSession, path: str, columns: list[str] | None) -> DataFrame:
    """``run_id, value`` of the rows that ``path`` holds.

    CSV rows (with ``columns``) are parsed and written out again, so a cell may hold line feeds.
    """
    if columns is None:
        return spark.read.option("lineSep", "\n").text(path).select(F.col("run_id").cast("string"), "value")
    cells = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = spark.read.schema(cells).options(multiLine=True, lineSep="\n", quote='"', escape='"', emptyValue="").csv(path)
    return rows.select(F.col("run_id").cast("string"), csv_lines(rows, columns).alias("value"))


def _append_missing(lines: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Append the rows of ``lines`` (``run_id, value``) that ``path`` does not hold yet.

    With ``columns`` the rows are lines of a CSV.

    Rows are compared with what is on disk, repeated lines included, so a write that stopped
    midway is completed.  A run's lines go to few files, whatever the number of tasks; its
    header, if any, comes in the first part.
    """
    try:
        held = _held(lines.sparkSession, path, columns)
    except AnalysisException:  # nothing written yet
        held = lines.limit(0)
    key = ["run_id", "value"]
    wanted = lines.groupBy(key).agg(F.count(F.lit(1)).alias("wanted"))
    there = held.groupBy(key).agg(F.count(F.lit(1)).alias("there"))
    lacking = F.col("wanted") - F.coalesce("there", F.lit(0))
    missing = (wanted.join(there, key, "left").where(lacking > 0)
               .select(*key, F.explode(F.array_repeat(F.lit(0), lacking.cast("int")))).select(key).hint("rebalance", F.col("run_id")))
    if columns is not None:
        # The header stands in a run's first part, which is committed first.
        begun = held.select("run_id").distinct()
        headers = lines.select("run_id").distinct().join(begun, "run_id", "left_anti").withColumn("value", F.lit(csv_header(columns)))
        missing = headers.coalesce(1).unionByName(missing)
    missing.write.partitionBy("run_id").mode("append").option("lineSep", "\n").text(path)


def run_resume(spark: SparkSession, staged: DataFrame, out_dir: str) -> ExportResult:
    """Finish every stopped run from where it stopped; safe to run again.

    Runs stopped after the join get contact and phone records from their
    joined records; every run gets its contacts and phones CSV, one folder per
    run (``run_id=...``).  Each output gets exactly the lines it lacks, so an
    invocation after a failure, even one in the middle of a write, completes
    the outputs, and a further one changes nothing.  Nothing is deleted.
    """
    result = ExportResult(out_dir)
    result.paths = {name: _path(out_dir, name) for name in
                    ("contact_records", "phone_records", "quarantine", "phones_csv", "contacts_csv")}

    def records(rows: DataFrame) -> DataFrame:
        return rows.select("run_id", F.to_json(F.struct(*[c for c in rows.columns if c != "run_id"])).alias("value"))

    def csv(rows: DataFrame, columns: list[str]) -> DataFrame:
        return rows.select("run_id", csv_lines(rows, columns).alias("value"))

    contacts, phones = contacts_from_joined(staged, FLAT), phones_from_joined(staged)
    _append_missing(records(contacts), result.paths["contact_records"])
    _append_missing(records(phones), result.paths["phone_records"])
    _append_missing(records(unreadable(staged)), result.paths["quarantine"])
    phone_rows = phones.select("rec_id", "run_id", F.col("phone_numbers").alias("phone_number"), "phone_type").unionByName(staged_phones(staged))
    _append_missing(csv(phone_rows, PHONE_CSV_COLUMNS), result.paths["phones_csv"], PHONE_CSV_COLUMNS)
    _append_missing(csv(contacts.unionByName(staged_contacts(staged)), CONTACT_COLUMNS), result.paths["contacts_csv"], CONTACT_COLUMNS)
    return result
