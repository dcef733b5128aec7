"""Exporting again over an earlier export, and what changed since.

An export root holds one folder for each export, and ``published``: a list of the exports that were
completed.  Readers ask ``current_export`` for the newest one on the list, so all outputs are
replaced at once, none of the old export is left among them, and an export that stopped midway is
never seen.  Nothing is deleted: ``replaced_exports`` names the folders that whoever owns the
storage may now remove.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from contactflow.operators.shape import CONTACT_COLUMNS, FLAT, PROTECTED, ContactProfile, project_contacts
from contactflow.plans.jobs import ExportResult, read_joined, run_export
from contactflow.sinks.files import write_records

_PUBLISHED = "number bigint, folder string"


def published_exports(spark: SparkSession, root: str) -> DataFrame:
    """``number, folder`` of every completed export below ``root``; the highest number is current."""
    try:
        return spark.read.schema(_PUBLISHED).json(os.path.join(root, "published"))
    except AnalysisException:  # nothing exported yet
        return spark.createDataFrame([], _PUBLISHED)


def current_export(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest completed export, or None."""
    newest = published_exports(spark, root).orderBy(F.desc("number"), F.desc("folder")).first()
    return os.path.join(root, newest.folder) if newest else None


def replaced_exports(spark: SparkSession, root: str) -> DataFrame:
    """``number, folder`` of the completed exports that a newer one has replaced."""
    listed = published_exports(spark, root)
    return listed.filter(F.struct("number", "folder") < listed.select(F.max(F.struct("number", "folder"))).scalar())


def contact_changes(earlier: DataFrame | None, joined: DataFrame, profile: ContactProfile = FLAT) -> DataFrame:
    """Contacts of ``joined`` that ``earlier`` lacks (``added``) or shows with other values (``changed``).

    Both are joined records.  Returns ``line_id, change`` and the contact columns.  A value that is NULL
    on one side only has changed.  Protected e-mails are not compared: their tokens are drawn anew for each
    export, while the address of a line never changes.
    """
    contacts = project_contacts(joined, profile, keep=["line_id"])
    if earlier is None:
        return contacts.select("line_id", F.lit("added").alias("change"), *CONTACT_COLUMNS)
    compared = [c for c in CONTACT_COLUMNS if profile.name != PROTECTED.name or c != "email"]
    before = project_contacts(earlier, profile, keep=["line_id"]).select("line_id", F.struct(*compared).alias("__before"))
    change = F.when(F.col("__before").isNull(), "added").when(~F.struct(*compared).eqNullSafe(F.col("__before")), "changed")
    return (contacts.join(before, "line_id", "left").withColumn("change", change).filter(F.col("change").isNotNull())
            .select("line_id", "change", *CONTACT_COLUMNS))


def refresh_export(spark: SparkSession, identity: DataFrame, profile_lines: DataFrame, root: str,
                   profile: ContactProfile = FLAT, keys: DataFrame | None = None, key_id: int | None = None) -> ExportResult:
    """Export into ``root`` in place of the export that is current there, if any.

    Besides the outputs of ``run_export``, ``changes`` holds the contacts that are new or changed since
    the export it replaces, to send only those.
    """
    earlier = current_export(spark, root)
    folder = f"export-{uuid.uuid4().hex[:12]}"
    result = run_export(spark, identity, profile_lines, os.path.join(root, folder), profile, keys, key_id)
    before = read_joined(spark, os.path.join(earlier, "joined")) if earlier else None
    changes = contact_changes(before, read_joined(spark, result.paths["joined"]), profile)
    result.paths["changes"] = write_records(changes, os.path.join(result.out_dir, "changes"))
    last = published_exports(spark, root).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(last + 1, folder)], _PUBLISHED).coalesce(1).write.mode("append").json(os.path.join(root, "published"))
    return result
