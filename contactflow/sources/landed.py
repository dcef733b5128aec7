"""Landed identity and profile lines.

A landing table has one row per file line: ``line_id`` (unique per line),
``src_file``, ``line_no`` (0 is the header), ``landed_at`` and the raw
``line``.  Re-delivered files repeat rows exactly, so every reader keeps one row
per ``line_id``.  Fields are bound by position; nothing is inferred.

Layouts of the two landed CSV kinds:

* identity: ``myid, name, lastname, email, engagement, attr1``
* profile:  ``myid, sex, tier, lastcontact, pets, attr1, attr2``
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.email import is_email
from contactflow.functions.text import field, field_count, strip_cr

IDENTITY_FIELDS = ["myid", "name", "lastname", "email", "engagement", "attr1"]
PROFILE_FIELDS = ["myid", "sex", "tier", "lastcontact", "pets", "attr1", "attr2"]
# ``landed_at`` is a UTC wall-clock time without zone: keeping it zone-less makes
# ordering, hours and dates independent of the session time zone.
LANDED_SCHEMA = "line_id bigint, src_file string, line_no bigint, landed_at timestamp_ntz, line string"
LANDED_COLUMNS = ["line_id", "src_file", "line_no", "landed_at", "line"]

EMAIL_INDEX = IDENTITY_FIELDS.index("email")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """A landing table as stored: one row per delivered line, copies included."""
    return spark.read.parquet(path).select(
        "line_id", "src_file", "line_no", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), "line")


def read_identity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, table_path(tables_dir, "identity_lines"))


def read_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, table_path(tables_dir, "profile_lines"))


def with_text(df: DataFrame) -> DataFrame:
    """Add ``text``: the line without one trailing CR."""
    return df.withColumn("text", strip_cr(F.col("line")))


def once_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per ``line_id``; copies are identical, so any one will do.

    The shuffle is keyed by ``line_id``, which is spread evenly, and the
    map-side partial aggregation already drops copies inside each partition.
    """
    return df.dropDuplicates(["line_id"])


def data_lines(df: DataFrame, include_header: bool = False) -> DataFrame:
    """Lines after the first of each file, once per ``line_id``, with ``text``."""
    if not include_header:
        df = df.filter(F.col("line_no") > 0)
    return with_text(once_per_line(df))


def header_skipped(df: DataFrame) -> DataFrame:
    """Lines after the first of each file, copies kept (for order-free aggregates)."""
    return with_text(df.filter(F.col("line_no") > 0))


def is_blank(text: Column) -> Column:
    return text == F.lit("")


def identity_is_valid(text: Column) -> Column:
    """An identity line is valid with 6+ fields and a well-formed field 3."""
    return (field_count(text) >= len(IDENTITY_FIELDS)) & is_email(field(text, EMAIL_INDEX))


def with_identity_validity(df: DataFrame) -> DataFrame:
    """Drop blank lines and add ``is_valid``."""
    return df.filter(~is_blank(F.col("text"))).withColumn("is_valid", identity_is_valid(F.col("text")))


def valid_identity(df: DataFrame) -> DataFrame:
    """Valid identity lines (``text`` present), as for the export."""
    return df.filter(~is_blank(F.col("text")) & identity_is_valid(F.col("text")))


def usable_profiles(df: DataFrame) -> DataFrame:
    """Profile lines with at least seven fields: the ones the join may use."""
    return df.filter(field_count(F.col("text")) >= len(PROFILE_FIELDS))


def glob_to_regex(glob: str) -> str:
    """Java regex for a path glob: '*' is any run without '/', '?' one such character."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return r"\A" + "".join(out) + r"\z"


def glob_prefix(glob: str) -> str:
    """The literal part of a glob before its first wildcard (pushed to the scan)."""
    cut = min([i for i in (glob.find("*"), glob.find("?")) if i >= 0], default=len(glob))
    return glob[:cut]


def matching_files(df: DataFrame, glob: str) -> DataFrame:
    """Rows whose ``src_file`` wholly matches ``glob``.

    The literal prefix becomes a ``startswith`` filter that Parquet can use to
    skip row groups; the regex then decides exactly.
    """
    prefix = glob_prefix(glob)
    cond = F.col("src_file").rlike(glob_to_regex(glob))
    if prefix:
        cond = F.col("src_file").startswith(prefix) & cond
    return df.filter(cond)
