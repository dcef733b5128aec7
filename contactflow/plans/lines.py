"""Scanning, parsing and validating landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.email import is_email
from contactflow.operators.routing import annotate
from contactflow.functions.text import field, field_count, named_fields
from contactflow.plans.sql_common import EMAIL_FULL_MATCH_SQL, LINES_PRELUDE as _P
from contactflow.sources.landed import (
    EMAIL_INDEX, IDENTITY_FIELDS, PROFILE_FIELDS, data_lines, header_skipped, identity_is_valid, is_blank,
    matching_files, once_per_line,
    read_identity_lines, read_profile_lines, usable_profiles, with_identity_validity,
)

DEFAULT_IDENTITY_GLOB = "landing/identity/2026/03/*/*.csv"
DEFAULT_ANNOTATION = "hello"


def scanned(lines: DataFrame) -> DataFrame:
    """Data lines of landed files: header skipped, once per line, fixed columns."""
    return data_lines(lines).select("line_id", "src_file", "line_no", "text")


def scan_identity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity data lines as text (first line of each file skipped, blanks kept)."""
    return scanned(read_identity_lines(spark, tables_dir))


def scan_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile data lines as text (first line of each file skipped, blanks kept)."""
    return scanned(read_profile_lines(spark, tables_dir))


def scan_identity_glob(spark: SparkSession, tables_dir: str, glob: str = DEFAULT_IDENTITY_GLOB) -> DataFrame:
    """Identity data lines of the files whose path matches ``glob``; none is not an error."""
    return scanned(matching_files(read_identity_lines(spark, tables_dir), glob))


def parsed(lines: DataFrame, names: list[str]) -> DataFrame:
    """Non-blank data lines split into named positional fields plus ``n_fields``."""
    text = F.col("text")
    return (data_lines(lines).filter(~is_blank(text))
            .select("line_id", *named_fields(text, names), field_count(text).alias("n_fields")))


def parse_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity lines split into ``myid, name, lastname, email, engagement, attr1``."""
    return parsed(read_identity_lines(spark, tables_dir), IDENTITY_FIELDS)


def parse_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines split into ``myid, sex, tier, lastcontact, pets, attr1, attr2``."""
    return parsed(read_profile_lines(spark, tables_dir), PROFILE_FIELDS)


def email_checks(lines: DataFrame) -> DataFrame:
    """Per non-blank identity data line: its e-mail field and whether it is well formed."""
    email = field(F.col("text"), EMAIL_INDEX)
    return (data_lines(lines).filter(~is_blank(F.col("text")))
            .select("line_id", email.alias("email"), is_email(email).alias("is_valid")))


def validate_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The e-mail grammar applied to field 3 of every identity data line."""
    return email_checks(read_identity_lines(spark, tables_dir))


def validation(lines: DataFrame) -> DataFrame:
    """Every non-blank identity data line with its routing decision."""
    return with_identity_validity(data_lines(lines)).select("line_id", "text", "is_valid")


def validate_identity_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one: each non-blank identity data line, tagged valid or invalid."""
    return validation(read_identity_lines(spark, tables_dir))


def annotated(lines: DataFrame, label: str = DEFAULT_ANNOTATION) -> DataFrame:
    """All lines, headers included: valid ones get ``,<label>`` appended."""
    text = F.col("text")
    valid = identity_is_valid(text)
    return (data_lines(lines, include_header=True).filter(~is_blank(text))
            .select("line_id", valid.alias("is_valid"), annotate(text, valid, label).alias("out")))


def annotate_valid_lines(spark: SparkSession, tables_dir: str, label: str = DEFAULT_ANNOTATION) -> DataFrame:
    """Archive variant of validation that marks valid lines with a trailing field."""
    return annotated(read_identity_lines(spark, tables_dir), label)


def write_annotated(lines: DataFrame, out_dir: str, label: str = DEFAULT_ANNOTATION) -> str:
    """Write the annotated lines in one pass: valid ones to ``is_valid=true``, the others to ``is_valid=false``.

    A folder is missing if no line belongs there.
    """
    marked = annotated(lines, label).select(F.col("out").alias("value"), "is_valid")
    marked.write.partitionBy("is_valid").option("lineSep", "\n").text(out_dir)
    return out_dir


def profile_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank profile data lines with fewer than seven fields.

    Copies of a line are identical, so the rejects are picked before the
    de-duplication: only they (a small share) cross the shuffle.
    """
    text = F.col("text")
    n = field_count(text)
    short = header_skipped(lines).filter(~is_blank(text) & (n < len(PROFILE_FIELDS)))
    return once_per_line(short).select("line_id", "src_file", "line_no", "text", n.alias("n_fields"))


def profile_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of profile lines that are too short to parse."""
    return profile_rejects(read_profile_lines(spark, tables_dir))


def usable_profile_lines(lines: DataFrame) -> DataFrame:
    """Profile data lines with seven or more fields, once per line."""
    return usable_profiles(data_lines(lines))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results, used to check the plans above.

_TEXT = "CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"

SCANNED_IDENTITY_SQL = f"""
SELECT DISTINCT line_id, src_file, line_no, {_TEXT} AS text FROM identity_lines WHERE line_no > 0
"""

SCANNED_PROFILE_SQL = f"""
SELECT DISTINCT line_id, src_file, line_no, {_TEXT} AS text FROM profile_lines WHERE line_no > 0
"""

SCANNED_IDENTITY_GLOB_SQL = f"""
SELECT DISTINCT line_id, src_file, line_no, {_TEXT} AS text FROM identity_lines
WHERE line_no > 0 AND regexp_full_match(src_file, 'landing/identity/2026/03/[^/]*/[^/]*\\.csv')
"""

PARSED_IDENTITY_SQL = _P + """
SELECT line_id, f[1] AS myid, f[2] AS name, f[3] AS lastname, f[4] AS email, f[5] AS engagement, f[6] AS attr1,
       CAST(len(f) AS INTEGER) AS n_fields
FROM idv
"""

PARSED_PROFILE_SQL = _P + """
SELECT line_id, f[1] AS myid, f[2] AS sex, f[3] AS tier, f[4] AS lastcontact, f[5] AS pets, f[6] AS attr1,
       f[7] AS attr2, CAST(len(f) AS INTEGER) AS n_fields
FROM (SELECT *, string_split(text, ',') AS f FROM prl WHERE text <> '')
"""

EMAIL_CHECKS_SQL = _P + f"""
SELECT line_id, f[4] AS email, coalesce(regexp_full_match(f[4], '{EMAIL_FULL_MATCH_SQL}'), false) AS is_valid
FROM idv
"""

VALIDATION_SQL = _P + "SELECT line_id, text, is_valid FROM idv"

ANNOTATED_SQL = f"""
SELECT line_id, v AS is_valid, CASE WHEN v THEN text || ',hello' ELSE text END AS out
FROM (SELECT line_id, text,
             coalesce(len(string_split(text, ',')) >= 6
                      AND regexp_full_match(string_split(text, ',')[4], '{EMAIL_FULL_MATCH_SQL}'), false) AS v
      FROM (SELECT DISTINCT line_id, {_TEXT} AS text FROM identity_lines) WHERE text <> '')
"""

PROFILE_REJECTS_SQL = _P + """
SELECT line_id, src_file, line_no, text, CAST(len(string_split(text, ',')) AS INTEGER) AS n_fields
FROM prl WHERE text <> '' AND len(string_split(text, ',')) < 7
"""
