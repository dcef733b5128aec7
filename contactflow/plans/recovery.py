"""Contacts that an export lost, or sent incomplete, for reasons of form alone."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.email import is_email
from contactflow.functions.text import field
from contactflow.operators.joins import RIGHT, first_per_key, left_join_first
from contactflow.operators.shape import CONTACT_COLUMNS, FLAT, project_contacts
from contactflow.plans.diagnostics import unmatched_identity, usable_profile_rows
from contactflow.plans.export import ARRIVAL_ORDER, enrich, first_profiles
from contactflow.plans.lines import validation
from contactflow.plans.sql_common import EMAIL_FULL_MATCH_SQL, LINES_PRELUDE as _P
from contactflow.session import stored
from contactflow.sinks.files import write_csv, write_lines
from contactflow.sources.landed import EMAIL_INDEX, IDENTITY_FIELDS, read_identity_lines, read_profile_lines

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def cleaned_id(value: Column) -> Column:
    """An id without outer spaces and with ASCII letters in lower case."""
    return F.translate(F.trim(value), _UPPER, _LOWER)


def completed_contacts(identity: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Unmatched identity lines with the first profile whose cleaned id equals theirs.

    Lines with an exact match never take part.  Profiles are reduced to one row for each cleaned id
    before the join, and lines that share an id are spread.
    """
    clean = cleaned_id(F.col("myid")).alias("clean")
    # Few lines are unmatched; they are found once, and their hot ids counted from the stored result.
    lines = stored(unmatched_identity(identity, profile_lines).select("line_id", "myid", clean).filter("clean != ''"), "unmatched")
    first = first_per_key(usable_profile_rows(profile_lines).select("*", clean), "clean", ARRIVAL_ORDER, ["line_id", "text"])
    joined = left_join_first(lines, first.select("clean", "line_id", "text"), "clean", spread_by="line_id", how="inner")
    text = F.col(f"{RIGHT}.text")
    return joined.select("line_id", "myid", F.col(f"{RIGHT}.line_id").alias("profile_line_id"),
                         field(text, 1).alias("gender"), field(text, 6).alias("phone_numbers"))


def complete_unmatched_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender and phone of contacts whose profile was hidden by case or spaces in the id."""
    return completed_contacts(read_identity_lines(spark, tables_dir), read_profile_lines(spark, tables_dir))


def quoted_fields(text: Column) -> Column:
    """The fields of a line in which a quoted field may hold commas, without quotes and outer spaces.

    A field that starts with a quote ends at the next quote before a comma or the end; if there is none, the
    quote is part of the text.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(r'(?s),(?:".*?"(?=,|\z)|[^,]*)'), F.lit(0))

    def plain(piece: Column) -> Column:
        quoted = piece.startswith(',"') & piece.endswith('"') & (F.length(piece) > 2)
        return F.trim(F.when(quoted, piece.substr(F.lit(3), F.length(piece) - 3)).otherwise(piece.substr(F.lit(2), F.length(piece))))

    return F.transform(found, plain)


def split_anew(checked: DataFrame) -> DataFrame:
    """Invalid lines of ``validation`` with their fields split by ``quoted_fields`` and whether they are valid now."""
    lines = checked.filter(~F.col("is_valid")).select("line_id", "text", F.explode(F.array(quoted_fields(F.col("text")))).alias("fields"))
    valid = (F.size("fields") >= len(IDENTITY_FIELDS)) & is_email(F.get("fields", EMAIL_INDEX))
    return lines.withColumn("is_valid", valid)


def recovered_contacts(lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Contact records of the lines that ``split_anew`` makes valid, with ``line_id``."""
    named = [F.get("fields", i).alias(name) for i, name in enumerate(IDENTITY_FIELDS)]
    return project_contacts(enrich(lines.filter("is_valid").select("line_id", *named), first_profiles(profile_lines)), FLAT, keep=["line_id"])


def recover_invalid_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts of lines that only spaces around the e-mail or a comma in a quoted name made invalid."""
    lines = split_anew(validation(read_identity_lines(spark, tables_dir)))
    return recovered_contacts(lines, read_profile_lines(spark, tables_dir))


def run_recovery(identity: DataFrame, profile_lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the recovered contacts as a contacts CSV, and the lines that stay invalid as they are."""
    lines = split_anew(validation(identity))
    return {"contacts_csv": write_csv(recovered_contacts(lines, profile_lines), os.path.join(out_dir, "contacts_csv"), CONTACT_COLUMNS),
            "invalid": write_lines(lines.filter("not is_valid"), os.path.join(out_dir, "invalid"))}


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results, used to check the plans above.

COMPLETED_CONTACTS_SQL = _P + """,
cleaned AS (SELECT translate(trim(f[1], ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS clean, line_id, f FROM pru
            QUALIFY row_number() OVER (PARTITION BY clean ORDER BY landed_at, src_file, line_no) = 1)
SELECT v.line_id, v.f[1] AS myid, c.line_id AS profile_line_id, c.f[2] AS gender, c.f[7] AS phone_numbers
FROM idv v JOIN cleaned c ON c.clean = translate(trim(v.f[1], ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE v.is_valid AND c.clean <> '' AND v.f[1] NOT IN (SELECT myid FROM prf)
"""

RECOVERED_CONTACTS_SQL = _P + f""",
pieces AS (SELECT line_id, regexp_extract_all(text || ',', '(?s)".*?",|[^,]*,') AS p FROM idv WHERE NOT is_valid),
anew AS (SELECT line_id, list_transform(p, lambda x: trim(CASE WHEN starts_with(x, '"') AND ends_with(x, '",') AND length(x) > 2
                                                               THEN x[2:-3] ELSE x[:-2] END, ' ')) AS f FROM pieces)
SELECT a.line_id, 'NONE' AS external_id, 'true' AS opted_in, 'NONE' AS external_id_type, a.f[4] AS email, 'NONE' AS locale, 'NONE' AS ip,
       'NONE' AS dob, 'NONE' AS address, 'NONE' AS city, 'NONE' AS state, 'NONE' AS zip, 'NONE' AS country, p.sex AS gender,
       a.f[2] AS first_name, a.f[3] AS last_name, 'NONE' AS referral, p.attr2 AS phone_numbers, 'NONE' AS custom_1, 'NONE' AS custom_2
FROM anew a LEFT JOIN prf p ON a.f[1] = p.myid
WHERE len(a.f) >= 6 AND regexp_full_match(a.f[4], '{EMAIL_FULL_MATCH_SQL}')
"""
