"""The contact export: validate, enrich with the first profile, reshape.

``joined_records`` is the heart of the job.  Identity lines are validated and
de-duplicated, the profile side is reduced to one row per id (the line that
landed first, by ``landed_at``, then ``src_file``, then ``line_no``), and the
two meet in a first-match left join where profile values win.  Everything else
-- contact records, phone records, the protected variant -- is a projection
of that result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.contact import nest_phone, recode_gender
from contactflow.functions.text import field, named_fields
from contactflow.operators.joins import first_per_key, left_join_first, right_wins
from contactflow.plans.sql_common import LINES_PRELUDE as _P
from contactflow.operators.shape import FLAT, ContactProfile, project_contacts, project_phones
from contactflow.sources.landed import (
    IDENTITY_FIELDS, PROFILE_FIELDS, data_lines, header_skipped, read_identity_lines, read_profile_lines,
    usable_profiles, valid_identity, with_text,
)

ARRIVAL_ORDER = ["landed_at", "src_file", "line_no", "line_id"]
JOINED_COLUMNS = ["myid", "name", "lastname", "email", "engagement", "attr1",
                  "sex", "tier", "lastcontact", "pets", "attr2"]
PROFILE_VALUES = PROFILE_FIELDS[1:]


def valid_identity_lines(identity: DataFrame) -> DataFrame:
    """Valid identity data lines, once per line, with ``text``."""
    return valid_identity(data_lines(identity))


def first_profiles(profile_lines: DataFrame, include_header: bool = False) -> DataFrame:
    """For every profile id, the usable line that arrived first.

    Returns ``myid, line_id, sex, tier, lastcontact, pets, attr1, attr2``.  No
    de-duplication pass is needed: copies of a line tie and give the same winner.
    """
    lines = with_text(profile_lines) if include_header else header_skipped(profile_lines)
    usable = usable_profiles(lines).withColumn("myid", field(F.col("text"), 0))
    first = first_per_key(usable, "myid", ARRIVAL_ORDER, ["line_id", "text"])
    values = named_fields(F.col("text"), PROFILE_FIELDS)[1:]
    return first.select("myid", "line_id", *values)


def first_profile_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The right side of the export join: each id's first-arrived profile line."""
    return first_profiles(read_profile_lines(spark, tables_dir))


def join_first_profile(identity_valid: DataFrame, first: DataFrame, salt_hot_ids: bool = True) -> DataFrame:
    """Identity lines enriched by their id's first profile; profile values win.

    Output: ``line_id`` plus the eleven joined columns.  One row per identity
    line; the profile columns are NULL when the id has no profile.  Ids
    carried by an outsized share of identity lines are salted by line id (see
    ``operators.joins``).
    """
    return enrich(identity_valid.select("line_id", *named_fields(F.col("text"), IDENTITY_FIELDS)), first, salt_hot_ids)


def enrich(left: DataFrame, first: DataFrame, salt_hot_ids: bool = True) -> DataFrame:
    """``join_first_profile`` for lines that are already split into ``line_id`` and the identity fields."""
    right = first.select("myid", *PROFILE_VALUES)
    joined = left_join_first(left, right, "myid", spread_by="line_id" if salt_hot_ids else None)
    return joined.select(
        "line_id", "myid", "name", "lastname", "email", "engagement",
        right_wins("attr1", F.col("attr1")),
        *[right_wins(c) for c in ["sex", "tier", "lastcontact", "pets", "attr2"]],
    )


def joined_records(identity: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Stage two of the export over landing tables (see ``join_first_profile``)."""
    return join_first_profile(valid_identity_lines(identity), first_profiles(profile_lines))


def join_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid identity lines joined to their first profile, profile values winning."""
    return joined_records(read_identity_lines(spark, tables_dir), read_profile_lines(spark, tables_dir))


def join_unvalidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive variant: every identity line, header included, joined without validation.

    Identity lines need six fields and profile lines seven; header lines take
    part like any other line, so an identity header meets the first profile
    header when their id fields are equal.
    """
    identity = data_lines(read_identity_lines(spark, tables_dir), include_header=True)
    identity = identity.filter(F.size(F.split("text", ",", -1)) >= len(IDENTITY_FIELDS))
    first = first_profiles(read_profile_lines(spark, tables_dir), include_header=True)
    return join_first_profile(identity, first)


def contacts(joined: DataFrame, profile: ContactProfile = FLAT, keep: list[str] | None = None) -> DataFrame:
    """Contact records in export column order."""
    return project_contacts(joined, profile, keep)


def export_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical contact records: one per valid identity line, 19 columns."""
    return contacts(join_stage(spark, tables_dir), FLAT)


def export_contacts_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical contact records, destined for JSON Lines (see ``sinks``)."""
    return export_flat(spark, tables_dir)


def export_phone_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mobile phone record per exported contact, keyed by identity line."""
    return project_phones(join_stage(spark, tables_dir), keep=["line_id"])


def recoded_gender(profile_lines: DataFrame) -> DataFrame:
    sex = field(F.col("text"), 1)
    return usable_profiles(data_lines(profile_lines)).select("line_id", sex.alias("sex"),
                                                             recode_gender(sex).alias("gender"))


def recode_gender_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The protected export's gender letter for every usable profile line."""
    return recoded_gender(read_profile_lines(spark, tables_dir))


def nested_phones(profile_lines: DataFrame) -> DataFrame:
    phone = field(F.col("text"), 6)
    return usable_profiles(data_lines(profile_lines)).select("line_id", nest_phone(phone).alias("phone_numbers"))


def nest_phones_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The protected export's nested phone list for every usable profile line."""
    return nested_phones(read_profile_lines(spark, tables_dir))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results, used to check the plans above.

JOINED_RECORDS_SQL = _P + """
SELECT line_id, myid, name, lastname, email, engagement, attr1, sex, tier, lastcontact, pets, attr2 FROM joined
"""

FLAT_CONTACTS_SQL = _P + """
SELECT 'NONE' AS external_id, 'true' AS opted_in, 'NONE' AS external_id_type, email, 'NONE' AS locale,
       'NONE' AS ip, 'NONE' AS dob, 'NONE' AS address, 'NONE' AS city, 'NONE' AS state, 'NONE' AS zip,
       'NONE' AS country, sex AS gender, name AS first_name, lastname AS last_name, 'NONE' AS referral,
       attr2 AS phone_numbers, 'NONE' AS custom_1, 'NONE' AS custom_2
FROM joined
"""

PHONE_RECORDS_SQL = _P + "SELECT line_id, attr2 AS phone_numbers, 'mobile' AS phone_type FROM joined"

FIRST_PROFILE_PER_ID_SQL = _P + "SELECT myid, line_id, sex, tier, lastcontact, pets, attr1, attr2 FROM prf"

RECODED_GENDER_SQL = _P + """
SELECT line_id, f[2] AS sex, CASE WHEN f[2] = '0' THEN 'M' ELSE 'F' END AS gender FROM pru
"""

NESTED_PHONES_SQL = _P + """
SELECT line_id, [{'phone_number': f[7], 'phone_type': 'mobile'}] AS phone_numbers FROM pru
"""

UNVALIDATED_JOIN_SQL = """
WITH
il AS (SELECT * FROM (SELECT line_id, string_split(text, ',') AS f FROM (
         SELECT DISTINCT line_id, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
         FROM identity_lines)) WHERE len(f) >= 6),
pl AS (SELECT * FROM (SELECT line_id, src_file, line_no, landed_at, string_split(text, ',') AS f FROM (
         SELECT DISTINCT line_id, src_file, line_no, landed_at,
                CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
         FROM profile_lines)) WHERE len(f) >= 7),
pf AS (SELECT f[1] AS myid, f[2] AS sex, f[3] AS tier, f[4] AS lastcontact, f[5] AS pets, f[6] AS attr1, f[7] AS attr2
       FROM pl QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY landed_at, src_file, line_no, line_id) = 1)
SELECT i.line_id, i.f[1] AS myid, i.f[2] AS name, i.f[3] AS lastname, i.f[4] AS email, i.f[5] AS engagement,
       CASE WHEN p.myid IS NULL THEN i.f[6] ELSE p.attr1 END AS attr1, p.sex, p.tier, p.lastcontact, p.pets, p.attr2
FROM il i LEFT JOIN pf p ON i.f[1] = p.myid
"""
