"""Reconciliation and audit queries around the export join.

They answer the questions a data team asks before and after a run: which
lines found no profile, which profiles were dropped or shadowed, which ids are
shared or hot, how each landed file validated, and which files arrived twice.
Counts per id use the two-level scheme of ``operators.aggregate`` so that a hot
id never lands on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.email import email_domain
from contactflow.functions.text import field, field_count
from contactflow.operators.aggregate import count_distinct_per_group
from contactflow.operators.joins import RIGHT, cogroup, left_join_first
from contactflow.plans.export import first_profiles, valid_identity_lines
from contactflow.plans.sql_common import EMAIL_FULL_MATCH_SQL, PROFILE_COUNTS_CTE as _PC, LINES_PRELUDE as _P
from contactflow.sources.landed import (
    EMAIL_INDEX, PROFILE_FIELDS, header_skipped, identity_is_valid, is_blank, once_per_line,
    read_identity_lines, read_profile_lines, usable_profiles, with_text,
)

DEFAULT_TOP_K = 10


def _myid():
    return field(F.col("text"), 0).alias("myid")


def valid_ids(identity: DataFrame) -> DataFrame:
    """Distinct ids carried by valid identity lines (no de-duplication needed)."""
    lines = header_skipped(identity)
    return lines.filter(~is_blank(F.col("text")) & identity_is_valid(F.col("text"))).select(_myid()).distinct()


def usable_profile_rows(profile_lines: DataFrame) -> DataFrame:
    """Usable profile data lines with ``myid``; copies kept (callers count distinct)."""
    return usable_profiles(header_skipped(profile_lines)).select(_myid(), "line_id", "src_file", "line_no",
                                                                  "landed_at", "text")


def profile_counts(profile_lines: DataFrame) -> DataFrame:
    """``myid, n``: usable profile lines per id, each line counted once."""
    return count_distinct_per_group(usable_profile_rows(profile_lines), ["myid"], "line_id", "n")


def unmatched_identity(identity: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Valid identity lines whose id has no usable profile (hot ids salted)."""
    profile_ids = usable_profile_rows(profile_lines).select("myid").distinct().withColumn("seen", F.lit(True))
    valid = valid_identity_lines(identity).select(
        "line_id", _myid(), field(F.col("text"), EMAIL_INDEX).alias("email"))
    joined = left_join_first(valid, profile_ids, "myid", spread_by="line_id")
    return joined.filter(F.col(RIGHT).isNull()).select("line_id", "myid", "email")


def unmatched_identity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid identity lines whose id has no usable profile line."""
    return unmatched_identity(read_identity_lines(spark, tables_dir), read_profile_lines(spark, tables_dir))


def orphan_profiles(identity: DataFrame, profile_lines: DataFrame) -> DataFrame:
    counts = profile_counts(profile_lines)
    return (counts.join(valid_ids(identity), "myid", "left_anti")
            .select("myid", F.col("n").alias("profile_lines")))


def orphan_profile_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile ids that no valid identity line carries, with their line counts."""
    return orphan_profiles(read_identity_lines(spark, tables_dir), read_profile_lines(spark, tables_dir))


def shadowed_profiles(identity: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Usable profile lines of exported ids that lose to an earlier line of the id.

    The winner per id comes from the partial-aggregate ``first_profiles``; the
    lines are then joined to it by id (many to one), never windowed per id.
    """
    first = first_profiles(profile_lines).select("myid", F.col("line_id").alias("first_line_id"))
    first = first.join(valid_ids(identity), "myid", "left_semi")
    lines = once_per_line(usable_profile_rows(profile_lines)).select("myid", "line_id")
    joined = left_join_first(lines, first, "myid", spread_by="line_id", how="inner")
    first_line = F.col(f"{RIGHT}.first_line_id")
    return joined.filter(F.col("line_id") != first_line).select("line_id", "myid", first_line.alias("first_line_id"))


def shadowed_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines that never reach the export because an earlier one wins."""
    return shadowed_profiles(read_identity_lines(spark, tables_dir), read_profile_lines(spark, tables_dir))


def shared_ids(identity: DataFrame) -> DataFrame:
    valid = valid_identity_lines(identity).select(
        "line_id", _myid(), field(F.col("text"), EMAIL_INDEX).alias("email"))
    per_email = count_distinct_per_group(valid, ["myid"], "email", "distinct_emails",
                                         extra={"valid_lines": F.sum("__n")})
    return (per_email.filter(F.col("valid_lines") >= 2)
            .select("myid", F.col("valid_lines").cast("bigint"), F.col("distinct_emails").cast("bigint")))


def shared_identity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids carried by two or more valid identity lines, with their distinct e-mails."""
    return shared_ids(read_identity_lines(spark, tables_dir))


def top_ids(profile_lines: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` ids with the most usable profile lines (ties by id).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition; the ``k`` winners are then numbered in
    one sorted array (bounded by ``k``), and the total for ``share`` is a
    scalar subquery over the same counts, so no other data meets on one task.
    """
    counts = profile_counts(profile_lines)
    total = counts.select(F.sum("n")).scalar()
    top = counts.orderBy(F.col("n").desc(), F.col("myid").asc()).limit(k)
    ordered = top.agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg"), "myid", "n"))).alias("rows"))
    ranked = ordered.select(F.posexplode("rows").alias("pos", "row"))
    return ranked.select((F.col("pos") + 1).cast("int").alias("rank"), F.col("row.myid").alias("myid"),
                         F.col("row.n").alias("profile_lines"), (F.col("row.n") / total).cast("double").alias("share"))


def top_profile_ids(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Hot keys of the export join: ids with the most profile lines."""
    return top_ids(read_profile_lines(spark, tables_dir), k)


def match_summary(identity: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """One row of reconciliation counts for an export run.

    Each table is read once.  Its lines become ``myid, line_id, kind``, which are counted per id and
    then summed; partial counts keep a hot id from landing on a single task.
    """
    text = F.col("text")
    ident = header_skipped(identity).filter(~is_blank(text)).select(
        _myid(), "line_id", F.when(identity_is_valid(text), "valid").otherwise("invalid").alias("kind"))
    prof = header_skipped(profile_lines).filter(~is_blank(text)).select(
        _myid(), "line_id", F.when(field_count(text) >= len(PROFILE_FIELDS), "usable").otherwise("reject").alias("kind"))
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1)).alias(kind)
    per_id = ident.unionByName(prof).distinct().groupBy("myid").agg(*[count(kind) for kind in ("valid", "invalid", "usable", "reject")])
    valid, usable = F.col("valid"), F.col("usable")
    sums = {
        "identity_lines": valid + F.col("invalid"), "valid_lines": valid, "invalid_lines": F.col("invalid"),
        "matched_lines": F.when(usable > 0, valid), "unmatched_lines": F.when(usable == 0, valid),
        "profile_lines": usable, "profile_rejects": F.col("reject"),
        "orphan_ids": F.when((usable > 0) & (valid == 0), 1), "plain_join_rows": valid * F.greatest(F.lit(1), usable)}
    return per_id.agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name) for name, value in sums.items()])


def join_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines in, valid, invalid, matched, unmatched, rejected, orphans, plain-join rows."""
    return match_summary(read_identity_lines(spark, tables_dir), read_profile_lines(spark, tables_dir))


def domain_counts(identity: DataFrame) -> DataFrame:
    valid = valid_identity_lines(identity).select(
        _myid(), email_domain(field(F.col("text"), EMAIL_INDEX)).alias("domain"))
    return count_distinct_per_group(valid, ["domain"], "myid", "distinct_ids",
                                    extra={"valid_lines": F.sum("__n")}).select(
        "domain", F.col("valid_lines").cast("bigint"), F.col("distinct_ids").cast("bigint"))


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid contacts and distinct ids per e-mail domain (case-folded)."""
    return domain_counts(read_identity_lines(spark, tables_dir))


def counts_by_file(identity: DataFrame) -> DataFrame:
    lines = with_text(once_per_line(identity))
    data = F.col("line_no") > 0
    blank = is_blank(F.col("text"))
    valid = identity_is_valid(F.col("text"))
    return lines.groupBy("src_file").agg(
        F.count(F.when(data, 1)).cast("bigint").alias("data_lines"),
        F.count(F.when(data & blank, 1)).cast("bigint").alias("blank_lines"),
        F.count(F.when(data & ~blank & valid, 1)).cast("bigint").alias("valid_lines"),
        F.count(F.when(data & ~blank & ~valid, 1)).cast("bigint").alias("invalid_lines"),
    )


def validation_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank, valid and invalid data lines per landed identity file."""
    return counts_by_file(read_identity_lines(spark, tables_dir))


def redeliveries(lines: DataFrame, source: str) -> DataFrame:
    per_line = lines.groupBy("src_file", "line_id").agg(F.count(F.lit(1)).alias("rows"))
    per_file = per_line.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines"), F.max("rows").alias("copies"))
    return per_file.filter(F.col("copies") > 1).select(
        F.lit(source).alias("source"), "src_file", F.col("lines").cast("bigint"), F.col("copies").cast("bigint"))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files some of whose lines arrived more than once."""
    return redeliveries(read_identity_lines(spark, tables_dir), "identity").unionByName(
        redeliveries(read_profile_lines(spark, tables_dir), "profile"))


def cogrouped(identity: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Per id on either side, the ascending line ids of each side.

    The arrays are the requested output, so a hot id yields a long array; the
    inputs are first reduced to distinct ``(myid, line_id)`` pairs so only two
    longs per line travel.
    """
    ident = valid_identity_lines(identity).select(_myid(), "line_id")
    prof = usable_profile_rows(profile_lines).select("myid", "line_id").distinct()
    grouped = cogroup({"identity_line_ids": ident, "profile_line_ids": prof}, "myid", "line_id")
    return grouped.select("myid", "identity_line_ids", "profile_line_ids")


def cogroup_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid identity and usable profile line ids, grouped by id on both sides."""
    return cogrouped(read_identity_lines(spark, tables_dir), read_profile_lines(spark, tables_dir))


LATE_AFTER_DAYS = 1
PATH_DATE_PATTERN = r"(?:^|/)landing/[^/]+/(\d{4})/(\d{2})/(\d{2})/"


def path_batch_date(src_file):
    """The batch date encoded in a landing path ``landing/<kind>/yyyy/MM/dd/...``; NULL if there is none."""
    parts = [F.regexp_extract(src_file, PATH_DATE_PATTERN, i) for i in (1, 2, 3)]
    return F.concat_ws("-", *parts).try_cast("date")


def late_files(lines: DataFrame, source: str, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Files of one landing table that arrived more than ``after_days`` after their batch date."""
    per_file = lines.groupBy("src_file").agg(F.min("landed_at").alias("landed_at"))
    dated = per_file.select(F.lit(source).alias("source"), "src_file",
                            path_batch_date(F.col("src_file")).alias("batch_date"), "landed_at")
    lag = F.datediff(F.to_date("landed_at"), F.col("batch_date"))
    return dated.withColumn("lag_days", lag.cast("int")).filter(F.col("lag_days") > after_days)


def late_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that arrived days after their batch date, with the lag.

    Late files are what streaming counts per batch date must absorb; the lag
    distribution sizes how long per-date state has to stay open.
    """
    return late_files(read_identity_lines(spark, tables_dir), "identity").unionByName(
        late_files(read_profile_lines(spark, tables_dir), "profile"))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results, used to check the plans above.

UNMATCHED_IDENTITY_SQL = _P + """
SELECT line_id, f[1] AS myid, f[4] AS email FROM idv
WHERE is_valid AND f[1] NOT IN (SELECT f[1] FROM pru)
"""

ORPHAN_PROFILES_SQL = _P + _PC + """
SELECT myid, n AS profile_lines FROM pcount
WHERE myid NOT IN (SELECT f[1] FROM idv WHERE is_valid)
"""

SHADOWED_PROFILES_SQL = _P + """
SELECT u.line_id, u.f[1] AS myid, p.line_id AS first_line_id
FROM pru u JOIN prf p ON u.f[1] = p.myid
WHERE u.line_id <> p.line_id AND p.myid IN (SELECT f[1] FROM idv WHERE is_valid)
"""

SHARED_IDS_SQL = _P + """
SELECT f[1] AS myid, count(*) AS valid_lines, count(DISTINCT f[4]) AS distinct_emails
FROM idv WHERE is_valid GROUP BY f[1] HAVING count(*) >= 2
"""

TOP_PROFILE_IDS_SQL = _P + _PC + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, myid) AS INTEGER) AS rank, myid, n AS profile_lines,
       n / (SELECT sum(n) FROM pcount) AS share
FROM pcount ORDER BY n DESC, myid LIMIT 10
"""

MATCH_SUMMARY_SQL = _P + _PC + """
SELECT (SELECT count(*) FROM idv) AS identity_lines,
       (SELECT count(*) FROM idv WHERE is_valid) AS valid_lines,
       (SELECT count(*) FROM idv WHERE NOT is_valid) AS invalid_lines,
       (SELECT count(*) FROM idv WHERE is_valid AND f[1] IN (SELECT myid FROM prf)) AS matched_lines,
       (SELECT count(*) FROM idv WHERE is_valid AND f[1] NOT IN (SELECT myid FROM prf)) AS unmatched_lines,
       (SELECT count(*) FROM pru) AS profile_lines,
       (SELECT count(*) FROM prl WHERE text <> '' AND len(string_split(text, ',')) < 7) AS profile_rejects,
       (SELECT count(*) FROM pcount WHERE myid NOT IN (SELECT f[1] FROM idv WHERE is_valid)) AS orphan_ids,
       (SELECT coalesce(sum(greatest(1, coalesce(c.n, 0))), 0) FROM idv v LEFT JOIN pcount c ON v.f[1] = c.myid
        WHERE v.is_valid) AS plain_join_rows
"""

DOMAIN_COUNTS_SQL = _P + """
SELECT lower(split_part(f[4], '@', 2)) AS domain, count(*) AS valid_lines, count(DISTINCT f[1]) AS distinct_ids
FROM idv WHERE is_valid GROUP BY 1
"""

COUNTS_BY_FILE_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, src_file, line_no,
                  CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
           FROM identity_lines),
c AS (SELECT src_file, line_no, text, string_split(text, ',') AS f FROM l)
SELECT src_file,
       count(*) FILTER (WHERE line_no > 0) AS data_lines,
       count(*) FILTER (WHERE line_no > 0 AND text = '') AS blank_lines,
       count(*) FILTER (WHERE line_no > 0 AND text <> '' AND len(f) >= 6
                        AND regexp_full_match(f[4], '{EMAIL_FULL_MATCH_SQL}')) AS valid_lines,
       count(*) FILTER (WHERE line_no > 0 AND text <> '' AND NOT coalesce(len(f) >= 6
                        AND regexp_full_match(f[4], '{EMAIL_FULL_MATCH_SQL}'), false)) AS invalid_lines
FROM c GROUP BY src_file
"""

REDELIVERED_FILES_SQL = """
SELECT 'identity' AS source, src_file, count(DISTINCT line_id) AS lines, max(c) AS copies
FROM (SELECT src_file, line_id, count(*) AS c FROM identity_lines GROUP BY 1, 2) GROUP BY 2 HAVING max(c) > 1
UNION ALL
SELECT 'profile' AS source, src_file, count(DISTINCT line_id) AS lines, max(c) AS copies
FROM (SELECT src_file, line_id, count(*) AS c FROM profile_lines GROUP BY 1, 2) GROUP BY 2 HAVING max(c) > 1
"""

COGROUP_BY_ID_SQL = _P + """
, i AS (SELECT f[1] AS myid, list_sort(list(line_id)) AS ids FROM idv WHERE is_valid GROUP BY 1),
p AS (SELECT f[1] AS myid, list_sort(list(DISTINCT line_id)) AS ids FROM pru GROUP BY 1)
SELECT coalesce(i.myid, p.myid) AS myid, coalesce(i.ids, []) AS identity_line_ids,
       coalesce(p.ids, []) AS profile_line_ids
FROM i FULL OUTER JOIN p ON i.myid = p.myid
"""

LATE_LANDED_FILES_SQL = """
WITH f AS (
  SELECT 'identity' AS source, src_file, min(landed_at) AS landed_at FROM identity_lines GROUP BY src_file
  UNION ALL
  SELECT 'profile' AS source, src_file, min(landed_at) AS landed_at FROM profile_lines GROUP BY src_file
), d AS (
  SELECT source, src_file,
         make_date(CAST(regexp_extract(src_file, '^landing/[^/]+/(\\d{4})/(\\d{2})/(\\d{2})/', 1) AS INTEGER),
                   CAST(regexp_extract(src_file, '^landing/[^/]+/(\\d{4})/(\\d{2})/(\\d{2})/', 2) AS INTEGER),
                   CAST(regexp_extract(src_file, '^landing/[^/]+/(\\d{4})/(\\d{2})/(\\d{2})/', 3) AS INTEGER))
           AS batch_date, landed_at
  FROM f
)
SELECT source, src_file, batch_date, landed_at, CAST(date_diff('day', batch_date, CAST(landed_at AS DATE)) AS INTEGER)
       AS lag_days
FROM d WHERE date_diff('day', batch_date, CAST(landed_at AS DATE)) > 1
"""
