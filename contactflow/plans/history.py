"""The lines of each id in the order they arrived: side by side, as versions, and as delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.text import field, named_fields
from contactflow.operators.ordered import with_neighbour, with_position
from contactflow.plans.diagnostics import usable_profile_rows
from contactflow.plans.export import valid_identity_lines
from contactflow.plans.lines import usable_profile_lines
from contactflow.plans.sql_common import LINES_PRELUDE as _P
from contactflow.sources.landed import PROFILE_FIELDS, read_identity_lines, read_profile_lines

_FILE_ORDER = ["landed_at", "src_file", "line_no"]
VALUES = PROFILE_FIELDS[1:]


def cogrouped_lines(identity: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Valid identity and usable profile lines of each id as rows, numbered in order of arrival.

    An id may have any number of lines; none of them meet in one row or task.
    """
    sides = [lines.select(field(F.col("text"), 0).alias("myid"), F.lit(source).alias("source"), *_FILE_ORDER, "line_id", "text")
             for source, lines in (("identity", valid_identity_lines(identity)), ("profile", usable_profile_lines(profile_lines)))]
    return with_position(sides[0].unionByName(sides[1]), ["myid", "source"], _FILE_ORDER, "position").select(
        "myid", "source", F.col("position").cast("bigint"), "line_id", "text")


def cogroup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identity and profile lines of every id, found on either side, one row a line."""
    return cogrouped_lines(read_identity_lines(spark, tables_dir), read_profile_lines(spark, tables_dir))


def write_cogrouped_lines(identity: DataFrame, profile_lines: DataFrame, path: str) -> str:
    """Write the co-grouped lines so that each id's lines stand together, in order, over as many files as needed."""
    order = ["myid", "source", "position"]
    cogrouped_lines(identity, profile_lines).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return path


def profile_versions(profile_lines: DataFrame) -> DataFrame:
    """Per id, the periods in which its profile values stayed the same.

    Of lines that landed at the same time the first in file order counts.
    """
    # Copies of a line tie, so no de-duplication is needed.
    counted = usable_profile_rows(profile_lines).groupBy("myid", "landed_at").agg(
        F.min(F.struct("src_file", "line_no", "line_id", "text")).alias("line"))
    lines = counted.select("myid", "landed_at", F.col("line.line_id").alias("line_id"), *named_fields(F.col("line.text"), PROFILE_FIELDS)[1:])
    values = lambda row: F.struct(*[F.col(f"{row}{c}") for c in ["myid", *VALUES]])
    order = ["myid", "landed_at"]
    begins = ~values("").eqNullSafe(values("before."))
    versions = with_neighbour(lines, order, "before").filter(F.col("before").isNull() | begins).drop("before")
    ended = F.when(F.col("next.myid") == F.col("myid"), F.col("next.landed_at"))
    return with_neighbour(versions, order, "next", following=True).select(
        "myid", F.col("landed_at").alias("valid_from"), ended.alias("valid_to"), "line_id", *VALUES)


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which profile values each id had from when until when."""
    return profile_versions(read_profile_lines(spark, tables_dir))


def arrival_lags(identity: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Per profile id, the time from its first identity line to its first profile line."""
    profiles = usable_profile_rows(profile_lines).groupBy("myid").agg(F.min("landed_at").alias("profile_landed_at"))
    people = valid_identity_lines(identity).groupBy(field(F.col("text"), 0).alias("myid")).agg(F.min("landed_at").alias("identity_landed_at"))
    seconds = (F.col("profile_landed_at") - F.col("identity_landed_at")).cast("interval second").cast("decimal(18,6)").cast("double")
    return profiles.join(people, "myid", "left").select("myid", "profile_landed_at", "identity_landed_at", seconds.alias("lag_seconds"))


def profile_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after its identity line each id's first profile landed, to size streaming state."""
    return arrival_lags(read_identity_lines(spark, tables_dir), read_profile_lines(spark, tables_dir))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results, used to check the plans above.

COGROUPED_LINES_SQL = _P + """,
sides AS (SELECT f[1] AS myid, 'identity' AS source, line_id, landed_at, src_file, line_no, text FROM idv WHERE is_valid
          UNION ALL SELECT f[1], 'profile', line_id, landed_at, src_file, line_no, text FROM pru)
SELECT myid, source, row_number() OVER (PARTITION BY myid, source ORDER BY landed_at, src_file, line_no) AS position, line_id, text FROM sides
"""

PROFILE_VERSIONS_SQL = _P + """,
counted AS (SELECT f[1] AS myid, landed_at, line_id, f[2:7] AS v FROM pru
            QUALIFY row_number() OVER (PARTITION BY f[1], landed_at ORDER BY src_file, line_no) = 1),
versions AS (SELECT * FROM counted QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY myid ORDER BY landed_at))
SELECT myid, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY myid ORDER BY landed_at) AS valid_to, line_id,
       v[1] AS sex, v[2] AS tier, v[3] AS lastcontact, v[4] AS pets, v[5] AS attr1, v[6] AS attr2
FROM versions
"""

ARRIVAL_LAGS_SQL = _P + """,
p AS (SELECT f[1] AS myid, min(landed_at) AS landed FROM pru GROUP BY 1),
i AS (SELECT f[1] AS myid, min(landed_at) AS landed FROM idv WHERE is_valid GROUP BY 1)
SELECT p.myid, p.landed AS profile_landed_at, i.landed AS identity_landed_at,
       (epoch_us(p.landed) - epoch_us(i.landed)) / 1e6 AS lag_seconds
FROM p LEFT JOIN i USING (myid)
"""
