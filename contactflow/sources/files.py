"""Raw landed files: reading CSV files as lines, one dataset per glob.

The landing tables hold one row per file line; these readers build the same
shape from the files themselves.  ``read_lines_skip_header`` uses the CSV
reader with a single string column and no quoting, so Spark drops exactly the
first line of every file (also when a file is split across tasks) and leaves
every other line verbatim.  The separator is a three-character string that
does not occur in landed text, so a line is never cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow.functions.records import with_records

LINE_SEPARATOR_GUARD = "\u0001\u0002\u0003"


def read_lines(spark: SparkSession, path_or_glob: str) -> DataFrame:
    """Every line of every matching file, with its source file."""
    df = spark.read.option("lineSep", "\n").text(path_or_glob)
    return df.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("src_file"))


def read_lines_skip_header(spark: SparkSession, path_or_glob: str) -> DataFrame:
    """Every line but the first of each matching file, with its source file.

    Blank lines are not returned (the CSV reader skips them); they carry no data.
    """
    df = (spark.read.schema("line string")
          .options(header="true", sep=LINE_SEPARATOR_GUARD, quote="", escape="", comment="",
                   ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                   nullValue=None, emptyValue="", mode="PERMISSIVE", multiLine="false")
          .csv(path_or_glob))
    return df.select("line", F.col("_metadata.file_path").alias("src_file"))


def read_records(spark: SparkSession, path_or_glob: str, keys: list[str]) -> DataFrame:
    """Record files (one JSON object or Python-2 dict per line) as a table of ``keys``.

    Adds ``src_file`` and ``is_record``; lines that are not records keep
    ``is_record`` false and every key NULL, so callers can quarantine them.
    """
    return with_records(read_lines(spark, path_or_glob), "line", keys)


ROW_INDEX_BITS = 33
FILE_NUMBER_SHIFT = 40


def landed_from_files(spark: SparkSession, path_or_glob: str, by_arrival: bool = True) -> DataFrame:
    """Raw landed CSV files in the landing-table shape, so every query runs on them.

    * ``src_file`` -- the file's path; ``landed_at`` -- its modification time,
      as a UTC wall-clock time without zone.  Copying files changes their times; without
      ``by_arrival`` all lines have the same time, and path and position alone order them.
    * ``line_no`` -- an order key, not a count: the byte offset where a split of
      the file starts plus the row's index inside that split.  Each line takes
      at least one byte, so the key grows strictly in file order, and it is 0
      exactly for the first line of a file (the header).
    * ``line_id`` -- the file's number, in order of path, above the 40 bits of ``line_no``.

    Only LF ends a line; a CR before it stays in ``line``, as in the landing tables.

    A task may read many small files, and its row numbers run on across them, so
    each split's rows are counted from the split's own first row.  That takes one
    aggregate with a row per split; the lines themselves are joined to it.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_INDEX_BITS) - 1))
    df = spark.read.option("lineSep", "\n").text(path_or_glob).select(
        "value", F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("modified"), row_in_task.alias("row"))
    # The window numbers files, one row per split; no line passes through it.
    firsts = df.groupBy("src_file", "split").agg(F.min("row").alias("first_row")).withColumn(
        "file_no", F.dense_rank().over(Window.orderBy("src_file")))
    df = df.join(firsts, ["src_file", "split"])
    line_no = (F.col("split") + F.col("row") - F.col("first_row")).cast("long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    landed_at = F.convert_timezone(F.lit(zone), F.lit("UTC"),
                                   F.col("modified").cast("timestamp_ntz")) if by_arrival else F.lit("1970-01-01").cast("timestamp_ntz")
    shaped = df.select(
        "src_file",
        line_no.alias("line_no"),
        landed_at.alias("landed_at"),
        F.col("value").alias("line"), "file_no")
    return shaped.select((F.shiftleft(F.col("file_no").cast("bigint"), FILE_NUMBER_SHIFT) + F.col("line_no")).alias("line_id"),
                         "src_file", "line_no", "landed_at", "line")
