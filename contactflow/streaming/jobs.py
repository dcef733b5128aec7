"""Streaming jobs over landed lines.

Every ``start_*`` function takes a stream of landed-line records (see
``sources.landed_stream``), an output folder and a checkpoint folder, starts
the query and returns it; the matching ``read_*`` function returns the current
result as a batch DataFrame.  The default trigger processes everything that
has landed and stops (``availableNow``); pass ``{"processingTime": "1 minute"}``
to keep running.

Re-delivered files repeat line ids however late they arrive, so line-level
jobs de-duplicate on ``line_id`` in operator state.  The first-profile job
needs no such state: its ``min`` over the arrival order ignores copies.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contactflow.functions.text import field
from contactflow.operators.joins import first_per_key
from contactflow.plans.export import ARRIVAL_ORDER
from contactflow.sources.landed import (
    LANDED_COLUMNS, PROFILE_FIELDS, identity_is_valid, is_blank, usable_profiles, with_text,
)
from contactflow.streaming.changelog import append_batches, latest, read_or_empty

DEFAULT_TRIGGER = {"availableNow": True}
BATCH_DATE_PATTERN = r"landing/identity/(\d{4})/(\d{2})/(\d{2})/"


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, *, sink: str | None = None, path: str | None = None,
           mode: str = "append", foreach_batch=None, partition_by=None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(
        **(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format(sink).start(path)


def once_per_line_id(lines: DataFrame) -> DataFrame:
    """Each ``line_id`` once, however late a re-delivery arrives.

    The state keeps every line id seen (in RocksDB, spread over the state partitions).
    """
    return lines.dropDuplicates(["line_id"])


def append_unseen(out_dir: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending the lines whose ``line_id`` is not in ``out_dir`` yet.

    No state is kept.  A copy repeats the ``landed_at`` of its original, so each batch is compared only
    with the landed lines of the dates it holds, however much has landed before.  A batch that is run
    again after a failure adds just what was missing.
    """
    def write(batch: DataFrame, _: int) -> None:
        dated = batch.dropDuplicates(["line_id"]).withColumn("landed_date", F.to_date("landed_at"))
        dates = [row[0] for row in batch.select(F.to_date("landed_at")).distinct().collect()]
        seen = read_or_empty(batch.sparkSession, out_dir, T._parse_datatype_string("line_id long, landed_date date"))
        seen = seen.filter(F.col("landed_date").isNull() | F.col("landed_date").isin([date for date in dates if date]))
        unseen = dated.join(seen.select("line_id"), "line_id", "left_anti")
        unseen.write.mode("append").partitionBy("landed_date", *partition_by).parquet(out_dir)

    return write


def new_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (header skipped) seen for the first time, with ``text``."""
    return with_text(once_per_line_id(lines.filter(F.col("line_no") > 0)))


# -- validation --------------------------------------------------------------------------------

def _validated(data_lines: DataFrame, *more: str) -> DataFrame:
    text = F.col("text")
    return data_lines.filter(~is_blank(text)).select("line_id", "text", identity_is_valid(text).alias("is_valid"), *more)


def start_validate_identity(lines: DataFrame, out_dir: str, checkpoint: str,
                            trigger: dict | None = None, bounded_state: bool = False) -> StreamingQuery:
    """Route each identity data line once to ``is_valid=true`` or ``is_valid=false``.

    The file sink commits each micro-batch through its own log, so a restart
    never writes a line twice; the partition folders are the two outputs.  With
    ``bounded_state`` line ids are looked up in the output instead of kept in state
    (see ``append_unseen``); a folder takes one of the two ways from its first run on.
    """
    if bounded_state:
        data = with_text(lines.filter(F.col("line_no") > 0))
        return _start(_validated(data, "landed_at"), checkpoint, trigger, foreach_batch=append_unseen(out_dir, ["is_valid"]))
    return _start(_validated(new_data_lines(lines)), checkpoint, trigger, sink="parquet", path=out_dir,
                  partition_by=["is_valid"])


def read_validated(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "line_id long, text string, is_valid boolean"
    return read_or_empty(spark, out_dir, T._parse_datatype_string(schema)).select("line_id", "text", "is_valid")


# -- exactly-once landing ----------------------------------------------------------------------

def start_dedup_landed(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                       bounded_state: bool = False) -> StreamingQuery:
    """Land every line (headers and blanks included) into a table once per ``line_id``.

    ``bounded_state`` as in ``start_validate_identity``.
    """
    if bounded_state:
        return _start(lines.select(*LANDED_COLUMNS), checkpoint, trigger, foreach_batch=append_unseen(out_dir))
    return _start(once_per_line_id(lines).select(*LANDED_COLUMNS), checkpoint, trigger, sink="parquet", path=out_dir)


def read_landed_once(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("src_file", T.StringType()),
                           T.StructField("line_no", T.LongType()), T.StructField("landed_at", T.TimestampNTZType()),
                           T.StructField("line", T.StringType())])
    return read_or_empty(spark, out_dir, schema).select(*LANDED_COLUMNS)


# -- running counts ----------------------------------------------------------------------------

def _counted(lines: DataFrame, group: F.Column, name: str, counts: dict[str, F.Column]) -> DataFrame:
    text = F.col("text")
    checked = new_data_lines(lines).filter(~is_blank(text)).withColumn("__valid", identity_is_valid(text))
    return checked.groupBy(group.alias(name)).agg(*[c.cast("long").alias(k) for k, c in counts.items()])


def batch_date(src_file: F.Column) -> F.Column:
    """The batch date in a landing path ``landing/identity/yyyy/MM/dd/...``; NULL if there is none."""
    parts = [F.regexp_extract(src_file, BATCH_DATE_PATTERN, i) for i in (1, 2, 3)]
    return F.concat_ws("-", *parts).try_cast("date")


def start_daily_batch_counts(lines: DataFrame, out_dir: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Valid and invalid lines per batch date; late files update past dates."""
    counts = _counted(lines, batch_date(F.col("src_file")), "batch_date", {
        "valid_lines": F.count(F.when(F.col("__valid"), 1)),
        "invalid_lines": F.count(F.when(~F.col("__valid"), 1))})
    return _start(counts, checkpoint, trigger, mode="update", foreach_batch=append_batches(out_dir))


def read_daily_batch_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "batch_date date, valid_lines long, invalid_lines long, batch_id long"
    return latest(read_or_empty(spark, out_dir, T._parse_datatype_string(schema)), ["batch_date"])


def arrival_hour(landed_at: F.Column) -> F.Column:
    """``landed_at`` cut to the hour, still without zone (``date_trunc`` would add one)."""
    return F.make_timestamp_ntz(F.year(landed_at), F.month(landed_at), F.dayofmonth(landed_at),
                                F.hour(landed_at), F.lit(0), F.lit(0))


def start_hourly_landing_counts(lines: DataFrame, out_dir: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Non-blank and invalid lines per hour of arrival."""
    counts = _counted(lines, arrival_hour(F.col("landed_at")), "hour", {
        "lines": F.count(F.lit(1)),
        "invalid_lines": F.count(F.when(~F.col("__valid"), 1))})
    return _start(counts, checkpoint, trigger, mode="update", foreach_batch=append_batches(out_dir))


def read_hourly_landing_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "hour timestamp_ntz, lines long, invalid_lines long, batch_id long"
    return latest(read_or_empty(spark, out_dir, T._parse_datatype_string(schema)), ["hour"])


# -- first profile per id ----------------------------------------------------------------------

FIRST_PROFILE_SCHEMA = T.StructType(
    [T.StructField("myid", T.StringType()), T.StructField("line_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PROFILE_FIELDS[1:]]
    + [T.StructField("batch_id", T.LongType())])


def first_profile_stream(lines: DataFrame) -> DataFrame:
    usable = usable_profiles(with_text(lines.filter(F.col("line_no") > 0)))
    usable = usable.withColumn("myid", field(F.col("text"), 0))
    first = first_per_key(usable, "myid", ARRIVAL_ORDER, ["line_id", "text"])
    values = [field(F.col("text"), i + 1).alias(c) for i, c in enumerate(PROFILE_FIELDS[1:])]
    return first.select("myid", "line_id", *values)


def start_first_profile_per_id(lines: DataFrame, out_dir: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep the first-arrived usable profile line per id, upserted by id."""
    return _start(first_profile_stream(lines), checkpoint, trigger, mode="update",
                  foreach_batch=append_batches(out_dir))


def read_first_profile_per_id(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest(read_or_empty(spark, out_dir, FIRST_PROFILE_SCHEMA), ["myid"])


def checkpoint_for(root: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folders for job ``name`` below ``root``."""
    return os.path.join(root, name, "out"), os.path.join(root, name, "checkpoint")
