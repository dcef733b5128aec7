"""Exact de-duplication of documents by content hash, confirmed byte by byte.

Two texts are equal when they are identical after every run of white space became one
space; a null text counts as empty.  One aggregate groups the texts by their 128-bit hash
*and* their bytes, so texts whose hashes collide stay apart.  Copies collapse on the map
side, so a group of any size costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.common import SPACE_RUN, attach, maybe_in, read_table, staged


def normalised(text: Column) -> Column:
    """``text`` with one space for each run of white space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def text_groups(docs: DataFrame) -> DataFrame:
    """One row per text: ``text_sha256, keep_id, group_size``, as in ``content_groups``."""
    texts = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    return staged(
        texts.groupBy(F.md5("body").alias("digest"), "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"), "text-groups")


def content_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the least ``doc_id`` among equal texts (a null id only if all are null)
    and ``kept`` marks the document that stays.  Rows that repeat a ``doc_id`` with equal
    text all carry the same marks; ``keep_first_copies`` reduces them to one row.  An empty
    table gives an empty result; other columns of ``docs`` are ignored.
    """
    groups = text_groups(docs)
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    rows = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return attach(rows, groups, "text_sha256", "group_size", total).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text occurs under a smaller ``doc_id``.

    All columns stay.  Of rows that repeat both id and text, one stays.
    """
    groups = text_groups(docs)
    own = docs.withColumn("__own", F.sha2(normalised(F.col("text")), 256))
    # Texts that occur once stay where they are; only the others are shuffled.
    marked = maybe_in(own, "__own", groups.where("group_size > 1").select("text_sha256"), "__shared")
    first = groups.select(F.col("keep_id").alias("__id"), F.col("text_sha256").alias("__digest"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__digest"))
    kept = marked.where("__shared").join(first, same, "left_semi").dropDuplicates(["doc_id", "__own"])
    return marked.where("not __shared").unionByName(kept).select(docs.columns)


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another's text, and which copy of each text stays."""
    return content_groups(read_table(spark, tables, "documents"))
