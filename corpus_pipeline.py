"""From raw documents to packed training sequences.

Each stage works on what the stage before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactflow.llm.common import read_table, staged
from contactflow.llm.decontamination import without_benchmark_passages
from contactflow.llm.exact_dedup import keep_first_copies
from contactflow.llm.near_duplicates import keep_one_of_each_group
from contactflow.llm.packing import pack, ranks_path
from contactflow.llm.toxicity import without_toxic_texts


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return without_toxic_texts(docs, read_table(spark, tables, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each text."""
    return keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group of similar texts."""
    return keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return pack(docs, ranks_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed sequences of the table ``documents`` in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
