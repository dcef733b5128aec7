"""Table access, staged tables and joins that tolerate hot keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.session import scratch_dir

# White space between words, as a character class of Java and Python regular expressions.
SPACE_RUN = r"[ \t-\r]+"
# Bits of the filter behind ``maybe_in``.
FILTER_BITS = 1 << 26
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder below ``spark.checkpoint.dir`` and read again.

    Cuts the lineage: what follows re-reads files that every executor can see,
    however many executors are lost.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def maybe_in(rows: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag`` that is true wherever ``column`` is among ``values``.

    ``values`` has one column.  The flag is false for nearly all other rows, which then need not
    be shuffled; a join on the flagged rows gives the exact answer.  Behind it is a hashed bitmap of
    ``FILTER_BITS`` bits, so the broadcast never exceeds 8 MB; with very many values more rows are
    flagged in vain.
    """
    slot = lambda value: F.pmod(F.xxhash64(value), F.lit(FILTER_BITS))
    bitmaps = values.select(slot(F.col(values.columns[0])).alias("s")).groupBy(F.bitmap_bucket_number("s").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("__bits"))
    own = slot(F.col(column))
    at = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    return (rows.withColumn("__bucket", F.bitmap_bucket_number(own)).join(F.broadcast(bitmaps), "__bucket", "left")
            .withColumn(flag, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("__bucket", "__bits"))


def attach(rows: DataFrame, facts: DataFrame, key: str, weight: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per ``key``; an inner join.

    ``weight`` is a column of ``facts``: how many of the ``total`` rows hold the key.
    A key with more rows than one shuffle partition should take is answered from a
    broadcast table instead of the shuffle.  At most as many keys as there are shuffle
    partitions can be that heavy, which bounds the broadcast.
    """
    bound = max(1, total // shuffle_partitions(rows.sparkSession))
    heavy = F.broadcast(facts.where(F.col(weight) > bound))
    light = facts.where(F.col(weight) <= bound)
    others = rows.join(heavy.select(key), key, "left_anti")
    return rows.join(heavy, key).unionByName(others.join(light, key))


def running_total(rows: DataFrame, part: str, amount: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over all smaller values of ``part``, a small integer.

    ``part`` numbers the tasks that wrote ``rows``, so one figure a task goes through the driver.
    """
    spark = rows.sparkSession
    sums = sorted(map(tuple, rows.groupBy(part).agg(F.sum(amount)).collect()))
    before = np.cumsum([0, *(total for _, total in sums)]).tolist()
    earlier = spark.createDataFrame([(at, total) for (at, _), total in zip(sums, before)], f"{part} int, {name} bigint")
    return rows.join(F.broadcast(earlier), part)


def numbered(rows: DataFrame, *order: Column, name: str) -> DataFrame:
    """``rows`` with their place in the given order, from 1, as ``name``.

    The rows are sorted in ranges, by as many tasks as Spark deals them to; the ranges' sizes then
    give each row its place.
    """
    index = F.monotonically_increasing_id()
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", index)
    placed = staged(placed.withColumn("__part", F.shiftright("__at", 33).cast("int")), "order").withColumn("__one", F.lit(1))
    place = F.col("__earlier") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return running_total(placed, "__part", "__one", "__earlier").withColumn(name, place).drop("__at", "__part", "__one", "__earlier")


def word_hashes(text: Column, folded: bool = False) -> Column:
    """The 64-bit hashes of the words of ``text``, an array; null has no words.

    ``folded`` words differ neither in case nor in ASCII punctuation, and words of punctuation
    alone do not count.
    """
    if folded:
        text = F.translate(F.lower(text), PUNCTUATION, "")
    words = F.split(F.coalesce(text, F.lit("")), SPACE_RUN)
    return F.array_remove(F.transform(words, lambda word: F.xxhash64(word)), F.xxhash64(F.lit("")))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each position; one of all words if there are fewer."""
    count = max(len(words) - length + 1, min(len(words), 1))
    total = np.zeros(count, np.uint64)
    for at in range(min(length, len(words))):
        total = mix(total + words[at:at + count])
    return total


def batch_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The joined values of a column of integer lists, unsigned, and where each list begins and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.concatenate([[0], np.cumsum(lengths)])
