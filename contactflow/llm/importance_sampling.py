"""Choosing documents that resemble a target collection, by importance resampling.

A document's features are its runs of one to three words, each hashed to a bucket by CRC-32.  How
much more often a bucket is hit in the target than in all documents gives the gain of its features;
a document's weight is the sum over its features, and Gumbel noise on the weights turns picking the
highest scores into sampling without replacement.

No run of words is hashed on its own.  The words of a batch are scanned once, keeping the CRC up to
the end of each word.  The CRC of a run then follows from two of them: that up to its start, shifted
by the run's length (a linear map over GF(2), looked up in tables), cancels out of that up to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.common import numbered, read_table, staged

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
CRC_POLYNOMIAL = 0xEDB88320
# Words scanned at once.
SCANNED_WORDS = 500_000

# Bytes that are ASCII letters, in lower case, or digits, or part of a non-ASCII character; all others separate words.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


@cache
def _byte_steps() -> np.ndarray:
    """What one zero byte makes of a CRC register, by its lowest byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(CRC_POLYNOMIAL), steps >> 1)
    return steps


@cache
def _shift_tables() -> list[np.ndarray]:
    """For each digit of a length to base 256: the images of every byte of a CRC under that many zero bytes."""
    steps, tables = _byte_steps(), []
    image = np.uint32(1) << np.arange(32, dtype=np.uint32)
    advance = lambda crc: steps[crc & 0xFF] ^ (crc >> 8)
    for _ in range(4):
        table = np.zeros((257, 4, 256), np.uint32)
        bits = image
        for digit in range(257):
            for bit in range(8):
                low = 1 << bit
                table[digit, :, low:2 * low] = table[digit, :, :low] ^ bits.reshape(4, 8)[:, bit, None]
            bits = advance(bits)
        tables.append(table[:256])
        advance = lambda crc, last=table[256]: last[0][crc & 0xFF] ^ last[1][crc >> 8 & 0xFF] ^ last[2][crc >> 16 & 0xFF] ^ last[3][crc >> 24]
    return tables


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What ``crcs`` add to the CRC of a text that goes on for ``lengths`` more bytes."""
    for place, table in enumerate(_shift_tables()):
        digits = lengths >> (8 * place) & 0xFF
        if place and not digits.any():
            continue
        crcs = (table[digits, 0, crcs & 0xFF] ^ table[digits, 1, crcs >> 8 & 0xFF]
                ^ table[digits, 2, crcs >> 16 & 0xFF] ^ table[digits, 3, crcs >> 24])
    return crcs


def run_crcs(words: list[bytes], owners: np.ndarray, longest: int = LONGEST_RUN) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of words up to ``longest``: the CRCs of all runs of so many words within one text, and their texts.

    ``owners`` has the text of each word.  A run's words are joined by one space.
    """
    spaced = (b" " + b" ".join(words)).replace(b" ", b"\0 ").split(b"\0")[1:] if words else []
    ends = np.fromiter(accumulate(spaced, lambda crc, word: crc32(word, crc), initial=0), np.uint32, len(spaced) + 1)
    places = np.concatenate([[0], np.cumsum(np.fromiter(map(len, spaced), np.int64, len(spaced)))])
    before = ~ends[:-1]  # one more byte, the space, brings these to where a word starts
    starts = ~(_byte_steps()[(before ^ 32) & 0xFF] ^ (before >> 8))
    for count in range(1, longest + 1):
        first = np.flatnonzero(owners[count - 1:] == owners[:len(owners) - count + 1]) if len(owners) >= count else np.zeros(0, np.int64)
        yield ends[first + count] ^ shifted(starts[first], places[first + count] - places[first] - 1), owners[first]


def _scans(texts: pa.Array) -> Iterator[tuple[int, int, list[bytes], np.ndarray]]:
    """Neighbouring texts in groups of about ``SCANNED_WORDS`` words: first, last, words, and each word's text in the group."""
    words, counts, first = [], [], 0
    for at, text in enumerate(texts.to_pylist()):
        found = (text or "").encode().translate(_FOLDED).split()
        words += found
        counts.append(len(found))
        if len(words) >= SCANNED_WORDS:
            yield first, at + 1, words, np.repeat(np.arange(len(counts)), counts)
            words, counts, first = [], [], at + 1
    if counts:
        yield first, len(texts), words, np.repeat(np.arange(len(counts)), counts)


def bucket_counts(texts: DataFrame, name: str) -> DataFrame:
    """How many features of all texts of a table fall in each bucket: ``bucket, <name>``, buckets without any left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, words, owners in _scans(batch.column("text")):
                for crcs, _ in run_crcs(words, owners):
                    total += np.bincount(crcs % BUCKETS, minlength=BUCKETS)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit.astype(np.int32)), pa.array(total[hit])], names=["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias(name))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """The gain of each bucket: 1,000 times the logarithm of its share in ``target`` over that in ``docs``, rounded down."""
    spark = docs.sparkSession
    counts = staged(spark.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(bucket_counts(docs, "s"), "bucket", "left")
                    .join(bucket_counts(target, "t"), "bucket", "left").fillna(0), "buckets")
    s, t = F.col("s").cast("double"), F.col("t").cast("double")
    sums = counts.agg(F.sum("s").cast("double").alias("s"), F.sum("t").cast("double").alias("t")).first()
    gain = F.floor(1000 * F.log((t + 1) * F.lit(sums.s + BUCKETS) / ((s + 1) * F.lit(sums.t + BUCKETS))))
    gains = np.zeros(BUCKETS, np.int64)
    for row in counts.select("bucket", gain.alias("gain")).collect():  # one row a bucket
        gains[row.bucket] = row.gain
    return gains


def weigh(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; a text without words has no features and weight 0."""
    gains = bucket_gains(docs, target)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, features, weights = np.zeros((3, len(batch)), np.int64)
            for first, last, words, owners in _scans(batch.column("text")):
                n_words[first:last] = np.bincount(owners, minlength=last - first)
                for crcs, texts in run_crcs(words, owners):
                    features[first:last] += np.bincount(texts, minlength=last - first)
                    weights[first:last] += np.bincount(texts, gains[crcs % BUCKETS], minlength=last - first).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (n_words, features, weights))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(add_up, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; those with a rank are the sample.

    ``percent`` of the documents with at least ``least_words`` words are drawn, those with the highest
    scores; the smaller id wins a tie, and repeated rows are scored and drawn one by one.  The noise of
    a document depends on ``seed`` and its id alone.  A document without an id has no score and is
    never drawn; a null text is empty.  An empty ``docs`` gives no rows; an empty ``target`` prefers none.
    """
    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    scores = staged(weigh(docs, target).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))), "scores")
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = percent * scores.where(eligible).count() // 100
    ranked = numbered(scores.where(eligible), F.desc("score"), F.asc("doc_id"), name="place")
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    return (ranked.withColumn("rank", rank).drop("place")
            .unionByName(scores.where(~eligible).withColumn("rank", F.lit(None).cast("bigint")))
            .select("doc_id", "n_features", "weight", "score", "rank"))


def benchmark_like_sample(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with their weights towards the benchmark, and the places of those drawn."""
    return resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
