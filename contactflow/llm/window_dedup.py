"""Removal of word windows that already occur in a document with a smaller id.

A first pass counts all windows in count-min sketches, one per task, which are then merged; the
estimates are never too low.  The second pass groups exactly, by 96-bit hashes, only the windows
estimated to repeat.  Occurrences within a batch of documents are settled on the spot, so a window
that very many documents share sends one row per batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow.llm.common import SPACE_RUN, batch_lists, maybe_in, mix, read_table, staged, word_hashes
from contactflow.llm.repeats import covered, likely_repeats, repeated_marks, runs, span_hashes

WINDOW_WORDS = 13
GRAM_WORDS = 7

_OCCURRENCES = "doc_id bigint, version bigint, at int, length int, high bigint, low int"


def _versioned(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id: ``doc_id, version, at, length``.

    ``version`` is a hash of the text, which tells apart rows that share an id; ``at`` is the word
    where the first window of the run starts and ``length`` their number.
    """
    words = _versioned(docs.where("doc_id is not null")).select("doc_id", "version", word_hashes(F.col("text")).alias("words"))
    gram = min(GRAM_WORDS, window)
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_marks(words.select("words"), window, gram))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ends = batch_lists(batch.column("words"))
            starts, owners = likely_repeats(bitmap.value, values, ends, window, gram)
            ids = batch.column("doc_id").to_numpy()
            high = span_hashes(values, window)[starts]
            order = np.lexsort((ids[owners], high))
            new = np.diff(high[order], prepend=~high[order[:1]]) != 0
            least = ids[owners[order]][np.flatnonzero(new)][np.cumsum(new) - 1]
            later = np.zeros(len(starts), bool)
            later[order] = ids[owners[order]] > least
            first, lengths = runs(starts[later], owners[later])
            at = np.concatenate([starts[later][first], starts[~later]])
            owner = np.concatenate([owners[later][first], owners[~later]])
            low = (span_hashes(values ^ mix(values), window)[starts[~later]] >> np.uint64(33)).astype(np.int32)
            settled = np.arange(len(at)) < len(first)
            count = len(at) - len(first)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(owner)), batch.column("version").take(pa.array(owner)), pa.array((at - ends[owner]).astype(np.int32)),
                pa.array(np.concatenate([lengths, np.ones(count, np.int64)]).astype(np.int32)),
                pa.array(np.concatenate([mix(at[:len(first)].astype(np.uint64)), high[~later]]).view(np.int64)),
                pa.array(np.concatenate([np.zeros(len(first), np.int32), low]), mask=settled)], names=["doc_id", "version", "at", "length", "high", "low"])

    same = Window.partitionBy("high", "low")
    return (words.mapInArrow(occurrences, _OCCURRENCES).withColumn("first_id", F.min("doc_id").over(same))
            .where("low is null or doc_id > first_id").select("doc_id", "version", "at", "length"))


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept``, the remaining words joined by spaces.

    A word goes when a window of ``window`` words around it also starts in a document with a smaller
    id.  A null text has no words; rows without an id, and texts under one window, stay whole; rows
    that share an id do not count as repeats of each other.
    """
    found = staged(repeated_windows(docs, window).groupBy("doc_id", "version").agg(
        F.collect_list("at").alias("starts"), F.collect_list("length").alias("lengths")), "repeats")

    @F.pandas_udf("n_removed bigint, kept string")
    def cut(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        out = []
        for text, at, length in zip(texts, starts, lengths, strict=True):
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            gone = covered(len(words), at, length, window)
            out.append((int(gone.sum()), " ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)))
        return pd.DataFrame(out, columns=["n_removed", "kept"])

    every = maybe_in(_versioned(docs), "doc_id", found.select("doc_id"), "touched")
    plain = F.trim(F.regexp_replace("text", SPACE_RUN, " "))
    n_words = F.when(plain == "", 0).otherwise(F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit(""))) + 1).cast("bigint").alias("n_words")
    whole = lambda rows: rows.select("doc_id", n_words, F.lit(0).cast("bigint").alias("n_removed"), plain.alias("kept"))
    touched = every.where("touched").join(found, ["doc_id", "version"], "left")
    changed = touched.where("starts is not null").select("doc_id", n_words, cut("text", "starts", "lengths").alias("cut"))
    return whole(every.where("not touched")).unionByName(whole(touched.where("starts is null"))).unionByName(
        changed.select("doc_id", "n_words", "cut.*"))


def repeated_window_removal(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and the digest of what is left."""
    return remove_repeated_windows(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
