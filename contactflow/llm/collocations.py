"""Phrases whose words occur together far more often than chance would have it.

The counting follows the suffix array: every word of a text points to the few words that start
there, and equal beginnings of such suffixes are equal phrases.

1. One pass counts the single words of each language.
2. A second pass counts the leading pairs of all suffixes, by hash, leaving out pairs with a rare word.
3. A third pass cuts every suffix at its first rare pair, since no longer phrase can be frequent there,
   abandons those of under two words, and routes the rest by their leading pair.  Each group of pairs
   is then sorted by multikey three-way quicksort: the pointers that equal the pivot in one word go on
   to the next word, and their number is the count of the phrase so far.  Parts that are too small
   for a frequent phrase are left unsorted.

Equal suffixes are merged before they are shuffled.  A leading pair with more occurrences than one
group should hold is spread over all groups; its parts report every count, and the sums decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow.llm.common import mix, read_table, shuffle_partitions, staged

LEAST_COUNT = 100
LONGEST_PHRASE = 5
PHRASES_PER_LANGUAGE = 2_000
NO_LANGUAGE = "und"
# Occurrences sorted in one group; a leading pair with more is spread.
GROUP_OCCURRENCES = 1_000_000
# A filter has at most so many bits (64 MB).  With more values than that it holds back less, but loses none.
FILTER_BITS = 1 << 29
# Characters of text that are scanned at once.
SCANNED_CHARACTERS = 4_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _stretches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``SCANNED_CHARACTERS``."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SCANNED_CHARACTERS, "right")))
        yield batch.slice(first, last - first)
        first = last


class Scan:
    """The words of a batch of texts, and where pieces of text and languages end."""

    def __init__(self, batch: pa.RecordBatch):
        text = pc.replace_substring(pc.ascii_lower(pc.fill_null(batch.column("text"), "")), "\t", " ")
        # Between two pieces, and after each text, stands a line feed as a word of its own.
        words = pc.split_pattern(pc.binary_join_element_wise(pc.replace_substring_regex(text, r"[.,;:!?\n-\r]+", " \n "), "\n", " "), " ")
        owners = pc.list_parent_indices(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        self.vocabulary = coded.dictionary
        codes = coded.indices.to_numpy(zero_copy_only=False)
        empty = self.vocabulary.index("").as_py()
        kept = codes != empty
        self.words, owners = codes[kept], owners[kept]
        self.inside = self.words != self.vocabulary.index("\n").as_py()
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy(zero_copy_only=False)[owners]

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word in its language, and that of the pair it leads; 0 where a piece has no word or no pair."""
        of = lambda values: pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)
        words = np.where(self.inside, mix(of(self.vocabulary)[self.words] ^ mix(of(self.langs)[self.lang])) | np.uint64(1), np.uint64(0))
        pairs = np.zeros_like(words)
        pairs[:-1] = np.where(self.inside[:-1] & self.inside[1:], mix(words[:-1] * _STEP + words[1:]) | np.uint64(1), np.uint64(0))
        return words, pairs


def _pieces(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n`` for every word of every language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _stretches(batch):
                scan = Scan(some)
                size = len(scan.vocabulary)
                keys, counts = np.unique(scan.lang[scan.inside].astype(np.int64) * size + scan.words[scan.inside], return_counts=True)
                yield pa.RecordBatch.from_arrays([scan.langs.take(pa.array(keys // size)), scan.vocabulary.take(pa.array(keys % size)), pa.array(counts)],
                                                 names=["lang", "word", "n"])

    return _pieces(docs).mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class Filter:
    """A bitmap of hashed values of bounded size: it holds all that it was made of, and few others."""

    def __init__(self, values: DataFrame, column: str = "hash"):
        wanted = max(1 << 16, 32 * values.count())
        self.bits = min(FILTER_BITS, 1 << (wanted - 1).bit_length())
        slot = F.col(column).bitwiseAND(F.lit(self.bits - 1)) + 1  # Spark's bitmaps begin at 1
        parts = values.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        bitmap = np.zeros(self.bits // 8, np.uint8)
        for row in parts.toLocalIterator():
            piece = np.frombuffer(row.bits, np.uint8)
            start = (row["at"] - 1) * len(piece)
            bitmap[start:start + len(piece)] = piece[:len(bitmap) - start]
        self.bitmap = values.sparkSession.sparkContext.broadcast(bitmap)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(self.bits - 1)
        return (self.bitmap.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _word_filter(words: DataFrame) -> Filter:
    """Of the frequent words, hashed as ``Scan`` does it."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, lang = (pd.util.hash_array(batch.column(c).to_numpy(zero_copy_only=False), categorize=False) for c in ("word", "lang"))
            yield pa.RecordBatch.from_arrays([pa.array((mix(word ^ mix(lang)) | np.uint64(1)).view(np.int64))], names=["hash"])

    return Filter(words.select("lang", "word").mapInArrow(hashed, "hash bigint"))


def pair_counts(docs: DataFrame, words: Filter, least: int) -> DataFrame:
    """``hash, n`` of the leading pairs that occur at least ``least`` times; ``words`` holds the words that do."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _stretches(batch):
                word, pair = Scan(some).hashes()
                frequent = words.holds(word)
                frequent[:-1] &= frequent[1:]
                hashes, counts = np.unique(pair[frequent & (pair != 0)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["hash", "n"])

    return _pieces(docs).mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def suffixes(docs: DataFrame, pairs: Filter, hot: Filter, groups: int, longest: int) -> DataFrame:
    """``lang, suffix, n, spread, part``: suffixes of up to ``longest`` words that start with frequent pairs only.

    Equal ones are merged within a stretch of text.  ``part`` is the group that a suffix is routed to.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _stretches(batch):
                scan = Scan(some)
                _, pair = scan.hashes()
                frequent = np.append(pairs.holds(pair) & (pair != 0), np.zeros(longest, bool))
                starts = np.flatnonzero(frequent)
                lengths, going = np.ones(len(starts), np.int64), np.ones(len(starts), bool)
                key = np.zeros(len(starts), np.uint64)
                for step in range(longest - 1):
                    going &= frequent[starts + step]
                    lengths += going
                    key = np.where(going, mix(key * _STEP + pair[np.minimum(starts + step, len(pair) - 1)]), key)
                order = np.lexsort((lengths, key))
                same = (np.diff(key[order], prepend=~key[order[:1]]) != 0) | (np.diff(lengths[order], prepend=0) != 0)
                first = np.flatnonzero(same)
                counts = np.diff(np.append(first, len(order)))
                chosen = order[first]
                ends = np.concatenate([[0], np.cumsum(lengths[chosen])])
                places = np.repeat(starts[chosen] - ends[:-1], lengths[chosen]) + np.arange(ends[-1])
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), scan.vocabulary.take(pa.array(scan.words[places]))), " ")
                lead = pair[starts[chosen]]
                spread = hot.holds(lead)
                part = np.where(spread, key[chosen], mix(lead)) % np.uint64(groups)
                yield pa.RecordBatch.from_arrays([scan.langs.take(pa.array(scan.lang[starts[chosen]])), texts, pa.array(counts), pa.array(spread), pa.array(part.astype(np.int32))],
                                                 names=["lang", "suffix", "n", "spread", "part"])

    return _pieces(docs).mapInArrow(cut, "lang string, suffix string, n bigint, spread boolean, part int")


def equal_parts(keys: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Phrases in suffixes that occur ``least`` times or more: a suffix that starts with it, its number of words, its count.

    ``keys`` has a row for each suffix, with a number for each word and -1 where there is none.
    """
    todo = [(np.arange(len(keys)), 0)]
    while todo:
        pointers, depth = todo.pop()
        if counts[pointers].sum() < least:
            continue
        words = keys[pointers, depth]
        pivot = words[len(words) // 2]
        todo += [(part, depth) for part in (pointers[words < pivot], pointers[words > pivot]) if len(part)]
        equal = pointers[words == pivot]
        count = int(counts[equal].sum())
        if pivot >= 0 and count >= least:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < keys.shape[1]:
                todo.append((equal, depth + 1))


def _sorted_counts(group: pa.Table, least: int, longest: int) -> pa.Table:
    """``lang, phrase, n`` of the phrases of two or more words in one group of suffixes."""
    group = group.combine_chunks()
    words = pc.split_pattern(group["suffix"].combine_chunks(), " ")
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
    owners = pc.list_parent_indices(words).to_numpy(zero_copy_only=False)
    flat = words.flatten()
    keys = np.full((len(group), longest + 1), -1, np.int32)
    keys[:, 0] = group["lang"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    keys[owners, np.arange(len(flat)) - ends[owners] + 1] = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    counts, spread = group["n"].to_numpy(), group["spread"].to_numpy(zero_copy_only=False)
    found = []
    for rows, bound in ((np.flatnonzero(~spread), least), (np.flatnonzero(spread), 1)):
        found += [(int(rows[at]), depth - 1, n) for at, depth, n in equal_parts(keys[rows], counts[rows], bound) if depth > 2]
    at, lengths, n = np.array(found, np.int64).reshape(-1, 3).T
    cuts = np.concatenate([[0], np.cumsum(lengths)])
    places = np.repeat(ends[at] - cuts[:-1], lengths) + np.arange(cuts[-1])
    phrases = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), flat.take(pa.array(places))), " ")
    return pa.table({"lang": group["lang"].take(pa.array(at)), "phrase": phrases, "n": pa.array(n)})


def phrase_counts(docs: DataFrame, words: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST_PHRASE) -> DataFrame:
    """``lang, phrase, n`` of all phrases of 2 to ``longest`` words with at least ``least`` occurrences.

    ``words`` is ``word_counts(docs)``.
    """
    pairs = staged(pair_counts(docs, _word_filter(words.where(F.col("n") >= least)), least), "pairs")
    groups = max(1, -(-(pairs.agg(F.sum("n")).first()[0] or 0) // GROUP_OCCURRENCES))
    routed = suffixes(docs, Filter(pairs), Filter(pairs.where(F.col("n") > GROUP_OCCURRENCES)), groups, longest)
    counts = routed.groupBy("part").applyInArrow(lambda group: _sorted_counts(group, least, longest), "lang string, phrase string, n bigint")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _whole(number: Column, digits: int) -> Column:
    return number.cast(f"decimal({digits},0)")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST_PHRASE, top: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words with ``a`` occurrences is as strong as its weakest cut: of all
    ways to cut it in two, the least of ``1000 * a * n / (l * r)``, rounded down, where ``l`` and ``r``
    count its parts and ``n`` all words of the language.  Phrases that only occur within one longer
    phrase are left out.  Words are lower-cased (A to Z) and separated by spaces and tabs; a phrase does
    not reach across punctuation or line ends.  A null text is empty, documents without a language form
    one of their own, repeated rows count each time, and an empty table has no phrases.
    """
    words = staged(word_counts(docs), "words")
    phrases = staged(phrase_counts(docs, words, least, longest), "phrases")
    parts = phrases.unionByName(words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), "n"))
    split = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.size(split).alias("size"), F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size(split) - 1),
        lambda k: F.struct(F.array_join(F.slice(split, 1, k), " ").alias("left"), F.array_join(F.slice(split, k + 1, F.size(split)), " ").alias("right")))).alias("cut", "part")).select(
        "lang", "phrase", "a", "size", "cut", "part.*")
    # Without its first or its last word a phrase is the one inside it; if that is no more frequent, it is left out.
    inner = F.explode(F.array(F.when(F.col("cut") == 0, F.col("right")), F.when(F.col("cut") == F.col("size") - 2, F.col("left"))))
    inside = cuts.where("size > 2").select("lang", inner.alias("phrase"), "a").where("phrase is not null").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    counted = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
               .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
               .join(F.broadcast(words.groupBy("lang").agg(F.sum("n").alias("n"))), "lang"))
    whole = counted.withColumns({"over": _whole(F.lit(1000), 4) * _whole(F.col("a"), 16) * _whole(F.col("n"), 16), "under": _whole(F.col("l"), 18) * _whole(F.col("r"), 18)})
    weakest = whole.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a").select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(docs.sparkSession)))
    # Each share of a language sends on no more than its own best.
    shares = kept.withColumn("salt", salt).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*best))).where(F.col("rank") <= top)
    ranked = shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def strongest_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read_table(spark, tables, "documents"))
