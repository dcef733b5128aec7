"""Benchmark passages in training documents, also where words were changed.

Word edits are searched by locality-sensitive hashing.  The CGK random walk reads a word, notes
it, and moves on or stays as a random function of step and word says; two sequences that differ
by few edits then mostly note the same words at the same steps, so edit distance becomes Hamming
distance.  Each repetition hashes a few sampled steps of an independent walk over the window that
starts at a word; windows and benchmark items with equal hashes are compared by true alignment.

Windows are item-sized.  Before they are walked, windows that hold too few word triples of the
benchmark to be within the allowed edits are passed over; that loses no match, since an edit
destroys at most three triples.

Walks drift apart with the number of edits, so long items are searched by parts.  At least one part
has no more than the item's average share of edits; where a part is found, the whole item is aligned.
Scripts without spaces between words are compared by character.

A match counts only if its words are too rare to meet by chance.  The words of a short item may be
so frequent that many documents hold them; such an item says nothing about where a text came from.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.alignment import best_alignment
from contactflow.llm.common import batch_lists, gram_hashes, mix, read_table, staged, word_hashes

# Word edits allowed, as a share of the item's words.
MAX_EDITS = 0.2
# Matches expected by chance in each word of text, all items together: one in a million words.
CHANCE = 1e-6
# Word frequencies are taken as if so many more words had been read, so that small collections don't make every word frequent.
PRIOR_WORDS = 10_000
# Chosen for a recall above 0.95 at MAX_EDITS; the tests measure it.
REPETITIONS, SAMPLES = 40, 2
# Equal hashes that make a candidate; frequent words alone seldom agree so often.
AGREEING = 3
# Items of twice this length and more are walked in parts of at least this length.
PART_WORDS = 60
# Parts of a class differ by less than this factor in length.
CLASS_FACTOR = 1.15
# At most so many parts of items are held in a task; a larger benchmark is searched in several passes.
ITEMS_AT_ONCE = 20_000
GRAM_BITS = 24
# Candidates at most so many words apart are aligned together.
NEAR_WORDS = 8

# Chinese, Japanese, Thai, Lao, Tibetan, Burmese and Khmer characters; then the punctuation of such texts.
UNSPACED = (r"([\u2E80-\u2FDF\u3005-\u3007\u3021-\u3029\u3040-\u30FA\u30FC-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
            r"\x{20000}-\x{3FFFF}\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF])|[\u3000-\u303F\u30FB\uFF01-\uFF0F\uFF1A-\uFF20\uFF3B-\uFF40\uFF5B-\uFF65]")

# Matches, and beside them how often a task saw each word of the items; the word after the last stands for all words.
FOUND = "doc_id bigint, item bigint, edits bigint, first_word bigint, last_word bigint, word bigint, seen bigint"


def _words(text: Column) -> Column:
    """The hashes of the words of ``text``, and of single characters where no spaces divide words."""
    return word_hashes(F.regexp_replace(text, UNSPACED, " $1 "), folded=True)


def _equal(hashes: np.ndarray, members: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a place in ``found`` and a member whose hash, in the sorted ``hashes``, is equal."""
    low, high = np.searchsorted(hashes, found, "left"), np.searchsorted(hashes, found, "right")
    counts = high - low
    hit = np.flatnonzero(counts)
    rank = np.arange(counts[hit].sum()) - np.repeat(np.cumsum(counts[hit]) - counts[hit], counts[hit])
    return np.repeat(hit, counts[hit]), members[np.repeat(low[hit], counts[hit]) + rank]


def _padded(words: np.ndarray, length: int) -> np.ndarray:
    return np.concatenate([words, np.zeros(length, np.uint64)])


def walk_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash per start and repetition of the sampled steps of CGK walks over ``length`` words."""
    steps = int(1.5 * length)  # half of the steps move on, so a walk stays within its window
    rng = np.random.default_rng(length)
    out = np.zeros((REPETITIONS, len(starts)), np.uint64)
    for repetition in range(REPETITIONS):
        seeds = rng.integers(1, 2 ** 63, steps, dtype=np.uint64) | np.uint64(1)
        sampled = set(rng.choice(steps, SAMPLES, replace=False).tolist())
        at, key = starts.copy(), np.full(len(starts), repetition, np.uint64)
        for step in range(max(sampled) + 1):
            word = words[at]
            if step in sampled:
                key = mix(key + word)
            at += (word * seeds[step] >> np.uint64(63)).astype(np.int64)  # words are hashes already
        out[repetition] = key
    return out


def telling_edits(frequencies: np.ndarray, allowed: int, chance: float) -> int:
    """Most edits, up to ``allowed``, with which an item is expected at most ``chance`` times a word of text.

    ``frequencies`` has the share of each of the item's words among all words.  The rarest words are
    taken to be the edited ones.  Returns -1 if even the unchanged item is expected more often.
    """
    count, edits = len(frequencies), np.arange(allowed + 1)
    expected = np.concatenate([[0], np.cumsum(np.sort(np.log(frequencies))[::-1])])[count - edits]
    factorials = np.concatenate([[0], np.cumsum(np.log(np.arange(1, count + 1)))])
    # Each edited word may be another one, absent, or followed by one more.
    ways = factorials[count] - factorials[edits] - factorials[count - edits] + edits * log(3)
    return int(np.logical_and.accumulate(expected + ways <= log(chance)).sum()) - 1


class BenchmarkIndex:
    """Benchmark items by length class, with the hashes of their walks and their runs of two and three words."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.allowed = np.array([int(MAX_EDITS * len(words)) for _, words in items], np.int64)
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in items)]))
        self.grams: dict[int, np.ndarray] = {}
        # Words walked, longest stretch of a match, length and number of the grams it must hold, sorted hashes and their parts.
        self.classes: list[tuple[int, int, int, int, np.ndarray, np.ndarray]] = []
        parts: list[np.ndarray] = []
        places: list[tuple[int, int]] = []  # item and first word of each part
        by_class: dict[int, list[int]] = {}
        by_length: dict[int, list[int]] = {}
        for at, (_, words) in enumerate(items):
            if not self.allowed[at]:
                by_length.setdefault(len(words), []).append(at)
                continue
            for first, last in pairwise(np.linspace(0, len(words), max(1, len(words) // PART_WORDS) + 1).astype(int).tolist()):
                by_class.setdefault(int(np.log(last - first) / np.log(CLASS_FACTOR)), []).append(len(parts))
                parts.append(words[first:last])
                places.append((at, first))
        # Words, sorted hashes and their items, of the items too short for an edit.
        self.short: list[tuple[int, np.ndarray, np.ndarray]] = []
        for length, members in by_length.items():
            hashes = np.concatenate([gram_hashes(items[at][1], length) for at in members])
            order = np.argsort(hashes)
            self.short.append((length, hashes[order], np.array(members)[order]))
        self.part_items, self.part_firsts = np.array(places, np.int64).reshape(-1, 2).T
        for members in by_class.values():
            lengths = np.array([len(parts[part]) for part in members])
            edits, length = (MAX_EDITS * lengths).astype(int), int(lengths.min())
            hashes = np.concatenate([walk_hashes(_padded(parts[part], 2 * length), np.zeros(1, np.int64), length)[:, 0] for part in members])
            order = np.argsort(hashes)
            gram = 3 if (lengths - 2 - 3 * edits).min() > 0 else 2  # an edit destroys at most as many grams as one has words
            known = self.grams.setdefault(gram, np.zeros(1 << GRAM_BITS, bool))
            for part in members:
                known[self.gram_slots(parts[part], gram)] = True
            self.classes.append((length, int((lengths + edits).max()), gram, int((lengths - gram + 1 - gram * edits).min()),
                                 hashes[order], np.repeat(members, REPETITIONS)[order]))

    @staticmethod
    def gram_slots(words: np.ndarray, gram: int) -> np.ndarray:
        return (gram_hashes(words, gram) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)

    def seen(self, words: np.ndarray) -> np.ndarray:
        """How often each word of the items occurs in ``words``, then the number of all words."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        counts = np.bincount(at[self.vocabulary[at] == words], minlength=len(self.vocabulary))
        return np.append(counts, len(words))

    def telling(self, seen: np.ndarray, chance: float) -> list[int]:
        """``telling_edits`` of each item, given how often its words were seen."""
        frequencies = np.maximum(seen[:-1], 1) / (seen[-1] + PRIOR_WORDS)
        return [telling_edits(frequencies[np.searchsorted(self.vocabulary, words)], int(allowed), chance)
                for (_, words), allowed in zip(self.items, self.allowed, strict=True)]

    def _short_matches(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """The first occurrence of each short item in each document."""
        for length, hashes, members in self.short:
            at, items = _equal(hashes, members, gram_hashes(words, length))
            docs = np.searchsorted(ends, at, "right") - 1
            inside = at + length <= ends[docs + 1]
            at, items, docs = at[inside], items[inside], docs[inside]
            first = np.unique(docs * len(self.items) + items, return_index=True)[1]
            begin = at[first] - ends[docs[first]]
            yield from zip(docs[first].tolist(), items[first].tolist(), [0] * len(first), begin.tolist(), (begin + length).tolist(), strict=True)

    def matches(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Document number, item number, edits, first and last word of the best match of each pair.

        ``words`` holds the documents one after another; document ``d`` is ``ends[d]:ends[d + 1]``.
        """
        if not len(words):
            return
        yield from self._short_matches(words, ends)
        if not self.classes:
            return
        longest = max(stretch for _, stretch, *_ in self.classes)
        known, likely = {}, {}
        for gram, slots in self.grams.items():
            sums = np.concatenate([[0], np.cumsum(slots[self.gram_slots(words, gram)], dtype=np.int32)])
            known[gram] = sums = np.concatenate([sums, np.full(longest + 3, sums[-1])])
            least = min(needed for _, _, size, needed, *_ in self.classes if size == gram)
            likely[gram] = np.flatnonzero(sums[longest - gram + 1:][:len(words)] - sums[:len(words)] >= least)
        walked, candidates = _padded(words, 2 * longest), []
        for length, stretch, gram, needed, hashes, members in self.classes:
            starts = likely[gram]
            starts = starts[known[gram][starts + stretch - gram + 1] - known[gram][starts] >= needed]
            for part in np.array_split(starts, len(starts) // 100_000 + 1):
                at, found = _equal(hashes, members, walk_hashes(walked, part, length).ravel())
                pairs, agreeing = np.unique(np.tile(part, REPETITIONS)[at] * len(self.part_items) + found, return_counts=True)
                candidates.append(pairs[agreeing >= AGREEING])
        pairs = np.unique(np.concatenate(candidates))
        if not len(pairs):
            return
        starts, parts = np.divmod(pairs, len(self.part_items))
        docs, items = np.searchsorted(ends, starts, "right") - 1, self.part_items[parts]
        starts = np.maximum(starts - self.part_firsts[parts], ends[docs])  # where the whole item would begin
        order = np.lexsort((starts, items))
        starts, items, docs = starts[order], items[order], docs[order]
        # Neighbouring starts point at one occurrence, which is aligned once.
        apart = (np.diff(items) != 0) | (np.diff(docs) != 0) | (np.diff(starts) > np.maximum(NEAR_WORDS, self.allowed[items[1:]]))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for near in np.split(np.arange(len(starts)), np.flatnonzero(apart) + 1):
            doc, item = int(docs[near[0]]), int(items[near[0]])
            pattern, opening, closing = self.items[item][1], int(ends[doc]), int(ends[doc + 1])
            allowed = int(self.allowed[item])
            so_far = best.get((doc, item), (allowed + 1, 0, 0))
            if so_far[0] == 0:
                continue
            same = (at for at in starts[near].tolist() if np.array_equal(words[at:min(at + len(pattern), closing)], pattern))
            begin = next(same, max(int(starts[near[0]]) - allowed, opening))
            edits, first, last = best_alignment(pattern, words[begin:min(int(starts[near[-1]]) + len(pattern) + allowed, closing)], allowed)
            if edits < so_far[0]:
                best[doc, item] = (edits, begin - opening + first, begin - opening + last)
        yield from ((doc, item, *match) for (doc, item), match in best.items())


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, edits, first_word, last_word``.

    ``items`` has ``item_id, text``.  One row for each document and item within ``MAX_EDITS``,
    with its closest occurrence; word numbers count from 0 and the last is exclusive.  Words are
    compared without case and punctuation; in scripts without spaces each character is a word.  Matches
    whose words are frequent enough to meet by chance (``CHANCE``) are left out, so hardly any item of
    a single word is found.  Null and empty texts
    match nothing, repeated rows give one result, and an empty table on either side gives none.
    """
    texts = staged(items.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct(), "items")
    count, parts = texts.agg(F.count("words"), F.sum(F.greatest(F.lit(1), F.floor(F.size("words") / PART_WORDS)))).first()
    passes = max(1, -(-(parts or 0) // ITEMS_AT_ONCE))
    numbered = texts.withColumn("part", F.pmod(F.xxhash64("item_id", "words"), F.lit(passes)))
    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    every = _search(words, numbered.where(F.col("part") == 0), CHANCE / max(1, count))
    for part in range(1, passes):
        every = every.unionByName(_search(words, numbered.where(F.col("part") == part), CHANCE / count))
    closest = F.min(F.struct("edits", "first_word", "last_word")).alias("match")
    return every.groupBy("doc_id", "item_id").agg(closest).select("doc_id", "item_id", "match.*")


def _search(docs: DataFrame, items: DataFrame, chance: float) -> DataFrame:
    """The matches of one pass, written before the next pass is prepared; at most ``ITEMS_AT_ONCE`` parts are held at a time."""
    index = BenchmarkIndex([(row.item_id, np.array(row.words, np.int64).view(np.uint64)) for row in items.collect()])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(index.vocabulary) + 1, np.int64)
        for batch in batches:
            words, ends = batch_lists(batch.column("words"))
            rows = list(index.matches(words, ends))
            docs, *numbers = zip(*rows, strict=True) if rows else ((),) * 5
            yield _found(batch.column("doc_id").take(pa.array(docs, pa.int64())), *numbers, None, None)
            seen += index.seen(words)
        held = np.flatnonzero(seen)
        yield _found(*[None] * 5, held, seen[held])

    spark = docs.sparkSession
    if not index.items:
        return spark.createDataFrame([], "doc_id bigint, item_id bigint, edits bigint, first_word bigint, last_word bigint")
    found = staged(docs.mapInArrow(search, FOUND), "passages")
    seen = np.zeros(len(index.vocabulary) + 1, np.int64)
    for word, times in found.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("seen")).collect():
        seen[word] = times
    telling = [(at, item_id, edits) for at, ((item_id, _), edits) in enumerate(zip(index.items, index.telling(seen, chance), strict=True))]
    telling = F.broadcast(spark.createDataFrame(telling, "item bigint, item_id bigint, most_edits bigint"))
    return found.join(telling, "item").where(F.col("edits") <= F.col("most_edits")).select("doc_id", "item_id", "edits", "first_word", "last_word")


def _found(*columns) -> pa.RecordBatch:
    """Rows of ``FOUND``; a column given as None is null."""
    rows = next(len(c) for c in columns if c is not None)
    return pa.RecordBatch.from_arrays([pa.nulls(rows, pa.int64()) if c is None else pa.array(c, pa.int64()) for c in columns],
                                      names=[name.split()[0] for name in FOUND.split(", ")])


def without_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay.

    Rows that share a ``doc_id`` are one document; rows without an id stay.
    """
    found = find_passages(docs, items).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in any document, with its place and number of changed words."""
    return find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
