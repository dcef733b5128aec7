"""Licence notices inside documents, found by fingerprints and measured by alignment.

The notices' word 3-grams are winnowed: of every few neighbouring hashes the least is kept, in an
inverted index from fingerprint to notice and place.  A document word sequence that holds a
fingerprint is aligned with the notice within a band around that place, which gives the share of
the notice that is present and where it stands.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.alignment import best_alignment
from contactflow.llm.common import PUNCTUATION, batch_lists, gram_hashes, read_table, word_hashes
from contactflow.llm.license_notices import NOTICES

GRAM_WORDS = 3
WINDOW = 3  # a shared run of GRAM_WORDS + WINDOW - 1 words always has a common fingerprint
MIN_COVERAGE = 0.8
SLOT_BITS = 22
# Places of a notice of so many words or more are aligned together if they are close.
LONG_WORDS = 200

MATCHES = "doc_id bigint, license string, coverage double, start bigint, end bigint, notice_words bigint"


def winnow(grams: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the least hash of every ``window`` neighbouring ones; the last of equal ones."""
    size = min(window, len(grams))
    return np.unique([at + size - 1 - int(grams[at:at + size][::-1].argmin()) for at in range(len(grams) - size + 1)]).astype(np.int64)


class NoticeIndex:
    """An inverted index of the fingerprints of notices: ``(licence, words)`` each."""

    def __init__(self, notices: Sequence[tuple[str, np.ndarray]]):
        self.notices = notices
        self.allowed = [int((1 - MIN_COVERAGE) * len(words)) for _, words in notices]
        self.all_grams = [np.unique(gram_hashes(words, GRAM_WORDS)) for _, words in notices]
        entries = [(gram, notice, at) for notice, (_, words) in enumerate(notices) for grams in [gram_hashes(words, GRAM_WORDS)]
                   for at in winnow(grams).tolist() for gram in [int(grams[at])]]
        entries.sort()
        self.grams = np.array([e[0] for e in entries], np.uint64)
        self.places = np.array([e[1:] for e in entries], np.int64).reshape(-1, 2)
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[self.slot(self.grams)] = True

    @staticmethod
    def slot(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def matches(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """Document number, notice number, coverage, first and last word of each occurrence."""
        grams = gram_hashes(words, GRAM_WORDS)
        hits = np.flatnonzero(self.slots[self.slot(grams)])
        low, high = np.searchsorted(self.grams, grams[hits], "left"), np.searchsorted(self.grams, grams[hits], "right")
        hits, low, high = hits[low < high], low[low < high], high[low < high]
        # Every fingerprint votes for where its notice would begin; the strongest places are aligned first.
        votes: dict[tuple[int, int], Counter] = {}
        owners = np.searchsorted(ends, hits, "right") - 1
        sizes = np.diff(ends).tolist()
        least = [len(pattern) - allowed for (_, pattern), allowed in zip(self.notices, self.allowed, strict=True)]
        for at, doc, a, b in zip(hits.tolist(), owners.tolist(), low.tolist(), high.tolist(), strict=True):
            for notice, place in self.places[a:b].tolist():
                if sizes[doc] >= least[notice]:
                    votes.setdefault((doc, notice), Counter())[at - place] += 1
        matches: dict[int, list[tuple[int, int, int, int]]] = {}
        for (doc, notice), starts in votes.items():
            found = self._occurrences(notice, starts, words, grams, int(ends[doc]), int(ends[doc + 1]))
            matches.setdefault(doc, []).extend((first, last, edits, notice) for first, last, edits in found)
        for doc, found in matches.items():
            yield from ((doc, notice, 1 - edits / len(self.notices[notice][1]), first - int(ends[doc]), last - int(ends[doc]))
                        for first, last, edits, notice in closest(found))

    def _occurrences(self, notice: int, starts: Counter, words: np.ndarray, grams: np.ndarray, opening: int, closing: int) -> list[tuple[int, int, int]]:
        """First word, last word and edits of the disjoint occurrences of a notice in one document, in order."""
        pattern, allowed, found = self.notices[notice][1], self.allowed[notice], []
        band, known = max(1, allowed), None
        if len(pattern) >= LONG_WORDS:
            # An edit destroys at most GRAM_WORDS grams, so a stretch with fewer of the notice's grams holds no occurrence.
            known = np.concatenate([[0], np.cumsum(np.isin(grams[opening:closing], self.all_grams[notice]))])
            needed = len(pattern) - GRAM_WORDS + 1 - GRAM_WORDS * allowed
            if known[-1] < needed:
                return []
        groups: dict[int, list[int]] = {}
        for start, _ in sorted(starts.items(), key=lambda s: (-s[1], s[0])):
            groups.setdefault(start if known is None else start // band, []).append(start)
        for group in groups.values():
            start, until_start = min(group), max(group)
            place = bisect([first for first, _, _ in found], group[0])
            free = found[place - 1][1] if place else opening
            until = found[place][0] if place < len(found) else closing
            begin, end = max(start - band, free), min(until_start + len(pattern) + band, until)
            if until_start < free - band or end - begin < len(pattern) - allowed:
                continue
            if known is not None:
                if known[min(end - opening, len(known) - 1)] - known[begin - opening] < needed:
                    continue
                if group[0] >= free and np.array_equal(words[group[0]:min(group[0] + len(pattern), until)], pattern):
                    begin = group[0]
            edits, first, last = best_alignment(pattern, words[begin:end], allowed)
            if last > first and edits <= allowed:
                found.insert(place, (begin + first, begin + last, edits))
        return found


def closest(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Matches ``(first, last, edits, notice)`` without those whose span another one explains with fewer edits.

    Two spans are the same if they share more than half of the longer one.
    """
    found, beaten = sorted(found), set()
    for at, (first, last, edits, _) in enumerate(found):
        for other in range(at + 1, len(found)):
            begin, end, others, _ = found[other]
            if 2 * (last - begin) <= last - first:
                break
            if edits != others and 2 * (min(last, end) - begin) > max(last - first, end - begin):
                beaten.add(other if edits < others else at)
    return [match for at, match in enumerate(found) if at not in beaten]


def word_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each word of ``text`` that is more than punctuation."""
    return [m.span() for m in re.finditer(r"[^\x20\t-\r]+", text) if m[0].strip(PUNCTUATION)]


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """Occurrences of licence notices: ``doc_id, license, coverage, start, end, notice_words``.

    ``coverage`` is the share of the notice's words found in order, at least ``MIN_COVERAGE``;
    ``start`` and ``end`` are code points.  One row for each occurrence of each wording, so a
    longer notice that contains a shorter one gives both; of wordings that match the same span, the
    one with the fewest edits is given.  Case and punctuation do not matter.
    Null and empty texts match nothing; repeated rows give repeated results.
    """
    wordings = [(name, text) for name, texts in notices.items() for text in texts]
    hashed = docs.sparkSession.createDataFrame(wordings, "license string, text string").select(
        "license", word_hashes(F.col("text"), folded=True).alias("words")).collect()
    index = NoticeIndex([(row.license, np.array(row.words, np.int64).view(np.uint64)) for row in hashed if row.words])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ends = batch_lists(batch.column("words"))
            rows, spans = [], {}
            for doc, notice, coverage, first, last in index.matches(words, ends):
                if doc not in spans:
                    spans[doc] = word_spans(batch.column("text")[doc].as_py())
                name, pattern = index.notices[notice]
                rows.append((batch.column("doc_id")[doc].as_py(), name, coverage, spans[doc][first][0], spans[doc][last - 1][1], len(pattern)))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 6
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "license", "coverage", "start", "end", "notice_words"])

    return docs.select("doc_id", "text", word_hashes(F.col("text"), folded=True).alias("words")).mapInArrow(search, MATCHES)


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice in any document, with its coverage and place."""
    return find_licenses(read_table(spark, tables, "documents"))
