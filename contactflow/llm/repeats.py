"""Finding the stretches of text that may repeat, with memory of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from contactflow.llm.common import batch_lists, mix

# Cells in each of the sketch's two rows; a task holds two bits of each, the driver one (64 MB).
SKETCH_BITS = 28
SEGMENTS = 64
# Texts that are hashed at once.
SLICE_ROWS = 1_500
_SEGMENT_BYTES = (2 << SKETCH_BITS) // SEGMENTS // 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``SLICE_ROWS`` rows."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def span_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` values from each position, by doubling the hashed span."""
    hashes, span = mix(values + _FACTOR), 1
    while span < length:
        step = min(span, length - span)  # the last two spans may overlap
        hashes = mix(hashes[:-step] * _FACTOR + hashes[step:]) if len(hashes) > step else hashes[:0]
        span += step
    return hashes


def window_marks(values: np.ndarray, window: int, gram: int) -> np.ndarray:
    """For each window, the least hash of the grams inside it; equal windows have equal marks."""
    least, span, wanted = span_hashes(values, gram), 1, window - gram + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    return least


def _cells(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each mark in the first and in the second row."""
    mixed = mix(marks)
    first = (mixed >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    return first, (mixed & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64) + (1 << SKETCH_BITS)


def _held(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)


def _add(bitmap: np.ndarray, cells: np.ndarray) -> None:
    """Set the bits of ``cells``, which are in order."""
    if len(cells):
        at = cells >> 3
        first = np.flatnonzero(np.diff(at, prepend=-1))
        bitmap[at[first]] |= np.bitwise_or.reduceat(np.uint8(1) << (cells & 7).astype(np.uint8), first)


def mark_runs(marks: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Where runs of equal marks begin within each list; windows that cross a list's end do not count."""
    new = np.diff(marks, prepend=~marks[:1]) != 0
    new[ends[:-1][ends[:-1] < len(marks)]] = True
    starts = np.flatnonzero(new)
    return starts[starts + window <= ends[np.searchsorted(ends, starts, "right")]]


def repeated_marks(lists: DataFrame, window: int, gram: int) -> np.ndarray:
    """A bitmap of the cells whose marks occur at least twice in ``lists``.

    ``lists`` has one column, lists of integers.

    Every task counts the marks of its windows in a count-min sketch, up to two per cell, and the
    sketches are merged segment by segment.  Neighbouring windows of one list with equal marks count once.  Marks that share a cell add up, so counts are never too
    low: a window that occurs twice always has its cells set, in both rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, SEGMENTS * _SEGMENT_BYTES), np.uint8)
        for some in in_slices(batches):
            values, ends = batch_lists(some.column(0))
            marks = window_marks(values, window, gram)
            for row in _cells(marks[mark_runs(marks, ends, window)]):
                cells = np.sort(row)
                _add(twice, cells[1:][cells[1:] == cells[:-1]])
                _add(twice, cells[_held(once, cells)])
                _add(once, cells)
        yield _segments(once, twice)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, *packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                once, twice = map(_unpacked, packed)
                if segment in merged:
                    before = merged[segment]
                    twice = twice | before[1] | (once & before[0])
                    once = once | before[0]
                merged[segment] = (once, twice)
        yield _packed(list(merged), [a for a, _ in merged.values()], [b for _, b in merged.values()])

    schema = "segment int, once binary, twice binary"
    parts = lists.mapInArrow(count, schema).repartition(SEGMENTS, "segment").mapInArrow(merge, schema).select("segment", "twice")
    bitmap = np.zeros((SEGMENTS, _SEGMENT_BYTES), np.uint8)
    for row in parts.collect():
        bitmap[row.segment] = _unpacked(row.twice)
    return bitmap.ravel()


def _segments(once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    return _packed(range(SEGMENTS), once.reshape(SEGMENTS, -1), twice.reshape(SEGMENTS, -1))


def _unpacked(bits: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(bits, _SEGMENT_BYTES, "zstd"), np.uint8)


def _packed(segments, once, twice) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(segments, pa.int32()), *(pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True) for x in bits], pa.binary()) for bits in (once, twice))],
                                      names=["segment", "once", "twice"])


def likely_repeats(bitmap: np.ndarray, values: np.ndarray, ends: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows within one list whose mark is in ``bitmap``, and the list of each."""
    def held(marks: np.ndarray) -> np.ndarray:
        first, second = _cells(marks)
        return _held(bitmap, first) & _held(bitmap, second)

    return marked_windows(held, values, ends, window, gram)[:2]


def marked_windows(held: Callable, values: np.ndarray, ends: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows within one list whose mark is ``held``, the list of each, and its mark."""
    marks = window_marks(values, window, gram)
    change = np.flatnonzero(np.diff(marks, prepend=~marks[:1]))  # neighbouring windows mostly share a mark
    starts = np.flatnonzero(np.repeat(held(marks[change]), np.diff(np.append(change, len(marks)))))
    owners = np.searchsorted(ends, starts, "right") - 1
    inside = starts + window <= ends[owners + 1]
    return starts[inside], owners[inside], marks[starts[inside]]


def runs(starts: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive starts of one owner begin, and their lengths."""
    first = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(owners, prepend=-1) != 0))
    return first, np.diff(np.append(first, len(starts)))


def covered(size: int, starts, lengths, window: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of the given runs of window starts."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.asarray(starts, np.int64), 1)
    np.add.at(change, np.asarray(starts, np.int64) + np.asarray(lengths, np.int64) + window - 1, -1)
    return np.cumsum(change[:-1]) > 0
