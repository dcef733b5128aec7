"""Removal of byte strings that already occur in a document with a smaller id.

Texts are dealt to buckets by their id.  A bucket marks each window of its texts by the least hash of the
short strings inside it, and the marks of all buckets are compared: only windows whose mark occurs in several
documents can repeat.  They are cut into stretches where the mark changes, so equal windows always lie in
stretches with the same mark, and Spark brings those together.  Prefix doubling then names the strings of each
such group, as for a suffix array: every position first has the name of the few bytes that start there;
positions are sorted by the pair of their own name and the name one offset further on, and equal pairs get one
new name for a string twice as long, until the strings reach the wanted length.  A position whose string is
unique drops out at once, and so do all longer strings that need it.

What is shuffled are sorted marks, stretches and runs, each packed for a whole bucket, and the texts once.  All
of it grows in proportion to the texts.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.common import maybe_in, mix, read_table
from contactflow.llm.repeats import covered, mark_runs, marked_windows, runs, window_marks

MATCH_BYTES = 50
FIRST_BYTES = 8
GRAM_BYTES = 24
# Bytes of all texts for each bucket and for each group of stretches, and the most windows in one stretch.
GROUP_BYTES = 16 << 20
STRETCH_WINDOWS = 1 << 12
# Texts that are hashed and cut at once.
SLICE_ROWS = 200
# Bytes of different stretches whose strings are named at once.
NAMED_BYTES = 3 << 20
# Bits of a mark that are compared between buckets, and of a row's number within its bucket.
MARK_BITS, ROW_BITS = 40, 24


def _joined(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and where each value begins and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, values = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(values or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _pieces(text: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The ``sizes`` bytes of ``text`` from each place, as a binary column."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    found = text[np.repeat(at - ends[:-1], sizes) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(found)])


def _pack_marks(marks: np.ndarray) -> bytes:
    """Sorted integers in little space: the steps between them, byte by byte."""
    steps = np.diff(marks, prepend=marks[:1] * 0).view(np.uint8).reshape(-1, 8)
    return len(marks).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(steps.T), "zstd", asbytes=True)


def _unpack_marks(packed: Iterable[bytes]) -> list[np.ndarray]:
    found = [np.zeros(0, np.uint64)]
    for some in packed:
        count = int.from_bytes(some[:8], "little")
        steps = np.frombuffer(pa.decompress(some[8:], 8 * count, "zstd"), np.uint8).reshape(8, count)
        found.append(np.cumsum(np.ascontiguousarray(steps.T).view(np.uint64).ravel(), dtype=np.uint64))
    return found[1:] or found


def _pack_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def _unpack_rows(packed: Iterable[bytes]) -> list[pa.Table]:
    return [pa.ipc.open_stream(some).read_all() for some in packed]


def _dealt(rows: pa.Table, place: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The different values of ``place``, and the packed rows at each."""
    order = np.argsort(place, kind="stable")
    rows, place = rows.take(pa.array(order)), place[order]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return place[first], [_pack_rows(rows.slice(a, b - a)) for a, b in zip(first.tolist(), [*first[1:].tolist(), len(place)])]


def _bucketed(docs: DataFrame, buckets: int) -> DataFrame:
    """``bucket, doc_id, version, body``; ``version`` tells apart rows that share an id, and is 0 for nearly all others."""
    shared = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    version = F.when(F.col("shared"), F.xxhash64("text")).otherwise(0)
    bucket = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(buckets)).cast("int")
    return maybe_in(docs.select("doc_id", "text"), "doc_id", shared, "shared").select(
        bucket.alias("bucket"), "doc_id", version.alias("version"), F.encode("text", "UTF-8").alias("body"))


def _short(marks: np.ndarray) -> np.ndarray:
    return mix(marks) >> np.uint64(64 - MARK_BITS)


def _slices(texts: pa.Table):
    """The number of the first row, the joined bytes and their ends, for a few texts at a time."""
    for at in range(0, len(texts), SLICE_ROWS):
        yield at, *_joined(texts["body"].slice(at, SLICE_ROWS))


def _marks_of(texts: pa.Table, length: int, groups: int) -> pa.Table:
    """The marks in a bucket, in ``groups`` ranges; the last bit says whether several documents of the bucket have it."""
    texts = texts.filter(texts["doc_id"].is_valid())
    _, ids = np.unique(texts["doc_id"].to_numpy(), return_inverse=True)
    found = [np.zeros(0, np.uint64)]
    for row, text, ends in _slices(texts):
        marks = window_marks(text.astype(np.uint64), length, min(GRAM_BYTES, length))
        starts = mark_runs(marks, ends, length)
        owners = ids[row + np.searchsorted(ends, starts, "right") - 1].astype(np.uint64)
        found.append(_short(marks[starts]) << np.uint64(ROW_BITS) | owners)
    marks = np.sort(np.concatenate(found))
    marks = marks[np.diff(marks, prepend=~marks[:1]) != 0] >> np.uint64(ROW_BITS)
    first = np.flatnonzero(np.diff(marks, prepend=~marks[:1]))
    several = np.diff(np.append(first, len(marks))) > 1
    marks = marks[first]
    cuts = np.searchsorted(marks * np.uint64(groups) >> np.uint64(MARK_BITS), np.arange(groups + 1, dtype=np.uint64)).tolist()
    marks = marks << np.uint64(1) | several.astype(np.uint64)
    filled = [(group, a, b) for group, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pa.table({"range": pa.array([group for group, _, _ in filled], pa.int32()),
                     "bucket": pa.array([texts["bucket"][0].as_py()] * len(filled), pa.int32()),
                     "marks": pa.array([_pack_marks(marks[a:b]) for _, a, b in filled], pa.binary())})


def _shared_marks(group: pa.Table) -> pa.Table:
    """For each bucket, those of its marks that another document has too."""
    parts = _unpack_marks(group["marks"].to_pylist())
    marks = np.concatenate(parts)
    shared, marks = (marks & np.uint64(1)).astype(bool), marks >> np.uint64(1)
    order = np.argsort(marks, kind="stable")
    equal = np.flatnonzero(np.diff(marks[order]) == 0)
    shared[order[equal]] = shared[order[equal + 1]] = True
    ends = np.cumsum([len(part) for part in parts])[:-1]
    found = [_pack_marks(some[held]) for some, held in zip(np.split(marks, ends), np.split(shared, ends))]
    return pa.table({"bucket": group["bucket"], "marks": pa.array(found, pa.binary())})


def _stretches(texts: pa.Table, marks: pa.Table, length: int, groups: int) -> pa.Table:
    """The stretches of a bucket whose windows may repeat, packed for each group that compares them.

    Of equal stretches, only those of the document with the least id are compared further.  The others
    repeat it; they come without ``body``, as runs of windows.
    """
    wanted = np.sort(np.concatenate(_unpack_marks(marks["marks"].to_pylist())))
    texts = texts.filter(texts["doc_id"].is_valid())
    if not len(wanted) or not len(texts):
        return pa.table({"part": pa.array([], pa.int32()), "bucket": pa.array([], pa.int32()), "rows": pa.array([], pa.binary())})

    def held(marks: np.ndarray) -> np.ndarray:
        short = _short(marks)
        return wanted[np.minimum(np.searchsorted(wanted, short), len(wanted) - 1)] == short

    found = []
    for row, text, ends in _slices(texts):
        starts, owners, marks = marked_windows(held, text.astype(np.uint64), ends, length, min(GRAM_BYTES, length))
        new = (np.diff(starts, prepend=-2) != 1) | (np.diff(owners, prepend=-1) != 0) | (np.diff(marks, prepend=~marks[:1]) != 0)
        new |= (np.arange(len(starts)) - np.maximum.accumulate(np.where(new, np.arange(len(starts)), 0))) % STRETCH_WINDOWS == 0
        first = np.flatnonzero(new)
        windows = np.diff(np.append(first, len(starts)))
        at, owner = starts[first], owners[first]
        found.append((owner + row, at - ends[owner], windows, marks[first], _pieces(text, at, windows + length - 1)))
    owner, at, windows, marks = (np.concatenate(column) for column in list(zip(*found))[:4])
    bodies = pa.concat_arrays([some[4] for some in found])
    del found
    codes = bodies.dictionary_encode().indices.to_numpy()
    ids = texts["doc_id"].to_numpy()[owner]
    least = np.full(len(at), np.iinfo(np.int64).max)
    np.minimum.at(least, codes, ids)
    later = ids > least[codes]
    # Neighbouring stretches that are settled become one run.
    settled, open_ = np.flatnonzero(later), np.flatnonzero(~later)
    joins = (np.diff(owner[settled], prepend=-1) != 0) | (at[settled] != np.roll(at[settled] + windows[settled], 1))
    joins[:1] = True
    run = settled[joins]
    lengths = np.add.reduceat(windows[settled], np.flatnonzero(joins)) if len(run) else windows[:0]
    rows, mixed = np.concatenate([run, open_]), mix(marks)
    bucket = texts["bucket"][0].as_py()
    part = np.concatenate([np.full(len(run), bucket % groups), (mixed[open_] % np.uint64(groups)).astype(np.int64)])
    parts, packed = _dealt(pa.table({
        "doc_id": ids[rows], "version": texts["version"].to_numpy()[owner[rows]], "at": at[rows], "windows": np.concatenate([lengths, windows[open_]]),
        "turn": (mixed[rows] >> np.uint64(56)).astype(np.uint8),
        "body": bodies.take(pa.array(rows, mask=np.arange(len(rows)) < len(run)))}), part)
    return pa.table({"part": pa.array(parts, pa.int32()), "bucket": pa.array([bucket] * len(parts), pa.int32()), "rows": pa.array(packed, pa.binary())})


def string_names(values: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """For each position, the number of the ``length`` bytes that start there, equal for equal strings; -1 if they are unique.

    ``ends`` has where each of the joined texts begins and ends; strings do not cross them.
    """
    last = np.repeat(ends[1:], np.diff(ends))  # the end of the text at each position
    active = np.flatnonzero(np.arange(len(values)) + FIRST_BYTES <= last)
    pairs = np.zeros(len(active), np.uint64)
    for step in range(FIRST_BYTES):
        pairs = pairs << np.uint64(8) | values[active + step]
    names, reached = np.full(len(values), -1), FIRST_BYTES
    while True:
        order = np.argsort(pairs)
        pairs = pairs[order]
        number = np.cumsum(np.concatenate([[False], pairs[1:] != pairs[:-1]])[:len(pairs)])
        repeated = np.bincount(number, minlength=1)[number] > 1
        active, number = active[order[repeated]], number[repeated]
        names[:] = -1
        names[active] = number
        if reached == length:
            return names
        offset = min(reached, length - reached)  # the last two strings may overlap
        reached += offset
        inside = active + reached <= last[active]
        active, number = active[inside], number[inside]
        further = names[active + offset]
        active, number, further = active[further >= 0], number[further >= 0], further[further >= 0]
        # Names are below 2^32, as a group has fewer positions.
        pairs = number.astype(np.uint64) << np.uint64(32) | further.astype(np.uint64)


def _later_windows(rows: pa.Table, length: int) -> pa.Table:
    """The runs of windows among some stretches that also start in a document with a smaller id."""
    ids, at, windows = (rows[c].to_numpy() for c in ("doc_id", "at", "windows"))
    encoded = rows["body"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text, ends = _joined(encoded.dictionary)
    least_id = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(least_id, codes, ids)
    names = string_names(text.astype(np.uint64), ends, length)
    least = np.repeat(least_id, np.diff(ends))  # the least document that holds the string at each position
    shared = np.flatnonzero(names >= 0)
    first = np.full(int(names.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, names[shared], least[shared])
    least[shared] = first[names[shared]]
    row = np.repeat(np.arange(len(ids)), windows)
    step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    later = least[ends[codes[row]] + step] < ids[row]
    row, start = row[later], at[row[later]] + step[later]
    run, lengths = runs(start, row)
    return rows.select(["bucket", "doc_id", "version"]).take(pa.array(row[run])).append_column("at", pa.array(start[run])).append_column("windows", pa.array(lengths))


def _repeated_in(group: pa.Table, length: int) -> pa.Table:
    """For each bucket, the runs of its windows in a group of stretches that also start in a document with a smaller id."""
    rows = pa.concat_tables(some.append_column("bucket", pa.array(np.full(len(some), bucket, np.int32)))
                            for bucket, some in zip(group["bucket"].to_pylist(), _unpack_rows(group["rows"].to_pylist())))
    found = [rows.filter(rows["body"].is_null()).select(["bucket", "doc_id", "version", "at", "windows"])]
    rows = rows.filter(rows["body"].is_valid())
    turns = min(256, 1 + rows["body"].nbytes // NAMED_BYTES)
    turn = rows["turn"].to_numpy() % turns
    found += [_later_windows(rows.filter(pa.array(turn == now)), length) for now in range(turns) if (turn == now).any()]
    found = pa.concat_tables(found).sort_by([("doc_id", "ascending"), ("version", "ascending"), ("at", "ascending")])
    buckets, packed = _dealt(found.drop_columns("bucket"), found["bucket"].to_numpy())
    return pa.table({"bucket": pa.array(buckets, pa.int32()), "runs": pa.array(packed, pa.binary())})


def repeated_strings(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Runs of ``length``-byte strings that also start in a document with a smaller id: ``bucket, runs``.

    ``texts`` comes from ``_bucketed``.  Packed in ``runs`` are ``doc_id, version, at, windows``.
    """
    ranges = 1 + buckets // 8
    marks = texts.groupBy("bucket").applyInArrow(lambda some: _marks_of(some, length, ranges), "range int, bucket int, marks binary")
    shared = marks.groupBy("range").applyInArrow(_shared_marks, "bucket int, marks binary")
    stretches = texts.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(
        lambda some, marks: _stretches(some, marks, length, buckets), "part int, bucket int, rows binary")
    return stretches.groupBy("part").applyInArrow(lambda group: _repeated_in(group, length), "bucket int, runs binary")


def _without(texts: pa.Table, found: pa.Table, length: int) -> pa.Table:
    """The texts of a bucket without the bytes in the runs of windows that were found."""
    rows = pa.concat_tables(_unpack_rows(found["runs"].to_pylist())).to_pandas() if len(found) else None
    places = {} if rows is None else rows.groupby(["doc_id", "version"]).indices
    at, windows = (None, None) if rows is None else (rows["at"].to_numpy(), rows["windows"].to_numpy())
    sizes, removed, spans, kept = [], [], [], []
    for key, body in zip(zip(texts["doc_id"].to_pylist(), texts["version"].to_pylist()), texts["body"].to_pylist()):
        own = places.get(key)
        if own is not None:
            gone = covered(len(body), at[own], windows[own], length)
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            kept.append(np.frombuffer(body, np.uint8)[~gone].tobytes())
        else:
            removed.append(0)
            spans.append(0)
            kept.append(body)
        sizes.append(len(body))
    return pa.table({"doc_id": texts["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                     "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def remove_repeated_strings(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept``, the remaining UTF-8 bytes.

    A byte goes when a string of ``length`` (over 8) bytes around it also starts in a document with a
    smaller id.  A null text is empty; rows without an id and shorter texts stay whole, and rows that
    share an id do not count as repeats of each other.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0  # so that very short texts do not crowd a bucket
    buckets = 1 + size // GROUP_BYTES
    texts = _bucketed(rows, buckets)
    kept = texts.groupBy("bucket").cogroup(repeated_strings(texts, length, buckets).groupBy("bucket")).applyInArrow(
        lambda some, found: _without(some, found, length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return kept.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def repeated_string_removal(spark: SparkSession, tables: str) -> DataFrame:
    """How many bytes of every document repeat an earlier one, and the digest of what is left."""
    return remove_repeated_strings(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
