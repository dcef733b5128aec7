import random

import numpy as np
import pyarrow as pa
import pytest

from contactflow.llm import passage_dedup
from contactflow.llm.passage_dedup import remove_repeated_strings, string_names


def brute_force(rows, length):
    first = {}
    bodies = [(i, (t or "").encode()) for i, t in rows]
    for i, body in bodies:
        for at in range(len(body) - length + 1):
            if i is not None:
                first[body[at:at + length]] = min(first.get(body[at:at + length], i), i)
    out = []
    for i, body in bodies:
        gone = [False] * len(body)
        for at in range(len(body) - length + 1):
            if i is not None and first[body[at:at + length]] < i:
                gone[at:at + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out.append((i, len(body), sum(gone), spans, bytes(b for b, g in zip(body, gone, strict=True) if not g)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("group_bytes, stretch_windows", [(passage_dedup.GROUP_BYTES, passage_dedup.STRETCH_WINDOWS), (500, 5)])
def test_removal_matches_a_brute_force_version(documents, monkeypatch, group_bytes, stretch_windows):
    monkeypatch.setattr(passage_dedup, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(passage_dedup, "STRETCH_WINDOWS", stretch_windows)
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcé ", k=rng.choice([40, 49, 50, 51, 120]))) for _ in range(8)]
    rows = [(None, passages[1] * 2), (2, None), (3, ""), (4, "ab" * 400), (5, "ba" * 60), (6, "short")]
    for _ in range(30):
        rows.append((rng.randrange(7, 40), "".join("".join(rng.choices("xyz", k=rng.randrange(30))) + rng.choice(passages) for _ in range(rng.randrange(4)))))
    rows += rows[6:9]
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(documents(rows).repartition(4)).collect()]
    assert sorted(found, key=repr) == brute_force(rows, 50)
    assert remove_repeated_strings(documents([])).count() == 0


@pytest.mark.parametrize("length", [9, 16, 50])
def test_names_are_equal_for_equal_strings_alone(length):
    text = bytes(np.random.default_rng(length).choice([97, 98], 3_000, p=[.97, .03]).astype(np.uint8))
    ends = np.array([0, 700, 700, 705, 3_000])
    names = string_names(np.frombuffer(text, np.uint8).astype(np.uint64), ends, length).tolist()
    strings = [text[i:i + length] if i + length <= min(e for e in ends if e > i) else None for i in range(len(text))]
    shared = [s is not None and strings.count(s) > 1 for s in strings]
    assert [n >= 0 for n in names] == shared and any(shared)
    assert len({*zip(names, strings)} - {(-1, s) for s in strings}) == len({n for n in names if n >= 0}) == len({s for s, x in zip(strings, shared) if x})


def test_a_very_long_text_that_repeats_itself_and_another(documents):
    rows = [(1, "=" * 60), (2, "=" * 300_000), (3, "abc" * 100_000)]
    assert [(r.n_removed, r.n_spans) for r in remove_repeated_strings(documents(rows)).orderBy("doc_id").collect()] == [(0, 0), (300_000, 1), (0, 0)]


def test_only_stretches_that_several_documents_share_are_compared():
    rng = np.random.default_rng(5)
    noise = [bytes(rng.integers(97, 123, 4_000, np.uint8)) for _ in range(40)]
    passage = bytes(rng.integers(97, 123, 90, np.uint8))

    def compared(bodies):
        texts = [pa.table({"bucket": pa.array([b] * 20, pa.int32()), "doc_id": range(b, 40, 2), "version": [0] * 20,
                           "body": pa.array(bodies[b::2], pa.binary())}) for b in (0, 1)]
        marks = passage_dedup._shared_marks(pa.concat_tables(passage_dedup._marks_of(some, 50, 1) for some in texts))
        found = [passage_dedup._stretches(some, marks.filter(pa.array([x == b for x in marks["bucket"].to_pylist()])), 50, 1) for b, some in enumerate(texts)]
        return [rows for some in found for packed in some["rows"].to_pylist() for rows in passage_dedup._unpack_rows([packed])[0].to_pylist()]

    noise[7] = noise[7][:2_000] * 2  # repeats itself alone
    assert compared(noise) == []
    noise[3] += passage
    noise[8] += passage
    found = compared(noise)
    assert {row["doc_id"] for row in found} == {3, 8} and all(row["at"] >= 4_000 - 50 for row in found)
    assert sum(row["windows"] for row in found if row["doc_id"] == 3) >= 41
