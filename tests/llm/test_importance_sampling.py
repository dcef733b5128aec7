import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from contactflow.llm import importance_sampling
from contactflow.llm.importance_sampling import resample, run_crcs, shifted

TEXTS = [None, "", "-- !!", "Straße ÉTÉ 東京 x9", "spam " * 700, "w" * 70_000 + " tail end", "tab\tand\0nul\x7fand~tilde"]


def features(text):
    fold = "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) for r in runs]


def expected(docs, target, percent):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(c % 10_000 for c in features(text)[1])
    for text in target:
        t.update(c % 10_000 for c in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000.0) / ((s[b] + 1) * (t.total() + 10_000.0))))
    rows = {}
    for doc_id, text in docs:
        n_words, crcs = features(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(c % 10_000) for c in crcs)
        rows[doc_id] = [n_words, len(crcs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((i for i, r in rows.items() if r[0] >= 20), key=lambda i: (-rows[i][3], i))
    for place, i in enumerate(long[:percent * len(long) // 100]):
        rows[i][4] = place + 1
    return {i: tuple(r[1:]) for i, r in rows.items()}


@pytest.mark.parametrize("scanned", [30, 500_000])
def test_a_sample_equals_one_from_features_hashed_one_by_one(documents, spark, monkeypatch, scanned):
    monkeypatch.setattr(importance_sampling, "SCANNED_WORDS", scanned)
    draw = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)]
    docs = list(enumerate(TEXTS + [" ".join(draw.choice(vocabulary, draw.integers(5, 60))) for _ in range(400)]))
    target = [" ".join(draw.choice(vocabulary[:40], 50)) for _ in range(20)] + [None]
    found = resample(documents(docs), spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(docs, target, 30)


def test_ties_repeated_rows_missing_ids_and_clashing_columns(documents, spark):
    target = spark.createDataFrame([("some target",)], "text string")
    text = "one and the same text " * 10
    docs = documents([(1, text), (1, text), (None, text), (2, "short")]).selectExpr("*", "1 as score", "2 as rank", "3 as place", "4 as weight")
    rows = resample(docs, target, percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in rows) == [(0, 0), (1, 1), (1, 2), (2, 0)]
    assert resample(documents([]), target).count() == 0
    assert resample(documents([(1, text)]), target.limit(0), percent=100).first()["rank"] == 1


def test_crcs_of_runs_with_more_bytes_than_one_table_holds():
    words = [b"a" * 255, b"b" * 70_000, b"c"]
    found = [crcs.tolist() for crcs, _ in run_crcs(words, np.zeros(3, np.int64))]
    assert found == [[zlib.crc32(b" ".join(words[i:i + n])) for i in range(4 - n)] for n in (1, 2, 3)]
    assert shifted(np.array([77], np.uint32), np.array([1 << 25])) ^ zlib.crc32(bytes(1 << 25)) == zlib.crc32(bytes(1 << 25), 77)
