import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from contactflow.llm import collocations as module
from contactflow.llm.collocations import collocations


def expected(rows, least, top=2_000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else str(lang)
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found, n = [], total[lang]
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        for p, a in candidates.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank + 1, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def corpus():
    draw = np.random.default_rng(11)
    vocabulary = ["the", "The", "of", "été", "東京", "\x0bx", "a\x00b", "don't", *(f"w{i}" for i in range(40))]
    text = lambda: "".join(w + draw.choice([" ", "  ", "\t", ", ", ".\n", " ! "], p=[.7, .1, .05, .05, .05, .05])
                           for w in draw.choice(vocabulary, draw.integers(0, 60), p=np.arange(48, 0, -1) / 1176))
    phrase = "as soon as possible today, no more"
    rows = [(draw.choice(["en", "de", None, ""]), text() + (phrase if i % 3 == 0 else "")) for i in range(700)]
    return [*rows, ("en", None), ("en", ""), ("en", " . "), ("en", "spam " * 900), ("en", "very long words " * 2_000), *[("xx", "one two three four five six")] * 30]


@pytest.mark.parametrize("changes", [{}, {"GROUP_OCCURRENCES": 300, "SCANNED_CHARACTERS": 2_000}, {"FILTER_BITS": 1 << 16, "GROUP_OCCURRENCES": 2_000}])
def test_phrases_equal_those_counted_one_by_one(spark, monkeypatch, changes):
    for name, value in changes.items():
        monkeypatch.setattr(module, name, value)
    rows = corpus()
    docs = spark.createDataFrame([(t, None if lang is None else str(lang), 1, 2) for lang, t in rows], "text string, lang string, n int, word int").repartition(3)
    assert sorted(map(tuple, collocations(docs, least=12).collect())) == expected(rows, 12)


def test_each_language_keeps_its_best_and_an_empty_table_has_none(spark, documents):
    rows = corpus()
    docs = spark.createDataFrame([(t, None if lang is None else str(lang)) for lang, t in rows], "text string, lang string")
    assert sorted(map(tuple, collocations(docs, least=12, top=5).collect())) == expected(rows, 12, top=5)
    assert collocations(documents([])).count() == 0
    assert collocations(documents([(1, None), (2, "a b")])).count() == 0
