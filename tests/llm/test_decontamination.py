import random

import numpy as np

from contactflow.llm.alignment import best_alignment
from contactflow.llm.decontamination import MAX_EDITS, find_passages, without_benchmark_passages


def made_up_words(rng, n, common=0.4):
    return [rng.choice(["the", "of", "and", "is", "to"]) if rng.random() < common else "".join(rng.choices("abdeiklmnorstu", k=5)) for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], ["changed"], [words[at], "added"]])
    return words


def test_recall_at_every_allowed_number_of_edits(documents, spark):
    rng = random.Random(11)
    items = [made_up_words(rng, rng.randint(12, 60)) for _ in range(60)]
    rows, planted = [], {}
    for share in (0, 0.05, 0.1, 0.15, MAX_EDITS):
        for number, item in enumerate(items):
            passage = edited(rng, item, int(share * len(item)))
            planted[len(rows)] = (number, share)
            rows.append((len(rows), " ".join(made_up_words(rng, 80) + passage + made_up_words(rng, 80)).title().replace(" And ", ", and (") + "."))
    clean = [(10_000 + i, " ".join(made_up_words(rng, 300))) for i in range(100)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in find_passages(documents(rows + clean), benchmark).collect()}
    assert all(doc in planted for doc, _ in found)
    for share in (0, 0.05, 0.1, 0.15, MAX_EDITS):
        expected = [(doc, number) for doc, (number, s) in planted.items() if s == share]
        assert sum(pair in found for pair in expected) >= (0.9 if share else 1) * len(expected), share
    for (doc, number), match in found.items():
        assert match.edits <= MAX_EDITS * len(items[number])
        if planted[doc][1] == 0:
            assert (match.edits, match.first_word, match.last_word) == (0, 80, 80 + len(items[number]))


def test_recall_of_long_items(documents, spark):
    rng = random.Random(5)
    items = [made_up_words(rng, length) for length in (130, 300, 600) for _ in range(12)]
    passages = [edited(rng, item, int(share * len(item))) for share in (0, MAX_EDITS) for item in items]
    rows = [(i, " ".join(made_up_words(rng, 50) + passage + made_up_words(rng, 50))) for i, passage in enumerate(passages)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    found = {r.doc_id: r for r in find_passages(documents(rows), benchmark).collect()}
    assert all(r.item_id == doc % len(items) and r.edits <= MAX_EDITS * len(items[r.item_id]) for doc, r in found.items())
    for number, item in enumerate(items):
        assert (found[number].edits, found[number].first_word, found[number].last_word) == (0, 50, 50 + len(item))
    for first in range(len(items), 2 * len(items), 12):
        assert sum(doc in found for doc in range(first, first + 12)) >= 11


def test_odd_rows(documents, spark):
    item = "one two three four five six seven eight nine"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "too short"), (None, "a b c d e f g h i j")], "item_id bigint, text string")
    docs = documents([(1, item), (1, item), (2, None), (3, ""), (4, "too short"), (5, "x " * 100_000 + item), (None, item), (6, "... !")])
    found = sorted((tuple(r) for r in find_passages(docs, benchmark).collect()), key=repr)
    assert found == [(1, 1, 0, 0, 9), (4, 4, 0, 0, 2), (5, 1, 0, 100_000, 100_009), (None, 1, 0, 0, 9)]
    kept = without_benchmark_passages(docs.withColumn("item_id", docs.n_chars), benchmark)
    assert kept.columns[:2] == ["doc_id", "text"] and sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "6", "None"]
    assert find_passages(docs.limit(0), benchmark).count() == 0 and find_passages(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(documents, spark):
    items = ["Who wrote Hamlet?", "中国的首都是哪里？", "日本で一番高い山は何という名前ですか。", "เมืองหลวงของประเทศไทยคือเมืองอะไร", "山は？"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    texts = ["Quiz: who wrote 'Hamlet'? Who wrote Hamlet", "who wrote", "Hamlet", "who never wrote Hamlet", "请问，中国的首都是哪里？北京。",
             "問題。日本で一番高い山は何と言う名前ですか。富士山", "ถามว่าเมืองหลวงของประเทศไทยคือเมืองอะไรครับ", "今日は天気がいいですね"]
    found = sorted((r.doc_id, r.item_id, r.edits, r.first_word) for r in find_passages(documents(list(enumerate(texts))), benchmark).collect())
    assert found == [(0, 0, 0, 1), (4, 1, 0, 2), (5, 2, 1, 2), (5, 4, 0, 9), (6, 3, 0, 6)]


def test_recall_of_short_items(documents, spark):
    rng = random.Random(8)
    items = [made_up_words(rng, length, common=0) for length in range(2, 12) for _ in range(20)]
    passages = [edited(rng, item, int(share * len(item))) for share in (0, MAX_EDITS) for item in items]
    rows = [(i, " ".join(made_up_words(rng, 50) + passage + made_up_words(rng, 50))) for i, passage in enumerate(passages)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_passages(documents(rows), benchmark).collect()}
    for first in range(0, len(passages), 20):
        assert sum((doc, doc % len(items)) in found for doc in range(first, first + 20)) >= 18, len(items[first % len(items)])


def test_items_of_frequent_words_find_nothing(documents, spark):
    rng = random.Random(4)
    passage = "which of the rivers flows through the capital of hungary"
    rows = [(i, " ".join(made_up_words(rng, 200))) for i in range(400)] + [(1000, f"the quiz asked {passage} and more")]
    benchmark = spark.createDataFrame([(0, "The"), (1, "is to"), (2, passage), (3, "of the and is to")], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in find_passages(documents(rows), benchmark).collect()] == [(1000, 2)]
    assert without_benchmark_passages(documents(rows), benchmark).count() == 400


def test_a_benchmark_searched_in_several_passes(documents, spark, monkeypatch):
    rng = random.Random(6)
    items = [made_up_words(rng, 20) for _ in range(30)]
    rows = [(i, " ".join(made_up_words(rng, 30) + item)) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    monkeypatch.setattr("contactflow.llm.decontamination.ITEMS_AT_ONCE", 10)
    assert sorted((r.doc_id, r.item_id) for r in find_passages(documents(rows), benchmark).collect()) == [(i, i) for i in range(30)]


def test_alignment_matches_a_plain_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]
    rng = np.random.default_rng(2)
    for _ in range(60):
        pattern, words = rng.integers(0, 4, rng.integers(1, 7)), rng.integers(0, 4, rng.integers(0, 12))
        edits, start, end = best_alignment(pattern, words, len(pattern))
        assert edits == min(distance(pattern, words[a:b]) for a in range(len(words) + 1) for b in range(a, len(words) + 1))
        assert distance(pattern, words[start:end]) == edits
        for most in range(len(pattern)):
            banded = best_alignment(pattern, words, most)
            assert banded == (edits, start, end) if edits <= most else banded[0] > most
