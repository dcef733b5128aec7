import random
import re

from contactflow.llm.window_dedup import remove_repeated_windows


def brute_force(rows, window):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in texts:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at:at + window])] < i:
                gone |= set(range(at, at + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=repr)


def test_removal_matches_a_brute_force_version(documents):
    rng = random.Random(8)
    passages = [[f"p{rng.randrange(40)}" for _ in range(rng.choice([12, 13, 14, 40]))] for _ in range(12)]
    rows = [(None, " ".join(passages[2])), (3, None), (4, ""), (5, " \n "), (9, "a " * 3_000), (6, "a\t" * 40), (7, " ".join(passages[3]) + " end")]
    for i in range(60):
        words = []
        for _ in range(rng.randrange(6)):
            words += [f"w{rng.randrange(500)}" for _ in range(rng.randrange(20))] + rng.choice(passages)
        rows.append((rng.randrange(10, 60), rng.choice(["", " "]) + rng.choice([" ", "\n", "  "]).join(words)))
    rows += rows[:12]
    found = remove_repeated_windows(documents(rows).repartition(5)).collect()
    assert sorted((tuple(r) for r in found), key=repr) == brute_force(rows, 13)


def test_an_empty_table(documents):
    assert remove_repeated_windows(documents([])).count() == 0


def test_neighbouring_documents_of_one_phrase(documents):
    rows = [(1, "buy now " * 20), (2, "buy now " * 25), (3, "- " * 30), (4, "- " * 30 + "end")]
    found = remove_repeated_windows(documents(rows).coalesce(1)).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows, 13)
