import random
import re

from contactflow.llm.components import connected_components
from contactflow.llm.near_duplicates import banding, keep_one_of_each_group, near_duplicate_groups


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(zip(*(words[k:] for k in range(5)))) or frozenset([tuple(words)] if words else [])


def brute_force(rows):
    sets = {i: grams(t) for i, t in rows}
    linked = {i: {s for s in set(sets.values()) if s and sets[i] and s != sets[i] and len(s & sets[i]) >= 0.8 * len(s | sets[i])} for i in sets}
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            near = [group[j] for j in sets if sets[i] and (sets[j] == sets[i] or sets[j] in linked[i])]
            group[i] = min([group[i], *near])
    return {i: (group[i], len(linked[i]), max(1, sum(s == sets[i] for s in sets.values() if s))) for i in sets}


def corpus():
    rng, rows = random.Random(4), []
    for base in range(12):
        words = [f"w{rng.randrange(3_000)}" for _ in range(rng.choice([4, 30, 120, 400]))]
        for copy in range(rng.choice([1, 2, 6])):
            changed = list(words)
            for _ in range(rng.choice([0, 0, 1, len(words) // 40, len(words) // 10])):
                changed[rng.randrange(len(words))] = "changed"
            rows.append((len(rows) * 3 + 7, rng.choice([" ", "\n", " \t"]).join(changed)))
    return rows + [(900, None), (901, ""), (902, "  "), (903, "short text"), (904, "short  text"), (905, "y z " * 40_000)]


def test_groups_and_links_match_a_brute_force_version(documents):
    rows = corpus()
    found = near_duplicate_groups(documents(rows)).collect()
    assert {r.doc_id: (r.group_id, r.links, r.copies) for r in found} == brute_force(rows) and len(found) == len(rows)


def test_large_clusters_are_compared_block_by_block(documents, monkeypatch):
    from contactflow.llm import near_duplicates
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 5)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:i * 3] + [f"new{i}"] + words[i * 3:])) for i in range(23)]
    found = near_duplicate_groups(documents(rows)).collect()
    assert {r.doc_id: (r.group_id, r.links, r.copies) for r in found} == brute_force(rows)


def test_a_long_chain_is_compared_bucket_by_bucket(documents, monkeypatch):
    from contactflow.llm import near_duplicates
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 12)
    rows = [(i, " ".join(f"w{k}" for k in range(i * 15, i * 15 + 200))) for i in range(150)]
    placed = []
    clusters = near_duplicates.clusters_to_compare
    monkeypatch.setattr(near_duplicates, "clusters_to_compare", lambda *args: placed.append(clusters(*args)) or placed[0])
    found = near_duplicate_groups(documents(rows)).collect()
    assert {r.doc_id: (r.group_id, r.links, r.copies) for r in found} == brute_force(rows)
    bands, _ = banding(0.8, 0.999)
    tasks = placed[0].where("band >= 0").groupBy("cluster", "node").count()
    assert 0 < tasks.count() <= bands * len(rows) and tasks.agg({"count": "max"}).first()[0] <= 2


def test_one_document_of_each_group_stays(documents):
    docs = documents([(2, "a b c d e f"), (1, "a b c d e  f"), (3, None), (4, ""), (None, "a b c d e f"), (5, "other")]).withColumnRenamed("source", "node")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "5", "None"]
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 70), (70, 50), (80, 80)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 60: 50, 70: 50}


def test_banding_reaches_its_recall():
    bands, rows = banding(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 64
