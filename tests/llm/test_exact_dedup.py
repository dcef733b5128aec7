import hashlib
import re

from contactflow.llm.exact_dedup import content_groups, keep_first_copies

ROWS = [(5, "one  two"), (3, "one two"), (9, "one\t\ntwo"), (4, "one two "), (7, None), (6, ""), (8, "One two"),
        (3, "one two"), (None, "one two"), (10, "x " * 50_000), (11, "x\n" * 50_000), (12, "one two")]


def brute_force(rows):
    bodies = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    out = []
    for (doc_id, _), body in zip(rows, bodies, strict=True):
        ids = [i for (i, _), b in zip(rows, bodies, strict=True) if b == body]
        keep = min((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(body.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_groups_match_a_brute_force_version(documents):
    found = content_groups(documents(ROWS)).collect()
    assert sorted((tuple(r) for r in found), key=repr) == brute_force(ROWS)


def test_first_copies_keep_all_columns_and_one_row_each(documents):
    docs = documents(ROWS).withColumnRenamed("source", "body")
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 6, 8, 10, 12]


def test_empty_table(documents):
    assert content_groups(documents([])).count() == 0
    assert keep_first_copies(documents([])).count() == 0
