import numpy as np

from contactflow.llm.license_notices import NOTICES
from contactflow.llm.license_scan import find_licenses, winnow


def test_every_notice_is_found_where_it_stands(documents):
    texts = [f"Été, before — it\n{wording}\nafter it" for texts in NOTICES.values() for wording in texts]
    names = [name for name, texts in NOTICES.items() for _ in texts]
    found = find_licenses(documents(list(enumerate(texts)))).collect()
    for doc_id, (text, name) in enumerate(zip(texts, names, strict=True)):
        assert any(r.doc_id == doc_id and r.license == name and r.coverage == 1 and text[r.start:r.end] == text.split("\n")[1] for r in found), text


def test_changed_words_lower_the_coverage(documents):
    notice = NOTICES["GPL-3.0"][1].split()
    changed = " ".join(["x"] * 500 + notice[:10] + ["really"] + notice[10:20] + notice[22:]).upper()
    rows = find_licenses(documents([(1, changed), (2, " ".join(notice[:20])), (3, " ".join(reversed(notice)))])).collect()
    assert [(r.doc_id, r.license, round(r.coverage, 3)) for r in rows] == [(1, "GPL-3.0", round(1 - 3 / len(notice), 3))]


def test_repeats_neighbours_and_odd_rows(documents):
    line = NOTICES["MIT"][0]
    found = find_licenses(documents([(1, f"{line} {line}\n{line}"), (2, line), (2, line), (3, None), (4, ""), (5, "MIT"), (None, line), (6, "-- . !")]), {"MIT": [line], "none": ["..."]})
    assert sorted(str(r.doc_id) for r in found.collect()) == ["1", "1", "1", "2", "2", "None"]
    assert find_licenses(documents([])).count() == 0


def test_versions_and_whole_texts_are_told_apart(documents):
    names = ["GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "BSD-2-Clause", "BSD-3-Clause", "ISC", "0BSD", "MIT"]
    whole = find_licenses(documents([(i, "x y z " + NOTICES[name][-1] + " end") for i, name in enumerate(names)])).collect()
    for doc_id, name in enumerate(names):
        longest = max((r for r in whole if r.doc_id == doc_id), key=lambda r: r.notice_words)
        assert (longest.license, longest.coverage) == (name, 1)
    header = find_licenses(documents([(1, NOTICES["GPL-2.0"][1])])).collect()
    assert [(r.license, r.coverage) for r in header] == [("GPL-2.0", 1)]


def test_winnowing_keeps_a_fingerprint_of_every_window():
    grams = np.random.default_rng(1).integers(0, 50, 300).astype(np.uint64)
    kept = winnow(grams, 4)
    assert all(((kept >= at) & (kept < at + 4)).any() for at in range(297)) and len(kept) < 200
