import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from contactflow.llm.personal_data import BASE_KINDS, find_personal_data

# All addresses, card and phone numbers below are made up for the test.
TEXTS = [
    None, "", "a@b.c_d@e.f x@y z@w.v. ..@a.b", "mail: José ana+x@mail.example.org,bob@x-y.io!", "1.2.3.4.5 256.1.1.1 1.1.1.1.1.1.1.1",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 5", "+1 (555) 010-9999 and +44.20.7946.0000 +1-2 + 1555",
    "é" * 30 + " 10.0.0.1 " + "é" * 5 + "10.0.0.2", "1.1.1.1@2.2.2.2 +12345678901 4111111111111111@x.yz", "7" * 3000 + "@a.b",
    "a." * 20_000, "1." * 20_000, "a@" * 5_000, "+1 " * 2_000, "x@" + "a." * 5_000 + "b",
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    spans = []
    for order, kind in enumerate(BASE_KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), order, kind, m.end()))
    return sorted(spans)


def base_findings(documents, texts):
    rows = find_personal_data(documents(list(enumerate(texts)))).collect()
    return {r.doc_id: [(s.start, s.order, s.kind, s.end) for s in r.findings if s.kind in BASE_KINDS] for r in rows}


def test_base_spans_match_plain_regular_expressions(documents):
    short = [t for t in TEXTS if len(t or "") < 6_000]  # the plain patterns take quadratic time on the others
    assert base_findings(documents, short) == {i: plain_spans(t) for i, t in enumerate(short)}


def test_a_text_of_many_matches_ends(documents):
    text = " ".join(f"10.0.{i % 250}.{i % 199}" for i in range(20_000))  # made-up addresses
    assert base_findings(documents, [text, ""]) == {0: plain_spans(text), 1: []}


def test_very_long_runs_end(documents):
    found = base_findings(documents, ["a." * 20_000, "1." * 20_000])
    assert found[0] == [] and len(found[1]) == 5_000


@pytest.mark.parametrize("alphabet", ["a1@. -+", "12.+ ()-", "4é10 -"])
def test_random_texts(documents, alphabet):
    @settings(max_examples=3, deadline=None, database=None)
    @given(st.lists(st.text(alphabet=alphabet, max_size=60), min_size=150, max_size=200))
    def check(texts):
        assert base_findings(documents, texts) == {i: plain_spans(t) for i, t in enumerate(texts)}
    check()


def test_account_numbers_and_context(documents):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32 ok", "GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789", "part 123-45-6789"]
    rows = {r.doc_id: r.findings for r in find_personal_data(documents(list(enumerate(texts)))).collect()}
    assert [(s.kind, s.start, s.end, s.score) for s in rows[0]] == [("iban", 5, 32, 1.0)]
    assert rows[1] == [] and [s.kind for s in rows[2]] == ["national_id"] and rows[3] == []


def test_context_of_lists_and_behind_spans(documents):
    # All numbers are made up for the test.
    ids = [f"{100 + i}-45-6789" for i in range(30)]
    texts = ["SSN: " + ", ".join(ids), "SSN " + " and ".join(ids[:3]), "123-45-6789 (SSN)", "parts " + ", ".join(ids), "123-45-6789 " + "x" * 40 + " ssn"]
    rows = {r.doc_id: r.findings for r in find_personal_data(documents(list(enumerate(texts)))).collect()}
    assert [[texts[i][s.start:s.end] for s in rows[i]] for i in range(5)] == [ids, ids[:3], ["123-45-6789"], [], []]


def test_account_numbers_before_other_capitals(documents):
    # Well-known sample account numbers.
    spain, britain, norway = "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    texts = [f"{spain} BIC CAIXESBB", f"{spain} {britain} {norway} SWIFT", f"{spain.replace(' ', '')} BIC", f"{norway} A"]
    rows = {r.doc_id: r.findings for r in find_personal_data(documents(list(enumerate(texts)))).collect()}
    found = [[texts[i][s.start:s.end] for s in rows[i] if s.kind == "iban"] for i in range(4)]
    assert found == [[spain], [spain, britain, norway], [spain.replace(" ", "")], [norway]]


def test_the_digest_of_no_spans(documents, spark, tmp_path):
    from contactflow.llm.personal_data import personal_data_spans
    documents([(1, "nothing")]).write.parquet(str(tmp_path / "documents.parquet"))
    row = personal_data_spans(spark, str(tmp_path)).first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest() and row.spans == ""
