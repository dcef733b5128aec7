"""Personal data in texts, found and scored with built-in SQL functions only.

Regular expressions propose spans, checks confirm them (octet range, digit count, Luhn,
mod-97), and words near a span raise its score.  Offsets count code points.
Matches of one kind are the leftmost, non-overlapping ones; a match that fails its check is
dropped and the search goes on behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.common import read_table

# Account numbers have a fixed length in each country; what follows them is not taken along.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four or without spaces; those of other countries may have any length."""
    def grouped(length: int) -> str:
        groups, rest = divmod(length - 4, 4)
        return rf"[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (rf" ?[A-Z0-9]{{{rest}}}" if rest else "")

    known = "|".join(rf"(?:{countries}){grouped(length)}" for length, countries in ACCOUNT_LENGTHS.items())
    other = rf"(?!{'|'.join(ACCOUNT_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})\b"


# Possessive quantifiers match the same text as greedy ones here, in linear time and without
# deep recursion.  An address can only begin where a run of its characters begins, or where
# the match before it ended.
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": _account_pattern(),
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
BASE_KINDS = ("email", "ip", "card", "phone")

# Words that make a kind likelier when they stand within CONTEXT_CHARS before or after the span.
# In a list of spans with only separators between them, the words before the first count for all.
CONTEXT = {
    "email": "mail|contact|write|kontakt|correo|courriel",
    "ip": "ip|host|server|address|adresse",
    "card": "card|visa|mastercard|credit|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|telefon",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "national_id": "ssn|social security|national id",
}
CONTEXT_CHARS = 40
# Score without such a word; a word adds CONTEXT_GAIN.
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3}
CONTEXT_GAIN = 0.3
MIN_SCORE = 0.5

_SPANS = "array<struct<start:bigint,end:bigint,found:string,before:string,after:string>>"


def _located(text: Column, found: Column, pattern: str) -> Column:
    """Start, end, text and context of each match, summed up from the gaps between matches."""
    start = lambda at, step: at["at"] + F.length(step["gap"])
    end = lambda at, step: start(at, step) + F.length(step["found"])

    last = lambda chars: F.substring(chars, -CONTEXT_CHARS, CONTEXT_CHARS)

    def advance(at: Column, step: Column) -> Column:
        listed = at["before"].isNotNull() & ~step["gap"].rlike(r"[\p{L}\p{N}]")
        before = F.when(listed, at["before"]).otherwise(last(F.concat(at["recent"], step["gap"])))
        span = F.struct(start(at, step).cast("bigint").alias("start"), end(at, step).cast("bigint").alias("end"),
                        step["found"].alias("found"), before.alias("before"), step["after"].alias("after"))
        recent = last(F.concat(at["recent"], step["gap"], step["found"]))
        moved = F.struct(end(at, step).cast("bigint").alias("at"), recent.alias("recent"), before.alias("before"), F.concat(at["spans"], F.array(span)).alias("spans"))
        return F.when(step["found"].isNull(), at).otherwise(moved)

    after = F.regexp_extract_all(text, F.lit(rf"(?:{pattern})(?=([\s\S]{{0,{CONTEXT_CHARS}}}))"), F.lit(1))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), after.alias("after"))
    # A growing list is copied with every element added, so spans are gathered in blocks of about the root of their number.
    def blocks(steps: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(steps))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / size).cast("int")), lambda i: F.slice(steps, i * size + 1, size))

    none = F.array().cast(_SPANS)

    def gather(at: Column, block: Column) -> Column:
        begin = F.struct(at["at"].alias("at"), at["recent"].alias("recent"), at["before"].alias("before"), none.alias("spans"))
        added = F.transform(F.array(F.aggregate(block, begin, advance)), lambda end: F.struct(
            end["at"].alias("at"), end["recent"].alias("recent"), end["before"].alias("before"), F.concat(at["blocks"], F.array(end["spans"])).alias("blocks")))
        return F.get(added, 0)

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("recent"), F.lit(None).cast("string").alias("before"),
                     F.array().cast(f"array<{_SPANS}>").alias("blocks"))
    # As the element of an array the steps are worked out once, not for every block.
    located = F.transform(F.array(steps), lambda steps: F.flatten(F.aggregate(blocks(steps), first, gather, lambda at: at["blocks"])))
    return F.when(F.size(found) > 0, F.get(located, 0)).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97_valid(iban: Column) -> Column:
    """Whether an account number in upper case, without spaces, passes the ISO 7064 mod-97 check."""
    moved = F.split(F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4)), "")

    def add(rest: Column, c: Column) -> Column:
        value = F.when(c.between("0", "9"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55)
        return F.when(c == "", rest).otherwise(value % 97).cast("int")

    return F.aggregate(moved, F.lit(0), add) == 1


def _valid(kind: str, found: Column) -> Column:
    digits = _digits(found)
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            "^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return mod97_valid(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def _findings(kind: str, order: int) -> Column:
    def score(span: Column) -> Column:
        near = F.lower(F.concat_ws(" ", span["before"], span["after"])).rlike(rf"\b(?:{CONTEXT[kind]})")
        return F.least(F.lit(1.0), F.lit(PRIOR[kind]) + F.when(near, CONTEXT_GAIN).otherwise(0.0))

    checked = F.filter(F.col(f"__at_{kind}"), lambda span: _valid(kind, span["found"]))
    scored = F.transform(checked, lambda span: F.struct(
        span["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), span["end"].alias("end"),
        F.round(score(span), 2).alias("score")))
    return scored if kind in BASE_KINDS else F.filter(scored, lambda s: s["score"] >= MIN_SCORE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, findings`` per row of ``docs``; each finding has ``start, order, kind, end, score``.

    Findings are ordered by start, then kind.  E-mail, IP, card and phone spans that pass their
    checks are always reported; account numbers and national ids only from ``MIN_SCORE`` on.
    A null or empty text has no findings, and repeated rows give repeated results.
    """
    text = F.col("text")
    found = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text")).select(
        "doc_id", "text", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"__found_{k}") for k, p in PATTERNS.items()])
    located = found.select("doc_id", *[_located(text, F.col(f"__found_{k}"), p).alias(f"__at_{k}") for k, p in PATTERNS.items()])
    parts = [_findings(kind, order) for order, kind in enumerate(PATTERNS)]
    return located.select("doc_id", F.array_sort(F.concat(*parts)).alias("findings"))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_personal_data(read_table(spark, tables, "documents"))
    findings = F.col("findings")
    count = lambda kind: F.size(F.filter(findings, lambda s: s["kind"] == kind)).cast("bigint")
    counts = [count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter(findings, lambda s: s["order"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(findings).alias("spans"), "findings")
