"""Staged records: one dictionary per line, as JSON or as Python-2 dict text.

Earlier export runs staged their intermediate records as text.  Most wrote
Python-2 ``repr`` output -- single-quoted keys and values, a value holding an
apostrophe in double quotes, ``\\'`` escapes, and every non-ASCII byte as a
``\\xNN`` escape of its UTF-8 encoding -- while some wrote real JSON.  Lines cut
short by a crash are not records.

Spark's JSON reader already accepts single quotes and ``\\'``.  The only gap
is ``\\xNN``, which JSON lacks; it is rewritten to ``\\uE0NN`` (taking care not
to touch an escaped backslash followed by ``x``), so each byte parses as a
private-use character of its own.  Only values that hold such characters are
turned back into bytes and read as UTF-8; accents written as they are stay.
Spark's reader also stops at the end of the first object, so what surrounds the
strings of a line is checked as well.  All of it stays inside
Catalyst expressions; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_unparsed"
PHONE_LIST_SCHEMA = "array<struct<phone_number:string,phone_type:string>>"

# A \xNN escape preceded by an even number of backslashes (so the backslash
# before 'x' is itself not escaped).
_BYTE_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
_BYTE_CHARACTERS = "".join(map(chr, range(0xE000, 0xE100)))
_BEYOND_LATIN1 = "[^\\x00-\\xFF]"

# Without its escapes, and with each string cut to its opening quote, a line is either one dict
# literal of strings and lists of flat dicts, or one JSON object, whose lists may hold flat objects.
_STRING = r"""(')[^']*'|(")[^"]*\""""


def _listed(item: str) -> str:
    return rf"\s*({item}(\s*,\s*{item})*)?\s*"


_FLAT = r"\{" + _listed(r"""['"]\s*:\s*['"]""") + r"\}"
_LITERAL = r"\{" + _listed(rf"""['"]\s*:\s*(['"]|\[{_listed(_FLAT)}\])""") + r"\}"
_WHOLE = rf"^\s*({_LITERAL}|\{{[^{{}}']*(\{{[^{{}}']*\}}[^{{}}']*)*\}})\s*$"


def record_schema(keys: list[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType()) for k in keys] + [T.StructField(CORRUPT, T.StringType())])


def with_records(df: DataFrame, line: str, keys: list[str], prefix: str = "") -> DataFrame:
    """``df`` plus one string column per key (``prefix + key``) and ``is_record``.

    Keys absent from a record are NULL; every key is NULL and ``is_record`` is
    false for a line that is not one whole JSON object or Python-2 dict
    literal, such as a line cut short.

    The parse is bound once per row through a one-element ``explode``: without
    that barrier the optimizer would inline the JSON parse into every column
    and filter that reads it, parsing each line a dozen times.
    """
    text = F.col(line)
    prepared = F.regexp_replace(text, _BYTE_ESCAPE, "$1\\\\uE0$2")
    parsed = F.from_json(prepared, record_schema(keys),
                         {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    whole = F.regexp_replace(F.regexp_replace(text, r"\\.", ""), _STRING, "$1$2").rlike(_WHOLE)
    bound = F.struct(parsed.alias("p"), whole.alias("w"))
    df = df.withColumn("__parse", F.explode(F.array(bound)))
    p = F.col("__parse.p")
    is_record = F.coalesce(p.isNotNull() & p[CORRUPT].isNull() & F.col("__parse.w"), F.lit(False))
    cols = {prefix + k: F.when(is_record, _utf8_from_bytes(p[k])) for k in keys}
    cols[prefix + "is_record"] = is_record
    return df.withColumns(cols).drop("__parse")


def _utf8_from_bytes(value: Column) -> Column:
    """Re-read a value whose characters stand for UTF-8 bytes as UTF-8 text."""
    plain = F.translate(value, _BYTE_CHARACTERS, "".join(map(chr, range(256))))
    decoded = F.make_valid_utf8(F.encode(plain, "ISO-8859-1").cast("string"))
    return (F.when(~value.rlike("[\uE000-\uE0FF]"), value)
            .when(plain.rlike(_BEYOND_LATIN1), plain).otherwise(decoded))


def normalize_phone_list(value: Column) -> Column:
    """A list value as compact JSON with ``phone_number`` before ``phone_type``."""
    as_list = F.to_json(F.from_json(value, PHONE_LIST_SCHEMA))
    return F.when(F.ltrim(value).startswith("["), F.coalesce(as_list, value)).otherwise(value)
