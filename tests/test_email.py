import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contactflow.functions.email import EMAIL_PATTERN_FULL_MATCH, is_email

VALID = ["a@b.co", "a.b-c_d@e-f.g.org", "A@B.COM", "_@_.__", "a@b.123", "a@b.info.uk"]
INVALID = ["a@b.info", "a+t@b.com", "a..b@c.com", ".a@b.com", "a.@b.com", "a@b", "a@b.c", "a@b-com", "a@b .com",
           "o'x@b.com", "a@b@c.com", "é@b.com", "", " a@b.com", "a@b.com ", "a@.com", "@b.com", "a@b..com"]


def check(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(is_email(F.col("v"))).collect()]


def test_grammar_cases(spark):
    assert check(spark, VALID) == [True] * len(VALID)
    assert check(spark, INVALID) == [False] * len(INVALID)


def test_null_is_invalid(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(is_email(F.col("v"))).collect()[0][0] is False


def test_long_inputs_answer_promptly(spark):
    assert check(spark, ["a" * 100000 + "!", "a." * 50000 + "a@b.com", "a-" * 20000 + "@b.co"]) == [False, True, False]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab_.-@+ 1é", min_size=0, max_size=12), min_size=1, max_size=200))
def test_matches_plain_full_match(spark, values):
    expected = [re.fullmatch(EMAIL_PATTERN_FULL_MATCH, v) is not None for v in values]
    assert check(spark, values) == expected


def test_case_never_changes_validity(spark):
    values = ["Mixed.Case-x@Example.Co.UK", "UPPER_1@MAIL-A.ORG", "lo@x.example.net"]
    assert check(spark, values) == check(spark, [v.lower() for v in values]) == check(spark, [v.upper() for v in values])
