import math

import pytest
from pyspark.sql import functions as F

from churnlake.functions.casts import lenient_double, lenient_int, strict_double_ok, strict_int_ok

LENIENT = [
    (" 42 ", 42, 42.0),
    ("31.9", 31, 31.9),
    ("-31.9", -31, -31.9),
    (".5", 0, 0.5),
    ("007", 7, 7.0),
    ("1e3", None, 1000.0),
    ("2147483648", None, 2147483648.0),
    ("NaN", None, float("nan")),
    ("abc", None, None),
    ("", None, None),
    ("0x1F", None, None),
    ("1_000", None, None),
    ("1d", None, None),
    ("+5", 5, 5.0),
    ("\t12\n", 12, 12.0),
    (None, None, None),
]


def test_lenient_casts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in LENIENT], "t string")
    rows = df.select("t", lenient_int("t").alias("i"), lenient_double("t").alias("d")).collect()
    for (text, want_i, want_d), row in zip(LENIENT, rows):
        assert row.t == text
        assert row.i == want_i, text
        if want_d is not None and math.isnan(want_d):
            assert math.isnan(row.d)
        else:
            assert row.d == want_d, text


@pytest.mark.parametrize(
    "text,int_ok,double_ok",
    [
        ("42", True, True),
        (" -7 ", True, True),
        ("1_000", True, False),
        ("31.9", False, True),
        ("1e3", False, True),
        ("nan", False, True),
        ("-INF", False, True),
        ("", False, False),
        (None, False, False),
        ("n/a", False, False),
        ("1__0", False, False),
        ("99999999999", True, True),
    ],
)
def test_strict_checks(spark, text, int_ok, double_ok):
    row = spark.createDataFrame([(text,)], "t string").select(
        strict_int_ok("t").alias("i"), strict_double_ok("t").alias("d")
    ).first()
    assert (row.i, row.d) == (int_ok, double_ok)


def test_casts_stay_in_codegen(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("t"))
    plan = df.select(lenient_int("t"), lenient_double("t"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_plain_numbers_convert_directly(spark):
    """Numbers in their usual form are told by the text as it stands, before any step for the rarer forms."""
    cases = [("999999999", 999999999), ("2147483647", 2147483647), ("9999999999", None), ("42\n", 42), ("4 2", None)]
    df = spark.createDataFrame(cases, "t string, want int")
    assert df.where(~lenient_int("t").eqNullSafe(F.col("want"))).count() == 0
    doubles = [("36434.84", 36434.84), ("0.1234567890123456", 0.1234567890123456), ("5.", 5.0), ("1.2.3", None)]
    df = spark.createDataFrame(doubles, "t string, want double")
    assert df.where(~lenient_double("t").eqNullSafe(F.col("want"))).count() == 0
    for cast in (lenient_int, lenient_double):
        assert "CASE WHEN RLIKE(t," in str(cast("t")).replace("rlike", "RLIKE")
