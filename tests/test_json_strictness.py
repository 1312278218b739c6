"""JSON validity, line separators inside texts, and the literal text of numbers."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.functions.jsontext import _REWRITTEN, is_json, parse_json_object
from churnlake.streaming.changes import after_image

# made-up texts, partly broken on purpose
TEXTS = {
    '{"a": 1} x': False,
    '{"a": 1} {"a": 2}': False,
    '{"a": 1},': False,
    "{'a': 1}": False,
    '1,"end"],["x"': False,
    "": False,
    '{"a": 007}': False,
    '{"a": 1, "a": 2}': True,
    ' {"a": NaN}\n': True,
    '"text"': True,
}


def test_only_one_whole_value_is_json(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    assert {r.t: r.j for r in df.select("t", is_json("t").alias("j")).collect()} == TEXTS
    parsed = df.select("t", parse_json_object("t", StructType.fromDDL("a string")).alias("p")).collect()
    assert {r.t for r in parsed if r.p is not None} == {t for t, ok in TEXTS.items() if ok and t.strip().startswith("{")}


def test_numbers_in_text_fields_keep_their_literal_text(spark):
    # made-up record
    text = '{"a": 12.50, "b": "x: 1.0 \\" 2e1", "c": {"d": 1e3, "n": 5}, "e": -0.10, "f": {"k": 1.50}, "n": 7}'
    schema = StructType.fromDDL("a string, b string, c struct<d string, n long>, e string, f string, n long")
    row = spark.createDataFrame([(text,)], "t string").select(parse_json_object("t", schema).alias("p")).first().p
    assert (row.a, row.b, row.c.d, row.c.n, row.e, row.n) == ("12.50", 'x: 1.0 " 2e1', "1e3", 5, "-0.10", 7)
    assert json.loads(row.f) == {"k": 1.5}


@pytest.mark.parametrize("number", ["12345678.5", "0.0001", "-0.00025", "1.10", "100.0", "1E5", "0.123456789012345678", "1234567.25", "12345678901234567890"])
def test_every_number_keeps_its_literal_text(spark, number):
    text = '{"a": %s, "b": 1}' % number
    assert spark.createDataFrame([(text,)], "t string").select(parse_json_object("t", StructType.fromDDL("a string")).alias("p")).first().p.a == number


def test_a_lone_zero_after_the_point_needs_no_second_parse(spark):
    numbers = ["62.0", "0.0", "-0.0", "9999999.0", "10000000.0", "62.00", "62.10"]
    rows = spark.createDataFrame([(x, '{"a": %s}' % x) for x in numbers], "x string, t string")
    parsed = parse_json_object("t", StructType.fromDDL("a string"))["a"]
    got = {r.x: (r.a, r.again) for r in rows.select("x", parsed.alias("a"), F.col("t").rlike(_REWRITTEN).alias("again")).collect()}
    assert got == {x: (x, i > 3) for i, x in enumerate(numbers)}


def test_an_object_is_parsed_once(spark):
    """The parser stands in the plan a fixed number of times, however many fields are read."""
    schema = StructType.fromDDL(", ".join(f"f{i} string" for i in range(40)))
    df = spark.createDataFrame([("{}",)], "t string").select(F.explode(F.array(parse_json_object("t", schema))).alias("p")).select("p.*")
    assert df._jdf.queryExecution().executedPlan().toString().count("from_json") <= 12
