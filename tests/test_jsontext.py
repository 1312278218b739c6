import json

from churnlake.functions.jsontext import is_json, json_row, utf8_round_trip, utf8_text
from churnlake.schemas import SILVER


def test_json_row_keeps_nulls_and_nan(spark):
    rows = [(1, None, "zé", "Male", float("nan"), 3, None, 0, None, 5)]
    df = spark.createDataFrame(rows, SILVER)
    text = df.select(json_row(SILVER).alias("v")).first().v
    parsed = json.loads(text)
    assert list(parsed) == [f.name for f in SILVER.fields]
    assert parsed["age"] is None and parsed["country"] == "zé"
    assert parsed["annual_income_usd"] != parsed["annual_income_usd"]  # NaN
    assert "NaN" in text and '"NaN"' not in text


def test_utf8_decoding_and_round_trip(spark):
    df = spark.createDataFrame([(b"ok",), (b"\xff\xfeab",), (None,)], "v binary")
    rows = df.select(utf8_text("v").alias("t"), utf8_round_trip("v").alias("rt")).collect()
    assert rows[0].t == "ok" and rows[0].rt is True
    assert "�" in rows[1].t and rows[1].rt is False
    assert rows[2].t is None and rows[2].rt is None


def test_is_json(spark):
    df = spark.createDataFrame([('{"a": NaN}',), ('{"a": 1',), ("oops",), ("[1, 2]",), (None,)], "t string")
    assert [r.j for r in df.select(is_json("t").alias("j")).collect()] == [True, False, False, True, None]
