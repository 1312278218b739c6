"""Source mixtures, and the corpus pipeline end to end on made-up documents."""

import math

import pytest

import corpus_pipeline
from churnlake.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_small_sources_repeat_within_the_limit(spark):
    rows = [(i, "w " * 10, "xx", ("big", "small", None)[(i >= 900) + (i >= 990)], 20) for i in range(1000)]
    rows.append((2000, None, "xx", "silent", 0))
    out = mixing.mixture(spark.createDataFrame(rows, DOCS), max_passes=3)
    assert set(out.columns) == {"doc_id", "text", "lang", "source", "n_chars", "pass", "block", "position"}
    n = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert n["big"] == 900 and n["silent"] == 1 and n[None] == pytest.approx(30, abs=3) and 90 < n["small"] < 270
    assert out.select("doc_id").distinct().count() == 1001 and out.where("position < 0 or position >= 1").count() == 0
    assert mixing.mixture(spark.createDataFrame([], DOCS)).count() == 0


def test_exponent_meets_a_target_entropy(spark):
    shares = [0.7, 0.2, 0.1]
    a = mixing.find_exponent(spark.createDataFrame([(s,) for s in shares], "share double"), entropy=1.0)
    w = [s**a for s in shares]
    assert -sum(x / sum(w) * math.log(x / sum(w)) for x in w) == pytest.approx(1.0, abs=1e-3)


def test_pipeline_stages_take_effect(spark, scratch):
    item = " ".join(f"q{chr(97 + i)}" for i in range(20))
    body = [" ".join(f"{chr(97 + (i * k) % 26)}{chr(97 + i % 26)}x" for i in range(60)) for k in (3, 5, 7)]
    texts = [body[0], body[0], f"{body[1]} me@mail.example.com", item, "123 456", None, body[2]]
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {0, 2, 6} and found[2].text == f"{body[1]} [EMAIL]" and found[2].n_chars == len(found[2].text)


def test_documents_without_any_known_language_are_kept(spark, scratch):
    rows = [(i, t, None, "s", 0) for i, t in enumerate(["river and stone", "\u6cb3", "12 \u20ac", "", None])]
    found = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, DOCS), scratch).collect()
    assert sorted((r.doc_id, r.lang) for r in found) == [(0, None), (1, None)]
