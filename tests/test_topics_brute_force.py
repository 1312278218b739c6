"""Topic jobs compared with plain-Python versions over the records of the small tables."""

import json
import math

import pytest

from churnlake.plans import silver_jobs, topic_jobs


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _json(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def records(spark, folder):
    return topic_jobs.records(spark, folder).collect()


def test_utf8_payload(spark, folder, records):
    got = {(r.topic, r.partition, r.offset): r for r in topic_jobs.utf8_payload(spark, folder).collect()}
    for rec in records:
        row = got[(rec.topic, rec.partition, rec.offset)]
        assert row.key_text == _text(rec.key) and row.value_text == _text(rec.value)
        want = None if rec.value is None else _text(rec.value).encode("utf-8") == bytes(rec.value)
        assert row.round_trip == want


def test_message_inspect(spark, folder, records):
    got = {(r.topic, r.partition, r.offset): r for r in topic_jobs.topic_message_inspect(spark, folder).collect()}
    change = [r for r in records if r.topic.startswith("shopdb.public.")]
    assert len(got) == len(change)
    for rec in change:
        row = got[(rec.topic, rec.partition, rec.offset)]
        text = _text(rec.value)
        assert row.value == text
        if text is not None:
            assert row.value_json == (_json(text) is not None or text.strip() == "null"), text[:80]


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    return json.dumps(v, separators=(",", ":"))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def test_json_encode_rows_round_trip(spark, folder):
    rows = silver_jobs.silver(spark, folder).collect()
    encoded = [json.loads(r.value) for r in silver_jobs.json_encode_rows(spark, folder).collect()]
    assert len(encoded) == len(rows)
    want = sorted((tuple(r) for r in rows), key=repr)
    got = sorted((tuple(e.values()) for e in encoded), key=repr)
    assert all(_same(list(a), list(b)) for a, b in zip(got, want))
    assert all(list(e) == list(rows[0].asDict()) for e in encoded)


_INT = ("age", "total_orders", "churn")
_DOUBLE = ("annual_income_usd", "avg_order_value")


def _typed(v, kind):
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return _as_text(v)


def test_snapshot_message_decode(spark, folder, records):
    got = {(r.partition, r.offset): r for r in topic_jobs.snapshot_message_decode(spark, folder).collect()}
    snaps = [r for r in records if r.topic == "crm_customers"]
    assert len(got) == len(snaps)
    for rec in snaps:
        msg = _json(_text(rec.value))
        msg = msg if isinstance(msg, dict) else {}
        row = got[(rec.partition, rec.offset)]
        for f in ("customer_id", "country", "gender"):
            assert row[f] == _typed(msg.get(f), "text")
        for f in _INT:
            assert row[f] == _typed(msg.get(f), "int")
        for f in _DOUBLE:
            assert _same(row[f], _typed(msg.get(f), "double"))


def test_approx_distinct_keys_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    recs = topic_jobs.records(spark, folder).collect()
    exact = {}
    for r in recs:
        if r.topic.startswith("shopdb.public.") and r.key is not None:
            exact.setdefault(r.topic, set()).add(bytes(r.key))
    got = {r.topic: r for r in topic_jobs.approx_customers_distinct(spark, folder).collect()}
    assert set(got) == set(exact)
    for topic, keys in exact.items():
        assert abs(got[topic].approx_keys - len(keys)) <= 0.05 * len(keys)
        assert got[topic].records == sum(1 for r in recs if r.topic == topic)


def test_retry_duplicates_brute_force(spark, folder, records):
    got = {r.topic: tuple(r)[1:] for r in topic_jobs.topic_retry_duplicates(spark, folder).collect()}
    want = {}
    for r in records:
        n, seen = want.get(r.topic, (0, set()))
        seen.add((r.partition, None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value)))
        want[r.topic] = (n + 1, seen)
    assert got == {t: (n, len(s), n - len(s)) for t, (n, s) in want.items()}
