"""Snapshot histories, orders at their price and the replica audit, compared with plain Python."""

import math
from collections import defaultdict

import pytest

from churnlake.operators.timeline import with_value_before
from churnlake.plans import topic_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _number(text):
    """Numbers as the lenient casts read them."""
    try:
        return None if text is None or "_" in text else float(text)
    except ValueError:
        return None


def _plain(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_snapshot_history_holds_only_changes(spark, folder):
    times = {(r.partition, r.offset): r.timestamp for r in topic_jobs.records(spark, folder).where("topic = 'crm_customers'").collect()}
    by_customer = defaultdict(list)
    for r in topic_jobs.snapshot_message_decode(spark, folder).collect():
        number = _number(r.customer_id)
        if number is not None and math.isfinite(number) and "e" not in r.customer_id.lower():
            at = times[(r.partition, r.offset)]
            by_customer[int(number)].append(((at is not None, at, r.partition, r.offset), _plain(r)[3:]))
    want = []
    for customer, messages in by_customer.items():
        before = None
        for (_, at, *_), state in sorted(messages, key=lambda m: m[0]):
            if state != before:
                want.append((customer, *state, "u" if before else "c", None if at is None else int(at.timestamp() * 1000)))
            before = state
    got = [_plain(r) for r in topic_jobs.snapshot_change_history(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_values_are_carried_over_slices(spark):
    rows = [("a", 5, 1), ("a", 15, None), ("a", 35, None), ("a", 36, 2), ("a", 37, None), ("b", 50, None), ("a", None, 9)]
    table = spark.createDataFrame(rows, "k string, t long, v int")
    found = with_value_before(table, "k", ["t"], "v", "known", slice_ms=10)
    assert {(r.k, r.t): r.known for r in found.collect()} == {
        ("a", None): None, ("a", 5): 9, ("a", 15): 1, ("a", 35): 1, ("a", 36): 1, ("a", 37): 2, ("b", 50): None
    }
