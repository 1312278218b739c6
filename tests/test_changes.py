import json
from churnlake.streaming import changes
SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _records(spark, values, topic="t"):
    rows = [(None, v, topic, 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_after_image_rows(spark):
    values = [
        b'{"payload":{"after":{"id":1,"name":"a"}}}',
        b'{"payload":{"after":null,"op":"d"}}',
        None,
        b'{"after":{"id":"2"}}',
        b"oops",
        b'{"payload":{"after":{"id":"\xff","name":"b"}}}',
    ]
    rows = [tuple(r) for r in changes.after_image(_records(spark, values), ["id", "name"]).collect()]
    assert rows == [("1", "a")] + [(None, None)] * 5


def _event(op, id_, price, ts):
    image = {"id": id_, "name": "p", "price": price}
    payload = {"before": image if op == "d" else None, "after": None if op == "d" else image, "op": op, "ts_ms": ts}
    return json.dumps({"payload": payload}).encode()


def test_price_history_versions(spark):
    values = [
        _event("c", 1, "1.00", 10),
        _event("u", 1, "1.00", 11),
        _event("u", 1, "2.00", 12),
        _event("d", 1, "2.00", 13),
        _event("c", 1, "2.00", 14),
    ]
    got = [tuple(r) for r in changes.product_price_history(_records(spark, values)).orderBy("version").collect()]
    assert got == [
        ("1", 1, "1.00", 10, 12, False),
        ("1", 2, "2.00", 12, 13, False),
        ("1", 3, "2.00", 14, None, True),
    ]


def test_price_history_across_offset_slices(spark):
    import random

    rnd = random.Random(7)
    values = []
    for i in range(300):
        op = rnd.choice(["c", "u", "u", "u", "d"])
        values.append(_event(op, rnd.choice([1, 2, "2"]), rnd.choice(["1.00", "2.00", "3.00"]), 1000 + i))
    recs = _records(spark, values)
    events = changes.change_events(recs, ["id", "name", "price"])
    # Slices of 7 offsets against one slice holding everything: the same history.
    small = changes.price_history(events, slice_offsets=7)
    whole = changes.price_history(events, slice_offsets=1 << 40)

    def key(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert key(small) == key(whole)
    assert len(key(whole)) > 10


def _brute_force_history(events):
    by_key, out = {}, []
    for e in sorted(events, key=lambda e: (e.key, e.offset, e.partition)):
        by_key.setdefault(e.key, []).append(e)
    for key, evs in by_key.items():
        cur, version = None, 0
        for e in evs:
            if e.op == "d":
                if cur is not None:
                    cur[4] = e.ts_ms
                    out.append(tuple(cur))
                    cur = None
            elif cur is None or cur[2] != e.price:
                if cur is not None:
                    cur[4] = e.ts_ms
                    out.append(tuple(cur))
                version += 1
                cur = [key, version, e.price, e.ts_ms, None]
        if cur is not None:
            out.append(tuple(cur))
    return sorted(r + (r[4] is None,) for r in out)


def test_price_history_equals_brute_force(spark, data_dir):
    from churnlake.plans import topic_jobs

    for folder in ("sf0.001", "odd"):
        recs = topic_jobs.records(spark, f"{data_dir}/{folder}")
        recs = recs.where(recs.topic == "shopdb.public.products")
        events = changes.change_events(recs, ["id", "name", "price"])
        got = sorted(tuple(r) for r in changes.price_history(events).collect())
        assert got == _brute_force_history(events.collect())
