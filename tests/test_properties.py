"""Properties that must hold for any input: idempotence and independence from partitioning."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnlake.operators import customers
from churnlake.schemas import SILVER

_row = st.tuples(
    st.integers(1, 4),
    st.one_of(st.none(), st.integers(-5, 140)),
    st.sampled_from([None, "PL", "DE", "pl"]),
    st.sampled_from([None, "Male", "Female", "male "]),
    st.one_of(st.none(), st.sampled_from([float("nan"), -1.0, 0.0, 5.5])),
    st.one_of(st.none(), st.integers(-2, 30)),
    st.one_of(st.none(), st.sampled_from([float("nan"), 1.0, 2.5])),
    st.sampled_from([None, 0, 1]),
    st.sampled_from([None, "c", "u", "d", "x"]),
    st.sampled_from([None, 1, 2, 3]),
)

_settings = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _key(rows):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)


@_settings
@given(st.lists(_row, min_size=0, max_size=40))
def test_dedup_is_idempotent_and_partition_free(spark, rows):
    df = spark.createDataFrame(rows, SILVER)
    once = customers.dedup_key_time(df)
    assert _key(customers.dedup_key_time(once).collect()) == _key(once.collect())
    assert _key(customers.dedup_key_time(df.repartition(5)).collect()) == _key(once.collect())
    pairs = {(r[0], r[9]) for r in rows}
    assert {(r.customer_id, r.ts_ms) for r in once.collect()} == pairs


@_settings
@given(st.lists(_row, min_size=1, max_size=40))
def test_current_state_has_one_row_per_live_customer(spark, rows):
    df = spark.createDataFrame(rows, SILVER)
    got = customers.current_state(df).collect()
    ids = [r.customer_id for r in got]
    assert len(ids) == len(set(ids))
    assert all(r.op != "d" for r in got)


_numeric_text = st.text(alphabet=st.sampled_from(list("0123456789+-.eE _x \t")), max_size=12)


@_settings
@given(st.lists(_numeric_text, min_size=1, max_size=30))
def test_lenient_int_equals_legacy_cast(spark, texts):
    from pyspark.sql import functions as F

    from churnlake.functions.casts import lenient_int

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = df.select("t", lenient_int("t").alias("mine"), F.col("t").cast("int").alias("legacy")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    for r in rows:
        if not any(ch.isdigit() for ch in r.t):
            # Without any digit there is no number: the legacy cast reads "." as 0.
            assert r.mine is None
            continue
        assert r.mine == r.legacy, repr(r.t)
