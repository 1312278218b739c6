"""Events and files that arrive late, empty inputs, and results that later runs must leave alone."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from churnlake.schemas import SILVER
from churnlake.sources.source_tables import TableStore, read_snapshot, replace_table
from churnlake.streaming import changes, gold, volume

FIELDS = ["id", "name", "price"]


def _events(spark, rows):
    """Made-up product events as (op, id, offset)."""
    out = []
    for op, key, offset in rows:
        image = {"id": key, "name": "n", "price": "1.00"}
        sides = {"before": image, "after": None} if op == "d" else {"before": None, "after": image}
        out.append((json.dumps({"payload": sides | {"op": op, "ts_ms": offset}}).encode(), 0, offset))
    return spark.createDataFrame(out, "value binary, partition int, offset long")


def test_late_event_does_not_revive_a_deleted_key(spark, scratch):
    merge = changes.ChangeMerge(FIELDS, f"{scratch}/t", compact_every=1)
    merge.merge_batch(_events(spark, [("c", 1, 1), ("d", 1, 5), ("c", 2, 2)]), 0)
    merge.merge_batch(_events(spark, [("u", 1, 3)]), 1)
    assert [r.id for r in merge.current(spark).collect()] == ["2"]


def test_streams_without_events_give_empty_tables(spark, scratch):
    merge = changes.ChangeMerge(FIELDS, f"{scratch}/m")
    merge.merge_batch(_events(spark, [("d", 1, 1)]).where("offset > 9"), 0)
    assert merge.current(spark).count() == 0
    table = volume.WindowTable(f"{scratch}/v")
    table.write_batch(spark.createDataFrame([], "topic string, window_start timestamp, window_end timestamp, records bigint"), 0)
    assert table.current(spark).count() == 0
    kpis = gold.RunningGold(f"{scratch}/g")
    kpis.update(spark.createDataFrame([], SILVER), 0)
    row = kpis.current(spark).first()
    assert (row.rows_total, row.customers_distinct, row.churn_rate) == (0, 0, None)


def test_source_tables_leave_other_tables_alone(spark, scratch):
    spark.sql("CREATE OR REPLACE TEMP VIEW unrelated AS SELECT 1")
    spark.range(3).write.mode("overwrite").option("path", f"{scratch}/mine").saveAsTable("customers")
    store = TableStore(location=f"{scratch}/tables")
    replace_table(spark, spark.createDataFrame([(1,)], "customer_id int"), "customers", store)
    assert spark.table("customers").count() == 3
    assert read_snapshot(spark, "customers", ["customer_id"], store).first().customer_id == "1"
    spark.sql("DROP TABLE customers")


def test_gold_results_stay_readable(spark, scratch):
    from churnlake.plans.silver_jobs import silver_to_gold

    spark.createDataFrame([], SILVER).write.parquet(f"{scratch}/customer_versions.parquet")
    first, second = silver_to_gold(spark, scratch), silver_to_gold(spark, scratch)
    assert first.select(F.col("rows_total")).first() == second.select("rows_total").first()
