"""Each job compared with its reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from churnlake.plans import ml_jobs, silver_jobs, source_jobs, topic_jobs

CASES = [
    (silver_jobs.silver_to_gold, silver_jobs.GOLD_KPIS_SQL),
    (silver_jobs.gold_kpis_by_country, silver_jobs.GOLD_KPIS_BY_COUNTRY_SQL),
    (silver_jobs.dedup_key_time, silver_jobs.DEDUP_KEY_TIME_SQL),
    (silver_jobs.customer_current_state, silver_jobs.CURRENT_STATE_SQL),
    (silver_jobs.churn_daily_history, silver_jobs.DAILY_HISTORY_SQL),
    (silver_jobs.churn_cohort_retention, silver_jobs.COHORT_RETENTION_SQL),
    (silver_jobs.non_null_ratio, silver_jobs.NON_NULL_RATIO_SQL),
    (silver_jobs.label_cardinality, silver_jobs.LABEL_CARDINALITY_SQL),
    (silver_jobs.dq_between, silver_jobs.AGE_RANGE_RULE_SQL),
    (silver_jobs.dq_in_set, silver_jobs.GENDER_SET_RULE_SQL),
    (source_jobs.customer_rows_typed, source_jobs.CUSTOMER_ROWS_TYPED_SQL),
    (source_jobs.snapshot_precheck, source_jobs.SNAPSHOT_FAILURES_SQL),
    (source_jobs.customer_order_stats, source_jobs.ORDER_STATS_SQL),
    (source_jobs.order_orphan_check, source_jobs.ORPHAN_ORDERS_SQL),
    (source_jobs.order_value_by_product, source_jobs.PRODUCT_ORDER_STATS_SQL),
    (source_jobs.dq_row_count, source_jobs.ORDER_ROW_COUNT_RULE_SQL),
    (source_jobs.dq_not_null, source_jobs.ORDER_CUSTOMER_NOT_NULL_RULE_SQL),
    (source_jobs.dq_unique, source_jobs.ORDER_ID_UNIQUE_RULE_SQL),
    (topic_jobs.hour_bucket, topic_jobs.HOUR_BUCKETS_SQL),
    (topic_jobs.topic_retry_duplicates, topic_jobs.RETRY_DUPLICATES_SQL),
    (ml_jobs.training_frame, ml_jobs.TRAINING_FRAME_SQL),
    (ml_jobs.impute_median, ml_jobs.MEDIAN_FILLS_SQL),
    (ml_jobs.impute_mode, ml_jobs.MODE_FILLS_SQL),
    (ml_jobs.customer_churn_drift, ml_jobs.CHURN_DRIFT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    assert _rows(job(spark, folder).collect()) == _rows(con.sql(sql).fetchall())
