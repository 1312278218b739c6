"""Physical plans: column pruning at the scan, no Python evaluation, partial aggregation before shuffles."""
from churnlake.plans import silver_jobs, source_jobs, topic_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(topic_jobs.snapshot_message_decode(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,crm_customers)]" in plan


def test_no_python_in_batch_jobs(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    for job in (silver_jobs.dedup_key_time, silver_jobs.customer_current_state, source_jobs.customer_order_stats, topic_jobs.topic_retry_duplicates):
        plan = _plan(job(spark, d))
        assert "Python" not in plan, job.__name__


def test_dedup_combines_before_the_shuffle(spark, data_dir):
    plan = _plan(silver_jobs.dedup_key_time(spark, f"{data_dir}/sf0.001"))
    # A partial aggregate sits below the exchange, so a hot key is reduced inside each task.
    assert plan.count("HashAggregate") + plan.count("SortAggregate") + plan.count("ObjectHashAggregate") >= 2
