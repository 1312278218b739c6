"""Jobs over the silver customer change history (``customer_versions``).

Each job takes the session and the folder holding the input tables, and
returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.jsontext import json_row
from churnlake.operators import customers, kpis, quality
from churnlake.schemas import SILVER, SILVER_COLUMNS
from churnlake.sources.layers import read_table, write_json
from churnlake.workspace import job_root

# Reference SQL (DuckDB) of the KPI measures; NaN is a value, so a NaN makes its mean NaN.
_KPI_SELECT = """
  count(*)::BIGINT AS rows_total,
  count(DISTINCT customer_id)::BIGINT AS customers_distinct,
  sum(CASE WHEN churn = 1 THEN 1 ELSE 0 END)::BIGINT AS churned_customers,
  avg(CASE WHEN churn IN (0, 1) THEN churn END) AS churn_rate,
  avg(age) AS avg_age,
  avg(annual_income_usd) AS avg_income_usd,
  avg(total_orders) AS avg_total_orders,
  avg(avg_order_value) AS avg_order_value_mean,
  min(ts_ms) AS min_ts_ms,
  max(ts_ms) AS max_ts_ms"""

GOLD_KPIS_SQL = f"SELECT {_KPI_SELECT} FROM customer_versions"

GOLD_KPIS_BY_COUNTRY_SQL = f"SELECT country, {_KPI_SELECT} FROM customer_versions GROUP BY country"

# Survivor per (customer_id, ts_ms): smallest remaining columns in order, NULL first, NaN above numbers.
DEDUP_KEY_TIME_SQL = """
SELECT customer_id, age, country, gender, annual_income_usd, total_orders, avg_order_value, churn, op, ts_ms
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id, ts_ms
    ORDER BY age ASC NULLS FIRST, country ASC NULLS FIRST, gender ASC NULLS FIRST,
             annual_income_usd ASC NULLS FIRST, total_orders ASC NULLS FIRST,
             avg_order_value ASC NULLS FIRST, churn ASC NULLS FIRST, op ASC NULLS FIRST) AS rn
  FROM customer_versions)
WHERE rn = 1
"""

# Latest version per customer (untimed rows last), deleted customers removed.
CURRENT_STATE_SQL = """
SELECT customer_id, age, country, gender, annual_income_usd, total_orders, avg_order_value, churn, op, ts_ms
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY ts_ms DESC NULLS LAST, age ASC NULLS FIRST, country ASC NULLS FIRST, gender ASC NULLS FIRST,
             annual_income_usd ASC NULLS FIRST, total_orders ASC NULLS FIRST,
             avg_order_value ASC NULLS FIRST, churn ASC NULLS FIRST, op ASC NULLS FIRST) AS rn
  FROM customer_versions)
WHERE rn = 1 AND (op IS NULL OR op <> 'd')
"""

# The current state over the versions up to the end of each day.
DAILY_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT floor(ts_ms / 86400000.0)::BIGINT AS day FROM customer_versions WHERE ts_ms IS NOT NULL),
     ranked AS (
       SELECT day, churn, op, row_number() OVER (
         PARTITION BY day, customer_id
         ORDER BY ts_ms DESC NULLS LAST, age ASC NULLS FIRST, country ASC NULLS FIRST, gender ASC NULLS FIRST,
                  annual_income_usd ASC NULLS FIRST, total_orders ASC NULLS FIRST,
                  avg_order_value ASC NULLS FIRST, churn ASC NULLS FIRST, op ASC NULLS FIRST) AS rn
       FROM days JOIN customer_versions ON ts_ms IS NULL OR ts_ms < (day + 1) * 86400000),
     present AS (SELECT day, churn, true AS here FROM ranked WHERE rn = 1 AND (op IS NULL OR op <> 'd'))
SELECT days.day * 86400000 AS day_start_ms, count(here) AS customers,
       count(*) FILTER (WHERE churn = 1) AS churned_customers, avg(churn) FILTER (WHERE churn IN (0, 1)) AS churn_rate
FROM days LEFT JOIN present ON days.day = present.day GROUP BY days.day
"""

COHORT_RETENTION_SQL = """
WITH timed AS (SELECT *, floor((ts_ms - 345600000) / 604800000.0)::BIGINT AS own_week FROM customer_versions WHERE ts_ms IS NOT NULL),
     weeks AS (SELECT DISTINCT own_week AS week FROM timed),
     cohorts AS (SELECT customer_id, min(own_week) AS cohort FROM timed GROUP BY customer_id),
     ranked AS (
       SELECT week, customer_id, churn, op, row_number() OVER (
         PARTITION BY week, customer_id
         ORDER BY ts_ms DESC, age ASC NULLS FIRST, country ASC NULLS FIRST, gender ASC NULLS FIRST,
                  annual_income_usd ASC NULLS FIRST, total_orders ASC NULLS FIRST,
                  avg_order_value ASC NULLS FIRST, churn ASC NULLS FIRST, op ASC NULLS FIRST) AS rn
       FROM weeks JOIN timed ON own_week <= week),
     states AS (SELECT cohort, week, op IS DISTINCT FROM 'd' AND churn IS DISTINCT FROM 1 AS kept
                FROM ranked JOIN cohorts USING (customer_id) WHERE rn = 1)
SELECT cohort * 604800000 + 345600000 AS cohort_start_ms, (week - cohort)::INT AS weeks_since, count(*) AS customers,
       count(*) FILTER (WHERE kept) AS retained, count(*) FILTER (WHERE kept) / count(*) AS retention_rate
FROM states GROUP BY cohort, week
"""

NON_NULL_RATIO_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CASE WHEN count(*) = 0 THEN NULL ELSE "
    f"count(*) FILTER (WHERE {c} IS NOT NULL{' AND NOT isnan(' + c + ')' if c in ('annual_income_usd', 'avg_order_value') else ''}) / count(*) END AS ratio "
    f"FROM customer_versions"
    for c in SILVER_COLUMNS
)

LABEL_CARDINALITY_SQL = """
SELECT count(DISTINCT churn)::BIGINT AS classes, count(churn)::BIGINT AS labelled,
       count(DISTINCT churn) > 1 AS stratify, count(DISTINCT churn) = 2 AS report_auc
FROM customer_versions
"""

AGE_RANGE_RULE_SQL = """
SELECT 'age' AS column, count(*)::BIGINT AS element_count,
       count(*) FILTER (WHERE age IS NULL)::BIGINT AS missing_count,
       count(age)::BIGINT AS evaluated_count,
       count(*) FILTER (WHERE age < 0 OR age > 120)::BIGINT AS unexpected_count,
       CASE WHEN count(age) = 0 OR (count(age) - count(*) FILTER (WHERE age < 0 OR age > 120)) / count(age) >= 0.99
            THEN 'passed' ELSE 'failed' END AS status
FROM customer_versions
"""

GENDER_SET_RULE_SQL = """
SELECT 'gender' AS column, count(*)::BIGINT AS element_count,
       count(*) FILTER (WHERE gender IS NULL)::BIGINT AS missing_count,
       count(gender)::BIGINT AS evaluated_count,
       count(*) FILTER (WHERE gender NOT IN ('Male', 'Female'))::BIGINT AS unexpected_count,
       CASE WHEN count(gender) = 0
              OR (count(gender) - count(*) FILTER (WHERE gender NOT IN ('Male', 'Female'))) / count(gender) >= 0.95
            THEN 'passed' ELSE 'failed' END AS status
FROM customer_versions
"""

GOLD_SCHEMA = (
    "rows_total bigint, customers_distinct bigint, churned_customers bigint, churn_rate double, "
    "avg_age double, avg_income_usd double, avg_total_orders double, avg_order_value_mean double, "
    "min_ts_ms bigint, max_ts_ms bigint"
)


def silver(spark: SparkSession, tables: str) -> DataFrame:
    """The silver customer history, read with its declared schema."""
    return read_table(spark, tables, "customer_versions", SILVER)


def publish_gold(spark: SparkSession, silver_df: DataFrame, gold_path: str) -> DataFrame:
    """Summarise silver into the gold KPI row, replace the gold JSON dataset, and return it as written."""
    write_json(kpis.summarise(silver_df).coalesce(1), gold_path)
    return spark.read.schema(GOLD_SCHEMA).json(gold_path)


def silver_to_gold(spark: SparkSession, tables: str) -> DataFrame:
    """The ten customer KPIs of silver as one row, published as the gold JSON dataset."""
    return publish_gold(spark, silver(spark, tables), f"{job_root(spark, 'gold')}/customers_kpis")


def gold_kpis_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """The ten customer KPIs per country value (exact text; NULL is its own group)."""
    return kpis.summarise(silver(spark, tables), group_by=["country"])


def dedup_key_time(spark: SparkSession, tables: str) -> DataFrame:
    """One silver row per (customer_id, ts_ms)."""
    return customers.dedup_key_time(silver(spark, tables))


def customer_current_state(spark: SparkSession, tables: str) -> DataFrame:
    """Latest version of each customer that is not deleted."""
    return customers.current_state(silver(spark, tables))


def json_encode_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Each silver row as a JSON object with every column, NULLs kept and NaN as a bare token."""
    return silver(spark, tables).select(json_row(SILVER).alias("value"))


def non_null_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Share of rows holding a value, per silver column."""
    return kpis.non_null_ratios(silver(spark, tables))


def label_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Number of churn classes, labelled rows, and whether to stratify / report ROC area."""
    return kpis.label_cardinality(silver(spark, tables))


_SINGLE_RULE_COLUMNS = ["column", "element_count", "missing_count", "evaluated_count", "unexpected_count", "status"]


def _single_rule(df: DataFrame, rule: quality.Rule) -> DataFrame:
    return quality.validate(df, [rule]).select(*_SINGLE_RULE_COLUMNS)


def dq_between(spark: SparkSession, tables: str) -> DataFrame:
    """Ages within 0..120 for at least 99% of present values."""
    rule = quality.Rule("age_range", "between", "age", min_value=0, max_value=120, mostly=0.99)
    return _single_rule(silver(spark, tables), rule)


def dq_in_set(spark: SparkSession, tables: str) -> DataFrame:
    """Gender is exactly Male or Female for at least 95% of present values."""
    rule = quality.Rule("gender_set", "in_set", "gender", value_set=("Male", "Female"), mostly=0.95)
    return _single_rule(silver(spark, tables), rule)


def _validated(spark: SparkSession, tables: str, stop: bool) -> DataFrame:
    path = f"{job_root(spark, 'reports')}/customers_validation"
    return quality.validation_step(silver(spark, tables), quality.customer_suite(), path, stop)


def silver_quality_suite(spark: SparkSession, tables: str, stop: bool = False) -> DataFrame:
    """The thirteen customer rules on silver, with the JSON report written to the job folder.

    As a step of a workflow, with ``stop`` on, it ends in failure when a rule fails.
    """
    report = _validated(spark, tables, stop)
    return report.select("rule_id", "column", "element_count", "missing_count", "evaluated_count", "unexpected_count", "status")


def dq_report(spark: SparkSession, tables: str) -> DataFrame:
    """Failed rules of the customer suite with their arguments and counts; the full results go to the JSON report."""
    return quality.failed_rules(_validated(spark, tables, stop=False))


def dq_gate(spark: SparkSession, tables: str, stop: bool = False) -> DataFrame:
    """The suite verdict: success and the failed rule ids. With ``stop`` on the step ends in failure unless all is well."""
    return quality.verdict(_validated(spark, tables, stop))


def conditional_time_rules(df: DataFrame, variant: str) -> DataFrame:
    """Rules R12/R13 of the customer suite for one input, with the presence ratio and a warning flag."""
    rules = [r for r in quality.customer_suite().rules if r.rule_id in ("R12", "R13")]
    res = quality.validate(df, rules)
    return res.select(
        F.lit(variant).alias("variant"),
        "rule_id",
        "present_ratio",
        "status",
        (F.col("status") == "skipped").alias("warning"),
    )


def churn_daily_history(spark: SparkSession, tables: str) -> DataFrame:
    """Customer base and churn rate at the end of every day."""
    return customers.daily_history(silver(spark, tables))


def churn_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many customers of each starting week are still retained in every later week."""
    return customers.cohort_retention(silver(spark, tables))
