"""Jobs over the all-text source tables (customers, orders, products)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import customers, quality
from churnlake.plans.duckdb_text import lenient_double_sql, lenient_int_sql
from churnlake.schemas import CUSTOMER_FIELDS
from churnlake.sources.layers import read_table


CUSTOMER_ROWS_TYPED_SQL = f"""
SELECT {lenient_int_sql('customer_id')} AS customer_id, {lenient_int_sql('age')} AS age, country, gender,
       {lenient_double_sql('annual_income_usd')} AS annual_income_usd, {lenient_int_sql('total_orders')} AS total_orders,
       {lenient_double_sql('avg_order_value')} AS avg_order_value, {lenient_int_sql('churn')} AS churn
FROM customer_rows
"""

_TRIMMED = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_STRICT_INT = rf"regexp_matches({_TRIMMED}, '^[+-]?\d+(_\d+)*$')"
_STRICT_DOUBLE = rf"regexp_matches({_TRIMMED}, '^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$')"

SNAPSHOT_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, {c} AS value, count(*)::BIGINT AS rows FROM customer_rows "
    f"WHERE NOT coalesce({(_STRICT_INT if k == 'int' else _STRICT_DOUBLE).format(c=c)}, false) GROUP BY {c}"
    for c, k in [("age", "int"), ("annual_income_usd", "double"), ("total_orders", "int"), ("avg_order_value", "double"), ("churn", "int")]
)

ORDER_STATS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_rows),
     t AS (SELECT id, {lenient_int_sql('customer_id')} AS customer_id, {lenient_int_sql('product_id')} AS product_id,
                  {lenient_int_sql('quantity')} AS quantity FROM o),
     p AS (SELECT {lenient_int_sql('id')} AS product_id, min({lenient_double_sql('price')}) AS price
           FROM product_rows WHERE {lenient_int_sql('id')} IS NOT NULL GROUP BY 1),
     v AS (SELECT t.*, CASE WHEN t.quantity > 0 AND p.price IS NOT NULL THEN t.quantity * p.price END AS value
           FROM t LEFT JOIN p USING (product_id) WHERE t.customer_id IS NOT NULL)
SELECT customer_id, count(DISTINCT id)::BIGINT AS total_orders, count(value)::BIGINT AS valued_orders,
       avg(value) AS avg_order_value, coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0)::BIGINT AS total_quantity
FROM v GROUP BY customer_id
"""

ORPHAN_ORDERS_SQL = f"""
SELECT DISTINCT id, customer_id FROM (
  SELECT id, {lenient_int_sql('customer_id')} AS customer_id FROM order_rows) o
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT {lenient_int_sql('customer_id')} FROM customer_rows WHERE {lenient_int_sql('customer_id')} IS NOT NULL)
"""

ORDER_ROW_COUNT_RULE_SQL = """
SELECT count(*)::BIGINT AS observed, 1::BIGINT AS min_value, NULL::BIGINT AS max_value,
       CASE WHEN count(*) >= 1 THEN 'passed' ELSE 'failed' END AS status FROM order_rows
"""

ORDER_CUSTOMER_NOT_NULL_RULE_SQL = """
SELECT 'customer_id' AS column, count(*)::BIGINT AS element_count,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS missing_count, count(*)::BIGINT AS evaluated_count,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS unexpected_count,
       CASE WHEN count(*) = 0 OR count(customer_id) / count(*) >= 1 THEN 'passed' ELSE 'failed' END AS status
FROM order_rows
"""

ORDER_ID_UNIQUE_RULE_SQL = """
WITH c AS (SELECT id, count(*) AS n FROM order_rows WHERE id IS NOT NULL GROUP BY id)
SELECT 'id' AS column, (SELECT count(*) FROM order_rows)::BIGINT AS element_count,
       (SELECT count(*) FILTER (WHERE id IS NULL) FROM order_rows)::BIGINT AS missing_count,
       (SELECT count(id) FROM order_rows)::BIGINT AS evaluated_count,
       coalesce((SELECT sum(n) FROM c WHERE n > 1), 0)::BIGINT AS unexpected_count,
       CASE WHEN (SELECT count(id) FROM order_rows) = 0
              OR ((SELECT count(id) FROM order_rows) - coalesce((SELECT sum(n) FROM c WHERE n > 1), 0))
                 / (SELECT count(id) FROM order_rows) >= 1
            THEN 'passed' ELSE 'failed' END AS status
"""


def customer_rows_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Customer source rows typed leniently, one row per input row."""
    return customers.typed_customer_rows(read_table(spark, tables, "customer_rows"))


def snapshot_precheck(spark: SparkSession, tables: str) -> DataFrame:
    """Source values that would stop the snapshot publisher, with row counts."""
    return customers.snapshot_failures(read_table(spark, tables, "customer_rows"))


def customer_order_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer order count, valued orders, mean order value and total quantity."""
    return customers.customer_order_stats(read_table(spark, tables, "order_rows"), read_table(spark, tables, "product_rows"))


def order_orphan_check(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose integer customer id has no customer source row."""
    return customers.orphan_orders(read_table(spark, tables, "order_rows"), read_table(spark, tables, "customer_rows"))


PRODUCT_ORDER_STATS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_rows),
     t AS (SELECT id, {lenient_int_sql('product_id')} AS product_id, {lenient_int_sql('quantity')} AS quantity FROM o),
     p AS (SELECT {lenient_int_sql('id')} AS product_id, min({lenient_double_sql('price')}) AS price
           FROM product_rows WHERE {lenient_int_sql('id')} IS NOT NULL GROUP BY 1),
     v AS (SELECT t.*, CASE WHEN t.quantity > 0 AND p.price IS NOT NULL THEN t.quantity * p.price END AS value
           FROM t LEFT JOIN p USING (product_id) WHERE t.product_id IS NOT NULL)
SELECT product_id, count(DISTINCT id)::BIGINT AS orders, count(value)::BIGINT AS valued_orders,
       coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0)::BIGINT AS total_quantity, sum(value) AS total_value
FROM v GROUP BY product_id
"""


def order_value_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Per product id the distinct orders, valued orders, total positive quantity and total order value."""
    return customers.product_order_stats(read_table(spark, tables, "order_rows"), read_table(spark, tables, "product_rows"))


def dq_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """The order table holds at least one row."""
    rule = quality.Rule("order_rows", "row_count", min_value=1, max_value=None)
    res = quality.validate(read_table(spark, tables, "order_rows"), [rule])
    return res.select(
        F.col("element_count").alias("observed"),
        F.lit(rule.min_value).cast("bigint").alias("min_value"),
        F.lit(rule.max_value).cast("bigint").alias("max_value"),
        "status",
    )


def dq_column_order(spark: SparkSession, tables: str) -> DataFrame:
    """The customer source table's columns equal the expected list, in order."""
    df = read_table(spark, tables, "customer_rows")
    rule = quality.Rule("customer_columns", "column_order", columns=tuple(CUSTOMER_FIELDS))
    res = quality.validate(df, [rule])
    return res.select(
        F.lit(",".join(df.columns)).alias("observed"),
        F.lit(",".join(rule.columns)).alias("expected"),
        "status",
    )


def dq_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """Every order row has a customer id."""
    rule = quality.Rule("order_customer", "not_null", "customer_id", mostly=1.0)
    res = quality.validate(read_table(spark, tables, "order_rows"), [rule])
    return res.select("column", "element_count", "missing_count", "evaluated_count", "unexpected_count", "status")


def dq_unique(spark: SparkSession, tables: str) -> DataFrame:
    """No order id occurs twice (every row of a repeated id is unexpected)."""
    rule = quality.Rule("order_id", "unique", "id", mostly=1.0)
    res = quality.validate(read_table(spark, tables, "order_rows"), [rule])
    return res.select("column", "element_count", "missing_count", "evaluated_count", "unexpected_count", "status")
