"""Customer source rows and silver history: typing, pre-publish checks, current state, order statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.casts import LENIENT_CASTS, STRICT_CASTS, STRICT_CHECKS, lenient_double, lenient_int, trimmed
from churnlake.functions.jsontext import json_object, utf8_bytes
from churnlake.operators.ordering import Key, ascending, first_by
from churnlake.schemas import CUSTOMER_TYPES, SILVER_COLUMNS, SNAPSHOT_MESSAGE, SNAPSHOT_TYPES


def typed_customer_rows(rows: DataFrame) -> DataFrame:
    """Type all-text customer rows with the lenient casts; every row is kept."""
    cols = []
    for name, kind in CUSTOMER_TYPES.items():
        cols.append((LENIENT_CASTS[kind](F.col(name)) if kind in LENIENT_CASTS else F.col(name)).alias(name))
    return rows.select(*cols)


# The five message fields that are converted strictly, with their target type.
STRICT_FIELDS = {k: v for k, v in SNAPSHOT_TYPES.items() if v != "string"}


def snapshot_failures(rows: DataFrame) -> DataFrame:
    """Every distinct (column, value) that the strict conversion rejects, with how many rows hold it."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(c).alias("value"),
                STRICT_CHECKS[kind](F.col(c)).alias("ok"),
            )
            for c, kind in STRICT_FIELDS.items()
        ]
    )
    cells = rows.select(F.inline(pairs)).where(~F.col("ok"))
    return cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def failing_columns() -> Column:
    """Names of a source row's columns that can't go into a snapshot message, in message order."""
    return F.filter(F.array(*[F.when(~STRICT_CHECKS[kind](c), F.lit(c)) for c, kind in STRICT_FIELDS.items()]), lambda c: c.isNotNull())


def _integer_text(c: str) -> Column:
    """A valid integer of any size as JSON writes it: no plus sign, underscores or leading zeros."""
    return F.regexp_replace(F.regexp_replace(trimmed(c), "_|^[+]", ""), "^(-?)0+(?=[0-9])", "$1")


def snapshot_messages(rows: DataFrame) -> DataFrame:
    """One keyless message per row: ``key`` NULL, ``value`` the UTF-8 JSON object of the typed fields."""
    casts = {"int": _integer_text, "double": STRICT_CASTS["double"], "string": F.col}
    fields = [(f.name, casts[SNAPSHOT_TYPES[f.name]](f.name), f.dataType) for f in SNAPSHOT_MESSAGE.fields]
    return rows.select(F.lit(None).cast("binary").alias("key"), utf8_bytes(json_object(fields)).alias("value"))


def dedup_key_time(silver: DataFrame) -> DataFrame:
    """One row per (customer_id, ts_ms), NULL times equal; the survivor has the smallest remaining columns."""
    rest = [c for c in SILVER_COLUMNS if c not in ("customer_id", "ts_ms")]
    return first_by(silver, ["customer_id", "ts_ms"], ascending(rest), keep=rest).select(*SILVER_COLUMNS)


# Latest version first: greatest ts_ms, untimed rows last, ties to the smallest remaining columns.
LATEST_FIRST = [Key("ts_ms", descending=True, nulls_last=True)] + ascending(
    [c for c in SILVER_COLUMNS if c not in ("customer_id", "ts_ms")]
)


def current_state(silver: DataFrame) -> DataFrame:
    """Latest version of each customer (greatest ts_ms, untimed rows last); customers whose latest op is 'd' are removed."""
    latest = first_by(silver, ["customer_id"], LATEST_FIRST, keep=[c for c in SILVER_COLUMNS if c != "customer_id"])
    return latest.where(F.col("op").isNull() | (F.col("op") != "d")).select(*SILVER_COLUMNS)


_DAY_MS = 86_400_000


def daily_history(silver: DataFrame) -> DataFrame:
    """Customers, churned customers and churn rate at the end of every UTC day that holds a version.

    Each day is what :func:`current_state` gives for the versions up to it, the
    untimed ones included. A customer's last version of a day changes the day's
    figures by its difference from the version before; the running sum of those
    changes, one row a day, gives every day's state.
    """
    day = F.floor(F.col("ts_ms") / F.lit(_DAY_MS)).cast("bigint")
    last = first_by(silver.withColumn("day", day), ["customer_id", "day"], LATEST_FIRST, keep=["op", "churn"])
    present = F.col("op").isNull() | (F.col("op") != "d")
    figures = {
        "customers": present,
        "churned_customers": present & F.col("churn").eqNullSafe(1),
        "labelled": present & F.coalesce(F.col("churn").isin(0, 1), F.lit(False)),
    }
    states = last.select("customer_id", "day", *[c.cast("int").alias(name) for name, c in figures.items()])
    by_customer = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("day"))
    changes = states.select("day", *[(F.col(n) - F.lag(n, 1, 0).over(by_customer)).alias(n) for n in figures])
    per_day = changes.groupBy("day").agg(*[F.sum(n).alias(n) for n in figures])
    so_far = Window.orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select("day", *[F.sum(n).over(so_far).alias(n) for n in figures]).where(F.col("day").isNotNull())
    rate = F.when(F.col("labelled") > 0, F.col("churned_customers") / F.col("labelled"))
    return totals.select(
        (F.col("day") * _DAY_MS).alias("day_start_ms"), "customers", "churned_customers", rate.alias("churn_rate")
    )


_WEEK_MS = 7 * _DAY_MS
#: 1970-01-05, the first Monday of epoch time.
_FIRST_MONDAY_MS = 4 * _DAY_MS


def cohort_retention(silver: DataFrame) -> DataFrame:
    """How many customers of each starting week are still there, and not churned, in every later week.

    Weeks start on Monday, 00:00 UTC. A customer starts in the week of their
    first version; untimed versions are left out. Customers count as retained in a
    week if :func:`current_state` over the versions up to its end has them with a
    churn other than 1. Weeks in which no customer has a version are left out.

    As in :func:`daily_history`, the last version of a week gives the change since
    the one before. Past the sum of those changes per starting week, the data
    have one row for each pair of weeks.
    """
    week = F.floor((F.col("ts_ms") - _FIRST_MONDAY_MS) / F.lit(_WEEK_MS)).cast("bigint")
    timed = silver.where(F.col("ts_ms").isNotNull()).withColumn("week", week)
    last = first_by(timed, ["customer_id", "week"], LATEST_FIRST, keep=["op", "churn"])
    kept = ~F.col("op").eqNullSafe("d") & ~F.col("churn").eqNullSafe(1)
    by_customer = Window.partitionBy("customer_id")
    in_turn = by_customer.orderBy("week")
    states = last.select("customer_id", "week", kept.cast("int").alias("kept"))
    changes = states.select(
        F.min("week").over(by_customer).alias("cohort"), "week", (F.col("kept") - F.lag("kept", 1, 0).over(in_turn)).alias("change")
    )
    per_week = changes.groupBy("cohort", "week").agg(F.sum("change").alias("change"), F.count("*").alias("customers"))
    cohorts = per_week.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "change"))).alias("changes"),
        F.max(F.when(F.col("week") == F.col("cohort"), F.col("customers"))).alias("customers"),
    )
    all_weeks = F.array_distinct(F.flatten(F.collect_list(F.map_keys("changes")).over(Window.partitionBy())))
    grid = cohorts.withColumn("weeks", all_weeks).withColumn("week", F.explode("weeks")).where("week >= cohort")
    so_far = Window.partitionBy("cohort").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    retained = F.sum(F.coalesce(F.try_element_at("changes", F.col("week")), F.lit(0))).over(so_far)
    return grid.withColumn("retained", retained).select(
        (F.col("cohort") * _WEEK_MS + _FIRST_MONDAY_MS).alias("cohort_start_ms"),
        (F.col("week") - F.col("cohort")).cast("int").alias("weeks_since"),
        "customers",
        "retained",
        (F.col("retained") / F.col("customers")).alias("retention_rate"),
    )


def _typed_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order rows typed leniently, with their product's smallest price and their value."""
    o = orders.distinct().select(
        F.col("id"),
        lenient_int("customer_id").alias("customer_id"),
        lenient_int("product_id").alias("product_id"),
        lenient_int("quantity").alias("quantity"),
    )
    p = (
        products.select(lenient_int("id").alias("product_id"), lenient_double("price").alias("price"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("price").alias("price"))
    )
    # orders without a product keep out of the join, where they would all meet in one task
    o = o.where(F.col("product_id").isNotNull()).join(p, "product_id", "left").unionByName(
        o.where(F.col("product_id").isNull()).withColumn("price", F.lit(None).cast("double"))
    )
    value = F.when((F.col("quantity") > 0) & F.col("price").isNotNull(), F.col("quantity") * F.col("price"))
    return o.withColumn("value", value)


def product_order_stats(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id: distinct order ids, valued orders, total positive quantity and total order value."""
    t = _typed_orders(orders, products).where(F.col("product_id").isNotNull())
    return t.groupBy("product_id").agg(
        F.count_distinct("id").alias("orders"),
        F.count("value").alias("valued_orders"),
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.sum("value").alias("total_value"),
    )


def customer_order_stats(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer: distinct order ids, valued orders, mean order value and total positive quantity.

    Exact repeated rows count once. A product with several prices takes the
    smallest; an order's value is quantity * price when both are present and
    quantity > 0.
    """
    t = _typed_orders(orders, products).where(F.col("customer_id").isNotNull())
    return t.groupBy("customer_id").agg(
        F.count_distinct("id").alias("total_orders"),
        F.count("value").alias("valued_orders"),
        F.avg("value").alias("avg_order_value"),
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("bigint").alias("total_quantity"),
    )


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (order id, customer id) whose integer customer id no customer row has."""
    o = orders.select("id", lenient_int("customer_id").alias("customer_id")).where(F.col("customer_id").isNotNull())
    known = customers.select(lenient_int("customer_id").alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()
    return o.join(known, "customer_id", "left_anti").select("id", "customer_id").distinct()
