import math
import os

import pytest
from pyspark.sql import functions as F
from churnlake.sources.csvfiles import write_csv_text

# Made-up customer rows for the test, as text like a CSV export.
GOOD = [
    ("1", " 30 ", "PL", "Male", "40000.5", "10", "50.0", "0"),
    ("007", "+41", None, "Female", "nan", "1_000", "1e2", "1"),
    ("1", " 30 ", "PL", "Male", "40000.5", "10", "50.0", "0"),
]
COLUMNS = "customer_id string, age string, country string, gender string, annual_income_usd string, total_orders string, avg_order_value string, churn string"


def _files(spark, scratch, rows):
    path = os.path.join(scratch, "csv", "customers")
    write_csv_text(spark.createDataFrame(rows, COLUMNS).coalesce(1), path)
    return {"customers": path}


def _sender(path):
    """Writes messages where the landing job looks for topic records."""
    extra = {"topic": F.lit("crm_customers"), "partition": F.lit(0), "offset": F.monotonically_increasing_id(), "timestamp": F.current_timestamp(), "timestampType": F.lit(0)}
    return lambda messages: messages.withColumns(extra).write.parquet(path)


BAD = [
    ("9", "31.9", "PL", "Male", "1", "1", "1", "0"),
    ("10", "31", "PL", "Male", "1_0", "", "1", None),
]


def test_snapshot_slices_cover_every_row_once(spark, data_dir):
    from churnlake.sources.layers import read_table
    from churnlake.sources.source_tables import slice_predicates

    rows = read_table(spark, f"{data_dir}/odd", "customer_rows")
    extra = spark.createDataFrame([("",), (" 12 ",), ("x9",), (None,)], "customer_id string")
    df = rows.select("customer_id").unionByName(extra)
    preds = slice_predicates("customer_id", 8)
    counts = [df.where(p).count() for p in preds]
    assert sum(counts) == df.count()
    assert max(counts[:-2]) < 0.4 * df.count()
