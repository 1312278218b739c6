"""CSV files whose header line names the columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A null marker that cannot occur in text, so that only an empty unquoted field
# reads as NULL while a quoted empty field ("") reads as empty text.
_NO_NULL_TEXT = "\u0000"


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read CSV as text: no trimming and no type inference.

    An empty field reads as NULL and a quoted empty field as empty text;
    quoted fields may hold commas, doubled quotes and line breaks.
    ``columns`` declares the header's names so no inference pass is needed.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NO_NULL_TEXT)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
    )
    if columns is not None:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def write_csv_text(df: DataFrame, path: str, quote_empty: bool = True) -> None:
    """Write text columns as UTF-8 CSV with a header; fields are quoted only where needed, quotes doubled.

    NULL becomes an empty field. Empty text becomes ``""`` when
    ``quote_empty`` (so it reads back as empty text), else an empty field too.
    Values are written untrimmed.
    """
    w = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("encoding", "UTF-8")
    )
    if not quote_empty:
        w = w.option("emptyValue", "")
    w.csv(path)
