"""JSON and byte/text helpers built from Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)


_NUMBERS = (ByteType, ShortType, IntegerType, LongType)
_STRICT = {"allowSingleQuotes": "false"}

#: Everything up to the next number outside strings, and that number.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]|-(?![0-9])|"(?:[^"\\]|\\.)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=[\s,\]}]|\z)"
)
#: Numbers that a parser may write differently: an exponent, or a fraction with a trailing zero, leading
#: zeros or many digits on either side of the point. A lone zero as in 62.0 stays as it is.
#: One set of characters begins every match, so others are passed fast.
_REWRITTEN = r"[.eE](?:(?<=[0-9][eE])|(?<=\.)(?:00|[0-9]{8}|(?<=[0-9]{8}\.)|[0-9]*+(?<=[0-9]0)))"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(b: Column | str) -> Column:
    """Bytes decoded as UTF-8; every invalid sequence becomes U+FFFD. NULL stays NULL."""
    return F.make_valid_utf8(as_col(b).cast("string"))


def utf8_bytes(s: Column | str) -> Column:
    """Text encoded as UTF-8 bytes."""
    return F.encode(as_col(s), "UTF-8")


def utf8_round_trip(b: Column | str) -> Column:
    """True when decoding then encoding gives back exactly the same bytes (NULL for NULL)."""
    b = as_col(b)
    return utf8_bytes(utf8_text(b)) == b


def is_json(text: Column | str) -> Column:
    """True when the text is exactly one JSON value (NaN and Infinity tokens allowed, repeated keys too).

    The text is parsed as the first of two array elements. If anything follows
    the value, or it is cut short, the second one, which no text can name
    beforehand, is not where it should be.
    """
    t = as_col(text)
    mark = F.xxhash64(t).cast("string")
    parts = F.from_json(F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]')), "array<string>", _STRICT)
    return F.when(t.isNotNull(), F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark), F.lit(False)))


def json_scalar(c: Column, dtype: DataType) -> Column:
    """JSON text of one value; NULL becomes ``null`` and a float NaN the bare token ``NaN``."""
    if isinstance(dtype, (DoubleType, FloatType)):
        d = c.cast("double")
        body = (
            F.when(F.isnan(d), F.lit("NaN"))
            .when(d == float("inf"), F.lit("Infinity"))
            .when(d == float("-inf"), F.lit("-Infinity"))
            .otherwise(d.cast("string"))
        )
    elif isinstance(dtype, _NUMBERS):
        body = c.cast("string")
    else:
        # Strings (and anything else) get JSON escaping from to_json.
        body = F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]\z", 1)
    return F.coalesce(body, F.lit("null"))


def json_object(fields: Iterable[tuple[str, Column, DataType]]) -> Column:
    """A JSON object with the given keys in order, keeping null fields.

    Unlike ``to_json`` this writes a float NaN as the bare token ``NaN`` (as
    Python's ``json.dumps`` does), so numbers stay numbers for every reader
    that accepts non-finite tokens.
    """
    parts: list[Column] = []
    for i, (name, col, dtype) in enumerate(fields):
        key = F.lit(("{" if i == 0 else ",") + '"' + name + '":')
        parts.extend([key, json_scalar(col, dtype)])
    return F.concat(*parts, F.lit("}"))


def json_row(schema: StructType) -> Column:
    """JSON object of every column of ``schema``, in schema order, nulls kept."""
    return json_object((f.name, F.col(f.name), f.dataType) for f in schema.fields)


def _with_exact_text(typed: Column, exact: Column, dtype: DataType) -> Column:
    """``typed`` with its text fields taken from ``exact``, unless they hold an object or array."""
    if isinstance(dtype, StructType):
        fields = [_with_exact_text(typed[f.name], exact[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(typed.isNotNull(), F.struct(*fields))
    if isinstance(dtype, StringType):
        return F.when(typed.rlike(r"^[\[{]"), typed).otherwise(exact)
    return typed


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_json_object(text: Column | str, schema: StructType) -> Column:
    """Parse text as one JSON object against ``schema``; text that is not valid JSON gives NULL.

    A value that does not fit its field leaves just that field NULL, and a
    number in a text field keeps its literal text (``12.50``, ``1e3``). An object is
    parsed once; only one with a misfit, or with a number that the parser would
    rewrite, is parsed again.
    """
    t = as_col(text)
    # Text after the object would break the outer object, whose last field proves that all was read.
    mark = F.xxhash64(t).cast("string")
    outer = StructType([StructField("v", schema), StructField("end", StringType()), StructField("_corrupt", StringType())])
    wrapped = F.concat(F.lit('{"v":'), t, F.lit(',"end":"'), mark, F.lit('"}'))
    first = F.from_json(wrapped, outer, _STRICT | {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    again = F.when(is_json(t) & F.ltrim(t).startswith("{"), F.from_json(t, schema, _STRICT | {"mode": "PERMISSIVE"}))
    exact = F.from_json(F.regexp_replace(t, _NEXT_NUMBER, '$1"$2"'), schema, _STRICT | {"mode": "PERMISSIVE"})

    def checked(p: Column) -> Column:
        whole = p["_corrupt"].isNull() & (p["end"] == mark) & p["v"].isNotNull()
        return F.when(whole, p["v"]).otherwise(again)

    parsed = bound(first, checked)
    literal = bound(parsed, lambda p: bound(exact, lambda e: _with_exact_text(p, e, schema)))
    return F.when(t.rlike(_REWRITTEN), literal).otherwise(parsed)  # a row takes one of the branches


def parsed_once(df: DataFrame, parsed: Column, name: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``parsed`` as column ``name``, evaluated once per row.

    The optimizer copies a projected expression into every filter and
    projection that refers to it; a JSON parse is costly and runs outside
    code generation, so it is produced by a one-row generator instead, which
    later filters and projections cannot see through.
    """
    return df.select(*keep, F.explode(F.array(parsed)).alias(name))
