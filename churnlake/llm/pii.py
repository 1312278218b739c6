"""Personal data in texts: four kinds by their form, and further identifiers by the fields they stand in.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and
checked. They and key-like strings are also seeds: a field name such as
``token =`` or ``contact:`` whose values are mostly seeds becomes a trusted
pattern, and what else stands in such a field is taken for an identifier too.
Field names and values score each other in rounds, and values found in trusted
fields lead to further fields.

Everything is a DataFrame expression; positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.jsontext import bound
from churnlake.workspace import job_root

_LOCAL = "A-Za-z0-9._%+-"
#: Possessive quantifiers and the look-behind keep the search linear on very long runs.
_PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*_PATTERNS, "field")
#: A field: its name, ":" or "=", and a value.
_FIELD = r"(?<![A-Za-z_])([A-Za-z_]++)\s{0,9}+[:=]\s{0,9}+[\"'(<]?+([^\s\"'()<>|,;]++)"
_PART = "0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))"
_KEY = r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]{20,}$"

#: A trusted field name has at least this confidence, and this many values that are seeds or as credible from other fields.
CONFIDENCE, SEEDS = 0.7, 3
ROUNDS = 3

#: Beyond the end of any text.
_FAR = (1 << 31) - 1
_SPAN = "array<struct<start:int,end:int,value:string>>"


def _running(values: Column, start: int, add: Callable[[Column, Column], Column]) -> Column:
    """``add`` applied to ``start`` and all values up to each one, for a non-empty array of integers.

    An appended array is a copied one, so the values are taken in blocks of about their square root.
    """

    def up_to_each(part: Column, first: Column) -> Column:
        begin = F.struct(first.alias("now"), F.array().cast("array<int>").alias("all"))

        def step(acc: Column, x: Column) -> Column:
            return F.struct(add(acc["now"], x).alias("now"), F.array_append(acc["all"], add(acc["now"], x)).alias("all"))

        return F.aggregate(part, begin, step)["all"]

    def in_blocks(v: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(v))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / width).cast("int")), lambda k: F.slice(v, k * width + 1, width))
        done = F.transform(blocks, lambda block: up_to_each(block, F.lit(start)))
        return bound(done, joined)

    def joined(blocks: Column) -> Column:
        before = up_to_each(F.transform(blocks, lambda block: F.element_at(block, -1)), F.lit(start))
        return bound(before, lambda b: F.flatten(F.transform(blocks, lambda block, i: F.transform(block, lambda x: add(F.when(i > 0, F.get(b, i - 1)).otherwise(start), x)))))

    return bound(values, in_blocks)


def _spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches with their positions; the named group must end where the match ends."""
    found, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # the text before each match and the match; after the last match comes the rest of the text
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda b, m: F.length(b) + F.coalesce(F.length(m), F.lit(0)))
    placed = F.zip_with(
        value,
        _running(steps, 0, lambda a, b: a + b),
        lambda v, end: F.struct((end - F.length(v)).alias("start"), end.alias("end"), v.alias("value")),
    )
    return F.filter(placed, lambda s: s["value"].isNotNull())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a short run of digits passes the Luhn check."""
    back = F.reverse(digits)
    doubled = F.translate(back, "0123456789", "0246813579")
    each = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda i: F.when(i % 2 == 0, F.substring(doubled, i, F.lit(1))).otherwise(F.substring(back, i, F.lit(1))).cast("int"),
    )
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}(\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(16, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def base_spans(text: Column, kind: str) -> Column:
    """The valid matches of one kind, leftmost first."""
    sign = {"email": "@", "ip": ".", "phone": "+"}.get(kind)
    possible = text.rlike(_PATTERNS[kind]) if sign is None else F.contains(text, F.lit(sign)) & text.rlike(_PATTERNS[kind])
    return F.when(possible, F.filter(_spans(text, _PATTERNS[kind]), lambda s: _valid(kind, s["value"]))).otherwise(
        F.array().cast(_SPAN)
    )


def _field_names(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(_FIELD), F.lit(1)), F.lower)


def trusted_fields(documents: DataFrame, text: str = "text") -> DataFrame:
    """Field names whose values are mostly identifiers, judged over all documents, as one column ``name``.

    A name is as trustworthy as its distinct values on average; a value is
    certain if it is a seed, and otherwise as credible as the *other* trusted names it occurs
    with, so that no field confirms itself. Each round considers every name that has enough credible
    values by then.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    pairs = F.arrays_zip(_field_names(body).alias("name"), F.regexp_extract_all(body, F.lit(_FIELD), F.lit(2)).alias("value"))
    fields = documents.where(body.rlike("[:=]")).select(F.explode(pairs).alias("f")).select("f.name", "f.value")
    seed = F.col("value").rlike(_KEY)
    for kind, pattern in _PATTERNS.items():
        seed = seed | _valid(kind, F.regexp_extract("value", pattern, 0)) & F.col("value").rlike(pattern)
    spark = documents.sparkSession
    folder = job_root(spark, "fields")
    fields.distinct().withColumn("seed", seed.cast("double")).write.parquet(f"{folder}/graph")
    graph = spark.read.schema("name string, value string, seed double").parquet(f"{folder}/graph")
    believed = graph.select("name", F.col("seed").alias("belief"))
    for turn in range(ROUNDS + 1):
        names = believed.groupBy("name").agg(F.avg("belief").alias("trust"), F.count_if(F.col("belief") >= CONFIDENCE).alias("sure"))
        names.where((F.col("sure") >= SEEDS) & (F.col("trust") >= CONFIDENCE)).select("name", "trust").write.parquet(f"{folder}/names{turn}")
        names = spark.read.schema("name string, trust double").parquet(f"{folder}/names{turn}")
        values = graph.join(names, "name").groupBy("value").agg(F.sum("trust").alias("total"), F.count("*").alias("n"))
        own = F.coalesce("trust", F.lit(0.0))
        others = F.try_divide(F.col("total") - own, F.col("n") - F.col("trust").isNotNull().cast("int"))
        believed = graph.join(values, "value", "left").join(names, "name", "left").select("name", F.greatest("seed", others).alias("belief"))
    return names.select("name")


def _trusted_names(documents: DataFrame, text: str) -> DataFrame:
    """The trusted field names in the texts, as lists by ``text_hash``; texts of equal hash share one list."""
    body = F.coalesce(F.col(text), F.lit(""))
    names = F.explode(F.array_distinct(_field_names(body))).alias("name")
    present = documents.where(body.rlike("[:=]")).select(F.xxhash64(body).alias("text_hash"), names)
    found = present.join(trusted_fields(documents, text), "name").groupBy("text_hash").agg(F.collect_set("name").alias("names"))
    folder = job_root(documents.sparkSession, "trusted")
    found.write.parquet(folder)
    return documents.sparkSession.read.schema("text_hash long, names array<string>").parquet(folder)


def _apart_from(spans: Column, known: Column) -> Column:
    """The ``spans`` that overlap none of the ``known`` ones, by start."""

    def tagged(found: Column, new: bool) -> Column:
        return F.transform(found, lambda x: F.struct(x["start"], x["end"], F.lit(new).alias("new"), x["value"]))

    def checked(every: Column) -> Column:
        end = _running(F.transform(every, lambda x: F.when(x["new"], 0).otherwise(x["end"])), 0, F.greatest)
        start = F.reverse(_running(F.reverse(F.transform(every, lambda x: F.when(x["new"], _FAR).otherwise(x["start"]))), _FAR, F.least))
        both = F.arrays_zip(every.alias("span"), end.alias("before"), start.alias("after"))
        kept = F.filter(both, lambda x: x["span"]["new"] & (x["before"] <= x["span"]["start"]) & (x["after"] >= x["span"]["end"]))
        return F.transform(kept, lambda x: F.struct(x["span"]["start"].alias("start"), x["span"]["end"].alias("end"), x["span"]["value"].alias("value")))

    every = F.array_sort(F.concat(tagged(known, False), tagged(spans, True)))
    return F.when(F.size(spans) > 0, bound(every, checked)).otherwise(F.array().cast(_SPAN))


def find_identifiers(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add one column of spans per kind: ``email``, ``ip``, ``card``, ``phone`` and ``field``.

    ``field`` holds values of trusted fields that overlap no other span. Null
    texts count as empty. Columns of these names are replaced.
    """
    trusted = _trusted_names(documents, text)
    body = F.coalesce(F.col(text), F.lit(""))
    out = documents.join(trusted, F.xxhash64(body) == trusted["text_hash"], "left").drop(trusted["text_hash"])
    out = out.withColumn("field", trusted["names"]).drop(trusted["names"])
    out = out.withColumns({kind: base_spans(body, kind) for kind in _PATTERNS})
    named = F.zip_with(_field_names(body), _spans(body, _FIELD, 2), lambda n, s: F.struct(n.alias("name"), s.alias("span")))
    new = F.filter(named, lambda f: F.array_contains("field", f["name"]) & f["span"]["value"].rlike("[0-9]"))
    apart = _apart_from(F.transform(new, lambda f: f["span"]), F.concat(*_PATTERNS))
    spans = F.when(F.col("field").isNotNull(), apart)
    return out.withColumn("field", spans.otherwise(F.array().cast(_SPAN)))


def _named_span(kind: str):
    return lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))


def described(kinds: tuple[str, ...]) -> Column:
    """The spans as ``kind:start:end``, by kind and then start, joined with commas."""
    return F.array_join(F.concat(*[F.transform(k, _named_span(k)) for k in kinds]), ",")


def _mark(kind: str):
    return lambda s: F.struct(s["start"], s["end"], F.lit(f"[{kind.upper()}]").alias("mark"))


def _replaced(wide: Column, spans: Column) -> Column:
    """The text with its sorted ``spans`` replaced by their marks; ``wide`` has four bytes per character, to cut it anywhere at once."""

    def cut(start: Column, end: Column) -> Column:
        # the leading byte order mark is dropped again, and no other one
        piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), piece), "UTF-32")

    def pieces(ends: Column) -> Column:
        def before(i: Column) -> Column:
            return F.when(i > 0, F.get(ends, i - 1)).otherwise(0)

        new = F.transform(spans, lambda s, i: F.when(s["start"] >= before(i), F.concat(cut(before(i), s["start"]), s["mark"])).otherwise(""))
        return F.concat(F.array_join(new, ""), cut(F.element_at(ends, -1), (F.length(wide) / 4).cast("int")))

    return bound(_running(F.transform(spans, lambda s: s["end"]), 0, F.greatest), pieces)


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every identifier in the text by its kind in brackets, such as ``[EMAIL]``; other columns are unchanged.

    Overlapping spans are replaced together, under the kind that starts first.
    """
    found = find_identifiers(documents.select(*[F.col(c).alias(f"_{c}") for c in documents.columns]), f"_{text}")
    body = F.col(f"_{text}")
    spans = F.array_sort(F.concat(*[F.transform(k, _mark(k)) for k in KINDS]))
    changed = F.when(F.size(spans) > 0, bound(spans, lambda s: bound(F.encode(body, "UTF-32"), lambda wide: _replaced(wide, s)))).otherwise(body)
    return found.select(*[(changed if c == text else F.col(f"_{c}")).alias(c) for c in documents.columns])
