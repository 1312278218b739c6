"""Token counts of whole texts, without making a single token id.

A tokenizer that drops white space never joins two words, so the number of
tokens of a text is the sum over its words. Every distinct word of the corpus is
encoded once. The most frequent words, up to a fixed number of bytes, go to all
tasks as a table; a text's other words, each with its number of occurrences, are joined
with theirs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from tokenizers import Tokenizer

from churnlake.llm.textbytes import slices
from churnlake.workspace import job_root

#: Bytes of words, with 8 for each word, in the table that every task holds.
SHARED_BYTES = 24 << 20
_SLICE = 16 << 20
_OTHERS = ArrayType(StructType().add("word", "string").add("times", "long"))


def load_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, after checking that it counts word by word."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = _tokenizer(definition)
    apart = sum(_pieces(tokenizer, ["some", "words,", "apart"]))
    if _pieces(tokenizer, ["some words, \n\t apart ", " "]) != [apart, 0]:
        raise ValueError(f"the tokenizer in {path} keeps white space; its tokens can't be counted word by word")
    return definition


def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pieces(tokenizer: Tokenizer, words: list[str]) -> list[int]:
    return [len(e) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def _split(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row, and where each text begins (with the end of the last)."""
    words = pc.ascii_split_whitespace(column)
    offsets = words.offsets.to_numpy()
    return words.flatten().dictionary_encode(), offsets - offsets[0]


def word_pieces(documents: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Each distinct word with its occurrences ``n`` and its number of tokens, ``pieces``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0), _SLICE):
                words, _ = _split(batch.column(0).slice(a, b - a))
                n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(n, pa.int64())], ["word", "n"])

    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            pieces = pa.array(_pieces(tokenizer, batch.column(0).to_pylist()), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces], ["word", "n", "pieces"])

    texts = documents.select(text).where(F.col(text) != "")
    counts = texts.mapInArrow(tally, "word string, n long").where("word <> ''").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.mapInArrow(encode, "word string, n long, pieces int")


def _level() -> Column:
    return F.floor(F.log2("n") * 8)


def _most_frequent(words: DataFrame) -> tuple[pa.Table, float]:
    """The most frequent words, ``SHARED_BYTES`` at most, and the level of frequency from which on all are among them."""
    sizes = words.groupBy(_level().alias("level")).agg(F.sum(F.octet_length("word") + 8).alias("size"))
    total, least = 0, float("inf")
    for row in sizes.orderBy(F.desc("level")).collect():
        total += row["size"]
        if total > SHARED_BYTES:
            break
        least = row["level"]
    return words.where(_level() >= least).select("word", "pieces").toArrow().combine_chunks(), least


def _text_pieces(column: pa.Array, known: pa.Array, pieces: np.ndarray) -> list[pa.Array]:
    """Each text's tokens in shared words, and its other words with how often they occur."""
    words, bounds = _split(column)
    at = pc.index_in(words.dictionary, value_set=known).fill_null(-1).to_numpy()
    each = np.where(at >= 0, pieces[at] if len(pieces) else 0, 0)
    index = words.indices.to_numpy()
    sums = np.concatenate([[0], np.cumsum(each[index])])[bounds]

    blank = pc.equal(words.dictionary, "").to_numpy(zero_copy_only=False)
    rest = np.flatnonzero(((at < 0) & ~blank)[index])
    owner = np.searchsorted(bounds, rest, "right") - 1
    pair, times = np.unique(owner * len(words.dictionary) + index[rest], return_counts=True)
    owner, which = np.divmod(pair, max(1, len(words.dictionary)))
    others = pa.StructArray.from_arrays([words.dictionary.take(pa.array(which)), pa.array(times)], ["word", "times"])
    starts = pa.array(np.searchsorted(owner, np.arange(len(column) + 1)), pa.int32())
    return [pa.array(np.diff(sums)), pa.ListArray.from_arrays(starts, others)]


def count_tokens(documents: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """The columns of ``documents`` without the text, and ``n_tokens``, its number of tokens.

    ``definition`` comes from :func:`load_tokenizer`. No begin, end or other special
    tokens are added; their strings inside a text count as the tokenizer reads
    them. Null and empty texts have 0 tokens. Repeated rows are counted each. A column that is
    already named ``n_tokens`` is replaced.
    """
    spark = documents.sparkSession
    folder = job_root(spark, "token_counts")
    word_pieces(documents, definition, text).write.parquet(f"{folder}/words")
    words = spark.read.schema("word string, n long, pieces int").parquet(f"{folder}/words")
    frequent, least = _most_frequent(words)
    shared = spark.sparkContext.broadcast(frequent)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.column("word").combine_chunks()
        pieces = shared.value.column("pieces").to_numpy()
        for batch in batches:
            for a, b in slices(batch.column(1), _SLICE):
                found = _text_pieces(batch.column(1).slice(a, b - a), known, pieces)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *found], ["kept", "sure", "others"])

    kept = [c for c in documents.columns if c not in (text, "n_tokens")]
    rows = documents.select(F.struct(*kept).alias("kept"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = StructType().add("kept", rows.schema["kept"].dataType).add("sure", "long").add("others", _OTHERS)
    rows.mapInArrow(look_up, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.schema(schema.add("row", "long")).parquet(f"{folder}/texts")

    rare = texts.select("row", F.inline("others"))
    rare = rare.join(words.where(_level() < least).select("word", "pieces"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more"))
    total = (F.col("sure") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    return texts.join(rare, "row", "left").select(*[F.col("kept")[c].alias(c) for c in kept], total)
