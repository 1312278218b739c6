"""The dataset manifest, periodic runs and token counts on small tables made up for the tests."""

import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlake.llm import merkle, periodic, queries, tokencount


def test_layout_holds_every_subtree_together():
    for depth in range(1, 6):
        rows = [merkle.addresses(depth, r) for r in range(depth)]
        assert sorted(np.concatenate(rows)) == list(range(merkle.tree_size(depth)))
    # four rows of nodes: the upper two come first, then the eight subtrees below them
    below = [np.concatenate([merkle.addresses(4, 2)[i : i + 1], merkle.addresses(4, 3)[8 * i : 8 * i + 8]]) for i in range(64)]
    assert all(sorted(b) == list(range(min(b), min(b) + 9)) for b in below)


def _rows(spark, n, group):
    rows = spark.range(n).select((F.col("id") * 11 % n).alias("doc_id"), group.alias("lang"))
    return rows.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("lang"))).withColumn("now", F.lit(None).cast("string"))


def _parents(nodes):
    while len(nodes) > 1:
        nodes = [sha256("".join(nodes[i : i + 8]).encode()).hexdigest() for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("n", [1, 8, 9, 512, 513, 5000])
def test_a_tree_of_many_blocks_has_the_root_of_a_plain_tree(spark, n):
    got = merkle.manifest(_rows(spark, n, F.lit("x"))).orderBy("doc_id").collect()
    assert len(got) == n and all(r.verified for r in got)
    assert {r.root for r in got} == {r.subroot for r in got} == {_parents([r.leaf for r in got])}


def test_many_groups_missing_keys_and_repeated_rows(spark):
    group = F.when(F.col("id") % 3 > 0, (F.col("id") % 700).cast("string"))
    rows = _rows(spark, 2100, group)
    rows = rows.union(rows.where("doc_id < 20")).union(rows.limit(1).select(F.lit(None), F.lit(""), "leaf", F.lit("00")))
    got = merkle.manifest(rows.withColumn("tree", F.lit(1))).collect()
    assert len(got) == 2121 and [r.doc_id for r in got if not r.verified] == [None]
    assert len({r.root for r in got}) == 1
    assert merkle.manifest(rows.limit(0)).collect() == []


def _plain_runs(words, shortest=12):
    """Every period at every place, keeping the smallest period of a stretch."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        for start in range(len(words) - q):
            if start and words[start - 1] == words[start - 1 + q]:
                continue
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(shortest, 2 * q):
                found.setdefault((start, end), q)
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force():
    chance = random.Random(5)
    total = 0
    for _ in range(600):
        words = [chance.randrange(chance.choice([1, 2, 3, 5])) for _ in range(chance.randrange(50))]
        words += words[-chance.randrange(1, 20) :] * chance.randrange(4)
        want = _plain_runs(words)
        total += len(want)
        texts = pa.array(["a b", " ".join(map(str, words)), "0 0", ""])
        assert periodic.periodic_runs(words) == want
        assert periodic.text_runs(texts) == [[], want, [], []]
    assert total > 300


def test_repeats_are_collapsed_and_odd_texts_pass(spark):
    texts = ["so it goes " * 5 + "\n on", None, "", " \t", "a\x00b " * 12, "b é x " * 400]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))
    got = {r.doc_id: r for r in periodic.find_runs(rows.union(rows)).withColumn("longest", periodic.longest()).collect()}
    assert (got[0].collapsed, list(map(tuple, got[0].runs))) == ("so it goes on", [(0, 15, 3)])
    assert [got[i].collapsed for i in (1, 2, 3, 4, 5)] == ["", "", "", "a\x00b", "b é x"]
    assert tuple(got[5].longest) == (0, 800, 2) and got[1].longest is None
    assert periodic.find_runs(rows.limit(0)).count() == 0


TOKENIZER = "word_bpe_49k.json"


def test_counts_equal_those_of_whole_texts(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    chance = random.Random(3)
    # made-up texts with special strings, odd white space and combining characters
    parts = ["the", "Σας", "don't", "<|endoftext|>", "x<|startoftext|>y", "é", "́", "\x1c", "\u0085", "12,5", "!!!", "zzyzx" * 40]
    texts = [chance.choice([" ", "\n", "  "]).join(chance.choices(parts, k=chance.randrange(80))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate([*texts, None, "", " "])), "doc_id long, text string")
    rows = rows.withColumn("word", F.lit("w")).withColumn("n_tokens", F.lit("replaced"))
    encode = Tokenizer.from_file(path).encode
    want = [len(encode(t, add_special_tokens=False).ids) for t in texts] + [0, 0, 0]
    definition = tokencount.load_tokenizer(path)
    for shared in (tokencount.SHARED_BYTES, 0, 60):  # all words in the table, none, and some
        monkeypatch.setattr(tokencount, "SHARED_BYTES", shared)
        got = tokencount.count_tokens(rows, definition).orderBy("doc_id").collect()
        assert [(r.n_tokens, r.word) for r in got] == [(n, "w") for n in want]
    assert tokencount.count_tokens(rows.limit(0), definition).collect() == []


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError, match="white space"):
        tokencount.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_count_query(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = {r.doc_id: r for r in queries.document_token_counts(spark, tables).collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    for row in queries.table(spark, tables, "documents").collect():
        text = row.text or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert tuple(got[row.doc_id]) == (row.doc_id, len(text.encode()), n, n > 2048)
