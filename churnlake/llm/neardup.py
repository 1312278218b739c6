"""Near-duplicate texts: a Jaccard join on word shingles through a MinHash LSH forest.

Every distinct text gets MinHash labels for several tries. Texts that share a
label prefix in some trie are candidates; the prefix is shortened until pairs
at the similarity limit share one with the target recall. Candidates are then
compared exactly on their shingle sets. Copies of a text are compared once.

Texts that merely share boilerplate can chain up into one large group. Where a
group outgrows a task, its texts get full-length labels in as many tries as the
recall needs, and only texts that share one of those are compared. Texts that
are all alike share nearly every label; such a group is compared as a whole, in
tiles, if that reads fewer words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm.components import connected_components
from churnlake.llm.textbytes import WORD_BYTES, Words, mix, per_text, power_sums, slices, split_words, utf8
from churnlake.workspace import job_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 12
LABEL_LENGTH = 8
RECALL = 0.995
#: A task compares texts of about this many words, and this many texts, with each other.
TILE_WORDS, TILE_TEXTS = 500_000, 2_000

#: Tries needed for the target recall when texts must share all labels of one.
FULL_TREES = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**LABEL_LENGTH))

_SEEDS = mix(np.arange(1, FULL_TREES * LABEL_LENGTH + SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest label prefix that similar pairs share in at least one trie with the target recall."""
    length = LABEL_LENGTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of five words, and each text's range of them; a shorter text is one shingle."""
    counts = np.diff(words.bounds)
    end = np.repeat(words.bounds[1:], counts)
    at = np.arange(len(words.key))
    total = np.zeros(len(words.key), np.uint64)
    padded = np.concatenate([words.key, np.zeros(SHINGLE_WORDS, np.uint64)])
    for j in range(SHINGLE_WORDS):
        total += np.where(at + j < end, padded[j : j + len(at)] * _SEEDS[j], np.uint64(0))
    whole = (at + SHINGLE_WORDS <= end) | (at == np.repeat(words.bounds[:-1], counts))
    kept = np.concatenate([[0], np.cumsum(whole)])
    return mix(total[whole]), kept[words.bounds]


def text_keys(words: Words) -> np.ndarray:
    """One key for each text's sequence of words."""
    sums, inverses = power_sums(words.key)
    return mix((sums[words.bounds[1:]] - sums[words.bounds[:-1]]) * inverses[words.bounds[:-1]])


def _row_key(key: str, text: str) -> Column:
    """Names a document by its id and text, as an id may be missing or given to several texts."""
    return F.xxhash64(F.col(key), F.col(text))


def _sketch(documents: DataFrame, key: str, text: str, trees: int, depth: int) -> DataFrame:
    """Per document its row key, text key, number of words and one hashed label prefix per trie."""
    names = ["row", "id", "text_key", "n_words", *[f"p{t}" for t in range(trees)]]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                words = split_words(*utf8(batch.column(2).slice(a, b - a)), WORD_BYTES)
                runs, bounds = shingles(words)
                columns = [text_keys(words).view(np.int64), np.diff(words.bounds)]
                for tree in range(trees):
                    prefix = np.full(b - a, tree, np.uint64)
                    for level in range(depth):
                        seed = _SEEDS[SHINGLE_WORDS + tree * LABEL_LENGTH + level]
                        least = per_text((runs * seed) >> np.uint64(32), bounds, np.minimum)
                        prefix = mix(prefix * np.uint64(31) + least)
                    columns.append(prefix.view(np.int64))
                empty = columns[1] == 0
                rest = [pa.array(c, pa.int64(), mask=empty) for c in columns]
                yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns[:2]), *rest], names)

    rows = documents.select(_row_key(key, text).alias("row"), F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(label, ", ".join(f"{n} long" for n in names))


def _common_shingles(sets: list[np.ndarray], rows: int) -> np.ndarray:
    """Sizes of the intersections of the first ``rows`` sets with all sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((rows, len(sets)), np.float32)
    width = 2048
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + width, width))
    for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - part * width] = 1
        common += held[:rows] @ held.T
    return common


def _compare(
    keys: np.ndarray, sets: list[np.ndarray], first: np.ndarray, same: bool, earlier: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text in a tile, and the smallest key it is linked with, directly or through others.

    Texts that agree in a column of ``earlier`` are compared elsewhere.
    """
    order = np.argsort(~first, kind="stable")
    rows = int(first.sum())
    sizes = np.array([len(sets[i]) for i in order], np.float32)
    common = _common_shingles([sets[i] for i in order], rows)
    linked = common >= SIMILARITY * (sizes[:rows, None] + sizes - common) - 1e-3
    for label in earlier[order].T:
        linked &= label[:rows, None] != label
    if same:
        np.fill_diagonal(linked, False)
    else:
        linked[:, :rows] = False
    links = np.zeros(len(keys), np.int64)
    links[order[:rows]] = linked.sum(axis=1)
    if not same:
        links[order[rows:]] = linked[:, rows:].sum(axis=0)
    root = keys[order].copy()
    a, b = np.nonzero(linked)
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            break
    out = np.empty_like(root)
    out[order] = root
    return links, out


def _compare_tiles(table: pa.Table) -> pa.Table:
    """Exact comparison of all tiles in a table of (text_key, group, low, high, block, earlier, text)."""
    texts = table.column("text").combine_chunks()
    sets: list[np.ndarray] = []
    found: list[np.ndarray] = []
    for a, b in slices(texts):
        words = split_words(*utf8(texts.slice(a, b - a)), WORD_BYTES)
        runs, bounds = shingles(words)
        found.append(text_keys(words).view(np.int64))
        sets += [np.unique(runs[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)]
    keys = table.column("text_key").to_numpy()
    group, low, high, block = (table.column(c).to_numpy() for c in ("group", "low", "high", "block"))
    earlier = table.column("earlier").combine_chunks()
    label_at, labels = earlier.offsets.to_numpy(), earlier.values.to_numpy()
    # repeated rows count once
    rows = np.flatnonzero(np.concatenate(found) == keys)
    order = rows[np.lexsort((keys[rows], high[rows], low[rows], group[rows]))]
    tile = np.column_stack([group[order], low[order], high[order]])
    new = np.any(np.diff(tile, axis=0) != 0, axis=1) | False
    once = np.concatenate([[True], new | (np.diff(keys[order]) != 0)]) if len(order) else np.zeros(0, bool)
    cuts = np.cumsum(np.concatenate([[0], new]))[once] if len(order) else np.zeros(0, int)
    order = order[once]
    out = [(np.zeros(0, np.int64),) * 3]
    for part in np.split(order, np.flatnonzero(np.diff(cuts)) + 1):
        if len(part) > 1:
            same = bool(low[part[0]] == high[part[0]])
            known = labels[label_at[part][:, None] + np.arange(label_at[part[0] + 1] - label_at[part[0]])]
            links, root = _compare(keys[part], [sets[i] for i in part], block[part] == low[part[0]], same, known)
            out.append((keys[part], root, links))
    columns = [pa.array(np.concatenate(c)) for c in zip(*out, strict=True)]
    return pa.table(columns, ["text_key", "root", "links"])


def _size() -> list[Column]:
    """The words of a group, and the blocks it is cut into so that two of them fit one task."""
    blocks = F.ceil(F.greatest(F.sum("n_words") / TILE_WORDS, F.count("*") / TILE_TEXTS))
    return [F.sum("n_words").alias("words"), blocks.alias("blocks")]


def _branches(members: DataFrame, folder: str) -> DataFrame:
    """Texts of large groups by the full labels they share, for groups in which that takes less reading.

    ``members`` has the texts of those groups with the size of each group. A
    result row is a text in one branch of a trie; ``earlier`` holds its labels in
    the tries before, by which pairs that meet in several branches count once.
    """
    labels = F.array(*[f"p{t}" for t in range(FULL_TREES)]).alias("labels")
    sketch = _sketch(members, "text_key", "text", FULL_TREES, LABEL_LENGTH).select(F.col("id").alias("text_key"), labels)
    once = members.drop("text").dropDuplicates(["text_key"])
    sketch.dropDuplicates(["text_key"]).join(once, "text_key").write.parquet(f"{folder}/labels")
    members = members.sparkSession.read.parquet(f"{folder}/labels")

    leaves = members.select("group", "text_key", "n_words", F.posexplode("labels").alias("tree", "label"))
    leaves = leaves.groupBy("group", "tree", "label").agg(*_size(), F.count("*").alias("n"), F.bit_xor(F.xxhash64("text_key")).alias("texts"))
    # of branches with the same texts the first one is enough
    leaves = leaves.where("n > 1").groupBy("group", "texts", "n", "words", "blocks").agg(F.min(F.struct("tree", "label")).alias("at"))
    leaves.select("group", "at.*", "words", "blocks").write.parquet(f"{folder}/branches")
    leaves = members.sparkSession.read.parquet(f"{folder}/branches")
    whole = members.groupBy("group").agg(F.first(F.col("words") * F.col("blocks")).alias("whole"))
    cost = whole.join(leaves.groupBy("group").agg(F.sum(F.col("words") * F.col("blocks")).alias("cost")), "group", "left")
    cheaper = cost.where(F.coalesce("cost", F.lit(0)) < F.col("whole")).select("group")

    placed = members.select("group", "text_key", "labels", F.posexplode("labels").alias("tree", "label"))
    placed = placed.join(leaves.select("group", "tree", "label", "blocks"), ["group", "tree", "label"])
    # a group without any branch has no links; it stays in the list, without a text
    placed = cheaper.join(placed, "group", "left")
    return placed.select(
        "text_key",
        F.xxhash64("group", "tree", "label").alias("branch"),
        "blocks",
        F.slice("labels", F.lit(1), F.col("tree")).alias("earlier"),
        "group",
    )


def similar_texts(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document the class of similar texts it belongs to.

    Two texts are linked when the sets of their five-word shingles have a
    Jaccard similarity of 0.8 or more. ``class_id`` is the smallest document id
    among all texts connected by links, ``n_links`` the number of different
    texts linked with this one, and ``n_copies`` the number of documents whose
    words are the same, this one included. A text without words (or null) is in
    a class of its own. Repeated rows count as copies. An id may be missing or given to several
    texts; a class without any id has a null ``class_id``. Text keys have 64 bits.
    """
    return _classes(documents, key, text).select(F.col("id").alias(key), "class_id", "n_links", "n_copies")


def _classes(documents: DataFrame, key: str, text: str) -> DataFrame:
    """What ``similar_texts`` returns, with each document's row key and the ``root`` its class has in common."""
    spark = documents.sparkSession
    root = job_root(spark, "similar_texts")
    _sketch(documents, key, text, TREES, prefix_length()).write.parquet(f"{root}/sketch")
    sketch = spark.read.parquet(f"{root}/sketch")
    prefixes = [f"p{t}" for t in range(TREES)]
    texts = sketch.where("text_key is not null").groupBy("text_key")
    texts = texts.agg(F.min("id").alias("id"), F.min("row").alias("row"), F.count("*").alias("n_copies"), *[F.min(c).alias(c) for c in ["n_words", *prefixes]])
    texts.write.parquet(f"{root}/texts")
    texts = spark.read.parquet(f"{root}/texts")

    labels = texts.select("text_key", F.explode(F.array(*prefixes)).alias("prefix"))
    branches = labels.groupBy("prefix").agg(F.min("text_key").alias("b"), F.max("text_key").alias("last")).where("b < last")
    edges = labels.join(branches, "prefix").select(F.col("text_key").alias("a"), "b")
    groups = connected_components(edges, f"{root}/candidates").toDF("text_key", "group")

    members = texts.select("text_key", "row", "n_words").join(groups, "text_key")
    members = members.join(members.groupBy("group").agg(*_size()), "group")
    # the one time that all texts move; candidates are few beside them, but too many to broadcast
    bodies = documents.select(_row_key(key, text).alias("row"), F.col(text).alias("text"))
    bodies.join(members.hint("merge"), "row").drop("row").write.parquet(f"{root}/members")
    members = spark.read.parquet(f"{root}/members")
    tiles = members.select("text_key", "n_words", "text", "group", "blocks", F.array().cast("array<long>").alias("earlier"))
    large = members.where("blocks > 1")
    if not large.isEmpty():
        _branches(large, root).write.parquet(f"{root}/split")
        split = spark.read.parquet(f"{root}/split")
        tiles = tiles.join(split.select("group").distinct(), "group", "left_anti").select(*tiles.columns)
        split = split.select("text_key", F.col("branch").alias("group"), "blocks", "earlier")
        tiles = tiles.union(members.select("text_key", "n_words", "text").join(split, "text_key"))
    bundles = tiles.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0] // TILE_WORDS + 1
    tiles = tiles.withColumn("block", F.pmod("text_key", "blocks"))
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = tiles.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    # small groups share a task, a tile of a large group has its own
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(bundles))).otherwise(F.xxhash64("group", "low", "high"))
    tiles = tiles.select("text_key", "group", "low", "high", "block", "earlier", "text", task.alias("task"))
    compared = tiles.groupBy("task").applyInArrow(_compare_tiles, "text_key long, root long, links long")
    compared.write.parquet(f"{root}/compared")
    compared = spark.read.parquet(f"{root}/compared")

    classes = connected_components(compared.select(F.col("text_key").alias("a"), F.col("root").alias("b")), f"{root}/classes")
    links = compared.groupBy("text_key").agg(F.sum("links").alias("n_links"))
    named = texts.select("text_key", "id", "n_copies").join(classes.toDF("text_key", "root"), "text_key", "left")
    named = named.join(links, "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    first = named.groupBy("root").agg(F.min("id").alias("class_id"))
    named = named.join(first, "root").select("text_key", "root", "class_id", "n_links", "n_copies")
    return sketch.select("row", "id", "text_key").join(named, "text_key", "left").select(
        "row",
        "id",
        F.coalesce("root", "row").alias("root"),
        F.when(F.col("text_key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )


def one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class of similar texts, the one with the smallest id; columns are unchanged.

    Different texts with the same id, or without one, are different documents.
    """
    first = _classes(documents, key, text).where(F.col("id").eqNullSafe(F.col("class_id")))
    kept = first.groupBy("root").agg(F.min("row").alias("_row")).select("_row")
    # packed, as a document may have a column of any name
    rows = documents.select(_row_key(key, text).alias("_row"), F.struct(*documents.columns).alias("document"))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select("document.*")
