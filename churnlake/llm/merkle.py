"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

The rows of each group, in order, are the leaves of a tree in which every node is the
hash of up to eight children; the groups' roots are the leaves of one last tree. Trees
are cut into aligned blocks of three levels. A block is stored in van Emde Boas
layout: its upper half comes first, then each subtree below it, both laid out in the
same way. Every subtree is therefore contiguous at any scale, and a node's place
follows from arithmetic alone, for building and for looking up siblings. The roots of a
level's blocks are the leaves of the next level, until one node is left.

Blocks are built and read in separate tasks. A tree may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.workspace import job_root

FANOUT = 8
#: Levels of hashing in one block, which has up to 8 ** 3 leaves.
HEIGHT = 3

_DIGEST = 32
_BLOCK = "tree long, block long, left int, levels int, sizes array<int>, nodes binary"
_STEPS = "array<struct<before:string,after:string>>"


def tree_size(depth: int) -> int:
    """Number of nodes of a full tree with ``depth`` rows of nodes."""
    return (FANOUT**depth - 1) // (FANOUT - 1)


@lru_cache(maxsize=64)
def addresses(depth: int, row: int) -> np.ndarray:
    """Where the nodes of a row (0 is the root) lie in the layout of a full tree with ``depth`` rows of nodes."""
    if depth == 1:
        return np.zeros(1, np.int64)
    upper = depth // 2
    if row < upper:
        return addresses(upper, row)
    lower = depth - upper
    subtree = tree_size(upper) + np.arange(FANOUT**upper) * tree_size(lower)
    return (subtree[:, None] + addresses(lower, row - upper)).ravel()


def _hash(digests: bytes) -> bytes:
    """The parent of nodes whose digests follow each other; hashes are taken over hexadecimal text."""
    return sha256(digests.hex().encode()).digest()


@dataclass
class Block:
    """An aligned subtree: its levels of hashing, the nodes in each row from the leaves up, and the digests as laid out."""

    levels: int
    sizes: list[int]
    nodes: np.ndarray

    @classmethod
    def build(cls, leaves: np.ndarray, levels: int) -> Block:
        """Hash ``leaves`` (a row of bytes each) upwards ``levels`` times."""
        block = cls(levels, [len(leaves)], np.zeros((tree_size(levels + 1), _DIGEST), np.uint8))
        block.nodes[block._places(0)] = leaves
        for level in range(levels):
            below = block.row(level)
            parents = [_hash(below[i : i + FANOUT].tobytes()) for i in range(0, len(below), FANOUT)]
            block.sizes.append(len(parents))
            block.nodes[block._places(level + 1)] = np.frombuffer(b"".join(parents), np.uint8).reshape(-1, _DIGEST)
        return block

    def _places(self, level: int) -> np.ndarray:
        return addresses(self.levels + 1, self.levels - level)[: self.sizes[level]]

    def row(self, level: int) -> np.ndarray:
        return self.nodes[self._places(level)]

    @property
    def root(self) -> bytes:
        return self.nodes[0].tobytes()

    def steps(self) -> list[list[tuple[str, str]]]:
        """For every leaf the way to the root: at each level the siblings before and after the node, as text."""
        above: list[list[tuple[str, str]]] = [[]]
        for level in reversed(range(self.levels)):
            text = self.row(level).tobytes().hex()
            width, run = 2 * _DIGEST, 2 * _DIGEST * FANOUT
            here = []
            for i in range(self.sizes[level]):
                at, start = i * width, i // FANOUT * run
                here.append([(text[start:at], text[at + width : start + run]), *above[i // FANOUT]])
            above = here
        return above


def fold(digest: str, steps: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and the siblings on its way up."""
    for before, after in steps:
        digest = sha256(f"{before}{digest}{after}".encode()).hexdigest()
    return digest


def field(value: Column) -> Column:
    """A value as it goes into a row's digest: its length in bytes, a colon and the value, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values, in order."""
    return F.sha2(F.concat(*map(field, values)), 256)


def _levels(size: Column) -> Column:
    """Levels of hashing from ``size`` nodes to one."""
    levels, reach = F.lit(0), 1
    for _ in range(20):  # 8 ** 20 is beyond a 64-bit count
        levels, reach = levels + (size > reach).cast("int"), reach * FANOUT
        if reach > 1 << 62:
            break
    return levels


def _build(nodes: DataFrame) -> DataFrame:
    """Blocks over nodes given as (``tree``, ``place``, ``left``, ``digest``); ``left`` counts the levels up to the tree's root.

    A block's root is its first node, and a node of the next level.
    """

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("place").to_numpy())
        digests = bytes.fromhex("".join(table.column("digest").to_pylist()))
        leaves = np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST)[order]
        block = Block.build(leaves, min(HEIGHT, table.column("left")[0].as_py()))
        return pa.table(
            {
                "tree": pa.array([key[0].as_py()], pa.int64()),
                "block": pa.array([key[1].as_py()], pa.int64()),
                "left": pa.array([table.column("left")[0].as_py() - block.levels], pa.int32()),
                "levels": pa.array([block.levels], pa.int32()),
                "sizes": pa.array([block.sizes], pa.list_(pa.int32())),
                "nodes": pa.array([block.nodes.tobytes()], pa.binary()),
            }
        )

    return nodes.groupBy("tree", F.shiftright("place", 3 * HEIGHT).alias("block")).applyInArrow(build, _BLOCK)


class _Forest:
    """Trees over any number of nodes, stored as levels of blocks below ``folder``."""

    def __init__(self, nodes: DataFrame, folder: str):
        self.spark: SparkSession = nodes.sparkSession
        self.levels: list[DataFrame] = []
        while True:
            path = f"{folder}/{len(self.levels)}"
            _build(nodes).write.parquet(path)
            blocks = self.spark.read.schema(_BLOCK).parquet(path)
            self.levels.append(blocks)
            nodes = blocks.select("tree", F.col("block").alias("place"), "left", F.lower(F.hex(F.substring("nodes", 1, _DIGEST))).alias("digest"))
            if not blocks.where("block > 0").take(1):
                self.roots = nodes.select("tree", "digest")
                return

    def steps_to_leaf_blocks(self, above: DataFrame) -> DataFrame:
        """For each block of leaves the way up from its root, given that of every tree's root as (``tree``, ``up``)."""
        above = above.select("tree", F.lit(0).cast("long").alias("block"), "up")
        for blocks in reversed(self.levels[1:]):
            above = blocks.join(above, ["tree", "block"]).mapInArrow(_walk_down, f"tree long, block long, up {_STEPS}")
        return above


def _walk_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way up from every leaf of each block, through the block and beyond it."""
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    for batch in batches:
        for row in batch.to_pylist():
            beyond = [(s["before"], s["after"]) for s in row["up"]]
            found = _stored(row).steps()
            ways = [[{"before": b, "after": a} for b, a in [*way, *beyond]] for way in found]
            places = np.arange(len(found)) + (row["block"] << 3 * HEIGHT)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), row["tree"])), pa.array(places), pa.array(ways, kind)], ["tree", "block", "up"])


def _stored(row: dict) -> Block:
    return Block(row["levels"], row["sizes"], np.frombuffer(row["nodes"], np.uint8).reshape(-1, _DIGEST))


def _in_order(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """Add ``tree``, the number of the row's group, ``place`` in it, and ``left``, the levels up to the group's root."""
    spark, schema = rows.sparkSession, rows.schema
    rows.write.parquet(f"{folder}/digests")  # else each text is read and hashed again to find the ranges
    rows = spark.read.schema(schema).parquet(f"{folder}/digests")
    parts = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # the id names the partition and counts the rows in it; written down, it can't change any more
    parts.withColumn("_at", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    rows = spark.read.parquet(f"{folder}/ordered").withColumn("_part", F.shiftright("_at", 33))
    spans = rows.groupBy(group, "_part").agg(F.min("_at").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy(group)
    before = F.sum("n").over(own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select(
        F.col(group).alias("_group"),
        F.col("_part").alias("_span"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        _levels(F.sum("n").over(own)).alias("left"),
    )
    # one row per group and range of rows; the groups are few, or the ranges are
    numbers = spans.select("_group").distinct().withColumn("tree", F.row_number().over(Window.orderBy("_group")).cast("long") - 1)
    spans = spans.join(numbers.toDF("_name", "tree"), F.col("_group").eqNullSafe(F.col("_name"))).drop("_name")
    found = rows.join(spans, rows[group].eqNullSafe(spans["_group"]) & (rows["_part"] == spans["_span"]))
    return found.withColumn("place", F.col("_at") + F.col("shift")).drop("_at", "_part", "_group", "_span", "shift")


def manifest(rows: DataFrame, key: str = "doc_id", group: str = "lang") -> DataFrame:
    """Build the manifest of ``rows`` and check each row against it.

    ``rows`` holds ``key``, ``group``, ``leaf`` (the row's digest, see
    :func:`leaf_digest`) and ``now``, the digest of the row as it is found today, or
    null if it is the same. Leaves of a group ascend by ``key``, then by digest; repeated rows are
    leaves of their own, a null key comes first. Groups ascend bytewise, null first.

    Returns ``key``, ``leaf``, ``subroot`` of the group, ``root``, ``proof_sha256`` (the hash of
    all siblings on the way to the root), ``folded_root`` (the root that follows from
    ``now`` and those siblings) and ``verified``, whether it is the root. No rows give an empty result.
    """
    spark = rows.sparkSession
    folder = job_root(spark, "manifest")
    rows = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), "leaf", "now")
    placed = _in_order(rows, "group", ["key", "leaf", "now"], f"{folder}/rows").drop("group")
    trees = _Forest(placed.select("tree", "place", "left", F.col("leaf").alias("digest")), f"{folder}/groups")
    subroots = trees.roots.select("tree", F.col("digest").alias("subroot"))

    size = F.count("*").over(Window.partitionBy(F.lit(0)))
    heads = trees.roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), _levels(size).alias("left"), "digest")
    top = _Forest(heads, f"{folder}/top")
    start = top.roots.select("tree", F.expr(f"cast(array() as {_STEPS})").alias("up"))
    up = top.steps_to_leaf_blocks(start)
    up = top.levels[0].join(up, ["tree", "block"]).mapInArrow(_walk_down, f"tree long, block long, up {_STEPS}")
    up = trees.steps_to_leaf_blocks(up.select(F.col("block").alias("tree"), "up"))

    # the rows of a block, bounded in number, meet the block
    members = placed.select("tree", F.shiftright("place", 3 * HEIGHT).alias("block"), F.struct("place", "key", "leaf", "now").alias("row"))
    members = members.groupBy("tree", "block").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    blocks = trees.levels[0].join(up, ["tree", "block"]).join(members, ["tree", "block"])
    kind = rows.schema["key"].dataType.simpleString()
    checked = blocks.select("tree", "levels", "sizes", "nodes", "up", "rows").mapInArrow(
        _check, f"tree long, key {kind}, leaf string, proof_sha256 string, folded_root string"
    )
    found = top.roots.first()
    root = F.lit(found and found.digest).cast("string")
    return checked.join(subroots, "tree").select(
        F.col("key").alias(key),
        "leaf",
        "subroot",
        root.alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's proof, and the root that its present digest leads to."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            block = _stored({c: row.column(c)[0].as_py() for c in ("levels", "sizes", "nodes")})
            beyond = [(s["before"], s["after"]) for s in row.column("up")[0].as_py()]
            rows = row.column("rows").flatten()
            leaf, now = rows.field("leaf"), rows.field("now")
            proofs, roots = [], []
            for way, was, found in zip(block.steps(), leaf.to_pylist(), now.to_pylist(), strict=True):
                way += beyond
                proofs.append(sha256("".join(b + a for b, a in way).encode()).hexdigest())
                roots.append(fold(found or was, way))
            columns = [pa.array(np.full(len(rows), row.column("tree")[0].as_py())), rows.field("key"), leaf, pa.array(proofs), pa.array(roots)]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "key", "leaf", "proof_sha256", "folded_root"])
