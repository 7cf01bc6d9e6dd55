"""A Merkle manifest of a corpus: one digest that vouches for every document, and short proofs.

Every document is a leaf. The leaves of a group, in order, form a binary hash tree, and the groups'
roots form another. Trees are cut into aligned blocks of eleven levels. A block is one task's work
and one row of the manifest; the roots of a tree's blocks are the leaves of its next tier, and so on.
Inside a block the nodes lie in van Emde Boas order: a tree is stored as its upper half followed by
its lower subtrees, each laid out alike, so that a path from root to leaf touches few pages whatever
their size. ``address`` finds any node by arithmetic alone.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.batches import map_rows
from orderlens.sources.store import new_table_path, write_parquet

# Levels of edges in a full block: it has up to 2 ** 11 leaves and 128 KB of digests.
BLOCK_HEIGHT = 11
DIGEST = 32
STEP = "array<struct<before: string, after: string>>"


def field_digest(*columns: str | Column) -> Column:
    """The hash of some fields: ``-`` for null, else the value's length in bytes, ``:`` and itself."""

    def part(c):
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def address(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` at a depth lie in a tree with levels 0 (the root) to ``height``."""
    levels = height + 1
    place = np.zeros_like(index)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        # Below the upper half: pass it, and the lower subtrees to the left of the node's own.
        levels, depth = levels - top, depth - top
        place = place + (2**top - 1) + (index >> depth) * (2**levels - 1)
        index = index & (2**depth - 1)
    return place


def build_block(leaves: list[str], height: int) -> np.ndarray:
    """Digests of a block's nodes in van Emde Boas order; places without a node stay zero."""
    nodes = np.zeros((2 ** (height + 1) - 1, DIGEST), "u1")
    level = leaves
    for depth in range(height, -1, -1):
        places = address(height, depth, np.arange(len(level)))
        nodes[places] = np.frombuffer(bytes.fromhex("".join(level)), "u1").reshape(-1, DIGEST)
        level = [hashlib.sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    return nodes


def siblings(nodes: np.ndarray, height: int, leaves: int) -> np.ndarray:
    """For each leaf and level, from below, the other node under the same parent as hex text; an
    empty text where there is none."""
    found = np.zeros((leaves, height), f"S{2 * DIGEST}")
    place, count = np.arange(leaves), leaves
    for step in range(height):
        other = place ^ 1
        there = other < count
        digests = nodes[address(height, height - step, other[there])]
        found[there, step] = np.frombuffer(digests.tobytes().hex().encode(), found.dtype)
        place, count = place >> 1, (count + 1) // 2
    return found


def _texts(values: np.ndarray) -> pa.Array:
    """Byte strings as an Arrow string column."""
    ends = np.concatenate([[0], np.cumsum(np.char.str_len(values))]).astype("i4")
    joined = b"".join(values.tolist())
    return pa.StringArray.from_buffers(len(values), pa.py_buffer(ends), pa.py_buffer(joined))


def _store_nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
    built = [build_block(d, h) for d, h in zip(batch["digests"].to_pylist(), batch["height"].to_pylist())]
    tops = [nodes[0].tobytes().hex() for nodes in built]
    done = batch.drop_columns(["digests"])
    return done.append_column("digest", pa.array(tops, pa.string())).append_column("nodes", pa.array([n.tobytes() for n in built], pa.binary()))


def _read_paths(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The path of each leaf of each block, up to the block's root."""
    starts, steps, before, after = [0], [0], [], []
    for raw, height, leaves in zip(*(batch[c].to_pylist() for c in ("nodes", "height", "leaves"))):
        found = siblings(np.frombuffer(raw, "u1").reshape(-1, DIGEST), height, leaves)
        right = (np.arange(leaves)[:, None] >> np.arange(height)) & 1 == 1
        before.append(np.where(right, found, b"").ravel())
        after.append(np.where(right, b"", found).ravel())
        steps.extend(steps[-1] + height * np.arange(1, leaves + 1))
        starts.append(starts[-1] + leaves)
    each = [_texts(np.concatenate(side) if side else np.zeros(0, "S1")) for side in (before, after)]
    step = pa.StructArray.from_arrays(each, names=["before", "after"])
    paths = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.ListArray.from_arrays(pa.array(steps, pa.int32()), step))
    return batch.drop_columns(["nodes", "height", "leaves"]).append_column("paths", paths)


def number_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``place``, the row's position from 0 in its ``tree`` by ``rank``, then ``digest``.

    Rows are dealt to tasks by ranges, so a tree with most of the rows is sorted by many.
    """
    order = ["tree", "rank", "digest"]
    ranged = leaves.repartitionByRange(int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order)
    ranged = write_parquet(ranged.withColumn("range", F.spark_partition_id()), new_table_path(leaves.sparkSession, "manifest_leaves"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("tree", "range").count().select(
        "tree", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("range", "tree").orderBy("rank", "digest"))
    return ranged.withColumn("n", within).join(starts, ["tree", "range"]).withColumn("place", F.col("start") + F.col("n") - 1).drop("range", "n", "start")


def build_tier(leaves: DataFrame) -> DataFrame:
    """One stored row per block of ``leaves`` (tree, place, digest): its nodes and root digest."""
    sizes = leaves.groupBy("tree").agg(F.max("place").alias("last"))
    # A tree in one block is no higher than its leaves need; blocks of larger trees are all full height.
    one = F.col("last") < 2**BLOCK_HEIGHT
    height = F.when(one, F.length(F.bin("last")) - (F.col("last") == 0).cast("int")).otherwise(BLOCK_HEIGHT)
    entry = F.struct("place", "digest")
    blocks = (
        leaves.groupBy("tree", F.shiftright("place", BLOCK_HEIGHT).alias("block"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .join(sizes, "tree")
        .select("tree", "block", F.size("entries").alias("leaves"), height.cast("int").alias("height"), F.col("entries.digest").alias("digests"))
    )
    schema = "tree string, block long, leaves int, height int, digest string, nodes binary"
    return write_parquet(map_rows(blocks, _store_nodes, schema), new_table_path(leaves.sparkSession, "manifest"))


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """The tiers of all trees over numbered leaves, until each tree has a single root."""
    tiers = [build_tier(leaves)]
    while True:
        # Only the roots of trees with several blocks go on.
        rising = tiers[-1].join(tiers[-1].where("block = 1").select("tree"), "tree", "left_semi")
        if rising.isEmpty():
            return tiers
        tiers.append(build_tier(rising.select("tree", F.col("block").alias("place"), "digest")))


def read_paths(tiers: list[DataFrame]) -> DataFrame:
    """``tree, block, paths, root``: for each block of the lowest tier, the path of each of its
    leaves to the root of their tree, from the stored nodes."""
    schema = f"tree string, block long, digest string, paths array<{STEP}>"
    above = None
    for tier in reversed(tiers):
        found = map_rows(tier.select("tree", "block", "digest", "leaves", "height", "nodes"), _read_paths, schema)
        if above is None:
            above = found.withColumnRenamed("digest", "root")
            continue
        # Blocks that are leaves of the tier above go on along their path there.
        upper = above.select("tree", F.posexplode("paths").alias("i", "onward"), "root", F.col("block").alias("b"))
        upper = upper.select("tree", (F.col("b") * 2**BLOCK_HEIGHT + F.col("i")).alias("block"), "onward", "root")
        joined = found.join(upper, ["tree", "block"], "left")
        whole = F.transform("paths", lambda p: F.concat(p, F.coalesce("onward", F.array().cast(STEP))))
        above = joined.select("tree", "block", whole.alias("paths"), F.coalesce("root", "digest").alias("root"))
    return above


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf if isinstance(leaf, Column) else F.col(leaf), lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def path_digest(path: str | Column) -> Column:
    """The hash of a path's digests, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def add_proofs(leaves: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Build the manifest of ``leaves`` and return them with ``subroot``, ``root`` and ``path``.

    ``digest`` holds each leaf's hash. Leaves of a ``group`` stand by ``order``, those without
    one first, then by digest; so repeated rows each have a place. Groups stand by their text, the
    null one first. ``path`` leads from the leaf by way of its group's ``subroot`` to the ``root``.
    Columns with the three added names are replaced; any others stay. An empty table stays empty.
    """
    spark: SparkSession = leaves.sparkSession
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("+"), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = leaves.select(
        tree.alias("tree"), F.col(f"`{order}`").alias("rank"), F.col(f"`{digest}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    )
    numbered = write_parquet(number_leaves(rows), new_table_path(spark, "manifest_leaves"))
    tiers = build_trees(numbered.select("tree", "place", "digest"))
    tops = reduce(
        DataFrame.unionAll,
        [t.join(t.where("block = 1").select("tree"), "tree", "left_anti").select("tree", "digest") for t in tiers],
    )
    groups = number_leaves(tops.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest"))
    groups = write_parquet(groups, new_table_path(spark, "manifest_leaves"))
    upper = read_paths(build_trees(groups.select("tree", "place", "digest"))).select("block", "root", F.posexplode("paths").alias("i", "onward"))
    upper = upper.select((F.col("block") * 2**BLOCK_HEIGHT + F.col("i")).alias("place"), "root", "onward")
    upper = groups.join(upper, "place").select(F.col("rank").alias("tree"), F.col("root").alias("top"), "onward")
    blocks = numbered.groupBy("tree", F.shiftright("place", BLOCK_HEIGHT).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "row"))).alias("entries")
    )
    return (
        blocks.join(read_paths(tiers), ["tree", "block"])
        .join(upper, "tree")
        .select(F.explode(F.arrays_zip("entries", "paths")).alias("e"), "root", "top", "onward")
        .select("e.entries.row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("e.paths", "onward").alias("path"))
    )
