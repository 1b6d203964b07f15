"""A Merkle tree over a dataset: one digest for all rows, and a proof for each row.

The rows of a group are the leaves of that group's tree, in order; the roots of
the groups are the leaves of one tree above them.  ``FANOUT`` neighbours make a
parent.

Trees are built in aligned blocks of ``FANOUT ** BLOCK_LEVELS`` leaves, each by
one task, whatever the size of a group.  A builder appends every node to the
block's log when it is complete, children before parents.  Where a node lies in
the log follows from the sizes of the subtrees before it, so the siblings that
a proof needs are read from their places and nothing is searched.  The roots of
the blocks are the leaves of the next tier.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinledger.llm.tables import named, read, schema_of
from coinledger.session import new_run_dir

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT ** BLOCK_LEVELS
STEPS = "array<struct<left:string,right:string>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*values: Column) -> Column:
    """One digest of several values: ``-`` for null, else the UTF-8 length, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def levels_above(leaves: int) -> int:
    """Levels over the leaves of a tree until one node is left, at most those of a block."""
    return next((h for h in range(BLOCK_LEVELS) if FANOUT ** h >= leaves), BLOCK_LEVELS)


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a block in the order in which they are complete."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        open_runs[level].append(node)
        if level < levels and len(open_runs[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        node = sha256("".join(open_runs[level]).encode()).hexdigest()
        open_runs[level].clear()
        add(node, level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if open_runs[level]:
            close(level)
    return log


def log_places(level: int, leaves: int, levels: int) -> np.ndarray:
    """Places of a level's nodes in the log of a block with so many leaves.

    Before a node come all nodes over the leaves up to its last one that are no
    higher than it, and those higher ones that end before its first leaf.
    """
    width = FANOUT ** level
    first = np.arange(0, leaves, width)
    end = np.minimum(first + width, leaves)
    lower = sum(-(-end // FANOUT ** h) for h in range(level + 1))
    higher = sum((first // FANOUT ** h for h in range(level + 1, levels + 1)), np.zeros_like(first))
    return lower + higher - 1


def steps_up(log: list[str], leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """For every leaf, its siblings on each side, level by level up to the block's root."""
    paths: list[list[tuple[str, str]]] = [[]]
    for level in reversed(range(levels)):
        nodes = [log[place] for place in log_places(level, leaves, levels)]
        paths = [[("".join(nodes[k - k % FANOUT:k]), "".join(nodes[k + 1:k - k % FANOUT + FANOUT])),
                  *paths[k // FANOUT]] for k in range(len(nodes))]
    return paths


@dataclass(frozen=True)
class Manifest:
    """Written logs of the groups' trees, tier by tier, of the tree above them, and the root."""

    groups: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def _numbered(leaves: DataFrame, path: str) -> DataFrame:
    """Leaves ``(tree, position, leaf, item)`` with ``place`` in their tree and its size ``n``.

    A range shuffle sorts all trees at once; the place follows from the row's
    number in its part and the sizes of the parts before, so no task sees a
    whole tree.
    """
    keys = ["tree", "position", "leaf"]
    (leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = leaves.sparkSession.read.parquet(path).withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size")).select(
        "tree", "part", "first", F.sum("size").over(tree).alias("n"),
        F.coalesce(F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("before"))
    return rows.join(parts, ["tree", "part"]).select(
        "tree", (F.col("row") - F.col("first") + F.col("before")).alias("place"), "n", "leaf", "item")


def _build(leaves: DataFrame, run: str) -> list[DataFrame]:
    """Logs of all trees, a tier of blocks at a time, until every tree is one block."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [completion_log(members.values.field("leaf").to_pylist(), levels_above(n.as_py()))
                    for members, n in zip(batch.column("members"), batch.column("n"), strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(logs, pa.list_(pa.string()))],
                                  [*batch.schema.names, "log"])

    nodes = _numbered(leaves, f"{run}/leaves")
    tiers: list[DataFrame] = []
    while True:
        blocks = nodes.groupBy("tree", "n", F.floor(F.col("place") / BLOCK).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", "leaf", "item"))).alias("members"))
        blocks.mapInArrow(grow, schema_of(blocks, blocks.columns, "log array<string>")).write.parquet(f"{run}/tier-{len(tiers)}")
        tiers.append(leaves.sparkSession.read.parquet(f"{run}/tier-{len(tiers)}"))
        if (tiers[-1].agg(F.max("n")).first()[0] or 0) <= BLOCK:
            return tiers
        nodes = tiers[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"),
                                 F.element_at("log", -1).alias("leaf"), F.lit(None).cast("int").alias("item"))


def build_manifest(leaves: DataFrame, group: str, order: str, carry: list[str]) -> Manifest:
    """The trees over ``leaves``, which needs ``leaf`` and the columns named.

    The leaves of a group stand in ascending ``order``, nulls first and equal
    ones by digest; the groups stand in the order of their UTF-8 bytes, null
    first.  Repeated rows are leaves of their own.  An empty table has no root.
    ``carry`` names columns that proofs return.
    """
    run = new_run_dir(leaves.sparkSession, "manifest")
    group_key = F.coalesce(F.concat(F.lit("="), named(group).cast("string")), F.lit(""))
    groups = _build(leaves.select(group_key.alias("tree"), named(order).alias("position"), named("leaf").alias("leaf"),
                                  F.struct(*[named(c) for c in carry]).alias("item")), f"{run}/groups")
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("position"),
                                 F.element_at("log", -1).alias("leaf"), F.struct("tree").alias("item"))
    top = _build(subroots, f"{run}/top")
    last = top[-1].select(F.element_at("log", -1)).first()
    return Manifest(groups, top, last[0] if last else None)


def _steps(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``item``, ``leaf``, ``steps`` and ``subroot`` of the lowest tier's leaves.

    ``above`` holds for every ``tree`` the steps from its root onwards.
    """
    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = batch.slice(row, 1)
                members = block.column("members")[0].values
                upper = [(s["left"], s["right"]) for s in block.column("steps")[0].as_py()]
                count = len(members)
                own = steps_up(block.column("log")[0].as_py(), count, levels_above(block.column("n")[0].as_py()))
                flat = [step for path in own for step in (*path, *upper)]
                ends = np.cumsum([0, *(len(path) + len(upper) for path in own)]).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in flat], pa.string()) for k in (0, 1)],
                                                   ["left", "right"])
                same = np.zeros(count, np.int32)
                yield pa.record_batch(
                    [block.column("tree").take(pa.array(same)), members.field("place"), members.field("leaf"),
                     members.field("item"), block.column("subroot").take(pa.array(same)),
                     pa.ListArray.from_arrays(ends, pairs)],
                    ["tree", "place", "leaf", "item", "subroot", "steps"])

    climbed = above.withColumn("place", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        blocks = tier.withColumnRenamed("block", "place").join(
            climbed.select("tree", "place", "steps", "subroot"), ["tree", "place"])
        item = tier.schema["members"].dataType.elementType["item"]
        climbed = blocks.select("tree", "n", "members", "log", "steps", "subroot").mapInArrow(
            climb, StructType([*StructType.fromDDL("tree string, place long, leaf string"), item,
                               *StructType.fromDDL(f"subroot string, steps {STEPS}")]))
    return climbed


def proofs(manifest: Manifest) -> DataFrame:
    """The proof of every leaf: ``doc``, ``leaf``, ``subroot``, ``root`` and ``steps``.

    ``doc`` holds the carried columns.  A step has the digests of the siblings
    on the ``left`` and on the ``right``, each side joined; the steps lead from
    the leaf over its group's root to the root.
    """
    spark = manifest.top[0].sparkSession
    above = spark.range(1).select(F.lit("").alias("tree"), F.array().cast(STEPS).alias("steps"),
                                  F.lit("").alias("subroot"))
    trees = _steps(manifest.top, above).select("item.tree", "steps", F.col("leaf").alias("subroot"))
    return _steps(manifest.groups, trees).select(
        F.col("item").alias("doc"), "leaf", "subroot", F.lit(manifest.root).alias("root"), "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, checked against copies of which a third lost their capitals."""
    docs = read(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", digest(*map(F.col, [*fields, "text"])).alias("leaf"),
                         F.when(altered, digest(*map(F.col, fields), F.translate("text", UPPER, LOWER))).alias("other"))
    found = proofs(build_manifest(leaves, "lang", "doc_id", ["doc_id", "other"]))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    root = folded(F.coalesce("doc.other", "leaf"), F.col("steps"))
    return found.select("doc.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
