"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

All vectors are projected on many random directions.  Along one direction two
similar unit vectors differ by a normal value with their distance as its
deviation, so a window around a query catches a true partner with a known
probability.  A pair that falls into each other's window on enough directions is
verified by its exact cosine.  How many are enough follows from the recall asked
for at the similarity threshold itself; nearer pairs collide more often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.llm.components import connected_components
from coinledger.llm.tables import read
from coinledger.llm.vectors import matrix, usable
from coinledger.session import new_run_dir


def least_collisions(projections: int, window: float, most_missed: float) -> int:
    """Largest count that a pair at the threshold reaches but for ``most_missed`` of all cases.

    ``window`` is in units of the pair's distance.
    """
    p = math.erf(window / math.sqrt(2))
    below = 0.0
    for count in range(projections + 1):
        below += math.comb(projections, count) * p**count * (1 - p) ** (projections - count)
        if below > most_missed:
            return count
    return projections


def linked_pairs(left: np.ndarray, right: np.ndarray, similarity: float, projections: int = 32,
                 window: float = 2.0, most_missed: float = 1e-9, seed: int = 5) -> np.ndarray:
    """Which rows of two matrices of unit vectors have a cosine of at least ``similarity``."""
    distance = math.sqrt(2 - 2 * similarity) + 1e-9
    directions = np.random.default_rng(seed).standard_normal((left.shape[1], projections))
    a, b = ((x @ directions).astype(np.float32) for x in (left, right))
    order = np.argsort(b[:, 0], kind="stable")
    counts = np.zeros((len(a), len(b)), np.uint8)
    for k in range(projections):
        counts += np.abs(a[:, k, None] - b[order, k]) <= np.float32(window * distance)
    i, j = np.nonzero(counts >= least_collisions(projections, window, most_missed))
    linked = np.zeros(counts.shape, bool)
    for at in range(0, len(i), 100_000):  # bounds the vectors gathered at once
        p, q = i[at:at + 100_000], order[j[at:at + 100_000]]
        linked[p, q] = np.einsum("ij,ij->i", left[p], right[q]) >= similarity
    return linked


def link_vectors(vectors: DataFrame, similarity: float = 0.93, block_rows: int = 1024) -> DataFrame:
    """Every vector's direct links and component: ``vec_id, n_links, component_id, kept``.

    ``vectors`` needs ``vec_id, embedding, label``; other columns are ignored.
    Only vectors of one label and length are compared; null labels compare with
    nothing.  Vectors that are null, empty, zero or hold null or non-finite
    components have no links and are their own component.  Equal vectors are
    compared once and counted as often as they occur.  Rows that share an id are
    taken as one vector of the graph, but each gets its row and its own count.
    Rows without an id have no links, a null component, and are kept.

    Distinct vectors of a label are packed into blocks, and each pair of blocks
    is compared in one step.  It sends on counts and a spanning forest of its
    links, never the links themselves.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "near-vectors")
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding")) \
        .where(length > 0).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    (known.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
     .select("*", F.size("embedding").alias("dims"), F.monotonically_increasing_id().alias("node"))
     .write.parquet(f"{run}/distinct"))
    distinct = spark.read.parquet(f"{run}/distinct")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple, list[int]] = {}
            for row, key in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                groups.setdefault(key, []).append(row)
            for (label, dims), rows in groups.items():
                for at in range(0, len(rows), block_rows):
                    part = batch.take(pa.array(rows[at:at + block_rows]))
                    yield pa.record_batch(
                        [pa.array([label], batch.column(0).type), pa.array([dims], pa.int32()), pa.array([part.column(2)[0].as_py()]),
                         pa.array([part.column(2).to_numpy().astype("<i8").tobytes()]),
                         pa.array([part.column(3).to_numpy().astype("<i8").tobytes()]),
                         pa.array([matrix(part.column(4)).astype("<f8").tobytes()])],
                        ["label", "dims", "block", "nodes", "n", "numbers"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, own, other, *packed in zip(*batch.columns, strict=True):
                nodes, other_nodes = (np.frombuffer(x.as_py(), "<i8") for x in packed[:2])
                n, other_n = (np.frombuffer(x.as_py(), "<i8") for x in packed[2:4])
                left, right = (np.frombuffer(x.as_py(), "<f8").reshape(-1, dims.as_py()) for x in packed[4:])
                left, right = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right))
                linked = linked_pairs(left, right, similarity)
                same = own.as_py() == other.as_py()
                if same:
                    np.fill_diagonal(linked, False)
                ids = np.concatenate([nodes, other_nodes])
                counts = np.concatenate([linked @ other_n, np.zeros(len(right), np.int64) if same
                                         else n @ linked])
                found = np.flatnonzero(np.concatenate([linked.any(axis=1), linked.any(axis=0)]))
                roots = forest(linked, ids)
                yield pa.record_batch([pa.array(ids[found]), pa.array(roots[found]), pa.array(counts[found])],
                                      ["node", "root", "links"])

    blocks = distinct.select("label", "dims", "node", "n", "embedding").mapInArrow(
        pack, f"label {distinct.schema['label'].dataType.simpleString()}, dims int, block long, "
              "nodes binary, n binary, numbers binary")
    others = blocks.select("label", "dims", *[F.col(c).alias(f"other_{c}") for c in
                                              ("block", "nodes", "n", "numbers")])
    (blocks.join(others, ["label", "dims"]).where("block <= other_block")
     .select("dims", "block", "other_block", "nodes", "other_nodes", "n", "other_n", "numbers", "other_numbers")
     .mapInArrow(compare, "node long, root long, links long").write.parquet(f"{run}/links"))
    links = spark.read.parquet(f"{run}/links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    # Copies of a vector link to their first id, so ids of components are ids of vectors.
    firsts = distinct.select("node", "first_id")
    between = (links.where("node <> root").select("node", "root").distinct().join(firsts, "node")
               .join(firsts.select(F.col("node").alias("root"), F.col("first_id").alias("root_id")), "root")
               .select("first_id", "root_id"))
    members = known.join(distinct.select("label", "embedding", "node", "first_id", "n"), ["label", "embedding"]) \
        .join(counts, "node", "left").select(
            "vec_id", "first_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    members.write.parquet(f"{run}/members")
    members = spark.read.parquet(f"{run}/members")
    components = connected_components(spark, between.unionByName(
        members.where("vec_id <> first_id").select(F.col("vec_id").alias("first_id"),
                                                   F.col("first_id").alias("root_id"))))
    rest = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.coalesce(F.col("label").isNotNull() & usable("embedding")
                                     & (F.when(usable("embedding"), length) > 0), F.lit(False)).alias("used")) \
        .where(F.col("vec_id").isNull() | ~F.col("used")).select("vec_id", F.lit(0).cast("long").alias("n_links"))
    return members.select("vec_id", "n_links").unionByName(rest).join(
        components.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
            "vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def forest(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For rows and then columns of a link matrix, the smallest id that its links reach."""
    rows, columns = ids[:linked.shape[0]].copy(), ids[linked.shape[0]:].copy()
    i, j = np.nonzero(linked)
    while True:
        before = rows.copy(), columns.copy()
        for at, near in ((columns, rows), (rows, columns)):
            np.minimum.at(near, i if near is rows else j, at[j if near is rows else i])
        # The same vector may stand in a row and in a column.
        if len(rows) == len(columns) and (ids[:len(rows)] == ids[len(rows):]).all():
            rows = columns = np.minimum(rows, columns)
            rows, columns = rows.copy(), columns.copy()
        if (before[0] == rows).all() and (before[1] == columns).all():
            return np.concatenate([rows, columns])


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links at a cosine of 0.93 among all embeddings of a label."""
    return link_vectors(read(spark, folder, "embeddings"))
