"""Exact top-k by inner product over blocks of vectors.

Vectors become whole numbers.  Every block is first multiplied by the leading
digit of its components, base ``DIGIT``.  What the rest can add to a score has a
proven bound; a vector is left out only when even that bound leaves it below the
scores of k others.  The vectors that remain are scored again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinledger.llm.tables import read
from coinledger.llm.vectors import matrix, usable

DIGIT = 16


def quantised(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Whole numbers floor(scale * x), exact in double precision."""
    return np.floor(scale * vectors.astype(np.float64))


def best_of(queries: np.ndarray, ids: np.ndarray, block: np.ndarray, block_ids: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, vector index and exact score of every possible member of a query's top k.

    After the leading digits of ``block``, the rest of a component lies in
    [0, DIGIT), so a score can still change by known amounts.
    """
    high = np.floor(block / DIGIT)
    # Whole numbers below 2**24 are exact in single precision; beyond, double is used.
    exact_single = np.abs(queries).max(initial=0) * np.abs(high).max(initial=0) * queries.shape[1] < 2**24
    kind = np.float32 if exact_single else np.float64
    so_far = (queries.astype(kind) @ high.astype(kind).T) * kind(DIGIT)
    least = so_far + (np.minimum(queries, 0).sum(axis=1, keepdims=True) * (DIGIT - 1)).astype(kind)
    most = so_far + (np.maximum(queries, 0).sum(axis=1, keepdims=True) * (DIGIT - 1)).astype(kind)
    own = ids[:, None] == block_ids[None, :]
    least[own] = -np.inf
    if block.shape[0] > k:
        proven = np.partition(least, least.shape[1] - k, axis=1)[:, -k][:, None]
        possible = (most >= proven) & ~own
    else:
        possible = ~own
    q, v = np.nonzero(possible)
    return q, v, np.einsum("ij,ij->i", queries[q], block[v])


def meet(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every group of queries with every block of its ``dims``.

    The blocks of one length are dealt over all tasks, and the few queries are
    copied to each.  The count of tasks is fixed: blocks are small to move but
    long to score, so tasks must not be merged by their size.
    """
    parts = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copied = queries.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = blocks.withColumn("salt", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
    return copied.repartition(parts, "dims", "salt").join(
        dealt.repartition(parts, "dims", "salt"), ["dims", "salt"])


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
               block_rows: int = 4096, query_rows: int = 512) -> DataFrame:
    """Each query's ``k`` highest scores: ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id, embedding``; other columns are ignored.  The score
    is the inner product of the components ``floor(scale * x)``.  A query never
    finds rows with its own id; equal scores go to the smaller id.  Vectors that
    are null, empty or hold null or non-finite components take no part, nor do
    rows without an id.  Vectors of different lengths are not compared.  With
    fewer than ``k`` candidates, all are returned.  Repeated rows are separate
    candidates; a repeated query is answered once, for its first vector.

    Queries meet the vectors in blocks: groups of ``query_rows`` queries are
    joined to groups of ``block_rows`` vectors, and each pair of groups sends on
    at most ``k`` rows a query.
    """
    def grouped(rows: DataFrame, size: int, seed: int) -> DataFrame:
        """Rows packed into lists of at most about ``size``, by length and a hash of the id."""
        known = rows.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
            F.col("vec_id").cast("long").alias("id"), "embedding", F.size("embedding").alias("dims"))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                frame = pd.DataFrame({"dims": batch.column(2).to_numpy(), "row": range(batch.num_rows)})
                for dims, part in frame.groupby("dims"):
                    for at in range(0, len(part), size):
                        chosen = batch.take(pa.array(part["row"].to_numpy()[at:at + size]))
                        yield pa.record_batch(
                            [pa.array([int(dims)], pa.int32()),
                             pa.array([chosen.column(0).to_numpy().astype("<i8").tobytes()]),
                             pa.array([matrix(chosen.column(1)).astype("<f8").tobytes()])],
                            ["dims", "ids", "numbers"])

        return known.mapInArrow(pack, "dims int, ids binary, numbers binary")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, query_ids, query_numbers, ids, numbers in zip(*batch.columns, strict=True):
                q_ids, v_ids = (np.frombuffer(x.as_py(), "<i8") for x in (query_ids, ids))
                q, v = (quantised(np.frombuffer(x.as_py(), "<f8").reshape(-1, dims.as_py()), scale)
                        for x in (query_numbers, numbers))
                at, found, scores = best_of(q, q_ids, v, v_ids, k)
                order = np.lexsort((v_ids[found], -scores, at))
                at, found, scores = at[order], found[order], scores[order]
                place = np.arange(len(at)) - np.searchsorted(at, at)
                keep = place < k
                yield pa.record_batch([pa.array(q_ids[at[keep]]), pa.array(v_ids[found[keep]]),
                                       pa.array(scores[keep].astype(np.int64))],
                                      ["query_id", "vec_id", "score"])

    once = queries.dropDuplicates(["vec_id"]) if queries is not vectors else queries
    left = grouped(once, query_rows, 1).select("dims", F.col("ids").alias("query_ids"),
                                               F.col("numbers").alias("query_numbers"))
    pairs = meet(left, grouped(vectors, block_rows, 2)).select(
        "dims", "query_ids", "query_numbers", "ids", "numbers")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(score, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest scores of every vector whose id is divisible by 50, among all others."""
    vectors = read(spark, folder, "embeddings")
    return top_scores(vectors, vectors.where("vec_id % 50 = 0"), k=5)
