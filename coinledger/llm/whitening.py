"""Whitening of embeddings: uncorrelated components of variance one.

Copies of a vector are grouped first.  The covariance is fitted to the distinct
vectors, each weighing one or as much as it has copies; every task centres its
vectors and adds one matrix product to the sum.  Each distinct vector is
whitened once and joined back to its rows.

Vectors hold whole numbers, so means and deviations are exact before anything is
rounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.llm.tables import named, read
from coinledger.llm.vectors import matrix, usable
from coinledger.session import new_run_dir

LEAST_SHARE = 1e-9  # components with less of the total variance are rounding errors
FREQUENT = 500  # a vector is frequent if more than one in so many rows has it


def _summed(table: DataFrame, partial, kind: str, size: int) -> np.ndarray:
    """The sum over all batches of the arrays that ``partial`` makes of them.

    Each task adds up its batches; the sums of the tasks are added by place.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = partial(matrix(batch.column(0)), batch.column(1).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    sums = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for row in table.mapInArrow(add, f"place long, part {kind}").groupBy("place").agg(F.sum("part")).collect():
        sums[row[0]] = row[1]
    return sums


def moments(table: DataFrame, dims: int, kind: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, weighted sums and covariance of ``table``'s first column, weighted by its second.

    The covariance is a sum of products of centred vectors, divided by the total weight.
    """
    n = table.agg(F.sum(table.columns[1])).first()[0]
    sums = _summed(table, lambda x, w: w @ x, kind, dims)

    def product(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = (x * n - sums) / n
        return (centred * w[:, None]).T @ centred

    return n, sums, _summed(table, product, "double", dims * dims).reshape(dims, dims) / n


def whiten_vectors(rows: DataFrame, vector: str, carry: list[str], components: int = 16,
                   count_copies: bool = False) -> DataFrame:
    """The whitened components of every row's vector.

    ``vector`` names a column of arrays of whole numbers, all of one length and
    without nulls; rows whose vector is null or empty are left out.  With
    ``count_copies`` a vector weighs as much as it has rows, else one.  One row
    per input row and component, repeated rows included: ``doc`` (a struct of the
    columns ``carry``), ``component`` from 1 by falling variance, ``whitened``,
    ``explained`` (its share of all variance), ``n`` (the total weight),
    ``deviation`` (the sum over dimensions of ``(n * x - sum) ** 2``, null if it
    does not fit a long) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity, at most).  There are at most as many
    components as directions in which the vectors differ: none for an empty
    table or a single distinct vector.
    """
    spark = rows.sparkSession
    run = new_run_dir(spark, "whitening")
    key = F.unhex(F.sha2(F.array_join("x", ","), 256))
    listed = rows.select(F.struct(*[named(c) for c in carry]).alias("doc"), named(vector).alias("x")).where("size(x) > 0")
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    listed.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).select(
        "x", weight.alias("weight"), "copies", key.alias("key")).write.parquet(f"{run}/distinct")
    distinct = spark.read.parquet(f"{run}/distinct")
    shape = distinct.agg(F.min(F.size("x")), F.max(F.size("x")), F.sum("copies")).first()
    if shape[0] != shape[1]:
        raise ValueError(f"vectors of {shape[0]} to {shape[1]} numbers; all need the same length")
    dims, n_rows = shape[0] or 0, shape[2] or 0
    n, sums, covariance = moments(distinct.select("x", "weight"), dims, "long") if dims else (0, None, np.zeros((0, 0)))
    variances, directions = np.linalg.eigh(covariance) if dims else (np.zeros(0), np.zeros((0, 0)))
    total = float(np.trace(covariance))
    order = [k for k in np.argsort(variances)[::-1][:components] if variances[k] > LEAST_SHARE * total]
    project = directions[:, order] / np.sqrt(variances[order])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            scaled = matrix(batch.column("x")) * n - sums
            fits = (scaled.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            whitened = (scaled / n) @ project
            ends = np.arange(0, whitened.size + 1, len(order), dtype=np.int32)
            yield pa.record_batch(
                [pa.ListArray.from_arrays(ends, whitened.ravel()), batch.column("weight"), batch.column("key"),
                 batch.column("copies"), pa.array((scaled ** 2).sum(axis=1), mask=~fits)],
                ["whitened", "weight", "key", "copies", "deviation"])

    schema = "whitened array<double>, weight long, key binary, copies long, deviation long"
    if order:
        distinct.mapInArrow(whiten, schema).write.parquet(f"{run}/whitened")
        vectors = spark.read.parquet(f"{run}/whitened")
        after = moments(vectors.select("whitened", "weight"), len(order), "double")[2]
        error = float(np.abs(after - np.eye(len(order))).max())
    else:
        vectors, error = spark.createDataFrame([], schema), 0.0

    # At most FREQUENT vectors have so many copies: they go to every task, and their rows stay where they are.
    keyed = listed.select("doc", key.alias("key"))
    vectors = vectors.select("key", "whitened", "deviation", (F.col("copies") * FREQUENT > n_rows).alias("frequent"))
    frequent = F.broadcast(vectors.where("frequent"))
    joined = keyed.join(frequent, "key").unionByName(
        keyed.join(frequent.select("key"), "key", "left_anti").join(vectors.where("NOT frequent"), "key"))
    shares = F.array(*[F.lit(float(variances[k] / total)) for k in order]).cast("array<double>")
    return joined.select("doc", F.posexplode("whitened").alias("place", "whitened"), "deviation").select(
        "doc", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding, rounded down to a 64th, in 16 whitened components."""
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = read(spark, folder, "embeddings").where(usable("embedding")).select("vec_id", grid.alias("x"))
    return whiten_vectors(rows, "x", ["vec_id"]).select(
        "doc.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
