"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its five-word shingles.  One hash of every shingle
fills the bins of its signature; empty bins borrow from full ones by optimal
densification.  Bands of the signature are buckets, and documents that share a
bucket are candidates.  A bucket does not emit all its pairs: each member is
paired with the bucket's centre, the member that shares most buckets with
others, which in a family of copies is the text they were made from.  Every
candidate is confirmed on the full sets.  Members that their centre does not
confirm are then paired with members of other components that share one of their
rarest shingles, as every similar set must, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinledger.llm.components import connected_components
from coinledger.llm.tables import read
from coinledger.session import new_run_dir

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
BASE = 0x9E3779B97F4A7C15  # odd, so its powers can be inverted modulo 2**64
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


@lru_cache(maxsize=1)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    inverse = pow(BASE, -1, 2**64)
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(length - 1, b, np.uint64))])
                 for b in (BASE, inverse))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads hashes evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; all words as one if there are fewer than five.

    Words are runs of bytes between ASCII white space; A to Z are lower-cased.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = np.frombuffer(b" ".join(words), np.uint8)
    up, down = powers(1 << max(16, len(joined).bit_length()))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * up[:len(joined)])])
    last = min(SHINGLE_WORDS, len(words)) - 1
    first, end = starts[:len(words) - last], ends[last:]
    return np.unique(mixed((sums[end] - sums[first]) * down[first]))


@lru_cache(maxsize=1)
def probes() -> np.ndarray:
    """For each bin, the order in which it asks the others when it is empty."""
    rng = np.random.default_rng(11)
    return np.stack([rng.permutation(BINS) for _ in range(BINS)])


def bands(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of a set's densified signature."""
    bins = (hashes >> np.uint64(57)).astype(np.int64)  # the leading 7 bits: BINS is 128
    full, first = np.unique(bins, return_index=True)
    signature = np.zeros(BINS, np.uint64)
    signature[full] = hashes[first]
    empty = np.ones(BINS, bool)
    empty[full] = False
    if empty.any():
        asked = probes()[empty]
        signature[empty] = signature[asked[np.arange(len(asked)), (~empty)[asked].argmax(axis=1)]]
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature.reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(BASE) + row)
    return keys.astype(np.int64)


def confirmed(pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are at least ``similarity`` percent alike."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, None
        for batch in batches:
            linked = []
            for b, left, right in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if b != last:
                    last, own = b, shingles(right.as_py())
                other = shingles(left.as_py())
                common = len(np.intersect1d(own, other, assume_unique=True))
                linked.append(100 * common >= similarity * (len(own) + len(other) - common))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())],
                                  ["a", "b", "linked"])

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left_text"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right_text"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left_text", "right_text")
            .mapInArrow(compare, "a long, b long, linked boolean"))


def rare_shingles(members: DataFrame, similarity: int) -> DataFrame:
    """The shingles at which a similar set can first agree with each of ``members``.

    Every set is put in one order, rarest shingle first.  If two sets share
    ``k`` shingles, the first of these has at least ``k - 1`` others after it in both, so it
    comes early.  ``remaining`` counts the set's shingles from this one on.
    Shingles of a single member take their place in the order but cannot agree.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield pa.record_batch([*[c.slice(row, 1) for c in batch.columns[:3]],
                                       pa.array([shingles(batch.column(3)[row].as_py())], pa.list_(pa.uint64()))
                                       .view(pa.list_(pa.int64()))],
                                      ["doc_id", "component", "outside", "shingles"])

    sets = members.select("doc_id", "component", "outside", "text").mapInArrow(
        listed, "doc_id long, component long, outside boolean, shingles array<long>")
    each = sets.select("doc_id", "component", "outside", F.size("shingles").cast("long").alias("n"),
                       F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    from_last = Window.partitionBy("doc_id").orderBy(F.desc("holders"), F.desc("shingle"))
    return (each.join(common, "shingle").withColumn("remaining", F.row_number().over(from_last).cast("long"))
            .where(100 * F.col("remaining") >= similarity * F.col("n")).drop("holders"))


def sharing_rare_shingles(rare: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components that may be similar, one of them outside."""
    other = rare.select("shingle", F.col("doc_id").alias("b"), F.col("component").alias("other"),
                        F.col("outside").alias("also"), F.col("n").alias("m"), F.col("remaining").alias("left"))
    enough = (100 + similarity) * F.least("remaining", "left") >= similarity * (F.col("n") + F.col("m"))
    once = ~F.col("also") | (F.col("doc_id") > F.col("b"))
    return (rare.where("outside").join(other, "shingle").where(enough & once & (F.col("component") != F.col("other")))
            .select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b")).distinct())


def link_documents(docs: DataFrame, similarity: int = 75) -> DataFrame:
    """Each document's shingle count and component: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id, text``; other columns are ignored.  Documents link
    when their sets' intersection is at least ``similarity`` percent of their
    union.  ``component_id`` is the smallest id that links reach; ``kept`` marks
    it.  Null texts and texts without words have an empty set and link with
    nothing.  Rows that share an id are one document of the graph.  Rows without
    an id link with nothing, have a null component, and are kept.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-documents")
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, keys = [], [], []
            for text in batch.column(1):
                hashes = shingles(text.as_py())
                sizes.append(len(hashes))
                sets.append(blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                keys.append(bands(hashes) if len(hashes) else [])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                                   pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n", "same", "bands"])

    slim.mapInArrow(sign, "doc_id long, n long, same binary, bands array<long>").write.parquet(f"{run}/signed")
    signed = spark.read.parquet(f"{run}/signed")
    # Documents with equal sets are one candidate, the one with the smallest id.
    sets = signed.where("same IS NOT NULL AND doc_id IS NOT NULL")
    firsts = sets.groupBy("same").agg(F.min_by(F.struct("doc_id", "n", "bands"), "doc_id").alias("d"))
    copies = sets.select("same", "doc_id").join(firsts.select("same", F.col("d.doc_id").alias("b")), "same") \
        .where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")
    buckets = firsts.select("d.doc_id", "d.n", F.explode("d.bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets.join(shared, "bucket").write.parquet(f"{run}/buckets")
    buckets = spark.read.parquet(f"{run}/buckets")
    drawn = buckets.groupBy("doc_id").agg(F.sum("members").alias("drawn"))
    centres = buckets.join(drawn, "doc_id").groupBy("bucket").agg(
        F.max_by("doc_id", F.struct("drawn", -F.col("doc_id"))).alias("centre"))
    starred = buckets.join(centres, "bucket")
    star = starred.where("doc_id <> centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    wanted = buckets.select("doc_id").distinct()
    slim.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).write.parquet(f"{run}/texts")
    texts = spark.read.parquet(f"{run}/texts")
    confirmed(star, texts, similarity).write.parquet(f"{run}/star")
    tested = spark.read.parquet(f"{run}/star")
    linked = tested.where("linked").select("a", "b")
    groups = connected_components(spark, linked)
    # What the centres left open: members of one bucket in different components.  At
    # least one of two such members is outside the bucket's main component.
    placed = buckets.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("component"))
    split = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("bucket").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
    members = placed.join(split.where("parts > 1"), "bucket").groupBy("doc_id", "component").agg(
        F.max(F.col("component") != F.col("main")).alias("outside"))
    rare_shingles(members.join(texts, "doc_id"), similarity).write.parquet(f"{run}/rare")
    rest = sharing_rare_shingles(spark.read.parquet(f"{run}/rare"), similarity)
    rest = rest.join(tested.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti")
    confirmed(rest, texts, similarity).where("linked").select("a", "b").write.parquet(f"{run}/rest")
    components = connected_components(
        spark, linked.unionByName(spark.read.parquet(f"{run}/rest")).unionByName(copies))
    return signed.select("doc_id", F.col("n").alias("n_shingles")).join(
        components.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates at 75 percent among all documents."""
    return link_documents(read(spark, folder, "documents"))
