"""Mixing document sources to target weights by systematic sampling.

Every source gets a target amount of words; a document's expected number of
copies is its source's target divided by its source's size.  Documents of a
source stand in one fixed order, their expected copies are summed along it, one
random offset is added, and a document is emitted once for every integer that
its stretch of the running sum crosses.  The order goes by size, so short and
long documents are drawn in proportion and the words taken differ from the
target by about one long document at most.

The running sum is never computed in one task: documents are counted per
``(source, size, cell)``, the counts are summed, and only the position inside a
cell comes from a window.  A source with a third of all rows, or a third of all
rows with one size, spreads over ``CELLS`` cells.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinledger.llm.tables import WORD_PATTERN, named, read

CELLS = 256


def word_count(text: str = "text") -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Target words of each source from its size: ``(source, source_size, target)``.

    Sources in code point order, null last, weigh ``weights``, repeating.  They
    share the total size by weight; no target passes ``most`` times its
    source's size, and what is cut off is shared by weight among the others.
    With the caps in order of cap per weight, the sources that reach theirs are
    a prefix, so the common level follows from running sums.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_per_weight", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(place) - 1) % len(weights) + 1).cast("int"))
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("cap_per_weight"),
                                          F.struct(F.row_number().over(by_cap), "level"))).over(whole)["level"])
        .select("source", "source_size",
                F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0,
                seed: int = 17, carry: list[str] | None = None) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id, text, source``.  The result has one row per input
    row: ``doc`` (the input row, or only its columns ``carry``, as a struct, so its
    names cannot clash), ``size``, ``source_size``, ``target``, ``copies``.  ``copies`` is at
    most ``most`` rounded up.  Null texts have size 0; null is a source of its
    own; documents of a source without words are never taken; an empty table
    gives an empty mix.  Repeated rows are separate documents.  The same input
    and seed give the same mix.
    """
    offset = random.Random(seed).random()
    sized = docs.select(F.struct(*[named(c) for c in carry or docs.columns]).alias("doc"),
                        docs["source"].alias("source"), word_count("text").alias("size"),
                        F.xxhash64(docs["doc_id"], docs["text"]).alias("mark")) \
        .withColumn("cell", F.pmod("mark", F.lit(CELLS)))
    cells = sized.groupBy("source", "size", "cell").agg(F.count(F.lit(1)).alias("n"))
    sizes = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(
        sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
        weights, most)
    smaller = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source", "size").orderBy("cell") \
        .rowsBetween(Window.unboundedPreceding, -1)
    size_start = sizes.select(F.col("source").alias("s1"), F.col("size").alias("z1"),
                              F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("before_size"))
    cell_start = cells.select(F.col("source").alias("s2"), F.col("size").alias("z2"),
                              F.col("cell").alias("c2"),
                              F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_cell"))
    starts = (
        cell_start.join(size_start, F.col("s2").eqNullSafe(F.col("s1")) & (F.col("z2") == F.col("z1")))
        .join(targets, F.col("s2").eqNullSafe(F.col("source")))
        .select("s2", "z2", "c2", "source_size", "target",
                (F.col("before_size") + F.col("before_cell")).alias("before")))
    in_cell = Window.partitionBy("source", "size", "cell").orderBy("mark")
    placed = sized.withColumn("place", F.row_number().over(in_cell)).join(
        starts, F.col("source").eqNullSafe(F.col("s2")) & (F.col("size") == F.col("z2"))
        & (F.col("cell") == F.col("c2")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    last = F.col("before") + F.col("place")
    return placed.select(
        "doc", "size", "source_size", F.col("target").cast("double").alias("target"),
        (F.floor(last * rate + offset) - F.floor((last - 1) * rate + offset)).alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document: doc_id, size, source_size, target, taken."""
    return mix_sources(read(spark, folder, "documents"), carry=["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document once per copy taken, with its columns as they were."""
    taken = mix_sources(docs).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))) \
        .select("doc.*")
