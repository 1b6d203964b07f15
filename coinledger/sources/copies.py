"""Keeping the first row of each key without moving the payloads.

Snapshot bodies take several kilobytes a row, keys and versions a few bytes.
So the rows to leave out are found on the narrow columns alone and named by
their file and their place in it; the wide rows are read where they are and
skip those places.  That needs the list of places in every task, so its size is
checked first.  A long list is packed, 64 neighbouring rows of a file to a
number.  If it is still too long, or the rows do not come from files, they are
ranked in a shuffle of the whole rows instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["_file", "_row"]
MOST_SENT = 200_000  # rows of a table that is sent to every task


def with_place(rows: DataFrame) -> DataFrame:
    """Add the file and row number of rows read from Parquet; other rows stay as they are."""
    if "_metadata" not in rows._jdf.queryExecution().analyzed().metadataOutput().mkString():
        return rows
    return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def to_every_task_if_small(rows: DataFrame, most: int = MOST_SENT) -> DataFrame:
    """``rows`` marked for a broadcast if there are at most ``most`` of them."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def mark_places(rows: DataFrame, places: DataFrame, most: int = MOST_SENT) -> DataFrame | None:
    """``rows`` with ``_listed``, whether ``places`` has their place, without a shuffle of them.

    ``places`` repeats none.  None if they are too many to send to every task.
    """
    if places.limit(most + 1).count() <= most:
        listed = F.broadcast(places.select(*PLACE, F.lit(True).alias("_listed")))
        return rows.join(listed, PLACE, "left").withColumn("_listed", F.col("_listed").isNotNull())
    block, bit = F.expr("_row DIV 64").alias("_block"), "CAST(_row % 64 AS INT)"
    packed = places.groupBy("_file", block).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits"))
    if packed.limit(most + 1).count() > most:
        return None
    return (rows.select("*", block).join(F.broadcast(packed), ["_file", "_block"], "left")
            .withColumn("_listed", F.expr(f"_bits IS NOT NULL AND getbit(_bits, {bit}) = 1")).drop("_block", "_bits"))


def keep_first(rows: DataFrame, keys: list[str], order: Sequence[Column] = (), needs: Sequence[str] = (),
               most: int = MOST_SENT) -> DataFrame:
    """The first row of each key by ``order``, which reads the columns ``needs``.

    ``rows`` may have the places of :func:`with_place`, which are left out of
    the result.  Rows that are equal in key and order must be copies.
    """
    others = [c for c in rows.columns if c not in PLACE]
    if len(others) < len(rows.columns):
        ranks = Window.partitionBy(*keys).orderBy(*order, *PLACE)
        surplus = (rows.select(*dict.fromkeys([*keys, *needs, *PLACE])).withColumn("_rank", F.row_number().over(ranks))
                   .where("_rank > 1").select(*PLACE))
        marked = mark_places(rows, surplus, most)
        if marked is not None:
            return marked.where("NOT _listed").select(*others)
    ranks = Window.partitionBy(*keys).orderBy(*(order or [F.lit(1)]))
    return rows.select(*others).withColumn("_rank", F.row_number().over(ranks)).where("_rank = 1").drop("_rank")
