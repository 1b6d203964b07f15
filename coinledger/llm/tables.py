"""Stored text tables and the few column rules that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A word is a run of bytes other than the space and the control characters tab to
# carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(doc_id: str = "doc_id") -> Column:
    """crc32 of the id written as text, modulo 5; the fold 0 is held out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for rows that no model may learn from (null ids are never held out)."""
    return F.coalesce(id_remainder(doc_id) == 0, F.lit(False))


def named(name: str) -> Column:
    """A column by its exact name, whatever characters the name has."""
    return F.col("`" + name.replace("`", "``") + "`")


def schema_of(frame: DataFrame, names: list[str], more: str) -> StructType:
    """Schema of a task's output: columns of ``frame`` as they are, then new ones written as SQL."""
    return StructType([frame.schema[name] for name in names] + StructType.fromDDL(more).fields)
