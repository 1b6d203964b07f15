"""Reading stored tables from a folder of Parquet files.

A table folder holds one ``<name>.parquet`` file or directory per table.  Every
read uses the declared schema, so only the requested columns are decoded and
filters on them reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a table folder, read with its declared schema.

    A payload that repeats a key is still one JSON object, so the session is set
    to parse it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def table_scan(daily: DataFrame, coins: Iterable[str] | None = None,
               from_date=None, to_date=None) -> DataFrame:
    """The stored daily rows, optionally narrowed to coins and an inclusive date range.

    Filters are plain column predicates, so they are pushed into the Parquet
    scan (and prune ``year``/``month`` partitions when the table has them).
    """
    out = daily
    if coins is not None:
        out = out.where(F.col("coin").isin(list(coins)))
    if from_date is not None:
        out = out.where(F.col("date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        out = out.where(F.col("date") <= F.lit(to_date).cast("date"))
    return out.select("coin", "date", "price", "json")
