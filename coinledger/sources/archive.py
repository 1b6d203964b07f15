"""The raw snapshot archive: one JSON document per coin and day.

Snapshots are archived as rows of the store's attempt log
(``CoinStore.archived``), one row per ``<coin>_<yyyy-MM-dd>.json`` document, so
the archive never turns into billions of tiny files.  Folders of individual
``<coin>_<date>.json`` files, as older tooling writes them, are read with
:func:`read_archive_files`; the coin and date come from the file name, never
from the body, which is kept as text without validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.functions.dates import parse_date_text
from coinledger.sources.snapshots import distinct_attempts

# <coin>_<date>.json, the coin being everything before the last underscore.
FILE_NAME_PATTERN = r"^(.*)_([^_]*)\.json$"


def from_file_names(files: DataFrame, name_col: str = "file_name",
                    body_col: str = "body") -> DataFrame:
    """Rows of archived documents with coin and date parsed from the file name.

    Documents whose name holds no valid date are left out.
    """
    name = F.col(name_col)
    coin = F.regexp_extract(name, FILE_NAME_PATTERN, 1)
    day = F.regexp_extract(name, FILE_NAME_PATTERN, 2)
    out = files.withColumn("coin", coin).withColumn("date", parse_date_text(day)) \
        .withColumn("json", F.col(body_col))
    return out.where(name.rlike(FILE_NAME_PATTERN) & F.col("date").isNotNull())


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of ``<coin>_<date>.json`` files: coin, date, json (one row per file)."""
    files = (spark.read.option("wholetext", True).option("pathGlobFilter", "*.json")
             .option("recursiveFileLookup", True).text(path)
             .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")))
    return from_file_names(files).select("coin", "date", "json")


def scan_snapshot_files(snapshots: DataFrame) -> DataFrame:
    """Status-200 snapshots read back as archived documents named ``<coin>_<day>.json``.

    One row per ``fetch_id``: fetch_id, coin, date, json.  Bodies are not validated.
    """
    named = (distinct_attempts(snapshots).where(F.col("status") == 200)
             .select("fetch_id", F.concat(F.col("coin"), F.lit("_"), F.col("day"),
                                          F.lit(".json")).alias("file_name"), "body"))
    return from_file_names(named).select("fetch_id", "coin", "date", "json")
