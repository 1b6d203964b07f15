"""The stored tables of one deployment: a log of attempts and tables by month.

Every fetch attempt is written once, to the log, with what its validation
found.  The raw archive, the quarantine and the changes of the daily table are
views of that log.  The daily table is read as its months with newer logged
snapshots in their place, so an upsert costs one small file whatever the size
of the months it touches; :meth:`CoinStore.fold` writes the merged months when
enough changes have gathered.

Nothing that is stored is overwritten or removed.  A write makes a new folder,
which counts once it is complete; of two folders for the same month or batch
the newer one counts.  A job that stops half-way therefore leaves the tables as
they were, and running it again gives the same result.  One writer per store is
assumed.  Folders that are no longer read can be removed by the storage's own
rules for old files.

A stored row is replaced only by a newer version (``fetched_at``, then
``fetch_id``), so replays and late deliveries are harmless.  Rows without a
version, loaded by older runs, are replaced by any snapshot.
"""

from __future__ import annotations

import re
import uuid
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.plans.requests import archive_file_name
from coinledger.sources.copies import keep_first, to_every_task_if_small, with_place
from coinledger.sources.snapshots import ACCEPTED_OUTCOMES, REJECT_REASONS, newest_first

ATTEMPTS_STORED = ("fetch_id BIGINT, request_id BIGINT, coin STRING, day STRING, fetched_at TIMESTAMP, "
                   "status INT, body STRING, date DATE, outcome STRING, price DOUBLE, loads BOOLEAN")
DAILY_STORED = ("coin STRING, date DATE, price DOUBLE, json STRING, fetched_at TIMESTAMP, "
                "fetch_id BIGINT, year INT, month INT")
MONTHS_STORED = "coin STRING, min_price DOUBLE, max_price DOUBLE, year INT, month INT"
VERSION = ["fetched_at", "fetch_id"]
CODEC = "zstd"  # bodies repeat most of their text, which the default codec leaves twice as large

Month = tuple[int, int]


def columns_of(schema: str) -> list[str]:
    return [field.split(" ")[0] for field in schema.split(", ")]


def with_month_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumn("year", F.year(date_col)).withColumn("month", F.month(date_col))


def month_filter(months: list[Month]) -> Column:
    """Predicate on ``year`` and ``month`` selecting the given pairs."""
    keys = sorted({int(y) * 100 + int(m) for y, m in months})
    return (F.col("year") * 100 + F.col("month")).isin(keys)


def day_filter(months: list[Month]) -> Column:
    """Plain ranges of ``date`` that cover the given months, which a Parquet scan can skip by."""
    runs: list[list[int]] = []
    for number in sorted({int(y) * 12 + int(m) - 1 for y, m in months}):
        if runs and number == runs[-1][1]:
            runs[-1][1] = number + 1
        else:
            runs.append([number, number + 1])
    days = [[F.lit(date(n // 12, n % 12 + 1, 1)) for n in run] for run in runs]
    return reduce(or_, [(F.col("date") >= first) & (F.col("date") < end) for first, end in days], F.lit(False))


def months_of(rows: DataFrame) -> list[Month]:
    """Distinct (year, month) of ``rows``: calendar metadata, a few hundred values at most."""
    return [(r["year"], r["month"]) for r in rows.select("year", "month").distinct().collect()
            if r["year"] is not None]


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has ended, in the order of their names."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker) or []
    return sorted(status.getPath().getParent().toString() for status in found)


class MonthTable:
    """A Parquet table by ``year`` and ``month``, of which each write makes a new version.

    A write holds whole months.  Months that no write has come from the read-only
    ``base`` table, so opening a store on existing tables copies nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.base: DataFrame | None = None

    def _versions(self) -> list[str]:
        return complete_folders(self.spark, f"{self.path}/version=*")

    def newest_version(self) -> int:
        """Number of the newest complete write, 0 before the first."""
        versions = self._versions()
        return int(re.search(r"version=(\d+)", versions[-1])[1]) if versions else 0

    def month_folders(self) -> dict[Month, str]:
        """The folder of each month that was written here, from the directory listing alone."""
        complete = set(self._versions())
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version=*/year=*/month=*")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = {}
        for path in sorted(status.getPath().toString() for status in found):
            version, year, month = re.fullmatch(r"(.*)/year=(\d+)/month=(\d+)", path).groups()
            if version in complete:
                folders[int(year), int(month)] = path
        return folders

    def stored(self, months: list[Month] | None = None) -> DataFrame:
        """The rows of the table or of some months, with the place of each row where files have one."""
        folders = self.month_folders()
        chosen = [path for month, path in folders.items() if months is None or month in months]
        columns = columns_of(self.schema)
        rows = self.spark.createDataFrame([], self.schema)
        if chosen:
            rows = with_place(self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*chosen))
        if self.base is None or (months is not None and set(months) <= set(folders)):
            return rows
        base = self.base.where(~month_filter(list(folders))) if folders else self.base
        if months is not None:
            base = base.where(month_filter(months))
            base = base.where(day_filter(months)) if "date" in columns else base
        if not chosen:
            return base
        both = [c for c in rows.columns if c in base.columns]
        return rows.select(both).unionByName(base.select(both))

    def read(self, months: list[Month] | None = None) -> DataFrame:
        return self.stored(months).select(*columns_of(self.schema))

    def write(self, content: DataFrame, version: int | None = None) -> None:
        """Make ``content`` the whole content of the months it covers; other months keep their files."""
        number = self.newest_version() + 1 if version is None else version
        (content.select(*columns_of(self.schema)).write.option("compression", CODEC).partitionBy("year", "month")
         .parquet(f"{self.path}/version={number:09d}-{uuid.uuid4().hex[:8]}"))


class BatchLog:
    """Rows kept in one folder per batch; a repeated name replaces its batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def batches(self) -> dict[str, tuple[int, str]]:
        """Number and folder of the newest complete write of each batch."""
        newest = {}
        for path in complete_folders(self.spark, f"{self.path}/*"):
            number, name = re.fullmatch(r"(\d+)-[0-9a-f]{8}-(.*)", path.rsplit("/", 1)[1]).groups()
            newest[name] = int(number), path
        return newest

    def newest(self) -> int:
        return max((number for number, _ in self.batches().values()), default=0)

    def append(self, rows: DataFrame, name: str) -> DataFrame:
        """Write a batch and return it read back."""
        path = f"{self.path}/{self.newest() + 1:09d}-{uuid.uuid4().hex[:8]}-{name}"
        rows.select(*columns_of(self.schema)).write.option("compression", CODEC).parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self, after: int = 0) -> DataFrame | None:
        """Rows of the batches numbered above ``after`` with their place, None without such batches."""
        paths = [path for number, path in self.batches().values() if number > after]
        return with_place(self.spark.read.schema(self.schema).parquet(*paths)) if paths else None


class DailyTable(MonthTable):
    """The daily table: its months, and the logged snapshots that they do not hold yet."""

    def __init__(self, spark: SparkSession, path: str, log: BatchLog):
        super().__init__(spark, path, DAILY_STORED)
        self.log = log

    def changes(self) -> DataFrame | None:
        """Priced snapshots to load from batches that no month holds yet, None if there are none."""
        # A version has the number of the last batch in it.
        attempts = self.log.read(after=self.newest_version())
        if attempts is None:
            return None
        return with_month_parts(attempts.where("loads AND outcome = 'ok'")).withColumnRenamed("body", "json") \
            .drop("request_id", "day", "status", "outcome", "loads")

    def read(self, months: list[Month] | None = None, payload: bool = True) -> DataFrame:
        """The newest version of each coin and day, of all months or some.

        Without ``payload`` the column ``json`` is left out.
        """
        columns = [c for c in columns_of(self.schema) if payload or c != "json"]
        stored, changes = self.stored(months), self.changes()
        if changes is None:
            return stored.select(*columns)
        if months is not None:
            changes = changes.where(month_filter(months)).where(day_filter(months))
        places = [c for c in changes.columns if payload and c not in columns and c in stored.columns]
        both = (stored.select(*columns, *places, F.lit(1).alias("_age"))
                .unionByName(changes.select(*columns, *places, F.lit(0).alias("_age"))))
        return keep_first(both, ["coin", "date"], [*newest_first(), F.col("_age")], [*VERSION, "_age"]).drop("_age")


def versioned(daily: DataFrame) -> DataFrame:
    """A daily table in stored form: version columns (null when unknown), months and places."""
    out = with_place(daily)
    for name, kind in zip(VERSION, ("timestamp", "long"), strict=True):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(kind))
    return with_month_parts(out)


def monthly_extremes(daily: DataFrame) -> DataFrame:
    return (daily.groupBy("coin", "year", "month")
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price")))


class CoinStore:
    """The attempt log, the daily table and the monthly table of one deployment."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = BatchLog(spark, f"{self.root}/attempts", ATTEMPTS_STORED)
        self.daily = DailyTable(spark, f"{self.root}/daily", self.log)
        self.months = MonthTable(spark, f"{self.root}/months", MONTHS_STORED)

    # -- opening existing tables ---------------------------------------------------------
    def load_daily(self, daily: DataFrame) -> None:
        """Use an existing daily table (coin, date, price, json) as the base of the daily table."""
        self.daily.base = versioned(daily)

    def load_months(self, months: DataFrame) -> None:
        """Use an existing monthly table as the base of the monthly table."""
        self.months.base = months.select("coin", "min_price", "max_price", "year", "month")

    # -- writing -------------------------------------------------------------------------
    def add_attempts(self, classified: DataFrame, name: str | None = None, loading: DataFrame | bool = True,
                     refresh_months: bool = True) -> DataFrame:
        """Log a batch of classified attempts: the only write of their bodies until the next fold.

        ``loading`` tells whether priced attempts enter the daily table: all,
        none, or those of the ``request_id`` that it lists.  With
        ``refresh_months`` the extremes of every coin and month that they touch
        are computed anew.  A repeated ``name`` replaces that batch.  Returns the
        batch read back.
        """
        if isinstance(loading, bool):
            attempts = classified.withColumn("loads", F.lit(loading))
        else:
            runs = to_every_task_if_small(loading.select("request_id").distinct().withColumn("loads", F.lit(True)))
            attempts = classified.join(runs, "request_id", "left").withColumn("loads", F.col("loads").isNotNull())
        batch = self.log.append(attempts, name or uuid.uuid4().hex)
        if refresh_months and loading is not False:
            self.refresh_months(with_month_parts(batch.where("loads AND outcome = 'ok'"))
                                .select("coin", "year", "month").distinct())
        return batch

    def refresh_months(self, touched: DataFrame, all_coins: bool = False) -> None:
        """Recompute the extremes of the touched (coin, year, month), or of all coins in their months."""
        months = months_of(touched)
        if not months:
            return
        prices = self.daily.read(months, payload=False)
        stored = self.months.read(months)
        if not all_coins:
            prices = prices.join(touched, ["coin", "year", "month"], "left_semi")
            stored = stored.join(touched, ["coin", "year", "month"], "left_anti")
        else:
            stored = stored.join(prices.select("coin", "year", "month").distinct(), ["coin", "year", "month"], "left_anti")
        self.months.write(stored.unionByName(monthly_extremes(prices)).hint("rebalance", "year", "month"))

    def fold(self) -> None:
        """Write the months that logged changes touch, merged with them; later reads find them there."""
        changes = self.daily.changes()
        months = months_of(changes) if changes is not None else []
        if months:
            self.daily.write(self.daily.read(months), self.log.newest())

    def write_day_files(self, rows: DataFrame, day: str) -> None:
        """Write one file per coin with its body of ``day``, replacing that day's files."""
        (rows.select("coin", "body").repartition("coin").write.mode("overwrite")
         .partitionBy("coin").text(f"{self.root}/files/date={day}"))

    # -- views of the log ----------------------------------------------------------------
    def attempts(self, outcomes: tuple[str, ...]) -> DataFrame:
        """Logged attempts with one of the given outcomes, with their place."""
        logged = self.log.read()
        if logged is None:
            logged = self.spark.createDataFrame([], ATTEMPTS_STORED)
        return logged.where(F.col("outcome").isin(*outcomes))

    def archived(self, day=None) -> DataFrame:
        """The newest accepted body of each coin and day as a named document: the raw archive."""
        accepted = self.attempts(ACCEPTED_OUTCOMES)
        if day is not None:
            accepted = accepted.where(F.col("date") == F.lit(day).cast("date"))
        return keep_first(accepted, ["coin", "date"], newest_first(), VERSION).select(
            "coin", "date", archive_file_name("coin", "date").alias("file_name"), "fetch_id", "fetched_at", "body")

    def read_quarantine(self, reasons: tuple[str, ...] = REJECT_REASONS) -> DataFrame:
        """Rejected attempts with their reason, one row per ``fetch_id``."""
        return self.attempts(reasons).select("fetch_id", "coin", "day", "status", F.col("outcome").alias("reason")) \
            .dropDuplicates(["fetch_id"])
