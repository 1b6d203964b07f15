"""Structured Streaming jobs: snapshots arrive as files and keep the tables current.

Each job reads the snapshot files with ``readStream`` and handles every
micro-batch in ``foreachBatch``.  Progress lives in the checkpoint folder, so
a stopped job resumes where it left off.  A batch is one write to the store's
log under the batch's name.  Replayed after a failure, it replaces that batch,
and copies of an attempt in other batches are left out when the log is read.  So
no batch reads what earlier ones wrote, a small batch writes a small file
whatever month it corrects, and a replayed or late batch never overrides newer
data.

There is no watermark: a correction of any age is accepted, and nothing is
dropped for arriving late.  Streaming ``min``/``max`` state could not retract
a corrected price, so monthly extremes are recomputed from the daily table
for the months a batch touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.jobs import UPSERT_DAILY_SQL, UPSERT_MONTHLY_SQL
from coinledger.schemas import SNAPSHOTS
from coinledger.sources.snapshots import CLASSIFIED_SNAPSHOTS_SQL as _C
from coinledger.sources.copies import keep_first
from coinledger.sources.snapshots import ACCEPTED_OUTCOMES, REJECT_REASONS, classify_attempts
from coinledger.sources.store import BatchLog, CoinStore, months_of, with_month_parts

STREAM_REASONS = REJECT_REASONS + ("no_market_data", "no_usd_price")


def snapshot_stream(spark: SparkSession, path: str, files_per_batch: int | None = None,
                    glob: str | None = None) -> DataFrame:
    """Snapshot files under ``path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(SNAPSHOTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, in as many batches as the source makes, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class SnapshotStreamJobs:
    """Streaming handlers bound to one :class:`CoinStore`; ``name`` sets this stream's batches apart."""

    def __init__(self, store: CoinStore, name: str = "stream"):
        self.store = store
        self.name = name

    def ingest_handler(self, upsert: bool = True, refresh_months: bool = False,
                       fold_every: int | None = None) -> Callable[[DataFrame, int], None]:
        """Log each batch and, with ``upsert``, let its priced snapshots into the daily table.

        ``fold_every`` merges the gathered changes into the stored months after
        every so many batches; without it, :meth:`CoinStore.fold` is a job of its own.
        """
        def handle(batch: DataFrame, batch_id: int) -> None:
            self.store.add_attempts(classify_attempts(batch), f"{self.name}-{batch_id}", upsert, refresh_months)
            if fold_every and (batch_id + 1) % fold_every == 0:
                self.store.fold()
        return handle

    # -- results -----------------------------------------------------------------------
    def archived(self) -> DataFrame:
        """Every accepted attempt once, in whatever batches its copies arrived."""
        accepted = self.store.attempts(ACCEPTED_OUTCOMES)
        return keep_first(accepted, ["fetch_id"]).select("fetch_id", "coin", "date", "fetched_at", "body")

    def quarantined(self) -> DataFrame:
        return self.store.read_quarantine(STREAM_REASONS)

    def readiness(self, catalog: DataFrame, daily: DataFrame, as_of) -> DataFrame:
        """Whether each tracked coin has a stored row or a logged price for ``as_of``, and since when."""
        day = F.lit(as_of).cast("date")
        firsts = (self.store.attempts(("ok",)).where(F.col("date") == day)
                  .groupBy("coin").agg(F.min("fetched_at").alias("first_priced_at")))
        stored = daily.where(F.col("date") == day).select("coin").distinct() \
            .withColumn("_stored", F.lit(True))
        tracked = catalog.where(F.col("tracked")).select("coin")
        return (tracked.join(firsts, "coin", "left").join(stored, "coin", "left")
                .select("coin", (F.col("_stored").isNotNull()
                                 | F.col("first_priced_at").isNotNull()).alias("ready"),
                        "first_priced_at"))


class PriceAlerts:
    """Alerts for prices that moved by ``threshold`` or more since the day before.

    A batch can change alerts on the days it prices and on the days after them.
    It writes the new state of just those, raised or not, so a correction of
    either day withdraws an alert.  The newest state of a coin and day counts.
    """

    STORED = ("coin STRING, date DATE, price DOUBLE, previous_price DOUBLE, change DOUBLE, "
              "fetch_id BIGINT, batch BIGINT")

    def __init__(self, store: CoinStore, threshold: float = 0.1, name: str = "stream"):
        self.store = store
        self.threshold = threshold
        self.name = name
        self.log = BatchLog(store.spark, f"{store.root}/alerts", self.STORED)

    def handler(self) -> Callable[[DataFrame, int], None]:
        """Load each batch into the daily table and write the alerts that it changes."""
        def handle(batch: DataFrame, batch_id: int) -> None:
            logged = self.store.add_attempts(classify_attempts(batch), f"{self.name}-{batch_id}", refresh_months=False)
            fetched = logged.where("outcome = 'ok'").select("coin", "date").distinct()
            affected = fetched.unionByName(fetched.withColumn("date", F.date_add("date", 1))).distinct()
            around = with_month_parts(affected.unionByName(affected.withColumn("date", F.date_sub("date", 1))))
            prices = self.store.daily.read(months_of(around), payload=False).select("coin", "date", "price", "fetch_id")
            before = prices.select("coin", F.date_add("date", 1).alias("date"), F.col("price").alias("previous_price"))
            change = (F.col("price") - F.col("previous_price")) / F.nullif("previous_price", F.lit(0.0))
            self.log.append(prices.where("fetch_id IS NOT NULL").join(affected, ["coin", "date"], "left_semi")
                            .join(before, ["coin", "date"], "left").withColumn("change", change)
                            .withColumn("batch", F.lit(batch_id).cast("long")), f"{self.name}-{batch_id}")
        return handle

    def current(self) -> DataFrame:
        """Alerts that stand: coin, date, price, previous_price, change, fetch_id."""
        states = self.log.read()
        if states is None:
            return self.store.spark.createDataFrame([], self.STORED).drop("batch")
        return keep_first(states, ["coin", "date"], [F.col("batch").desc()], ["batch"]) \
            .where(F.abs("change") >= self.threshold).drop("batch")


STREAM_PRICE_ALERTS_SQL = _C + """,
prices AS (
  SELECT coin, date, usd AS price, fetch_id FROM priced_newest
  UNION ALL SELECT coin, date, price, NULL FROM coin_daily d
  WHERE NOT EXISTS (SELECT 1 FROM priced_newest n WHERE n.coin = d.coin AND n.date = d.date))
SELECT n.coin, n.date, n.price, p.price AS previous_price, (n.price - p.price) / p.price AS change, n.fetch_id
FROM prices n JOIN prices p ON p.coin = n.coin AND p.date = n.date - 1
WHERE n.fetch_id IS NOT NULL AND p.price <> 0 AND abs((n.price - p.price) / p.price) >= 0.1
"""

# -- SQL statements of the stream results (used by the checks) ------------------------------
# A stream's final result equals one batch over all rows, so its statement is the batch one.
STREAM_UPSERT_SQL = UPSERT_DAILY_SQL
STREAM_MONTHLY_REFRESH_SQL = UPSERT_MONTHLY_SQL

STREAM_READINESS_SQL = _C + """,
run AS (SELECT max(date) AS as_of FROM classified WHERE status = 200),
firsts AS (SELECT coin, min(fetched_at) AS first_priced_at FROM classified, run
           WHERE outcome = 'ok' AND date = run.as_of GROUP BY coin)
SELECT c.coin,
       f.first_priced_at IS NOT NULL
         OR EXISTS (SELECT 1 FROM coin_daily d, run WHERE d.coin = c.coin AND d.date = run.as_of) AS ready,
       f.first_priced_at
FROM coin_catalog c LEFT JOIN firsts f ON f.coin = c.coin
WHERE c.tracked
"""
