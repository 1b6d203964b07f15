"""Copying the stored tables into an external relational database with insert-or-update.

Spark's JDBC writer only appends or overwrites, so the export is two steps:
executors write the rows in parallel into a staging table (``numPartitions``
connections, ``batchsize`` rows per round trip), then one statement run by the
database merges the staging table into the target on its key.  No row passes
through the Spark driver; the driver only sends the merge statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DAILY_KEYS = ("coin", "date")
MONTH_KEYS = ("coin", "year", "month")


def merge_statement(target: str, staging: str, columns: list[str], keys: tuple[str, ...],
                    dialect: str = "postgresql") -> str:
    """The statement merging ``staging`` into ``target`` on ``keys``."""
    cols = ", ".join(columns)
    updates = [c for c in columns if c not in keys]
    if dialect == "postgresql":
        sets = ", ".join(f"{c} = EXCLUDED.{c}" for c in updates)
        return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
                f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {sets}")
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in updates)
    values = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})")


def export_upsert(df: DataFrame, url: str, target: str, keys: tuple[str, ...],
                  properties: dict, dialect: str = "postgresql", partitions: int = 8,
                  batch_size: int = 1000) -> None:
    """Insert-or-update ``df`` into ``target`` over JDBC.

    ``properties`` holds the driver class and credentials supplied by the
    caller; the target table must exist with a unique key on ``keys``.
    """
    staging = f"{target}_staging"
    (df.repartition(partitions).write.mode("overwrite").option("truncate", "true")
     .option("batchsize", batch_size).jdbc(url, staging, properties=properties))
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, df.columns, keys, dialect))
        stmt.close()
    finally:
        conn.close()


def export_tables(daily: DataFrame, months: DataFrame, url: str, properties: dict,
                  dialect: str = "postgresql") -> None:
    """Export the daily table (key coin, date) and the monthly table (key coin, year, month)."""
    export_upsert(daily.select("coin", "date", "price", "json"), url, "coin_data", DAILY_KEYS,
                  properties, dialect)
    export_upsert(months.select("coin", "year", "month", "min_price", "max_price"), url,
                  "coin_month_data", MONTH_KEYS, properties, dialect)
