"""Connected components of a graph of links, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.session import new_run_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every linked id: the smallest id that links reach.

    ``links`` has two long columns.  Ids without a link to another id are not in
    the result.  Alternates large-star and small-star steps: each node passes the
    smallest id it sees to its neighbours, until every component is a star
    around its smallest id.  A node with very many links costs a partial minimum
    and a join that adaptive execution can split, never a list of neighbours.
    Each round is written to the shared folder, which cuts the lineage.
    """
    run = new_run_dir(spark, "components")
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    last = None
    step = 0
    while True:
        edges.write.parquet(f"{run}/{step}")
        edges = spark.read.parquet(f"{run}/{step}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
        last, step = state, step + 1
        # Large star: larger neighbours of a node link to the smallest id near it.
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = around.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .where("u > v").distinct()
        # Small star: a node and its smaller neighbours link to the smallest of them.
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())
