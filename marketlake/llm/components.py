"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import run_path


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for every node of the links ``a``, ``b`` (integers).

    In each round every node joins the neighbour that is first in a random order, or stays; links inside a merged
    node vanish. A fixed share of the nodes goes each time, so chains and stars end after a few rounds. Links and
    labels are written beneath the checkpoint folder after each round and never reach the driver.
    """
    spark = links.sparkSession
    path = run_path(spark, "components")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    links = store(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    nodes = store(links.select("a").union(links.select("b")).distinct().select(
        F.col("a").alias("node"), F.col("a").alias("component")), "nodes")
    step = 0
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(step)).alias("rank"), F.col(c).alias("node"))
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.least(F.min(order("b")), F.first(order("a"))).alias("first"))
        joins = store(first.select(F.col("a").alias("old"), F.col("first.node").alias("new")),
                      f"joins-{step}")
        moved = nodes.join(joins, nodes["component"] == joins["old"], "left")
        nodes = store(moved.select("node", F.coalesce("new", "component").alias("component")), f"nodes-{step}")
        left = links.join(joins, links["a"] == joins["old"]).select(F.col("new").alias("a"), "b")
        left = left.join(joins, left["b"] == joins["old"]).select("a", F.col("new").alias("b")).where("a <> b")
        links = store(left.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"links-{step}")
        step += 1
    return nodes
