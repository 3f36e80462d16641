"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``): the smallest node it reaches.

    Every round hangs neighbours on the smallest node in sight, first the larger
    ones, then the smaller ones, until only stars are left.  Rounds are written
    to the shared folder, so no plan grows and nothing is gathered on the driver.
    """
    spark = links.sparkSession
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")

    def stored(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = run_dir(spark, "components")
        frame.distinct().write.parquet(path)
        table = spark.read.parquet(path)
        return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = stored(links.where("a <> b").select(high, low))
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        edges = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        nearest = edges.groupBy("a").agg(F.min("b").alias("root"))
        hung = edges.join(nearest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        before = state
        edges, state = stored(hung.union(nearest))
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
