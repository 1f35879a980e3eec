"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.rows import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links`` (two long columns ``a``, ``b``)
    but the roots themselves.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its smallest
    neighbour, then its smaller ones are. Links never multiply, and each round is written, so that the plan stays
    short and lost executors cost one round. Self-links are ignored; no links give no rows.
    """
    spark = links.sparkSession
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = written(spark, links, "component-links")
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = links.union(both.groupBy("a").agg(F.min("b").alias("b")).where("b < a")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("root"))
        smaller = links.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = smaller.union(smallest.select("a", F.col("root").alias("b"))).distinct()
