"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node of ``links`` (a long, b long).

    Returns (node, component), one row per node that has a link to another node. Null ends and
    links from a node to itself are ignored; repeated links count once.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its
    smallest neighbour, then its smaller neighbours and itself are. Components stay connected,
    the number of links never grows, and each ends as a star around its smallest node after a
    logarithmic number of steps. A node of many links is reduced by partial aggregation and by
    joins that Spark can split; only two counters reach Spark's driver.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        links = written(links, "links")
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        near = links.join(least, "a")
        links = written(near.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
