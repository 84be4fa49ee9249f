"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dashprep.llm.text import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has two whole-number columns.  Nodes are re-linked to their
    smallest neighbour, alternately over larger and over smaller neighbours,
    until every component is a star around its smallest node.  Each round is
    written to the checkpoint folder.  Returns (node, component) for every
    node but the centres; self-links and nulls are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    stars, before = stars.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), None
    stars = saved(stars, "links")
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if now == before:
            return stars
        before = now
        both = stars.union(stars.select("component", "node")).toDF("at", "to")
        least = both.groupBy("at").agg(F.min("to").alias("low")).select("at", F.least("at", "low").alias("low"))
        large = both.where(F.col("to") > F.col("at")).join(least, "at").select("to", "low").distinct()
        lowest = large.groupBy("to").agg(F.min("low").alias("root"))
        small = large.join(lowest, "to").where("low <> root").select("low", "root")
        stars = saved(small.union(lowest).toDF("node", "component").distinct(), "links")
