"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcraft.sources.publish import publish_parquet


def _point_at_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Point a node's larger neighbours, or its smaller ones and itself, at the smallest node around it."""
    around = edges.union(edges.select("b", "a")) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    told = around.join(least, "a")
    if larger:
        told = told.where("b > a").select(F.col("least").alias("a"), "b")
    else:
        told = told.select(F.col("least").alias("a"), "b").union(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
    return told.where("a != b").distinct()


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each linked node, as columns node and component.

    ``links`` has columns a and b. Alternating steps point every node at ever
    smaller ones (Kiveris et al. 2014) until nothing changes; a node with many
    links is reduced to its smallest neighbour before any shuffle. Each step's
    links are written to ``folder``, so a lost executor costs no more than one step.
    """
    edges, state, step = links.select("a", "b"), None, 0
    while True:
        edges = publish_parquet(_point_at_least(_point_at_least(edges, True), False), f"{folder}/step={step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        state, step = now, step + 1
