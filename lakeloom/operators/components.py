"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import saved


def _with_least(links: DataFrame) -> DataFrame:
    """``(a, b, least)``: every link with the smallest node among ``a`` and its partners ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node of distinct ``links(a, b)`` has one ``b``, or is one itself, but not both."""
    ends = links.selectExpr("a AS node", "1 AS up", "0 AS down").union(links.selectExpr("b", "0", "1"))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up + down > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links(a, b)``; the smallest node names it.

    Links are turned into stars step by step: each node first sends its
    larger partners to the smallest node it knows, then its smaller ones and
    itself. That shortens chains to a fraction in every round, whatever the
    order of their nodes. Minima combine before they shuffle, and no task
    gathers a node's partners, so a node with very many links stays cheap.
    """
    ends = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = saved(ends.distinct())
    while not _are_stars(stars):
        both = stars.union(stars.select("b", "a"))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _with_least(larger)
        stars = saved(smaller.select("a", F.col("least").alias("b")).union(
            smaller.where("b != least").select("b", "least")).distinct())
    names = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.toDF("node", "component").union(names)
