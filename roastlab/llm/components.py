"""Connected components of a graph given as a table of links.

Alternates the large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): each step points the neighbours of
a node to the smallest node among them, until every component is a star around
its smallest node. The number of links never grows past links plus nodes, and
no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastlab.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Components of the links ``(a, b)``, two long columns.

    Returns one row ``(node, component)`` per node that has a link to another
    node; ``component`` is the smallest node of its component.
    """
    stars = scratch.keep(_downward(links))
    while not _all_stars(stars):
        for step in (_large_star, _small_star):
            earlier, stars = stars, step(stars, scratch)
            scratch.drop(earlier)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _all_stars(links: DataFrame) -> bool:
    """Whether every node points to a single root and no root points further."""
    pointers = links.select("a", "b").union(links.select(F.col("b").alias("a"), "b"))
    return pointers.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low <> high").isEmpty()


def _large_star(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Point each node's larger neighbours to its smallest neighbour (or itself)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = scratch.keep(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")))
    # links run from b up to a here: a is the larger neighbour of b
    moved = links.join(nearest.withColumnRenamed("a", "b"), "b").select("a", F.col("root").alias("b"))
    out = scratch.keep(_downward(moved))
    scratch.drop(nearest)
    return out


def _small_star(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Point each node and its smaller neighbours to the smallest of them."""
    nearest = scratch.keep(links.groupBy("a").agg(F.min("b").alias("root")))
    moved = links.join(nearest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    out = scratch.keep(_downward(moved.union(nearest.select("a", F.col("root").alias("b")))))
    scratch.drop(nearest)
    return out
