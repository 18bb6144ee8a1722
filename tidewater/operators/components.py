"""Connected components of a graph given as a table of links.

Links are rewired in turns so that every node points at the smallest node it knows:
first each node passes its smallest neighbour to its larger neighbours, then to its
smaller ones. Paths shrink by more than half in a turn, so a chain of a million nodes
needs a few turns, and the loop ends once all links form stars around smallest nodes. No
turn creates more links than it was given, however large a component is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked node: ``node`` and ``component``, its component's smallest node.

    A link of a node to itself makes it a component of its own. Links with a null end
    are ignored; an empty table gives an empty result.
    """
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = materialize(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    stars = links.where("high != low")
    while not _are_stars(stars):
        stars = materialize(_towards_smaller(_towards_larger(stars)), "stars")
    return links.select(F.col("low").alias("node")).union(links.select("high")).distinct().join(
        stars.select(F.col("high").alias("node"), F.col("low").alias("component")), "node", "left"
    ).select("node", F.coalesce("component", "node").alias("component"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has either larger neighbours only, or a single smaller one."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1))
    )
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return counts.where("up > 1 or (up = 1 and down > 0)").isEmpty()


def _towards_larger(stars: DataFrame) -> DataFrame:
    ends = stars.select(F.col("high").alias("at"), F.col("low").alias("to")).union(
        stars.select(F.col("low"), F.col("high"))
    )
    smallest = ends.groupBy("at").agg(F.min("to").alias("low")).select("at", F.least("at", "low").alias("low"))
    return ends.where(F.col("to") > F.col("at")).join(smallest, "at").select(F.col("to").alias("high"), "low").distinct()


def _towards_smaller(stars: DataFrame) -> DataFrame:
    stars = materialize(stars, "stars")
    smallest = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = stars.join(smallest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("high", "least")).distinct()
