"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from udara.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) of every id on a link (``a``, ``b``): the smallest id that links reach from it.

    Each round hangs the neighbours of every id on the smallest of them,
    first the larger neighbours, then the smaller ones, until each id hangs
    directly on the smallest of its component; that takes a number of rounds
    that grows with the logarithm of the ids. Only one number of each round
    reaches the driver. Minima are combined before the shuffle and links are
    joined back, so an id with very many links isn't gathered in one place.
    Links with a null and loops are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links)
    while _unfinished(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(moved.union(least).distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()


def _unfinished(links: DataFrame) -> int:
    """How many ids hang on several smaller ones, or on one while others hang on them."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return (ends.groupBy("id").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
            .where("smaller + larger > 1 AND smaller > 0").count())
