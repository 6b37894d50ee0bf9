"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.llm.shared import shared_folder


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two long columns) but the roots themselves.

    The root is the smallest node that can be reached.  Each pass hangs every node's larger
    neighbours, then its smaller ones, under its smallest neighbour, until only stars are
    left; the number of passes grows with the logarithm of the longest chain.  A pass keeps
    one row per link, so a node with very many neighbours is never gathered in one place.
    """
    shared_folder(links.sparkSession)
    links = (links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.unionByName(least.toDF("a", "b")).distinct().checkpoint()
    return links.toDF("node", "root")
