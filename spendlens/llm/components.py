"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b), where component is the smallest node reachable.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are. Every step
    keeps the components and the number of rounds grows with the logarithm of
    the longest path. A node with very many neighbours is a skewed join key,
    which Spark splits, and a minimum that is taken before rows are sent.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = staged(links, "links"), None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = staged(small.where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    hashed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed), F.sum(hashed % 1_000_003)).first())
