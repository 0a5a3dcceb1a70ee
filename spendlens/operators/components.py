"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import staged


def linked_groups(links: DataFrame) -> DataFrame:
    """(member, least) for every member of `links` (a, b): the least member that it is linked with over any number of links.

    Each round points members at their least neighbour, if that is less than they
    are, and lets them follow where that one points. Links then run between the
    members pointed at; one whose ends point at the same member is settled.
    """
    pairs = links.where("a is not null and b is not null and a != b")
    pairs = staged(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    known = staged(pairs.select(F.explode(F.array("a", "b")).alias("member")).distinct().withColumn("least", F.col("member")), "groups")
    while not pairs.isEmpty():
        lower = pairs.groupBy("a").agg(F.min("b").alias("to"))
        lower = staged(_jumped(lower), "pointers")
        known = staged(_replaced(known, "least", lower), "groups")
        moved = _replaced(_replaced(pairs, "a", lower), "b", lower).where("a != b")
        pairs = staged(moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    return known


def _replaced(rows: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """`rows` with the values of `column` that `pointers` (a, to) has replaced by where they point."""
    lower = pointers.select(F.col("a").alias("left_for"), F.col("to").alias("lower"))
    joined = rows.join(lower, F.col(column) == F.col("left_for"), "left")
    return joined.select(*(F.coalesce("lower", column).alias(x) if x == column else F.col(x) for x in rows.columns))


def _jumped(pointers: DataFrame) -> DataFrame:
    """`pointers` (a, to) followed twice, which leads further down and never in a circle, as each points lower."""
    for _ in range(2):
        pointers = _replaced(pointers, "to", pointers)
    return pointers
