"""Keywords of one cabinet that compete with each other for the same searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens import rules
from spendlens.functions.text import fold_yo
from spendlens.session import staged

WORD = r"[\p{L}\p{Nd}]+"
EXCLUDED = r"(?U)(?:^|\s)-(" + WORD + ")"
NO_KEYWORD = "---"  # how targeting without a keyword starts


def _words(text: Column, pattern: str, group: int) -> Column:
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.array_distinct(F.transform(found, lambda w: fold_yo(F.lower(w))))


def keyword_words(criterion_facts: DataFrame) -> DataFrame:
    """Each keyword of the facts with its cost, its words and the words it excludes by a leading minus."""
    keys = ["cabinet_id", "ad_group_id", "criterion_id"]
    named = criterion_facts.groupBy(*keys).agg(F.max("criterion").alias("criterion"), F.coalesce(F.sum("cost"), F.lit(0)).cast(rules.MONEY).alias("cost"))
    text = F.col("criterion")
    words = _words(F.regexp_replace(text, EXCLUDED, " "), WORD, 0).alias("words")
    return named.where(~text.startswith(NO_KEYWORD)).select("*", words, _words(text, EXCLUDED, 1).alias("excluded"))


def overlapping_keywords(criterion_facts: DataFrame) -> DataFrame:
    """Pairs of keywords in different ad groups of a cabinet where the narrow one has all words of the broad one.

    `negatives` are the words that only the narrow one has: any of them, excluded in
    the broad keyword, separates the two. Of keywords with equal words the one in the
    lesser ad group is the broad one. A broad keyword looks for others by the rarest of
    its words in the cabinet, so common words bring no pairs that then fail.
    """
    keywords = staged(keyword_words(criterion_facts), "keywords")
    places = keywords.select("cabinet_id", "ad_group_id", "criterion_id", F.explode("words").alias("word"))
    counts = places.groupBy("cabinet_id", "word").agg(F.count("*").alias("n"))
    rarest = places.join(counts, ["cabinet_id", "word"]).groupBy("cabinet_id", "ad_group_id", "criterion_id").agg(F.min(F.struct("n", "word")).alias("r"))
    anchored = keywords.join(rarest, ["cabinet_id", "ad_group_id", "criterion_id"]).withColumn("word", F.col("r.word"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            "cabinet_id", "word", F.col("ad_group_id").alias(f"{name}_group_id"), F.col("criterion_id").alias(f"{name}_criterion_id"),
            F.col("criterion").alias(f"{name}_criterion"), F.col("cost").alias(f"{name}_cost"),
            F.col("words").alias(f"{name}_words"), F.col("excluded").alias(f"{name}_excluded"),
        )

    pairs = side(anchored, "broad").join(side(keywords.withColumn("word", F.explode("words")), "narrow"), ["cabinet_id", "word"])
    contained = F.size(F.array_except("broad_words", "narrow_words")) == 0
    apart = F.arrays_overlap("broad_excluded", "narrow_words") | F.arrays_overlap("narrow_excluded", "broad_words")
    once = (F.size("broad_words") < F.size("narrow_words")) | (F.col("broad_group_id") < F.col("narrow_group_id"))
    found = pairs.where((F.col("broad_group_id") != F.col("narrow_group_id")) & contained & ~apart & once)
    return found.select(
        "cabinet_id", "broad_group_id", "broad_criterion_id", "narrow_group_id", "narrow_criterion_id", "broad_criterion", "narrow_criterion",
        F.array_sort(F.array_except("narrow_words", "broad_words")).alias("negatives"), "broad_cost", "narrow_cost",
    )
