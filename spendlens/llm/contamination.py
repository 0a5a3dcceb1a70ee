"""Benchmark passages in training documents, found in a positional inverted index.

The index lists every place of every word that the benchmark uses. A passage of
`window` words is looked up from its rarest words: their lists are short, and
only where RARE_WORDS of them stand close together (a proximity match) are the
lists of all its words intersected, each shifted by the word's offset. What is
left are exact matches.

All steps are joins on single places of single words, so neither a frequent
word nor a document that repeats a passage gathers in one task.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.staging import staged

WINDOW = 10
#: A proximity match has this many of a window's rarest words (all, if it has fewer) at most NEAR words from the rarest.
RARE_WORDS, NEAR = 3, 20
#: Words are runs of ASCII letters, digits and any characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

DOCUMENT = ["doc_id", "version"]
#: Slots that documents are hashed into, to tell which may have matches.
SLOTS = 1 << 20


def _lower(text: str) -> Column:
    """`text` with A-Z in lower case, and no other letters."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _split(text: Column) -> Column:
    """An empty string, the words, and an empty string."""
    return F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), BETWEEN_WORDS)


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(words, items): each distinct run of `window` words of `items` (item_id, text), with the ids that have it.

    An item with fewer words is one run; one without words has none.
    """
    words = items.select(F.col("item_id").cast("string"), _split(_lower("text")).alias("all")).select("item_id", F.slice("all", 2, F.size("all") - 2).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    runs = words.where("size(all) > 0").select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words"))
    return runs.groupBy("words").agg(F.collect_set("item_id").alias("items"))


def word_places(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The index: (doc_id, version, word, place) for each place, from 1, of each of `words` (word) in `docs`.

    Each row of `docs` also has a place for the empty word: the one behind its
    last word. `version` tells texts with the same doc_id apart.
    """
    found = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.posexplode(_split(F.col("text"))).alias("place", "found"))
    last = words.sparkSession.range(1).select(F.lit("").alias("word"))
    # Spark's own lower case is quick but changes more letters, so it only proposes pairs.
    same = (F.lower("found") == F.lower("word")) & ((F.col("found") == F.col("word")) | (_lower("found") == F.col("word")))
    return found.where("place > 0").join(words.union(last), same).select(*DOCUMENT, "word", "place")


def _matched(left: DataFrame, right: DataFrame, keys: list[str], how: str, *more: Column) -> DataFrame:
    """`left` joined with `right` on `keys`, where null equals null; the columns of `left`, then further ones of `right`."""
    other = right.select(*(F.col(x).alias(f"other_{x}" if x in keys else x) for x in right.columns))
    same = reduce(Column.__and__, [F.col(x).eqNullSafe(F.col(f"other_{x}")) for x in keys] + list(more))
    return left.join(other, same, how).drop(*(f"other_{x}" for x in keys))


def _by_rarity(windows: DataFrame, places: DataFrame) -> DataFrame:
    """`windows` with `rare`, their rarest distinct words in order, and `at`, where the first of them stands (from 0)."""
    counts = places.groupBy("word").agg(F.count("*").alias("n"))
    each = windows.select("words", F.posexplode("words").alias("at", "word")).groupBy("words", "word").agg(F.min("at").alias("at"))
    ranked = each.join(counts, "word")  # a window with a word that no document has lacks that word here
    rank = F.row_number().over(Window.partitionBy("words").orderBy("n", "at"))  # of a window's words
    rare = F.array_sort(F.collect_list(F.when(F.col("rank") <= RARE_WORDS, F.struct("rank", "word", "at"))))
    found = ranked.withColumn("rank", rank).groupBy("words").agg(rare.alias("rare"), F.count("*").alias("known"))
    found = found.where(F.col("known") == F.size(F.array_distinct("words")))
    return found.select("words", F.col("rare.word").alias("rare"), F.col("rare")[0]["at"].alias("at"))


def _where_near(places: DataFrame, near: DataFrame) -> DataFrame:
    """`places` without most of the documents that have no `near` matches.

    The slots of the others are sent to all tasks, SLOTS numbers at most, so that
    long lists are filtered where they lie.
    """
    slot = F.pmod(F.xxhash64(*DOCUMENT), F.lit(SLOTS)).cast("int").alias("slot")
    return places.withColumn("slot", slot).join(F.broadcast(near.select(slot).distinct()), "slot", "left_semi").drop("slot")


def near_matches(windows: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, version, rare, place): where the rarest words of `windows` (rare) stand close together; `place` is that of the first.

    Each word leaves fewer documents, whose places alone are taken from the next word's list.
    """
    wanted = windows.select("rare").distinct()
    near = staged(places.join(wanted.withColumn("word", F.col("rare")[0]), "word").select(*DOCUMENT, "rare", "place"), "near-matches")
    block = F.floor(F.col("place") / NEAR)
    for i in range(1, RARE_WORDS):
        asked = near.withColumn("word", F.get("rare", F.lit(i)))
        others = _where_near(places, near).join(wanted.select(F.get("rare", F.lit(i)).alias("word")).distinct(), "word")
        others = others.select(*DOCUMENT, "word", block.alias("block"), F.col("place").alias("other_place"))
        around = asked.where("word is not null").withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
        close = F.abs(F.col("place") - F.col("other_place")) <= NEAR
        found = _matched(others, around, [*DOCUMENT, "word", "block"], "inner", close).select(*near.columns).distinct()
        near = staged(found.union(asked.where("word is null").select(*near.columns)), "near-matches")
    return near


def exact_matches(windows: DataFrame, near: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, version, start, words): each occurrence of one of `windows` (words, rare, at) among the `near` matches."""
    begun = near.join(windows, "rare").select(*DOCUMENT, "words", (F.col("place") - F.col("at")).alias("start"))
    each = begun.select("*", F.posexplode("words").alias("at", "word")).withColumn("place", F.col("start") + F.col("at"))
    found = _matched(_where_near(places, near), each, [*DOCUMENT, "word", "place"], "inner")
    whole = found.groupBy(*DOCUMENT, "start", "words").agg(F.size(F.collect_set("at")).alias("n"))
    return whole.where(F.col("n") == F.size("words")).drop("n")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in the benchmark, a row for each row of `docs` (doc_id, text).

    Columns: doc_id, n_words, n_hit (words inside an occurrence of a window of
    `benchmark`), n_items and items_sha256 (the items with such windows: their ids
    as text, sorted and comma-joined), contaminated (n_hit > 0), and n_near_items
    (items of which some window's rarest words stand close together).

    A null or empty text has no words. Items without item_id count as hits but are
    not listed. Rows without doc_id and rows that repeat one are judged by their
    own text. An empty benchmark hits nothing.
    """
    windows = staged(benchmark_windows(benchmark, window), "benchmark-windows")
    places = staged(word_places(docs, windows.select(F.explode("words").alias("word")).distinct()), "word-places")
    ranked = staged(_by_rarity(windows, places), "ranked-windows")
    near = near_matches(ranked, places)
    exact = staged(exact_matches(ranked, near, places), "exact-matches")

    hit = exact.select(*DOCUMENT, F.explode(F.sequence("start", F.col("start") + F.size("words") - 1)).alias("place")).distinct()
    hits = hit.groupBy(*DOCUMENT).agg(F.count("*").alias("n_hit"))
    listed = exact.select(*DOCUMENT, "words").distinct().join(windows, "words").select(*DOCUMENT, F.explode("items").alias("item"))
    items = listed.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_set("item")).alias("items"))
    close = near.select(*DOCUMENT, "rare").distinct().join(ranked, "rare").join(windows, "words").select(*DOCUMENT, F.explode("items").alias("item"))
    close = close.distinct().groupBy(*DOCUMENT).agg(F.count("*").alias("n_near_items"))

    rows = places.where("word = ''").select(*DOCUMENT, (F.col("place") - 1).cast("long").alias("n_words"))
    for found in (hits, items, close):
        rows = _matched(rows, found, DOCUMENT, "left")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
    )
