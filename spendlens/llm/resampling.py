"""Drawing the documents that look most like a target corpus, by importance resampling.

Words and pairs of words are hashed into buckets. A bucket's gain is how much more
often the target uses it than the documents do, and a document's weight is the
mean gain of its features. Random noise of a fixed distribution (Gumbel's) on top
makes the highest scores a sample drawn without replacement, in proportion to the
exponentiated weights.

The scores are written once. The lowest one drawn is then found by counting, in
narrower and narrower ranges, and only the drawn rows are sorted for their ranks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.staging import in_small_batches, shuffle_partitions, staged
from spendlens.llm.tokens import text_slices

BUCKETS = 10_000
SEED = 7
LEAST_WORDS, PERCENT = 20, 25
#: Ranges whose rows are counted at once when the lowest score drawn is searched.
RANGES = 64

#: Bytes of a text with A-Z in lower case and a space for all ASCII characters but letters and digits.
LETTERS = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in bytes(range(256)).lower())


def feature_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of each word and of each two words in a row."""
    words = (text or b"").translate(LETTERS).split()
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))  # goes on from the checksum of the first word and a space
    return len(words), np.array([*single, *pairs], np.uint32) % np.uint32(BUCKETS)


def _texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts of `docs` (text) fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches):
            found = [feature_buckets(text)[1] for text in _texts(batch.column(0))]
            counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    rows = in_small_batches(docs).select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, from its counts."""
    ours, theirs = documents.astype(np.float64), target.astype(np.float64)
    ratio = (theirs + 1) * (ours.sum() + BUCKETS) / ((ours + 1) * (theirs.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, version, n_words, n_features, weight) for each row of `docs` (doc_id, text)."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [feature_buckets(text) for text in _texts(batch.column(2))]
            words, sizes = [n for n, _ in found], [len(x) for _, x in found]
            weights = [int(gains[x].sum()) // max(len(x), 1) for _, x in found]
            columns = [pa.array(x, pa.int64()) for x in (words, sizes, weights)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["doc_id", "version", "n_words", "n_features", "weight"])

    rows = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(weigh, "doc_id long, version long, n_words long, n_features long, weight long")


def noise(doc_id: str, seed: int) -> Column:
    """The noise of a document in thousandths, fixed by the seed and its id; null without id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def _cutoff(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The value that the row at place `wanted` has, by falling `column`, and how many rows have a greater one.

    Each job counts the rows in RANGES equal ranges and goes on in the one that holds the place.
    """
    low, high = map(int, rows.agg(F.min(column), F.max(column)).first())
    above = 0
    while low < high:
        step = -(-(high - low + 1) // RANGES)
        part = F.expr(f"({column} - {low}BD) div {step}BD").alias("part")  # decimals: ids may lie further apart than a long can say
        counts = {r.part: r.n for r in rows.where(f"{column} between {low}BD and {high}BD").groupBy(part).agg(F.count("*").alias("n")).collect()}
        for part in sorted(counts, reverse=True):
            if above + counts[part] >= wanted:
                break
            above += counts[part]
        low, high = low + part * step, min(high, low + part * step + step - 1)
    return low, above


def _ranked(drawn: DataFrame, order: list[Column]) -> DataFrame:
    """`drawn` with `rank`, from 1: ranges of rows are sorted apart, and each counts on from those before it."""
    ranges = drawn.repartitionByRange(shuffle_partitions(drawn), *order).withColumn("part", F.spark_partition_id())
    ranges = staged(ranges, "drawn")
    counts = ranges.groupBy("part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # a row for each range
    own = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return ranges.withColumn("own", own).join(F.broadcast(counts.select("part", before.alias("before"))), "part").withColumn("rank", F.col("own") + F.col("before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draws `percent` of those `docs` (doc_id, text) that have `least_words` words, by likeness to the texts of `target` (text).

    Returns for each row of `docs`: doc_id, n_features, weight, score (weight and
    noise) and rank among the drawn ones, by falling score and then doc_id; null for others.

    A null or empty text has no features and weight 0. Rows without doc_id count
    for the gains but have no score and are not drawn. Rows that repeat a doc_id
    are drawn each for themselves.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    rows = staged(weighted(docs, gains).withColumn("score", F.col("weight") + noise("doc_id", seed)), "scores")
    able = rows.where((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    wanted = able.count() * percent // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return rows.select(*result, F.lit(None).cast("long").alias("rank"))
    least, above = _cutoff(able, "score", wanted)
    tied = able.where(F.col("score") == least).withColumn("falling", -F.col("doc_id").cast("decimal(20,0)"))
    last, _ = _cutoff(tied, "falling", wanted - above)
    is_drawn = (F.col("n_words") >= least_words) & ((F.col("score") > least) | ((F.col("score") == least) & (F.col("doc_id") <= -last)))
    is_drawn = F.coalesce(is_drawn, F.lit(False))
    ranked = _ranked(rows.where(is_drawn), [F.desc("score"), F.asc("doc_id"), F.asc("version")])
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))  # more rows are left only where the last doc_id repeats
    return ranked.select(*result, rank.cast("long").alias("rank")).union(rows.where(~is_drawn).select(*result, F.lit(None).cast("long")))
