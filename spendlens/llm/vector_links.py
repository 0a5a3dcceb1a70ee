"""Near-duplicate vectors by p-stable hashing, with exact cosines.

Vectors of length one are projected on random directions, and each projection
is rounded down to a multiple of a width: near vectors usually fall into the
same cells. Some roundings together make a bucket, and several tables of
buckets make it very unlikely that a pair meets in none. Within a bucket all
cosines are computed; a pair counts in the first table in which it meets.

Equal vectors are one class, searched once. A crowded bucket is split, and
tasks compare two parts at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from spendlens.llm.components import components
from spendlens.llm.staging import staged

#: A pair with cosine 0.98 (distance 0.2) meets in one table with probability 0.43, in none with 0.0001.
TABLES, ROUNDINGS, WIDTH, SEED = 16, 10, 2.0, 7
PART_SIZE = 1_000

FOUND = "node long, links long, least long"


def usable(vector: str) -> Column:
    """Whether a vector has components, none null or infinite or NaN, and one that is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rows(column: pa.Array) -> list[np.ndarray]:
    return [x.values.to_numpy(zero_copy_only=False).astype(np.float64) for x in column]


def buckets(vectors: np.ndarray) -> np.ndarray:
    """A hash of the cell of each vector (rows of length one) in each table."""
    rng = np.random.default_rng([SEED, vectors.shape[1]])
    directions = rng.normal(size=(vectors.shape[1], TABLES * ROUNDINGS))
    shift = rng.uniform(0, WIDTH, TABLES * ROUNDINGS)
    cells = np.floor((vectors @ directions + shift) / WIDTH).astype(np.int64).reshape(-1, TABLES, ROUNDINGS)
    odd = rng.integers(1 << 62, size=ROUNDINGS, dtype=np.int64) * 2 + 1
    return (cells * odd).sum(axis=2)


@F.arrow_udf(ArrayType(LongType()))
def bucket_keys(column: pa.Array) -> pa.Array:
    """The buckets of each vector, which are not comparable between vectors of different lengths."""
    vectors, keys = _rows(column), np.zeros((len(column), TABLES), np.int64)
    sizes = np.array([len(x) for x in vectors])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        same = np.array([vectors[i] for i in at])
        keys[at] = buckets(same / np.linalg.norm(same, axis=1, keepdims=True))
    return pa.array(list(keys), pa.list_(pa.int64()))


def _compare(threshold: float):
    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, low, high, items in zip(*batch.columns, strict=True):
                table, same, items = table.as_py(), low == high, items.values
                ids, copies, own = (items.field(x).to_numpy() for x in ("node", "copies", "own"))
                keys = np.array([x.values.to_numpy() for x in items.field("keys")])
                vectors = np.array(_rows(items.field("vector")))
                unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                linked = unit @ unit.T >= threshold
                np.fill_diagonal(linked, False)
                if not same:  # pairs within one part are compared elsewhere
                    linked &= own[:, None] != own[None]
                some = np.flatnonzero(linked.any(axis=1))
                if not len(some):
                    continue
                linked, ids, copies, keys = linked[np.ix_(some, some)], ids[some], copies[some], keys[some]
                new = linked.copy()
                for earlier in range(table):
                    new &= keys[:, None, earlier] != keys[None, :, earlier]
                least, before = ids, None
                while before is None or (least != before).any():
                    before = least
                    least = np.minimum(least, np.where(linked, least[None], np.iinfo(np.int64).max).min(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(new @ copies), pa.array(least)], names=["node", "links", "least"])

    return compared


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least `threshold`.

    `table` has vec_id, embedding and label. Returns a row for each of its rows:
    vec_id, n_links (other rows linked directly), component_id (the smallest
    vec_id reachable over links) and kept (whether it is that vector). Rows
    without label or usable vector link with nothing; vectors of different
    lengths do not either. Rows that repeat a vec_id are vectors of their own.
    """
    rows = table.select(F.col("vec_id").cast("long"), F.when(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.col("embedding")).alias("vector"), "label")
    usable_rows = rows.where("vector is not null")
    classes = usable_rows.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = staged(classes.select("*", F.monotonically_increasing_id().alias("node"), bucket_keys("vector").alias("keys")), "vectors")

    placed = classes.select("label", F.size("vector").alias("size"), F.posexplode("keys").alias("table", "key"), "node", "copies", "vector", "keys")
    bucket = ["table", "label", "size", "key"]
    counts = placed.groupBy(*bucket).agg(F.ceil(F.count("*") / PART_SIZE).alias("parts"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    pairs = placed.join(counts, bucket).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    parts = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    groups = pairs.groupBy(*bucket, *parts).agg(F.collect_list(F.struct("node", "copies", "own", "keys", "vector")).alias("items"))
    found = staged(groups.select("table", "low", "high", "items").mapInArrow(_compare(threshold), FOUND), "vector-links")

    groups = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    smallest = classes.join(groups, "node").groupBy("component").agg(F.min("id").alias("component_id"))
    known = classes.join(links, "node", "left").join(groups.join(smallest, "component"), "node", "left")
    known = known.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    linked = usable_rows.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
