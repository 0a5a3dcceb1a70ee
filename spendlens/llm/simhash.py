"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A fingerprint has a bit for each bit position in which most of a text's shingle
hashes have a one, so similar texts get fingerprints that differ in few bits.
The 64 bits are cut into blocks. Two fingerprints that differ in at most
`distance` bits agree on all but that many blocks, so they meet in a shard for
some choice of the other blocks. Each shard is a BK-tree, whose children are
keyed by their distance to the parent: a search follows only the edges within
the radius. A crowded shard is split: each part's tree goes to the tasks that
hold the fingerprints of the other parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.components import components
from spendlens.llm.staging import in_small_batches, staged
from spendlens.llm.tokens import text_slices

SEED = 42
#: Blocks beyond the greatest distance: so many blocks are equal in a shard.
EQUAL_BLOCKS = 2
#: Distinct fingerprints in one tree; a shard with more is split into several.
TREE_SIZE = 4_096


def fingerprint_bits(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each document, whose hashes end at `ends`, the bits that are one in over half of its hashes."""
    sizes = np.diff(ends, prepend=0)
    out = np.zeros(len(ends), np.uint64)
    if not len(hashes):
        return out
    # Eight bits are counted at a time, one in each byte of a word, for 255 hashes at most.
    cuts = np.concatenate([np.arange(end - size, end, 255) for end, size in zip(ends, sizes, strict=True)]).astype(np.int64)
    owner = np.repeat(np.arange(len(ends)), -(-sizes // 255))
    filled = np.flatnonzero(sizes)
    first = np.searchsorted(owner, filled)
    ones = np.uint64(0x0101010101010101)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & ones, cuts)
        counts = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            most = counts[:, byte] * 2 > sizes[filled]
            out[filled] |= most.astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def shingle_hashes(text: bytes | None, size: int) -> list[int]:
    """XXH64 of each run of `size` words of the text with A-Z in lower case; shorter texts are one run."""
    words = (text or b"").lower().split()
    if not words:
        return []
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)) if len(words) >= size else [b" ".join(words)]
    return list(map(xxhash.xxh64_intdigest, runs, repeat(SEED)))


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) for each row; a text without words, or null, has fingerprint 0."""

    def printed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes = [np.array(shingle_hashes(text, shingle), np.uint64) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            bits = fingerprint_bits(np.concatenate(hashes), np.cumsum([len(x) for x in hashes]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "fingerprint"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(printed, "doc_id long, fingerprint long")


class BKTree:
    """Values by Hamming distance: each node is [value, {distance: child}]."""

    def __init__(self, values: Iterable[int] = ()):
        self.root: list | None = None
        for value in values:
            self.add(value)

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = [value, {}]
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Values at most `radius` from `value`."""
        stack = [self.root] if self.root else []
        while stack:
            known, children = stack.pop()
            distance = (known ^ value).bit_count()
            if distance <= radius:
                yield known
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    stack.append(children[edge])


def _masks(distance: int) -> list[int]:
    """The bits of each choice of EQUAL_BLOCKS blocks."""
    blocks = distance + EQUAL_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:], strict=False)]
    return [sum(choice) for choice in combinations(bits, EQUAL_BLOCKS)]


def _spanning_links(tree: list[tuple[int, int]], asked: list[tuple[int, int]], distance: int) -> Iterator[tuple[int, int]]:
    """Links between (fingerprint, id) pairs that connect all that lie within `distance`, without a redundant one."""
    ids = dict(tree)
    index, parent = BKTree(ids), {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value, own in asked:
        for near in index.within(value, distance):
            a, b = root(own), root(ids[near])
            if a != b:
                parent[max(a, b)] = min(a, b)
                yield own, ids[near]


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between ids of `distinct` (fingerprint, id) that connect all fingerprints within `distance` bits."""
    masks = F.array(*(F.lit(x - (1 << 64) if x >> 63 else x) for x in _masks(distance)))
    placed = distinct.select("fingerprint", "id", F.posexplode(masks).alias("table", "mask"))
    shards = placed.select("fingerprint", "id", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shard"))
    crowded = shards.groupBy("table", "shard").agg(F.ceil(F.count("*") / TREE_SIZE).alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    parts = shards.join(crowded, ["table", "shard"], "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
    pairs = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "table", "shard", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), F.struct("fingerprint", "id", "own").alias("item")
    )
    trees = pairs.groupBy("table", "shard", "low", "high").agg(F.collect_list("item").alias("items")).where("size(items) > 1")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for low, high, items in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                tree = [(x["fingerprint"] & (1 << 64) - 1, x["id"]) for x in items if x["own"] == low]
                asked = tree if low == high else [(x["fingerprint"] & (1 << 64) - 1, x["id"]) for x in items if x["own"] == high]
                found += _spanning_links(tree, asked, distance)
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return trees.select("low", "high", "items").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and component_id, the smallest doc_id it is linked with over any number of links.

    Documents link when their fingerprints differ in at most `distance` bits;
    texts without words link with each other. Rows without doc_id link with
    nothing and get no component_id. Rows that repeat a doc_id are one document
    with several texts.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    repeated = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("doc_id is not null and x != y")
    same = prints.join(repeated, "doc_id").join(distinct, "fingerprint").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    groups = components(links(distinct, distance).union(same))
    classes = distinct.join(groups, distinct["id"] == groups["node"], "left")
    classes = classes.select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    rows = prints.join(classes, "fingerprint", "left")
    text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return rows.select("doc_id", text, F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """`docs` with one row for each group of near duplicates, that of the smallest doc_id. Rows without doc_id stay."""
    kept = near_duplicates(docs, shingle, distance).where("doc_id = component_id").select("doc_id").distinct()
    first = Window.partitionBy("doc_id").orderBy("text")
    packed = docs.where("doc_id is not null").select("doc_id", "text", F.struct("*").alias("whole"))
    rows = packed.join(kept, "doc_id", "left_semi").withColumn("nth", F.row_number().over(first)).where("nth = 1")
    return rows.select("whole.*").union(docs.where("doc_id is null"))
