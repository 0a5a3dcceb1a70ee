"""Removing passages that stand earlier in the corpus, by difference-cover anchors.

A window is `WINDOW` consecutive words. Two equal windows at any two places share
an anchor: positions taken modulo PERIOD cover all differences, so some pair of
aligned positions lies in COVER for both, at most PERIOD - 1 words into the
window, and the ANCHOR words from there are equal too. Three steps follow:

1. Hash the anchors only, and find those that occur more than once.
2. Extend: hash the whole windows around them, and find each one's first place.
3. Remove the words of all windows that are not the first.

Steps 1 and 2 send hashes to tasks by hash range, in arrays. Each task sends an
equal hash once, whatever number of copies it holds, so a passage that a third
of all documents share costs the receiving task a few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.staging import in_small_batches, shuffle_partitions
from spendlens.llm.tokens import text_slices

WINDOW = 20
PERIOD, COVER = 13, (0, 1, 3, 9)  # all differences modulo 13 occur between members of the cover
MAX_CACHED = 300_000
SLICE_BYTES = 4_000_000

#: Hashes (96 bits for windows, 64 for anchors) with their places: arrays of the same length, where each place is the
#: difference from the one before it, which packs well. Rows without hashes hold places already decided.
HASHES = "bucket int, a array<bigint>, b array<int>, doc array<bigint>, version array<int>, start array<int>"
OWNED = "bucket int, doc array<bigint>, version array<int>, start array<int>"
PLACES = "doc_id long, version int, starts array<int>"


class WordHashes(dict):
    """64-bit hashes of words, kept for words that return."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < MAX_CACHED:
            self[word] = value
        return value


def split_words(texts: pa.Array) -> list[list[bytes]]:
    """Words between ASCII white space, as bytes; a null text has none."""
    return [(text or b"").split() for text in texts.cast(pa.binary()).to_pylist()]


def _mix(left: np.ndarray, right: np.ndarray, seed: int) -> np.ndarray:
    x = left * np.uint64(0x9E3779B97F4A7C15 + 2 * seed) + right * np.uint64(0xC2B2AE3D27D4EB4F + 4 * seed)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def run_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """The hash of the `length` words from each position on, built from runs of 1, 2, 4, ... words."""
    total, done, run, size = None, 0, words, 1
    while True:
        if length & size:
            total = run if total is None else _mix(total[: len(run) - done], run[done:], seed + size)
            done += size
        if done == length:
            return total[: max(0, len(words) - length + 1)]
        run = _mix(run[: max(0, len(run) - size)], run[size:], seed)
        size *= 2


class _Flat:
    """The words of a slice of documents, one behind the other."""

    def __init__(self, batch: pa.RecordBatch, hashes: WordHashes):
        words = split_words(batch.column(2))
        counts = np.array([len(x) for x in words], dtype=np.int64)
        self.ends = np.cumsum(counts)
        self.hash = np.fromiter((hashes[w] for doc in words for w in doc), np.uint64, int(counts.sum()))
        self.row = np.repeat(np.arange(len(words)), counts)
        self.start = np.arange(len(self.row)) - (self.ends - counts)[self.row]
        self.left = self.ends[self.row] - np.arange(len(self.row))  # words from here to the document's end
        self.doc = batch.column(0).to_numpy(zero_copy_only=False)
        self.version = batch.column(1).to_numpy(zero_copy_only=False)

    def places(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.doc[self.row[at]], self.version[self.row[at]], self.start[at].astype(np.int32)


def _groups(keys: list[np.ndarray], same: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by `keys`, the most important first; where groups equal in the first `same` start; and their sizes."""
    order = np.argsort(keys[0], kind="stable") if len(keys) == 1 else np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys[:same]:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first = np.flatnonzero(new)
    return order, first, np.diff(np.append(first, len(order)))


def _elsewhere(places: tuple[np.ndarray, ...], order: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which places, in `order`, are not the first one of their group; equal rows have equal places."""
    leader = np.repeat(order[first], size)
    return np.logical_or.reduce([x[order] != x[leader] for x in places])


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(cuts, len(values)), pa.int32()), pa.array(values))


def _steps(values: np.ndarray, cuts: np.ndarray) -> pa.ListArray:
    """Lists that hold their first value and then differences."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    steps[cuts] = values[cuts]
    return _lists(steps, cuts)


def _summed(column: pa.ListArray) -> np.ndarray:
    """The values of lists made by `_steps`, one list behind the other."""
    steps, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy(zero_copy_only=False)
    sums, filled = np.cumsum(steps, dtype=steps.dtype), sizes[sizes > 0]
    first = np.cumsum(filled) - filled
    return sums - np.repeat(sums[first] - steps[first], filled)


def _by_bucket(n: int, a: np.ndarray, b: np.ndarray | None, places: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """A row for each bucket that gets hashes."""
    bucket = (a % np.uint64(n)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    more = _lists(np.zeros(0, np.int32), cuts * 0) if b is None else _lists(b[order], cuts)
    return _named([pa.array(bucket[order][cuts]), _lists(a[order].view(np.int64), cuts), more, *(_steps(x[order], cuts) for x in places)], HASHES)


def _decided(n: int, places: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """A row for each document that has decided places, without hashes."""
    order, cuts, _ = _groups(list(places), 2)
    doc, version, start = (x[order] for x in places)
    none = [_lists(np.zeros(0, kind), cuts * 0) for kind in (np.int64, np.int32)]
    return _named([pa.array((doc[cuts] % n).astype(np.int32)), *none, *(_steps(x, cuts) for x in (doc, version, start))], HASHES)


def _named(columns: list[pa.Array], schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in schema.split(", ")])


def _owned(n: int, doc: np.ndarray, version: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Places by the bucket that their document belongs to."""
    order = np.lexsort((start, version, doc, owner := (doc % n).astype(np.int32)))
    cuts = np.flatnonzero(np.diff(owner[order], prepend=-1))
    return _named([pa.array(owner[order][cuts]), *(_steps(x[order], cuts) for x in (doc, version, start))], OWNED)


def _exchanged(hashed: DataFrame, n: int, later_only: bool) -> DataFrame:
    """Places whose hash occurs elsewhere too, by document; with `later_only`, all but the first of each hash.

    One task gets all of a bucket's hashes, then all places of a bucket's
    documents: their number by task falls as the session's shuffle partitions grow.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        known = pa.array(table["a"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False) == 0)
        if len(decided := table.filter(known).combine_chunks()):
            yield _owned(n, *(_summed(decided.column(i).combine_chunks()) for i in (3, 4, 5)))
        if not len(asked := table.filter(pc.invert(known)).combine_chunks()):
            return
        a, b = (asked.column(i).combine_chunks().flatten().to_numpy() for i in (1, 2))
        doc, version, start = (_summed(asked.column(i).combine_chunks()) for i in (3, 4, 5))
        if later_only:
            order, first, size = _groups([a, b, doc, version, start], 2)
            found = _elsewhere((doc, version, start), order, first, size)
        else:
            order, _, size = _groups([a], 1)
            found = np.repeat(size > 1, size)
        if len(found := order[found]):
            yield _owned(n, doc[found], version[found], start[found])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            table = pa.Table.from_batches(rows)
            places = [_summed(table.column(i).combine_chunks()) for i in (1, 2, 3)]
            order, cuts, _ = _groups(places, 2)
            doc, version, start = (x[order] for x in places)
            yield _named([pa.array(doc[cuts]), pa.array(version[cuts]), _lists(start, cuts)], PLACES)

    return hashed.repartitionById(n, F.col("bucket")).mapInArrow(compare, OWNED).repartitionById(n, F.col("bucket")).mapInArrow(gather, PLACES)


def _anchors(n: int, window: int):
    length = window - PERIOD + 1
    cover = np.isin(np.arange(PERIOD), COVER)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in text_slices(batches, size=SLICE_BYTES):
            flat = _Flat(batch, known)
            at = np.flatnonzero(cover[flat.start % PERIOD] & (flat.left >= length))
            if not len(at):
                continue
            hashes = run_hashes(flat.hash, length)[at]
            order, first, size = _groups([hashes], 1)
            sent = np.sort(order[first])  # in the order of the texts again, in which places pack well
            yield _by_bucket(n, hashes[sent], None, flat.places(at[sent]))
            if len(again := order[np.repeat(size > 1, size)]):
                yield _decided(n, flat.places(at[again]))

    return hashed


def _windows(n: int, window: int):
    length = window - PERIOD + 1

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in text_slices(batches, size=SLICE_BYTES):
            batch = batch.filter(batch.column(3).is_valid())
            if not batch.num_rows:
                continue
            flat = _Flat(batch, known)
            near = np.zeros(len(flat.hash) + 1, np.int64)  # +1 where windows over an anchor start, -1 behind the last
            for begin, starts in zip(flat.ends - np.diff(flat.ends, prepend=0), batch.column(3), strict=True):
                anchor = starts.values.to_numpy()
                np.add.at(near, begin + np.maximum(anchor - (window - length), 0), 1)
                np.add.at(near, begin + anchor + 1, -1)
            at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (flat.left >= window))
            if not len(at):
                continue
            a, b = run_hashes(flat.hash, window)[at], (run_hashes(flat.hash, window, seed=1)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            places = flat.places(at)
            order, first, size = _groups([a, b, *places], 2)
            sent = np.sort(order[first])
            yield _by_bucket(n, a[sent], b[sent], flat.places(at[sent]))
            if len(later := order[_elsewhere(places, order, first, size)]):
                yield _decided(n, flat.places(at[later]))

    return hashed


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """(`docs` dealt by doc_id with `version`, the hash of the text; the starts of windows that stand earlier, by doc_id and version).

    Earlier means a smaller doc_id, or the same document and an earlier start.
    Rows that repeat a doc_id with another text are told apart by `version`, the
    smaller one first; rows that repeat the text too stand at the same place.
    Rows without doc_id neither lose words nor make others lose any.
    """
    if window < PERIOD + 1:
        raise ValueError(f"a window needs more than {PERIOD} words")
    n = shuffle_partitions(docs)
    known = in_small_batches(docs).withColumn("version", F.hash("text"))
    keys = [F.col("doc_id").cast("long").alias("doc_id"), "version", "text"]
    anchors = known.where("doc_id is not null").select(*keys).mapInArrow(_anchors(n, window), HASHES)
    shared = _exchanged(anchors, n, later_only=False)
    dealt = known.repartition(n, "doc_id")  # both joins below read this one exchange
    near = dealt.join(shared, ["doc_id", "version"], "left").select(*keys, "starts")
    return dealt, _exchanged(near.mapInArrow(_windows(n, window), HASHES), n, later_only=True)


def _kept(words: list[bytes], starts: np.ndarray | None, window: int) -> list[bytes]:
    if starts is None:
        return words
    covered = np.zeros(len(words) + window + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return [word for word, n in zip(words, np.cumsum(covered).tolist(), strict=False) if not n]


def _starts(value: pa.ListScalar) -> np.ndarray | None:
    return value.values.to_numpy() if value.is_valid else None


def repeat_summary(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """A row for each row of `docs`: doc_id, n_words, n_removed and kept_sha256, the SHA-256 of the kept words joined by a space.

    A null or empty text has no words and keeps none; equal rows with one doc_id lose the same words.
    """

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE_BYTES):
            words = split_words(batch.column(1))
            kept = [_kept(x, _starts(starts), window) for x, starts in zip(words, batch.column(2), strict=True)]
            sizes = np.array([len(x) for x in words], np.int64)
            digests = [hashlib.sha256(b" ".join(x)).hexdigest() for x in kept]
            removed = sizes - np.array([len(x) for x in kept], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(removed), pa.array(digests)], names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    dealt, repeats = repeated_windows(docs.select(F.col("doc_id").cast("long"), "text"), window)
    rows = dealt.join(repeats, ["doc_id", "version"], "left").select("doc_id", "text", "starts")
    return rows.mapInArrow(summed, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` without repeated passages: a text that loses words has the others joined by a space.

    Other texts stay as they are. Rows whose text loses all its words go.
    """
    packed = docs.select(F.col("doc_id").cast("long"), "text", F.struct("*").alias("whole"))
    dealt, repeats = repeated_windows(packed, window)

    @F.pandas_udf("string")
    def cut(texts, starts):
        return texts.combine(starts, lambda text, at: text if at is None else b" ".join(_kept(text.encode().split(), at, window)).decode())

    rows = dealt.join(repeats, ["doc_id", "version"], "left")
    texts = F.when(F.col("starts").isNull(), F.col("text")).otherwise(cut("text", "starts"))
    changed = rows.select("whole", "starts", texts.alias("new_text")).where("starts is null or new_text != ''")
    return changed.select(*(F.col("new_text").alias(x) if x == "text" else F.col("whole")[x].alias(x) for x in docs.columns))
