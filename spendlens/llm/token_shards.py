"""Token ids of a corpus in compact binary shards with access to single documents.

A shard holds the ids of some thousand consecutive documents: one zstandard
frame for each document, one behind the other in `payload`, and the index:
`doc_ids`, `n_tokens` and `offsets` (where each frame starts). All frames use
one dictionary, trained on the ids of a sample of documents, so short documents
compress well on their own. Each shard names the SHA-256 of its dictionary; the
dictionary itself is in the table `dictionary` beside the table `shards`.

Both tables are Parquet, written by Spark: a lost task writes its shards again,
and any store that Spark reads can hold them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.staging import bounded_sample, in_small_batches, shuffle_partitions
from spendlens.llm.tokens import word_encoder, text_slices

#: Documents whose ids train the dictionary; it only affects the size of the files.
DICTIONARY_DOCS = 1_000
DICTIONARY_BYTES = 64 * 1024

SHARDS = (
    "part int, shard int, dictionary_sha256 string, n_ids long, "
    "doc_ids array<bigint>, n_tokens array<int>, offsets array<bigint>, payload binary"
)


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A zstandard dictionary from the ids of up to DICTIONARY_DOCS documents."""

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encoder, samples = word_encoder(tokenizer), []
        for batch in text_slices(batches):
            samples += [_packed(x, end_id) for x in encoder.ids(_texts(batch))]
        if not samples:
            return
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:  # too few samples to train on: the ids themselves serve as dictionary
            dictionary = b"".join(samples)[-DICTIONARY_BYTES:]
        yield pa.RecordBatch.from_pydict({"dictionary": [dictionary]})

    rows = bounded_sample(docs.select("doc_id", "text"), DICTIONARY_DOCS).repartition(1).mapInArrow(train, "dictionary binary").collect()
    return bytes(rows[0].dictionary) if rows else b""


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text in `docs`, in ascending doc_id order, each followed by `end_id`.

    Null texts count as empty and documents without doc_id come first. Rows that
    repeat a doc_id are kept, one behind the other. An empty table gives no shards.
    """
    spark = in_small_batches(docs).sparkSession
    dictionary = train_dictionary(docs, tokenizer, end_id)
    sha256 = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(sha256, dictionary)], "sha256 string, dictionary binary").write.parquet(f"{path}/dictionary")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = word_encoder(tokenizer), _compressor(dictionary)
        part = TaskContext.get().partitionId()
        for shard, batch in enumerate(text_slices(batches)):
            ids = [x + np.uint32(end_id).tobytes() for x in encoder.ids(_texts(batch))]
            frames = [compressor.compress(_packed(x)) for x in ids]
            counts = np.array([len(x) // 4 for x in ids], dtype=np.int32)
            offsets = np.cumsum([0, *map(len, frames)])[:-1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([shard], pa.int32()),
                    pa.array([sha256]),
                    pa.array([int(counts.sum())], pa.int64()),
                    _one_list(batch.column(0)),
                    _one_list(pa.array(counts)),
                    _one_list(pa.array(offsets, pa.int64())),
                    pa.array([b"".join(frames)], pa.binary()),
                ],
                names=["part", "shard", "dictionary_sha256", "n_ids", "doc_ids", "n_tokens", "offsets", "payload"],
            )

    ordered = docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs), "doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, SHARDS).write.parquet(f"{path}/shards")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with `first`: how many ids all earlier shards hold together."""
    shards = spark.read.schema(SHARDS).parquet(f"{path}/shards")
    # Sums by part first, so the window over everything has one row for each part.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    in_part = Window.partitionBy("part").orderBy("shard")
    within = shards.select("part", "shard", (F.sum("n_ids").over(in_part) - F.col("n_ids")).alias("before_shard"))
    starts = within.join(before, "part").select("part", "shard", (F.col("before_part") + F.col("before_shard")).alias("first"))
    return shards.join(F.broadcast(starts) if _few(shards) else starts, ["part", "shard"])


def _few(shards: DataFrame, most: int = 200_000) -> bool:
    """Whether the shards' starts (24 bytes each) are small enough to send to every task."""
    return shards.select("part").limit(most + 1).count() <= most


def document_ids(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of one document (a list for each row with that doc_id), decompressing nothing else."""
    dictionary = _dictionary(spark, path)
    shards = spark.read.schema(SHARDS).parquet(f"{path}/shards")
    entries = shards.where(F.array_contains("doc_ids", doc_id)).select(
        F.explode(F.arrays_zip("doc_ids", "offsets", "n_tokens")).alias("entry"), "payload"
    )
    frames = entries.where(F.col("entry.doc_ids") == doc_id).select(
        F.expr("substring(payload, cast(entry.offsets + 1 as int), 8 * entry.n_tokens + 64)").alias("frame")
    )
    decompressor = _decompressor(dictionary)
    return [_unpacked(decompressor.decompressobj().decompress(bytes(row.frame))).tolist() for row in frames.collect()]


def token_summary(spark: SparkSession, path: str) -> DataFrame:
    """What the shards hold: a row for each document with doc_id, start (ids of all documents before it), n_tokens
    and ids_crc32 (of its ids as little-endian uint32). Every frame is read and decompressed for it."""
    dictionary = _dictionary(spark, path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = _decompressor(dictionary)
        for batch in batches:
            for first, doc_ids, counts, offsets, payload in zip(*batch.columns, strict=True):
                counts, offsets, payload = counts.values.to_numpy(), offsets.values.to_numpy(), payload.as_buffer()
                ends = [*offsets[1:].tolist(), payload.size]
                frames = (payload[start:end] for start, end in zip(offsets.tolist(), ends, strict=True))
                ids = (_unpacked(decompressor.decompress(frame)) for frame in frames)
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.values,
                        pa.array(first.as_py() + np.cumsum(counts, dtype=np.int64) - counts),
                        pa.array(counts.astype(np.int64)),
                        pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    shards = read_token_shards(spark, path).select("first", "doc_ids", "n_tokens", "offsets", "payload")
    return shards.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _dictionary(spark: SparkSession, path: str) -> bytes:
    row = spark.read.parquet(f"{path}/dictionary").first()
    data = bytes(row.dictionary)
    if hashlib.sha256(data).hexdigest() != row.sha256:
        raise ValueError(f"the dictionary in {path} is not the one its shards were written with")
    return data


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch.column(1).to_pylist()]


def _packed(ids: bytes, end_id: int | None = None) -> bytes:
    """Ids as they are stored: two bytes each where all fit, else four; the first byte says which."""
    values = np.frombuffer(ids, dtype="<u4")
    if end_id is not None:
        values = np.append(values, np.uint32(end_id))
    return b"\x02" + values.astype("<u2").tobytes() if values.max(initial=0) < 65_536 else b"\x04" + values.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=f"<u{data[0]}", offset=1).astype("<u4")


def _compressor(dictionary: bytes):
    import zstandard

    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _decompressor(dictionary: bytes):
    import zstandard

    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _one_list(values: pa.Array) -> pa.ListArray:
    """A column of one row that holds all `values`."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
