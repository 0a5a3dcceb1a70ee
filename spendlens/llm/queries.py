"""The corpus operators over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import contamination, languages, neighbours, packing, pieces, pii, repeats, resampling, simhash, token_shards, vector_links, whitening
from spendlens.llm import toxicity as toxicity_chain
from spendlens.session import scratch_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in 20-word passages that occur earlier, and a digest of the rest."""
    return repeats.repeat_summary(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with the same label and a cosine of 0.98 or more."""
    return vector_links.near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.98)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of 3-word shingles, and groups of documents linked by at most 3 differing bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=3)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded with a SentencePiece model and decoded again."""
    return pieces.encode_pieces(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    table = _table(spark, folder, "embeddings")
    return neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, and that it is toxic."""
    return toxicity_chain.classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, with its source as host and the language its record declares."""
    docs = _table(spark, folder, "documents")
    found = languages.identify(docs, text=F.col("text"), declared=F.col("lang"), host=F.col("source"))
    return found.select("doc_id", "language", "probability", "accepted")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each raw web page, with what its markup declares and the host of its address."""
    pages = _table(spark, folder, "pages")
    visible = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    declared = F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z-]+)", 1), F.lit(""))
    found = languages.identify(pages, text=visible, declared=declared, host=F.try_parse_url("url", F.lit("HOST")))
    return found.select("page_id", "language", "probability", "accepted")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data found in each document."""
    return pii.scan_documents(_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token shards, and returns what the files hold for each document."""
    path = scratch_root(spark, "token-shards")
    token_shards.write_token_shards(_table(spark, folder, "documents"), path, _tokenizer(), end_id=2)
    return token_shards.token_summary(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places for all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer(), end_id=0, capacity=2048)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each document that stand in a 10-word passage of the benchmark, and the items they come from."""
    return contamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=16)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn by their likeness to the benchmark's texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=25, least_words=20, seed=7)
