"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
and read again as the next stage's documents. All but the last return the
columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import languages, packing, pii, repeats, simhash
from spendlens.llm.staging import staged


def _sized(docs: DataFrame) -> DataFrame:
    """`docs` with n_chars, where there is such a column, as long as the text now is."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has letters and is likely in one of the known languages."""
    found = languages.identify(docs, text=F.col("text"), declared=F.col("lang"), host=F.col("source"))
    return found.where("accepted").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle=3, distance=3)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the 20-word passages that stand earlier."""
    return _sized(repeats.remove_repeats(docs, window=20))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _sized(pii.redact_documents(docs))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places for all documents in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, end_id=0, capacity=2048)


STAGES = [
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
