"""Tables that an operator writes for itself between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import scratch_root

BATCH_ROWS = 1_000


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once as Parquet in the session's shared folder and read back.

    Later steps read the files instead of computing `df` again, also after an
    executor is lost.
    """
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """`docs`, with its session set to send texts to Python in batches of at most BATCH_ROWS rows.

    Spark's usual 10,000 rows are meant for numbers; so many texts fill a task's memory several times over.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return docs


def shuffle_partitions(df: DataFrame) -> int:
    """Partitions that the session's shuffles have; set it so that one fits a task's memory."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """About `most` rows, picked by a hash of their values so that a run repeated picks the same; all, if there are fewer."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000)) < int(0.97 * most / total * 1_000_000))
