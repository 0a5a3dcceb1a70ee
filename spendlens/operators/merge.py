"""Keyed merges on immutable tables, expressed as joins.

Each merge returns the new table state as a DataFrame, so it can be checked
before it is written (to a new path) and published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_keep_non_null(
    target: DataFrame, batch: DataFrame, keys: list[str], update_cols: list[str]
) -> DataFrame:
    """Update only `update_cols` of matching keys; a NULL batch value keeps the old value.

    New keys are inserted with the batch values (NULL where the batch has none);
    target-only columns of new keys are NULL. An empty batch changes nothing.
    """
    t = target.alias("t")
    b = batch.select(*keys, *update_cols).withColumn("__in_batch", F.lit(True)).alias("b")
    joined = t.join(b, keys, "full")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update_cols:
            cols.append(F.coalesce(F.col("b." + c), F.col("t." + c)).alias(c))
        else:
            cols.append(F.col("t." + c).alias(c))
    return joined.select(*cols)


def upsert_overwrite(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Every batch column overwrites the stored row, NULLs included; other rows are unchanged.

    Target-only columns survive on matched keys and are NULL on new keys. Batch
    columns the target lacks are dropped. The batch must hold one row per key.
    Written as an anti-join plus a union rather than a full outer join: a
    daily batch is small next to the store, so Spark can broadcast its keys
    and the store's rows pass through without being shuffled.
    """
    shared = [c for c in target.columns if c in batch.columns and c != key]
    target_only = [c for c in target.columns if c not in batch.columns and c != key]
    fresh = batch.select(key, *shared)
    untouched = target.join(fresh.select(key), key, "left_anti")
    if target_only:
        kept = target.select(key, *target_only).join(fresh.select(key), key, "left_semi")
        fresh = fresh.join(kept, key, "left")
    else:
        fresh = fresh.select(key, *shared)
    return untouched.select(*target.columns).unionByName(fresh.select(*target.columns))
