"""Continuous versions of the CRM sync and best-touch selection, on Structured Streaming.

Each stream keeps, per key, the greatest version seen so far in Spark's
state store: a streaming `groupBy(key).agg(max(struct(order..., row...)))`.
In update mode every micro-batch emits the keys whose version it touched,
and `foreachBatch` merges them into the parts of the stored table that hold
them, and drops replaced files after a while. A late, older row never wins because `max` is order-free; replaying
a micro-batch after a restart gives the same state, since `max` is
idempotent and progress is checkpointed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens import rules
from spendlens.functions.time import ntz, unix_to_local
from spendlens.operators import attribution as A
from spendlens.operators import crm as C
from spendlens.operators.merge import upsert_overwrite
from spendlens.plans.storage import READERS_HAVE, Parts, TableStore
from spendlens.session import staged

Clock = Callable[[int], dt.datetime]


def _latest_by_key(stream: DataFrame, key: str, order: list[str]) -> DataFrame:
    rest = [c for c in stream.columns if c != key and c not in order]
    best = stream.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in order + rest])).alias("v"))
    return best.select(key, *[F.col("v." + c).alias(c) for c in order + rest])


def _start(
    updates: DataFrame,
    store: TableStore,
    table: str,
    initial: DataFrame,
    key: str,
    transform: Callable[[DataFrame, int], DataFrame],
    checkpoint: str,
    trigger_once: bool,
) -> StreamingQuery:
    columns, parts = initial.columns, Parts.by_key(key)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = staged(transform(batch, batch_id), "micro-batch")
        store.update_parts(table, parts, parts.of(rows), lambda current: upsert_overwrite(current, rows, key).select(*columns), initial)
        store.drop_replaced(table, READERS_HAVE)

    writer = updates.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def batch_clock(run_ts: dt.datetime) -> Clock:
    """Load time of micro-batch `n`: one second after `run_ts` per batch, for reproducible runs."""
    return lambda batch_id: run_ts + dt.timedelta(seconds=batch_id)


def stream_touch_sync(
    touches: DataFrame, initial: DataFrame, store: TableStore, checkpoint: str, clock: Clock,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Merge a stream of CRM touch rows into `touch_store`, newest version per id winning.

    Versions are ordered as in the batch sync: date_added, then the source
    updated_at, then the remaining columns; updated_at in the store becomes the
    load time of the batch that last wrote the row.
    """
    dated = touches.where("date_added is not null or updated_at is not null")  # others lie in no load window
    updates = _latest_by_key(dated, "id", ["date_added", "updated_at"])

    def stamp(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.withColumn("updated_at", ntz(clock(batch_id)))

    return _start(updates, store, "touch_store", initial, "id", stamp, checkpoint, trigger_once)


def stream_lead_sync(
    leads: DataFrame, contacts: DataFrame, initial: DataFrame, store: TableStore, window: C.LoadWindow,
    checkpoint: str, clock: Clock, trigger_once: bool = True,
) -> StreamingQuery:
    """Merge a stream of CRM lead rows (changed inside `window`) into `lead_store`.

    Contacts are a static side joined to each row, as in the batch window.
    The newest version per lead follows the batch order (date_modified,
    created_at, extracted_at, then every other column).
    """
    changed = leads.where(window.contains_ntz("created_at") | window.contains_unix("date_modified"))
    changed = changed.withColumn("date_modified", unix_to_local("date_modified", window.zone))
    joined = changed.join(
        contacts.select("contacts_id", "contacts_buy_phones", "contacts_buy_emails"), "contacts_id", "left"
    ).select(*C.LEAD_WINDOW_COLUMNS)
    updates = _latest_by_key(joined, "estate_buy_id", ["date_modified", "created_at", "extracted_at"])

    def clean(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = C.nan_to_null(batch, ["deal_sum", "deal_price"])
        rows = rows.withColumn("deal_sum", F.col("deal_sum").cast(rules.MONEY)).withColumn(
            "deal_price", F.col("deal_price").cast(rules.MONEY)
        )
        return rows.drop("extracted_at").withColumn("updated_at", ntz(clock(batch_id)))

    return _start(updates, store, "lead_store", initial, "estate_buy_id", clean, checkpoint, trigger_once)


def stream_best_touch(
    touches: DataFrame, store: TableStore, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Keep `best_touch` (one row per lead) current as touch rows arrive in any order."""
    keyed = touches.where(F.col("estate_buy_id").isNotNull()).select(
        "estate_buy_id", F.struct(*A.touch_rank_key(A.touch_tier())).alias("k")
    )
    updates = keyed.groupBy("estate_buy_id").agg(F.max("k").alias("b")).select(
        "estate_buy_id",
        F.col("b.id").alias("touch_id"),
        (-F.col("b.neg_tier")).cast("int").alias("tier"),
        F.col("b.date_added").alias("date_added"),
        F.col("b.updated_at").alias("updated_at"),
    )
    spark = touches.sparkSession
    initial = spark.createDataFrame(
        [], "estate_buy_id bigint, touch_id bigint, tier int, date_added timestamp_ntz, updated_at timestamp_ntz"
    )
    return _start(updates, store, "best_touch", initial, "estate_buy_id", lambda b, _: b, checkpoint, trigger_once)
