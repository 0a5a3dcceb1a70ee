"""Continuous ad-report ingestion on Structured Streaming.

Landed reports arrive as a stream of rows (file path, kind, cabinet, day,
landing time, body). Each micro-batch is appended to a landing log under its
batch id (rewriting that batch's folder on a replay, so a restart never
duplicates a landing); then only the cabinet-days it touched are recomputed
from the log: latest landing per kind, completeness, and the three fact
tables, whose touched slices are rewritten whole. Slices still incomplete are
kept in an `incomplete_slices` table with their age in days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.operators import ads as D
from spendlens.plans.ads import FACT_TABLES, load_facts
from spendlens.plans.storage import READERS_HAVE, TableStore
from spendlens.session import staged
from spendlens.sources.reports import REPORT_COLUMNS


def stream_report_ingest(
    reports: DataFrame,
    accounts: DataFrame,
    store: TableStore,
    window: D.DateWindow,
    checkpoint: str,
    clock,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Keep the three fact tables current as report files land (re-landings included).

    A slice that a later landing leaves incomplete loses its facts, as in a load of all reports at once.
    """
    log_root = f"{store.root}/_landing_log"
    spark = reports.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.select(*REPORT_COLUMNS).write.mode("overwrite").partitionBy("report_day").parquet(
            f"{log_root}/batch={batch_id:012d}"
        )
        # The batch is read back from its part of the log: kept in memory, each of its files would be read whole by one task.
        log = spark.read.parquet(log_root)
        touched = staged(log.where(F.col("batch") == batch_id).select("cabinet_id", "report_day").distinct(), "touched-slices")
        # The days one micro-batch touches are few; listing them prunes the log's day partitions.
        days = [r.report_day for r in touched.select("report_day").distinct().collect()]
        landed = log.where(F.col("report_day").isin(days)).select(*REPORT_COLUMNS)
        slice_reports = staged(D.loadable_reports(landed.join(touched, ["cabinet_id", "report_day"], "left_semi")), "landed-reports")
        status = D.report_slice_status(accounts, slice_reports, window).join(
            touched.withColumnRenamed("report_day", "day"), ["cabinet_id", "day"], "left_semi"
        )
        complete = status.where("complete").select("cabinet_id", F.col("day").alias("report_day")).distinct()
        ready = slice_reports.join(complete, ["cabinet_id", "report_day"], "left_semi")
        for kind, table in FACT_TABLES.items():
            load_facts(ready, touched, kind, store, clock(batch_id))
            store.drop_replaced(table, READERS_HAVE)
        now = clock(batch_id)
        pending = status.where(~F.col("complete")).select(
            "login", "cabinet_id", "day", "campaign_state", "placement_state", "criterion_state",
            F.datediff(F.lit(now.date()), F.col("day")).alias("age_days"),
        )
        previous = store.read_or("incomplete_slices", pending.limit(0))
        kept = previous.join(touched.withColumnRenamed("report_day", "day"), ["cabinet_id", "day"], "left_anti")
        store.write(kept.unionByName(pending), "incomplete_slices")

    writer = reports.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="5 minutes")
    return writer.start()
