"""Ad ingestion job: landed reports -> three fact tables and the campaign dimension.

Report bodies are read once, for all tables. Only complete slices (all three
reports present, readable and with their required columns) are rewritten, each
whole, and only the files of their days. The job then fails if any expected slice
was incomplete, listing them, after the complete ones are safely written. Re-running
on the same inputs gives identical tables, and a re-run after a stop finishes the work.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens import schemas as S
from spendlens.functions.time import ntz
from spendlens.operators import ads as D
from spendlens.plans.storage import Parts, TableStore
from spendlens.session import staged
from spendlens.sources.reports import ad_report_rejects

FACT_TABLES = {"campaign": "campaign_facts", "placement": "placement_facts", "criterion": "criterion_facts"}
FACT_KEYS = {
    "campaign": ["date", "cabinet_id", "campaign_id"],
    "placement": ["date", "cabinet_id", "campaign_id", "placement"],
    "criterion": ["date", "cabinet_id", "campaign_id", "ad_group_id", "criterion_id", "device"],
}
FACT_SCHEMAS = {"campaign": S.CAMPAIGN_FACTS, "placement": S.PLACEMENT_FACTS, "criterion": S.CRITERION_FACTS}


#: Incomplete slices that an error names.
SHOWN = 20
BY_DAY = Parts.by_column("date")


class IncompleteSlicesError(RuntimeError):
    """Some expected cabinet-days lacked a readable report; they were left untouched."""

    def __init__(self, total: int, examples: list[tuple]):
        self.total, self.slices = total, examples
        shown = ", ".join(f"{login}/{cabinet}/{day}" for login, cabinet, day in examples)
        more = f" and {total - len(examples)} more" if total > len(examples) else ""
        super().__init__(f"{total} incomplete report slices: {shown}{more}")


@dataclass
class IngestResult:
    versions: dict
    rejects: DataFrame
    n_incomplete: int
    incomplete: list  # the first SHOWN; the table `incomplete_report_slices` has all

    def raise_for_incomplete(self) -> None:
        if self.n_incomplete:
            raise IncompleteSlicesError(self.n_incomplete, self.incomplete)


def _empty_facts(spark, kind: str) -> DataFrame:
    schema = FACT_SCHEMAS[kind]
    return spark.createDataFrame([], schema).withColumn("created_at", ntz(dt.datetime(1970, 1, 1))).withColumn(
        "updated_at", ntz(dt.datetime(1970, 1, 1))
    ).limit(0)


def merge_fact_slices(target: DataFrame, fresh: DataFrame, slices: DataFrame, keys: list[str]) -> DataFrame:
    """Rewrite complete slices whole and upsert fresh rows dated outside their slice.

    Target rows of a replaced (cabinet_id, date) slice are dropped, as are target
    rows whose key a fresh row carries; every fresh row is then added.
    """
    s = slices.select("cabinet_id", F.col("report_day").alias("date")).distinct()
    kept = target.join(s, ["cabinet_id", "date"], "left_anti").join(fresh.select(*keys), keys, "left_anti")
    return kept.select(*target.columns).unionByName(fresh.select(*target.columns))


def ingest_ads(
    reports: DataFrame,
    accounts: DataFrame,
    campaigns: DataFrame,
    store: TableStore,
    window: D.DateWindow,
    run_ts: dt.datetime,
    fail_on_incomplete: bool = True,
) -> IngestResult:
    """Load the window's complete slices into the fact tables of `store` and refresh the campaigns.

    `campaigns` is the dimension to start from when the store has none yet.
    """
    landed = staged(D.loadable_reports(D.in_window(reports, window)), "landed-reports")  # the only look at report bodies
    status = staged(D.report_slice_status(accounts, landed, window), "slice-status")
    slices = status.where("complete").select("cabinet_id", F.col("day").alias("report_day")).distinct()
    ready = landed.join(slices, ["cabinet_id", "report_day"], "left_semi")
    versions = {table: load_facts(ready, slices, kind, store, run_ts) for kind, table in FACT_TABLES.items()}
    current = store.read_or("campaigns", campaigns)
    versions["campaigns"] = store.write(D.refresh_campaign_dimension(current, accounts, landed, window, run_ts), "campaigns")

    incomplete = status.where(~F.col("complete"))
    versions["incomplete_report_slices"] = store.write(incomplete, "incomplete_report_slices")
    examples = [(r.login, r.cabinet_id, r.day) for r in incomplete.orderBy("login", "day").limit(SHOWN).collect()]
    rejects = ad_report_rejects(D.in_window(reports, window))
    result = IngestResult(versions, rejects, incomplete.count(), examples)
    if fail_on_incomplete:
        result.raise_for_incomplete()
    return result


def load_facts(ready: DataFrame, slices: DataFrame, kind: str, store: TableStore, run_ts: dt.datetime) -> str:
    """Replace the facts of `slices` (cabinet_id, report_day) by those of the `ready` reports; returns the new version.

    Only the days of these slices, and those that their reports have lines for, are written.
    """
    stamp = ntz(run_ts)
    fresh = staged(D.daily_facts(ready, kind).withColumn("created_at", stamp).withColumn("updated_at", stamp), "fresh-facts")
    days = BY_DAY.of(fresh.select("date").union(slices.select("report_day")))
    return store.update_parts(
        FACT_TABLES[kind], BY_DAY, days,
        change=lambda rows: merge_fact_slices(rows, fresh, slices, FACT_KEYS[kind]),
        initial=_empty_facts(ready.sparkSession, kind),
    )
