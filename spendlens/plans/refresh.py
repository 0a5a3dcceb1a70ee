"""Bringing both marts up to date by rebuilding only the days that changes affect.

Every row of the marts belongs to one day and depends only on that day's facts and
on the leads created that day. A refresh therefore finds the days of new report
landings and of leads that the CRM sync changed, directly or through a touch, and
replaces these days' files. The result equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.time import ntz
from spendlens.operators import ads as D
from spendlens.operators import attribution as A
from spendlens.operators import marts as M
from spendlens.params import RunParams
from spendlens.plans import crm as crm_job
from spendlens.plans.ads import FACT_TABLES, load_facts
from spendlens.plans.marts import BY_DAY, CRITERION_VIEW, require_reconciled
from spendlens.plans.storage import TableStore
from spendlens.session import staged
from spendlens.sources.reports import accepted_lines, line_date
from spendlens.sources.tables import Tables

SLICE = ["cabinet_id", "report_day"]
LANDING = [*SLICE, "kind", "file_path"]


def load_new_landings(reports: DataFrame, accounts: DataFrame, store: TableStore, window: D.DateWindow, run_ts: dt.datetime) -> DataFrame:
    """Bring the facts of cabinet-days with new landings up to date; returns the days (date) that these reports have lines for.

    The table `loaded_landings` says which landing of each report the facts hold. A
    cabinet-day that a new landing leaves incomplete loses its facts.
    """
    landed = D.latest_landings(D.in_window(reports, window)).select(*LANDING)
    loaded = store.read_or("loaded_landings", landed.limit(0))
    slices = staged(landed.join(loaded, LANDING, "left_anti").select(*SLICE).distinct(), "changed-slices")
    if slices.isEmpty():
        return slices.select(F.col("report_day").alias("date"))
    changed = staged(D.loadable_reports(D.in_window(reports, window).join(slices, SLICE, "left_semi")), "landed-reports")
    complete = D.complete_slices(accounts, changed, window)
    ready = changed.join(complete, SLICE, "left_semi")
    for kind in FACT_TABLES:
        load_facts(ready, slices, kind, store, run_ts)
    replaced = reports.join(loaded.join(slices, SLICE, "left_semi").select("file_path"), "file_path", "left_semi")
    days = accepted_lines(changed).select(line_date().alias("date")).union(accepted_lines(replaced).select(line_date().alias("date")))
    days = staged(days.where("date is not null").distinct(), "changed-days")
    store.write(landed, "loaded_landings")
    return days


def _changed_rows(before: DataFrame, after: DataFrame, key: str, run_ts: dt.datetime) -> DataFrame:
    """Keys of the rows that a sync at `run_ts` wrote and that were not the same before."""
    row = F.xxhash64(*before.columns).alias("row")
    written = after.where(F.col("updated_at") == ntz(run_ts)).select(key, row)
    return written.join(before.select(key, row), [key, "row"], "left_anti").select(key)


def changed_lead_days(leads: tuple[DataFrame, DataFrame], touches: tuple[DataFrame, DataFrame], run_ts: dt.datetime) -> DataFrame:
    """Days (date) on which leads were created that a sync changed, themselves or by a touch; each store before and after it."""
    changed = _changed_rows(*leads, "estate_buy_id", run_ts)
    touched = staged(_changed_rows(*touches, "id", run_ts), "changed-touches")
    for store in touches:
        changed = changed.union(store.join(touched, "id", "left_semi").select("estate_buy_id"))
    changed = staged(changed.where("estate_buy_id is not null").distinct(), "changed-leads")
    found = [store.join(changed, "estate_buy_id", "left_semi").select(F.to_date("created_at").alias("date")) for store in leads]
    return found[0].union(found[1]).where("date is not null").distinct()


def rebuild_days(days: list[dt.date], tables: Tables, store: TableStore, run_ts: dt.datetime) -> None:
    """Rebuild both marts for `days`. Readers see the new days once they reconcile, and the old ones until then."""
    parts = [f"date={day}" for day in days]
    leads = store.read("lead_store").where(F.to_date("created_at").isin(days))
    touches = store.read("touch_store").join(leads.select("estate_buy_id"), "estate_buy_id", "left_semi")
    matched = staged(A.build_matched_leads(leads, touches, tables.campaigns, tables.project_map, run_ts), "matched-leads")
    costs = M.build_campaign_mart(store.read("campaign_facts", parts), matched, tables.cabinets, run_ts)
    campaign_version = store.stage(costs, "campaign_mart", BY_DAY)
    campaign_days = store.read_staged("campaign_mart", campaign_version)
    criteria = M.build_criterion_mart(campaign_days, store.read("criterion_facts", parts), matched)
    criterion_version = store.stage(criteria, "criterion_mart", BY_DAY)
    require_reconciled(campaign_days, store.read_staged("criterion_mart", criterion_version))
    store.commit("campaign_mart", campaign_version, parts)
    store.commit("criterion_mart", criterion_version, parts)
    store.publish_view("criterion_mart", CRITERION_VIEW, M.criterion_view_columns())


def refresh_changed_dates(tables: Tables, store: TableStore, p: RunParams) -> DataFrame:
    """Load new landings and CRM changes into `store` and rebuild the days of both marts that they affect.

    The store must hold both marts and the tables they were built from. Returns the
    criterion mart with `refreshed`, whether its day was rebuilt. Another call
    without new changes rebuilds nothing.
    """
    days = load_new_landings(tables.ad_reports, tables.ad_accounts, store, p.ad_window, p.run_ts)
    with store.reading("lead_store") as leads, store.reading("touch_store") as touches:
        crm_job.sync_leads(tables.crm_leads, tables.crm_contacts, leads, store, p.crm_window, p.run_ts)
        crm_job.sync_touches(tables.crm_touches, touches, store, p.crm_window, p.run_ts)
        after = store.read("lead_store"), store.read("touch_store")
        days = days.union(changed_lead_days((leads, after[0]), (touches, after[1]), p.run_ts))
        affected = sorted(row.date for row in days.distinct().collect())  # a row for each day
    if affected:
        rebuild_days(affected, tables, store, p.run_ts)
    for name in (*FACT_TABLES.values(), "lead_store", "touch_store", "campaign_mart", "criterion_mart"):
        store.drop_replaced(name)
    return store.read("criterion_mart").withColumn("refreshed", F.col("date").isin(affected) if affected else F.lit(False))
