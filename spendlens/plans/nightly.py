"""The nightly chain, in the documented order.

ad ingestion -> CRM sync -> matching -> campaign mart -> criterion mart and view.
Every stage reads what the previous one committed to the store. An
incomplete ad slice does not stop the chain (its cabinet-day keeps its old
facts) but is reported; a failed reconciliation stops publication.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from spendlens.operators import quality as Q
from spendlens.params import RunParams
from spendlens.plans import ads as ads_job
from spendlens.plans import crm as crm_job
from spendlens.plans import marts as marts_job
from spendlens.plans.storage import TableStore
from spendlens.sources.tables import Tables


@dataclass
class NightlyReport:
    incomplete_slices: list = field(default_factory=list)
    cabinet_mismatches: int = 0
    tables: dict = field(default_factory=dict)


def nightly_refresh(tables: Tables, store: TableStore, p: RunParams, fail_on_mismatch: bool = True) -> NightlyReport:
    """Run the chain; by default it fails, before the criterion mart is published, when the marts' totals differ for a cabinet."""
    report = NightlyReport()
    ingest = ads_job.ingest_ads(
        tables.ad_reports, tables.ad_accounts, tables.campaigns, store, p.ad_window, p.run_ts,
        fail_on_incomplete=False,
    )
    report.incomplete_slices = ingest.incomplete
    crm_job.sync_leads(tables.crm_leads, tables.crm_contacts, tables.lead_store, store, p.crm_window, p.run_ts)
    crm_job.sync_touches(tables.crm_touches, tables.touch_store, store, p.crm_window, p.run_ts)
    matched = marts_job.rebuild_matched_leads(
        store.read("lead_store"), store.read("touch_store"), store.read("campaigns"), tables.project_map,
        store, p.run_ts,
    )
    campaign_mart = marts_job.rebuild_campaign_mart(
        store.read("campaign_facts"), matched, tables.cabinets, store, p.run_ts
    )
    criterion_mart = marts_job.rebuild_criterion_mart(
        campaign_mart, store.read("criterion_facts"), matched, store, cabinets_must_agree=fail_on_mismatch
    )
    if not fail_on_mismatch:
        report.cabinet_mismatches = Q.reconcile_by_cabinet(campaign_mart, criterion_mart).count()
    report.tables = {
        name: store.latest_version(name)
        for name in ("campaign_facts", "placement_facts", "criterion_facts", "campaigns", "lead_store",
                     "touch_store", "matched_leads", "campaign_mart", "criterion_mart")
    }
    return report


def nightly_result(tables: Tables, store: TableStore, p: RunParams) -> DataFrame:
    """Run the chain and return the criterion view, also where totals differ, for inspection."""
    nightly_refresh(tables, store, p, fail_on_mismatch=False)
    from spendlens.operators.marts import criterion_view

    return criterion_view(store.read("criterion_mart"))
