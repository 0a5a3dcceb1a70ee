"""Attribution and mart jobs: matched leads, campaign mart, criterion mart and its view.

Each derived table is rebuilt whole as a new version. The criterion mart is
published only after the day-level reconciliation against the campaign mart
returns no rows; on a mismatch the previous published version stays.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators import attribution as A
from spendlens.operators import marts as M
from spendlens.operators import quality as Q
from spendlens.plans.storage import Parts, TableStore

log = logging.getLogger(__name__)

BY_DAY = Parts.by_column("date")
CRITERION_VIEW = "v_criterion_performance_daily"


def rebuild_matched_leads(
    lead_store: DataFrame, touch_store: DataFrame, campaigns: DataFrame, project_map: DataFrame,
    store: TableStore, run_ts: dt.datetime,
) -> DataFrame:
    matched = A.build_matched_leads(lead_store, touch_store, campaigns, project_map, run_ts)
    store.write(matched, "matched_leads")
    written = store.read("matched_leads")
    for row in written.groupBy("match_status").count().orderBy("match_status").collect():
        log.info("matched leads: %s = %d", row.match_status, row["count"])
    return written


def rebuild_campaign_mart(
    campaign_facts: DataFrame, matched: DataFrame, cabinets: DataFrame, store: TableStore, run_ts: dt.datetime
) -> DataFrame:
    mart = M.build_campaign_mart(campaign_facts, matched, cabinets, run_ts)
    store.write(mart, "campaign_mart", BY_DAY)
    return store.read("campaign_mart")


def rebuild_criterion_mart(
    campaign_mart: DataFrame, criterion_facts: DataFrame, matched: DataFrame, store: TableStore,
    cabinets_must_agree: bool = False,
) -> DataFrame:
    """Build and write the criterion mart, and publish it with its view once it reconciles with the campaign mart.

    Totals must agree for each day and, with `cabinets_must_agree`, for each cabinet.
    """
    mart = M.build_criterion_mart(campaign_mart, criterion_facts, matched)
    version = store.stage(mart, "criterion_mart", BY_DAY)
    staged = store.read_staged("criterion_mart", version)
    require_reconciled(campaign_mart, staged, cabinets_must_agree)
    store.commit("criterion_mart", version)
    store.publish_view("criterion_mart", CRITERION_VIEW, M.criterion_view_columns())
    return staged


def require_reconciled(campaign_mart: DataFrame, criterion_mart: DataFrame, cabinets_must_agree: bool = False) -> None:
    """Raise ReconciliationError unless the marts' totals agree for each day and, if asked, for each cabinet."""
    _require_none(Q.reconcile_by_day(campaign_mart, criterion_mart), "date")
    if cabinets_must_agree:
        _require_none(Q.reconcile_by_cabinet(campaign_mart, criterion_mart), "cabinet_name")


def _require_none(mismatches: DataFrame, key: str) -> None:
    sample = mismatches.orderBy(F.col(key).asc_nulls_last()).limit(20).collect()
    if sample:
        raise Q.ReconciliationError(f"criterion mart does not reconcile with the campaign mart per {key}: {sample}")
