"""CRM sync job: merge the window's changed leads and touches into the stored tables.

Checks run on the batch before anything is written: a NULL key or a leftover
NaN fails the job. Diagnostics (NULL profile, oversized IDs, duplicate
summary) are logged. The changed parts of the store are written as a new version
and committed only when complete, so a stopped run leaves the previous store
in force and a re-run with the same inputs reaches the same state.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame

from spendlens.operators import crm as C
from spendlens.operators import quality as Q
from spendlens.plans.storage import Parts, TableStore
from spendlens.session import staged

log = logging.getLogger(__name__)

#: The stores are split by their key, so that a batch rewrites only the parts it has rows for.
LEAD_PARTS, TOUCH_PARTS = Parts.by_key("estate_buy_id"), Parts.by_key("id")


def log_diagnostics(batch: DataFrame, key: str, ids: list[str], table: str) -> None:
    """Log NULL counts, IDs beyond 64 bits and repeated keys of a batch: a few rows for each column at most."""
    found = {
        "NULL values": Q.null_profile(batch),
        "oversized IDs": Q.oversized_ids(batch, ids),
        "duplicates": Q.duplicate_summary(batch, key, table),
    }
    for what, rows in found.items():
        log.info("%s, %s: %s", table, what, [row.asDict() for row in rows.collect()] or "none")


def sync_leads(
    crm_leads: DataFrame,
    crm_contacts: DataFrame,
    initial_store: DataFrame,
    store: TableStore,
    window: C.LoadWindow,
    run_ts: dt.datetime,
) -> str:
    """Merge changed leads into `lead_store` (starting from `initial_store` when the store has none); returns the new version."""
    changed = C.changed_leads_window(crm_leads, crm_contacts, window)
    log_diagnostics(changed, "estate_buy_id", ["estate_buy_id", "contacts_id", "deal_id", "estate_sell_id"], "crm_leads")
    batch = staged(C.lead_batch(crm_leads, crm_contacts, window), "lead-batch")
    C.assert_no_null_keys(batch, "estate_buy_id", "lead sync")
    C.assert_no_nan(batch, "lead sync")
    return store.update_parts("lead_store", LEAD_PARTS, LEAD_PARTS.of(batch), lambda rows: C.merge_leads(rows, batch, run_ts), initial_store)


def sync_touches(
    crm_touches: DataFrame,
    initial_store: DataFrame,
    store: TableStore,
    window: C.LoadWindow,
    run_ts: dt.datetime,
) -> str:
    """Merge changed touches into `touch_store` (starting from `initial_store` when the store has none); returns the new version."""
    changed = C.changed_touches_window(crm_touches, window)
    log_diagnostics(changed, "id", ["utm_campaign_id", "utm_ad_id", "utm_phrase_id"], "crm_touches")
    batch = staged(C.touch_batch(crm_touches, window), "touch-batch")
    C.assert_no_null_keys(batch, "id", "touch sync")
    return store.update_parts("touch_store", TOUCH_PARTS, TOUCH_PARTS.of(batch), lambda rows: C.merge_touches(rows, batch, run_ts), initial_store)
