"""CRM extracts: load windows, version selection and merges into the stored tables.

The window filters compare raw columns with literal bounds (Unix seconds for
`date_modified`), so Parquet and JDBC sources receive them as pushed filters.
Version selection is a grouped `max` over an ordering struct: it aggregates on
the map side, so a key with many versions never gathers in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens import rules
from spendlens.functions.time import epoch_seconds, ntz, unix_to_local
from spendlens.operators.merge import upsert_overwrite

LEAD_WINDOW_COLUMNS = (
    "estate_buy_id", "created_at", "date_modified", "status_name", "custom_status_name", "deal_id", "deal_sum",
    "channel_type", "channel_name", "channel_medium", "utm_source", "utm_medium", "utm_campaign", "utm_content",
    "contacts_id", "contacts_buy_phones", "contacts_buy_emails", "contacts_buy_dob", "contacts_buy_marital_status",
    "contacts_buy_geo_country_name", "contacts_buy_geo_city_name", "contacts_buy_geo_region_name", "manager_id",
    "call_center_manager_id", "agent_name", "agency_name", "category", "deal_price", "deal_date",
    "deal_program_name", "estate_sell_id", "extracted_at",
)


@dataclass(frozen=True)
class LoadWindow:
    """Half-open window [start, end) of local wall-clock times in `zone`."""

    start: dt.datetime
    end: dt.datetime
    zone: str = rules.LOCAL_ZONE

    @classmethod
    def month_to_date(cls, target: dt.date, zone: str = rules.LOCAL_ZONE) -> "LoadWindow":
        start = dt.datetime.combine(target.replace(day=1), dt.time())
        return cls(start, dt.datetime.combine(target + dt.timedelta(days=1), dt.time()), zone)

    @classmethod
    def full(cls, target: dt.date, start: dt.date = rules.HISTORY_START, zone: str = rules.LOCAL_ZONE):
        return cls(dt.datetime.combine(start, dt.time()), dt.datetime.combine(target + dt.timedelta(days=1), dt.time()), zone)

    def contains_ntz(self, c: str) -> Column:
        return (F.col(c) >= ntz(self.start)) & (F.col(c) < ntz(self.end))

    def contains_unix(self, c: str) -> Column:
        lo, hi = epoch_seconds(self.start, self.zone), epoch_seconds(self.end, self.zone)
        return (F.col(c) >= F.lit(lo)) & (F.col(c) < F.lit(hi))


# ---------------------------------------------------------------- windows


def changed_leads_window(crm_leads: DataFrame, crm_contacts: DataFrame, window: LoadWindow) -> DataFrame:
    """Lead rows created or modified inside the window, with contact phones and emails.

    `date_modified` (Unix seconds) is output as local wall-clock time. A contact
    stored k times yields k rows, as a plain left join does.
    """
    changed = crm_leads.where(window.contains_ntz("created_at") | window.contains_unix("date_modified"))
    changed = changed.withColumn("date_modified", unix_to_local("date_modified", window.zone))
    contacts = crm_contacts.select("contacts_id", "contacts_buy_phones", "contacts_buy_emails")
    return changed.join(contacts, "contacts_id", "left").select(*LEAD_WINDOW_COLUMNS)


def changed_touches_window(crm_touches: DataFrame, window: LoadWindow) -> DataFrame:
    """Touch rows added or updated inside the window, unchanged."""
    return crm_touches.where(window.contains_ntz("date_added") | window.contains_ntz("updated_at"))


def schema_drift(batch: DataFrame, store: DataFrame, name: str) -> DataFrame:
    """Columns in which a batch and the stored table `name` differ, from their schemas alone.

    A merge discards those that only the batch has (dropped), leaves those unfilled
    that only the store has (missing), and converts those of another type (type).
    """
    new, old = ({f.name: f.dataType.simpleString() for f in df.schema} for df in (batch, store))
    issues = {c: "dropped" for c in new if c not in old} | {c: "missing" for c in old if c not in new}
    issues |= {c: "type" for c in new if c in old and new[c] != old[c]}
    return store.sparkSession.createDataFrame([(name, *x) for x in sorted(issues.items())], "store string, column_name string, issue string")


# ---------------------------------------------------------------- versions


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per `key`: the greatest by `order`, then by every other column in table order.

    NULLs count lowest and text compares in binary order, so the result does not
    depend on row order or partitioning; identical rows count once.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    fields = [F.col(c) for c in order + rest]
    best = df.groupBy(key).agg(F.max(F.struct(*fields)).alias("v"))
    return best.select(key, *[F.col("v." + c).alias(c) for c in order + rest]).select(*df.columns)


def latest_lead_versions(crm_leads: DataFrame) -> DataFrame:
    """The current version of every lead: latest date_modified, created_at, extracted_at."""
    return latest_per_key(crm_leads, "estate_buy_id", ["date_modified", "created_at", "extracted_at"])


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NaN in double columns becomes NULL."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    cols = doubles if cols is None else [c for c in cols if c in doubles]
    return df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def assert_no_null_keys(df: DataFrame, key: str, what: str) -> None:
    """Fail before writing when a batch holds a NULL key."""
    if key not in df.columns:
        raise ValueError(f"{what}: key column {key} is missing")
    if df.where(F.col(key).isNull()).limit(1).count() > 0:
        raise ValueError(f"{what}: batch holds NULL {key}")


def assert_no_nan(df: DataFrame, what: str) -> None:
    """Fail before writing when a NaN is left in any double column."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not doubles:
        return
    cond = None
    for c in doubles:
        t = F.isnan(c)
        cond = t if cond is None else cond | t
    if df.where(cond).limit(1).count() > 0:
        raise ValueError(f"{what}: NaN left in {doubles}")


def lead_batch(crm_leads: DataFrame, crm_contacts: DataFrame, window: LoadWindow) -> DataFrame:
    """Changed leads of the window, one current version per lead, money as decimal(24,6)."""
    changed = changed_leads_window(crm_leads, crm_contacts, window)
    current = latest_per_key(changed, "estate_buy_id", ["date_modified", "created_at", "extracted_at"])
    cleaned = nan_to_null(current, ["deal_sum", "deal_price"])
    return cleaned.withColumn("deal_sum", F.col("deal_sum").cast(rules.MONEY)).withColumn(
        "deal_price", F.col("deal_price").cast(rules.MONEY)
    )


def merge_leads(lead_store: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The lead store after overwriting batch keys (NULLs included) and adding new ones."""
    stamped = batch.withColumn("updated_at", ntz(run_ts))
    return upsert_overwrite(lead_store, stamped, "estate_buy_id")


def touch_batch(crm_touches: DataFrame, window: LoadWindow) -> DataFrame:
    """Changed touches of the window, one row per id: latest date_added, then updated_at."""
    changed = changed_touches_window(crm_touches, window)
    return latest_per_key(changed, "id", ["date_added", "updated_at"])


def merge_touches(touch_store: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The touch store after overwriting batch ids; updated_at records the load time."""
    stamped = batch.withColumn("updated_at", ntz(run_ts))
    return upsert_overwrite(touch_store, stamped, "id")


def sync_crm_leads(
    lead_store: DataFrame, crm_leads: DataFrame, crm_contacts: DataFrame, window: LoadWindow, run_ts: dt.datetime,
    check: bool = True,
) -> DataFrame:
    """Merge the window's changed leads into the lead store; checks run before any write."""
    batch = lead_batch(crm_leads, crm_contacts, window)
    if check:
        assert_no_null_keys(batch, "estate_buy_id", "lead sync")
    return merge_leads(lead_store, batch, run_ts)


def sync_crm_touches(
    touch_store: DataFrame, crm_touches: DataFrame, window: LoadWindow, run_ts: dt.datetime, check: bool = True
) -> DataFrame:
    batch = touch_batch(crm_touches, window)
    if check:
        assert_no_null_keys(batch, "id", "touch sync")
    return merge_touches(touch_store, batch, run_ts)
