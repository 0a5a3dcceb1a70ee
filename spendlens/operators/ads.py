"""Ad-report ingestion: coverage, completeness, daily facts and the campaign dimension.

One plan covers every account and day at once: report bodies are parsed
inside their rows, aggregated to the fact grain per cabinet-day, and only
complete slices (all three reports present and readable) are loaded.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens import rules
from spendlens.functions.text import unicode_strip
from spendlens.functions.time import day, ntz
from spendlens.sources.reports import accepted_lines, line_date, with_report_layout


@dataclass(frozen=True)
class DateWindow:
    """Inclusive range of report days."""

    start: dt.date
    end: dt.date

    @classmethod
    def month_to_date(cls, target: dt.date) -> "DateWindow":
        return cls(target.replace(day=1), target)

    @classmethod
    def full(cls, target: dt.date, start: dt.date = rules.HISTORY_START) -> "DateWindow":
        return cls(start, target)


# ---------------------------------------------------------------- coverage


def expected_report_slices(accounts: DataFrame, window: DateWindow) -> DataFrame:
    """Every account and day of the window; cabinet_id falls back to the login."""
    if window.start > window.end:
        days = F.array().cast("array<date>")
    else:
        days = F.sequence(day(window.start), day(window.end))
    cabinet = F.coalesce(F.nullif(F.col("cabinet_id"), F.lit("")), F.col("login"))
    return accounts.select("login", cabinet.alias("cabinet_id"), F.explode(days).alias("day"))


def latest_landings(reports: DataFrame, earliest: bool = False) -> DataFrame:
    """Only the latest landing per (cabinet_id, report_day, kind): greatest landed_at, then file_path.

    The choice is made on the small key columns, then joined back by file_path,
    so report bodies are read once and never shuffled through an aggregate.
    """
    keys = reports.select("cabinet_id", "report_day", "kind", F.struct("landed_at", "file_path").alias("k"))
    agg = F.min("k") if earliest else F.max("k")
    chosen = keys.groupBy("cabinet_id", "report_day", "kind").agg(agg.alias("k")).select(
        F.col("k.file_path").alias("file_path")
    )
    return reports.join(chosen, "file_path", "left_semi")


def report_states(reports: DataFrame) -> DataFrame:
    """State of each report row: ok, empty or failed (see `with_report_layout`)."""
    return with_report_layout(reports).select(
        "file_path", "kind", "cabinet_id", "report_day", "landed_at", "state", "accepted"
    )


def report_slice_status(accounts: DataFrame, reports: DataFrame, window: DateWindow) -> DataFrame:
    """Completeness of the three reports for every expected cabinet-day."""
    expected = expected_report_slices(accounts, window)
    states = report_states(latest_landings(in_window(reports, window)))
    by_slice = states.groupBy(F.col("cabinet_id"), F.col("report_day").alias("day")).agg(
        *[F.max(F.when(F.col("kind") == k, F.col("state"))).alias(f"{k}_state") for k in rules.REPORT_KINDS]
    )
    out = expected.join(by_slice, ["cabinet_id", "day"], "left")
    cols = [F.coalesce(F.col(f"{k}_state"), F.lit("missing")).alias(f"{k}_state") for k in rules.REPORT_KINDS]
    out = out.select("login", "cabinet_id", "day", *cols)
    complete = None
    for k in rules.REPORT_KINDS:
        t = F.col(f"{k}_state").isin("ok", "empty")
        complete = t if complete is None else complete & t
    return out.withColumn("complete", complete)


def complete_slices(accounts: DataFrame, reports: DataFrame, window: DateWindow) -> DataFrame:
    """Distinct (cabinet_id, report_day) slices whose three reports are all ok or empty."""
    return (
        report_slice_status(accounts, reports, window)
        .where("complete")
        .select("cabinet_id", F.col("day").alias("report_day"))
        .distinct()
    )


def incomplete_slices(accounts: DataFrame, reports: DataFrame, window: DateWindow) -> DataFrame:
    return report_slice_status(accounts, reports, window).where(~F.col("complete"))


def in_window(reports: DataFrame, window: DateWindow) -> DataFrame:
    return reports.where(F.col("report_day").between(day(window.start), day(window.end)))


def report_required_columns(reports: DataFrame) -> DataFrame:
    """Latest-landing reports with data rows whose header lacks a required column."""
    laid = with_report_layout(latest_landings(reports)).where(F.col("accepted") > 0)
    return (
        laid.select("file_path", "kind", "cabinet_id", "report_day", _missing_columns().alias("missing"))
        .where(F.size("missing") > 0)
    )


def _missing_columns() -> Column:
    """The required columns that a laid-out report's header lacks, in order."""
    required = F.when(F.lit(False), F.array())
    for kind, names in rules.REQUIRED_COLUMNS.items():
        required = required.when(F.col("kind") == kind, F.array(*[F.lit(n) for n in names]))
    return F.array_sort(F.array_except(required, F.col("header")))


def loadable_reports(reports: DataFrame) -> DataFrame:
    """Latest landings with their layout instead of their body.

    A report with data rows that lacks a required column counts as failed, which
    leaves its cabinet-day incomplete and all others as they are.
    """
    laid = with_report_layout(latest_landings(reports)).drop("body")
    lacking = (F.col("accepted") > 0) & (F.size(_missing_columns()) > 0)
    return laid.withColumn("state", F.when(lacking, F.lit("failed")).otherwise(F.col("state")))


# ---------------------------------------------------------------- facts


def _as_count(c: Column) -> Column:
    return F.coalesce(c.try_cast("bigint"), F.lit(0).cast("bigint"))


def _as_id(c: Column) -> Column:
    return F.coalesce(c.try_cast("bigint"), F.lit(0).cast("bigint"))


def _as_cost(c: Column) -> Column:
    micros = F.coalesce(c.try_cast("decimal(32,6)"), F.lit(0).cast("decimal(32,6)"))
    return (micros / F.lit(rules.MICROS_PER_UNIT)).cast(rules.MONEY)


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


_MEASURES = ("impressions", "clicks", "cost")

# Per kind: (key columns after date and cabinet_id, raw grouping fields, extra measures).
_FACT_SHAPES = {
    "campaign": (("campaign_id",), ("CampaignId", "CampaignName", "CampaignType"), ()),
    "placement": (("campaign_id", "placement"), ("CampaignId", "CampaignName", "CampaignType"), ("bounces",)),
    "criterion": (
        ("campaign_id", "ad_group_id", "criterion_id", "device"),
        (
            "CampaignId",
            "CampaignName",
            "CampaignType",
            "AdGroupId",
            "AdGroupName",
            "CriterionId",
            "Criterion",
            "Device",
        ),
        (),
    ),
}

FACT_COLUMNS = {
    "campaign": (
        "date", "cabinet_id", "campaign_id", "campaign_name", "campaign_type", "impressions", "clicks", "cost",
    ),
    "placement": (
        "date", "cabinet_id", "campaign_id", "placement", "campaign_name", "campaign_type", "impressions",
        "clicks", "cost", "bounces",
    ),
    "criterion": (
        "date", "cabinet_id", "campaign_id", "ad_group_id", "criterion_id", "device", "campaign_name",
        "campaign_type", "ad_group_name", "criterion", "impressions", "clicks", "cost",
    ),
}


def daily_facts(reports: DataFrame, kind: str, on_collision: str = "keep_greatest") -> DataFrame:
    """Daily facts of one report kind from the given report rows (use the latest landings).

    Lines with an invalid Date are dropped. Lines are summed per cabinet, date and
    the raw text of the grouping fields. Several raw groups can map to one fact
    key (two names for one campaign ID, or two bad IDs that both become 0); by
    default only the group with the greatest raw tuple is kept, as a row-by-row
    upsert in sorted group order would leave it. `on_collision='sum'` adds them instead.
    """
    keys, raw_fields, extra = _FACT_SHAPES[kind]
    lines = accepted_lines(reports.where(F.col("kind") == kind))
    f = F.col("fields")
    typed = lines.select(
        "cabinet_id",
        line_date().alias("date"),
        *[_text(f[r]).alias("raw_" + r) for r in raw_fields],
        _as_count(f["Impressions"]).alias("impressions"),
        _as_count(f["Clicks"]).alias("clicks"),
        _as_cost(f["Cost"]).alias("cost"),
        *([_as_count(f["Bounces"]).alias("bounces")] if "bounces" in extra else []),
        *([unicode_strip(_text(f["Placement"])).alias("placement")] if kind == "placement" else []),
    ).where(F.col("date").isNotNull())
    group_cols = ["cabinet_id", "date"] + ["raw_" + r for r in raw_fields] + (
        ["placement"] if kind == "placement" else []
    )
    measures = list(_MEASURES) + list(extra)
    summed = typed.groupBy(*group_cols).agg(
        *[F.sum(m).cast(rules.MONEY if m == "cost" else "bigint").alias(m) for m in measures]
    )
    named = summed.select(
        "date",
        "cabinet_id",
        *[F.col("raw_" + r) for r in raw_fields],
        _as_id(F.col("raw_CampaignId")).alias("campaign_id"),
        F.col("raw_CampaignName").alias("campaign_name"),
        F.col("raw_CampaignType").alias("campaign_type"),
        *(
            [
                _as_id(F.col("raw_AdGroupId")).alias("ad_group_id"),
                _as_id(F.col("raw_CriterionId")).alias("criterion_id"),
                F.col("raw_Device").alias("device"),
                F.col("raw_AdGroupName").alias("ad_group_name"),
                F.col("raw_Criterion").alias("criterion"),
            ]
            if kind == "criterion"
            else []
        ),
        *(["placement"] if kind == "placement" else []),
        *measures,
    )
    fact_key = ["date", "cabinet_id"] + list(keys)
    out_cols = FACT_COLUMNS[kind]
    payload = [c for c in out_cols if c not in fact_key]
    if on_collision == "sum":
        names = [c for c in payload if c not in measures]
        resolved = named.groupBy(*fact_key).agg(
            *[F.max(c).alias(c) for c in names],
            *[F.sum(m).cast(rules.MONEY if m == "cost" else "bigint").alias(m) for m in measures],
        )
        return resolved.select(*out_cols)
    winner = F.max(F.struct(*[F.col("raw_" + r) for r in raw_fields], *[F.col(c) for c in payload]))
    resolved = named.groupBy(*fact_key).agg(winner.alias("w"))
    return resolved.select(*fact_key, *[F.col("w." + c).alias(c) for c in payload]).select(*out_cols)


def campaign_daily_facts(reports: DataFrame) -> DataFrame:
    return daily_facts(latest_landings(reports), "campaign")


def placement_daily_facts(reports: DataFrame) -> DataFrame:
    return daily_facts(latest_landings(reports), "placement")


def criterion_daily_facts(reports: DataFrame) -> DataFrame:
    return daily_facts(latest_landings(reports), "criterion")


def reports_of_complete_slices(accounts: DataFrame, reports: DataFrame, window: DateWindow) -> DataFrame:
    """Latest landings of every kind for the complete slices of the window."""
    latest = latest_landings(in_window(reports, window))
    ready = complete_slices(accounts, reports, window)
    return latest.join(ready, ["cabinet_id", "report_day"], "left_semi")


def window_facts(accounts: DataFrame, reports: DataFrame, window: DateWindow, kind: str) -> DataFrame:
    """Facts of one kind for the complete slices of the window, from an empty store."""
    return daily_facts(reports_of_complete_slices(accounts, reports, window), kind)


# ---------------------------------------------------------------- campaign dimension


def reported_campaigns(accounts: DataFrame, reports: DataFrame, window: DateWindow) -> DataFrame:
    """Name, type and cabinet each complete slice reports per campaign_id; last slice wins.

    Slices are ordered by (login, day); within a report the first line of each
    raw CampaignId gives its name and type, and later raw IDs of one campaign_id
    win over earlier ones.
    """
    expected = expected_report_slices(accounts, window).select(
        "login", "cabinet_id", F.col("day").alias("report_day")
    )
    campaign_reports = reports_of_complete_slices(accounts, reports, window).where(F.col("kind") == "campaign")
    lines = accepted_lines(campaign_reports)
    f = F.col("fields")
    with_facts = (
        lines.where(line_date().isNotNull()).select("file_path").distinct()
    )
    firsts = (
        lines.join(with_facts, "file_path", "left_semi")
        .select(
            "file_path",
            "cabinet_id",
            "report_day",
            f["CampaignId"].alias("raw_id"),
            F.struct(
                F.col("line_no"), f["CampaignName"].alias("name"), f["CampaignType"].alias("type")
            ).alias("first"),
        )
        .groupBy("file_path", "cabinet_id", "report_day", "raw_id")
        .agg(F.min("first").alias("first"))
    )
    per_slice = firsts.join(expected, ["cabinet_id", "report_day"], "inner")
    ranked = per_slice.select(
        _as_id(F.col("raw_id")).alias("campaign_id"),
        F.struct(
            F.col("login"),
            F.col("report_day"),
            F.col("first.line_no").alias("line_no"),
            F.col("first.name").alias("campaign_name"),
            F.col("first.type").alias("ad_network_type"),
            F.col("cabinet_id"),
        ).alias("r"),
    )
    return ranked.groupBy("campaign_id").agg(F.max("r").alias("r")).select(
        "campaign_id",
        F.col("r.campaign_name").alias("campaign_name"),
        F.col("r.ad_network_type").alias("ad_network_type"),
        F.col("r.cabinet_id").alias("cabinet_id"),
    )


def refresh_campaign_dimension(
    campaigns: DataFrame, accounts: DataFrame, reports: DataFrame, window: DateWindow, run_ts: dt.datetime
) -> DataFrame:
    """The campaign dimension after upserting what the window's complete slices report."""
    from spendlens.operators.merge import upsert_keep_non_null

    batch = reported_campaigns(accounts, reports, window).withColumn("updated_at", ntz(run_ts))
    return upsert_keep_non_null(
        campaigns,
        batch,
        keys=["campaign_id"],
        update_cols=["campaign_name", "ad_network_type", "cabinet_id", "updated_at"],
    )


# ---------------------------------------------------------------- slice replacement


def replace_slices(target: DataFrame, fresh: DataFrame, slices: DataFrame) -> DataFrame:
    """Replace whole (cabinet_id, date) slices of stored facts with fresh rows.

    Target rows of other slices pass through untouched; a slice with no fresh rows
    ends up empty. Applying the same replacement twice changes nothing.
    """
    s = slices.select("cabinet_id", F.col("report_day").alias("date")).distinct()
    kept = target.join(s, ["cabinet_id", "date"], "left_anti")
    new = fresh.join(s, ["cabinet_id", "date"], "left_semi")
    return kept.select(*target.columns).unionByName(new.select(*target.columns))


# ---------------------------------------------------------------- placement report


def placement_report(placement_facts: DataFrame) -> DataFrame:
    """Spend, clicks and bounces per placement over the whole period, for pruning sites."""
    agg = placement_facts.groupBy("placement").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("cost").cast(rules.MONEY).alias("cost"),
        F.sum("bounces").cast("bigint").alias("bounces"),
        F.count_distinct("cabinet_id", "campaign_id").alias("campaigns"),
    )
    return agg.select(
        "*",
        F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double")).alias("ctr"),
        F.try_divide(F.col("bounces").cast("double"), F.col("clicks").cast("double")).alias("bounce_rate"),
    )
