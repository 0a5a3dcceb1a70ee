"""Data-quality checks, freshness monitors and mart reconciliation.

Every check returns a DataFrame; callers that must stop a pipeline test it
with `isEmpty()` (only that bit reaches the driver).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens import rules
from spendlens.functions.time import day

MONEY = rules.MONEY


# ---------------------------------------------------------------- profiles


def null_profile(df: DataFrame) -> DataFrame:
    """NULL (and NaN, for floating columns) count per column, where above zero."""
    aggs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(f.name)
        aggs.append(F.count_if(missing).cast("bigint").alias(f.name))
    counts = df.agg(*aggs)
    long = counts.unpivot([], [f.name for f in df.schema.fields], "column_name", "null_count")
    return long.where(F.col("null_count") > 0)


def oversized_ids(df: DataFrame, cols: list[str], max_examples: int = 20) -> DataFrame:
    """Integer text outside the signed 64-bit range, per column: row count and examples.

    A value counts when, trimmed of spaces, it is an optional sign and ASCII
    digits that do not fit a bigint. Examples are up to `max_examples` distinct
    values per column, chosen after a distributed de-duplication and a bounded
    per-column top-k, so no column's values gather unbounded in one place.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.trim(F.col(c)).alias("value")) for c in cols])
        ).alias("s")
    ).select("s.column_name", "s.value")
    bad = stacked.where(F.col("value").rlike(r"^[+-]?[0-9]+$") & F.col("value").try_cast("bigint").isNull())
    counts = bad.groupBy("column_name").agg(F.count(F.lit(1)).alias("bad_count"))
    distinct = bad.select("column_name", "value").distinct()
    ranked = distinct.withColumn(
        "rn", F.row_number().over(Window.partitionBy("column_name").orderBy("value"))
    ).where(F.col("rn") <= max_examples)
    examples = ranked.groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("examples"))
    return counts.join(examples, "column_name", "left").select("column_name", "bad_count", "examples")


def duplicate_summary(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows, rows in duplicated keys, duplicated keys and rows a dedup would drop."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_in_duplicates"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicated_keys"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("rows_removed"),
    )


def duplicate_samples(df: DataFrame, key: str, order, columns: list[str], n: int = 50) -> DataFrame:
    """The first `n` rows (by `order`) among rows whose key repeats."""
    dup_keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(key)
    dups = df.join(dup_keys, key, "left_semi")
    return dups.orderBy(*order).limit(n).select(*columns)


# ---------------------------------------------------------------- freshness


def ad_freshness(campaign_facts: DataFrame, as_of: dt.date) -> DataFrame:
    return campaign_facts.agg(
        F.max("date").alias("last_date"),
        F.count_if(F.col("date") >= F.date_sub(day(as_of), 7)).cast("bigint").alias("recent_rows"),
    )


def crm_freshness(lead_store: DataFrame, as_of: dt.date) -> DataFrame:
    created, modified = F.to_date("created_at"), F.to_date("date_modified")
    since = F.date_sub(day(as_of), 7)
    recent = F.coalesce(created >= since, F.lit(False)) | F.coalesce(modified >= since, F.lit(False))
    return lead_store.agg(
        F.max(created).alias("last_created_day"),
        F.max(modified).alias("last_modified_day"),
        F.count_if(recent).cast("bigint").alias("recent_leads"),
    )


def matched_freshness(matched: DataFrame, as_of: dt.date) -> DataFrame:
    recent = F.col("lead_date") >= F.date_sub(day(as_of), 7)
    return matched.agg(
        F.max("lead_date").alias("last_lead_date"),
        F.count_if(recent).cast("bigint").alias("recent_leads"),
        F.count_if(recent & (F.col("match_status") != rules.MATCHED[0])).cast("bigint").alias("recent_unresolved"),
    )


def matched_summary(matched: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    recent = F.col("lead_date").between(F.date_sub(day(as_of), days), day(as_of))
    return matched.agg(
        F.min("lead_date").alias("first_date"),
        F.max("lead_date").alias("last_date"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(recent).cast("bigint").alias("recent_rows"),
    )


def leads_by_day(matched: DataFrame, since: dt.date) -> DataFrame:
    return (
        matched.where(F.col("lead_date") >= day(since))
        .groupBy("lead_date", "cabinet_name")
        .agg(F.count(F.lit(1)).alias("leads"), F.coalesce(F.sum("is_target"), F.lit(0)).cast("bigint").alias("target_leads"))
        .orderBy(F.col("lead_date").asc_nulls_last(), F.col("cabinet_name").asc_nulls_last())
    )


def recent_campaign_summary(campaign_mart: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    return (
        campaign_mart.where(F.col("date") >= F.date_sub(day(as_of), days))
        .groupBy("date", "cabinet_name")
        .agg(
            F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("clicks").cast("bigint").alias("clicks"),
            F.sum("cost").cast(MONEY).alias("cost"),
            F.sum("total_leads").cast("bigint").alias("total_leads"),
            F.sum("lead").cast("bigint").alias("lead"),
        )
        .orderBy(F.col("date").asc_nulls_last(), F.col("cabinet_name").asc_nulls_last())
    )


def row_type_distribution(criterion_mart: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    return (
        criterion_mart.where(F.col("date") >= F.date_sub(day(as_of), days))
        .groupBy("row_type")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("cost").cast(MONEY).alias("cost"),
            F.sum("total_leads").cast("bigint").alias("total_leads"),
            F.sum("target_leads").cast("bigint").alias("target_leads"),
        )
        .orderBy(F.col("row_type").asc_nulls_last())
    )


def recent_unresolved(matched: DataFrame, n: int = 200) -> DataFrame:
    cols = [
        "buy_id", "lead_date", "status_human", "utm_source", "utm_medium", "utm_campaign", "utm_content",
        "utm_term", "parsed_campaign_id", "cabinet_name", "project_name", "match_status",
    ]
    return (
        matched.where(F.col("match_status") != rules.MATCHED[0])
        .orderBy(F.col("lead_date").desc_nulls_last(), F.col("buy_id").desc_nulls_last())
        .limit(n)
        .select(*cols)
    )


def unknown_campaign_ids(matched: DataFrame) -> DataFrame:
    return (
        matched.where(F.col("parsed_campaign_id").isNotNull() & F.col("campaign_id").isNull())
        .groupBy("parsed_campaign_id")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.min("lead_date").alias("first_date"),
            F.max("lead_date").alias("last_date"),
            F.count_if(F.col("match_status") == rules.CABINET_ONLY[0]).cast("bigint").alias("cabinet_matched"),
        )
    )


def daily_health(
    expected: DataFrame, campaign_facts: DataFrame, matched: DataFrame, cost_gaps: DataFrame, as_of: dt.date
) -> DataFrame:
    """Per-cabinet alert signals: data lag, days without spend rows, unresolved share, gap jump."""
    cabinets = expected.select("cabinet_id").distinct()
    days = expected.select("cabinet_id", "day").distinct()
    last = campaign_facts.groupBy("cabinet_id").agg(F.max("date").alias("last_fact_date"))
    fact_days = campaign_facts.select("cabinet_id", F.col("date").alias("day")).distinct()
    empty = (
        days.join(fact_days, ["cabinet_id", "day"], "left_anti")
        .groupBy("cabinet_id")
        .agg(F.count(F.lit(1)).alias("empty_days"))
    )
    recent = matched.where(F.col("lead_date").between(F.date_sub(day(as_of), 6), day(as_of)))
    share = recent.groupBy("cabinet_id").agg(
        F.try_divide(
            F.count_if(F.col("match_status") != rules.MATCHED[0]).cast("double"), F.count(F.lit(1)).cast("double")
        ).alias("unresolved_share")
    )
    gaps = (
        cost_gaps.where(F.col("date").isin(day(as_of), F.date_sub(day(as_of), 1)))
        .groupBy("cabinet_id")
        .agg(
            (
                F.coalesce(F.sum(F.when(F.col("date") == day(as_of), F.col("cost"))), F.lit(0))
                - F.coalesce(F.sum(F.when(F.col("date") == F.date_sub(day(as_of), 1), F.col("cost"))), F.lit(0))
            )
            .cast(MONEY)
            .alias("gap_cost_change")
        )
    )
    out = (
        cabinets.join(last, "cabinet_id", "left")
        .join(empty, "cabinet_id", "left")
        .join(share, "cabinet_id", "left")
        .join(gaps, "cabinet_id", "left")
    )
    return out.select(
        "cabinet_id",
        "last_fact_date",
        F.datediff(day(as_of), F.col("last_fact_date")).cast("int").alias("lag_days"),
        F.coalesce("empty_days", F.lit(0)).cast("bigint").alias("empty_days"),
        "unresolved_share",
        F.coalesce("gap_cost_change", F.lit(0).cast(MONEY)).cast(MONEY).alias("gap_cost_change"),
    )


def audit_store(source: DataFrame, store: DataFrame, key: str, changed: str, name: str) -> DataFrame:
    """Rows that the stored table `name` lacks (missing), holds in an older state (outdated) or still holds (deleted).

    Compares the latest `changed` time of each `key` on both sides; a source row
    without a time is never newer. Both sides are stacked and grouped, so repeated
    source rows are reduced before the shuffle.
    """
    none = F.lit(None).cast("timestamp_ntz")
    found = source.select(F.col(key).alias("id"), F.col(changed).alias("source_time"), none.alias("stored_time"), F.lit(True).alias("at_source"))
    kept = store.select(F.col(key).alias("id"), none.alias("source_time"), F.col(changed).alias("stored_time"), F.lit(False).alias("at_source"))
    both = found.union(kept).groupBy("id").agg(
        F.max("source_time").alias("source_time"), F.max("stored_time").alias("stored_time"),
        F.bool_or("at_source").alias("at_source"), F.bool_or(~F.col("at_source")).alias("stored"),
    )
    newer = F.col("source_time").isNotNull() & (F.col("stored_time").isNull() | (F.col("source_time") > F.col("stored_time")))
    issue = F.when(~F.col("stored"), "missing").when(~F.col("at_source"), "deleted").when(newer, "outdated")
    rows = both.select(F.lit(name).alias("store"), "id", issue.alias("issue"), "source_time", "stored_time")
    return rows.where("issue is not null")


# ---------------------------------------------------------------- reconciliation

_FIVE = (
    ("impressions", "impressions", "impressions", "bigint"),
    ("clicks", "clicks", "clicks", "bigint"),
    ("cost", "cost", "cost", MONEY),
    ("total_leads", "total_leads", "total_leads", "bigint"),
    ("target_leads", "lead", "target_leads", "bigint"),
)


def _mart_sums(df: DataFrame, keys, side: str) -> DataFrame:
    aggs = []
    for name, campaign_col, criterion_col, typ in _FIVE:
        src = campaign_col if side == "daily" else criterion_col
        aggs.append(F.coalesce(F.sum(src), F.lit(0)).cast(typ).alias(f"{side}_{name}"))
    return df.groupBy(*keys).agg(*aggs)


def reconcile_by_cabinet(campaign_mart: DataFrame, criterion_mart: DataFrame) -> DataFrame:
    """Per cabinet name over all dates: both marts' five totals and their differences, where any differs."""
    d = _mart_sums(campaign_mart, ["cabinet_name"], "daily").alias("d")
    c = _mart_sums(criterion_mart, ["cabinet_name"], "criterion").alias("c")
    j = d.join(c, F.col("d.cabinet_name").eqNullSafe(F.col("c.cabinet_name")), "full")
    cols = [F.coalesce("d.cabinet_name", "c.cabinet_name", F.lit(rules.LABEL_NO_CABINET)).alias("cabinet_name")]
    differs = None
    for name, _, _, typ in _FIVE:
        a = F.coalesce(F.col(f"d.daily_{name}"), F.lit(0).cast(typ))
        b = F.coalesce(F.col(f"c.criterion_{name}"), F.lit(0).cast(typ))
        if name == "cost":
            cols += [
                F.round(a, 4).cast(MONEY).alias("daily_cost"),
                F.round(b, 4).cast(MONEY).alias("criterion_cost"),
                F.round(a - b, 4).cast(MONEY).alias("diff_cost"),
            ]
            t = F.round(a, 4) != F.round(b, 4)
        else:
            cols += [a.alias(f"daily_{name}"), b.alias(f"criterion_{name}"), (a - b).cast(typ).alias(f"diff_{name}")]
            t = a != b
        differs = t if differs is None else differs | t
    return j.where(differs).select(*cols)


def reconcile_by_day(campaign_mart: DataFrame, criterion_mart: DataFrame) -> DataFrame:
    """Per date, cabinet_id and campaign (NULL campaign as '0'): the five differences, where non-zero."""
    keys = ["date", "cabinet_id", "campaign_id"]
    cm = campaign_mart.withColumn("campaign_id", F.coalesce(F.col("campaign_id").cast("string"), F.lit("0")))
    km = criterion_mart.withColumn("campaign_id", F.coalesce(F.col("campaign_id").cast("string"), F.lit("0")))
    d = _mart_sums(cm, keys, "daily").alias("d")
    c = _mart_sums(km, keys, "criterion").alias("c")
    cond = None
    for k in keys:
        t = F.col("d." + k).eqNullSafe(F.col("c." + k))
        cond = t if cond is None else cond & t
    j = d.join(c, cond, "full")
    cols = [F.coalesce("d." + k, "c." + k).alias(k) for k in keys]
    nonzero = None
    for name, _, _, typ in _FIVE:
        a = F.coalesce(F.col(f"d.daily_{name}"), F.lit(0).cast(typ))
        b = F.coalesce(F.col(f"c.criterion_{name}"), F.lit(0).cast(typ))
        diff = F.round(a - b, 4).cast(MONEY) if name == "cost" else (a - b).cast(typ)
        cols.append(diff.alias(f"diff_{name}"))
        t = diff != 0
        nonzero = t if nonzero is None else nonzero | t
    return j.where(nonzero).select(*cols)


class ReconciliationError(RuntimeError):
    """The marts disagree; the criterion mart must not be published."""
