"""The two reconciled marts: daily campaign mart and daily criterion mart.

Grains never mix: each side is aggregated to the join grain before the join,
so spend and leads cannot multiply (the `*_compat` variants reproduce the
legacy mart's fan-outs for comparison). The criterion mart adds filler rows so
that its totals per day, cabinet and campaign equal the campaign mart's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens import rules
from spendlens.functions.text import first_non_empty, to_bigint, token_digits
from spendlens.functions.time import ntz
from spendlens.session import staged

MONEY = rules.MONEY


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def _money_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _long_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def not_deleted(matched: DataFrame) -> DataFrame:
    """Matched leads except deleted ones; a NULL status is kept."""
    return matched.where(F.coalesce(F.lower(F.trim("status_norm")), F.lit("")) != rules.DELETED_STATUS)


# ---------------------------------------------------------------- campaign mart


def distinct_cabinets(cabinets: DataFrame) -> DataFrame:
    """One row per cabinet_id with its greatest stored name."""
    return cabinets.groupBy("cabinet_id").agg(F.max("cabinet_name").alias("cabinet_name"))


def campaign_costs(campaign_facts: DataFrame, cabinets: DataFrame, compat: bool = False) -> DataFrame:
    """Daily spend per campaign and cabinet with campaign and cabinet names.

    `cabinets` is reduced to one row per cabinet_id first, so a cabinet stored
    twice never doubles spend; `compat=True` joins it unreduced, as the legacy mart
    definition does.
    """
    cabs = cabinets.select("cabinet_id", "cabinet_name") if compat else distinct_cabinets(cabinets)
    joined = campaign_facts.join(cabs, "cabinet_id", "left")
    return joined.groupBy("date", "campaign_id", "cabinet_id").agg(
        F.max("campaign_name").alias("campaign_name"),
        F.coalesce(F.max("cabinet_name"), F.col("cabinet_id")).alias("cabinet_name"),
        _long_sum("impressions").alias("impressions"),
        _long_sum("clicks").alias("clicks"),
        _money_sum("cost").alias("cost"),
    ).select("date", "campaign_id", "cabinet_id", "campaign_name", "cabinet_name", "impressions", "clicks", "cost")


def representative_status() -> Column:
    """Greatest status_human of the highest-priority status present, else the most frequent one.

    Ties of the most frequent status go to the least value.
    """
    by_priority = [F.max(F.when(F.col("status_norm") == s, F.col("status_human"))) for s in rules.STATUS_PRIORITY]
    return F.coalesce(*by_priority, F.mode("status_human", deterministic=True))


def campaign_lead_counts(matched: DataFrame, compat: bool = False) -> DataFrame:
    """Daily lead, target-lead, deal and revenue counts per attributed campaign and cabinet.

    Grouped on the ID grain (lead_date, campaign_id, cabinet_id) with the greatest
    names; `compat=True` groups on the names too, as the legacy mart definition does.
    """
    leads = not_deleted(matched)
    keys = [F.col("lead_date").alias("date"), "campaign_id", "cabinet_id"]
    names = [F.max("campaign_name").alias("campaign_name"), F.max("cabinet_name").alias("cabinet_name")]
    if compat:
        keys += ["campaign_name", "cabinet_name"]
        names = []
    out = leads.groupBy(*keys).agg(
        *names,
        F.count(F.lit(1)).alias("total_leads"),
        _long_sum("is_target").alias("lead"),
        F.count_distinct(F.when(F.col("deal_id") > 0, F.col("buy_id"))).alias("total_deals"),
        _money_sum("deal_sum").alias("total_deal_sum"),
        representative_status().alias("status_human"),
        F.min("utm_source").alias("utm_source"),
        F.min("utm_medium").alias("utm_medium"),
        F.min("project_name").alias("project_name"),
        F.min("match_status").alias("match_status"),
        F.min("match_method").alias("match_method"),
    )
    return out.select(
        "date", "campaign_id", "cabinet_id", "campaign_name", "cabinet_name", "total_leads", "lead", "total_deals",
        "total_deal_sum", "status_human", "utm_source", "utm_medium", "project_name", "match_status",
        "match_method",
    )


CAMPAIGN_MART_COLUMNS = (
    "date", "campaign_id", "campaign_name", "cabinet_id", "cabinet_name", "placement", "device", "ad_group_id",
    "ad_group_name", "criterion_id", "criterion", "impressions", "clicks", "cost", "total_leads", "lead",
    "total_deals", "total_deal_sum", "status_human", "utm_source", "utm_medium", "project_name", "match_status",
    "match_method", "row_type", "created_at",
)


def campaign_row_type() -> Column:
    no_spend = (F.col("impressions") == 0) & (F.col("clicks") == 0) & (F.col("cost") == 0)
    return (
        F.when(F.col("campaign_name") == rules.LABEL_UNRESOLVED, F.lit("unresolved_yandex"))
        .when(no_spend & (F.col("total_leads") > 0), F.lit("crm_leads_without_spend"))
        .when((F.col("cost") > 0) & (F.col("total_leads") == 0), F.lit("paid_campaign_no_leads"))
        .when(F.col("cost") > 0, F.lit("paid_campaign_with_leads"))
        .otherwise(F.lit("other"))
    )


def join_costs_and_leads(costs: DataFrame, leads: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Full outer join on date, null-safe campaign and cabinet; pads the finer-grain columns."""
    c = costs.withColumn("__cost", F.lit(True)).alias("c")
    lc = leads.alias("l")
    cond = (
        (F.col("c.date") == F.col("l.date"))
        & F.col("c.campaign_id").eqNullSafe(F.col("l.campaign_id"))
        & F.col("c.cabinet_id").eqNullSafe(F.col("l.cabinet_id"))
    )
    j = c.join(lc, cond, "full")
    has_cost = F.col("c.__cost").isNotNull()

    def side(name: str) -> Column:
        return F.when(has_cost, F.col("c." + name)).otherwise(F.col("l." + name))

    out = j.select(
        F.coalesce("c.date", "l.date").alias("date"),
        side("campaign_id").cast("string").alias("campaign_id"),
        side("campaign_name").alias("campaign_name"),
        side("cabinet_id").cast("string").alias("cabinet_id"),
        side("cabinet_name").alias("cabinet_name"),
        F.lit("").alias("placement"),
        F.lit("").alias("device"),
        F.lit("0").alias("ad_group_id"),
        F.lit("--").alias("ad_group_name"),
        F.lit("0").alias("criterion_id"),
        F.lit("---").alias("criterion"),
        F.coalesce("c.impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("c.clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("c.cost", zero_money()).cast(MONEY).alias("cost"),
        F.coalesce("l.total_leads", F.lit(0)).cast("bigint").alias("total_leads"),
        F.coalesce("l.lead", F.lit(0)).cast("bigint").alias("lead"),
        F.coalesce("l.total_deals", F.lit(0)).cast("bigint").alias("total_deals"),
        F.coalesce("l.total_deal_sum", zero_money()).cast(MONEY).alias("total_deal_sum"),
        F.col("l.status_human").alias("status_human"),
        F.col("l.utm_source").alias("utm_source"),
        F.col("l.utm_medium").alias("utm_medium"),
        F.col("l.project_name").alias("project_name"),
        F.col("l.match_status").alias("match_status"),
        F.col("l.match_method").alias("match_method"),
    )
    return out.withColumn("row_type", campaign_row_type()).withColumn("created_at", ntz(run_ts)).select(
        *CAMPAIGN_MART_COLUMNS
    )


def build_campaign_mart(
    campaign_facts: DataFrame, matched: DataFrame, cabinets: DataFrame, run_ts: dt.datetime, compat: bool = False
) -> DataFrame:
    """Daily campaign mart: spend and attributed leads side by side, with a row type."""
    return join_costs_and_leads(
        campaign_costs(campaign_facts, cabinets, compat=compat),
        campaign_lead_counts(matched, compat=compat),
        run_ts,
    )


# ---------------------------------------------------------------- criterion mart

CRITERION_MART_COLUMNS = (
    "date", "cabinet_id", "cabinet_name", "campaign_id", "campaign_name", "campaign_type", "ad_group_id",
    "ad_group_name", "criterion_id", "criterion", "impressions", "clicks", "cost", "total_leads", "target_leads",
    "deals", "revenue", "row_type",
)


def campaign_totals(campaign_mart: DataFrame) -> DataFrame:
    """Control totals per day, cabinet and campaign (NULL campaign as '0') of the campaign mart."""
    keyed = campaign_mart.select(
        "date",
        "cabinet_id",
        F.coalesce(F.col("campaign_id"), F.lit("0")).alias("campaign_id"),
        "cabinet_name",
        F.coalesce(F.col("campaign_name"), F.lit(rules.LABEL_UNRESOLVED)).alias("campaign_name"),
        "impressions",
        "clicks",
        "cost",
        "total_leads",
        "lead",
    )
    return keyed.groupBy("date", "cabinet_id", "campaign_id").agg(
        F.max("cabinet_name").alias("cabinet_name"),
        F.max("campaign_name").alias("campaign_name"),
        _long_sum("impressions").alias("impressions"),
        _long_sum("clicks").alias("clicks"),
        _money_sum("cost").alias("cost"),
        _long_sum("total_leads").alias("total_leads"),
        _long_sum("lead").alias("lead"),
    )


def criterion_costs(criterion_facts: DataFrame, totals: DataFrame) -> DataFrame:
    """Daily spend per ad group and criterion, devices summed, for campaigns of the campaign mart."""
    parents = totals.select("date", "cabinet_id", "campaign_id", "cabinet_name", "campaign_name")
    facts = criterion_facts.withColumn("campaign_id", F.col("campaign_id").cast("string"))
    scoped = facts.drop("campaign_name").join(parents, ["date", "cabinet_id", "campaign_id"], "inner")
    agg = scoped.groupBy(
        "date",
        "cabinet_id",
        "campaign_id",
        F.coalesce(F.col("ad_group_id"), F.lit(0).cast("bigint")).alias("ad_group_id"),
        F.coalesce(F.col("criterion_id"), F.lit(0).cast("bigint")).alias("criterion_id"),
    ).agg(
        F.max("cabinet_name").alias("cabinet_name"),
        F.max("campaign_name").alias("campaign_name"),
        F.max("campaign_type").alias("campaign_type"),
        F.coalesce(F.max("ad_group_name"), F.lit(rules.LABEL_GROUP_NOT_IN_COSTS)).alias("ad_group_name"),
        F.coalesce(F.max("criterion"), F.lit("---")).alias("criterion"),
        _long_sum("impressions").alias("impressions"),
        _long_sum("clicks").alias("clicks"),
        _money_sum("cost").alias("cost"),
    )
    return agg.select(
        "date", "cabinet_id", "cabinet_name", "campaign_id", "campaign_name", "campaign_type", "ad_group_id",
        "ad_group_name", "criterion_id", "criterion", "impressions", "clicks", "cost",
    )


def _filler(df: DataFrame, **cols: Column) -> DataFrame:
    """Project `df` onto the criterion-mart columns, filling the given ones."""
    out = []
    for c in CRITERION_MART_COLUMNS:
        out.append(cols[c].alias(c) if c in cols else F.col(c))
    return df.select(*out)


def cost_gap_rows(totals: DataFrame, costs: DataFrame) -> DataFrame:
    """Campaign spend that criterion detail does not explain, signed, as filler rows."""
    detail = costs.groupBy("date", "cabinet_id", "campaign_id").agg(
        _long_sum("impressions").alias("d_impressions"),
        _long_sum("clicks").alias("d_clicks"),
        _money_sum("cost").alias("d_cost"),
    )
    j = totals.join(detail, ["date", "cabinet_id", "campaign_id"], "left")
    di = F.coalesce("d_impressions", F.lit(0))
    dc = F.coalesce("d_clicks", F.lit(0))
    dcost = F.coalesce("d_cost", zero_money())
    gap = j.where(
        (F.col("impressions") != di) | (F.col("clicks") != dc) | (F.round("cost", 4) != F.round(dcost, 4))
    )
    return _filler(
        gap,
        campaign_type=F.lit(None).cast("string"),
        ad_group_id=F.lit(0).cast("bigint"),
        ad_group_name=F.lit(rules.LABEL_GAP),
        criterion_id=F.lit(0).cast("bigint"),
        criterion=F.lit("---"),
        impressions=(F.col("impressions") - di).cast("bigint"),
        clicks=(F.col("clicks") - dc).cast("bigint"),
        cost=(F.col("cost") - dcost).cast(MONEY),
        total_leads=F.lit(0).cast("bigint"),
        target_leads=F.lit(0).cast("bigint"),
        deals=F.lit(0).cast("bigint"),
        revenue=zero_money(),
        row_type=F.lit("cost_gap"),
    )


def parsed_criterion_leads(matched: DataFrame) -> DataFrame:
    """Non-deleted matched leads with group and criterion re-parsed from their UTM text."""
    leads = not_deleted(matched)
    text = F.col("all_utm_text")
    criterion = F.coalesce(token_digits(text, "phid:"), token_digits(text, "ret:"), token_digits(text, "dsa:"))
    status_for_deal = F.lower(F.trim(first_non_empty("status_human", "status_norm")))
    return leads.select(
        F.col("lead_date").alias("date"),
        "cabinet_id",
        "cabinet_name",
        F.coalesce(F.col("campaign_id").cast("string"), F.lit("0")).alias("campaign_id"),
        F.coalesce(F.col("campaign_name"), F.lit(rules.LABEL_UNRESOLVED)).alias("campaign_name"),
        to_bigint(token_digits(text, "gid:")).alias("ad_group_id"),
        to_bigint(criterion).alias("criterion_id"),
        "buy_id",
        "is_target",
        "deal_sum",
        status_for_deal.isin(*rules.CLOSED_STATUSES).alias("closed"),
    )


NAMES = ("cabinet_name", "campaign_name")


def _lead_measures(weight: Column | None = None, grouped_by_name: bool = False) -> list[Column]:
    """Lead counts and revenue, with the greatest names unless leads are grouped by these."""
    w = F.lit(1) if weight is None else weight
    return [
        *(F.max(name).alias(name) for name in NAMES if not grouped_by_name),
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("total_leads"),
        F.coalesce(F.sum(F.col("is_target") * w), F.lit(0)).cast("bigint").alias("target_leads"),
        F.count_distinct(F.when(F.col("closed"), F.col("buy_id"))).alias("deals"),
        F.coalesce(F.sum(F.when(F.col("closed"), F.col("deal_sum") * w)), F.lit(0)).cast(MONEY).alias("revenue"),
    ]


def criterion_lead_counts(parsed: DataFrame) -> DataFrame:
    """Leads, target leads, closed deals and revenue per day and exact ad group and criterion."""
    exact = parsed.where(F.col("ad_group_id").isNotNull() & F.col("criterion_id").isNotNull())
    out = exact.groupBy("date", "cabinet_id", "campaign_id", "ad_group_id", "criterion_id").agg(*_lead_measures())
    return out.select(
        "date", "cabinet_id", "cabinet_name", "campaign_id", "campaign_name", "ad_group_id", "criterion_id",
        "total_leads", "target_leads", "deals", "revenue",
    )


def leads_without_criterion(parsed: DataFrame, costs: DataFrame, compat: bool = False) -> DataFrame:
    """One zero-spend row per ad group for leads tagged with a group but no criterion.

    The group name is looked up from the criterion costs reduced to one row per
    group, so the lookup never multiplies leads. With `compat=True` each lead
    counts once per criterion row of its group and names are part of the grain, as in
    the legacy definition; the weight is computed per group, so no lead-by-criterion
    pairs are built.
    """
    keys = ["date", "cabinet_id", "campaign_id", "ad_group_id"]
    groups = costs.groupBy(*keys).agg(
        F.max("ad_group_name").alias("looked_up_name"), F.count(F.lit(1)).alias("n_criteria")
    )
    leads = parsed.where(F.col("ad_group_id").isNotNull() & F.col("criterion_id").isNull())
    joined = leads.join(groups, keys, "left")
    weight = F.coalesce(F.col("n_criteria"), F.lit(1)) if compat else None
    agg = joined.groupBy(*keys, *(NAMES if compat else ())).agg(
        *_lead_measures(weight, grouped_by_name=compat), F.max("looked_up_name").alias("looked_up_name")
    )
    return _filler(
        agg,
        campaign_type=F.lit(None).cast("string"),
        ad_group_name=F.coalesce(F.col("looked_up_name"), F.lit(rules.LABEL_NO_GROUP)),
        criterion_id=F.lit(0).cast("bigint"),
        criterion=F.lit(rules.LABEL_NO_CRITERION),
        impressions=F.lit(0).cast("bigint"),
        clicks=F.lit(0).cast("bigint"),
        cost=zero_money(),
        row_type=F.lit("crm_leads_without_criterion"),
    )


def leads_without_group(parsed: DataFrame) -> DataFrame:
    """One zero-spend row per day and campaign for leads with no parsed ad group."""
    leads = parsed.where(F.col("ad_group_id").isNull())
    agg = leads.groupBy("date", "cabinet_id", "campaign_id").agg(*_lead_measures())
    unresolved = F.col("campaign_name") == rules.LABEL_UNRESOLVED
    return _filler(
        agg,
        campaign_type=F.lit(None).cast("string"),
        ad_group_id=F.lit(0).cast("bigint"),
        ad_group_name=F.when(unresolved, F.lit(rules.LABEL_UNRESOLVED)).otherwise(F.lit(rules.LABEL_NO_GROUP)),
        criterion_id=F.lit(0).cast("bigint"),
        criterion=F.lit("---"),
        impressions=F.lit(0).cast("bigint"),
        clicks=F.lit(0).cast("bigint"),
        cost=zero_money(),
        row_type=F.when(unresolved, F.lit("unresolved_yandex")).otherwise(F.lit("crm_leads_without_group")),
    )


def exact_criterion_rows(costs: DataFrame, lead_counts: DataFrame) -> DataFrame:
    """Full outer join of criterion costs and exact criterion leads, with a row type."""
    keys = ["date", "cabinet_id", "campaign_id", "ad_group_id", "criterion_id"]
    c = costs.withColumn("__cost", F.lit(True)).alias("c")
    lc = lead_counts.alias("l")
    cond = None
    for k in keys:
        t = F.col("c." + k) == F.col("l." + k)
        cond = t if cond is None else cond & t
    j = c.join(lc, cond, "full")
    has_cost = F.col("c.__cost").isNotNull()
    cost = F.coalesce("c.cost", zero_money())
    leads = F.coalesce("l.total_leads", F.lit(0))
    row_type = (
        F.when((cost > 0) & (leads > 0), F.lit("paid_criterion_with_leads"))
        .when(cost > 0, F.lit("paid_criterion_no_leads"))
        .when(leads > 0, F.lit("crm_leads_without_criterion_spend"))
        .otherwise(F.lit("other"))
    )
    no_cost_leads = (~has_cost) & (cost <= 0) & (leads > 0)
    out = j.select(
        *[F.coalesce("c." + k, "l." + k).alias(k) for k in keys],
        F.coalesce("c.cabinet_name", "l.cabinet_name").alias("cabinet_name"),
        F.coalesce("c.campaign_name", "l.campaign_name").alias("campaign_name"),
        F.col("c.campaign_type").alias("campaign_type"),
        F.when(no_cost_leads, F.lit(rules.LABEL_GROUP_NOT_IN_COSTS))
        .otherwise(F.col("c.ad_group_name"))
        .alias("ad_group_name"),
        F.when(no_cost_leads, F.lit(rules.LABEL_CRITERION_NOT_IN_COSTS))
        .otherwise(F.col("c.criterion"))
        .alias("criterion"),
        F.coalesce("c.impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("c.clicks", F.lit(0)).cast("bigint").alias("clicks"),
        cost.cast(MONEY).alias("cost"),
        leads.cast("bigint").alias("total_leads"),
        F.coalesce("l.target_leads", F.lit(0)).cast("bigint").alias("target_leads"),
        F.coalesce("l.deals", F.lit(0)).cast("bigint").alias("deals"),
        F.coalesce("l.revenue", zero_money()).cast(MONEY).alias("revenue"),
        row_type.alias("row_type"),
    )
    return out.select(*CRITERION_MART_COLUMNS)


def build_criterion_mart(
    campaign_mart: DataFrame, criterion_facts: DataFrame, matched: DataFrame, compat: bool = False
) -> DataFrame:
    """Daily criterion mart: exact rows plus the three filler branches (never filtered out).

    Costs and leads are written once, since the branches read different columns of
    them and would each compute them again.
    """
    totals = campaign_totals(campaign_mart)
    costs = staged(criterion_costs(criterion_facts, totals), "criterion-costs")
    parsed = staged(parsed_criterion_leads(matched), "criterion-leads")
    return (
        exact_criterion_rows(costs, criterion_lead_counts(parsed))
        .unionByName(leads_without_criterion(parsed, costs, compat=compat))
        .unionByName(leads_without_group(parsed))
        .unionByName(cost_gap_rows(totals, costs))
    )


# ---------------------------------------------------------------- view

VIEW_COLUMNS = (
    "date", "year", "month", "month_start", "year_month", "quarter", "cabinet_id", "cabinet_name", "campaign_id",
    "campaign_name", "campaign_type", "ad_group_id", "ad_group_name", "criterion_id", "criterion", "impressions",
    "clicks", "cost", "cost_with_vat", "total_leads", "target_leads", "deals", "revenue", "row_type",
)


def criterion_view_columns(vat: str = str(rules.VAT_FACTOR)) -> list[str]:
    """The view's columns as SQL over the criterion mart: its own, calendar columns and exact VAT-inclusive cost."""
    added = {
        "year": "year(date)",
        "month": "month(date)",
        "month_start": "trunc(date, 'month')",
        "year_month": "date_format(date, 'yyyy-MM')",
        "quarter": "quarter(date)",
        "cost_with_vat": f"cast(cost * cast('{vat}' as decimal(3,2)) as decimal(28,8))",
    }
    return [f"{added[c]} AS {c}" if c in added else c for c in VIEW_COLUMNS]


def criterion_view(criterion_mart: DataFrame, vat: str = str(rules.VAT_FACTOR)) -> DataFrame:
    """The criterion mart with calendar columns and exact VAT-inclusive cost."""
    return criterion_mart.selectExpr(*criterion_view_columns(vat))


# ---------------------------------------------------------------- schema evolution

_MART_ID_COLUMNS = ("campaign_id", "cabinet_id", "ad_group_id", "criterion_id")


def evolve_campaign_mart(mart: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Bring a campaign mart stored in an older layout to the current columns and types.

    The four ID columns become decimal text; missing columns are added, NULL
    except `lead` (0) and `created_at` (the run time). Present columns keep their
    values, so applying it to a current mart changes nothing.
    """
    defaults = {"lead": F.lit(0).cast("bigint"), "created_at": ntz(run_ts)}
    types = {
        "date": "date", "impressions": "bigint", "clicks": "bigint", "cost": MONEY, "total_leads": "bigint",
        "lead": "bigint", "total_deals": "bigint", "total_deal_sum": MONEY, "created_at": "timestamp_ntz",
    }
    cols = []
    for c in CAMPAIGN_MART_COLUMNS:
        typ = "string" if c in _MART_ID_COLUMNS else types.get(c, "string")
        if c in mart.columns:
            cols.append(F.col(c).cast(typ).alias(c))
        else:
            cols.append(defaults.get(c, F.lit(None)).cast(typ).alias(c))
    return mart.select(*cols)
