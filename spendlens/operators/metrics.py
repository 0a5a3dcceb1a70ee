"""Marketing KPIs and approximate reports for BI.

KPIs are ratios of sums computed at the requested grain (never averages of
ratios); divisions by zero give NULL. Approximate reports use Spark's
mergeable sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna
quantile summary), which aggregate partially on the map side and stay small
however large a group grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens import rules
from spendlens.functions.text import normalize_utm
from spendlens.operators.marts import not_deleted

KPI_SUMS = ("impressions", "clicks", "cost_with_vat", "total_leads", "target_leads", "deals", "revenue")


def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def kpis(view: DataFrame, dims: list[str], names: list[str] = ()) -> DataFrame:
    """The fourteen KPI measures per `dims`, with the greatest of each of `names`.

    Sums: impressions, clicks, cost with VAT, leads, target leads, deals, revenue.
    Ratios: CTR, target share, CPC, CPL, target CPL, CPO (VAT-inclusive cost per
    click, lead, target lead and deal) and ROAS (revenue per VAT-inclusive cost).
    """
    agg = view.groupBy(*dims).agg(
        *[F.max(n).alias(n) for n in names],
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("cost_with_vat"), F.lit(0)).cast("decimal(38,8)").alias("cost_with_vat"),
        F.coalesce(F.sum("total_leads"), F.lit(0)).cast("bigint").alias("total_leads"),
        F.coalesce(F.sum("target_leads"), F.lit(0)).cast("bigint").alias("target_leads"),
        F.coalesce(F.sum("deals"), F.lit(0)).cast("bigint").alias("deals"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,6)").alias("revenue"),
    )
    return agg.select(
        *dims,
        *names,
        *KPI_SUMS,
        _ratio("clicks", "impressions").alias("ctr"),
        _ratio("target_leads", "total_leads").alias("target_share"),
        _ratio("cost_with_vat", "clicks").alias("cpc"),
        _ratio("cost_with_vat", "total_leads").alias("cpl"),
        _ratio("cost_with_vat", "target_leads").alias("target_cpl"),
        _ratio("cost_with_vat", "deals").alias("cpo"),
        _ratio("revenue", "cost_with_vat").alias("roas"),
    )


def kpis_by_cabinet_month(view: DataFrame) -> DataFrame:
    return kpis(view, ["year_month", "cabinet_id"], ["cabinet_name"])


def kpis_by_campaign(view: DataFrame) -> DataFrame:
    return kpis(view, ["cabinet_id", "campaign_id"], ["cabinet_name", "campaign_name"])


def kpis_by_day(view: DataFrame) -> DataFrame:
    return kpis(view, ["date"])


# ---------------------------------------------------------------- approximate reports


def approx_traffic_sources_report(touch_store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly touches, leads and visitors per normalised source and medium.

    `leads` and `visitors` are HyperLogLog++ estimates of distinct lead IDs and
    distinct non-empty visitor IDs (relative standard deviation `rsd`).
    """
    t = _touches_with_visitor(touch_store).where(F.col("date_added").isNotNull())
    return t.groupBy(
        F.trunc("date_added", "month").cast("date").alias("month"), "source_norm", "medium_norm"
    ).agg(
        F.count(F.lit(1)).alias("touches"),
        F.approx_count_distinct("estate_buy_id", rsd).alias("leads"),
        F.approx_count_distinct(F.nullif(F.col("yandex_cid"), F.lit("")), rsd).alias("visitors"),
    )


def _touches_with_visitor(touch_store: DataFrame) -> DataFrame:
    return touch_store.select(
        "estate_buy_id",
        "date_added",
        "yandex_cid",
        normalize_utm("utm_source").alias("source_norm"),
        normalize_utm("utm_medium").alias("medium_norm"),
    )


def approx_cpl_quantiles(campaign_mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily VAT-inclusive cost per lead per cabinet.

    Values are the campaign-mart rows with spend and leads. With `accuracy`
    10,000 the rank error is at most n / 10,000.
    """
    vals = campaign_mart.where((F.col("cost") > 0) & (F.col("total_leads") > 0)).select(
        "cabinet_id",
        (F.col("cost").cast("double") * float(rules.VAT_FACTOR) / F.col("total_leads").cast("double")).alias("cpl"),
    )
    return vals.groupBy("cabinet_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("cpl", 0.5, accuracy).alias("p50"),
        F.percentile_approx("cpl", 0.9, accuracy).alias("p90"),
    )


def approx_top_terms(terms: DataFrame, k: int = 50) -> DataFrame:
    """The `k` most frequent non-empty terms.

    Counting is exact and distributed: a grouped count pre-aggregates on the map
    side, and only the top-k survive `orderBy().limit()` (a top-k heap per
    partition). Exact counts satisfy any approximation bound.
    """
    counted = terms.where(F.col("term") != "").groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))
    return counted.orderBy(F.col("term_count").desc(), F.col("term").asc()).limit(k)


# ---------------------------------------------------------------- spend reviews


def unattributed_spend_share(campaign_mart: DataFrame) -> DataFrame:
    """Per cabinet and month: spend, the part spent in campaign-days that brought no lead, and its share.

    Reads the campaign mart, whose rows keep spend and leads on one grain, so
    the split never double-counts.
    """
    month = F.trunc("date", "month").alias("month")
    no_leads = (F.col("cost") > 0) & (F.col("total_leads") == 0)
    agg = campaign_mart.groupBy(month, "cabinet_id").agg(
        F.max("cabinet_name").alias("cabinet_name"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(38,6)").alias("cost"),
        F.coalesce(F.sum(F.when(no_leads, F.col("cost"))), F.lit(0)).cast("decimal(38,6)").alias("cost_without_leads"),
    )
    return agg.withColumn(
        "share_without_leads", F.try_divide(F.col("cost_without_leads").cast("double"), F.col("cost").cast("double"))
    )


def placement_pruning_candidates(
    placement_facts: DataFrame, min_clicks: int = 20, max_bounce_rate: float = 0.5
) -> DataFrame:
    """Placements per cabinet with at least `min_clicks` clicks whose bounce rate exceeds `max_bounce_rate`.

    The list a media buyer reviews to exclude sites; thresholds are the caller's.
    """
    agg = placement_facts.groupBy("cabinet_id", "placement").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("cost").cast(rules.MONEY).alias("cost"),
        F.sum("bounces").cast("bigint").alias("bounces"),
    )
    rate = F.try_divide(F.col("bounces").cast("double"), F.col("clicks").cast("double"))
    return agg.withColumn("bounce_rate", rate).where(
        (F.col("clicks") >= min_clicks) & (F.col("bounce_rate") > max_bounce_rate)
    )


def device_lead_costs(criterion_facts: DataFrame, matched: DataFrame, best_touches: DataFrame, visits: DataFrame) -> DataFrame:
    """Spend, leads and VAT-inclusive cost per lead by cabinet, campaign and device, for bids per device.

    CRM leads carry no device: a lead's is that of the website visit behind its best
    touch. `visits` has touch_id and device, `best_touches` estate_buy_id and touch_id.
    Devices that are unknown on either side are UNKNOWN.
    """
    keys = ["cabinet_id", "campaign_id"]
    device = F.coalesce(F.nullif(F.upper(F.trim("device")), F.lit("")), F.lit("UNKNOWN")).alias("device")
    touch = best_touches.select(F.col("estate_buy_id").alias("buy_id"), "touch_id")
    leads = not_deleted(matched).select("buy_id", *keys, "is_target").join(touch, "buy_id", "left")
    leads = leads.join(visits.select("touch_id", "device"), "touch_id", "left")
    leads = leads.select(*keys, device, F.lit(1).alias("total_leads"), F.col("is_target").alias("target_leads"))
    spend = criterion_facts.select(*keys, device, "impressions", "clicks", "cost")

    def total(column: str, kind: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)

    totals = spend.unionByName(leads, allowMissingColumns=True).groupBy(*keys, "device").agg(
        total("impressions", "bigint"), total("clicks", "bigint"), total("cost", rules.MONEY), total("total_leads", "bigint"), total("target_leads", "bigint")
    )
    with_vat = F.col("cost").cast("double") * float(rules.VAT_FACTOR)
    return totals.withColumn("cpl", F.try_divide(with_vat, F.col("total_leads").cast("double")))
