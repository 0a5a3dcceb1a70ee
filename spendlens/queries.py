"""Named queries over a folder of tables: each takes (spark, folder) and returns a DataFrame.

These are the read-only faces of the jobs in `spendlens.plans`: they compute
what a job would write (from an empty store where the job loads facts) so a
caller can inspect, test or export it. Parameters default to the nightly run
of the last bundled day (`spendlens.params.DEFAULT_RUN`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import ads as D
from spendlens.functions.time import ntz, unix_to_local
from spendlens.operators import attribution as A
from spendlens.operators import buyers as B
from spendlens.operators import crm as C
from spendlens.operators import history as H
from spendlens.operators import keywords as W
from spendlens.operators import marts as M
from spendlens.operators import metrics as K
from spendlens.operators import multitouch as T
from spendlens.operators import quality as Q
from spendlens.operators.restatement import restated_counts
from spendlens.params import DEFAULT_RUN, RunParams
from spendlens.session import staged
from spendlens.sources import reports as R
from spendlens.sources.tables import Tables

# ---------------------------------------------------------------- shared building blocks


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


class NightlyRun:
    """The intermediate tables of one run, each built once and shared by the queries that read it.

    Sharing one DataFrame object keeps plans small to analyse and gives Spark
    identical subplans, whose shuffles it then reuses. With `stage=True` the
    tables that several branches of a query read (matched leads, facts, the
    campaign mart) are written once to the session's checkpoint folder, as the
    nightly job writes them to its store, so each branch reads a short plan.
    """

    def __init__(self, t: Tables, p: RunParams, stage: bool = False):
        self.t, self.p, self.stage = t, p, stage

    def _staged(self, df: DataFrame) -> DataFrame:
        return staged(df, "run-table") if self.stage else df

    @cached_property
    def matched(self) -> DataFrame:
        t = self.t
        return self._staged(
            A.build_matched_leads(t.lead_store, t.touch_store, t.campaigns, t.project_map, self.p.run_ts)
        )

    @cached_property
    def complete_slices(self) -> DataFrame:
        return self._staged(D.complete_slices(self.t.ad_accounts, self.t.ad_reports, self.p.ad_window))

    @cached_property
    def ready_reports(self) -> DataFrame:
        latest = D.latest_landings(D.in_window(self.t.ad_reports, self.p.ad_window))
        return latest.join(self.complete_slices, ["cabinet_id", "report_day"], "left_semi")

    def facts(self, kind: str) -> DataFrame:
        return self._facts[kind]

    @cached_property
    def _facts(self) -> dict:
        return _Lazy(lambda kind: self._staged(D.daily_facts(self.ready_reports, kind)))

    def campaign_mart(self, compat: bool = False) -> DataFrame:
        return self._campaign_marts[compat]

    @cached_property
    def _campaign_marts(self) -> dict:
        return _Lazy(
            lambda compat: self._staged(
                M.build_campaign_mart(self.facts("campaign"), self.matched, self.t.cabinets, self.p.run_ts, compat)
            )
        )

    @cached_property
    def totals(self) -> DataFrame:
        return M.campaign_totals(self.campaign_mart())

    @cached_property
    def criterion_costs(self) -> DataFrame:
        return M.criterion_costs(self.facts("criterion"), self.totals)

    @cached_property
    def parsed_leads(self) -> DataFrame:
        return M.parsed_criterion_leads(self.matched)

    @cached_property
    def cost_gaps(self) -> DataFrame:
        return M.cost_gap_rows(self.totals, self.criterion_costs)

    def criterion_mart(self, compat: bool = False) -> DataFrame:
        return self._criterion_marts[compat]

    @cached_property
    def _criterion_marts(self) -> dict:
        return _Lazy(
            lambda compat: M.build_criterion_mart(self.campaign_mart(), self.facts("criterion"), self.matched, compat)
        )

    @cached_property
    def view(self) -> DataFrame:
        return M.criterion_view(self.criterion_mart())


class _Lazy(dict):
    """A dict that builds a missing value from its key, once."""

    def __init__(self, build):
        super().__init__()
        self._build = build

    def __missing__(self, key):
        value = self[key] = self._build(key)
        return value


def _run(spark: SparkSession, folder: str, p: RunParams, stage: bool = True) -> NightlyRun:
    return NightlyRun(_tables(spark, folder), p, stage)


def matched_leads_of(t: Tables, p: RunParams) -> DataFrame:
    return NightlyRun(t, p).matched


def facts_of(t: Tables, p: RunParams, kind: str) -> DataFrame:
    return NightlyRun(t, p).facts(kind)


def campaign_mart_of(t: Tables, p: RunParams, compat: bool = False) -> DataFrame:
    return NightlyRun(t, p).campaign_mart(compat)


def criterion_mart_of(t: Tables, p: RunParams, compat: bool = False) -> DataFrame:
    return NightlyRun(t, p, stage=True).criterion_mart(compat)


def criterion_view_of(t: Tables, p: RunParams) -> DataFrame:
    return NightlyRun(t, p, stage=True).view


# ---------------------------------------------------------------- ad reports


def parse_ad_reports(spark: SparkSession, folder: str) -> DataFrame:
    return R.parse_ad_reports(_tables(spark, folder).ad_reports)


def ad_report_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return R.ad_report_rejects(_tables(spark, folder).ad_reports)


def expected_report_slices(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return D.expected_report_slices(_tables(spark, folder).ad_accounts, p.ad_window)


def report_slice_status(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    t = _tables(spark, folder)
    return D.report_slice_status(t.ad_accounts, t.ad_reports, p.ad_window)


def report_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return D.report_required_columns(_tables(spark, folder).ad_reports)


def campaign_daily_facts(spark: SparkSession, folder: str) -> DataFrame:
    return D.campaign_daily_facts(_tables(spark, folder).ad_reports)


def placement_daily_facts(spark: SparkSession, folder: str) -> DataFrame:
    return D.placement_daily_facts(_tables(spark, folder).ad_reports)


def criterion_daily_facts(spark: SparkSession, folder: str) -> DataFrame:
    return D.criterion_daily_facts(_tables(spark, folder).ad_reports)


def ingest_ad_reports(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Campaign facts the month-to-date ingestion writes for complete slices, from an empty store."""
    return facts_of(_tables(spark, folder), p, "campaign")


def full_ad_reload(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return facts_of(_tables(spark, folder), p.full_reload(), "campaign")


def refresh_campaign_dimension(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    t = _tables(spark, folder)
    return D.refresh_campaign_dimension(t.campaigns, t.ad_accounts, t.ad_reports, p.ad_window, p.run_ts)


def placement_report(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return D.placement_report(facts_of(_tables(spark, folder), p, "placement"))


def ad_freshness(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return Q.ad_freshness(facts_of(_tables(spark, folder), p, "campaign"), p.as_of)


# ---------------------------------------------------------------- attribution


def normalized_touches(spark: SparkSession, folder: str) -> DataFrame:
    return A.normalized_touches(_tables(spark, folder).touch_store)


def best_touch_per_lead(spark: SparkSession, folder: str) -> DataFrame:
    return A.best_touch_per_lead(_tables(spark, folder).touch_store)


def lead_status_flags(spark: SparkSession, folder: str) -> DataFrame:
    return A.lead_status_flags(_tables(spark, folder).lead_store)


def parse_tracking_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.parse_tracking_ids(t.lead_store, t.touch_store)


def ad_candidate_leads(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.ad_candidate_leads(t.lead_store, t.touch_store)


def project_keyword_match(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.project_keyword_match(t.lead_store, t.touch_store, t.project_map)


def build_matched_leads(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return matched_leads_of(_tables(spark, folder), p)


def matched_summary(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return Q.matched_summary(matched_leads_of(_tables(spark, folder), p), p.as_of)


def leads_by_day_check(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return Q.leads_by_day(matched_leads_of(_tables(spark, folder), p), p.check_since)


def matched_freshness(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return Q.matched_freshness(matched_leads_of(_tables(spark, folder), p), p.as_of)


def recent_unresolved_leads(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return Q.recent_unresolved(matched_leads_of(_tables(spark, folder), p), p.unresolved_rows)


def unknown_campaign_ids(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return Q.unknown_campaign_ids(matched_leads_of(_tables(spark, folder), p))


def multi_touch_linear_attribution(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return T.linear_attribution(t.lead_store, t.touch_store)


def markov_channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return T.markov_channel_attribution(t.lead_store, t.touch_store)


def target_lead_model(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Target-lead chance of the last month's candidate leads, learned from all earlier leads."""
    from spendlens.operators.model import target_lead_scores

    t = _tables(spark, folder)
    return target_lead_scores(t.lead_store, t.touch_store, t.project_map, p.check_since)


def compare_attribution_models(spark: SparkSession, folder: str) -> DataFrame:
    """Target leads per campaign under first-touch, last-touch, best-touch and linear attribution."""
    t = _tables(spark, folder)
    return T.compare_attribution_models(t.lead_store, t.touch_store, t.campaigns)


def buyer_acquisition_cost(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """What each campaign pays per new buyer and month, over all history."""
    t = _tables(spark, folder)
    first = B.first_leads(t.lead_store, B.resolve_buyers(t.crm_contacts, t.lead_store))
    return B.acquisition_cost(matched_leads_of(t, p), first, facts_of(t, p.full_reload(), "campaign"))


def device_lead_costs(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Spend, leads and cost per lead by campaign and device over the load window."""
    t = _tables(spark, folder)
    first, last = p.ad_window.start, p.ad_window.end
    facts = facts_of(t, p, "criterion").where(F.col("date").between(first, last))
    leads = matched_leads_of(t, p).where(F.col("lead_date").between(first, last))
    return K.device_lead_costs(facts, leads, A.best_touch_per_lead(t.touch_store), t.touch_visits)


def overlapping_keywords(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Keywords of a cabinet that compete for the same searches, with the words that would separate them."""
    return W.overlapping_keywords(facts_of(_tables(spark, folder), p, "criterion"))


def approx_top_terms(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    t = _tables(spark, folder)
    terms = A.candidate_leads(t.lead_store, t.touch_store).select(F.col("term_norm").alias("term"))
    return K.approx_top_terms(terms, p.top_terms)


def approx_traffic_sources_report(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_traffic_sources_report(_tables(spark, folder).touch_store)


# ---------------------------------------------------------------- campaign mart


def campaign_costs(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    t = _tables(spark, folder)
    return M.campaign_costs(facts_of(t, p, "campaign"), t.cabinets)


def campaign_lead_counts(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return M.campaign_lead_counts(matched_leads_of(_tables(spark, folder), p))


def build_campaign_mart(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return campaign_mart_of(_tables(spark, folder), p)


def build_campaign_mart_compat(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return campaign_mart_of(_tables(spark, folder), p, compat=True)


def recent_campaign_summary(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return Q.recent_campaign_summary(campaign_mart_of(_tables(spark, folder), p), p.as_of)


def unattributed_spend_share(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Monthly spend per cabinet that brought no attributed lead, and its share of all spend."""
    return K.unattributed_spend_share(campaign_mart_of(_tables(spark, folder), p))


def placement_pruning_candidates(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Placements with enough clicks and a high bounce rate, per cabinet, over the load window."""
    return K.placement_pruning_candidates(facts_of(_tables(spark, folder), p, "placement"))


def approx_cpl_quantiles(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return K.approx_cpl_quantiles(campaign_mart_of(_tables(spark, folder), p))


# ---------------------------------------------------------------- criterion mart


def campaign_totals(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return M.campaign_totals(campaign_mart_of(_tables(spark, folder), p))


def criterion_costs(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return _run(spark, folder, p).criterion_costs


def cost_gap_rows(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return _run(spark, folder, p).cost_gaps


def criterion_lead_counts(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return M.criterion_lead_counts(M.parsed_criterion_leads(matched_leads_of(_tables(spark, folder), p)))


def leads_without_criterion(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    r = _run(spark, folder, p)
    return M.leads_without_criterion(r.parsed_leads, r.criterion_costs)


def leads_without_group(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return M.leads_without_group(M.parsed_criterion_leads(matched_leads_of(_tables(spark, folder), p)))


def build_criterion_mart(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return criterion_mart_of(_tables(spark, folder), p)


def build_criterion_mart_compat(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return criterion_mart_of(_tables(spark, folder), p, compat=True)


def publish_criterion_view(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return criterion_view_of(_tables(spark, folder), p)


def reconcile_marts_by_cabinet(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    r = _run(spark, folder, p)
    return Q.reconcile_by_cabinet(r.campaign_mart(), r.criterion_mart())


def reconcile_marts_by_day(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    r = _run(spark, folder, p)
    return Q.reconcile_by_day(r.campaign_mart(), r.criterion_mart())


def row_type_distribution(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return Q.row_type_distribution(criterion_mart_of(_tables(spark, folder), p), p.as_of)


def kpis_by_cabinet_month(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return K.kpis_by_cabinet_month(criterion_view_of(_tables(spark, folder), p))


def kpis_by_campaign(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return K.kpis_by_campaign(criterion_view_of(_tables(spark, folder), p))


def kpis_by_day(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return K.kpis_by_day(criterion_view_of(_tables(spark, folder), p))


def daily_health(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    r = _run(spark, folder, p)
    return Q.daily_health(
        D.expected_report_slices(r.t.ad_accounts, p.ad_window),
        r.facts("campaign"),
        r.matched,
        r.cost_gaps,
        p.as_of,
    )


# ---------------------------------------------------------------- CRM


def changed_leads_window(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    t = _tables(spark, folder)
    return C.changed_leads_window(t.crm_leads, t.crm_contacts, p.crm_window)


def changed_touches_window(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return C.changed_touches_window(_tables(spark, folder).crm_touches, p.crm_window)


def latest_lead_versions(spark: SparkSession, folder: str) -> DataFrame:
    return C.latest_lead_versions(_tables(spark, folder).crm_leads)


def sync_crm_leads(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    t = _tables(spark, folder)
    return C.sync_crm_leads(t.lead_store, t.crm_leads, t.crm_contacts, p.crm_window, p.run_ts)


def full_crm_reload(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    t = _tables(spark, folder)
    full = p.full_reload()
    return C.sync_crm_leads(t.lead_store, t.crm_leads, t.crm_contacts, full.crm_window, full.run_ts)


def sync_crm_touches(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    t = _tables(spark, folder)
    return C.sync_crm_touches(t.touch_store, t.crm_touches, p.crm_window, p.run_ts)


def audit_crm_stores(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Leads and touches that are still absent, outdated or deleted at the source after the nightly sync."""
    t = _tables(spark, folder)
    leads = t.crm_leads.withColumn("date_modified", unix_to_local("date_modified", p.zone))
    return Q.audit_store(leads, sync_crm_leads(spark, folder, p), "estate_buy_id", "date_modified", "lead_store").union(
        Q.audit_store(t.crm_touches, sync_crm_touches(spark, folder, p), "id", "updated_at", "touch_store")
    )


def explain_mart_restatement(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Past days and campaigns whose lead counts the nightly CRM sync changes, before and after it."""
    t = _tables(spark, folder)
    leads = staged(sync_crm_leads(spark, folder, p), "synced-leads")
    touches = staged(sync_crm_touches(spark, folder, p), "synced-touches")
    after = A.build_matched_leads(leads, touches, t.campaigns, t.project_map, p.run_ts)
    return restated_counts(campaign_lead_counts(spark, folder, p), M.campaign_lead_counts(after))


def crm_schema_drift(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Columns that the next CRM merge would drop, leave unfilled or convert."""
    t = _tables(spark, folder)
    leads = C.changed_leads_window(t.crm_leads, t.crm_contacts, p.crm_window)
    touches = C.changed_touches_window(t.crm_touches, p.crm_window)
    stamped = [batch.withColumn("updated_at", ntz(p.run_ts)) for batch in (leads, touches)]
    return C.schema_drift(stamped[0], t.lead_store, "lead_store").union(C.schema_drift(stamped[1], t.touch_store, "touch_store"))


def resolve_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts that are the same buyer by shared phones and emails, with the buyer's contacts and leads."""
    t = _tables(spark, folder)
    return B.resolve_buyers(t.crm_contacts, t.lead_store)


def build_lead_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each lead had which status, from all its extracted versions."""
    return H.lead_status_history(_tables(spark, folder).crm_leads)


def cohort_target_conversion(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Share of each month's leads that became target leads within 7, 30 and 90 days."""
    return H.cohort_target_conversion(_tables(spark, folder).crm_leads, p.as_of)


def lead_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.null_profile(_tables(spark, folder).crm_leads)


def oversized_id_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.oversized_ids(
        _tables(spark, folder).crm_touches, ["utm_campaign_id", "utm_ad_id", "utm_phrase_id"]
    )


def duplicate_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return Q.duplicate_summary(t.crm_leads, "estate_buy_id", "crm_leads").unionByName(
        Q.duplicate_summary(t.crm_touches, "id", "crm_touches")
    )


def duplicate_key_samples(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    order = [
        F.col("estate_buy_id").asc(),
        F.col("date_modified").desc_nulls_last(),
        F.col("extracted_at").desc_nulls_last(),
    ]
    cols = ["estate_buy_id", "date_modified", "created_at", "status_name", "custom_status_name", "extracted_at"]
    return Q.duplicate_samples(_tables(spark, folder).crm_leads, "estate_buy_id", order, cols, p.sample_rows)


def crm_freshness(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    return Q.crm_freshness(_tables(spark, folder).lead_store, p.as_of)


# ---------------------------------------------------------------- jobs


def nightly_refresh(spark: SparkSession, folder: str, p: RunParams = DEFAULT_RUN) -> DataFrame:
    """Run the whole nightly chain into a fresh store under the shared checkpoint folder.

    Returns the published criterion view read back from the store.
    """
    from spendlens.plans.nightly import nightly_result
    from spendlens.plans.storage import TableStore
    from spendlens.session import scratch_root

    store = TableStore(spark, scratch_root(spark, "nightly"))
    return nightly_result(_tables(spark, folder), store, p)
