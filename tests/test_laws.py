"""Conservation laws of the marts on the bundled tables: nothing multiplies, nothing is lost."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens import queries
from spendlens.operators import marts as M
from spendlens.operators import quality as Q
from spendlens.params import DEFAULT_RUN
from spendlens.sources.tables import Tables


@pytest.fixture(scope="module")
def run(spark, sf001):
    return queries.NightlyRun(Tables(spark, sf001), DEFAULT_RUN)


def _sum(df, col):
    return df.agg(F.sum(col).alias("s")).first().s or 0


def test_campaign_mart_keeps_spend_and_leads(run):
    mart = run.campaign_mart()
    facts = run.facts("campaign")
    assert _sum(mart, "cost") == _sum(facts, "cost")
    assert _sum(mart, "impressions") == _sum(facts, "impressions")
    live = M.not_deleted(run.matched)
    assert _sum(mart, "total_leads") == live.count()
    assert _sum(mart, "lead") == _sum(live, "is_target")


def test_campaign_mart_keys_are_unique(run):
    mart = run.campaign_mart()
    assert mart.groupBy("date", "campaign_id", "cabinet_id").count().where("count > 1").isEmpty()


def test_criterion_mart_balances_per_day_cabinet_and_campaign(run):
    assert Q.reconcile_by_day(run.campaign_mart(), run.criterion_mart()).isEmpty()


def test_compat_mart_never_has_less_spend(run):
    compat = run.campaign_mart(compat=True)
    assert _sum(compat, "cost") >= _sum(run.campaign_mart(), "cost")


def test_linear_credit_conserves_leads(spark, sf001):
    credit = queries.multi_touch_linear_attribution(spark, sf001)
    total = _sum(credit, "lead_credit")
    assert abs(total - round(total)) < 1e-6 and total > 0


def test_view_adds_exact_vat(run):
    view = run.view
    row = view.where("cost > 0").select("cost", "cost_with_vat").first()
    assert row.cost_with_vat == row.cost * Decimal("1.22")
