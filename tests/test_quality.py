"""Monitors, samples and approximate reports on small made-up tables, and the gate between the marts."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import D0, T0, rows, touch
from pyspark.sql import functions as F

from spendlens import rules
from spendlens import schemas as S
from spendlens.operators import ads as D
from spendlens.operators import metrics as K
from spendlens.operators import quality as Q
from spendlens.plans.marts import require_reconciled

DAY = dt.timedelta(days=1)
MATCHED = "buy_id long, lead_date date, cabinet_id string, match_status string"
MART = "date date, cabinet_id string, cabinet_name string, campaign_id string, impressions long, clicks long, cost decimal(24,6), total_leads long"
FOUND, OPEN = rules.MATCHED[0], rules.UNRESOLVED[0]


def _marts(spark, *criterion_rows):
    campaign = spark.createDataFrame([(D0, "a", "A", "1", 10, 2, Decimal(5), 1, 1), (D0, "b", "B", "2", 1, 1, Decimal(1), 0, 0)], MART + ", lead long")
    return campaign, spark.createDataFrame(list(criterion_rows), MART + ", target_leads long")


def test_a_cabinet_mismatch_stops_the_criterion_mart(spark):
    b = (D0, "b", "B", "2", 1, 1, Decimal(1), 0, 0)
    require_reconciled(*_marts(spark, (D0, "a", "A", "1", 10, 2, Decimal(5), 1, 1), b), cabinets_must_agree=True)
    renamed = _marts(spark, (D0, "a", "other name", "1", 10, 2, Decimal(5), 1, 1), b)
    require_reconciled(*renamed)  # each day still agrees
    with pytest.raises(Q.ReconciliationError, match="per cabinet_name"):
        require_reconciled(*renamed, cabinets_must_agree=True)
    with pytest.raises(Q.ReconciliationError, match="per date"):
        require_reconciled(*_marts(spark, (D0, "a", "A", "1", 10, 2, Decimal(6), 1, 1), b))


def test_health_of_each_cabinet(spark):
    expected = spark.createDataFrame([(c, D0 - i * DAY) for c in ("a", "b") for i in range(3)], "cabinet_id string, day date")
    facts = spark.createDataFrame([("a", D0 - DAY), ("a", D0 - DAY), ("a", D0 - 2 * DAY)], "cabinet_id string, date date")
    matched = spark.createDataFrame([(1, D0, "a", FOUND), (2, D0 - 6 * DAY, "a", OPEN), (3, D0 - 7 * DAY, "a", OPEN), (4, D0 + DAY, "b", OPEN)], MATCHED)
    gaps = spark.createDataFrame([("a", D0, Decimal(7)), ("a", D0 - DAY, Decimal(9)), ("a", D0 - 2 * DAY, Decimal(100))], "cabinet_id string, date date, cost decimal(24,6)")
    found = {r.cabinet_id: tuple(r)[1:] for r in Q.daily_health(expected, facts, matched, gaps, D0).collect()}
    assert found == {"a": (D0 - DAY, 1, 1, 0.5, Decimal(-2)), "b": (None, None, 3, None, Decimal(0))}


def test_freshness_and_row_types(spark):
    facts = spark.createDataFrame([(D0,), (D0 - 7 * DAY,), (D0 - 8 * DAY,)], "date date")
    assert tuple(Q.ad_freshness(facts, D0).first()) == (D0, 2)
    assert tuple(Q.ad_freshness(facts.limit(0), D0).first()) == (None, 0)
    mart = spark.createDataFrame([(D0, "x", 1, 2, 1), (D0 - 30 * DAY, "x", 2, 1, 0), (D0 - 31 * DAY, "x", 4, 9, 9), (D0, "a", 0, 1, 1)],
                                 "date date, row_type string, cost int, total_leads int, target_leads int")
    assert list(map(tuple, Q.row_type_distribution(mart, D0).collect())) == [("a", 1, 0, 1, 1), ("x", 2, 3, 3, 1)]


def test_samples_come_in_order(spark):
    columns = ["status_human", "utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term", "parsed_campaign_id", "cabinet_name", "project_name"]
    leads = [(1, D0, "a", OPEN), (2, D0 + DAY, "a", FOUND), (3, D0 + DAY, "a", rules.CABINET_ONLY[0]), (4, D0, "a", OPEN), (5, None, "a", OPEN)]
    matched = spark.createDataFrame(leads, MATCHED).select("*", *(F.lit("").alias(c) for c in columns))
    assert [r.buy_id for r in Q.recent_unresolved(matched, 3).collect()] == [3, 4, 1]
    keyed = spark.createDataFrame([(1, "b"), (2, "x"), (1, "a"), (3, "d"), (3, "c")], "k long, v string")
    assert list(map(tuple, Q.duplicate_samples(keyed, "k", ["k", "v"], ["v", "k"], 3).collect())) == [("a", 1), ("b", 1), ("c", 3)]


def test_placements_add_up(spark):
    def fact(cabinet, campaign, impressions, clicks, bounces):
        return {"date": D0, "cabinet_id": cabinet, "campaign_id": campaign, "placement": "site", "impressions": impressions, "clicks": clicks, "cost": Decimal(2), "bounces": bounces}

    facts = rows(spark, S.PLACEMENT_FACTS, [fact("a", 1, 10, 4, 1), fact("a", 1, 10, 0, 0), fact("b", 1, 20, 4, 1)])
    assert tuple(D.placement_report(facts).first()) == ("site", 40, 8, 6, 2, 2, 0.2, 0.25)


def test_approximate_reports_on_few_rows_are_exact(spark):
    touches = rows(spark, S.TOUCHES, [
        touch(1, 1, T0, utm_source=" Yandex", utm_medium="cpc", yandex_cid="v"), touch(2, 1, T0, utm_source="yandex", utm_medium="CPC", yandex_cid=""),
        touch(3, 2, T0 + 40 * DAY, utm_source="yandex", utm_medium="cpc"), touch(4, 2, None, utm_source="yandex"),
    ])
    july = dt.date(2026, 7, 1)
    assert sorted(map(tuple, K.approx_traffic_sources_report(touches).collect())) == [(D0, "yandex", "cpc", 2, 1, 1), (july, "yandex", "cpc", 1, 1, 0)]
    terms = spark.createDataFrame([(x,) for x in ("b", "a", "b", "a", "c", "", None)], "term string")
    assert list(map(tuple, K.approx_top_terms(terms, 2).collect())) == [("a", 2), ("b", 2)]
    mart = spark.createDataFrame([("a", Decimal(i), 1) for i in range(1, 11)] + [("a", Decimal(5), 0), ("a", Decimal(0), 1)], "cabinet_id string, cost decimal(24,6), total_leads long")
    assert tuple(K.approx_cpl_quantiles(mart).first()) == ("a", 10, pytest.approx(5 * 1.22), pytest.approx(9 * 1.22))


def test_dimension_takes_reported_values_and_keeps_other_campaigns(spark):
    # A made-up complete slice: one known campaign, one new one.
    head = "Date\tCampaignId\tCampaignName\tCampaignType\tImpressions\tClicks\tCost"
    body = f"{head}\n{D0}\t1\tnew name\tTEXT\t1\t1\t1\n{D0}\t2\tsecond\tTEXT\t1\t1\t1\n"
    more = {"campaign": "", "placement": "\tPlacement", "criterion": "\tAdGroupId\tAdGroupName\tCriterionId\tCriterion\tDevice"}
    reports = [{"file_path": k, "kind": k, "cabinet_id": "c", "report_day": D0, "landed_at": T0, "body": body if k == "campaign" else head + more[k] + "\n"} for k in more]
    old = rows(spark, S.CAMPAIGNS, [{"campaign_id": 1, "campaign_name": "old", "ad_network_type": "SEARCH", "cabinet_id": "c", "updated_at": T0 - DAY}, {"campaign_id": 9, "campaign_name": "kept", "updated_at": T0}])
    accounts = rows(spark, S.AD_ACCOUNTS, [{"login": "l", "cabinet_id": "c"}])
    found = D.refresh_campaign_dimension(old, accounts, rows(spark, S.AD_REPORTS, reports), D.DateWindow(D0, D0), T0 + DAY)
    assert {r.campaign_id: (r.campaign_name, r.cabinet_id, r.updated_at) for r in found.collect()} == {
        1: ("new name", "c", T0 + DAY), 2: ("second", "c", T0 + DAY), 9: ("kept", None, T0),
    }
