"""A hand-worked day through matching, both marts, reconciliation and KPIs.

All names, IDs and amounts are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from builders import D0, T0, lead, rows, touch
from spendlens import rules
from spendlens import schemas as S
from spendlens.operators import attribution as A
from spendlens.operators import marts as M
from spendlens.operators import metrics as K
from spendlens.operators import quality as Q

RUN_TS = dt.datetime(2026, 8, 1, 3, 0)


@pytest.fixture(scope="module")
def golden(spark):
    later = T0 + dt.timedelta(hours=2)
    touches = rows(
        spark,
        S.TOUCHES,
        [
            touch(11, 1, T0, utm_source="yandex", utm_medium="cpc", utm_content="cid:101 gid:11 phid:1"),
            touch(12, 1, later, utm_source="google", utm_medium="organic"),
            touch(21, 2, T0, utm_source="yandex", utm_medium="cpc", utm_content="cid:101"),
            touch(31, 3, T0, utm_source="yandex", utm_medium="cpc", utm_content="cid:101 gid:11 phid:1"),
            touch(41, 4, T0, utm_source="yandex", utm_medium="cpc", utm_content="cid:999", utm_term="buy river park"),
            touch(51, 5, T0, utm_source="yandex", utm_medium="cpc"),
            touch(61, 6, T0, utm_source="google", utm_medium="organic"),
        ],
    )
    leads = rows(
        spark,
        S.LEAD_STORE,
        [
            lead(1, T0, "Сделка проведена", deal_id=7, deal_sum=5000),
            lead(2, T0, "Бронь", deal_id=8, deal_sum=3000),
            lead(3, T0, "Удалено"),
            lead(4, T0, "Новая"),
            lead(5, T0, "Подбор"),
            lead(6, T0, "Подбор"),
        ],
    )
    campaigns = rows(
        spark,
        S.CAMPAIGNS,
        [
            {"campaign_id": 101, "campaign_name": "C101", "ad_network_type": "TEXT_CAMPAIGN", "cabinet_id": "cab-a"},
            {"campaign_id": 102, "campaign_name": "C102", "ad_network_type": "TEXT_CAMPAIGN", "cabinet_id": "cab-a"},
        ],
    )
    project_map = rows(
        spark,
        S.PROJECT_MAP,
        [
            {"project_key": "park", "project_name": "Park", "cabinet_id": "cab-a", "cabinet_name": "Alpha"},
            {"project_key": "river park", "project_name": "River Park", "cabinet_id": "cab-b", "cabinet_name": "Beta"},
        ],
    )
    cabinets = rows(spark, S.CABINETS, [{"cabinet_id": "cab-a", "cabinet_name": "Alpha"}])

    def fact(cid, imp, clk, cost, **kw):
        r = {"date": D0, "cabinet_id": "cab-a", "campaign_id": cid, "campaign_name": f"C{cid}",
             "campaign_type": "TEXT_CAMPAIGN", "impressions": imp, "clicks": clk, "cost": Decimal(cost)}
        r.update(kw)
        return r

    campaign_facts = rows(spark, S.CAMPAIGN_FACTS, [fact(101, 1000, 50, "100"), fact(102, 200, 4, "20")])
    crit = dict(ad_group_id=11, ad_group_name="G11")
    criterion_facts = rows(
        spark,
        S.CRITERION_FACTS,
        [
            fact(101, 400, 20, "40", criterion_id=1, criterion="k1", device="DESKTOP", **crit),
            fact(101, 200, 10, "20", criterion_id=1, criterion="k1", device="MOBILE", **crit),
            fact(101, 300, 15, "30", criterion_id=2, criterion="k2", device="DESKTOP", **crit),
        ],
    )
    matched = A.build_matched_leads(leads, touches, campaigns, project_map, RUN_TS)
    cmart = M.build_campaign_mart(campaign_facts, matched, cabinets, RUN_TS)
    kmart = M.build_criterion_mart(cmart, criterion_facts, matched)
    return {
        "matched": matched, "campaign_mart": cmart, "criterion_mart": kmart, "touches": touches, "leads": leads,
        "campaigns": campaigns, "project_map": project_map, "cabinets": cabinets,
        "campaign_facts": campaign_facts, "criterion_facts": criterion_facts,
    }


def test_match_outcomes(golden):
    got = {r.buy_id: r for r in golden["matched"].collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1].campaign_id == 101 and got[1].match_status == "matched_campaign"
    assert got[1].cabinet_id == "cab-a" and got[1].cabinet_name == "Alpha"
    assert got[3].campaign_id == 101
    assert got[4].campaign_id is None and got[4].cabinet_id == "cab-b" and got[4].project_name == "River Park"
    assert got[4].match_status == "unresolved_campaign_cabinet_matched"
    assert got[4].campaign_name == rules.LABEL_UNRESOLVED and got[4].parsed_campaign_id == 999
    assert got[5].match_status == "unresolved_campaign" and got[5].cabinet_id is None


def test_campaign_mart(golden):
    got = {
        (r.cabinet_id, r.campaign_id): r
        for r in golden["campaign_mart"].collect()
    }
    assert set(got) == {("cab-a", "101"), ("cab-a", "102"), ("cab-b", None), (None, None)}
    a = got[("cab-a", "101")]
    assert (a.impressions, a.clicks, a.cost) == (1000, 50, Decimal("100.000000"))
    assert (a.total_leads, a.lead, a.total_deals, a.total_deal_sum) == (2, 2, 2, Decimal("8000.000000"))
    assert a.status_human == "Сделка проведена" and a.row_type == "paid_campaign_with_leads"
    b = got[("cab-a", "102")]
    assert b.row_type == "paid_campaign_no_leads" and b.status_human is None and b.total_leads == 0
    c = got[("cab-b", None)]
    assert (c.total_leads, c.lead, c.status_human, c.row_type) == (1, 0, "Новая", "unresolved_yandex")
    d = got[(None, None)]
    assert (d.total_leads, d.lead, d.status_human, d.row_type) == (1, 1, "Подбор", "unresolved_yandex")
    assert a.ad_group_id == "0" and a.criterion == "---" and a.placement == ""


def test_criterion_mart(golden):
    got = sorted(
        (r.cabinet_id or "", r.campaign_id, r.ad_group_id, r.criterion_id, r.impressions, r.clicks, float(r.cost),
         r.total_leads, r.target_leads, r.deals, float(r.revenue), r.row_type)
        for r in golden["criterion_mart"].collect()
    )
    expected = sorted([
        ("cab-a", "101", 11, 1, 600, 30, 60.0, 1, 1, 1, 5000.0, "paid_criterion_with_leads"),
        ("cab-a", "101", 11, 2, 300, 15, 30.0, 0, 0, 0, 0.0, "paid_criterion_no_leads"),
        ("cab-a", "101", 0, 0, 0, 0, 0.0, 1, 1, 0, 0.0, "crm_leads_without_group"),
        ("cab-b", "0", 0, 0, 0, 0, 0.0, 1, 0, 0, 0.0, "unresolved_yandex"),
        ("", "0", 0, 0, 0, 0, 0.0, 1, 1, 0, 0.0, "unresolved_yandex"),
        ("cab-a", "101", 0, 0, 100, 5, 10.0, 0, 0, 0, 0.0, "cost_gap"),
        ("cab-a", "102", 0, 0, 200, 4, 20.0, 0, 0, 0, 0.0, "cost_gap"),
    ])
    assert got == expected


def test_marts_reconcile(golden):
    assert Q.reconcile_by_day(golden["campaign_mart"], golden["criterion_mart"]).isEmpty()
    assert Q.reconcile_by_cabinet(golden["campaign_mart"], golden["criterion_mart"]).isEmpty()


def test_kpis(golden):
    view = M.criterion_view(golden["criterion_mart"])
    (k,) = K.kpis(view, []).collect()
    assert k.cost_with_vat == Decimal("146.40000000")
    assert k.ctr == pytest.approx(0.045)
    assert k.cpc == pytest.approx(2.7111, abs=1e-4)
    assert k.target_share == pytest.approx(0.75)
    assert k.cpl == pytest.approx(36.6)
    assert k.target_cpl == pytest.approx(48.8)
    assert k.cpo == pytest.approx(146.4)
    assert k.roas == pytest.approx(34.1530, abs=1e-4)


def test_group_only_lead_fans_out_only_in_compat(spark, golden):
    extra_touch = rows(
        spark, S.TOUCHES,
        [touch(71, 7, T0, utm_source="yandex", utm_medium="cpc", utm_content="cid:101 gid:11")],
    )
    extra_lead = rows(spark, S.LEAD_STORE, [lead(7, T0, "Подбор")])
    touches = golden["touches"].unionByName(extra_touch)
    leads = golden["leads"].unionByName(extra_lead)
    matched = A.build_matched_leads(leads, touches, golden["campaigns"], golden["project_map"], RUN_TS)
    cmart = M.build_campaign_mart(golden["campaign_facts"], matched, golden["cabinets"], RUN_TS)
    for compat, leads_expected in ((False, 1), (True, 2)):
        kmart = M.build_criterion_mart(cmart, golden["criterion_facts"], matched, compat=compat)
        (row,) = kmart.where("row_type = 'crm_leads_without_criterion'").collect()
        assert row.total_leads == leads_expected and row.ad_group_name == "G11"
    kmart = M.build_criterion_mart(cmart, golden["criterion_facts"], matched, compat=True)
    (bad,) = Q.reconcile_by_cabinet(cmart, kmart).collect()
    assert bad.cabinet_name == "Alpha" and bad.diff_total_leads == -1


def test_reconciliation_catches_a_corrupted_mart(golden):
    from pyspark.sql import functions as F

    broken = golden["criterion_mart"].withColumn(
        "total_leads", F.when(F.col("row_type") == "cost_gap", F.lit(5)).otherwise(F.col("total_leads"))
    )
    assert not Q.reconcile_by_day(golden["campaign_mart"], broken).isEmpty()


def test_names_are_part_of_the_grain_only_in_compat(spark):
    # Made-up leads of one group under two campaign names, and a group with two criteria.
    day = dt.date(2026, 7, 1)
    leads = spark.createDataFrame(
        [(day, "c", "C", 1, name, 5, None, i, 1, False, 0) for i, name in enumerate(("x", "x", "y"))],
        "date date, cabinet_id string, cabinet_name string, campaign_id long, campaign_name string, ad_group_id long, "
        "criterion_id long, buy_id long, is_target int, closed boolean, deal_sum int",
    )
    costs = spark.createDataFrame([(day, "c", 1, 5, "g")] * 2, "date date, cabinet_id string, campaign_id long, ad_group_id long, ad_group_name string")

    def found(compat):
        return sorted((r.campaign_name, r.total_leads, r.ad_group_name) for r in M.leads_without_criterion(leads, costs, compat).collect())

    assert found(False) == [("y", 3, "g")]
    assert found(True) == [("x", 4, "g"), ("y", 2, "g")]


def test_criterion_mart_parses_the_tags_of_leads_once(golden):
    plan = golden["criterion_mart"]._jdf.queryExecution().optimizedPlan().toString()
    assert "ret:([0-9]+)" not in plan  # its branches read the parsed leads
