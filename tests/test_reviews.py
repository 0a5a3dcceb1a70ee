"""Spend reviews against brute-force sums over small made-up marts and placement facts."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import rows
from spendlens import schemas as S
from spendlens.operators import metrics as K

MART = "date date, cabinet_id string, cabinet_name string, cost decimal(24,6), total_leads bigint"


def test_unattributed_spend_share(spark):
    data = [
        (dt.date(2026, 7, 1), "c1", "One", Decimal("10"), 0),
        (dt.date(2026, 7, 2), "c1", "One", Decimal("30"), 2),
        (dt.date(2026, 7, 3), "c1", "One", Decimal("0"), 0),
        (dt.date(2026, 6, 30), "c1", "One", Decimal("5"), 0),
        (dt.date(2026, 7, 1), None, None, Decimal("0"), 3),
    ]
    mart = spark.createDataFrame(data, MART)
    got = {(r.month, r.cabinet_id): r for r in K.unattributed_spend_share(mart).collect()}
    july = got[(dt.date(2026, 7, 1), "c1")]
    assert july.cost == Decimal("40") and july.cost_without_leads == Decimal("10")
    assert july.share_without_leads == pytest.approx(0.25)
    assert got[(dt.date(2026, 6, 1), "c1")].share_without_leads == pytest.approx(1.0)
    assert got[(dt.date(2026, 7, 1), None)].share_without_leads is None


def test_placement_pruning_candidates(spark):
    def fact(cab, site, clicks, bounces):
        return {"date": dt.date(2026, 7, 1), "cabinet_id": cab, "campaign_id": 1, "placement": site,
                "impressions": 100, "clicks": clicks, "cost": Decimal("1"), "bounces": bounces}

    facts = rows(spark, S.PLACEMENT_FACTS, [
        fact("c1", "bad.example", 15, 12), fact("c1", "bad.example", 10, 6),
        fact("c1", "good.example", 40, 4), fact("c1", "tiny.example", 5, 5), fact("c2", "bad.example", 30, 10),
    ])
    got = [(r.cabinet_id, r.placement, r.clicks, r.bounces) for r in K.placement_pruning_candidates(facts).collect()]
    assert got == [("c1", "bad.example", 25, 18)]
