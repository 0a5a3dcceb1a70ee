"""Restated figures, attribution models side by side, store audits, and costs by new buyer and by device."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from builders import D0, T0, lead, rows, touch
from pyspark.sql import functions as F

from spendlens import queries
from spendlens import schemas as S
from spendlens.operators import attribution as A
from spendlens.operators import buyers as B
from spendlens.operators import metrics as K
from spendlens.operators import multitouch as T
from spendlens.operators import quality as Q
from spendlens.operators.marts import campaign_lead_counts
from spendlens.operators.restatement import KEY, MEASURES, restated_counts
from spendlens.params import DEFAULT_RUN

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
COUNTS = "date date, campaign_id long, cabinet_id string, campaign_name string, cabinet_name string, total_leads long, lead long, total_deals long, total_deal_sum decimal(24,6)"


def test_restated_counts_show_both_values(spark):
    # Made-up counts: one row moves, one is new, one goes, one has only another name, one key is NULL.
    before = [(D0, 1, "a", "x", "A", 5, 2, 1, Decimal(10)), (D0, 2, "a", "y", "A", 1, 0, 0, Decimal(0)), (D0, 3, "a", "z", "A", 1, 1, 0, Decimal(0)), (D0, None, None, "n", None, 4, 0, 0, Decimal(0))]
    after = [(D0, 1, "a", None, "A", 5, 2, 1, Decimal(12)), (D0, 3, "a", "new name", "A", 1, 1, 0, Decimal(0)), (D0, 4, "b", "w", "B", 1, 1, 0, Decimal(0)), (D0, None, None, "n", None, 5, 0, 0, Decimal(0))]
    found = restated_counts(spark.createDataFrame(before, COUNTS), spark.createDataFrame(after, COUNTS))
    assert {r.campaign_id: tuple(r)[3:] for r in found.collect()} == {
        1: (None, "A", 5, 5, 2, 2, 1, 1, 10, 12),
        2: ("y", "A", 1, 0, 0, 0, 0, 0, 0, 0),
        4: ("w", "B", 0, 1, 0, 1, 0, 0, 0, 0),
        None: ("n", None, 4, 5, 0, 0, 0, 0, 0, 0),
    }


def test_restatement_explains_the_whole_change(spark, sf0001):
    found = queries.explain_mart_restatement(spark, sf0001).collect()
    t, p = queries.Tables(spark, sf0001), DEFAULT_RUN
    leads, touches = queries.sync_crm_leads(spark, sf0001), queries.sync_crm_touches(spark, sf0001)
    after = campaign_lead_counts(A.build_matched_leads(leads, touches, t.campaigns, t.project_map, p.run_ts)).collect()
    before = queries.campaign_lead_counts(spark, sf0001).collect()
    sides = [{tuple(r[k] for k in KEY): [r[m] for m in MEASURES] for r in side} for side in (before, after)]
    none = [0] * len(MEASURES)
    expected = {k: (sides[0].get(k, none), sides[1].get(k, none)) for k in sides[0].keys() | sides[1].keys()}
    expected = {k: v for k, v in expected.items() if v[0] != v[1]}
    assert found and expected == {tuple(r[k] for k in KEY): ([r[m + "_before"] for m in MEASURES], [r[m + "_after"] for m in MEASURES]) for r in found}


def _plain_models(touches, best):
    """Credit of each model and campaign, from (lead, is_target, time, id, campaign) rows and each lead's best campaign."""
    credit, of_lead = defaultdict(lambda: [0, 0, 0, 0.0]), defaultdict(list)
    for row in touches:
        of_lead[row[:2]].append(row[2:])
    for (buy_id, is_target), seen in of_lead.items():
        seen.sort()
        for model, campaign in enumerate((seen[0][2], seen[-1][2], best[buy_id])):
            credit[campaign][model] += is_target
        for *_, campaign in seen:
            credit[campaign][3] += is_target / len(seen)
    return credit


def test_models_equal_a_plain_count(spark, sf0001):
    t = queries.Tables(spark, sf0001)
    columns = ["buy_id", "is_target", "date_added", "id", "parsed_campaign_id"]
    touches = [tuple(r) for r in T.eligible_touches(t.lead_store, t.touch_store).select(*columns).collect()]
    best = {r.buy_id: r.parsed_campaign_id for r in queries.parse_tracking_ids(spark, sf0001).collect()}
    expected = _plain_models(touches, best)
    found = {r.campaign_id: list(r)[2:] for r in queries.compare_attribution_models(spark, sf0001).collect()}
    assert found.keys() == expected.keys() and len(found) > 5
    for campaign, credit in expected.items():
        assert found[campaign] == pytest.approx(credit)
    targets = len({row[0] for row in touches if row[1]})
    assert [sum(x) for x in zip(*found.values())] == pytest.approx([targets] * 4)


def test_audit_names_each_kind_of_difference(spark):
    schema = "id long, at timestamp_ntz"
    source = [(1, T0), (1, T0 + DAY), (2, T0), (3, None), (4, T0), (5, T0), (6, None)]
    store = [(1, T0), (2, T0), (3, T0), (4, None), (7, T0), (6, None)]
    found = Q.audit_store(spark.createDataFrame(source, schema), spark.createDataFrame(store, schema), "id", "at", "s")
    assert sorted(map(tuple, found.collect())) == [
        ("s", 1, "outdated", T0 + DAY, T0), ("s", 4, "outdated", T0, None), ("s", 5, "missing", T0, None), ("s", 7, "deleted", None, T0),
    ]


def test_audit_after_a_full_reload_finds_no_outdated_lead_of_the_window(spark, sf0001):
    found = queries.audit_crm_stores(spark, sf0001)
    assert found.columns == ["store", "id", "issue", "source_time", "stored_time"]
    synced = queries.latest_lead_versions(spark, sf0001).where(DEFAULT_RUN.crm_window.contains_unix("date_modified"))
    issues = found.where("store = 'lead_store'").join(synced, F.col("id") == F.col("estate_buy_id"))
    assert found.count() > 0 and issues.count() == 0


def _matched(spark, records):
    names = "buy_id long, lead_date date, cabinet_id string, campaign_id long, status_norm string, is_target int"
    return spark.createDataFrame(records, names)


def test_a_buyer_is_new_once(spark):
    # Made-up leads: contacts 1 and 2 are one buyer, contact 9 is unknown, two leads have no contact.
    buyers = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "contacts_id long, buyer_id long")
    leads = rows(spark, S.LEAD_STORE, [
        lead(10, T0 + DAY, "Новая", contacts_id=1), lead(11, T0, "Новая", contacts_id=2), lead(12, T0 - DAY, "Удалено", contacts_id=2),
        lead(14, T0, "Новая", contacts_id=3), lead(13, T0, "Новая", contacts_id=3), lead(15, T0, "Новая", contacts_id=9),
        lead(16, T0 + DAY, "Новая", contacts_id=9), lead(17, T0, "Новая"), lead(18, T0, "Новая"),
    ])
    first = B.first_leads(leads, buyers)
    assert sorted(r.buy_id for r in first.collect()) == [11, 13, 15, 17, 18]
    matched = _matched(spark, [(10, D0, "c", 7, "новая", 0), (11, D0, "c", 7, "новая", 0), (13, D0, None, None, "новая", 0), (16, D0, "c", 8, "новая", 0), (12, D0, "c", 8, "удалено", 0)])
    facts = spark.createDataFrame([(D0 + 3 * DAY, "c", 7, Decimal(100)), (D0 + 40 * DAY, "c", 7, Decimal(5))], "date date, cabinet_id string, campaign_id long, cost decimal(24,6)")
    found = {(r.month, r.campaign_id): tuple(r)[3:] for r in B.acquisition_cost(matched, first, facts).collect()}
    assert found == {
        (D0, 7): (2, 1, 100, pytest.approx(122.0)), (D0, None): (1, 1, 0, 0.0), (D0, 8): (1, 0, 0, None), (dt.date(2026, 7, 1), 7): (0, 0, 5, None),
    }


def test_leads_take_the_device_of_their_visit(spark):
    matched = _matched(spark, [(1, D0, "c", 7, "новая", 1), (2, D0, "c", 7, "новая", 0), (3, D0, "c", 7, "", 0), (4, D0, "c", 7, "удалено", 0)])
    best = spark.createDataFrame([(1, 11), (2, 12), (3, 13), (4, 11)], "estate_buy_id long, touch_id long")
    visits = spark.createDataFrame([(11, " mobile "), (12, "")], "touch_id long, device string")
    facts = spark.createDataFrame([("c", 7, "Mobile", 10, 2, Decimal(100)), ("c", 7, "MOBILE", 5, 1, Decimal(50)), ("c", 7, "DESKTOP", 1, 0, Decimal(1))], "cabinet_id string, campaign_id long, device string, impressions long, clicks long, cost decimal(24,6)")
    found = {r.device: tuple(r)[3:] for r in K.device_lead_costs(facts, matched, best, visits).collect()}
    assert found == {"MOBILE": (15, 3, 150, 1, 1, pytest.approx(183.0)), "DESKTOP": (1, 0, 1, 0, 0, None), "UNKNOWN": (0, 0, 0, 2, 0, 0.0)}


def test_costs_by_device_and_buyer_keep_the_totals(spark, sf0001):
    t, p = queries.Tables(spark, sf0001), DEFAULT_RUN
    by_device = queries.device_lead_costs(spark, sf0001).agg(F.sum("cost"), F.sum("total_leads")).first()
    leads = queries.build_matched_leads(spark, sf0001).where("status_norm != 'удалено'")
    in_window = leads.where(F.col("lead_date").between(p.ad_window.start, p.ad_window.end))
    assert tuple(by_device) == (queries.facts_of(t, p, "criterion").agg(F.sum("cost")).first()[0], in_window.count())
    by_buyer = queries.buyer_acquisition_cost(spark, sf0001).agg(F.sum("cost"), F.sum("leads"), F.sum("new_buyers")).first()
    assert tuple(by_buyer)[:2] == (queries.full_ad_reload(spark, sf0001).agg(F.sum("cost")).first()[0], leads.count())
    assert 0 < by_buyer[2] <= by_buyer[1]


def test_channels_keep_slashes_in_their_names(spark):
    # A made-up source that holds the separator people write between source and medium.
    touches = rows(spark, S.TOUCHES, [touch(1, 1, T0, utm_source="a / b", utm_medium="cpc"), touch(2, 1, T0 + HOUR, utm_source="a", utm_medium="b / cpc")])
    found = T.markov_channel_attribution(rows(spark, S.LEAD_STORE, [lead(1, T0 + DAY, "Бронь")]), touches)
    assert sorted((r.source_norm, r.medium_norm) for r in found.collect()) == [("a", "b / cpc"), ("a / b", "cpc")]
