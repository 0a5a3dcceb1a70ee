"""Buyers, status histories, cohorts and schema differences on small made-up extracts."""

import datetime as dt
import random

import pytest
from builders import rows
from pyspark.sql import functions as F

from spendlens import queries
from spendlens import schemas as S
from spendlens.functions.time import epoch_seconds
from spendlens.operators import crm as C
from spendlens.operators import history as H
from spendlens.operators.buyers import resolve_buyers
from spendlens.operators.components import linked_groups

CONTACTS = "contacts_id bigint, contacts_buy_phones string, contacts_buy_emails string"


def plain_groups(links):
    least = {x: x for pair in links for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_linked_groups_equal_a_plain_search(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1100), 100)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + list(zip(path, path[1:])) + [(500, x) for x in range(501, 700)]
    links = [(a, b) for a, b in links if a != b]
    found = linked_groups(spark.createDataFrame([*links, (7000, 7000), (None, 1)], "a long, b long"))
    assert {r.member: r.least for r in found.collect()} == plain_groups(links)
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_buyers_share_phones_and_emails(spark):
    # All numbers and addresses are made up.
    contacts = [
        (5, "+7 (900) 111-22-33, 8 900 555 44 33", None),
        (3, "89001112233", " A@b.c "),
        (9, None, "a@B.c"),
        (9, "1234", "no address"),
        (2, "5554433,1234", ""),
        (4, "", None),
        (7, "9005554433", None),
    ] + [(100 + i, "+7 999 000 00 00", None) for i in range(300)]
    leads = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, 4), (5, None), (6, 77), (7, 399)], "estate_buy_id bigint, contacts_id bigint")
    found = {r.contacts_id: tuple(r)[1:] for r in resolve_buyers(spark.createDataFrame(contacts, CONTACTS), leads).collect()}
    assert {i: found[i] for i in (2, 3, 4, 5, 7, 9)} == {2: (2, 1, 0), 4: (4, 1, 1), **dict.fromkeys((3, 5, 7, 9), (3, 4, 3))}
    assert {found[100 + i] for i in range(300)} == {(100, 300, 1)} and len(found) == 306


def version(lead, status, created, modified=None, extracted=dt.datetime(2026, 7, 30)):
    return {"estate_buy_id": lead, "status_name": status, "created_at": created, "date_modified": modified and epoch_seconds(modified), "extracted_at": extracted}


@pytest.fixture(scope="module")
def target():
    from spendlens import rules

    return sorted(rules.TARGET_STATUSES)[0]


def test_history_has_a_row_for_each_change(spark, target):
    day = [dt.datetime(2026, 7, i) for i in range(1, 8)]
    leads = rows(spark, S.CRM_LEADS, [
        version(1, "New", day[0], None), version(1, "new ", day[0], day[1]), version(1, target, day[0], day[2]), version(1, target, day[0], day[2]),
        version(1, "New", day[0], day[4]), version(2, None, None, None, day[5]),
    ])
    found = [tuple(r) for r in H.lead_status_history(leads.repartition(4)).orderBy("estate_buy_id", "seq").collect()]
    assert [(r[0], r[1], r[3], r[4], r[5], r[6], r[7]) for r in found] == [
        (1, 1, "new", 0, day[0], day[2], False),
        (1, 2, target, 1, day[2], day[4], False),
        (1, 3, "new", 0, day[4], None, True),
        (2, 1, "", 0, day[5], None, True),
    ]


def test_cohorts_leave_out_ages_they_have_not_reached(spark, target):
    may = dt.datetime(2026, 5, 10, 12)
    leads = rows(spark, S.CRM_LEADS, [
        version(1, "New", may, may), version(1, target, may, may + dt.timedelta(days=7)), version(1, "New", may, may + dt.timedelta(days=9)),
        version(2, target, may, may + dt.timedelta(days=7, seconds=1)), version(3, "New", may, None), version(4, target, None, may),
        version(5, target, dt.datetime(2026, 7, 20), dt.datetime(2026, 7, 19)),
    ])
    found = sorted(map(tuple, H.cohort_target_conversion(leads, dt.date(2026, 7, 31)).collect()))
    assert found == [(dt.date(2026, 5, 1), 7, 3, 1, 1 / 3), (dt.date(2026, 5, 1), 30, 3, 2, 2 / 3)]


def test_laws_hold_on_the_tables(spark, sf0001):
    history = queries.build_lead_status_history(spark, sf0001).cache()
    latest = C.latest_lead_versions(queries.Tables(spark, sf0001).crm_leads)
    current = history.where("is_current").select("estate_buy_id", "status_norm")
    norm = F.lower(F.trim(F.coalesce(F.nullif("custom_status_name", F.lit("")), F.nullif("status_name", F.lit("")), F.lit(""))))
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, latest.select("estate_buy_id", norm).collect()))
    cohorts = queries.cohort_target_conversion(spark, sf0001).orderBy("cohort", "age_days").collect()
    for a, b in zip(cohorts, cohorts[1:]):
        assert a.cohort != b.cohort or (a.leads == b.leads and a.reached <= b.reached)


def test_schema_drift_names_each_difference(spark):
    batch = spark.createDataFrame([], "id bigint, New string, sum double")
    store = spark.createDataFrame([], "id bigint, new string, sum decimal(24,6)")
    assert sorted(tuple(r)[1:] for r in C.schema_drift(batch, store, "s").collect()) == [("New", "dropped"), ("new", "missing"), ("sum", "type")]
