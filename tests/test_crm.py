"""CRM windows, version choice and merges on small made-up extracts."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import rows
from spendlens import schemas as S
from spendlens.functions.time import epoch_seconds
from spendlens.operators import crm as C
from spendlens.operators import quality as Q

RUN = dt.datetime(2026, 8, 1, 3, 0)
WINDOW = C.LoadWindow(dt.datetime(2026, 7, 1), dt.datetime(2026, 8, 1))


def _crm_lead(id, created, modified_local, extracted, **kw):
    r = {
        "estate_buy_id": id,
        "created_at": created,
        "date_modified": None if modified_local is None else epoch_seconds(modified_local),
        "extracted_at": extracted,
        "status_name": kw.pop("status", "Новая"),
    }
    r.update(kw)
    return r


def test_window_bounds_and_local_time(spark):
    leads = rows(spark, S.CRM_LEADS, [
        _crm_lead(1, dt.datetime(2026, 7, 1, 0, 0), None, dt.datetime(2026, 7, 2)),
        _crm_lead(2, dt.datetime(2026, 8, 1, 0, 0), None, dt.datetime(2026, 8, 2)),
        _crm_lead(3, dt.datetime(2026, 1, 5), dt.datetime(2026, 7, 31, 23, 59), dt.datetime(2026, 8, 1)),
        _crm_lead(4, None, None, dt.datetime(2026, 7, 2)),
    ])
    contacts = rows(spark, S.CRM_CONTACTS, [])
    got = {r.estate_buy_id: r for r in C.changed_leads_window(leads, contacts, WINDOW).collect()}
    assert sorted(got) == [1, 3]
    assert got[3].date_modified == dt.datetime(2026, 7, 31, 23, 59)


def test_latest_version_is_order_free(spark):
    base = dict(created_at=dt.datetime(2026, 7, 1))
    records = [
        _crm_lead(1, base["created_at"], None, dt.datetime(2026, 7, 9), status="A"),
        _crm_lead(1, base["created_at"], dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 3), status="B"),
        _crm_lead(1, base["created_at"], dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 3), status="C"),
        _crm_lead(1, base["created_at"], dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 3), status="C"),
    ]
    for order in (records, records[::-1]):
        df = rows(spark, S.CRM_LEADS, order).repartition(3)
        (row,) = C.latest_lead_versions(df).collect()
        assert row.status_name == "C"


def test_sync_overwrites_with_nulls_adds_new_and_repeats_identically(spark):
    stored = rows(spark, S.LEAD_STORE, [
        {"estate_buy_id": 1, "created_at": dt.datetime(2026, 6, 1), "updated_at": dt.datetime(2026, 6, 2),
         "status_name": "Old", "agent_name": "kept?", "deal_sum": Decimal("5")},
        {"estate_buy_id": 9, "created_at": dt.datetime(2026, 1, 1), "updated_at": dt.datetime(2026, 1, 2),
         "status_name": "Untouched"},
    ])
    extract = rows(spark, S.CRM_LEADS, [
        _crm_lead(1, dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 5), dt.datetime(2026, 7, 6), status="New",
                  deal_sum=float("nan"), deal_price=12.3456789, contacts_id=7),
        _crm_lead(2, dt.datetime(2026, 7, 10), None, dt.datetime(2026, 7, 11), status="Fresh"),
    ])
    # Made-up contact data for the test.
    contacts = rows(spark, S.CRM_CONTACTS, [{"contacts_id": 7, "contacts_buy_phones": "+7 900 000-00-00"}])
    once = C.sync_crm_leads(stored, extract, contacts, WINDOW, RUN)
    got = {r.estate_buy_id: r for r in once.collect()}
    assert got[1].status_name == "New" and got[1].agent_name is None and got[1].deal_sum is None
    assert got[1].deal_price == Decimal("12.345679") and got[1].updated_at == RUN
    assert got[1].contacts_buy_phones == "+7 900 000-00-00"
    assert got[2].status_name == "Fresh" and got[2].updated_at == RUN
    assert got[9].status_name == "Untouched" and got[9].updated_at == dt.datetime(2026, 1, 2)
    twice = C.sync_crm_leads(once, extract, contacts, WINDOW, RUN)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    assert once.columns == stored.columns


def test_null_keys_fail_before_writing(spark):
    batch = rows(spark, S.TOUCHES, [{"id": None, "estate_buy_id": 1}])
    with pytest.raises(ValueError):
        C.assert_no_null_keys(batch, "id", "touch sync")


def test_touch_sync_stamps_load_time(spark):
    stored = rows(spark, S.TOUCHES, [{"id": 1, "estate_buy_id": 5, "updated_at": dt.datetime(2026, 1, 1),
                                      "utm_source": "old"}])
    extract = rows(spark, S.TOUCHES, [
        {"id": 1, "estate_buy_id": 5, "date_added": dt.datetime(2026, 7, 3), "updated_at": dt.datetime(2026, 7, 3),
         "utm_source": "v1"},
        {"id": 1, "estate_buy_id": 5, "date_added": dt.datetime(2026, 7, 3), "updated_at": dt.datetime(2026, 7, 4),
         "utm_source": "v2"},
    ])
    (row,) = C.sync_crm_touches(stored, extract, WINDOW, RUN).collect()
    assert row.utm_source == "v2" and row.updated_at == RUN


def test_profiles(spark):
    leads = rows(spark, S.CRM_LEADS, [
        _crm_lead(1, None, None, dt.datetime(2026, 7, 1), deal_sum=float("nan")),
        _crm_lead(1, dt.datetime(2026, 7, 1), None, dt.datetime(2026, 7, 1)),
        _crm_lead(2, dt.datetime(2026, 7, 1), None, dt.datetime(2026, 7, 1)),
    ])
    profile = {r.column_name: r.null_count for r in Q.null_profile(leads).collect()}
    assert profile["created_at"] == 1 and profile["deal_sum"] == 3 and "estate_buy_id" not in profile
    (dup,) = Q.duplicate_summary(leads, "estate_buy_id", "crm_leads").collect()
    assert (dup.total_rows, dup.rows_in_duplicates, dup.duplicated_keys, dup.rows_removed) == (3, 2, 1, 1)
    touches = rows(spark, S.TOUCHES, [
        {"id": 1, "utm_campaign_id": "9223372036854775808"},
        {"id": 2, "utm_campaign_id": " -9223372036854775809 "},
        {"id": 3, "utm_campaign_id": "9223372036854775807", "utm_ad_id": "{ad_id}"},
    ])
    (over,) = Q.oversized_ids(touches, ["utm_campaign_id", "utm_ad_id", "utm_phrase_id"]).collect()
    assert over.column_name == "utm_campaign_id" and over.bad_count == 2
    assert sorted(over.examples) == ["-9223372036854775809", "9223372036854775808"]
