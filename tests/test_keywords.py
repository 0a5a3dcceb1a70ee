"""Project keyword matching: LIKE semantics, tie-breaks, and the same result as trying every key."""

import time

from pyspark.sql import functions as F

from builders import T0, lead, rows, touch
from spendlens import schemas as S
from spendlens.operators import attribution as A


def _candidates(spark):
    # Made-up touches exercising wildcards, nested keys, tiers and a short key.
    touches = [
        touch(1, 1, T0, utm_source="yandex", utm_medium="cpc", utm_term="a-b квартира"),
        touch(2, 2, T0, utm_source="yandex", utm_medium="cpc", utm_term="парк", utm_content="речной парк"),
        touch(3, 3, T0, utm_source="yandex", utm_medium="cpc", channel_name=" Директ ёж "),
        touch(4, 4, T0, utm_source="yandex", utm_medium="cpc", utm_campaign="ёлка 2026"),
        touch(5, 5, T0, utm_source="yandex", utm_medium="cpc", utm_term="ничего"),
    ]
    leads = [lead(i, T0, "Новая") for i in range(1, 6)]
    return A.candidate_leads(rows(spark, S.LEAD_STORE, leads), rows(spark, S.TOUCHES, touches))


def _keys(spark):
    names = [("a_b", "AB"), ("парк", "Park"), ("речной парк", "River"), ("ёж", "Hedgehog"), ("елка", "Tree"),
             ("x%y", "XY"), ("ab", "Short")]
    return rows(spark, S.PROJECT_MAP, [
        {"project_key": k, "project_name": n, "cabinet_id": "cab-" + n, "cabinet_name": n} for k, n in names
    ])


def test_keyword_tiers_and_tie_breaks(spark):
    got = {r.buy_id: (r.tier, r.project_key) for r in A.project_matches(_candidates(spark), _keys(spark)).collect()}
    assert got[1] == (2, "a_b")
    assert got[2] == (1, "парк")
    assert got[3] == (9, "ёж")
    assert got[4] == (3, "елка")
    assert 5 not in got


def _tried_on_all(cand, keys):
    """Each candidate's best tier and longest key, with every key tried on every candidate."""
    named = keys.select(F.col("project_key").alias("k"), F.col("project_key").rlike("[_%]").alias("wild"))
    tried = cand.crossJoin(named).withColumn("tier", A.keyword_tier(F.col("k"), F.col("wild"))).where("tier is not null")
    best = tried.groupBy("buy_id").agg(F.min(F.struct("tier", -F.length("k"), "k")).alias("m"))
    return sorted((r.buy_id, r.m.tier, r.m.k) for r in best.collect())


def _matched(cand, keys):
    return sorted((r.buy_id, r.tier, r.project_key) for r in A.project_matches(cand, keys).collect())


def test_anchors_find_what_trying_every_key_finds(spark):
    cand, keys = _candidates(spark), _keys(spark)
    assert _matched(cand, keys) == _tried_on_all(cand, keys)


def test_anchors_find_what_trying_every_key_finds_on_tables(spark, sf001):
    from spendlens.sources.tables import Tables

    t = Tables(spark, sf001)
    cand = A.candidate_leads(t.lead_store, t.touch_store)
    found = _matched(cand, t.project_map)
    assert found == _tried_on_all(cand, t.project_map) and len(found) > 100


def test_backslashes_short_keys_and_bare_wildcards(spark):
    # Made-up keys and terms.
    terms = ["дом\\парк", "дом1парк\\", "я", "zz"]
    touches = [touch(i, i, T0, utm_source="yandex", utm_medium="cpc", utm_term=x) for i, x in enumerate(terms, 1)]
    leads = [lead(i, T0, "Новая") for i in range(1, 5)]
    cand = A.candidate_leads(rows(spark, S.LEAD_STORE, leads), rows(spark, S.TOUCHES, touches))
    short = [f"{a}_{b}" for a in "бвгд" for b in "жзик"]
    keys = rows(spark, S.PROJECT_MAP, [{"project_key": k, "project_name": k} for k in ["дом\\парк", "м_парк\\", "я", "%", *short]])
    assert _matched(cand, keys) == [(1, 1, "дом\\парк"), (2, 2, "м_парк\\"), (3, 1, "я"), (4, 2, "%")]


def test_long_texts_take_time_in_proportion_to_their_length(spark):
    # A made-up term of 400,000 characters: a search that counts from its start for each piece takes minutes.
    touches = [touch(1, 1, T0, utm_source="yandex", utm_medium="cpc", utm_term="квартира " * 44_444 + "речной парк")]
    cand = A.candidate_leads(rows(spark, S.LEAD_STORE, [lead(1, T0, "Новая")]), rows(spark, S.TOUCHES, touches))
    began = time.monotonic()
    assert _matched(cand, _keys(spark)) == [(1, 2, "речной парк")]
    assert time.monotonic() - began < 30
