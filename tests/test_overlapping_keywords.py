"""Overlapping keywords: word rules on made-up keywords, and the same pairs as comparing every two."""

import re
from decimal import Decimal

from builders import D0, rows

from spendlens import queries
from spendlens import schemas as S
from spendlens.operators.keywords import overlapping_keywords


def _facts(spark, texts):
    return rows(spark, S.CRITERION_FACTS, [
        {"date": D0, "cabinet_id": "c", "campaign_id": 1, "ad_group_id": group, "criterion_id": i, "device": "", "criterion": text, "cost": Decimal(1)}
        for i, (group, text) in enumerate(texts)
    ])


def _plain(facts):
    """Pairs by comparing every two keywords, from (cabinet, group, criterion id, text) rows."""
    texts = {}
    for *key, text in facts:
        texts[tuple(key)] = max(texts.get(tuple(key), ""), text or "")
    known, pairs = [], set()
    for key, text in texts.items():
        if not text.startswith("---"):
            minus = {m.lower().replace("ё", "е") for m in re.findall(r"(?:^|\s)-([^\W_]+)", text)}
            kept = re.sub(r"(?:^|\s)-[^\W_]+", " ", text)
            known.append((key, {w.lower().replace("ё", "е") for w in re.findall(r"[^\W_]+", kept)}, minus))
    for (cab, group, i), broad, no in known:
        for (other, narrow_group, j), narrow, never in known:
            fits = cab == other and group != narrow_group and broad and broad <= narrow and not no & narrow and not never & broad
            if fits and (broad != narrow or group < narrow_group):
                pairs.add((cab, group, i, narrow_group, j, tuple(sorted(narrow - broad))))
    return pairs


def _found(df):
    return sorted((r.cabinet_id, r.broad_group_id, r.broad_criterion_id, r.narrow_group_id, r.narrow_criterion_id, tuple(r.negatives)) for r in df.collect())


def test_words_order_and_exclusions(spark):
    texts = [(1, "купить квартиру"), (2, "Квартиру купить ёлкино"), (2, "купить"), (3, "купить -квартиру"), (3, "-дача купить"), (1, "купить-квартиру дача"),
             (4, "---autotargeting купить"), (4, ""), (5, None), (5, "квартиру, КУПИТЬ! купить"), (6, "a -b-c"), (7, "c a"), (8, "b a c")]
    facts = _facts(spark, texts)
    found = _found(overlapping_keywords(facts))
    assert found == sorted(_plain(("c", g, i, t) for i, (g, t) in enumerate(texts)))
    assert ("c", 1, 0, 2, 1, ("елкино",)) in found and ("c", 1, 0, 5, 9, ()) in found and ("c", 6, 10, 7, 11, ()) in found
    assert overlapping_keywords(facts.limit(0)).count() == 0


def test_pairs_equal_comparing_every_two(spark, sf0001):
    facts = queries.facts_of(queries.Tables(spark, sf0001), queries.DEFAULT_RUN, "criterion")
    keys = [tuple(r) for r in facts.select("cabinet_id", "ad_group_id", "criterion_id", "criterion").collect()]
    assert _found(queries.overlapping_keywords(spark, sf0001)) == sorted(_plain(keys))
