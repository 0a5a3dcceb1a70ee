"""Target-lead scoring learns a planted signal and ranks held-out leads by it."""

import datetime as dt

from builders import lead, rows, touch
from spendlens import schemas as S
from spendlens.operators import model as Mo


def test_held_out_auc_on_a_planted_signal(spark):
    # Made-up leads: those arriving through medium 'cpc' become target leads, 'context' ones do not,
    # except every seventh lead, which flips, so the signal is strong but not perfect.
    start = dt.datetime(2026, 5, 1, 9)
    leads, touches = [], []
    for i in range(1, 241):
        created = start + dt.timedelta(hours=6 * i)
        good = (i % 2 == 0) != (i % 7 == 0)
        medium = "cpc" if i % 2 == 0 else "context"
        leads.append(lead(i, created, "Бронь" if good else "Новая"))
        touches.append(touch(i, i, created - dt.timedelta(hours=1), utm_source="yandex", utm_medium=medium,
                             utm_campaign=f"cid:{100 + i % 5}"))
    lead_store = rows(spark, S.LEAD_STORE, leads)
    touch_store = rows(spark, S.TOUCHES, touches)
    project_map = rows(spark, S.PROJECT_MAP, [{"project_key": "zzz", "project_name": "Z"}])
    features = Mo.lead_features(lead_store, touch_store, project_map)
    cutoff = (start + dt.timedelta(hours=6 * 180)).date()
    _, scored = Mo.fit_and_score(features, cutoff)
    assert scored.count() > 40
    assert Mo.held_out_auc(scored) > 0.75
