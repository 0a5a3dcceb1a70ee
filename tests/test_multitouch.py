"""Multi-touch attribution against brute-force references on small made-up touch histories."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import T0, lead, rows, touch
from spendlens import schemas as S
from spendlens.operators import multitouch as T


def _touch_rows(spark):
    h = dt.timedelta(hours=1)
    d = dt.timedelta(days=1)
    # Made-up histories: lead 1 converts via a, b, a over two days; lead 2 does not convert via b;
    # lead 3 converts via c; lead 4 is deleted; one touch of lead 1 comes after its creation.
    touches = [
        touch(1, 1, T0, utm_source="a", utm_medium="cpc", utm_campaign="cid:11"),
        touch(2, 1, T0 + h, utm_source="b", utm_medium="cpc", utm_campaign="cid:12"),
        touch(3, 1, T0 + d, utm_source="a", utm_medium="cpc", utm_campaign="cid:11"),
        touch(4, 1, T0 + 5 * d, utm_source="c", utm_medium="cpc", utm_campaign="cid:13"),
        touch(5, 2, T0, utm_source="b", utm_medium="cpc", utm_campaign="cid:12"),
        touch(6, 3, T0, utm_source="c", utm_medium="cpc", utm_campaign="cid:13"),
        touch(7, 4, T0, utm_source="a", utm_medium="cpc", utm_campaign="cid:11"),
        touch(8, 3, None, utm_source="a", utm_medium="cpc", utm_campaign="cid:11"),
    ]
    leads = [
        lead(1, T0 + 2 * d, "Бронь", deal_sum=100),
        lead(2, T0 + 2 * d, "Новая"),
        lead(3, T0 + 2 * d, "Подбор", deal_sum=30),
        lead(4, T0 + 2 * d, "Удалено"),
    ]
    return rows(spark, S.LEAD_STORE, leads), rows(spark, S.TOUCHES, touches)


def test_linear_credit_splits_each_lead_evenly(spark):
    leads, touches = _touch_rows(spark)
    got = {r.campaign_id: r for r in T.linear_attribution(leads, touches).collect()}
    assert got[11].lead_credit == pytest.approx(2 / 3)
    assert got[12].lead_credit == pytest.approx(1 / 3 + 1)
    assert got[13].lead_credit == pytest.approx(1)
    assert sum(r.lead_credit for r in got.values()) == pytest.approx(3)
    assert sum(r.target_credit for r in got.values()) == pytest.approx(2)
    assert sum(r.revenue_credit for r in got.values()) == pytest.approx(130)


def _removal_effects(paths):
    """Brute force: solve the absorbing chain with numpy for every removed channel."""
    states = sorted({s for p, _ in paths for s in p})
    idx = {s: i for i, s in enumerate(["start"] + states)}
    n = len(idx)
    counts = np.zeros((n, n + 2))
    for p, conv in paths:
        seq = ["start"] + p
        for a, b in zip(seq, seq[1:]):
            counts[idx[a], idx[b]] += 1
        counts[idx[seq[-1]], n if conv else n + 1] += 1
    probs = counts / counts.sum(axis=1, keepdims=True)

    def p_conv(removed=None):
        q = probs[:, :n].copy()
        c = probs[:, n].copy()
        if removed is not None:
            q[:, idx[removed]] = 0
            c[idx[removed]] = 0
        return np.linalg.solve(np.eye(n) - q, c)[0]

    base = p_conv()
    return {s: 1 - p_conv(s) / base for s in states}


def test_markov_removal_effects_match_a_linear_solve(spark):
    leads, touches = _touch_rows(spark)
    got = {(r.source_norm, r.medium_norm): r for r in T.markov_channel_attribution(leads, touches).collect()}
    paths = [(["a / cpc", "b / cpc", "a / cpc"], True), (["b / cpc"], False), (["c / cpc"], True)]
    want = _removal_effects(paths)
    for channel, effect in want.items():
        source, medium = channel.split(" / ")
        assert got[(source, medium)].removal_effect == pytest.approx(effect, abs=1e-6)
    assert sum(r.credited_target_leads for r in got.values()) == pytest.approx(2)


def test_copies_of_leads_are_not_broadcast(spark):
    """The copies are 16 times what Spark estimates, so a broadcast can take far more than its threshold."""
    leads = spark.range(100).select(F.col("id").alias("lead"))
    touches = spark.range(1_000).select("id", (F.col("id") % 100).alias("lead"))
    joined = T.with_lead_columns(touches, leads, "lead")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 1_000
