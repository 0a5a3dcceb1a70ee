"""Multi-touch attribution over every ad-like touch before a lead's creation.

Credits are computed per (lead, campaign) after a map-side pre-aggregation of
touches, so a catch-all lead with a huge touch history costs one small group,
not one huge task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens import rules
from spendlens.functions.sizing import broadcast_if_small
from spendlens.operators.attribution import (
    candidate_reason,
    lead_status_flags,
    parse_tracking_ids,
    parsed_id_columns,
    with_touch_features,
)


SPREAD = 16
SINGLE_TOUCH = ("first_touch", "last_touch", "best_touch")


def with_lead_columns(touches: DataFrame, leads: DataFrame, key: str) -> DataFrame:
    """`touches` (with id) joined to their `leads` on `key`.

    A lead's touches are spread over SPREAD tasks, so one with very many does not
    land in a single task. Spark's size estimate leaves out the copies this takes:
    it would broadcast far more than its threshold, hence the hint.
    """
    spread = leads.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = touches.withColumn("spread", F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int"))
    return dealt.join(spread.hint("merge"), [key, "spread"], "inner").drop("spread")


def eligible_touches(lead_store: DataFrame, touch_store: DataFrame) -> DataFrame:
    """Touches that pass the candidate test themselves and precede (or equal) their lead's creation.

    Leads are the non-deleted ones with a creation time; columns: buy_id, lead
    fields, and per touch its parsed campaign and the normalised fields.
    """
    flags = lead_status_flags(lead_store).where(F.col("status_norm") != rules.DELETED_STATUS)
    created = lead_store.where(F.col("created_at").isNotNull()).select(
        F.col("estate_buy_id").alias("buy_id"), "created_at"
    )
    leads = flags.join(created, "buy_id", "inner")
    touches = with_touch_features(touch_store.where(F.col("estate_buy_id").isNotNull() & F.col("date_added").isNotNull()))
    touches = touches.select(
        F.col("estate_buy_id").alias("buy_id"),
        "id",
        "date_added",
        "updated_at",
        "source_norm",
        "medium_norm",
        *parsed_id_columns(),
        candidate_reason().alias("reason"),
    ).where(F.col("reason").isNotNull())
    return with_lead_columns(touches, leads, "buy_id").where(F.col("date_added") <= F.col("created_at"))


def linear_attribution(lead_store: DataFrame, touch_store: DataFrame) -> DataFrame:
    """Each lead, its target flag and deal amount spread evenly over its eligible touches.

    One row per lead_date and touch campaign (parsed_campaign_id, NULL kept).
    Totals: lead_credit sums to the number of credited leads, target_credit to
    their target flags, revenue_credit to their deal sums.
    """
    touches = eligible_touches(lead_store, touch_store)
    per_campaign = touches.groupBy("buy_id", "lead_date", "is_target", "deal_sum", "parsed_campaign_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_lead = per_campaign.groupBy("buy_id").agg(F.sum("n").alias("k"))
    shares = per_campaign.join(per_lead, "buy_id", "inner").select(
        "lead_date",
        F.col("parsed_campaign_id").alias("campaign_id"),
        (F.col("n") / F.col("k")).alias("share"),
        "is_target",
        F.col("deal_sum").cast("double").alias("deal_sum"),
    )
    return shares.groupBy("lead_date", "campaign_id").agg(
        F.sum("share").alias("lead_credit"),
        F.sum(F.col("share") * F.col("is_target")).alias("target_credit"),
        F.sum(F.col("share") * F.col("deal_sum")).alias("revenue_credit"),
    )


def compare_attribution_models(lead_store: DataFrame, touch_store: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Target leads of each campaign by its leads' first, last, best and all eligible touches.

    A campaign whose columns differ much owes its success to the model. Each column
    totals the target leads; campaigns that only other leads touched have zeros.
    The best touch need not be eligible. Touches without a campaign form one row.
    """
    touches = eligible_touches(lead_store, touch_store)
    place = F.struct("date_added", "id", "parsed_campaign_id")
    per_campaign = touches.groupBy("buy_id", "is_target", "parsed_campaign_id").agg(
        F.count("*").alias("n"), F.min(place).alias("first"), F.max(place).alias("last")
    )
    per_lead = per_campaign.groupBy("buy_id", "is_target").agg(F.sum("n").alias("k"), F.min("first").alias("first"), F.max("last").alias("last"))
    best = parse_tracking_ids(lead_store, touch_store).select("buy_id", F.col("parsed_campaign_id").alias("best"))
    chosen = F.create_map(
        F.lit("first_touch"), F.col("first.parsed_campaign_id"), F.lit("last_touch"), F.col("last.parsed_campaign_id"), F.lit("best_touch"), F.col("best")
    )
    single = per_lead.join(best, "buy_id").select("is_target", F.explode(chosen).alias("model", "campaign_id"))
    share = per_campaign.join(per_lead.select("buy_id", "k"), "buy_id").select(
        F.col("parsed_campaign_id").alias("campaign_id"), (F.col("is_target") * F.col("n") / F.col("k")).alias("linear")
    )
    credits = single.unionByName(share, allowMissingColumns=True)
    totals = credits.groupBy("campaign_id").agg(
        *(F.count_if((F.col("model") == m) & (F.col("is_target") == 1)).alias(m) for m in SINGLE_TOUCH), F.coalesce(F.sum("linear"), F.lit(0.0)).alias("linear")
    )
    names = campaigns.groupBy("campaign_id").agg(F.max("campaign_name").alias("campaign_name"))
    return totals.join(names, "campaign_id", "left").select("campaign_id", "campaign_name", *SINGLE_TOUCH, "linear")


# ---------------------------------------------------------------- Markov removal effect

log = logging.getLogger(__name__)

_START, _CONVERSION, _NULL = "(start)", "(conversion)", "(null)"


def touch_paths(lead_store: DataFrame, touch_store: DataFrame) -> DataFrame:
    """Ordered channel transitions of every non-deleted lead's touches up to its creation.

    A channel is the normalised source and medium, as a JSON array. Each path runs start ->
    touches by (date_added, id) -> conversion (target lead) or null. Pairs are
    found inside (lead, day) windows, and day boundaries are joined through one
    summary row per lead and active day, so a catch-all lead's history is split
    by day instead of sorted in one task. Returns (from_state, to_state, n).
    """
    flags = lead_status_flags(lead_store).where(F.col("status_norm") != rules.DELETED_STATUS)
    created = lead_store.where(F.col("created_at").isNotNull()).select(
        F.col("estate_buy_id").alias("buy_id"), "created_at"
    )
    leads = flags.join(created, "buy_id", "inner").select("buy_id", "created_at", "is_target")
    t = with_touch_features(touch_store.where(F.col("estate_buy_id").isNotNull() & F.col("date_added").isNotNull()))
    t = t.select(
        F.col("estate_buy_id").alias("buy_id"),
        "id",
        "date_added",
        F.to_date("date_added").alias("day"),
        F.to_json(F.array("source_norm", "medium_norm")).alias("channel"),
    )
    touches = with_lead_columns(t, leads, "buy_id").where(F.col("date_added") <= F.col("created_at"))
    in_day = Window.partitionBy("buy_id", "day").orderBy("date_added", "id")
    within = touches.select(
        F.lag("channel").over(in_day).alias("from_state"), F.col("channel").alias("to_state")
    ).where(F.col("from_state").isNotNull())
    days = touches.groupBy("buy_id", "day", "is_target").agg(
        F.min(F.struct("date_added", "id", "channel")).alias("first"),
        F.max(F.struct("date_added", "id", "channel")).alias("last"),
    )
    by_day = Window.partitionBy("buy_id").orderBy("day")
    bounds = days.select(
        "is_target",
        F.lag("last.channel").over(by_day).alias("prev_last"),
        F.lead("first.channel").over(by_day).alias("next_first"),
        F.col("first.channel").alias("first"),
        F.col("last.channel").alias("last"),
    )
    across = bounds.where(F.col("prev_last").isNotNull()).select(
        F.col("prev_last").alias("from_state"), F.col("first").alias("to_state")
    )
    starts = bounds.where(F.col("prev_last").isNull()).select(
        F.lit(_START).alias("from_state"), F.col("first").alias("to_state")
    )
    ends = bounds.where(F.col("next_first").isNull()).select(
        F.col("last").alias("from_state"),
        F.when(F.col("is_target") == 1, F.lit(_CONVERSION)).otherwise(F.lit(_NULL)).alias("to_state"),
    )
    pairs = within.unionByName(across).unionByName(starts).unionByName(ends)
    return pairs.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))


def _converge(step, start: DataFrame, keys: list[str], max_iterations: int, tolerance: float) -> DataFrame:
    """Apply `step` until values move less than `tolerance`; lineage is cut every five steps."""
    value = start
    for i in range(1, max_iterations + 1):
        nxt = step(value)
        if i % 5 == 0 or i == max_iterations:
            nxt = nxt.checkpoint()
            moved = nxt.alias("a").join(value.alias("b"), keys, "full").agg(
                F.max(F.abs(F.coalesce(F.col("a.v"), F.lit(0.0)) - F.coalesce(F.col("b.v"), F.lit(0.0)))).alias("d")
            )
            value = nxt
            if (moved.first().d or 0.0) < tolerance:
                log.info("Markov values converged after %d iterations", i)
                return value
        else:
            value = nxt
    raise RuntimeError(f"Markov values still move by more than {tolerance} after {max_iterations} iterations")


def markov_channel_attribution(
    lead_store: DataFrame, touch_store: DataFrame, max_iterations: int = 500, tolerance: float = 1e-8
) -> DataFrame:
    """Credit target leads to channels by their removal effect in a first-order Markov chain.

    With transition probabilities p from `touch_paths`, u(s) is the probability
    of reaching conversion from state s. Removing channel r sends its inbound
    transitions to null; the loss w_r = u - u_without_r satisfies
    w_r(s) = sum_b p(s, b) w_r(b) with w_r(r) = u(r), so it spreads backwards
    from r only to states that can reach r. Both are solved by iteration
    expressed as joins on the state, sparse in (r, s). The removal effect of r
    is w_r(start) / u(start); a channel's credit is the target leads times its
    removal effect over the sum of removal effects.
    """
    trans = touch_paths(lead_store, touch_store)
    # The transition table is small (states x states) and read by every iteration:
    # materialise it once in the shared checkpoint folder.
    trans = trans.checkpoint()
    probs = trans.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("from_state"))).select(
        "from_state", "to_state", "p"
    )
    # Self-loops are solved in closed form (divide by 1 - p(s, s)), which makes the
    # iteration converge in about as many steps as the longest loop-free path.
    stay = probs.where(F.col("from_state") == F.col("to_state")).select(
        F.col("from_state").alias("s"), F.col("p").alias("q")
    )
    scaled = probs.where(F.col("from_state") != F.col("to_state")).join(
        stay, F.col("from_state") == F.col("s"), "left"
    ).select("from_state", "to_state", (F.col("p") / (1 - F.coalesce(F.col("q"), F.lit(0.0)))).alias("p"))
    scaled = scaled.checkpoint()
    moves = scaled.where(~F.col("to_state").isin(_CONVERSION, _NULL))
    # The transition table is states x states; within the checked bound it is
    # broadcast, so each iteration shuffles only the grouped sum.
    moves = broadcast_if_small(moves)
    to_conversion = scaled.where(F.col("to_state") == _CONVERSION).select(
        F.col("from_state").alias("state"), F.col("p").alias("v")
    )

    def u_step(u: DataFrame) -> DataFrame:
        spread = moves.join(u, moves["to_state"] == u["state"], "inner").select(
            F.col("from_state").alias("state"), (F.col("p") * F.col("v")).alias("v")
        )
        return spread.unionByName(to_conversion).groupBy("state").agg(F.sum("v").alias("v"))

    u = _converge(u_step, to_conversion, ["state"], max_iterations, tolerance)
    channels = probs.where(~F.col("to_state").isin(_CONVERSION, _NULL)).select(
        F.col("to_state").alias("state")
    ).distinct()
    seeds = channels.join(u, "state", "left").select(
        F.col("state").alias("removed"), "state", F.coalesce(F.col("v"), F.lit(0.0)).alias("v")
    )

    def w_step(w: DataFrame) -> DataFrame:
        spread = moves.join(w, moves["to_state"] == w["state"], "inner").select(
            "removed", F.col("from_state").alias("state"), (F.col("p") * F.col("v")).alias("v")
        )
        free = spread.where(F.col("state") != F.col("removed"))
        return free.groupBy("removed", "state").agg(F.sum("v").alias("v")).unionByName(seeds)

    w = _converge(w_step, seeds, ["removed", "state"], max_iterations, tolerance)
    u_start = u.where(F.col("state") == _START).select(F.col("v").alias("u_start"))
    loss = w.where(F.col("state") == _START).select(F.col("removed").alias("channel"), F.col("v").alias("loss"))
    effects = channels.select(F.col("state").alias("channel")).join(loss, "channel", "left")
    p_start = u_start.first()
    p_all = p_start.u_start if p_start else 0.0
    effects = effects.select(
        "channel",
        (F.coalesce(F.col("loss"), F.lit(0.0)) / F.lit(p_all) if p_all else F.lit(0.0)).alias("removal_effect"),
    )
    target_leads = trans.where(F.col("to_state") == _CONVERSION).agg(F.sum("n").alias("t")).first().t or 0
    total_effect = effects.agg(F.sum("removal_effect").alias("e")).first().e or 0.0
    parts = F.from_json("channel", "array<string>")
    credit = F.col("removal_effect") * F.lit(float(target_leads)) / F.lit(total_effect) if total_effect else F.lit(0.0)
    return effects.select(
        parts[0].alias("source_norm"),
        parts[1].alias("medium_norm"),
        "removal_effect",
        credit.alias("credited_target_leads"),
    )
