"""Lead attribution: from stored leads and UTM touches to the matched-leads table.

The chain is
    touches -> normalised touches -> best touch per lead
    leads   -> status flags
    status flags + best touch -> parsed tracking IDs -> ad candidates
    candidates + project keyword map + campaign dimension -> matched leads

Every step is a DataFrame transformation. The best touch is chosen with a
grouped `max` over an ordering struct, which Spark pre-aggregates on the map
side, so a catch-all lead holding a large share of all touches never lands
whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens import rules
from spendlens.functions.time import instant
from spendlens.functions.text import (
    contains_any,
    first_non_empty,
    fold_yo,
    like_anywhere,
    normalize_utm,
    to_bigint,
    token_digits,
)
from spendlens.session import staged

SEARCH_FIELDS = (
    "channel_type",
    "channel_name",
    "channel_medium",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "utm_term",
    "utm_keyword",
    "utm_campaign_id",
    "utm_ad_id",
    "utm_phrase_id",
)

NORMALISED = {
    "source_norm": "utm_source",
    "medium_norm": "utm_medium",
    "campaign_norm": "utm_campaign",
    "content_norm": "utm_content",
    "term_norm": "utm_term",
}


# ---------------------------------------------------------------- touches


def search_text() -> Column:
    """Pipe-joined UTM text: NULLs as '', 'ё' folded, lower-cased, not trimmed."""
    joined = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in SEARCH_FIELDS])
    return F.lower(fold_yo(joined))


def with_touch_features(touches: DataFrame) -> DataFrame:
    """Add the five normalised UTM fields and the search text to touch rows."""
    cols = [normalize_utm(src).alias(dst) for dst, src in NORMALISED.items()]
    return touches.select("*", *cols, search_text().alias("search_text"))


def normalized_touches(touch_store: DataFrame) -> DataFrame:
    """One row per stored touch with its normalised UTM fields and search text."""
    return with_touch_features(touch_store).select(
        "id", "estate_buy_id", "date_added", "updated_at", *NORMALISED.keys(), "search_text"
    )


def touch_tier(prefix: str = "") -> Column:
    """1 for an ad-like touch (ad source, or cid:/gid: in campaign or content), else 2."""
    source = F.lower(F.trim(F.coalesce(F.col(prefix + "utm_source"), F.lit(""))))
    tagged = contains_any(F.lower(F.col(prefix + "utm_campaign")), rules.TIER_ONE_TOKENS) | contains_any(
        F.lower(F.col(prefix + "utm_content")), rules.TIER_ONE_TOKENS
    )
    return F.when(source.isin(*rules.AD_SOURCES) | tagged, F.lit(1)).otherwise(F.lit(2))


def touch_rank_key(tier: Column) -> list[Column]:
    """Fields of the best-touch order, for a grouped `max`.

    Lower tier first (hence the negation), then the latest date_added, the latest
    updated_at and the greatest id. Spark orders NULL struct fields lowest, so a
    NULL time ranks below any time.
    """
    return [(-tier).alias("neg_tier"), F.col("date_added"), F.col("updated_at"), F.col("id")]


def best_touches(touch_store: DataFrame) -> DataFrame:
    """The attributing touch of every lead, with all fields attribution needs.

    One row per non-NULL estate_buy_id; columns: estate_buy_id, touch_id, tier,
    date_added, updated_at and the twelve raw UTM/channel fields.
    """
    payload = [F.col(c) for c in SEARCH_FIELDS]
    ranked = touch_store.where(F.col("estate_buy_id").isNotNull()).select(
        "estate_buy_id",
        F.struct(*touch_rank_key(touch_tier()), *payload).alias("k"),
    )
    best = ranked.groupBy("estate_buy_id").agg(F.max("k").alias("b"))
    return best.select(
        "estate_buy_id",
        F.col("b.id").alias("touch_id"),
        (-F.col("b.neg_tier")).cast("int").alias("tier"),
        F.col("b.date_added").alias("date_added"),
        F.col("b.updated_at").alias("updated_at"),
        *[F.col("b." + c).alias(c) for c in SEARCH_FIELDS],
    )


def best_touch_per_lead(touch_store: DataFrame) -> DataFrame:
    return best_touches(touch_store).select("estate_buy_id", "touch_id", "tier", "date_added", "updated_at")


# ---------------------------------------------------------------- leads


def status_columns() -> list[Column]:
    human = F.coalesce(first_non_empty("custom_status_name", "status_name"), F.lit(""))
    norm = F.lower(F.trim(human))
    return [
        human.alias("status_human"),
        norm.alias("status_norm"),
        norm.isin(*rules.TARGET_STATUSES).cast("int").alias("is_target"),
    ]


def lead_status_flags(lead_store: DataFrame) -> DataFrame:
    """Displayed and normalised status, target flag, lead day and deal amount per stored lead."""
    return lead_store.where(F.col("created_at").isNotNull()).select(
        F.col("estate_buy_id").alias("buy_id"),
        F.to_date("created_at").alias("lead_date"),
        *status_columns(),
        "deal_id",
        F.coalesce(F.col("deal_sum").cast(rules.MONEY), F.lit(0).cast(rules.MONEY)).alias("deal_sum"),
    )


def parsed_id_columns(text: Column | str = "search_text") -> list[Column]:
    """Campaign, group and phrase IDs from the search text and the raw ID fields."""
    text = F.col(text) if isinstance(text, str) else text
    campaign = F.coalesce(
        token_digits(text, "cid:"),
        token_digits(text, "campaign_id:"),
        first_non_empty("utm_campaign_id"),
    )
    phrase = F.coalesce(token_digits(text, "phid:"), first_non_empty("utm_phrase_id"))
    return [
        to_bigint(campaign).alias("parsed_campaign_id"),
        to_bigint(token_digits(text, "gid:")).alias("parsed_ad_group_id"),
        to_bigint(phrase).alias("parsed_phrase_id"),
    ]


def candidate_reason(prefix: str = "") -> Column:
    """'source_medium', 'token' or NULL for a touch with normalised fields and search text."""
    source_medium = F.col(prefix + "source_norm").isin(*rules.AD_SOURCES) & F.col(prefix + "medium_norm").isin(
        *rules.AD_MEDIUMS
    )
    token = contains_any(F.col(prefix + "search_text"), rules.CANDIDATE_TOKENS)
    return F.when(source_medium, F.lit("source_medium")).when(token, F.lit("token"))


def attributed_leads(lead_store: DataFrame, touch_store: DataFrame) -> DataFrame:
    """Leads with a best touch: status flags, lead times, touch fields, parsed IDs, candidacy.

    The shared base of tracking-ID parsing, candidate selection and matching.
    """
    leads = lead_store.where(F.col("created_at").isNotNull()).select(
        F.col("estate_buy_id").alias("buy_id"),
        F.to_date("created_at").alias("lead_date"),
        F.col("created_at").alias("lead_created_at"),
        "date_modified",
        F.col("updated_at").alias("buy_updated_at"),
        *status_columns(),
        "deal_id",
        F.coalesce(F.col("deal_sum").cast(rules.MONEY), F.lit(0).cast(rules.MONEY)).alias("deal_sum"),
    )
    touches = with_touch_features(
        best_touches(touch_store).drop("tier", "date_added", "updated_at")
    ).withColumnRenamed("estate_buy_id", "buy_id")
    base = leads.join(touches, "buy_id", "inner")
    return base.select("*", *parsed_id_columns(), candidate_reason().alias("reason"))


def parse_tracking_ids(lead_store: DataFrame, touch_store: DataFrame) -> DataFrame:
    return attributed_leads(lead_store, touch_store).select(
        "buy_id", "touch_id", "parsed_campaign_id", "parsed_ad_group_id", "parsed_phrase_id"
    )


def candidate_leads(lead_store: DataFrame, touch_store: DataFrame) -> DataFrame:
    """Attributed leads whose best touch looks like paid search or carries tracking tokens."""
    return attributed_leads(lead_store, touch_store).where(F.col("reason").isNotNull())


def ad_candidate_leads(lead_store: DataFrame, touch_store: DataFrame) -> DataFrame:
    return candidate_leads(lead_store, touch_store).select("buy_id", "touch_id", "reason")


# ---------------------------------------------------------------- project keywords


def keyword_tier(key: Column, wildcard: Column) -> Column:
    """Lowest tier at which a keyword pattern matches the candidate's best touch, else NULL.

    `wildcard` tells whether the key holds '_' or '%'; a key without them is
    matched with a plain substring search, which equals `LIKE '%key%'` and
    avoids compiling a pattern per (lead, key) pair.
    """
    channel = F.lower(F.trim(F.coalesce(F.col("channel_name"), F.lit(""))))

    def inside(text: Column) -> Column:
        return F.when(wildcard, like_anywhere(text, key)).otherwise(text.contains(key))

    return (
        F.when(F.col("term_norm") == key, F.lit(1))
        .when(inside(F.col("term_norm")), F.lit(2))
        .when(inside(F.col("campaign_norm")), F.lit(3))
        .when(inside(F.col("content_norm")), F.lit(4))
        .when(inside(F.col("search_text")), F.lit(5))
        .when(inside(channel), F.lit(9))
    )


ANCHOR_LENGTH = 3


def _piece(characters: Column, start: Column, length: Column) -> Column:
    """A hash of the `length` characters (at most ANCHOR_LENGTH) from `start`, counted from 0."""
    return F.xxhash64(*[F.when(length > k, F.get(characters, start + k)) for k in range(ANCHOR_LENGTH)])


def _keyword_pairs(side: DataFrame, keys: DataFrame) -> DataFrame:
    """(candidate, key) pairs that match, found through an equi-join on a short anchor.

    Any text a key matches contains each of the key's literal runs (no '_' or
    '%'), and every tested field is a substring of the search text or the
    channel name. Each key's anchor is its longest piece of up to three characters.
    The two texts are cut into pieces of the lengths that anchors have, mostly
    three alone; these are joined to the anchors by their hashes, and only the
    pairs found are tested exactly. A key without a literal character has an empty
    anchor, which every text holds. Texts are split into characters once, since
    finding a place in a text counts its characters from the start.
    """
    channel = F.lower(F.trim(F.coalesce(F.col("channel_name"), F.lit(""))))
    texts = side.select("buy_id", F.explode(F.array(F.col("search_text"), channel)).alias("t")).select("buy_id", F.split("t", "").alias("t"))
    runs = [F.nullif(F.regexp_extract("pm_key", "[^_%]{" + str(n) + "}", 0), F.lit("")) for n in range(ANCHOR_LENGTH, 0, -1)]
    anchored = keys.withColumn("anchor", F.coalesce(*runs, F.lit("")))
    lengths = anchored.agg(F.collect_set(F.length("anchor"))).scalar()
    hashed = anchored.withColumn("piece", _piece(F.split("anchor", ""), F.lit(0), F.length("anchor"))).drop("anchor")
    places = texts.select("buy_id", "t", F.explode(F.sequence(F.lit(0), F.size("t") - 1)).alias("i"))
    pieces = places.select("buy_id", "t", "i", F.explode(lengths).alias("n")).select("buy_id", _piece(F.col("t"), F.col("i"), F.col("n")).alias("piece"))
    found = pieces.join(hashed, "piece", "inner").drop("piece").distinct()
    return found.join(side, "buy_id", "inner").where(keyword_tier(F.col("pm_key"), F.col("pm_wild")).isNotNull())


def project_matches(candidates: DataFrame, project_map: DataFrame) -> DataFrame:
    """Best project keyword per candidate lead; leads without any match are absent.

    Each key is a LIKE pattern. Order: lowest tier, longest key, then least key,
    cabinet_id and project name.
    """
    keys = project_map.where(F.col("project_key").isNotNull()).select(
        F.col("project_key").alias("pm_key"),
        F.col("project_name").alias("pm_project_name"),
        F.col("cabinet_id").alias("pm_cabinet_id"),
        F.col("cabinet_name").alias("pm_cabinet_name"),
        F.col("project_key").rlike("[_%]").alias("pm_wild"),
    )
    side = candidates.select("buy_id", "term_norm", "campaign_norm", "content_norm", "search_text", "channel_name")
    pairs = _keyword_pairs(side, keys)
    ranked = pairs.select(
        "buy_id",
        F.struct(
            keyword_tier(F.col("pm_key"), F.col("pm_wild")).alias("tier"),
            (-F.length("pm_key")).alias("neg_len"),
            F.col("pm_key").alias("project_key"),
            F.col("pm_cabinet_id").alias("cabinet_id"),
            F.col("pm_project_name").alias("project_name"),
            F.col("pm_cabinet_name").alias("cabinet_name"),
        ).alias("m"),
    )
    best = ranked.groupBy("buy_id").agg(F.min("m").alias("m"))
    return best.select(
        "buy_id",
        F.col("m.tier").alias("tier"),
        F.col("m.project_key").alias("project_key"),
        F.col("m.project_name").alias("project_name"),
        F.col("m.cabinet_id").alias("cabinet_id"),
        F.col("m.cabinet_name").alias("cabinet_name"),
    )


def project_keyword_match(lead_store: DataFrame, touch_store: DataFrame, project_map: DataFrame) -> DataFrame:
    return project_matches(candidate_leads(lead_store, touch_store), project_map)


def cabinet_names(project_map: DataFrame) -> DataFrame:
    """Greatest project-map cabinet name per cabinet_id."""
    return (
        project_map.where(F.col("cabinet_id").isNotNull())
        .groupBy("cabinet_id")
        .agg(F.max("cabinet_name").alias("cab_name"))
    )


# ---------------------------------------------------------------- matched leads

MATCHED_COLUMNS = (
    "buy_id", "lead_date", "lead_created_at", "date_modified", "buy_updated_at", "campaign_id",
    "campaign_name", "cabinet_id", "cabinet_name", "project_name", "status_human", "status_norm",
    "is_target", "deal_id", "deal_sum", "channel_type", "channel_name", "channel_medium", "utm_source",
    "utm_medium", "utm_campaign", "utm_content", "utm_term", "utm_keyword", "utm_campaign_id",
    "utm_ad_id", "utm_phrase_id", "parsed_campaign_id", "parsed_ad_group_id", "parsed_phrase_id",
    "all_utm_text", "match_status", "match_method", "utm_source_table", "loaded_at",
)


def build_matched_leads(
    lead_store: DataFrame,
    touch_store: DataFrame,
    campaigns: DataFrame,
    project_map: DataFrame,
    run_ts: dt.datetime,
) -> DataFrame:
    """Attribute every candidate lead to a campaign, cabinet and project (one row per lead).

    The campaign comes from the parsed campaign ID alone (cabinet and date play no
    part); the project from the keyword search; the cabinet from the campaign,
    else from the project. `run_ts` is stamped as `loaded_at`.
    """
    cand = staged(candidate_leads(lead_store, touch_store), "candidate-leads")
    proj = project_matches(cand, project_map).select(
        "buy_id",
        F.col("project_name").alias("p_project_name"),
        F.col("cabinet_id").alias("p_cabinet_id"),
        F.col("cabinet_name").alias("p_cabinet_name"),
    )
    camp = campaigns.select(
        F.col("campaign_id").alias("c_campaign_id"),
        F.col("campaign_name").alias("c_campaign_name"),
        F.col("cabinet_id").cast("string").alias("c_cabinet_id"),
    )
    names = cabinet_names(project_map).withColumnRenamed("cabinet_id", "c_cabinet_id")
    joined = (
        cand.join(camp, cand["parsed_campaign_id"] == camp["c_campaign_id"], "left")
        .join(names, "c_cabinet_id", "left")
        .join(proj, "buy_id", "left")
    )
    found = F.col("c_campaign_id").isNotNull()
    by_project = F.col("p_cabinet_id").isNotNull()

    def outcome(i: int) -> Column:
        return (
            F.when(found, F.lit(rules.MATCHED[i]))
            .when(by_project, F.lit(rules.CABINET_ONLY[i]))
            .otherwise(F.lit(rules.UNRESOLVED[i]))
        )

    out = joined.select(
        "buy_id",
        "lead_date",
        "lead_created_at",
        "date_modified",
        "buy_updated_at",
        F.col("c_campaign_id").alias("campaign_id"),
        F.when(found, F.col("c_campaign_name")).otherwise(F.lit(rules.LABEL_UNRESOLVED)).alias("campaign_name"),
        F.coalesce("c_cabinet_id", "p_cabinet_id").alias("cabinet_id"),
        F.coalesce("cab_name", "p_cabinet_name").alias("cabinet_name"),
        F.coalesce("p_project_name", "cab_name", "p_cabinet_name").alias("project_name"),
        "status_human",
        "status_norm",
        "is_target",
        "deal_id",
        "deal_sum",
        *SEARCH_FIELDS,
        "parsed_campaign_id",
        "parsed_ad_group_id",
        "parsed_phrase_id",
        F.col("search_text").alias("all_utm_text"),
        outcome(0).alias("match_status"),
        outcome(1).alias("match_method"),
        F.lit(rules.UTM_SOURCE_TABLE).alias("utm_source_table"),
        instant(run_ts).alias("loaded_at"),
    )
    return out.select(*MATCHED_COLUMNS)
