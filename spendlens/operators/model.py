"""Target-lead scoring: the chance a new candidate lead becomes a target lead.

Features come from the lead's attributing touch (normalised source, medium,
candidacy reason, which tracking IDs it carries, the project keyword tier)
and from its whole touch history (touch count, ad-like touch count, days from
first touch to creation), aggregated per lead on the map side. A logistic
regression from Spark ML is fitted on leads created before `cutoff` and
scores the leads created on or after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens import rules
from spendlens.functions.time import day
from spendlens.operators.attribution import candidate_leads, project_matches, touch_tier
from spendlens.operators.multitouch import with_lead_columns

FEATURES = 1 << 14  # sources and mediums are free text: they are hashed, not listed
CATEGORICAL = ("source_norm", "medium_norm", "reason", "channel_type_norm", "project_tier")
NUMERIC = (
    "has_campaign", "has_group", "has_phrase", "touches", "ad_touches", "days_first_touch", "created_hour",
    "created_weekday",
)


def _category(c) -> F.Column:
    """A category label; empty or missing text becomes '(none)' (ML attributes need a name)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("(none)"))


def lead_features(lead_store: DataFrame, touch_store: DataFrame, project_map: DataFrame) -> DataFrame:
    """One feature row per non-deleted candidate lead, with its target label.

    Only touches up to the lead's creation count: a new lead has no later ones.
    """
    created = lead_store.select("estate_buy_id", "created_at")
    before = with_lead_columns(touch_store, created, "estate_buy_id").where("date_added <= created_at")
    touch_store = before.select(*touch_store.columns)
    cand = candidate_leads(lead_store, touch_store).where(F.col("status_norm") != rules.DELETED_STATUS)
    tiers = project_matches(cand, project_map).select("buy_id", F.col("tier").cast("string").alias("project_tier"))
    history = (
        touch_store.where(F.col("estate_buy_id").isNotNull())
        .groupBy(F.col("estate_buy_id").alias("buy_id"))
        .agg(
            F.count(F.lit(1)).alias("touches"),
            F.count_if(touch_tier() == 1).alias("ad_touches"),
            F.min("date_added").alias("first_touch"),
        )
    )
    f = cand.join(tiers, "buy_id", "left").join(history, "buy_id", "left")
    return f.select(
        "buy_id",
        "lead_date",
        F.col("is_target").cast("double").alias("label"),
        *[_category(c).alias(c) for c in ("source_norm", "medium_norm", "reason")],
        _category(F.lower(F.trim("channel_type"))).alias("channel_type_norm"),
        F.coalesce("project_tier", F.lit("none")).alias("project_tier"),
        F.col("parsed_campaign_id").isNotNull().cast("double").alias("has_campaign"),
        F.col("parsed_ad_group_id").isNotNull().cast("double").alias("has_group"),
        F.col("parsed_phrase_id").isNotNull().cast("double").alias("has_phrase"),
        F.log1p(F.coalesce("touches", F.lit(0))).alias("touches"),
        F.log1p(F.coalesce("ad_touches", F.lit(0))).alias("ad_touches"),
        F.coalesce(
            F.greatest(F.datediff("lead_created_at", "first_touch"), F.lit(0)), F.lit(0)
        ).cast("double").alias("days_first_touch"),
        F.hour("lead_created_at").cast("double").alias("created_hour"),
        F.dayofweek("lead_created_at").cast("double").alias("created_weekday"),
    )


def _estimator() -> Pipeline:
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, *NUMERIC], outputCol="features", numFeatures=FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[hasher, lr])


def fit_and_score(features: DataFrame, cutoff: dt.date):
    """Fit on leads created before `cutoff`; return (model, scored leads from `cutoff` on)."""
    train = features.where(F.col("lead_date") < day(cutoff))
    fresh = features.where(F.col("lead_date") >= day(cutoff))
    model = _estimator().fit(train)
    scored = model.transform(fresh)
    return model, scored


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores on the held-out (later) leads."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def target_lead_scores(
    lead_store: DataFrame, touch_store: DataFrame, project_map: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Chance of becoming a target lead for every candidate lead created on or after `cutoff`."""
    _, scored = fit_and_score(lead_features(lead_store, touch_store, project_map), cutoff)
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "buy_id",
        "lead_date",
        "source_norm",
        "medium_norm",
        "reason",
        vector_to_array("probability")[1].alias("target_probability"),
        F.col("label").cast("int").alias("is_target"),
    )
