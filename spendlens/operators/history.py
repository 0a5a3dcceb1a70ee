"""What the extracted versions of leads tell about time: status histories, and how soon leads become target leads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens import rules
from spendlens.functions.time import day, unix_to_local
from spendlens.operators.attribution import status_columns
from spendlens.operators.crm import latest_lead_versions

AGES = (7, 30, 90)


def lead_status_history(crm_leads: DataFrame, zone: str = rules.LOCAL_ZONE) -> DataFrame:
    """The periods in which each lead had one status, numbered by `seq`; the last one is current.

    Versions are ordered as `latest_lead_versions` ranks them. A period starts with
    the first version that has its status, at the time the CRM changed the lead.
    """
    order = ["date_modified", "created_at", "extracted_at"]
    rest = [c for c in crm_leads.columns if c not in ("estate_buy_id", *order)]
    versions = Window.partitionBy("estate_buy_id").orderBy(*order, *rest)
    times = [unix_to_local("date_modified", zone), *(F.col(x).cast("timestamp_ntz") for x in ("created_at", "extracted_at"))]
    known = crm_leads.distinct().select(
        "estate_buy_id", *status_columns(), F.coalesce(*times).alias("valid_from"), F.row_number().over(versions).alias("nth")
    )
    in_order = Window.partitionBy("estate_buy_id").orderBy("nth")
    changes = known.withColumn("before", F.lag("status_norm").over(in_order)).where("before is null or before != status_norm")
    return changes.select(
        "estate_buy_id",
        F.row_number().over(in_order).alias("seq"),
        "status_human",
        "status_norm",
        "is_target",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        F.lead("nth").over(in_order).isNull().alias("is_current"),
    )


def cohort_target_conversion(crm_leads: DataFrame, as_of: dt.date, ages: tuple[int, ...] = AGES) -> DataFrame:
    """Of the leads created in each month, how many became target leads within so many days.

    Ages that some of a month's leads had not reached by `as_of` are left out, so
    young months are not compared with older ones.
    """
    became = lead_status_history(crm_leads).where("is_target = 1")
    became = became.groupBy("estate_buy_id").agg(F.min(F.struct("seq", "valid_from"))["valid_from"].alias("became_at"))
    leads = latest_lead_versions(crm_leads).where("created_at is not null").select("estate_buy_id", F.col("created_at").cast("timestamp_ntz").alias("created_at"))
    cohort = F.trunc("created_at", "month")
    each = leads.join(became, "estate_buy_id", "left").select("*", cohort.alias("cohort"), F.explode(F.array(*map(F.lit, ages))).alias("age_days"))
    each = each.where(F.date_add(F.last_day("cohort"), F.col("age_days")) <= day(as_of))
    in_time = F.col("became_at") <= F.col("created_at") + F.make_dt_interval(F.col("age_days"))
    counts = each.groupBy("cohort", "age_days").agg(F.count("*").alias("leads"), F.count(F.when(in_time, 1)).alias("reached"))
    return counts.withColumn("share", F.col("reached") / F.col("leads"))
