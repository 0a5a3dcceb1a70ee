"""Why published figures moved: lead counts of past days before and after a CRM sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("date", "campaign_id", "cabinet_id")
NAMES = ("campaign_name", "cabinet_name")
MEASURES = ("total_leads", "lead", "total_deals", "total_deal_sum")


def restated_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days and campaigns whose lead counts differ between two results of `campaign_lead_counts`.

    Returns each measure before and after, 0 where a side has no such row, and the
    names of the later side where it has one. Keys match with NULL equal to NULL:
    both sides are stacked and grouped, not joined. A lead that moved to another
    campaign lowers one row and raises another.
    """
    columns = [*KEY, *NAMES, *MEASURES]
    sides = before.select(*columns, F.lit(False).alias("later")).union(after.select(*columns, F.lit(True).alias("later")))

    def total(measure: str, later: bool) -> F.Column:
        found = F.sum(F.when(F.col("later") == later, F.col(measure)))
        return F.coalesce(found, F.lit(0)).cast(before.schema[measure].dataType)

    values = [total(m, later).alias(f"{m}_{'after' if later else 'before'}") for m in MEASURES for later in (False, True)]
    both = sides.groupBy(*KEY).agg(*(F.max_by(name, "later").alias(name) for name in NAMES), *values)
    moved = " or ".join(f"{m}_before != {m}_after" for m in MEASURES)
    return both.where(moved)
