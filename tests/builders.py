"""Small hand-built tables with the stored schemas, for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from spendlens import schemas as S


def rows(spark: SparkSession, schema, records: list[dict]) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


def touch(id, lead, added, **kw) -> dict:
    r = {"id": id, "estate_buy_id": lead, "date_added": added, "updated_at": kw.pop("updated_at", added)}
    r.update(kw)
    return r


def lead(id, created, status, **kw) -> dict:
    r = {
        "estate_buy_id": id,
        "created_at": created,
        "date_modified": created,
        "updated_at": created,
        "status_name": status,
        "custom_status_name": kw.pop("custom", None),
    }
    if "deal_sum" in kw and kw["deal_sum"] is not None:
        kw["deal_sum"] = Decimal(str(kw["deal_sum"]))
    r.update(kw)
    return r


D0 = dt.date(2026, 6, 1)
T0 = dt.datetime(2026, 6, 1, 10, 0)
