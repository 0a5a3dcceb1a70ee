"""Date and time literals that do not depend on the session or process time zone.

CRM and report times are local wall-clock values (`timestamp_ntz`). Unix
seconds from the CRM are converted with an explicit zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens import rules


def ntz(ts: dt.datetime) -> Column:
    """A `timestamp_ntz` literal of the wall-clock value `ts`."""
    return F.expr(f"TIMESTAMP_NTZ '{ts:%Y-%m-%d %H:%M:%S.%f}'")


def day(d: dt.date) -> Column:
    return F.expr(f"DATE '{d:%Y-%m-%d}'")


def epoch_seconds(local: dt.datetime, zone: str = rules.LOCAL_ZONE) -> int:
    """Unix seconds of a wall-clock time in `zone`."""
    return int(local.replace(tzinfo=ZoneInfo(zone)).timestamp())


def instant(local: dt.datetime, zone: str = rules.LOCAL_ZONE) -> Column:
    """A `timestamp` (an instant) for the wall-clock time `local` in `zone`."""
    return F.timestamp_seconds(F.lit(epoch_seconds(local, zone)) + F.lit(local.microsecond / 1e6))


def unix_to_local(c: Column | str, zone: str = rules.LOCAL_ZONE) -> Column:
    """Unix seconds as local wall-clock `timestamp_ntz` in `zone`."""
    c = F.col(c) if isinstance(c, str) else c
    utc = F.timestamp_add("SECOND", c, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_to_unix(c: Column | str, zone: str = rules.LOCAL_ZONE) -> Column:
    """Local wall-clock `timestamp_ntz` in `zone` as Unix seconds (bigint)."""
    c = F.col(c) if isinstance(c, str) else c
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), c)
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), utc)
