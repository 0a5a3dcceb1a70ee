"""Parameters of one nightly run: target day, load windows, clock and check horizons."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from spendlens import rules
from spendlens.operators.ads import DateWindow
from spendlens.operators.crm import LoadWindow


@dataclass(frozen=True)
class RunParams:
    """Everything a nightly run depends on besides its tables.

    `as_of` is the target day; the routine loads are month to date; `run_ts`
    (local wall-clock time) stamps every write. Nothing reads the system clock.
    """

    as_of: dt.date
    ad_window: DateWindow
    crm_window: LoadWindow
    run_ts: dt.datetime
    check_since: dt.date
    sample_rows: int = 50
    unresolved_rows: int = 200
    top_terms: int = 50
    zone: str = field(default=rules.LOCAL_ZONE)

    @classmethod
    def nightly(cls, as_of: dt.date, run_ts: dt.datetime | None = None) -> "RunParams":
        next_day = as_of + dt.timedelta(days=1)
        return cls(
            as_of=as_of,
            ad_window=DateWindow.month_to_date(as_of),
            crm_window=LoadWindow.month_to_date(as_of),
            run_ts=run_ts or dt.datetime.combine(next_day, dt.time(3, 0)),
            check_since=as_of.replace(day=1),
        )

    def full_reload(self) -> "RunParams":
        """The same run over all history from the history start."""
        return RunParams(
            as_of=self.as_of,
            ad_window=DateWindow.full(self.as_of),
            crm_window=LoadWindow.full(self.as_of),
            run_ts=self.run_ts,
            check_since=self.check_since,
            sample_rows=self.sample_rows,
            unresolved_rows=self.unresolved_rows,
            top_terms=self.top_terms,
            zone=self.zone,
        )


# The last day of the bundled history (2026-01-01 to 2026-07-31): the default run.
DEFAULT_AS_OF = dt.date(2026, 7, 31)
DEFAULT_RUN = RunParams.nightly(DEFAULT_AS_OF)
