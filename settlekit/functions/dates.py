"""Date and timestamp column helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Jobs default to the period from the first orders on, without an end, so a run
# without parameters covers every row.
DEFAULT_FROM = "2020-07-01"
DEFAULT_TO = "9999-12-31"
# The day that reports and snapshots refer to unless another one is given.
DEFAULT_DAY = "2022-07-01"


def _iso(d) -> str:
    if isinstance(d, (_dt.date, _dt.datetime)):
        return d.strftime("%Y-%m-%d")
    return str(d)


def day_start(d) -> Column:
    """Midnight of a calendar day as a zone-less timestamp literal."""
    return F.lit(_iso(d)).cast("date").cast("timestamp_ntz")


def date_lit(d) -> Column:
    return F.lit(_iso(d)).cast("date")


def month_key(ts: Column) -> Column:
    """``yyyy_MM`` key of a timestamp or date."""
    return F.date_format(ts, "yyyy_MM")


def month_starts(date_from, date_to) -> list[_dt.date]:
    """First days of the months from ``date_from``'s month to ``date_to``'s, in order."""
    a = _dt.date.fromisoformat(_iso(date_from)).replace(day=1)
    b = _dt.date.fromisoformat(_iso(date_to)).replace(day=1)
    out = []
    while a <= b:
        out.append(a)
        a = (a.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return out


def next_month(d: _dt.date) -> _dt.date:
    return (d.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
