"""Date column expressions used across the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_CLINICAL_DATE = "1900-01-01"


def lit_date(value: str | _dt.date) -> Column:
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value))


def lit_ts(value: str | _dt.datetime) -> Column:
    """A timestamp-without-zone literal."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def end_of_day(day: str | _dt.date) -> Column:
    """The last microsecond of a day, for 'on or before the end of' tests."""
    d = day if isinstance(day, _dt.date) else _dt.date.fromisoformat(day)
    return lit_ts(_dt.datetime.combine(d, _dt.time(23, 59, 59, 999999)))


def event_date(clinical: Column, recorded: Column) -> Column:
    """The usable date of an event.

    The clinical date, replaced by the recorded date when the clinical one is
    later (a date cannot be clinically effective before it was written down),
    and by 1900-01-01 when missing.
    """
    c = F.to_date(clinical)
    r = F.to_date(recorded)
    return (F.when(c.isNull(), lit_date(NULL_CLINICAL_DATE))
            .when(r.isNotNull() & (c > r), r)
            .otherwise(c))


def clinical_ts(clinical: Column) -> Column:
    """The full clinical timestamp, 1900-01-01 midnight when missing."""
    return F.coalesce(clinical, lit_ts("1900-01-01T00:00:00"))


def months_back(as_of: str | _dt.date, months: int) -> Column:
    """``as_of`` minus whole calendar months (end-of-month aware)."""
    return F.add_months(lit_date(as_of), -months)


def safe_make_date(year: Column, month: Column, day: Column | int = 1) -> Column:
    """``make_date`` that yields NULL instead of failing on an invalid month."""
    day_col = F.lit(day) if isinstance(day, int) else day
    ok = month.between(1, 12) & year.between(1, 9999)
    return F.when(ok, F.make_date(year, month, day_col))


def mid_month_date(year: Column, month: Column) -> Column:
    """First of the month plus floor(days in month / 2) days (Feb 2023 -> 15th)."""
    first = safe_make_date(year, month, 1)
    return F.date_add(first, F.floor(F.dayofmonth(F.last_day(first)) / 2).cast("int"))


def week_ending_sunday(day: Column) -> Column:
    """Snap a date back to the Sunday on or before it."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def fiscal_year_start(day: Column) -> Column:
    """Start year of the April-to-March fiscal year containing ``day``."""
    return F.when(F.month(day) >= 4, F.year(day)).otherwise(F.year(day) - 1)


def month_ends(first: str, last: str) -> list[_dt.date]:
    """Month-end dates from the month of ``first`` to the month of ``last``."""
    a = _dt.date.fromisoformat(first).replace(day=1)
    b = _dt.date.fromisoformat(last).replace(day=1)
    out = []
    while a <= b:
        nxt = (a.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
        out.append(nxt - _dt.timedelta(days=1))
        a = nxt
    return out


def add_months_py(day: _dt.date, months: int) -> _dt.date:
    """Calendar month arithmetic in Python, clamping to the month's last day."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    nxt = _dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - _dt.timedelta(days=1)).day
    return _dt.date(year, month, min(day.day, last))
