"""Date and timestamp expressions for wall-clock (time-zone free) timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareworth import settings


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal at midnight of a date (or at a given datetime).

    Comparing ``created_at`` with a literal of its own type keeps the filter a
    plain range predicate that reaches the Parquet scan.
    """
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = f"{as_date(value).isoformat()} 00:00:00"
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def date_lit(value) -> Column:
    return F.expr(f"DATE '{as_date(value).isoformat()}'")


def horizon_end(cutoff, months: int = settings.HORIZON_MONTHS,
                days_per_month: int = settings.DAYS_PER_MONTH) -> dt.date:
    """End of the horizon after a cutoff: ``months`` steps of 30 days, not calendar months."""
    return as_date(cutoff) + dt.timedelta(days=months * days_per_month)


def in_window(ts: Column, start=None, end=None) -> Column:
    """``start <= ts < end`` as two comparisons; either bound may be omitted."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= ntz(start))
    if end is not None:
        cond = cond & (ts < ntz(end))
    return cond


def purchase_date(ts: Column) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(ts)


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as BIGINT."""
    return F.datediff(later, earlier).cast("bigint")


def parse_iso_date(text: Column) -> Column:
    """A strict YYYY-MM-DD date; anything else (blanks, 0000-00-00, 2020-02-30) is null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def years_between_days(days: Column) -> Column:
    """Fractional years for a number of days, with the Gregorian mean year."""
    return days / F.lit(settings.DAYS_PER_YEAR)


def fractional_days(later_ts: Column, earlier_ts: Column) -> Column:
    """Exact elapsed days, with fractions, between two timestamps."""
    micros = F.timestamp_diff("MICROSECOND", earlier_ts.cast("timestamp_ntz"),
                              later_ts.cast("timestamp_ntz"))
    return micros / F.lit(86_400_000_000.0)
