"""Calendar helpers on zoneless timestamps; none depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds between two zoneless times, whatever the session's time zone."""
    return (later - earlier).cast("interval second").cast("bigint")


def hour_start(ts: Column) -> Column:
    """The full hour of a zoneless time, whatever the session's time zone."""
    past = seconds_between(ts, F.lit("1970-01-01").cast("timestamp_ntz")) % 3600
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), past)


def months_between_months(later: Column, earlier: Column) -> Column:
    """Calendar months from one month start to another: 12 × years + months, as BIGINT."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("long")


def weekday_monday1(ts: Column) -> Column:
    """Day of week, 1 = Monday to 7 = Sunday."""
    return (F.weekday(ts) + 1).cast("int")
