"""Column expressions for wall-clock text, epochs and calendar anchors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str, fmt: str) -> Column:
    """Parse ``text`` with ``fmt`` into a zone-less timestamp, null if invalid.

    Invalid dates (``2016-2-30``) are rejected, not rolled over. The validity
    test guards the strict parser, so a bad row never raises under ANSI mode.
    """
    t = _col(text)
    return F.when(F.try_to_timestamp(t, F.lit(fmt)).isNotNull(),
                  F.to_timestamp_ntz(t, F.lit(fmt)))


def parse_date(text: Column | str, fmt: str = "yyyy-M-d") -> Column:
    """Parse a calendar date; impossible dates such as ``2015-2-30`` give null."""
    return F.try_to_date(_col(text), fmt)


def epoch_seconds_utc(ts_ntz: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC of a zone-less timestamp read as UTC."""
    return F.unix_timestamp(_col(ts_ntz))


def week_start(day: Column | str) -> Column:
    """Monday on or before ``day`` (weeks run Monday to Sunday)."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def with_calendar(df, day_col: str = "day"):
    """Add previous day, week bounds and month bounds for a date column."""
    d = F.col(day_col)
    return (df.withColumn("prev_day", F.date_sub(d, 1))
              .withColumn("week_start", week_start(d))
              .withColumn("week_end", F.date_add(week_start(d), 6))
              .withColumn("month_start", F.trunc(d, "month"))
              .withColumn("month_end", F.last_day(d)))


def hours_text(seconds: Column | str) -> Column:
    """Seconds as hours with exactly two decimals, rounded half to even.

    Written like ``#.00``: no leading zero below one hour (``.50``). The
    division is exact decimal arithmetic, so ties such as 450 s (0.125 h)
    round to even (``.12``).
    """
    exact = _col(seconds).cast("decimal(20,0)") / F.lit(3600)
    return F.call_function("format_number", F.bround(exact, 2), F.lit("#.00"))
