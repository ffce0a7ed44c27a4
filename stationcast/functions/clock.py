"""UTC date and time expressions, derived from epoch time so the session time zone has no effect."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.values import ColumnOrName, as_column

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000


def epoch_hour(ts: ColumnOrName) -> Column:
    """Return whole hours since the Unix epoch, so consecutive hours are consecutive integers."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR)


def epoch_day(ts: ColumnOrName) -> Column:
    """Return whole UTC days since the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / (SECONDS_PER_HOUR * HOURS_PER_DAY)).cast("int")


def hour_start(epoch_hours: ColumnOrName) -> Column:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return F.timestamp_seconds(as_column(epoch_hours).cast("bigint") * SECONDS_PER_HOUR)


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    return hour_start(epoch_hour(ts))


def utc_date(ts: ColumnOrName) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(epoch_day(ts))


def period_start(ts: ColumnOrName, period: str) -> Column:
    """Return the first day of the timestamp's UTC `"month"`, `"quarter"` or `"year"`."""
    return F.trunc(utc_date(ts), period)


def year_month_key(date_col: ColumnOrName) -> Column:
    """Return the date as a `yyyyMM` integer key, such as 202403."""
    return F.year(date_col) * 100 + F.month(date_col)


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(epoch_hour(ts), HOURS_PER_DAY).cast("int")


def month_of_year(ts: ColumnOrName) -> Column:
    """Return the UTC month, from 1 to 12."""
    return F.month(utc_date(ts))


def calendar_features(ts: ColumnOrName) -> dict[str, Column]:
    """Return the model's hour and month features as a mapping for `withColumns`."""
    return {"hour_utc": hour_of_day(ts), "month_utc": month_of_year(ts)}


def within_months(ts: ColumnOrName, months: Iterable[date]) -> Column:
    """Check whether `ts` is in any given date's UTC month, using pushdown-friendly range filters."""
    predicate = F.lit(False)
    for day in months:
        start = datetime(day.year, day.month, 1, tzinfo=UTC)
        end = datetime(day.year + day.month // 12, day.month % 12 + 1, 1, tzinfo=UTC)
        predicate |= (as_column(ts) >= start) & (as_column(ts) < end)
    return predicate


def more_than_hours_after(
    end_ts: ColumnOrName, start_ts: ColumnOrName, hours: int
) -> Column:
    """Check whether `end_ts` is over `hours` hours after `start_ts`, at microsecond precision."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts) > hours * MICROS_PER_HOUR
