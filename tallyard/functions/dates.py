"""UTC calendar arithmetic and timestamp parsing.

Spark's built-in ``to_date`` and ``hour`` depend on the session time zone. These functions use the
epoch value, so reports give the same results in every session.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofweek,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

DateBound = datetime.date | str | None

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_CLOCK = r"\d{2}:\d{2}:\d{2}"
_DATE_TIME = rf"{_DATE}[T ]{_CLOCK}(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d{2}:\d{2})"


def _periods_since_epoch(instant: Column | str, period_seconds: int) -> Column:
    return floor(unix_seconds(instant) / period_seconds)


def date_literal(date: DateBound) -> Column:
    """Convert a date or ISO string to a column. ``lit`` alone fails on dates before year 1000."""
    return lit(date and str(date)).cast("date")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        _periods_since_epoch(instant, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(_periods_since_epoch(instant, SECONDS_PER_HOUR), lit(24)).cast("int")


def period_start(instant: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period, such as the UTC hour or day."""
    return timestamp_seconds(
        _periods_since_epoch(instant, period_seconds) * period_seconds
    )


def utc_day_start(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def day_of_week(date: Column | str) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(date) - 1


def week_start(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def month_start(instant: Column | str) -> Column:
    """Return the first date of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed minutes with sub-second precision."""
    return (unix_micros(end) - unix_micros(start)) / 60e6


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, or return null if it is invalid. The time zone defaults to UTC.

    The patterns guard Spark's lenient cast, which would give a time-only string today's date.
    """
    text_with_zone = (
        when(text.rlike(rf"\A{_DATE_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_DATE_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"\A{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")


def is_standard_timestamp(text: Column) -> Column:
    """Check for a valid timestamp in the feed's format, such as 2025-05-27T09:30:00.123Z."""
    is_well_formed = text.rlike(rf"\A{_DATE}T{_CLOCK}\.\d{{1,6}}Z\z")
    return when(is_well_formed, text.try_cast("timestamp")).isNotNull()
