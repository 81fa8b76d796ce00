"""Calendar and clock attributes of dates and canonical times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Parts of the day by hour: 6-11, 12-16, 17-20, everything else; no hour at all.
MORNING, AFTERNOON, EVENING, NIGHT, UNKNOWN = "Morning", "Afternoon", "Evening", "Night", "Unknown"

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(d: Column | str) -> Column:
    """Full English day name; Spark's ``dayname`` gives the short form."""
    return F.date_format(_col(d), "EEEE")


def date_parts(d: Column | str) -> dict[str, Column]:
    col = _col(d)
    return {
        "day": F.dayofmonth(col),
        "month": F.month(col),
        "year": F.year(col),
        "weekday": weekday_name(col),
    }


def time_hour(t: Column | str) -> Column:
    return F.substring(_col(t), 1, 2).cast("int")


def time_minute(t: Column | str) -> Column:
    return F.substring(_col(t), 4, 2).cast("int")


def am_pm(hour: Column | str) -> Column:
    h = _col(hour)
    return F.when(h < 12, "AM").when(h >= 12, "PM")


def time_bucket(hour: Column | str) -> Column:
    """Part of day for an hour; ``Unknown`` when there is no hour."""
    h = _col(hour)
    return (
        F.when(h.isNull(), UNKNOWN)
        .when((h >= 6) & (h <= 11), MORNING)
        .when((h >= 12) & (h <= 16), AFTERNOON)
        .when((h >= 17) & (h <= 20), EVENING)
        .otherwise(NIGHT)
    )


def time_parts(t: Column | str) -> dict[str, Column]:
    hour = time_hour(t)
    return {
        "hour": hour,
        "minute": time_minute(t),
        "am_pm": am_pm(hour),
        "time_bucket": time_bucket(hour),
    }


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(d: Column | str) -> Column:
    """Microseconds since the epoch at a date's midnight UTC."""
    return F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY)
