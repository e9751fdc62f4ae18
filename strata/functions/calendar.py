"""Calendar columns derived from epoch seconds, independent of the session time zone.

Year and month come from a DATE built with integer arithmetic, so a play counts in
the UTC calendar month of its start whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December, as used in report keys.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
# Three-letter English month abbreviations, January to December, as in "Jul:550".
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch_seconds) -> Column:
    """UTC calendar date of an epoch-seconds column."""
    secs = _col(epoch_seconds)
    days = (secs - F.pmod(secs, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_year(epoch_seconds) -> Column:
    return F.year(utc_date(epoch_seconds)).cast("int")


def utc_month(epoch_seconds) -> Column:
    return F.month(utc_date(epoch_seconds)).cast("int")


def utc_wall_time(epoch_seconds) -> Column:
    """The UTC wall-clock time of an epoch as TIMESTAMP_NTZ (no session zone involved)."""
    secs = _col(epoch_seconds)
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        days=F.lit(0), hours=F.lit(0), mins=F.lit(0), secs=secs.cast("decimal(18,6)")
    )


def local_wall_time(epoch_seconds, zone: str) -> Column:
    """Wall-clock time of an epoch in a named zone (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_time(epoch_seconds))


def month_name(month) -> Column:
    """Lower-case full English name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), _col(month))


def month_abbreviation(month) -> Column:
    """Capitalised three-letter English abbreviation of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS]), _col(month))


def epoch_to_timestamp(epoch_seconds) -> Column:
    """The instant of an epoch-seconds column as TIMESTAMP."""
    return F.timestamp_seconds(_col(epoch_seconds))
