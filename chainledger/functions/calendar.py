"""Calendar keys from epoch seconds, computed in UTC without a session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59; outside them no calendar key is made.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC calendar date of an epoch second, null when out of range."""
    in_range = epoch_seconds.between(FIRST_SECOND, LAST_SECOND)
    days = F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(in_range, F.date_from_unix_date(days))


def utc_month(epoch_seconds: Column) -> Column:
    """The UTC 'yyyy-MM' month key of an epoch second."""
    return month_of(utc_date(epoch_seconds))


def month_of(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def day_of_month(date: Column) -> Column:
    """Day of month as text without a leading zero, '1' to '31'."""
    return F.dayofmonth(date).cast("string")
