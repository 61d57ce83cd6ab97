"""Calendar periods in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)
