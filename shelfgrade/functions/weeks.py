"""Date and time helpers for the weekly run."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Sunday that starts a timestamp's UTC week, regardless of the session time zone."""
    utc_date = date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
    return date_sub(utc_date, dayofweek(utc_date) - 1)
