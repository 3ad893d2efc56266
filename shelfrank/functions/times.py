"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, floor, lit

SECONDS_PER_DAY = 86_400


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded down and ignoring calendar dates."""
    return floor((end - start).cast("decimal(20,6)") / SECONDS_PER_DAY).cast("int")


def time_bucket(timestamp: Column, length: timedelta) -> Column:
    """Return the index of the tumbling window of duration ``length`` that contains ``timestamp``."""
    return call_function(
        "div", timestamp - timestamp_ntz_lit(datetime.min), lit(length)
    )
