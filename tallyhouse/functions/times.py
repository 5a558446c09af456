"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` first convert to the session time zone, which shifts
timestamps that fall in a daylight-saving gap. Subtracting two ``timestamp_ntz`` values avoids that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, month, year

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_TIME_BUCKET_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return expr(f"INTERVAL '{count:d}' DAY")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor((end - start).cast("decimal(18,6)")).cast("long")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``. Indices increase with time."""
    elapsed = (timestamp - expr(_TIME_BUCKET_ORIGIN)).cast("long")
    return floor(elapsed / bucket_seconds)


def time_bucket_start(bucket: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a ``time_bucket``."""
    return (
        expr(_TIME_BUCKET_ORIGIN)
        + expr(f"INTERVAL '{bucket_seconds:d}' SECOND") * bucket
    )


def format_date(timestamp: Column) -> Column:
    """Format the date part of ``timestamp`` as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def year_and_month(timestamp: Column) -> list[Column]:
    """Return the ``year`` and ``month`` grouping columns."""
    return [year(timestamp).alias("year"), month(timestamp).alias("month")]
