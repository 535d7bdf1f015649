"""Helpers for timezone-naive timestamps. All are UTC and independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr


def as_utc(time: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def instant(time: datetime) -> Column:
    """Return ``time`` as a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{time.isoformat(sep=' ')}'")


def utc_sql(timestamp: str) -> str:
    """Build SQL that converts a timezone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({timestamp}) * INTERVAL 1 MICROSECOND"


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return expr(f"CAST(CAST({end} - {start} AS decimal(20, 6)) AS double)")
