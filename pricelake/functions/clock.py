"""Timestamp helpers. Values are naive UTC, so the session time zone never shifts them."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; plain `lit` would interpret it in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
