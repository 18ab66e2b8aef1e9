"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_index(timestamp: str, seconds: int) -> Column:
    """Bucket a timestamp column into periods of ``seconds`` and return the period index since the Unix epoch."""
    micros = f"unix_micros({timestamp})"
    period_micros = seconds * MICROS_PER_SECOND
    return F.expr(f"({micros} - pmod({micros}, {period_micros})) div {period_micros}")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))
