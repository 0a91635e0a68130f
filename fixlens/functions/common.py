"""Small helpers shared by the expression modules."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (Unicode white space and the
# ASCII separator controls), as str.strip() understands it.
_EDGE_WS = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def utc_instant(value) -> datetime:
    """Turn a date, a naive datetime (read as UTC) or an ISO string into an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.lit(utc_instant(value))


def days_between(later: Column, earlier: Column) -> Column:
    """Signed difference in days of 86,400 seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000.0)


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")))


def int_flag(cond: Column) -> Column:
    """A 0/1 integer from a condition; null counts as 0."""
    return F.coalesce(cond.cast("int"), F.lit(0))
