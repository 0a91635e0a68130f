"""Time expressions: ISO-8601 parsing with offsets and UTC rendering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET = r"([+-])(\d{2}):?(\d{2})$"


def parse_iso(text: Column) -> Column:
    """The instant an ISO-8601 text with an offset denotes; null when it does not parse."""
    return F.try_to_timestamp(text)


def offset_minutes(text: Column) -> Column:
    """The UTC offset of an ISO-8601 text in signed minutes ('Z' is 0)."""
    sign = F.when(F.regexp_extract(text, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(text, _OFFSET, 2)
    minutes = F.regexp_extract(text, _OFFSET, 3)
    value = sign * (hours.cast("int") * 60 + minutes.cast("int"))
    return (
        F.when(text.endswith("Z"), F.lit(0))
        .when(hours != "", value)
        .otherwise(F.lit(None).cast("int"))
    )


def utc_iso_text(ts: Column) -> Column:
    """Render an instant as 'yyyy-MM-ddTHH:mm:ss+00:00' in UTC, whatever the session's time zone is."""
    seconds = F.unix_seconds(ts)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    of_day = F.pmod(seconds, F.lit(86400))
    clock = F.format_string("T%02d:%02d:%02d+00:00", F.floor(of_day / 3600), F.floor(of_day / 60) % 60, of_day % 60)
    return F.when(ts.isNotNull(), F.concat(day.cast("string"), clock))
