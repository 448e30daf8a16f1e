"""UTC timestamp functions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RFC_3339 = r"\A(\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(?:\.\d+)?)(?:[Zz]|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
SECONDS_PER_HOUR = 3600


def parse_timestamp(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, returning null for other formats and invalid dates."""
    local_datetime = F.translate(F.regexp_extract(text, RFC_3339, 1), "t", "T")
    as_utc = F.concat(local_datetime, F.lit("Z")).try_cast("timestamp")
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    return F.when(F.substring(text, -3, 1) == ":", as_utc - offset).otherwise(as_utc)


def _to_utc_ntz(instant: Column | str) -> Column:
    since_epoch = F.unix_micros(instant) * F.expr("interval 1 microsecond")
    return F.expr("timestamp_ntz '1970-01-01 00:00:00'") + since_epoch


def format_timestamp(instant: Column | str) -> Column:
    """An instant written like ``2025-03-04T05:06:07Z``, without fractions of a second."""
    # ``date_format`` would convert through the session time zone, which skips an hour when DST begins.
    truncated = F.substring_index(_to_utc_ntz(instant).cast("string"), ".", 1)
    return F.concat(F.translate(truncated, " ", "T"), F.lit("Z"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(instant).cast("date")


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, SECONDS_PER_HOUR))
