"""UTC minute and hour bucketing, and ISO 8601 timestamp parsing and formatting."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebook.functions.arithmetic import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
HOURS_PER_DAY = 24
MINUTES_PER_DAY = 60 * HOURS_PER_DAY

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_DATE = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_CLOCK = rf"T{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?"
_UTC_TIME = rf"\A{_DATE}{_CLOCK}Z\z"
_DATE_OR_UTC_TIME = rf"\A{_DATE}(?:{_CLOCK}Z)?\z"
_ZONED_TIME = rf"\A{_DATE}{_CLOCK}[+-]{_HOUR_MINUTE}\z"


def to_epoch_minute(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), MINUTE_US)


def from_epoch_minute(epoch_minute: Column) -> Column:
    """Convert minutes since the Unix epoch to a timestamp."""
    return F.timestamp_micros(epoch_minute * MINUTE_US)


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), HOUR_US)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp."""
    return F.timestamp_micros(epoch_hour * HOUR_US)


def truncate_to_minute(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the minute, e.g. 10:15:59.999 becomes 10:15."""
    return F.date_trunc("minute", timestamp)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return from_epoch_hour(to_epoch_hour(timestamp))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a fixed-width UTC string, truncated to milliseconds, that sorts chronologically."""
    return F.date_format(timestamp, ISO_FORMAT)


def ceil_to_bucket(timestamp: datetime) -> str:
    """Return the first bucket starting at or after `timestamp`, as a literal for Parquet predicate pushdown."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone")
    start = timestamp.astimezone(timezone.utc) + (EPOCH - timestamp) % timedelta(
        minutes=1
    )
    return start.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def to_minute_bucket(timestamp: Column | str) -> Column:
    """Return the minute bucket key for a timestamp, e.g. 2026-03-02T10:15:00.000Z."""
    return format_iso_timestamp(truncate_to_minute(timestamp))


def extract_iso_date(iso_string: Column | str) -> Column:
    """Extract the date from a bucket key or other ISO string, e.g. 2026-03-02."""
    return F.substring_index(iso_string, "T", 1)


def extract_iso_hour(iso_string: Column | str) -> Column:
    """Extract the date and hour from a bucket key or other ISO string, e.g. 2026-03-02T10."""
    return F.substring_index(iso_string, ":", 1)


def is_utc_time(text: Column) -> Column:
    """Check whether `text` is a valid timestamp of the form `YYYY-MM-DDThh:mm:ss[.fraction]Z`."""
    return text.rlike(_UTC_TIME) & extract_iso_date(text).try_cast("date").isNotNull()


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ISO date, or a timestamp ending in `Z`, `+hh:mm` or `-hh:mm`. Return null for anything else.

    The result is truncated to milliseconds. The UTC offset is subtracted manually because Spark's cast rejects
    offsets beyond 18 hours.
    """
    local_ts = F.left(text, F.length(text) - len("+hh:mm")).try_cast("timestamp")
    offset = F.right(text, F.lit(len("+hh:mm"))).try_cast("interval hour to minute")
    utc_ts = text.try_cast("timestamp")
    timestamp = F.when(text.rlike(_DATE_OR_UTC_TIME), utc_ts).when(
        text.rlike(_ZONED_TIME), local_ts - offset
    )
    return F.date_trunc("millisecond", timestamp)
