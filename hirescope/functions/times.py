"""Business date helpers and strict timestamp parsing, independent of the session time zone."""

from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.numbers import floor_div

BUSINESS_ZONE = "Europe/Moscow"
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET_PATTERN = r"(?:Z|[+-](?:[01][0-9]|2[0-3]):?[0-5][0-9])"


def utc_now() -> datetime:
    """Return the current time as a timezone-aware UTC datetime."""
    return datetime.now(timezone.utc)


def business_date(instant: datetime) -> date:
    """Return a Python datetime's date in the business time zone, like `business_day` for columns."""
    return instant.astimezone(ZoneInfo(BUSINESS_ZONE)).date()


def business_day(instant: Column) -> Column:
    """Return a timestamp's calendar date in the business time zone."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(instant, BUSINESS_ZONE))
    return F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def day_start(day: Column) -> Column:
    """Return the timestamp at the start of a date in the business time zone."""
    midnight = F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)
    return F.to_utc_timestamp(midnight, BUSINESS_ZONE)


def day_end(day: Column) -> Column:
    """Return the timestamp of a date's last microsecond in the business time zone."""
    return F.timestamp_micros(F.unix_micros(day_start(F.date_add(day, 1))) - 1)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(instant), 3600) * 3600)


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, negative if `end` precedes `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, rounded towards negative infinity."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def within_hours(start: Column, end: Column, hours: int) -> Column:
    """Check whether `end` is at most the given number of hours after `start`."""
    return micros_between(start, end) <= hours * 3600 * MICROS_PER_SECOND


def parse_day(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format; return null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_modified_at(text: Column) -> Column:
    """Parse the feed's modification timestamp (whole seconds, offset required); null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
        _parse_timestamp(text),
    )


def parse_setting_time(text: Column) -> Column:
    """Parse a run settings timestamp: a date with optional time, fractional seconds and offset.

    The time defaults to midnight and the offset to UTC. Any other format yields null.
    """
    is_valid_format = text.rlike(
        rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:\.[0-9]+)?{_OFFSET_PATTERN}?)?\z"
    )
    timestamp_text = F.when(
        F.length(text) == 10, F.concat(text, F.lit("T00:00:00"))
    ).otherwise(text)
    return F.when(is_valid_format, _parse_timestamp(timestamp_text))


def format_utc_timestamp(instant: Column) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SSZ, as required for feed requests."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
    return F.concat(F.translate(utc_ntz.cast("string"), " ", "T"), F.lit("Z"))


def request_time_text(text: Column) -> Column:
    """Convert timestamp strings with an offset to the UTC request format; leave others unchanged."""
    trimmed = F.trim(text)
    timestamp = F.when(
        trimmed.rlike(rf"T.*{_OFFSET_PATTERN}\z"), parse_setting_time(trimmed)
    )
    return F.coalesce(format_utc_timestamp(timestamp), text)


def _parse_timestamp(text: Column) -> Column:
    """Parse a well-formed datetime string; return null for an invalid calendar date.

    The offset is applied manually because the built-in parser only supports offsets up to 18 hours.
    """
    local_datetime = F.regexp_extract(text, r"\A.{10}T[0-9:.]+", 0)
    as_utc = F.concat(local_datetime, F.lit("Z")).try_cast("timestamp")
    offset = F.translate(F.regexp_substr(text, F.lit(r"[+-][0-9:]+\z")), ":", "")
    offset_hhmm = F.coalesce(offset.try_cast("bigint"), F.lit(0))
    offset_minutes = (
        F.call_function("div", offset_hhmm, F.lit(100)) * 60 + offset_hhmm % 100
    )
    return F.timestamp_micros(
        F.unix_micros(as_utc) - offset_minutes * (60 * MICROS_PER_SECOND)
    )
