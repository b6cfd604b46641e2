"""Date parsing, timestamp bucketing and timestamp formatting.

Timestamps are `timestamp_ntz` values interpreted as UTC. `date_trunc`, `date_format` and
`timestampdiff` would convert them through the session time zone, which may have daylight saving
gaps, so the time of day is computed directly.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampType

from gridspark.functions.columns import first_match, null_if_empty

# Date formats supported by cells. Month-first formats take precedence over day-first ones.
DATE_FORMATS = (
    "%Y-%m-%d",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%Y/%m/%d",
    "%Y-%m-%d %H:%M:%S",
    "%m/%d/%Y %H:%M:%S",
    "%d/%m/%Y %H:%M:%S",
    "%Y/%m/%d %H:%M:%S",
    "%B %d, %Y",
    "%d %b %Y",
    "%Y-%m-%d %H:%M:%S.%f",
    "%Y-%m-%dT%H:%M:%S.%f%z",
)

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

# Time axis units, from coarsest to finest.
TIME_UNITS = (
    "year",
    "yearquarter",
    "yearmonth",
    "yearweek",
    "yearmonthdate",
    "yearmonthdatehours",
    "yearmonthdatehoursminutes",
    "yearmonthdatehoursminutesseconds",
)
YEAR, QUARTER, MONTH, WEEK, DAY, HOUR, MINUTE, SECOND = TIME_UNITS

# Excel serial dates count days from this epoch through the end of the year 9999.
_EXCEL_EPOCH = date(1899, 12, 30)
_EXCEL_SERIAL_LIMIT = 2_958_466
_MICROSECONDS_PER_DAY = 86_400_000_000

_CALENDAR_PERIODS = {YEAR: "year", QUARTER: "quarter", MONTH: "month"}
_CALENDAR_LABEL_FORMATS = {
    YEAR: "yyyy",
    QUARTER: "yyyy 'Q'Q",
    MONTH: "MMM yyyy",
    DAY: "MMM dd, yyyy",
}
_SECONDS_PER_UNIT = {HOUR: 3600, MINUTE: 60, SECOND: 1}

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d?:\d\d?:\d\d?"
_FRACTION_PATTERN = r"\.\d{1,6}"
_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)"

_YEAR_FIRST_PATTERN = rf"\A{_YEAR_PATTERN}(?:-\d\d?-\d\d?(?: {_TIME_PATTERN}(?:{_FRACTION_PATTERN})?)?|/\d\d?/\d\d?(?: {_TIME_PATTERN})?)\z"
_YEAR_LAST_PATTERN = rf"\A(\d\d?)/(\d\d?)/({_YEAR_PATTERN})((?: {_TIME_PATTERN})?)\z"
_OFFSET_TIMESTAMP_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d?-\d\d?T{_TIME_PATTERN}{_FRACTION_PATTERN}{_OFFSET_PATTERN}\z"
_FULL_MONTH_DATE_PATTERN = (
    rf"\A(?<month>[A-Za-z]+) (?<day>\d\d?), (?<year>{_YEAR_PATTERN})\z"
)
_SHORT_MONTH_DATE_PATTERN = (
    rf"\A(?<day>\d\d?) (?<month>[A-Za-z]{{3}}) (?<year>{_YEAR_PATTERN})\z"
)
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?{_OFFSET_PATTERN}?)?\z"
)


def parse_date_text(text: Column) -> Column:
    """Parse a string in any of the `DATE_FORMATS` as a UTC timestamp; null if invalid."""
    month_first = _try_cast_timestamp(
        F.regexp_replace(text, _YEAR_LAST_PATTERN, "$3-$1-$2$4")
    )
    day_first = _try_cast_timestamp(
        F.regexp_replace(text, _YEAR_LAST_PATTERN, "$3-$2-$1$4")
    )
    starts_with_month = F.substring_index(text, "/", 1).try_cast("int") <= 12
    month_abbrs = [name[:3] for name in MONTH_NAMES]
    return first_match(
        [
            (~F.octet_length(text).between(8, 32), None),
            (
                text.rlike(_YEAR_FIRST_PATTERN),
                _try_cast_timestamp(F.replace(text, F.lit("/"), F.lit("-"))),
            ),
            (
                text.rlike(_YEAR_LAST_PATTERN),
                F.when(starts_with_month, month_first).otherwise(day_first),
            ),
            (text.rlike(_OFFSET_TIMESTAMP_PATTERN), _parse_offset_timestamp(text)),
            (
                text.rlike(_FULL_MONTH_DATE_PATTERN),
                _parse_month_name_date(text, _FULL_MONTH_DATE_PATTERN, MONTH_NAMES),
            ),
            (
                text.rlike(_SHORT_MONTH_DATE_PATTERN),
                _parse_month_name_date(text, _SHORT_MONTH_DATE_PATTERN, month_abbrs),
            ),
        ]
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` string as a date."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd` with optional time, fraction and offset as a microsecond UTC timestamp."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), _parse_offset_timestamp(text))


def parse_date_value(value: Any) -> date | None:
    """Parse a cell config value as a date, without time zone conversion."""
    text = str(value).strip()
    for fmt in DATE_FORMATS:
        try:
            return datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    try:
        return datetime.fromisoformat(text).date() if "-" in text else None
    except ValueError:
        return None


def timestamp_literal(value: date | datetime) -> Column:
    """Convert a date or datetime to a UTC timestamp literal, treating naive values as UTC."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        value = value.replace(tzinfo=None) - value.utcoffset()
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def as_utc_time(value: Column, dtype: DataType) -> Column:
    """Convert a date, timestamp, date string or epoch milliseconds to a UTC `timestamp_ntz`."""
    if isinstance(dtype, StringType):
        return parse_date_text(value)
    if isinstance(dtype, TimestampType):
        return F.timestamp_add("MICROSECOND", F.unix_micros(value), _epoch())
    if isinstance(dtype, NumericType):
        return F.timestamp_add("MILLISECOND", value.try_cast("bigint"), _epoch())
    return value.cast("timestamp_ntz")


def as_instant(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to Spark's time-zone-aware timestamp type."""
    return F.timestamp_micros(
        (_seconds_since(_epoch(), timestamp) * 1_000_000).cast("bigint")
    )


def as_day(value: Column, dtype: DataType) -> Column:
    """Return the UTC date of any value supported by `as_utc_time`."""
    return (
        value if isinstance(dtype, DateType) else as_utc_time(value, dtype).cast("date")
    )


def parse_excel_serial(serial: Column) -> Column:
    """Parse an Excel serial date string as a timestamp.

    Spreadsheet applications store a float, so sub-millisecond digits are noise. Values with the
    full 18 decimal places written by `format_excel_serial` are exact to the microsecond.
    """
    days = serial.try_cast("double")
    exact = F.round(
        serial.try_cast("decimal(25,18)") * F.lit(Decimal(_MICROSECONDS_PER_DAY))
    )
    rounded = (
        F.rint(days * (_MICROSECONDS_PER_DAY // 1000)).try_cast("decimal(20,0)") * 1000
    )
    microseconds = F.when(serial.rlike(r"\.\d{18}\z"), exact).otherwise(rounded)
    valid_micros = F.when(
        F.abs(microseconds) < _EXCEL_SERIAL_LIMIT * _MICROSECONDS_PER_DAY, microseconds
    )
    return F.timestamp_add(
        "MICROSECOND", valid_micros.cast("bigint"), timestamp_literal(_EXCEL_EPOCH)
    )


def format_excel_serial(timestamp: Column) -> Column:
    """Format a UTC timestamp as an Excel serial date with 18 decimal places."""
    microseconds = (
        _seconds_since(timestamp_literal(_EXCEL_EPOCH), timestamp) * 1_000_000
    )
    days = microseconds.cast("decimal(24,6)") / F.lit(Decimal(_MICROSECONDS_PER_DAY))
    return F.call_function("format_number", days, F.lit("0." + "0" * 18))


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def time_bucket(timestamp: Column, unit: str) -> Column:
    """Truncate a timestamp to one of the `TIME_UNITS`. Weeks start on Sunday."""
    day = timestamp.cast("date")
    if unit in _CALENDAR_PERIODS:
        day = F.trunc(day, _CALENDAR_PERIODS[unit])
    elif unit == WEEK:
        day = F.date_sub(day, F.dayofweek(day) - 1)
    midnight = day.cast("timestamp_ntz")
    if unit not in _SECONDS_PER_UNIT:
        return midnight
    seconds = F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)
    return F.timestamp_add(
        "SECOND", seconds - seconds % _SECONDS_PER_UNIT[unit], midnight
    )


def bucket_label(start: Column, unit: str) -> Column:
    """Format a bucket's axis label, such as `2024 Q1`, `2024 W09` or `Mar 05, 2024 01:00 PM`."""
    day = start.cast("date")
    if unit in _CALENDAR_LABEL_FORMATS:
        return F.date_format(day, _CALENDAR_LABEL_FORMATS[unit])
    if unit == WEEK:
        week_number = F.floor((F.dayofyear(day) + 6 - F.weekday(day)) / 7)
        return F.concat(F.date_format(day, "yyyy 'W'"), _pad_two_digits(week_number))
    hour = F.hour(start)
    time_parts = [(hour + 11) % 12 + 1, F.minute(start)] + (
        [F.second(start)] if unit == SECOND else []
    )
    label_parts = [
        bucket_label(start, DAY),
        F.concat_ws(":", *map(_pad_two_digits, time_parts)),
    ]
    if unit == HOUR:
        label_parts.append(F.when(hour < 12, "AM").otherwise("PM"))
    return F.when(start.isNotNull(), F.concat_ws(" ", *label_parts))


def format_timestamp(timestamp: Column, separator: str = "T") -> Column:
    """Format as `yyyy-MM-ddTHH:mm:ss`, appending six-digit microseconds only if nonzero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit(separator))
    return F.when(F.length(text).between(21, 25), F.rpad(text, 26, "0")).otherwise(text)


def _epoch() -> Column:
    return timestamp_literal(date(1970, 1, 1))


def _seconds_since(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")


def _try_cast_timestamp(year_first_text: Column) -> Column:
    return year_first_text.try_cast("timestamp_ntz")


def _parse_offset_timestamp(text: Column) -> Column:
    local_timestamp = _try_cast_timestamp(
        F.regexp_replace(text, rf"{_OFFSET_PATTERN}\z", "")
    )
    offset_text = F.replace(F.regexp_extract(text, r"[+-]\d\d:?\d\d\z", 0), F.lit(":"))
    offset = F.coalesce(null_if_empty(offset_text).try_cast("int"), F.lit(0))
    offset_minutes = (offset / 100).cast("int") * 60 + offset % 100
    return F.timestamp_add("MINUTE", -offset_minutes, local_timestamp)


def _parse_month_name_date(
    text: Column, pattern: str, month_names: list[str]
) -> Column:
    month = F.find_in_set(
        F.lower(F.regexp_replace(text, pattern, "${month}")),
        F.lit(",".join(month_names)),
    )
    year = F.regexp_replace(text, pattern, "${year}-")
    day = F.regexp_replace(text, pattern, "-${day}")
    return _try_cast_timestamp(F.concat(year, month.cast("string"), day))
