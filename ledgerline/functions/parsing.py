"""Column expressions that turn raw landed text into typed values.

Every expression here is a built-in Spark expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order times are landed as UTC text in exactly this layout. (\z also rules out a line end behind the value.)
UTC_TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z"
UTC_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# A plain decimal number: optional minus sign, digits, optional point and digits.
PLAIN_DECIMAL_REGEX = r"^-?[0-9]+(\.[0-9]+)?\z"
# Pull stamps look like 20240701T030000 (UTC).
PULL_STAMP_FORMAT = "yyyyMMdd'T'HHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text: Column | str) -> Column:
    """Timestamp of a real UTC date-time written yyyy-MM-dd HH:mm:ss.SSS, else NULL.

    The pattern check fixes the exact layout; Spark's own string-to-timestamp
    cast then validates the calendar (February 30, hour 24 and second 60 give
    NULL) without a formatter per row. The text gets an explicit zero offset,
    so the instant does not depend on the session time zone.
    """
    text = _col(text)
    return F.when(text.rlike(UTC_TIME_REGEX), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def utc_instant(text: str) -> Column:
    """A literal UTC date-time such as '2024-07-01 03:00:00' as a timestamp, whatever the session zone."""
    return F.lit(text + "Z").cast("timestamp")


def utc_date(text: Column | str, parsed: Column | None = None) -> Column:
    """UTC calendar day of a valid time text, NULL when the text is not valid.

    Pass the already parsed time as ``parsed`` to avoid parsing twice.
    """
    text = _col(text)
    valid = parse_utc_time(text) if parsed is None else parsed
    return F.when(valid.isNotNull(), F.substring(text, 1, 10).cast("date"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def format_utc_time(ts: Column | str) -> Column:
    """Write a timestamp back as UTC text in the landed layout."""
    wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(wall_clock, UTC_TIME_FORMAT)


def is_plain_decimal(text: Column | str) -> Column:
    return _col(text).rlike(PLAIN_DECIMAL_REGEX)


def parse_price(text: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """decimal(precision, scale) of plain decimal text, rounded half away from zero.

    Anything else (letters, empty text, exponents, stray spaces) and values
    that do not fit the type give NULL.
    """
    text = _col(text)
    return F.when(is_plain_decimal(text), text.try_cast(f"decimal({precision},{scale})"))


def id_text(c: Column | str) -> Column:
    """Ids as text: integers in decimal digits, text ids exactly as stored."""
    return _col(c).cast("string")


def pull_date(stamp: Column | str) -> Column:
    """Calendar day written in the first eight characters of a pull stamp."""
    return F.to_date(F.substring(_col(stamp), 1, 8), "yyyyMMdd")
