"""Date and time expressions for the log. All use UTC and are independent of the session time zone."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
MICROS_PER_SECOND = 1_000_000

# Length of yyyy-MM-dd HH:mm:ss, and the separators after the year, day and minute, keyed by 1-based position.
_TIME_LENGTH = 19
_SEPARATORS = {5: b"-", 11: b" ", 17: b":"}


def is_valid_log_time(text: Column) -> Column:
    """Check that ``text`` is a valid timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format. Never returns null.

    Spark's cast validates the digits and the date, but also accepts short fields, ``T``, fractional seconds,
    time zones and padding. Requiring the exact length, a digit at each end and fixed separator positions rules
    these out. Every query runs this on every row, and byte comparisons cost a third as much as a regex match.
    """
    format_checks = [
        F.octet_length(text) == _TIME_LENGTH,
        text >= "0001",
        *(
            _byte_substring(text, position) == F.lit(separator)
            for position, separator in _SEPARATORS.items()
        ),
        _byte_substring(text, _TIME_LENGTH).between(F.lit(b"0"), F.lit(b"9")),
    ]
    return (
        reduce(and_, format_checks, text.isNotNull())
        & text.try_cast("timestamp_ntz").isNotNull()
    )


def parse_log_date(text: Column) -> Column:
    return text.try_cast("date")


def parse_log_hour(text: Column) -> Column:
    return _byte_substring(text, 12, 2).cast("string").try_cast("int")


def parse_log_timestamp(text: Column) -> Column:
    """Parse a valid log time string as a UTC timestamp."""
    since_epoch = text.try_cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return F.timestamp_seconds(since_epoch.cast("long"))


def _byte_substring(text: Column, position: int, length: int = 1) -> Column:
    return text.cast("binary").substr(position, length)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def event_second() -> Column:
    """Return the event time in Unix epoch seconds. Log timestamps have no fractional seconds."""
    return F.unix_seconds("event_ts")


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def dates_between(start_date: Column, end_date: Column) -> Column:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    return F.transform(
        F.sequence(F.unix_date(start_date), F.unix_date(end_date)),
        F.date_from_unix_date,
    )
