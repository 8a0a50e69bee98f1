"""UTC timestamp arithmetic. Durations are integer microseconds."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Regular stock market trading hours, and the two time zones they can be evaluated in.
SESSION_OPEN = 9 * HOUR + 30 * MINUTE
SESSION_CLOSE = 16 * HOUR
FIXED_SESSION_ZONE = "-04:00"
EXCHANGE_ZONE = "America/New_York"

# Epoch millisecond bounds for years 1 to 9999, the range an ISO-8601 string can represent.
ISO_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

_ISO_TIME = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity. The divisor must be positive."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(timestamp: Column | str, interval: int) -> Column:
    """Return the number of whole periods of length ``interval`` between the Unix epoch and ``timestamp``."""
    return floor_divide(F.unix_micros(timestamp), interval)


def floor_time(timestamp: Column | str, interval: int) -> Column:
    """Round ``timestamp`` down to the start of its UTC-aligned period of length ``interval``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval)))


def shift_time(timestamp: Column | str, duration: Column | int) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def within_days(
    time_col: str, first_day: dt.date | None, last_day: dt.date | None
) -> Column:
    """Build an inclusive UTC date range filter that supports predicate pushdown. None leaves a side unbounded."""
    in_range = F.lit(True)
    if first_day:
        in_range &= F.col(time_col) >= F.lit(f"{first_day}T00:00:00Z").cast("timestamp")
    if last_day:
        in_range &= F.col(time_col) <= F.lit(f"{last_day}T23:59:59.999999Z").cast(
            "timestamp"
        )
    return in_range


def parse_iso_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]``, defaulting to UTC if there is no offset.

    Anything else returns null, including the looser formats that a plain cast would accept.
    """
    wall_clock = F.concat(F.regexp_extract(text, _ISO_TIME, 1), F.lit("Z")).try_cast(
        "timestamp"
    )
    sign = F.substring(text, -6, 1)
    hours, minutes = (
        F.substring(text, start, 2).try_cast("long") for start in (-5, -2)
    )
    offset = hours * HOUR + minutes * MINUTE
    return shift_time(
        wall_clock, F.when(sign == "+", -offset).when(sign == "-", offset).otherwise(0)
    )


def iso_text_of_millis(millis: Column) -> Column:
    """Format epoch milliseconds as ``2026-01-05T14:00:00+00:00``, with six-digit fractional seconds if nonzero."""
    wall_clock = F.timestamp_add(
        "MILLISECOND", millis, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    fraction = F.pmod(millis, F.lit(1000))
    return F.concat(
        F.overlay(F.substring(wall_clock.cast("string"), 1, 19), F.lit("T"), 11),
        F.when(fraction == 0, "").otherwise(F.format_string(".%03d000", fraction)),
        F.lit("+00:00"),
    )


def in_trading_session(
    timestamp: Column | str, zone: str = FIXED_SESSION_ZONE
) -> Column:
    """Check for Monday to Friday, 09:30:00 to 16:00:00 inclusive, in ``zone``. Holidays are not excluded."""
    local_time = F.from_utc_timestamp(timestamp, zone)
    time_of_day = F.pmod(F.unix_micros(local_time), F.lit(DAY))
    return (F.weekday(utc_date(local_time)) < 5) & time_of_day.between(
        SESSION_OPEN, SESSION_CLOSE
    )
