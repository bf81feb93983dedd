"""Time columns that never depend on the session time zone.

Arrival times are TIMESTAMP (an instant); producer event times are
TIMESTAMP_NTZ (a wall-clock reading, taken as UTC). All truncation is done on
epoch seconds, so a session set to any zone gives the same buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout producers use for event times: 'YYYY-MM-DD HH:MM:SS'.
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC of a TIMESTAMP, rounded down."""
    return F.unix_seconds(ts)


def utc_second(ts: Column) -> Column:
    """TIMESTAMP truncated to the whole second."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def utc_hour(ts: Column) -> Column:
    """TIMESTAMP truncated to the hour in UTC."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC of a TIMESTAMP."""
    s = F.unix_seconds(ts)
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(86400))) / F.lit(86400)).cast("int"))


def ntz_epoch_seconds(ntz: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ read as UTC, rounded down.

    Built from the value's own date and clock fields, which involve no zone.
    """
    day = F.unix_date(ntz.cast("date")).cast("bigint")
    return day * F.lit(86400) + F.hour(ntz) * F.lit(3600) + F.minute(ntz) * F.lit(60) + F.second(ntz)


def ntz_epoch_micros(ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ read as UTC."""
    frac = (F.date_part(F.lit("SECOND"), ntz) * F.lit(1_000_000)).cast("bigint") - F.second(ntz) * F.lit(1_000_000)
    return ntz_epoch_seconds(ntz) * F.lit(1_000_000) + frac


def format_wire_time(ntz: Column) -> Column:
    """Render a TIMESTAMP_NTZ as 'YYYY-MM-DD HH:MM:SS' (no zone, no fraction).

    A string cast of a zoneless value involves no zone conversion, unlike
    date_format, so daylight-saving gaps of the session zone cannot shift it.
    """
    return F.substring(ntz.cast("string"), 1, 19)


def format_utc_second(ts: Column) -> Column:
    """Render a TIMESTAMP as 'YYYY-MM-DD HH:MM:SS' in UTC."""
    as_utc_wall = F.timestamp_seconds(F.unix_seconds(ts))
    days = F.date_from_unix_date(
        ((F.unix_seconds(as_utc_wall) - F.pmod(F.unix_seconds(as_utc_wall), F.lit(86400))) / F.lit(86400)).cast("int")
    )
    secs = F.pmod(F.unix_seconds(as_utc_wall), F.lit(86400))
    return F.format_string(
        "%s %02d:%02d:%02d",
        days.cast("string"),
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )


def parse_wire_time(text: Column) -> Column:
    """TIMESTAMP_NTZ from text that is exactly a valid 'YYYY-MM-DD HH:MM:SS', else NULL."""
    return F.when(text.rlike(WIRE_TIME_PATTERN), text.try_cast("timestamp_ntz"))
