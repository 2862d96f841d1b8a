"""Time columns: event-time text, arrival batches and hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are ISO 8601 local date-time text with 1-6 optional fraction
# digits and an optional 'Z'; zoneless text is read as UTC.
EVENT_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?Z?$"
)


def parse_event_time(text: Column) -> Column:
    """Timestamp of event-time text, read as UTC whatever the session zone.

    The text must match the pattern exactly; it is then cast with an
    explicit 'Z', so zoneless text is UTC. Invalid fields (hour 24, second
    60, 30 February) make the cast, and so the result, null.
    """
    as_utc = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), as_utc.try_cast("timestamp"))


def interval_start(ts: Column, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` since the epoch (UTC)."""
    width = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def batch_start(ts: Column, seconds: int = 2) -> Column:
    """Arrival batch of a record: the stored form of a fixed streaming trigger."""
    return interval_start(ts, seconds)


def hour_start(ts: Column) -> Column:
    return interval_start(ts, 3600)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    )
