"""UTC timestamp arithmetic on Unix epoch offsets, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# An epoch offset beyond the year 2200 indicates a unit other than milliseconds.
_MAX_PLAUSIBLE_EPOCH_MS = (datetime(2201, 1, 1, tzinfo=UTC) - UNIX_EPOCH) // MILLISECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to an aware UTC datetime (Spark collects naive datetimes)."""
    return UNIX_EPOCH + micros * MICROSECOND


def resolve_now(now: datetime | None) -> datetime:
    """Return ``now`` in UTC, or the current time if None. Naive datetimes are treated as UTC."""
    if now is None:
        return datetime.now(UTC)
    return now.astimezone(UTC) if now.tzinfo else now.replace(tzinfo=UTC)


def now_column(now: datetime | None) -> Column:
    """Return ``now`` as a literal column, or the query execution timestamp if None."""
    return current_timestamp() if now is None else lit(resolve_now(now))


def is_plausible_millis(millis: Column) -> Column:
    """Check whether a value, read as epoch milliseconds, falls in the years 1970 to 2200."""
    return (millis >= 0) & (millis < _MAX_PLAUSIBLE_EPOCH_MS)


def shift_timestamp(
    ts: Column | str, step: timedelta, num_steps: Column | int = 1
) -> Column:
    """Add ``num_steps * step`` to a timestamp."""
    steps = lit(num_steps).cast("bigint")
    return timestamp_micros(unix_micros(ts) + steps * (step // MICROSECOND))


def floor_timestamp(ts: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(step // MICROSECOND)))


def ceil_timestamp(ts: Column | str, step: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``step``."""
    micros = unix_micros(ts)
    return timestamp_micros(micros + pmod(-micros, lit(step // MICROSECOND)))


def micros_sequence(start: Column | str, end: Column | str, step: timedelta) -> Column:
    """Like ``timestamp_sequence``, but in epoch microseconds, which Spark explodes with codegen."""
    start_us = unix_micros(start)
    end_us = unix_micros(end)
    return when(
        start_us <= end_us, sequence(start_us, end_us, lit(step // MICROSECOND))
    )


def timestamp_sequence(
    start: Column | str, end: Column | str, step: timedelta
) -> Column:
    """Return timestamps from ``start`` through ``end`` every ``step``; null if ``end < start``."""
    return transform(
        micros_sequence(start, end, step), lambda micros: timestamp_micros(micros)
    )


def steps_since_unix_epoch(ts: Column | str, step: timedelta) -> Column:
    """Count whole steps from the Unix epoch to ``ts``. ``step`` must be at least one second."""
    return floor(unix_seconds(ts) / step.total_seconds())


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp. Midnight belongs to the new day."""
    return date_from_unix_date(steps_since_unix_epoch(ts, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def minute_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count minute boundaries crossed, not elapsed minutes: 11:59:50 to 12:00:10 gives 1."""
    return steps_since_unix_epoch(end, MINUTE) - steps_since_unix_epoch(start, MINUTE)
