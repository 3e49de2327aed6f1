"""Helpers for ``year=YYYY/month=MM/day=DD`` partitions and the time ranges a batch covers."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    lit,
    lpad,
    make_date,
    month,
    unix_micros,
    year,
)

from carrylens.functions.clock import (
    DAY,
    MICROSECOND,
    MINUTE,
    UNIX_EPOCH,
    from_micros,
    steps_since_unix_epoch,
)
from carrylens.schema import INT, columns

DAY_PARTITION_SCHEMA = columns(year=INT, month=INT, day=INT)
DAY_PARTITION_GLOB = "year=*/month=*/day=*"

# Granularity at which writers report the time ranges they modified.
SLOT_DURATION = 5 * MINUTE

_MAX_SPANS = 48


class Span(NamedTuple):
    """A time range with inclusive start and end."""

    start: datetime
    end: datetime

    def days(self) -> list[date]:
        """Return the UTC dates that the span overlaps."""
        first_day = self.start.date()
        last_day = self.end.date()
        return [
            first_day + offset * DAY
            for offset in range((last_day - first_day).days + 1)
        ]

    def widened(self, step: timedelta) -> "Span":
        """Return the span expanded to ``step`` boundaries, such as whole hours or UTC days."""
        start, end = (ts - (ts - UNIX_EPOCH) % step for ts in self)
        return Span(start, end + step - MICROSECOND)


def day_folder(day: date) -> str:
    """Return the relative partition path for a date."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def folder_day(path: str) -> date:
    """Parse the date from a relative path that starts with a day partition."""
    return date(*(int(part.partition("=")[2]) for part in path.split("/")[:3]))


def day_partition_columns(day: Column, *, padded: bool = False) -> dict[str, Column]:
    """Return year, month and day columns as integers, or zero-padded as in partition paths."""
    parts = {
        "year": (year(day), 4),
        "month": (month(day), 2),
        "day": (dayofmonth(day), 2),
    }
    return {
        name: lpad(value.cast("string"), width, "0") if padded else value
        for name, (value, width) in parts.items()
    }


def get_slot_index(ts: Column | str) -> Column:
    """Return the index of the slot containing a timestamp."""
    return steps_since_unix_epoch(ts, SLOT_DURATION)


def get_day_slots(day: date) -> range:
    """Return the indices of all slots in a UTC day."""
    first_slot = (day - UNIX_EPOCH.date()) // SLOT_DURATION
    return range(first_slot, first_slot + DAY // SLOT_DURATION)


def partition_day() -> Column:
    """Build a date from a row's partition columns."""
    return make_date(*DAY_PARTITION_SCHEMA.names)


def collect_distinct_days(df: DataFrame, day: Column | str) -> list[date]:
    """Collect a batch's sorted distinct dates. The result size is bounded by the date range."""
    return sorted(row[0] for row in df.select(day).distinct().collect())


def compute_covering_spans(df: DataFrame, ts: Column | str) -> list[Span]:
    """Compute a small set of spans that tightly covers every timestamp in a batch.

    A batch is mostly recent rows plus some late-arriving ones. Its time range is split at the
    largest gaps, as long as each split removes a significant share of the remaining coverage.
    Gaps are computed from one row per non-empty five-minute slot.
    """
    micros = unix_micros(ts)
    slot_bounds = df.groupBy(get_slot_index(ts)).agg(F.min(micros), F.max(micros))
    slots = sorted(
        Span(from_micros(min_micros), from_micros(max_micros))
        for _, min_micros, max_micros in slot_bounds.collect()
    )
    if not slots:
        return []
    gaps = [(slots[i].start - slots[i - 1].end, i) for i in range(1, len(slots))]
    covered_duration = slots[-1].end - slots[0].start
    split_indices = [0, len(slots)]
    for gap, i in sorted(gaps, reverse=True)[: _MAX_SPANS - 1]:
        if gap <= max(SLOT_DURATION, covered_duration / _MAX_SPANS):
            break
        split_indices.append(i)
        covered_duration -= gap
    return [
        Span(slots[start].start, slots[end - 1].end)
        for start, end in pairwise(sorted(split_indices))
    ]


def get_days_in_spans(spans: Iterable[Span]) -> list[date]:
    """Return the sorted UTC dates that overlap any of the spans."""
    return sorted({day for span in spans for day in span.days()})


def is_within_spans(ts: str, spans: Sequence[Span]) -> Column:
    """Build a filter for timestamps in any of the spans, suitable for Parquet predicate pushdown."""
    return reduce(or_, [col(ts).between(*span) for span in spans], lit(False))
