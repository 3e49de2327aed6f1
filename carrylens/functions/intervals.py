"""Parse the funding interval from a venue's free-form ``info`` object."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    to_json,
    try_divide,
    when,
)

from carrylens.functions.payloads import build_object_schema

# Funding intervals used by venues, and the default when a payload doesn't specify one.
INTERVAL_HOURS = (1, 2, 4, 8)
FALLBACK_HOURS = 8

# Payload fields that may hold the interval, in order of precedence (most reliable first).
INTERVAL_KEYS = (
    "interval",
    "fundingIntervalHours",
    "fundingInterval",
    "funding_interval_hours",
)

INTERVAL_FIELDS = build_object_schema(**dict.fromkeys(INTERVAL_KEYS, "variant"))

_HOURS_PATTERN = "[" + "".join(map(str, INTERVAL_HOURS)) + "]"
_JSON_NUMBER_OR_QUOTED_INTEGER = (
    rf'\A({_HOURS_PATTERN}(\.[0-9]+)?|" *\+?0*{_HOURS_PATTERN} *")\z'
)
_JSON_NUMBER_OR_QUOTED_DIGITS = r'\A(-?[0-9].*|"[0-9]+")\z'
_INTERVAL_TEXT_PATTERN = rf"(?i)({_HOURS_PATTERN})(?:h| hour)"
_NUMBER_BOUNDARY_PATTERN = r"(?<![0-9.])"


def parse_stated_interval(info: Column, *, strict: bool = False) -> Column:
    """Return the interval in hours from the first parseable field, or null if there is none.

    ``info`` has the schema ``INTERVAL_FIELDS``. Each field is parsed as a number (``4``, ``4.0``,
    ``"04"``, or ``true`` for 1), falling back to text (``"PT4H"``, ``"every 4 hours"``), where
    the shortest matching interval is used. The text pattern is unanchored, so ``"12h"`` parses as
    2 hours; ``strict`` rejects matches that are the suffix of a longer number.
    """
    pattern = (
        _NUMBER_BOUNDARY_PATTERN + _INTERVAL_TEXT_PATTERN
        if strict
        else _INTERVAL_TEXT_PATTERN
    )

    def parse_hours(value: Column) -> Column:
        json = to_json(value)
        return (
            when(value.isNull(), None)
            .when(
                json.rlike(_JSON_NUMBER_OR_QUOTED_INTEGER),
                regexp_extract(json, _HOURS_PATTERN, 0),
            )
            .when(json == "true", "1")
            .otherwise(
                array_min(regexp_extract_all(value.cast("string"), lit(pattern)))
            )
        )

    return coalesce(*[parse_hours(info[key]) for key in INTERVAL_KEYS]).cast("tinyint")


def interval_or_fallback(hours: Column | str) -> Column:
    """Return the interval, or ``FALLBACK_HOURS`` if it is null."""
    return coalesce(hours, lit(FALLBACK_HOURS).cast("tinyint"))


def parse_unit_count(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number or a string of digits, else return null."""
    is_numeric = to_json(value).rlike(_JSON_NUMBER_OR_QUOTED_DIGITS)
    return when(is_numeric, value.try_cast("double"))


def parse_interval_from_units(value: Column, units_per_hour: Column | str) -> Column:
    """Convert a variant in venue-specific units to hours; null if it is not a valid interval."""
    hours = try_divide(parse_unit_count(value), units_per_hour)
    return when(hours.isin(*INTERVAL_HOURS), hours.try_cast("tinyint"))
