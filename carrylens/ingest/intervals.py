"""Audits of funding interval parsing. A wrong interval can distort an APY by up to 8x."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    max_by,
    min_by,
    struct,
    timestamp_millis,
    try_element_at,
    when,
)

from carrylens.functions.carry import annualize_rate
from carrylens.functions.intervals import (
    INTERVAL_HOURS,
    parse_interval_from_units,
    interval_or_fallback,
    parse_stated_interval,
    parse_unit_count,
)
from carrylens.functions.numbers import finite_or_null
from carrylens.functions.payloads import parse_json_object
from carrylens.ingest.canonical import is_usable_rate
from carrylens.ingest.feeds import with_stated_interval
from carrylens.operators.frames import with_columns_no_pushdown
from carrylens.schema import SERIES_KEY
from carrylens.session import checkpointed

# One hour expressed in hours, minutes, seconds and milliseconds.
UNITS_PER_HOUR = (1, 60, 3_600, 3_600_000)


def infer_funding_intervals(rates: DataFrame) -> DataFrame:
    """Return each rate record's funding interval and whether it used the 8-hour fallback."""
    return with_stated_interval(rates).select(
        "record_id",
        interval_or_fallback("stated_interval_h").alias("funding_interval_h"),
        col("stated_interval_h").isNull().alias("defaulted"),
    )


def interval_fallbacks(rates: DataFrame) -> DataFrame:
    """Return series that fell back to 8 hours, with the latest unparsed payload for debugging."""
    is_defaulted = col("stated_interval_h").isNull()
    defaulted_ts = when(is_defaulted, timestamp_millis("poll_ts_ms"))
    latest_defaulted = F.max(
        when(is_defaulted, struct("poll_ts_ms", "record_id", "info"))
    )
    return (
        with_stated_interval(rates.where(is_usable_rate()))
        .groupBy("exchange", "symbol")
        .agg(
            count("*").alias("records"),
            count_if(is_defaulted).alias("defaulted_records"),
            F.min(defaulted_ts).alias("first_ts"),
            F.max(defaulted_ts).alias("last_ts"),
            latest_defaulted["info"].alias("last_info"),
        )
        .where(col("defaulted_records") > 0)
    )


def audit_strict_intervals(rates: DataFrame) -> DataFrame:
    """Find records whose interval was parsed from a number's trailing digits, e.g. 2 from ``12h``.

    Each row has the interval and APY from both lenient (as stored) and strict parsing.
    """
    parsed = with_columns_no_pushdown(
        with_stated_interval(rates),
        strictly_stated_h=parse_stated_interval(col("interval_fields"), strict=True),
    )
    lenient_h = interval_or_fallback("stated_interval_h")
    strict_h = interval_or_fallback("strictly_stated_h")
    return parsed.where(lenient_h != strict_h).select(
        "record_id",
        "exchange",
        lenient_h.alias("lenient_h"),
        strict_h.alias("strict_h"),
        col("strictly_stated_h").isNull().alias("strict_defaulted"),
        annualize_rate(finite_or_null("funding_rate"), lenient_h).alias("lenient_apy"),
        annualize_rate(finite_or_null("funding_rate"), strict_h).alias("strict_apy"),
    )


def apply_interval_overrides(entries: DataFrame, overrides: DataFrame) -> DataFrame:
    """Fill a null ``stated_interval_h`` from the venue's override, recorded in ``override_h``."""
    should_override = col("stated_interval_h").isNull() & col("info_key").isNotNull()
    field = when(should_override, try_element_at(parse_json_object("info"), "info_key"))
    with_field = entries.join(overrides, "exchange", "left").withColumn("field", field)
    override_h = parse_interval_from_units(col("field"), "units_per_hour").alias(
        "override_h"
    )
    resolved_h = coalesce("stated_interval_h", "override_h")
    return with_field.select(*entries.columns, override_h).withColumn(
        "stated_interval_h", resolved_h
    )


def get_overridden_intervals(rates: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return each series' latest valid ``interval_h``, parsed using its venue's override.

    An override specifies which ``info`` field holds the venue's interval, and its unit.
    """
    matched_rates = rates.where(col("symbol").isNotNull()).join(overrides, "exchange")
    with_field = matched_rates.withColumn(
        "field", try_element_at(parse_json_object("info"), "info_key")
    )
    parsed = with_columns_no_pushdown(
        with_field, interval_h=parse_interval_from_units(col("field"), "units_per_hour")
    )
    return (
        parsed.where(col("interval_h").isNotNull())
        .groupBy("exchange", col("symbol").alias("symbol_canonical"))
        .agg(
            max_by("interval_h", struct("poll_ts_ms", "record_id")).alias("interval_h")
        )
    )


def suggest_interval_overrides(
    rates: DataFrame, spacings: DataFrame, *, min_agreement: float = 0.8
) -> DataFrame:
    """Suggest overrides for defaulted series by matching ``info`` fields to observed intervals.

    ``spacings`` provides each series' ``observed_interval_h``. Every top-level field of a series'
    latest unparsed payload is tested as hours, minutes, seconds and milliseconds. A field and unit
    qualify if they match at least ``min_agreement`` of a venue's defaulted series. Returns at most
    one suggestion per venue: the one with the most matches, breaking ties by field name and unit.
    """
    fallbacks = interval_fallbacks(rates).withColumnRenamed(
        "symbol", "symbol_canonical"
    )
    observations = checkpointed(
        fallbacks.join(spacings, list(SERIES_KEY))
        .where(col("observed_interval_h").isin(*INTERVAL_HOURS))
        .select("exchange", "observed_interval_h", "last_info")
    )
    units_per_hour = parse_unit_count(col("value")) / col("observed_interval_h")
    candidates = (
        observations.select(
            "*", explode(parse_json_object("last_info")).alias("info_key", "value")
        )
        .where(units_per_hour.isin(*UNITS_PER_HOUR))
        .groupBy(
            "exchange",
            "info_key",
            units_per_hour.try_cast("bigint").alias("units_per_hour"),
        )
        .agg(count("*").alias("series_explained"))
    )
    candidate = struct("info_key", "units_per_hour", "series_explained")
    best_candidate = min_by(
        candidate, struct(-col("series_explained"), "info_key", "units_per_hour")
    )
    return (
        candidates.groupBy("exchange")
        .agg(best_candidate.alias("best"))
        .select("exchange", "best.*")
        .join(
            observations.groupBy("exchange").agg(count("*").alias("series")), "exchange"
        )
        .withColumn("agreement", col("series_explained") / col("series"))
        .where(col("agreement") >= min_agreement)
    )
