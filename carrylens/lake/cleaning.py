"""History cleaning jobs: deduplication, validation and interval correction.

Each job writes new tables, overwriting the output of its previous run, and returns a report.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from carrylens.functions.carry import MAX_FUNDING_INTERVAL, annualize_rate
from carrylens.functions.clock import shift_timestamp, utc_day
from carrylens.functions.intervals import FALLBACK_HOURS, INTERVAL_HOURS
from carrylens.functions.numbers import finite_or_null, is_finite
from carrylens.operators.frames import union_by_name
from carrylens.operators.sequences import get_slice_index
from carrylens.operators.series import nullify_non_finite
from carrylens.operators.skew import join_lookup, replicate_rows
from carrylens.schema import (
    DOUBLE_COLUMNS,
    FUNDING_SCHEMA,
    QUOTE_COLUMNS,
    SERIES_KEY,
    STRING_ARRAY,
    columns,
    enforce_schema,
)
from carrylens.session import cached, checkpointed, run_concurrently
from carrylens.sources.history import History
from carrylens.sources.table import Table, save

QUARANTINE_SCHEMA = columns(FUNDING_SCHEMA, broken_rules=STRING_ARRAY)

_APY_TOLERANCE = 1e-9
_TICK_KEY = ["ts_utc", *SERIES_KEY]
_REPORTED_COLUMNS = ("funding_rate", "volume_24h_usd", "apy_norm")


def dedupe_history(funding_df: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate by series and timestamp, and report each duplicated key.

    As in the radar, NaN and infinite values become null, and the same tie-break selects the row
    to keep. Retained rows are written to the ``kept`` history under ``output_dir`` and all others
    to the ``dropped`` history. In the ``report``, one version indicates exact duplicates and
    multiple versions indicate conflicting values.

    Duplicates are detected from the key columns alone, so only those few rows are fully compared.
    """
    spark = funding_df.sparkSession
    kept_history, dropped_history = (
        History(spark, f"{output_dir}/{name}") for name in ("kept", "dropped")
    )
    duplicate_keys_df = checkpointed(
        funding_df.groupBy(*_TICK_KEY).count().where(col("count") > 1)
    )
    joined_df = join_lookup(
        nullify_non_finite(funding_df), duplicate_keys_df, _TICK_KEY
    )
    is_unique = col("count").isNull()

    counts_df = (
        joined_df.where(~is_unique)
        .groupBy(*FUNDING_SCHEMA.names)
        .agg(count("*").alias("copies"))
    )
    with cached(counts_df, eager=True) as versions_df:
        deduped_df = (
            versions_df.groupBy(*_TICK_KEY)
            .agg(
                F.max(struct(*QUOTE_COLUMNS)).alias("quote"),
                F.sum("copies").alias("copies"),
                count("*").alias("versions"),
            )
            .select(*SERIES_KEY, "ts_utc", "copies", "versions", "quote.*")
        )
        dropped_counts_df = (
            union_by_name([versions_df, deduped_df.withColumn("copies", lit(-1))])
            .groupBy(*FUNDING_SCHEMA.names)
            .agg(F.sum("copies").alias("copies"))
        )
        dropped_df = replicate_rows(
            dropped_counts_df, "copies", together=get_slice_index("ts_utc")
        )
        report_df = deduped_df.drop(*(set(QUOTE_COLUMNS) - set(_REPORTED_COLUMNS)))
        writes = [
            lambda: save(report_df, f"{output_dir}/report"),
            lambda: kept_history.replace(
                kept_history.clustered(
                    union_by_name([joined_df.where(is_unique), deduped_df])
                )
            ),
            lambda: dropped_history.replace(dropped_df),
        ]
        return run_concurrently(spark, writes)[0]


def _rules() -> dict[str, Column]:
    """Return the violation condition for each rule. A null result is not a violation."""
    is_valid_interval = col("funding_interval_h").isin(*INTERVAL_HOURS)
    apy_error = F.abs(
        finite_or_null("apy_norm")
        - annualize_rate(finite_or_null("funding_rate"), "funding_interval_h")
    )
    payout_ts = col("next_funding_ts")
    return {
        "non_finite": reduce(or_, [~is_finite(name) for name in DOUBLE_COLUMNS]),
        "bad_interval": ~is_valid_interval,
        "apy_mismatch": is_valid_interval & (apy_error > _APY_TOLERANCE),
        "bad_price": (finite_or_null("mark_price") <= 0)
        | (finite_or_null("index_price") <= 0),
        "negative_liquidity": (finite_or_null("open_interest_usd") < 0)
        | (finite_or_null("volume_24h_usd") < 0),
        "payout_out_of_range": ~payout_ts.between(
            col("ts_utc"), shift_timestamp("ts_utc", MAX_FUNDING_INTERVAL)
        ),
        "unknown_venue": col("is_known_venue").isNull(),
    }


def validate_history(
    funding_df: DataFrame, venues_df: DataFrame, output_dir: str
) -> DataFrame:
    """Split the history into ``clean`` and ``quarantine`` tables under ``output_dir``.

    Quarantined rows list the rules they fail. Returns violation counts per UTC day, venue and rule.
    """
    spark, rules = funding_df.sparkSession, _rules()
    known_venues_df = venues_df.select("exchange", lit(True).alias("is_known_venue"))
    joined_df = enforce_schema(funding_df, FUNDING_SCHEMA).join(
        known_venues_df, "exchange", "left"
    )

    is_invalid = coalesce(reduce(or_, rules.values()), lit(False))
    broken_rules = array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
    clean_history = History(spark, f"{output_dir}/clean")
    quarantine_table = Table(
        spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA, "ts_utc"
    )
    writes = [
        lambda: clean_history.replace(joined_df.where(~is_invalid)),
        lambda: quarantine_table.replace(
            joined_df.where(is_invalid).withColumn("broken_rules", broken_rules)
        ),
    ]
    run_concurrently(spark, writes)

    day_and_venue = [utc_day("ts_utc").alias("utc_day"), "exchange"]
    violations_df = (
        quarantine_table.read()
        .withColumn("rule_name", explode("broken_rules"))
        .groupBy(*day_and_venue, "rule_name")
        .agg(count("*").alias("violations"))
    )
    row_counts_df = funding_df.groupBy(*day_and_venue).agg(
        count("*").alias("rows_checked")
    )
    return violations_df.join(row_counts_df, ["utc_day", "exchange"])


def restate_intervals(
    funding_df: DataFrame, intervals_df: DataFrame, target: History
) -> DataFrame:
    """Write the history to ``target`` with fallback intervals corrected, and report per series.

    ``intervals_df`` provides the correct ``interval_h`` for some series. Their rows with the 8-hour
    fallback get that interval and a recomputed APY; nothing else changes. ``target`` is fully
    overwritten, so it should not be a history that a collector is still appending to.
    """
    corrections_df = checkpointed(
        intervals_df.where(col("interval_h") != FALLBACK_HOURS)
    )
    needs_correction = col("interval_h").isNotNull() & (
        col("funding_interval_h") == FALLBACK_HOURS
    )
    corrected_apy = annualize_rate("funding_rate", "interval_h")
    joined_df = join_lookup(funding_df, corrections_df, SERIES_KEY)
    corrected_cols = {
        "funding_interval_h": col("interval_h"),
        "apy_norm": corrected_apy,
    }
    target.replace(
        joined_df.withColumns(
            {
                name: when(needs_correction, value).otherwise(col(name))
                for name, value in corrected_cols.items()
            }
        )
    )
    return (
        joined_df.where(needs_correction)
        .groupBy(*SERIES_KEY, "interval_h")
        .agg(
            count("*").alias("rows_restated"),
            F.max(F.abs(finite_or_null("apy_norm"))).alias("max_abs_apy_before"),
            F.max(F.abs(finite_or_null(corrected_apy))).alias("max_abs_apy_after"),
        )
    )
