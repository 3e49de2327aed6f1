"""Backtest of trading on alerts, with at most one open position per symbol."""

from collections.abc import Iterator
from datetime import datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from carrylens.config import ALERT_MAX_EPOCHS, TradingCosts
from carrylens.functions.clock import DAY, MICROSECOND, now_column, shift_timestamp
from carrylens.functions.numbers import is_valid_price
from carrylens.operators.frames import union_by_name
from carrylens.operators.pairs import VENUE_PAIR
from carrylens.operators.sequences import join_asof, get_slice_index
from carrylens.operators.series import get_max_per_tick
from carrylens.operators.skew import join_lookup
from carrylens.research.backtest import replay_pairs
from carrylens.research.payouts import get_settlements
from carrylens.schema import SERIES_KEY, STRING, TIMESTAMP, columns
from carrylens.session import checkpointed, using_setting

_POSITIONS_SCHEMA = columns(
    symbol_canonical=STRING,
    entry_ts=TIMESTAMP,
    exit_ts=TIMESTAMP,
    short_venue=STRING,
    long_venue=STRING,
)

# For collect_list over millions of small groups, sort aggregation beats object hash aggregation.
_SORT_AGGREGATE_SETTING = ("spark.sql.execution.useObjectHashAggregateExec", "false")


def carry_position_backtest(
    funding: DataFrame,
    costs: TradingCosts = TradingCosts(),
    *,
    now: datetime | None = None,
    max_epochs: float = ALERT_MAX_EPOCHS,
) -> DataFrame:
    """Return one row per position with its ``carry``, ``price_drift`` and return net of costs.

    An alert opens a position unless the symbol already has one. It closes at the first step where
    both legs are fresh and short APY <= long APY; otherwise it is marked to market at ``now``.
    """
    simulated_positions = _simulate_positions(funding, costs, now, max_epochs)
    exit_columns = {
        "still_open": isnull("exit_ts"),
        "exit_ts": coalesce("exit_ts", now_column(now)),
    }
    with using_setting(funding.sparkSession, *_SORT_AGGREGATE_SETTING):
        positions = checkpointed(simulated_positions.withColumns(exit_columns))

    settlements = get_settlements(funding, now=now).select(
        *SERIES_KEY, "payout_ts", "funding_rate"
    )
    position_payouts = join_asof(
        settlements, positions, ["symbol_canonical"], "payout_ts", "entry_ts"
    )
    in_holding_period = col("payout_ts") <= col("exit_ts")

    def get_leg_value(venue_col: str, condition: Column, value_col: str) -> Column:
        return when((col("exchange") == col(venue_col)) & condition, col(value_col))

    def sum_settled_rates(venue_col: str) -> Column:
        return zeroifnull(
            F.sum(get_leg_value(venue_col, in_holding_period, "funding_rate"))
        )

    def get_price_ratio(venue_col: str) -> Column:
        is_exit, is_entry = (
            col("priced_ts") == col(ts_col) for ts_col in ("exit_ts", "entry_ts")
        )
        return F.max(get_leg_value(venue_col, is_exit, "price")) / F.max(
            get_leg_value(venue_col, is_entry, "price")
        )

    return (
        union_by_name([position_payouts, _get_entry_exit_prices(funding, positions)])
        .groupBy(*positions.columns)
        .agg(
            (sum_settled_rates("short_venue") - sum_settled_rates("long_venue")).alias(
                "carry"
            ),
            (get_price_ratio("long_venue") - get_price_ratio("short_venue")).alias(
                "price_drift"
            ),
        )
        .withColumn("net_return", col("carry") + col("price_drift") - costs.round_trip)
    )


def _get_entry_exit_prices(funding: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the latest valid ``price`` of both legs as of each position's entry and exit.

    Each price is in the series' latest time slice whose first quote is at or before the lookup
    time. Those slices are found from one summary row per slice, so only their ticks are shuffled.
    """
    price_lookups = (
        positions.withColumn("exchange", explode(array(*VENUE_PAIR)))
        .withColumn("priced_ts", explode(array("entry_ts", "exit_ts")))
        .withColumn("just_after", shift_timestamp("priced_ts", MICROSECOND))
    )
    slice_id = xxhash64(get_slice_index("ts_utc"), *SERIES_KEY).alias("slice")
    valid_ticks = funding.where(is_valid_price("mark_price")).select(
        slice_id, *SERIES_KEY, "ts_utc", "mark_price"
    )
    slices = valid_ticks.groupBy("slice", *SERIES_KEY).agg(
        F.min("ts_utc").alias("first_ts")
    )
    lookup_times = price_lookups.select(*SERIES_KEY, "just_after")
    matched_slices = join_asof(
        lookup_times, slices, SERIES_KEY, "just_after", "first_ts", span=30 * DAY
    )
    required_slices = checkpointed(
        matched_slices.where(isnotnull("just_after")).select("slice").distinct()
    )

    candidate_ticks = join_lookup(valid_ticks, required_slices, ["slice"], "left_semi")
    quotes = get_max_per_tick(candidate_ticks, col("mark_price"), "price")
    leg_prices = join_asof(price_lookups, quotes, SERIES_KEY, "just_after", "ts_utc")
    return leg_prices.where(col("priced_ts").isNotNull())


def _simulate_positions(
    funding: DataFrame, costs: TradingCosts, now: datetime | None, max_epochs: float
) -> DataFrame:
    """Simulate each symbol's positions in time order. Open positions have a null ``exit_ts``.

    Acting on an alert depends on all prior state, which a window function can't express. Even a
    hot symbol has only one row per replay step, and each task tracks a single open position.
    """
    venue_apys = collect_list(struct("exchange", "apy_norm")).alias("apys")
    is_alert = coalesce(col("breakeven_epochs") <= max_epochs, lit(False))
    replay_steps = replay_pairs(funding, costs, now=now, also=[venue_apys]).select(
        "symbol_canonical",
        unix_micros("as_of").alias("as_of"),
        is_alert.alias("is_alert"),
        *VENUE_PAIR,
        "apys",
    )
    arrow_schema = to_arrow_schema(_POSITIONS_SCHEMA)

    def to_list(column: pa.Array) -> list:
        return column.to_numpy(zero_copy_only=False).tolist()

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Iterate over a batch's rows. Converting by column is far cheaper than by value."""
        *scalar_columns, apys_column = batch.columns
        quotes = list(zip(*map(to_list, apys_column.values.flatten()), strict=True))
        apys = (
            dict(quotes[start:end])
            for start, end in pairwise(to_list(apys_column.offsets))
        )
        return zip(*map(to_list, scalar_columns), apys, strict=True)

    def should_close(position: dict, apy_by_venue: dict[str, float]) -> bool:
        short = position["short_venue"]
        long = position["long_venue"]
        return (
            short in apy_by_venue
            and long in apy_by_venue
            and apy_by_venue[short] <= apy_by_venue[long]
        )

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        open_position = None
        field_names = arrow_schema.names
        for batch in batches:
            output_rows = []
            for symbol, as_of, has_alert, short, long, apy_by_venue in iter_rows(batch):
                is_same_symbol = (
                    open_position and open_position["symbol_canonical"] == symbol
                )
                if open_position and (
                    not is_same_symbol or should_close(open_position, apy_by_venue)
                ):
                    output_rows.append(
                        open_position | {"exit_ts": as_of if is_same_symbol else None}
                    )
                    open_position = None
                if (
                    not open_position
                    and has_alert
                    and symbol is not None
                    and short is not None
                ):
                    open_position = dict(
                        zip(
                            field_names, (symbol, as_of, None, short, long), strict=True
                        )
                    )
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)
        yield pa.RecordBatch.from_pylist(
            [open_position] if open_position else [], arrow_schema
        )

    by_symbol = replay_steps.repartition("symbol_canonical")
    return by_symbol.sortWithinPartitions("symbol_canonical", "as_of").mapInArrow(
        simulate_partition, _POSITIONS_SCHEMA
    )
