"""Tests for radar queries on a market dataset small enough to verify by hand."""

import math
from datetime import UTC, datetime, timedelta

import pytest

from carrylens.config import AnomalyRule, TradingCosts, SpreadThresholds
from carrylens.health.collectors import freshness_by_exchange
from carrylens.operators.frames import create_local_df
from carrylens.operators.series import newest_tick
from carrylens.radar import browse, current, live
from carrylens.radar.sql_api import register_sql
from carrylens.schema import PAIR_COSTS_SCHEMA, VENUE_FEES_SCHEMA
from carrylens.sources.history import History
from carrylens.sources.inputs import Inputs, read_funding
from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import (
    parse_utc_timestamp,
    create_funding_df,
    make_funding_row,
    make_apy_row,
    values,
)

NOW = parse_utc_timestamp("12:00:10")
NO_SPREAD_THRESHOLDS = SpreadThresholds(0, 0, 0, 0)


@pytest.fixture(scope="module")
def market(spark):
    return create_funding_df(
        spark,
        make_funding_row("11:58:20", "a", "BTC", 0.0006),
        make_funding_row("11:59:05", "a", "BTC", 0.0008),
        make_funding_row("11:59:50", "a", "BTC", 0.001),
        make_funding_row("11:58:20", "b", "BTC", 0.0004, 4, volume_24h_usd=2e6),
        make_funding_row("11:59:05", "b", "BTC", -0.0004, 4, volume_24h_usd=2e6),
        make_funding_row("11:59:50", "b", "BTC", -0.0006, 4, volume_24h_usd=2e6),
        make_funding_row("11:55:09", "c", "BTC", 0.01, 1),
        make_funding_row("11:55:10", "d", "ETH", 0.0001, 1),
        make_funding_row("11:59:50", "a", "ETH", 0.0002),
        make_funding_row("11:58:20", "a", "SOL", 0.0005, volume_24h_usd=None),
        make_funding_row("11:59:05", "a", "SOL", 0.0005),
        make_funding_row("11:59:50", "a", "SOL", 0.0005),
        make_funding_row("11:59:50", "b", "SOL", 0.0005),
        make_funding_row("11:59:50", "b", "XRP", 0.002, 2, open_interest_usd=None),
    )


def test_max_age_boundary_is_inclusive(market):
    assert set(values(current.latest_funding(market, now=NOW), "exchange")) == {
        "a",
        "b",
        "d",
    }
    assert "c" in values(
        current.latest_funding(market, now=NOW, max_age_min=6), "exchange"
    )


def test_future_rows_are_excluded_only_with_explicit_now(spark):
    now = datetime.now(UTC)
    funding_df = create_funding_df(
        spark, make_apy_row(now, 0.1), make_apy_row(now + timedelta(hours=1), 0.2)
    )
    assert values(current.latest_funding(funding_df, now=now), "apy_norm") == [0.1]
    assert values(current.latest_funding(funding_df), "apy_norm") == [0.2]


def test_tie_break_prefers_larger_values_and_treats_nan_as_null(spark):
    funding_df = create_funding_df(
        spark,
        make_apy_row("12:00:00", 0.2, mark_price=math.nan),
        make_apy_row("12:00:00", 0.2, mark_price=5.0),
        make_apy_row("12:00:00", 0.1, mark_price=9.0),
        make_apy_row("12:00:05", math.inf),
    )
    assert values(
        current.latest_funding(funding_df, now=NOW), "apy_norm", "mark_price"
    ) == [(0.2, 5.0)]


def test_anomaly_persistence_allows_sign_flip_but_not_null_volume(market):
    candidates_df = current.anomaly_candidates(market, now=NOW)
    assert values(candidates_df, "exchange", "symbol_canonical") == [
        ("b", "BTC"),
        ("a", "BTC"),
    ]
    short_persistence_df = current.anomaly_candidates(
        market, AnomalyRule(0.5, 3e6, 2), now=NOW
    )
    assert values(short_persistence_df, "exchange", "symbol_canonical") == [
        ("a", "BTC"),
        ("a", "SOL"),
    ]


def test_delta_breaks_min_and_max_ties_by_venue_name(market):
    deltas_df = current.cross_exchange_delta(market, now=NOW)
    assert values(deltas_df, "venue_max", "venue_min") == [
        ("a", "b"),
        ("d", "a"),
        ("a", "a"),
    ]
    assert values(deltas_df, "delta_apy") == pytest.approx([2.409, 0.657, 0])


def test_breakeven_uses_shorter_funding_interval(market):
    ranked_df = current.breakeven_epochs(market, now=NOW)
    assert values(ranked_df, "symbol_canonical", "binding_interval_h") == [
        ("BTC", 4),
        ("ETH", 1),
    ]
    assert values(ranked_df, "breakeven_epochs") == pytest.approx([25 / 11, 100 / 3])
    low_cost_df = current.breakeven_epochs(
        market, TradingCosts(taker_fee=0, basis_bps=11), now=NOW
    )
    assert values(low_cost_df, "breakeven_epochs")[0] == pytest.approx(1)


def test_lower_costs_can_rank_narrower_spread_first(spark):
    funding_df = create_funding_df(
        spark,
        *[
            make_apy_row("12:00:00", *leg)
            for leg in ((2.0, "a"), (1.9, "b"), (0.0, "c"))
        ],
    )
    fees_df = create_local_df(spark, [("a", 0.01), ("b", 0.0)], VENUE_FEES_SCHEMA)
    costs_df = create_local_df(
        spark, [("b", "c", 0.0), ("c", "a", 99.0)], PAIR_COSTS_SCHEMA
    )
    ranked_df = current.all_pairs_breakeven(
        funding_df, fees_df, costs_df, now=NOW
    ).orderBy("pair_rank")
    assert values(ranked_df, "short_venue", "long_venue") == [
        ("b", "c"),
        ("a", "c"),
        ("a", "b"),
    ]
    assert values(ranked_df, "total_cost") == pytest.approx([0.001, 0.0215, 0.0205])


def test_leg_thresholds_apply_before_pairing_and_zero_disables_them(market):
    assert values(current.liquid_spreads(market, now=NOW), "symbol") == ["BTC"]
    assert values(
        current.liquid_spreads(market, NO_SPREAD_THRESHOLDS, now=NOW), "symbol"
    ) == ["BTC", "ETH", "SOL"]


def test_disabled_thresholds_allow_null_and_negative_liquidity(spark):
    snapshot_df = create_funding_df(
        spark,
        make_apy_row("12:00:00", 0.0625, "a", volume_24h_usd=-1.0),
        make_apy_row("12:00:00", -0.125, "b", open_interest_usd=None),
    )
    assert live.spread_board(snapshot_df).isEmpty()
    board_df = live.spread_board(snapshot_df, NO_SPREAD_THRESHOLDS)
    assert values(board_df, "apy_short_pct", "delta_apy_pct", "oi_long") == [
        (6.2, 18.8, None)
    ]


def test_lag_counts_minute_boundaries(market):
    report = values(
        freshness_by_exchange(market, now=NOW), "exchange", "rows_total", "lag_minutes"
    )
    assert report == [("a", 7, 1), ("b", 5, 1), ("c", 1, 5), ("d", 1, 5)]


def test_browse_includes_stale_rows_and_filters_by_venue(market):
    assert values(browse.venues_with_history(market, "BTC"), "exchange") == [
        "a",
        "b",
        "c",
    ]
    assert values(browse.symbol_history(market, "BTC", ["b", "c"]), "exchange") == [
        "c",
        *"bbb",
    ]
    assert browse.symbol_history(market, "BTC", []).isEmpty()


def test_empty_venue_list_returns_empty_board_with_all_columns(spark, sample_dir):
    board_df = live.spread_board(
        live.live_snapshot(Inputs(spark, sample_dir).feeds(), [])
    )
    assert board_df.isEmpty()
    assert len(board_df.columns) == 12


def test_sql_functions_match_dataframe_api(spark, awkward_dir, tmp_path):
    history = History(spark, tmp_path)
    history.append(read_funding(spark, awkward_dir))
    funding_df = history.read()
    freshness_kwargs = {
        "now": history.newest_tick() - timedelta(hours=23),
        "max_age_min": 90,
    }
    register_sql(funding_df)
    register_sql(funding_df, now=freshness_kwargs["now"])

    expected_by_call = {
        "latest_funding(90)": current.latest_funding(funding_df, **freshness_kwargs),
        "anomaly_candidates(0.25, 0, 2, 90)": current.anomaly_candidates(
            funding_df, AnomalyRule(0.25, 0, 2), **freshness_kwargs
        ),
        "cross_exchange_delta(90)": current.cross_exchange_delta(
            funding_df, **freshness_kwargs
        ),
        "breakeven_epochs(0.004, 0.001, 90)": current.breakeven_epochs(
            funding_df, TradingCosts(0.001, 10), **freshness_kwargs
        ),
        "freshness_by_exchange": freshness_by_exchange(
            funding_df, now=freshness_kwargs["now"]
        ),
    }
    for call, expected_df in expected_by_call.items():
        assert not expected_df.isEmpty()
        sort_keys = () if call.startswith("latest") else tuple(expected_df.columns[:3])
        assert_same_rows(
            spark.sql(f"SELECT * FROM {call}"), expected_df, ordered_by=sort_keys
        )
    plan = get_physical_plan(
        spark.sql("SELECT * FROM breakeven_epochs(0.004, 0.001, 90)")
    )
    assert "PartitionFilters: [" in plan
    assert "GreaterThanOrEqual(ts_utc," in plan


def test_sql_functions_default_to_current_time(spark):
    now = datetime.now(UTC)
    register_sql(
        create_funding_df(
            spark,
            make_apy_row(now, 1.0),
            make_apy_row(now - timedelta(hours=1), 1.0, "b"),
        )
    )
    assert values(
        spark.sql("SELECT * FROM latest_funding(?)", args=[30]), "exchange"
    ) == ["a"]


@pytest.mark.parametrize(
    "analytic",
    [current.anomaly_candidates, current.breakeven_epochs, current.liquid_spreads],
)
def test_history_is_scanned_once_and_pruned_before_shuffle(spark, sample_dir, analytic):
    funding_df = read_funding(spark, sample_dir)
    plan = get_physical_plan(analytic(funding_df, now=newest_tick(funding_df)))
    assert plan.count("ReadSchema:") == 1
    assert "GreaterThanOrEqual(ts_utc," in plan
    assert "row_number(), 1, Partial" in plan or "row_number(), 3, Partial" in plan
    assert ("mark_price" in plan) == (analytic is not current.breakeven_epochs)
