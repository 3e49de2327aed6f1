"""Small test cases with hand-computed expected results. All rows and log lines are synthetic."""

import json
import math
from datetime import date

import pytest

from carrylens.catalog import QUERIES
from carrylens.schema import RAW_RATES_SCHEMA
from tests.awkward_tables import write_tables
from tests.rows import parse_utc_timestamp, make_funding_row, make_apy_row, values


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks its rows, ignoring order."""

    def assert_query_result(
        name: str, expected: list[tuple], **tables: list[tuple]
    ) -> None:
        actual = values(QUERIES[name](spark, write_tables(tmp_path, tables)))
        assert sorted(actual) == [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in sorted(expected)
        ]

    return assert_query_result


def to_epoch_millis(time: str) -> int:
    return round(parse_utc_timestamp(time).timestamp() * 1000)


def rate(record_id: int, venue: str, time: str, symbol_key: str, **overrides) -> tuple:
    record = {
        "record_id": record_id,
        "exchange": venue,
        "poll_ts_ms": to_epoch_millis(time),
        "symbol_key": symbol_key,
    }
    return tuple(
        (record | {"symbol": symbol_key, "funding_rate": 0.0} | overrides).get(name)
        for name in RAW_RATES_SCHEMA.names
    )


def swap(venue: str, symbol: str, **overrides) -> tuple:
    return venue, json.dumps(
        {"symbol": symbol, "swap": True, "linear": True, "settle": "USDT"} | overrides
    )


def make_payout_row(
    time: str,
    payout_time: str,
    funding_rate: float,
    venue: str = "a",
    symbol: str = "S",
    **overrides,
):
    return make_funding_row(
        time,
        venue,
        symbol,
        funding_rate,
        next_funding_ts=parse_utc_timestamp(payout_time),
        **overrides,
    )


def make_mark_price_row(time: str, venue: str, price: float) -> tuple:
    return make_apy_row(time, 0.1, venue, mark_price=price)


VENUES = [("batch", True, True, None, None), ("single", True, None, True, None)]
VENUES += [("off", False, True, True, True), ("unable", True, False, None, None)]


def test_basis_by_regime(check):
    quotes = [
        (0.5, 101),
        (0.9, 102),
        (2.0, 106),
        (0.499, 99),
        (-0.5, 0),
        (math.nan, 500),
    ]
    funding = [
        make_apy_row("12:00", apy, mark_price=price, index_price=100)
        for apy, price in quotes
    ]
    expected = [
        ("a", "positive", 3, 300.0, math.sqrt(70_000), 110.0, 200.0, 560.0),
        ("a", "normal", 1, -100.0, None, -100.0, -100.0, -100.0),
    ]
    check("basis_during_anomalies", expected, funding=funding)


def test_reversion_uses_observations_nearest_to_payout(check):
    apys = {
        "07:00": 9.0,
        "07:59": 2.0,
        "08:00": 7.0,
        "08:59": 6.0,
        "09:00": 0.5,
        "09:30": 5.0,
    }
    funding = [
        make_apy_row(time, apy, next_funding_ts=parse_utc_timestamp("08:00"))
        for time, apy in apys.items()
    ]
    funding += [
        make_apy_row(time, 0.25, "calm", next_funding_ts=parse_utc_timestamp("08:00"))
        for time in ("07:00", "10:00")
    ]
    funding += [
        make_apy_row(time, 1.0, "far", next_funding_ts=parse_utc_timestamp("08:00"))
        for time in ("06:59", "09:00")
    ]
    expected = [
        (
            "a",
            "S",
            parse_utc_timestamp("08:00"),
            parse_utc_timestamp("07:59"),
            parse_utc_timestamp("09:00"),
            2.0,
            0.5,
            -1.5,
            True,
            0.75,
        ),
        (
            "calm",
            "S",
            parse_utc_timestamp("08:00"),
            parse_utc_timestamp("07:00"),
            parse_utc_timestamp("10:00"),
            0.25,
            0.25,
            0.0,
            False,
            None,
        ),
    ]
    check("post_payout_reversion", expected, funding=funding)


def test_tick_gap_distribution(check):
    times = ["12:00:00", "12:00:00", "12:00:40", "12:05:40", "12:12:20"]
    funding = [make_apy_row(time, 0.1) for time in times] + [
        make_apy_row("12:00", 0.1, "once")
    ]
    check(
        "tick_gap_distribution",
        [("a", 3, 300.0, 380.0, 398.0, 400.0, 1)],
        funding=funding,
    )


def test_snapshot_age_uses_latest_poll_across_venues(check):
    rates = [rate(1, "batch", "11:59:00", "OLD"), rate(2, "batch", "12:00:10.500", "S")]
    rates += [
        rate(3, "batch", "12:00:10.500", "T"),
        rate(4, "batch", "12:00:10.500", "T", symbol=None),
    ]
    rates += [rate(5, "off", "12:02:00", "S"), rate(6, "single", "12:00:00", "S")]
    tickers = [(1, "single", to_epoch_millis("12:00:45"), "S", 1.0)]
    expected = [(1, 1, parse_utc_timestamp("12:00:10.500"), 169.5)]
    check(
        "snapshot_summary",
        expected,
        raw_rates=rates,
        raw_tickers=tickers,
        venues=VENUES,
    )


def test_rates_are_routed_by_capability(check):
    keys = [
        ("batch", "X"),
        ("single", "S"),
        ("single", "X"),
        ("off", "S"),
        ("unable", "S"),
    ]
    rates = [
        rate(record_id, venue, "12:00", key)
        for record_id, (venue, key) in enumerate(keys)
    ]
    markets = [swap("single", "S")] * 2 + [
        swap("single", "X", active=None),
        swap("unable", "S"),
    ]
    expected = [(0, "batch", "X", "batch"), (1, "single", "S", "per_symbol")]
    check("route_rates", expected, raw_rates=rates, markets=markets, venues=VENUES)


def test_fetch_coverage_counts_ticks_not_records(check):
    fetches = [
        ("12:00", "S"),
        ("12:00", "S"),
        ("12:01", "X"),
        ("12:02", "S"),
        ("12:03", "X"),
    ]
    rates = [
        rate(record_id, "single", time, key)
        for record_id, (time, key) in enumerate(fetches)
    ]
    markets = [swap("single", "S"), swap("single", "NEVER"), swap("batch", "S")]
    expected = [
        ("single", "S", 4, 2, parse_utc_timestamp("12:02"), 0.5),
        ("single", "NEVER", 4, 0, None, 0.0),
    ]
    check(
        "per_symbol_fetch_coverage",
        expected,
        raw_rates=rates,
        markets=markets,
        venues=VENUES,
    )


def test_interval_fallbacks_keep_latest_unrecognized_payload(check):
    payloads = [
        ("12:00", None),
        ("12:01", '{"x":1}'),
        ("12:01", '{"x":2}'),
        ("12:02", '{"interval":8}'),
    ]
    rates = [
        rate(record_id, "a", time, "S", info=info)
        for record_id, (time, info) in enumerate(payloads)
    ]
    rates.append(rate(9, "a", "12:00", "STATED", info='{"interval":8}'))
    expected = [
        (
            "a",
            "S",
            4,
            3,
            parse_utc_timestamp("12:00"),
            parse_utc_timestamp("12:01"),
            '{"x":2}',
        )
    ]
    check("interval_fallbacks", expected, raw_rates=rates)


def test_override_suggestions_prefer_interval_field_over_constant_field(check):
    interval_hours = {"A": 8, "B": 8, "C": 8, "D": 8, "E": 4}
    funding = [
        make_payout_row(
            f"{payout_hour - 1:02d}:00", f"{payout_hour:02d}:00", 1e-4, symbol=symbol
        )
        for symbol, interval in interval_hours.items()
        for payout_hour in (8, 8 + interval)
    ]
    rates = [
        rate(
            record_id,
            "a",
            "12:00",
            symbol,
            info=json.dumps({"decimals": 8, "span": 60 * interval}),
        )
        for record_id, (symbol, interval) in enumerate(interval_hours.items())
    ]
    expected = [("a", "span", 60, 5, 5, 1.0)]
    check("suggest_interval_overrides", expected, funding=funding, raw_rates=rates)


def make_log_rows(*events: str) -> list[tuple]:
    return [
        (n, f"2024-01-01 12:0{n}:00,000 INFO app :: {event}")
        for n, event in enumerate(events)
    ]


def test_fields_are_extracted_from_fallback_logs(check):
    log_rows = make_log_rows(
        "interval.fallback exchange=a symbol=S info={'gap': 1, 'deep': {'gap': 2}}",
        "interval.fallback exchange=a symbol=T info={'gap': 'x'}",
        "interval.fallback exchange=a symbol=T info={}",
        "collector.tick exchange=a info={'gap': 1}",
    )
    expected = [
        ("a", "gap", 2, 2, parse_utc_timestamp("12:01")),
        ("a", "deep", 1, 1, parse_utc_timestamp("12:00")),
    ]
    check(
        "harvest_fallback_logs",
        [*expected, ("a", "", 1, 1, parse_utc_timestamp("12:02"))],
        collector_logs=log_rows,
    )


def test_fetch_success_is_aggregated_per_day(check):
    log_rows = make_log_rows(
        "funding.fallback exchange=a symbols_attempted=10 symbols_ok=10",
        "funding.fallback exchange=a symbols_attempted=30 symbols_ok=20",
    )
    expected = [(date(2024, 1, 1), "a", 2, 40, 30, 0.75, 2 / 3)]
    check("logged_fetch_success", expected, collector_logs=log_rows)


def test_stale_series_distinguishes_delistings_from_venue_outages(check):
    last_seen = [("12:00", "a", "NOW"), ("11:55", "a", "EDGE"), ("11:54", "a", "GONE")]
    last_seen += [
        ("10:00", "b", "LAST"),
        ("09:55", "b", "NEAR"),
        ("09:54", "b", "GONE"),
    ]
    expected = [
        (
            "a",
            "GONE",
            parse_utc_timestamp("11:54"),
            parse_utc_timestamp("12:00"),
            "delisted",
            360.0,
        ),
        (
            "b",
            "LAST",
            parse_utc_timestamp("10:00"),
            parse_utc_timestamp("10:00"),
            "venue_silent",
            7200.0,
        ),
        (
            "b",
            "NEAR",
            parse_utc_timestamp("09:55"),
            parse_utc_timestamp("10:00"),
            "venue_silent",
            7500.0,
        ),
        (
            "b",
            "GONE",
            parse_utc_timestamp("09:54"),
            parse_utc_timestamp("10:00"),
            "delisted",
            7560.0,
        ),
    ]
    check(
        "stale_series",
        expected,
        funding=[make_apy_row(t, 0.1, v, s) for t, v, s in last_seen],
    )


def test_larger_max_age_includes_more_series(check):
    observations = [
        ("12:00", "a", "S"),
        ("11:55", "b", "S"),
        ("11:10", "a", "T"),
        ("12:30", "c", "S"),
    ]
    counts_by_max_age = {
        1: (1, 1, 0),
        3: (1, 1, 0),
        5: (2, 2, 1),
        15: (2, 2, 1),
        60: (3, 2, 1),
        720: (3, 2, 1),
    }
    expected = [
        (parse_utc_timestamp("12:00"), minutes, *counts)
        for minutes, counts in counts_by_max_age.items()
    ]
    check(
        "max_age_sweep",
        expected,
        funding=[make_apy_row(t, 0.1, v, s) for t, v, s in observations],
    )


def test_late_and_out_of_order_polls(check):
    times = [
        (1, "12:00:00", "12:05:01"),
        (2, "12:01:00", "12:01:45"),
        (3, "12:02:00", "12:02:46"),
    ]
    polls = [
        (
            n,
            "a",
            to_epoch_millis(poll_time),
            parse_utc_timestamp(arrival_time),
            None,
            None,
            None,
        )
        for n, poll_time, arrival_time in times
    ]
    check(
        "late_poll_audit",
        [("a", parse_utc_timestamp("12:00"), 3, 1, 2, 1, 1, 301.0)],
        polls=[*polls, polls[0]],
    )


def test_payout_spacing_audit_detects_interval_mismatch(check):
    funding = [
        make_payout_row(f"{hour - 1:02d}:00", f"{hour:02d}:00", 1e-4)
        for hour in (4, 8, 12, 20)
    ]
    funding.append(make_payout_row("00:00", "09:00", 1e-4))
    check("payout_spacing_audit", [("a", "S", 4, 4.0, 8, True, 2.0)], funding=funding)


def test_detects_mark_price_mismatch_across_venues(check):
    prices = {"10:00": (100, 102, 204), "11:00": (100, 100, 105), "12:00": (100, 900)}
    funding = [
        make_mark_price_row(t, v, p)
        for t, row in prices.items()
        for v, p in zip("abc", row, strict=False)
    ]
    check("mark_price_mismatches", [("c", "S", 2, 1, 1.05, 2.0)], funding=funding)


def test_pair_basis_estimates_include_configured_cost(check):
    funding = [
        make_mark_price_row("10:00", "a", 99),
        make_mark_price_row("10:30", "b", 101),
    ]
    funding += [
        make_mark_price_row("11:00", "a", 1),
        make_mark_price_row("11:59", "a", 100),
        make_mark_price_row("11:00", "b", 100),
    ]
    expected = [("a", "b", 2, 100.0, 180.0, 12.0), ("b", "a", 2, 100.0, 180.0, 5.0)]
    check(
        "pair_basis_estimates", expected, funding=funding, pair_costs=[("a", "b", 12.0)]
    )


def test_breakeven_replay_excludes_stale_legs(check):
    funding = [
        make_funding_row("12:00", "a", "S", 0.004),
        make_funding_row("12:00", "b", "S", 0.001, 4),
    ]
    funding += [
        make_funding_row("12:03", "a", "T", 0.0),
        make_funding_row("12:04", "b", "T", 0.005),
    ]
    funding.append(make_funding_row("12:10", "a", "S", 0.009))
    expected = [
        (parse_utc_timestamp("12:00"), "S", "a", "b", 0.001, 4, 2.5, 1),
        (parse_utc_timestamp("12:05"), "T", "b", "a", 0.005, 8, 0.5, 1),
        (parse_utc_timestamp("12:05"), "S", "a", "b", 0.001, 4, 2.5, 2),
    ]
    check("replay_breakeven", expected, funding=funding)


def test_anomaly_replay_requires_three_fresh_extreme_rows(check):
    apys = {"12:00": 0.5, "12:02": -2.0, "12:05": 1.0, "12:07:01": 3.0, "12:08": 0.4}
    funding = [
        make_apy_row(time, apy, volume_24h_usd=4e6 * abs(apy))
        for time, apy in apys.items()
    ]
    check(
        "replay_anomaly_candidates",
        [("a", "S", parse_utc_timestamp("12:05"), 1.0, 0.5, 2e6)],
        funding=funding,
    )


def test_settled_funding_uses_last_quote_before_payout(check):
    funding = [
        make_payout_row("07:00", "08:00", 0.009),
        make_payout_row("07:59", "08:00", 0.001),
    ]
    funding += [
        make_payout_row("15:00", "16:00", -0.003),
        make_payout_row("16:00", "23:00", 0.5),
    ]
    expected = [
        ("a", "S", parse_utc_timestamp("08:00"), 0.001, 60.0, 0.001),
        ("a", "S", parse_utc_timestamp("16:00"), -0.003, 3600.0, -0.002),
    ]
    check("settled_funding", expected, funding=funding)


def test_predictions_are_scored_against_next_settlement(check):
    funding = [
        make_payout_row("03:00", "04:00", 0.001, predicted_rate=0.002),
        make_payout_row("07:00", "08:00", 0.003, predicted_rate=0.001),
        make_payout_row("11:00", "12:00", -0.002, predicted_rate=0.5),
        make_payout_row("20:00", "21:00", 0.009),
        make_apy_row("22:00", 0.1),
    ]
    check("predicted_rate_accuracy", [("a", 2, 0.002, 0.0035, 0.5)], funding=funding)


def test_detects_anomaly_localized_to_one_venue(check):
    apys = {"10:00": (1.0, 0.25, 0.75), "11:00": (2.0, 2.0, 2.25), "12:00": (5.0, 0.0)}
    funding = [
        make_apy_row(t, a, v)
        for t, row in apys.items()
        for v, a in zip("abc", row, strict=False)
    ]
    check(
        "localized_anomalies",
        [("a", "S", parse_utc_timestamp("10:00"), 1.0, 2, 0.5, 0.5)],
        funding=funding,
    )


def test_spread_lifetime_ends_on_narrowing_or_missing_hour(check):
    apys = {"10:00": 0.5, "11:00": 1.5, "12:00": 0.25, "13:00": 1.0, "15:00": -1.0}
    funding = [
        make_apy_row(t, apy, v)
        for t, a in apys.items()
        for v, apy in (("a", a), ("b", 0.0))
    ]
    expected = [
        ("S", "a", "b", parse_utc_timestamp("10:00"), 2, 1.5, 1.0, True),
        ("S", "a", "b", parse_utc_timestamp("13:00"), 1, 1.0, 1.0, False),
        ("S", "b", "a", parse_utc_timestamp("15:00"), 1, 1.0, 1.0, False),
    ]
    check("spread_lifetimes", expected, funding=funding)


def test_leading_venue_ranks_above_follower(check):
    funding = [make_apy_row("09:00", 0.0, "a"), make_apy_row("10:00", 1.0, "a")]
    funding += [make_apy_row("11:00", 0.0, "b"), make_apy_row("12:00", 1.0, "b")]
    # The follower's score x solves x = 0.075 + 0.85 * (1 - x) / 2.
    expected = [("a", 1, 0, 37 / 57), ("b", 0, 1, 20 / 57)]
    check("venue_leadership_rank", expected, funding=funding)


def test_position_is_held_until_spread_reverses(check):
    funding = [make_payout_row("07:54", "08:00", 0.004, "a", mark_price=100.0)]
    funding += [make_payout_row("07:54", "08:00", 0.001, "b", mark_price=200.0)]
    funding += [
        make_funding_row("08:29", "a", "S", 0.009),
        make_funding_row("08:29", "c", "S", 0.0),
    ]
    funding += [make_funding_row("08:59", "a", "S", 0.0, mark_price=110.0)]
    funding += [
        make_funding_row("08:59", "b", "S", 0.002, mark_price=222.0),
        make_apy_row("09:02", 0.0, "a", "T"),
    ]
    expected = [
        (
            "S",
            parse_utc_timestamp("07:55"),
            parse_utc_timestamp("09:00"),
            "a",
            "b",
            False,
            0.003,
            0.01,
            0.0105,
        ),
        (
            "S",
            parse_utc_timestamp("09:00"),
            parse_utc_timestamp("09:02"),
            "b",
            "a",
            True,
            0.0,
            0.0,
            -0.0025,
        ),
    ]
    check("carry_position_backtest", expected, funding=funding)
