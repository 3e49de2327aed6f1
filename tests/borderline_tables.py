"""Hand-written input tables in which each test case falls exactly on a rule's threshold."""

from datetime import timedelta

from tests.rows import parse_utc_timestamp, make_funding_row, make_apy_row

NOW = parse_utc_timestamp("2024-01-03 00:00")
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

# An hourly rate that breaks even on the default round-trip cost in exactly three epochs.
THIRD_OF_THE_COST = 0.0025 / 3


def build_boundary_tables() -> dict[str, list[tuple]]:
    """Build the rows of every non-empty input table, keyed by table name."""
    existing_tick = (1, "a", round(NOW.timestamp() * 1000), "TWICE")
    return {
        "funding": [
            *_build_freshness_rows(),
            *_build_threshold_rows(),
            *_build_realized_carry_rows(),
            *_build_sample_size_rows(),
        ],
        # If this tick were stored a second time, TWICE would become a persistent anomaly.
        "raw_rates": [(*existing_tick, "TWICE", 0.003, *[None] * 6, '{"interval": 8}')],
        "raw_tickers": [(*existing_tick, 9e6)],
        "venues": [(venue, True, True, True, True) for venue in "ab"],
    }


def _build_freshness_rows() -> list[tuple]:
    stale_age = 5 * MINUTE + timedelta(milliseconds=1)
    return [
        make_apy_row(
            NOW - 5 * MINUTE, 0.1, "lagging", "JUST FRESH", volume_24h_usd=0.0
        ),
        make_apy_row(NOW - stale_age, 0.1, "lagging", "JUST STALE"),
        make_apy_row(NOW - 12 * HOUR, 0.1, "dead", "LAST"),
        make_apy_row(NOW - 12 * HOUR - 5 * MINUTE, 0.1, "dead", "ENDED WITH VENUE"),
        make_apy_row(NOW - 12 * HOUR - stale_age, 0.1, "dead", "DELISTED"),
    ]


def _build_threshold_rows() -> list[tuple]:
    min_liquidity = {"volume_24h_usd": 2e6, "open_interest_usd": 1e6}
    return [
        *[
            make_apy_row(NOW - age * MINUTE, 0.5, "a", "HALF", **min_liquidity)
            for age in (0, 1, 5)
        ],
        make_apy_row(NOW, 1.0, "b", "HALF"),
        *[make_apy_row(NOW - age * MINUTE, 3.0, "a", "TWICE") for age in (0, 1)],
        make_apy_row(NOW, -0.3, "b", "TWICE"),
        *[
            make_funding_row(NOW - age * MINUTE, "a", "THREE", THIRD_OF_THE_COST, 1)
            for age in range(3)
        ],
        make_funding_row(NOW, "b", "THREE", 0.0, 1),
    ]


def _build_realized_carry_rows() -> list[tuple]:
    """Build rows for an alert whose holding period ends now and whose payouts equal its cost."""
    timestamps = [NOW - age * HOUR for age in (3, 2, 1)]
    return [
        *[
            make_funding_row(
                t, "a", "EVEN", THIRD_OF_THE_COST, 1, next_funding_ts=t + HOUR
            )
            for t in timestamps
        ],
        make_funding_row(timestamps[0], "b", "EVEN", 0.0, 1),
    ]


def _build_sample_size_rows() -> list[tuple]:
    """Build series at or just below the minimum sample size for a fit, correlation or baseline."""

    def build_hourly_series(venue: str, num_hours: int, apy_fn) -> list[tuple]:
        return [
            make_apy_row(
                NOW - (40 - n) * HOUR,
                apy_fn(n),
                venue,
                "SHARED",
                mark_price=150.0 if n == num_hours - 1 else 100.0 + n % 2,
                index_price=100.0,
            )
            for n in range(num_hours)
        ]

    oscillating_rows = [
        row
        for hours in (3, 4, 12, 13, 20, 21)
        for row in build_hourly_series(
            f"for {hours} hours", hours, lambda n: n * n % 7 / 16
        )
    ]
    return (
        oscillating_rows
        + build_hourly_series("flat", 15, lambda n: 0.1)
        + build_hourly_series("steady climb", 15, lambda n: n / 64)
    )
