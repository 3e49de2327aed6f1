"""Tests for the per-symbol backtest that opens and closes positions in time order."""

from carrylens.research import positions
from carrylens.session import checkpointed, using_setting
from tests.compare import get_physical_plan
from tests.rows import parse_utc_timestamp, create_funding_df, make_apy_row, values


def test_single_replay_finds_alerts_and_exits_when_no_pair_is_profitable(
    spark, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        positions,
        "checkpointed",
        lambda df: plans.append(get_physical_plan(df)) or checkpointed(df),
    )
    apys_by_time = {
        "12:00": (3.0, 0.0),
        "12:10": (0.0,),
        "12:20": (1.0, 1.0),
        "12:30": (0.0, 3.0),
    }
    rows = [
        make_apy_row(time, apy, venue, symbol)
        for time, apys in apys_by_time.items()
        for venue, apy in zip("ab", apys, strict=False)
        for symbol in "ST"
    ]
    with using_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        positions_df = positions.carry_position_backtest(
            create_funding_df(spark, *rows), now=parse_utc_timestamp("12:40")
        )

    assert sorted(
        values(positions_df, "entry_ts", "exit_ts", "short_venue", "still_open")
    ) == [
        *[(parse_utc_timestamp("12:00"), parse_utc_timestamp("12:20"), "a", False)] * 2,
        *[(parse_utc_timestamp("12:30"), parse_utc_timestamp("12:40"), "b", True)] * 2,
    ]
    assert plans[0].count(") Generate") == 1


def test_backtest_uses_last_valid_price_regardless_of_age(spark):
    funding_df = create_funding_df(
        spark,
        make_apy_row("2023-09-01 03:00", 0.0, "a", mark_price=40.0),
        make_apy_row("2023-09-01 03:00", 0.0, "a", mark_price=50.0),
        make_apy_row("12:00", 3.0, "a", mark_price=0.0),
        make_apy_row("12:00", 0.0, "b", mark_price=10.0),
        make_apy_row("12:01", 3.0, "a", mark_price=100.0),
        make_apy_row("12:01", 0.0, "b", mark_price=30.0),
    )
    positions_df = positions.carry_position_backtest(
        funding_df, now=parse_utc_timestamp("23:00")
    )
    assert values(positions_df, "entry_ts", "price_drift") == [
        (parse_utc_timestamp("12:00"), 1.0)
    ]
