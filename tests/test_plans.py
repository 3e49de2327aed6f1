"""Tests for end-to-end jobs, their configuration and idempotent reruns."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from carrylens.alerts.outbox import Outbox
from carrylens.catalog import QUERIES
from carrylens.config import AnomalyRule, Config
from carrylens.operators.frames import create_local_df
from carrylens.plans.collect import (
    collect_polls,
    summarize_interval_sources,
    poll_report,
    quarantine,
)
from carrylens.plans.cycle import run_cycle
from carrylens.plans.dashboard import build_dashboard
from carrylens.plans.dataset import write_anomaly_dataset
from carrylens.plans.report import summarize_reports_by_venue, write_reports
from carrylens.schema import POLLS_SCHEMA
from carrylens.session import get_shared_dir
from carrylens.sources.history import History
from carrylens.sources.inputs import Inputs
from carrylens.statements import statement
from tests.compare import query_duckdb, assert_same_rows
from tests.rows import (
    parse_utc_timestamp,
    read_data_files,
    create_funding_df,
    make_apy_row,
    stopping_at_move,
    values,
)


def test_example_config_matches_defaults():
    example_config = Config.from_toml(
        Path(__file__).parents[1] / "carrylens.example.toml"
    )
    assert example_config == Config(example_config.data_dir, example_config.venues)


def test_config_loads_fees_pair_costs_and_overrides(tmp_path):
    example_toml = (Path(__file__).parents[1] / "carrylens.example.toml").read_text()
    (tmp_path / "all.toml").write_text(
        example_toml.replace("# first", "first").replace("# sec", "sec")
    )
    config = Config.from_toml(tmp_path / "all.toml")
    assert config.venue_fees == (("first_venue", 0.0002),)
    assert config.pair_costs == (("first_venue", "second_venue", 12.0),)
    assert config.interval_overrides == (("second_venue", "settleMinutes", 60),)


@pytest.mark.parametrize("max_age_min", [0, 721])
def test_config_rejects_out_of_range_max_age(max_age_min):
    with pytest.raises(ValueError, match="from 1 to 720"):
        Config("anywhere", max_age_min=max_age_min)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_interrupted_collection_resumes_with_same_batch_name(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    config = Config(str(tmp_path), inputs.enabled_venues())
    with stopping_at_move(5):
        collect_polls(inputs.read("polls"), config, batch="monday")
    collect_polls(inputs.read("polls"), config, batch="monday")

    report_df = poll_report(spark, config).read().drop("year", "month", "day")
    assert_same_rows(
        report_df, query_duckdb(statement("collector_poll_report"), awkward_dir)
    )
    assert History(spark, config.history_dir).read().count() == sum(
        values(report_df, "rows_written")
    )
    assert quarantine(spark, config).read().count() == sum(values(report_df, "faults"))


def test_cycle_rerun_does_not_duplicate_rows_or_alerts(spark, sample_dir, tmp_path):
    inputs = Inputs(spark, sample_dir)
    config = Config(str(tmp_path), inputs.enabled_venues())
    History(spark, config.history_dir).append(inputs.read("funding"))
    cycle_args = (
        inputs.feeds(),
        inputs.read("venue_fees"),
        inputs.read("pair_costs"),
        config,
    )

    with stopping_at_move(2):
        run_cycle(*cycle_args)
    run_cycle(*cycle_args)
    files_before_rerun = [
        read_data_files(tmp_path / table) for table in ("funding", "outbox")
    ]
    run_cycle(*cycle_args)

    assert [
        read_data_files(tmp_path / table) for table in ("funding", "outbox")
    ] == files_before_rerun
    expected = query_duckdb(statement("feeds_to_alerts"), sample_dir)
    assert_same_rows(
        Outbox(spark, config.outbox_dir).read().select(expected.column_names), expected
    )


def test_reports_start_empty_and_reflect_history_and_config(spark, tmp_path):
    config = Config(
        str(tmp_path), ("a", "idle"), max_age_min=60, anomaly=AnomalyRule(persistence=1)
    )
    assert all(report_df.isEmpty() for report_df in write_reports(spark, config))

    funding_df = create_funding_df(
        spark, make_apy_row("11:30", 2.7375, "a"), make_apy_row("12:00", 0.0, "b")
    )
    History(spark, config.history_dir).append(funding_df)
    write_reports(spark, config)
    assert sorted(
        values(summarize_reports_by_venue(write_reports(spark, config), config.venues))
    ) == [
        ("a", 1, 30, 1, 1, 0, pytest.approx(1)),
        ("b", 1, 0, 0, 0, 1, pytest.approx(1)),
        ("idle", 0, None, 0, 0, 0, None),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_collect_with_overrides_matches_reference_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    sources_df = QUERIES["collect_with_overrides"](spark, tables_dir).drop(
        "last_fallback_info"
    )
    assert_same_rows(
        sources_df, query_duckdb(statement("series_interval_sources"), tables_dir)
    )


def test_collector_applies_overrides_and_retains_fallback_payloads(spark, tmp_path):
    # Synthetic payloads: an explicit interval, an override, and two with no valid interval.
    payloads = {
        "A": {"interval": 2, "min": 60},
        "B": {"min": "240"},
        "C": {"min": 180},
        "D": "text",
    }
    rates = {
        symbol: {"symbol": symbol, "fundingRate": 1, "info": info}
        for symbol, info in payloads.items()
    }
    polls_df = create_local_df(
        spark,
        [(7, "a", 0, parse_utc_timestamp("12:00"), json.dumps(rates), None, None)],
        POLLS_SCHEMA,
    )
    config = Config(str(tmp_path), ("a",), interval_overrides=(("a", "min", 60),))
    collect_polls(polls_df, config)

    assert sorted(
        values(
            summarize_interval_sources(spark, config).drop(
                "exchange", "last_fallback_ts"
            )
        )
    ) == [
        ("A", 1, 0, 0, 4380.0, None, None),
        ("B", 1, 1, 0, 2190.0, None, None),
        ("C", 1, 0, 1, 1095.0, 7, '{"min":180}'),
        ("D", 1, 0, 1, 1095.0, 7, None),
    ]
    assert values(poll_report(spark, config).read(), "rows_written", "fallbacks") == [
        (4, 2)
    ]


def test_dashboard_supports_missing_history_and_symbol_filter(
    spark, sample_dir, tmp_path
):
    inputs = Inputs(spark, sample_dir)
    config = Config(str(tmp_path), inputs.enabled_venues())
    spreads = values(build_dashboard(inputs.feeds(), config).spreads)
    assert {spread[4:] for spread in spreads} == {(0, 0, None, False, False)}
    assert not (tmp_path / "funding").exists()

    symbol, short_venue, long_venue = spreads[0][:3]
    quotes = [
        ("10:00", 0.7, short_venue),
        ("10:30", 0.1, long_venue),
        ("11:00", 0.1, long_venue),
        ("09:00", 9.0, long_venue),
    ]
    quotes += [(f"11:0{minute}", 0.5, short_venue) for minute in range(3)]
    History(spark, config.history_dir).append(
        create_funding_df(spark, *[make_apy_row(*quote, symbol) for quote in quotes])
    )
    dashboard = build_dashboard(inputs.feeds(), config, symbol=symbol)
    assert values(dashboard.spreads) == [
        (*spreads[0][:4], 2, 1, pytest.approx(0.5), True, False)
    ]
    assert dashboard.history.count() == 7


def test_dataset_has_one_row_per_episode_with_wave_basis_and_payouts(spark, tmp_path):
    def make_priced_row(time: str, apy: float, mark_price: float) -> tuple:
        return make_apy_row(
            time,
            apy,
            "b",
            mark_price=mark_price,
            index_price=100,
            next_funding_ts=parse_utc_timestamp("08:00"),
        )

    rows = [make_apy_row("07:00", 1.0, "a"), make_apy_row("07:45", 1.0, "a")]
    rows += [
        make_priced_row("07:30", 2.0, 101.0),
        make_priced_row("07:59", 1.6, 103.0),
        make_priced_row("09:00", 0.4, 150.0),
    ]
    config = Config(str(tmp_path))
    History(spark, config.history_dir).append(create_funding_df(spark, *rows))
    write_anomaly_dataset(spark, config)
    first, second = sorted(
        values(write_anomaly_dataset(spark, config).drop("symbol_canonical"))
    )
    assert first == (
        "a",
        parse_utc_timestamp("07:00"),
        parse_utc_timestamp("07:45"),
        1.0,
        2700.0,
        True,
        "a",
        0.0,
        None,
        0,
        None,
    )
    assert second[:8] == (
        "b",
        parse_utc_timestamp("07:30"),
        parse_utc_timestamp("07:59"),
        2.0,
        5400.0,
        False,
        "a",
        1800.0,
    )
    assert second[8:] == pytest.approx((200.0, 1, 0.75))
