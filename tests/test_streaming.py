"""Micro-batch tests for streaming jobs: late data, retractions and mid-batch crash recovery."""

import math
import os

import pyarrow.parquet as pq
import pytest

from carrylens.config import Config
from carrylens.ingest.feeds import canonicalize_feeds
from carrylens.lake.backfill import merge_backfill
from carrylens.lake.compaction import compact_closed_days
from carrylens.schema import FUNDING_SCHEMA
from carrylens.session import run_concurrently
from carrylens.sources.history import History
from carrylens.sources.inputs import FEED_TABLES, Inputs
from carrylens.statements import expand_subqueries, statement
from carrylens.streaming.boards import AnomalyWatch, LiveBoard
from carrylens.streaming.ingestion import FeedJoiner, PollCollector, FundingRecorder
from carrylens.streaming.job import read_file_stream
from carrylens.streaming.replay import select_delivery_rows
from carrylens.streaming.summaries import Summaries
from carrylens.streaming.venues import HealthReport, UptimeMonitor
from carrylens.streaming.windows import BreakevenAlerts, WindowAlerts, WindowSpreads
from tests.compare import query_duckdb, assert_same_rows
from tests.rows import (
    parse_utc_timestamp,
    read_data_files,
    create_funding_df,
    make_apy_row,
    stopping_at_move,
    values,
)

# (job class, last table written in a batch, SQL statement for the expected result)
STREAMING_JOB_CASES = [
    (LiveBoard, "/board/_pending", "stream_live_board"),
    (AnomalyWatch, "/candidates/_commits", "stream_anomaly_candidates"),
    (UptimeMonitor, "/sessions/year=", "stream_uptime_sessions"),
    (HealthReport, "/report/_superseded", "freshness_by_exchange"),
    (WindowSpreads, "/spreads/year=", "stream_window_spreads"),
    (BreakevenAlerts, "/outbox/_pending", "stream_breakeven_alerts"),
    (Summaries, "/daily/year=", "incremental_daily_summary"),
]


def feed(job, *rows: tuple) -> None:
    """Append funding rows, then resume the job and run it until they are processed."""
    job.history.append(create_funding_df(job.spark, *rows).coalesce(1))
    job.catch_up()


@pytest.mark.parametrize(
    ("kind", "tables", "last_table", "expected"),
    [
        (PollCollector, ["polls"], "/funding/", "stream_collect_polls"),
        (FeedJoiner, FEED_TABLES, "/joined/_pending", "stream_join_feeds"),
    ],
)
def test_ingestion_is_exactly_once_after_compaction_and_mid_batch_crash(
    spark, awkward_dir, tmp_path, kind, tables, last_table, expected
):
    inputs = Inputs(spark, awkward_dir)
    job = kind(spark, Config(str(tmp_path / "data"), inputs.enabled_venues()))

    def stage_delivery(delivery_index: int) -> list:
        streams = []
        for name in tables:
            delivery_df = select_delivery_rows(inputs.read(name), delivery_index)
            delivery_df.write.mode("append").parquet(f"{tmp_path}/landed_{name}")
            streams.append(
                read_file_stream(spark, f"{tmp_path}/landed_{name}", delivery_df.schema)
            )
        return streams

    job.catch_up(*stage_delivery(1))
    for log in job.logs:
        compact_closed_days(log)
    streams = stage_delivery(0)
    with stopping_at_move(1, into=last_table):
        job.catch_up(*streams)
    job.catch_up(*streams)
    assert_same_rows(job.read(), query_duckdb(statement(expected), awkward_dir))


@pytest.mark.parametrize(("kind", "last_table", "expected"), STREAMING_JOB_CASES)
def test_job_recovers_after_log_compaction_and_mid_batch_crash(
    spark, awkward_dir, tmp_path, kind, last_table, expected
):
    funding_df = Inputs(spark, awkward_dir).read("funding")
    job = kind(spark, Config(str(tmp_path)))
    job.history.append(select_delivery_rows(funding_df, 1))
    job.catch_up()
    for log in job.logs:
        compact_closed_days(log)
    job.history.append(select_delivery_rows(funding_df, 0))
    with stopping_at_move(1, into=last_table):
        job.catch_up()
    job.catch_up()
    expected_table = query_duckdb(statement(expected), awkward_dir)
    assert_same_rows(job.read().select(expected_table.column_names), expected_table)


def test_jobs_stay_consistent_across_appends_compactions_and_backfill(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    config = Config(str(tmp_path))
    history = History(spark, config.history_dir)
    jobs = {
        name: job_class(spark, config) for job_class, _, name in STREAMING_JOB_CASES
    }

    def catch_up() -> None:
        paths_before = sorted((tmp_path / "funding").rglob("*"))
        run_concurrently(spark, [job.catch_up for job in jobs.values()])
        assert sorted((tmp_path / "funding").rglob("*")) == paths_before

    def assert_results_match_sql(funding_sql: str) -> None:
        for name, job in jobs.items():
            sql = f"WITH funding AS MATERIALIZED ({funding_sql}) SELECT * FROM ${{{name}}}"
            expected_table = query_duckdb(expand_subqueries(sql), awkward_dir)
            assert_same_rows(
                job.read().select(expected_table.column_names), expected_table
            )

    for delivery_index in range(2):
        history.append(select_delivery_rows(inputs.read("funding"), delivery_index))
        assert compact_closed_days(history)
        catch_up()
    assert_results_match_sql("SELECT * FROM ${stored_rows}")

    merge_counts_df = merge_backfill(history, canonicalize_feeds(inputs.feeds()))
    assert sum(values(merge_counts_df, "keys_inserted")) > 0
    catch_up()
    assert_results_match_sql("SELECT * EXCLUDE (replaced) FROM ${backfilled_rows}")


def test_rows_replaced_by_backfill_are_retracted(spark, tmp_path):
    config = Config(str(tmp_path))
    board = LiveBoard(spark, config)
    health = HealthReport(spark, config)
    feed(board, *[make_apy_row("12:00", 9.0)] * 3)
    health.catch_up()
    merge_backfill(board.history, create_funding_df(spark, make_apy_row("12:00", 0.5)))
    board.catch_up()
    health.catch_up()
    assert values(board.read(), "apy_norm") == [0.5]
    assert values(health.read()) == [("a", 1, 1, parse_utc_timestamp("12:00"), 0, 0.5)]


def test_job_starts_from_externally_written_history(spark, tmp_path):
    partition_dir = tmp_path / "funding/year=2024/month=01/day=01"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        create_funding_df(spark, make_apy_row("12:00", 1.0)).toArrow(),
        partition_dir / "0001.parquet",
    )
    uptime = UptimeMonitor(spark, Config(str(tmp_path)))
    uptime.catch_up()
    assert values(uptime.read(), "rows_total") == [1]


@pytest.mark.parametrize(
    "kind", [LiveBoard, UptimeMonitor, WindowSpreads, BreakevenAlerts]
)
def test_single_row_batch_prunes_other_partitions_and_writes_only_changes(
    spark, tmp_path, kind
):
    job = kind(spark, Config(str(tmp_path)))
    times = [f"2024-01-0{day} {hour}:00" for day in (1, 2) for hour in (10, 11, 12)]
    feed(
        job,
        *[
            make_apy_row(time, 0.1, venue, f"S{n}")
            for time in times
            for venue in "ab"
            for n in range(9)
        ],
    )
    counts_before = [log.read().count() for log in job.logs]
    assert sum(counts_before) <= 24
    # Corrupt the older partition so that any read that scans it fails.
    (tmp_path / "funding" / min(read_data_files(tmp_path / "funding"))).write_bytes(
        b"not parquet"
    )

    feed(job, make_apy_row("2024-01-02 12:01", 3.0, "a", "S1"))
    assert all(
        log.read().count() <= n + 1
        for log, n in zip(job.logs, counts_before, strict=True)
    )


def test_window_alerts_use_configured_fees(spark, tmp_path):
    fees = (("a", 0.0), ("dear", 0.01))
    costs = (("a", "b", 20.0), ("b", "a", 0.0))
    alerts = WindowAlerts(
        spark, Config(str(tmp_path), venue_fees=fees, pair_costs=costs)
    )
    legs = [("a", "S", 2.19), ("b", "S", 0.0), ("dear", "T", 2.19), ("b", "T", 0.0)]
    feed(
        alerts,
        *[make_apy_row("12:01", apy, venue, symbol) for venue, symbol, apy in legs],
    )
    (alert,) = values(alerts.read())
    assert alert == (
        parse_utc_timestamp("12:00"),
        "S",
        "a",
        "b",
        *map(pytest.approx, (0.002, 0.003, 1.5)),
    )


def test_anomaly_start_and_stop_emit_change_records(spark, tmp_path):
    job = AnomalyWatch(spark, Config(str(tmp_path)))
    feed(
        job,
        *[
            make_apy_row(f"12:0{n}", 1.0, venue)
            for n in range(3)
            for venue in ("calms", "stalls")
        ],
    )
    feed(job, make_apy_row("12:03", 0.1, "calms"), make_apy_row("11:59", 0.1, "stalls"))
    feed(job, make_apy_row("12:05:00.000", math.nan, "clock"))
    assert values(job.read(), "exchange") == ["stalls"]
    feed(job, make_apy_row("12:05:00.001", math.nan, "clock"))

    assert job.read().isEmpty()
    assert sorted(values(job.changes.read(), "changed_at", "exchange", "change")) == [
        (parse_utc_timestamp("12:02"), "calms", "started"),
        (parse_utc_timestamp("12:02"), "stalls", "started"),
        (parse_utc_timestamp("12:03"), "calms", "stopped"),
        (parse_utc_timestamp("12:05:00.001"), "stalls", "stopped"),
    ]


def test_pair_alerts_once_per_day_unless_late_row_revises_alert(spark, tmp_path):
    def make_breach_rows(time: str) -> list[tuple]:
        return [make_apy_row(time, 3.0, "a"), make_apy_row(time, 0.0, "b")]

    alerts = BreakevenAlerts(spark, Config(str(tmp_path)))
    feed(alerts, *make_breach_rows("08:01"))
    feed(alerts, *make_breach_rows("15:00"), *make_breach_rows("2024-01-09 00:00"))
    assert alerts.outbox.changes().count() == 2
    feed(alerts, make_apy_row("08:04:59.999", 0.1, "a"))
    assert sorted(values(alerts.read(), "window_start")) == [
        parse_utc_timestamp("15:00"),
        parse_utc_timestamp("2024-01-09 00:00"),
    ]
    earliest_alert = min(values(alerts.alerts(), "alert_ts", "message"))
    assert earliest_alert == (
        parse_utc_timestamp("15:00"),
        "Go short on a and long on b.",
    )


def test_late_row_merges_two_sessions(spark, tmp_path):
    uptime = UptimeMonitor(spark, Config(str(tmp_path)))
    feed(
        uptime,
        make_apy_row("12:00", 0.1),
        make_apy_row("12:10", 0.1),
        make_apy_row("12:15:00.001", 0.1),
    )
    assert uptime.read().count() == 3
    feed(uptime, make_apy_row("12:05", math.nan))
    assert sorted(values(uptime.read(), "first_ts", "rows_total", "alive")) == [
        (parse_utc_timestamp("12:00"), 3, False),
        (parse_utc_timestamp("12:15:00.001"), 1, True),
    ]


def test_backlog_is_fully_processed_regardless_of_file_age(spark, tmp_path):
    recorder = FundingRecorder(spark, Config(str(tmp_path)))
    landing_dir = tmp_path / "landing"
    create_funding_df(spark, make_apy_row("12:00", 0.1)).write.parquet(str(landing_dir))
    recorder.catch_up(read_file_stream(spark, str(landing_dir), FUNDING_SCHEMA))
    for minute in (1, 2, 3):
        file = landing_dir / f"found-later-{minute}.parquet"
        pq.write_table(
            create_funding_df(spark, make_apy_row(f"12:0{minute}", 0.1)).toArrow(), file
        )
        os.utime(file, (parse_utc_timestamp("2020-01-01").timestamp(),) * 2)
    recorder.catch_up(
        read_file_stream(spark, str(landing_dir), FUNDING_SCHEMA, max_bytes_per_batch=1)
    )
    assert recorder.read().count() == 4


def test_running_job_processes_appends_without_double_counting_compacted_rows(
    spark, tmp_path
):
    config = Config(str(tmp_path), poll_interval_s=0.2)
    history = History(spark, config.history_dir)
    uptime = UptimeMonitor(spark, config)
    query = uptime.start()
    try:
        history.append(
            create_funding_df(
                spark, make_apy_row("23:58", 0.1), make_apy_row("23:59", 0.1)
            )
        )
        query.processAllAvailable()
        assert compact_closed_days(history)
        history.append(create_funding_df(spark, make_apy_row("2024-01-02 00:01", 0.1)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(uptime.read(), "rows_total") == [3]
