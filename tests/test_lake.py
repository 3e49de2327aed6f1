"""Tests for lake maintenance jobs: output files, preservation of unaffected data, and reruns."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from carrylens.lake import cleaning
from carrylens.lake.backfill import merge_backfill
from carrylens.lake.compaction import compact_closed_days
from carrylens.lake.mirror import sync_mirror
from carrylens.lake.summaries import DailySummary, SymbolSketches
from carrylens.lake.verification import CopyMismatchError
from carrylens.operators.frames import create_local_df
from carrylens.operators.series import nullify_non_finite
from carrylens.schema import (
    FUNDING_SCHEMA,
    STRING,
    TINYINT,
    VENUES_SCHEMA,
    SchemaMismatchError,
    columns,
)
from carrylens.sources.folder import Folder
from carrylens.sources.history import History
from carrylens.sources.inputs import read_funding
from carrylens.sources.table import Table
from carrylens.statements import statement
from carrylens.streaming.replay import select_delivery_rows
from tests.compare import query_duckdb, assert_same_rows
from tests.rows import (
    parse_utc_timestamp,
    read_data_files,
    create_funding_df,
    make_funding_row,
    make_apy_row,
    stopping_at_move,
    values,
)

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def read_funding_history(spark, root):
    return History(spark, root).read().select(FUNDING_SCHEMA.names)


@pytest.fixture
def funding(spark, awkward_dir):
    return read_funding(spark, awkward_dir)


@pytest.fixture
def two_days(spark, tmp_path):
    """Return a history in ``source`` with two rows, each written twice, across four files."""
    history = History(spark, tmp_path / "source")
    for _ in range(2):
        history.append(
            create_funding_df(
                spark, make_apy_row("12:00", 1.0), make_apy_row("2024-01-02 12:00", 2.0)
            )
        )
    return history


@pytest.fixture
def lossy_writes(monkeypatch):
    """Simulate data loss by truncating every table write to one row."""
    original_write = Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df, *args: original_write(table, df.limit(1), *args),
    )


def test_compaction_sorts_closed_partitions_and_skips_open_partition(
    spark, funding, tmp_path
):
    history = History(spark, tmp_path)
    history.append(funding.repartition(5))
    *closed_days, open_day = history.days()
    files_before = read_data_files(tmp_path)

    now = history.newest_tick()
    assert (
        compact_closed_days(history, now=now, target_file_bytes=30_000) == closed_days
    )
    assert_same_rows(read_funding_history(spark, tmp_path), funding)
    assert (
        1
        < max(len(history.files(day)) for day in closed_days)
        < len(history.files(open_day))
        == 5
    )
    for file, content in read_data_files(tmp_path).items():
        if f"day={open_day.day:02d}" in file:
            assert content == files_before[file]
        else:
            sort_keys = pq.ParquetFile(tmp_path / file).read(
                ["exchange", "symbol_canonical", "ts_utc"]
            )
            assert sort_keys == sort_keys.sort_by(
                [(name, "ascending") for name in sort_keys.column_names]
            )


def test_compaction_reprocesses_only_partitions_with_late_files(spark, two_days):
    now = parse_utc_timestamp("2024-02-01")
    assert compact_closed_days(two_days, now=now) == [FIRST, SECOND]
    assert compact_closed_days(two_days, now=now) == []
    two_days.append(create_funding_df(spark, make_apy_row("13:00", 3.0)))
    assert compact_closed_days(two_days, now=now) == [FIRST]


@pytest.mark.parametrize("move", range(1, 6))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, two_days, tmp_path, move
):
    mirror = History(spark, tmp_path / "mirror")
    with stopping_at_move(move):
        compact_closed_days(two_days, now=parse_utc_timestamp("2024-01-02"))
    paths_after_crash = sorted((tmp_path / "source").rglob("*"))
    sync_mirror(two_days, mirror)
    for history in (two_days, mirror):
        assert sorted(values(history.read(), "apy_norm")) == [1.0, 1.0, 2.0, 2.0]
    assert sorted((tmp_path / "source").rglob("*")) == paths_after_crash

    compact_closed_days(two_days, now=parse_utc_timestamp("2024-01-02"))
    sync_mirror(two_days, mirror)
    for history in (two_days, mirror):
        assert sorted(values(history.read(), "apy_norm")) == [1.0, 1.0, 2.0, 2.0]
    assert len(two_days.files(FIRST)) == 1


def test_copy_mismatch_aborts_compaction_and_sync(
    spark, two_days, lossy_writes, tmp_path
):
    files_before = read_data_files(tmp_path / "source")
    with pytest.raises(CopyMismatchError, match="2024-01-01"):
        compact_closed_days(two_days, now=parse_utc_timestamp("2024-01-02"))
    with pytest.raises(CopyMismatchError):
        sync_mirror(two_days, History(spark, tmp_path / "mirror"))
    assert read_data_files(tmp_path / "source") == files_before
    assert read_data_files(tmp_path / "mirror") == {}


def test_sync_copies_only_new_files_even_in_old_partitions(spark, two_days, tmp_path):
    mirror = History(spark, tmp_path / "mirror")
    assert sync_mirror(two_days, mirror) == {FIRST: 2, SECOND: 2}
    two_days.append(create_funding_df(spark, make_apy_row("12:00", 1.0)))
    source_paths = sorted((tmp_path / "source").rglob("*"))
    assert sync_mirror(two_days, mirror) == {FIRST: 1}
    assert sync_mirror(two_days, mirror) == {}
    assert sorted((tmp_path / "source").rglob("*")) == source_paths
    assert_same_rows(mirror.read(), two_days.read())


def test_sync_after_compaction_does_not_duplicate_rows(spark, two_days, tmp_path):
    mirror = History(spark, tmp_path / "mirror")
    sync_mirror(two_days, mirror)
    compact_closed_days(two_days, now=parse_utc_timestamp("2024-01-02"))
    assert sync_mirror(two_days, mirror) == {FIRST: 2}
    assert sync_mirror(two_days, mirror) == {}
    assert_same_rows(mirror.read(), two_days.read())


@pytest.mark.parametrize("move", [1, 3, 5])
def test_interrupted_sync_resumes(spark, two_days, tmp_path, move):
    mirror = History(spark, tmp_path / "mirror")
    with stopping_at_move(move):
        sync_mirror(two_days, mirror)
    sync_mirror(two_days, mirror)
    assert_same_rows(mirror.read(), two_days.read())


@pytest.mark.parametrize("move", range(1, 6))
def test_interrupted_sync_replaces_partition_atomically(
    spark, two_days, tmp_path, move
):
    mirror = History(spark, tmp_path / "mirror")
    sync_mirror(two_days, mirror)
    merge_backfill(two_days, create_funding_df(spark, make_apy_row("12:00", 7.0)))
    with stopping_at_move(move):
        sync_mirror(two_days, mirror)
    assert values(mirror.read([FIRST]), "apy_norm") == (
        [1.0, 1.0] if move == 1 else [7.0]
    )
    sync_mirror(two_days, mirror)
    assert sorted(values(mirror.read(), "apy_norm")) == [2.0, 2.0, 7.0]


def test_sync_reads_each_manifest_once(spark, two_days, tmp_path, monkeypatch):
    mirror = History(spark, tmp_path / "mirror")
    original_read_lines = Folder.read_lines
    read_paths = []
    sync_mirror(two_days, mirror)
    two_days.append(create_funding_df(spark, make_apy_row("13:00", 3.0)))
    monkeypatch.setattr(
        Folder,
        "read_lines",
        lambda *args: read_paths.append(args[1]) or original_read_lines(*args),
    )
    sync_mirror(two_days, mirror)
    manifest_paths = [path for path in read_paths if "_mirrored" in path]
    assert len(manifest_paths) == len(set(manifest_paths)) == 2


def test_sync_raises_on_missing_source_instead_of_emptying_mirror(
    spark, two_days, tmp_path
):
    with pytest.raises(FileNotFoundError):
        sync_mirror(History(spark, tmp_path / "typo"), two_days)


def test_backfill_upserts_by_key_and_preserves_other_partitions(
    spark, two_days, tmp_path
):
    two_days.append(
        create_funding_df(spark, *[make_apy_row("2024-01-02 09:00", 9.0)] * 2)
    )
    first_day_files = {
        file for file in read_data_files(tmp_path / "source") if "day=01" in file
    }
    backfill_df = create_funding_df(
        spark,
        make_apy_row("2024-01-02 12:00", 3.0),
        make_apy_row("2024-01-02 12:00", 4.0),
        make_apy_row("2024-01-03 00:00", 5.0),
    )
    with stopping_at_move(3):
        merge_backfill(two_days, backfill_df)
    counts_df = merge_backfill(two_days, backfill_df)

    assert values(counts_df, "keys_inserted", "keys_replaced") == [(0, 1), (0, 1)]
    assert sorted(values(two_days.read(), "apy_norm")) == [1.0, 1.0, 4.0, 5.0, 9.0, 9.0]
    assert first_day_files < set(read_data_files(tmp_path / "source"))


def test_backfill_of_many_non_contiguous_days_preserves_partitions_between(
    spark, two_days, tmp_path
):
    second_day_files = {
        file for file in read_data_files(tmp_path / "source") if "day=02" in file
    }
    alternate_day_rows = [
        make_apy_row(parse_utc_timestamp("06:00") + timedelta(days=n), 3.0)
        for n in range(0, 120, 2)
    ]
    merge_backfill(two_days, create_funding_df(spark, *alternate_day_rows))
    assert second_day_files < set(read_data_files(tmp_path / "source"))
    assert two_days.read().count() == 64


def test_deduplicated_and_dropped_rows_reconcile_with_input(spark, funding, tmp_path):
    report_df = cleaning.dedupe_history(funding, str(tmp_path))
    deduped_df = read_funding_history(spark, tmp_path / "kept")
    dropped_df = read_funding_history(spark, tmp_path / "dropped")
    assert_same_rows(deduped_df.union(dropped_df), nullify_non_finite(funding))
    assert dropped_df.count() == sum(
        copies - 1 for copies in values(report_df, "copies")
    )
    assert cleaning.dedupe_history(deduped_df, str(tmp_path / "again")).isEmpty()


def test_invalid_rows_are_quarantined_with_all_violated_rules(spark, tmp_path):
    funding_df = create_funding_df(
        spark,
        make_funding_row(
            "12:00",
            "a",
            "fine",
            1e-4,
            next_funding_ts=parse_utc_timestamp("20:00"),
            volume_24h_usd=0.0,
        ),
        make_funding_row("12:00", "a", "interval", 1e-4, funding_interval_h=0),
        make_funding_row("12:00", "a", "apy", 1e-4, apy_norm=0.2),
        make_funding_row(
            "12:00", "z", "many", 1e-4, mark_price=0.0, volume_24h_usd=float("-inf")
        ),
    )
    venues_df = create_local_df(spark, [("a", False, None, None, None)], VENUES_SCHEMA)
    for _ in range(2):
        cleaning.validate_history(funding_df, venues_df, str(tmp_path))

    assert values(
        read_funding_history(spark, tmp_path / "clean"), "symbol_canonical"
    ) == ["fine"]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sorted(values(quarantined_df, "symbol_canonical", "broken_rules")) == [
        ("apy", ["apy_mismatch"]),
        ("interval", ["bad_interval"]),
        ("many", ["non_finite", "bad_price", "unknown_venue"]),
    ]
    with pytest.raises(SchemaMismatchError):
        cleaning.validate_history(
            funding_df.withColumn("apy_norm", lit("0.5")), venues_df, str(tmp_path)
        )


def test_restatement_updates_only_default_interval_rows_and_is_idempotent(
    spark, tmp_path
):
    unchanged_rows = [
        make_funding_row("11:00", "a", "S", 1e-4, 4),
        make_funding_row("12:00", "b", "S", 1e-4),
    ]
    funding_df = create_funding_df(
        spark, *unchanged_rows, *[make_funding_row("12:00", "a", "S", 1e-4)] * 2
    )
    schema = columns(exchange=STRING, symbol_canonical=STRING, interval_h=TINYINT)
    intervals_df = create_local_df(spark, [("a", "S", 1), ("b", "S", 8)], schema)

    report_df = cleaning.restate_intervals(
        funding_df, intervals_df, History(spark, tmp_path / "once")
    )
    restated_df = read_funding_history(spark, tmp_path / "once")
    assert values(report_df, "exchange", "rows_restated") == [("a", 2)]
    assert_same_rows(
        restated_df,
        create_funding_df(
            spark, *unchanged_rows, *[make_funding_row("12:00", "a", "S", 1e-4, 1)] * 2
        ),
    )
    assert cleaning.restate_intervals(
        restated_df, intervals_df, History(spark, tmp_path / "twice")
    ).isEmpty()


def test_daily_summary_merge_is_order_independent_and_idempotent(
    spark, funding, awkward_dir, tmp_path
):
    summary = DailySummary(spark, tmp_path)
    batches = [select_delivery_rows(funding, batch_id, 3) for batch_id in range(3)]
    summary.merge(batches[2], batch="2")
    with stopping_at_move(4):
        summary.merge(batches[0], batch="0")
    for batch_id in (0, 2, 1):
        summary.merge(batches[batch_id], batch=str(batch_id))
    assert_same_rows(
        summary.read(),
        query_duckdb(statement("incremental_daily_summary"), awkward_dir),
    )


def test_merged_sketches_estimate_distinct_symbols_within_five_percent(spark, tmp_path):
    def create_symbols_df(start: int, end: int, day: str):
        return spark.range(start, end).select(
            lit("a").alias("exchange"),
            lit(parse_utc_timestamp(day)).alias("ts_utc"),
            F.hex("id").alias("symbol_canonical"),
        )

    sketches = SymbolSketches(spark, tmp_path)
    sketches.merge(
        create_symbols_df(100_000, 300_000, "2024-01-02").union(
            create_symbols_df(0, 90_000, "2024-01-01")
        )
    )
    sketches.merge(create_symbols_df(50_000, 150_000, "2024-01-01"))
    daily_counts = values(
        sketches.read().orderBy("utc_day").drop("exchange", "utc_day")
    )
    assert [row[0] for row in daily_counts] == [190_000, 200_000]
    assert daily_counts[0][1:] == pytest.approx((150_000, 150_000), rel=0.05)
    assert daily_counts[1][1:] == pytest.approx((200_000, 300_000), rel=0.05)
    assert max(map(len, values(sketches.table.read(), "symbols"))) < 17_000


def test_read_lines_returns_empty_when_file_is_moved_concurrently(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write_lines("change", ["line"])
    original_fs = folder._fs

    class ConcurrentMoveFileSystem:
        def exists(self, path):
            return original_fs.exists(path)

        def open(self, path):
            Folder(spark, tmp_path).move("change", "finished")
            return original_fs.open(path)

    folder._fs = ConcurrentMoveFileSystem()
    assert folder.read_lines("change") == []
