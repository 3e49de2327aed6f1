"""Tests for table storage layout and for commits that recover from a crash at any point."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from carrylens.operators.frames import create_local_df
from carrylens.schema import (
    DOUBLE,
    FUNDING_SCHEMA,
    STRING,
    TIMESTAMP,
    SchemaMismatchError,
    columns,
)
from carrylens.session import cached, run_concurrently
from carrylens.sources.days import Span, compute_covering_spans, is_within_spans
from carrylens.sources.folder import Folder
from carrylens.sources.history import History
from carrylens.sources.inputs import read_funding
from carrylens.sources.revised import VersionedTable
from carrylens.sources.table import Table, save
from tests.compare import assert_same_rows
from tests.rows import (
    parse_utc_timestamp,
    read_data_files,
    create_funding_df,
    make_apy_row,
    stopping_at_move,
    values,
)

MIDNIGHT_BOUNDARY_ROWS = [
    make_apy_row("2031-02-06 23:59:59.999", 1.0),
    make_apy_row("2031-02-07 00:00:00", 2.0),
]


def test_append_and_read_round_trip(spark, awkward_dir, tmp_path):
    funding_df = read_funding(spark, awkward_dir)
    history = History(spark, tmp_path / "with space")
    assert history.append(funding_df) == funding_df.count()
    assert_same_rows(history.read().select(FUNDING_SCHEMA.names), funding_df)


def test_files_use_zstd_utc_millis_and_zero_padded_partitions(spark, tmp_path):
    original_timestamp_type = spark.conf.get("spark.sql.parquet.outputTimestampType")
    History(spark, tmp_path).append(create_funding_df(spark, *MIDNIGHT_BOUNDARY_ROWS))

    files = list(read_data_files(tmp_path))
    partition_dirs = [file.rpartition("/")[0] for file in files]
    assert partition_dirs == ["year=2031/month=02/day=06", "year=2031/month=02/day=07"]
    parquet_file = pq.ParquetFile(tmp_path / files[0])
    assert parquet_file.schema_arrow.names == FUNDING_SCHEMA.names
    assert (
        str(parquet_file.schema_arrow.field("ts_utc").type) == "timestamp[ms, tz=UTC]"
    )
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert (
        spark.conf.get("spark.sql.parquet.outputTimestampType")
        == original_timestamp_type
    )


def test_externally_written_history_supports_read_and_append(spark, tmp_path):
    existing_df, new_df = (
        create_funding_df(spark, row) for row in MIDNIGHT_BOUNDARY_ROWS
    )
    partition_dir = tmp_path / "year=2031/month=02/day=06"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        existing_df.toArrow(), partition_dir / "0001.parquet", coerce_timestamps="ms"
    )

    history = History(spark, tmp_path)
    history.append(new_df)
    assert_same_rows(
        history.read().select(FUNDING_SCHEMA.names), existing_df.union(new_df)
    )


def test_replace_supersedes_old_files_when_read_is_cached(spark, tmp_path):
    history = History(spark, tmp_path)
    history.append(create_funding_df(spark, *MIDNIGHT_BOUNDARY_ROWS))
    with cached(history.read(), eager=True):
        history.replace(create_funding_df(spark, make_apy_row("12:00", 3.0)))
    assert values(history.read(), "apy_norm") == [3.0]


def test_append_preserves_duplicates_and_existing_files(spark, tmp_path):
    history = History(spark, tmp_path)
    df = create_funding_df(spark, *MIDNIGHT_BOUNDARY_ROWS)
    history.append(df)
    initial_files = read_data_files(tmp_path)
    assert history.append(create_funding_df(spark)) == 0
    assert read_data_files(tmp_path) == initial_files
    assert history.append(df) == 2
    assert initial_files.items() < read_data_files(tmp_path).items()
    assert history.read().count() == 4


def test_supports_concurrent_appends(spark, tmp_path):
    df = create_funding_df(spark, *MIDNIGHT_BOUNDARY_ROWS)
    run_concurrently(spark, [lambda: History(spark, tmp_path).append(df)] * 6)
    assert History(spark, tmp_path).read().count() == 12
    timestamp_units = {
        pq.read_schema(tmp_path / file).field("ts_utc").type.unit
        for file in read_data_files(tmp_path)
    }
    assert timestamp_units == {"ms"}


def test_append_ignores_temporary_files_from_killed_write(spark, tmp_path):
    orphaned_df, new_df = (
        create_funding_df(spark, row) for row in MIDNIGHT_BOUNDARY_ROWS
    )
    task_output_dir = tmp_path / "_temporary/0/task_1/year=2031/month=02/day=06"
    task_output_dir.mkdir(parents=True)
    pq.write_table(orphaned_df.toArrow(), task_output_dir / "part-0.parquet")
    History(spark, tmp_path).append(new_df)
    assert values(History(spark, tmp_path).read(), "apy_norm") == [2.0]


def test_named_batch_append_is_idempotent(spark, tmp_path):
    history = History(spark, tmp_path)
    df = create_funding_df(spark, *MIDNIGHT_BOUNDARY_ROWS)
    assert [history.append(df, batch=name) for name in ("b-1", "b-1", "b-2")] == [
        2,
        0,
        2,
    ]
    with pytest.raises(ValueError, match="cannot name a batch"):
        history.append(df, batch="../elsewhere")


def test_append_rejects_schema_violations(spark, tmp_path):
    history = History(spark, tmp_path)
    df = create_funding_df(spark, *MIDNIGHT_BOUNDARY_ROWS)
    with pytest.raises(SchemaMismatchError, match="apy_norm is missing"):
        history.append(df.drop("apy_norm"))
    with pytest.raises(
        SchemaMismatchError, match="funding_interval_h is int, not tinyint"
    ):
        history.append(df.withColumn("funding_interval_h", lit(8)))
    with pytest.raises(Exception, match="ts_utc must not be null"):
        history.append(df.withColumn("ts_utc", col("next_funding_ts")))
    assert history.read().isEmpty()


@pytest.mark.parametrize("folder", ["", "missing"])
def test_empty_or_missing_directory_reads_as_empty_table(spark, tmp_path, folder):
    history = History(spark, tmp_path / folder)
    assert history.newest_tick() is None
    assert history.read().isEmpty() and history.recent().isEmpty()
    assert history.read().columns == [*FUNDING_SCHEMA.names, "year", "month", "day"]


def test_recent_prunes_older_partitions(spark, tmp_path):
    history = History(spark, tmp_path)
    times = [
        "2024-12-30 23:00",
        "2024-12-31 11:59",
        "2024-12-31 12:00",
        "2025-01-01 00:00",
    ]
    history.append(
        create_funding_df(spark, *[make_apy_row(time, 1.0) for time in times])
    )
    # Corrupt the oldest partition so that any read that scans it fails.
    (tmp_path / min(read_data_files(tmp_path))).write_bytes(b"not parquet")

    recent_df = history.recent(history.newest_tick(), 720)
    assert sorted(values(recent_df, "year", "month", "day")) == [
        (2024, 12, 31),
        (2025, 1, 1),
    ]


@pytest.mark.parametrize("move", range(1, 8))
def test_interrupted_rewrite_is_atomic_and_safe_to_retry(spark, tmp_path, move):
    history = History(spark, tmp_path)
    history.append(create_funding_df(spark, *MIDNIGHT_BOUNDARY_ROWS))
    old_files = read_data_files(tmp_path)

    def increment_apy():
        stored_df = history.read_for_update()
        updated_df = stored_df.withColumn("apy_norm", col("apy_norm") + 10)
        history.commit(updated_df, batch="add-ten", replaces=stored_df)

    with stopping_at_move(move):
        increment_apy()
    visible_rows = sorted(values(history.read(), "day", "apy_norm"))
    assert visible_rows == (
        [(6, 1.0), (7, 2.0)] if move == 1 else [(6, 11.0), (7, 12.0)]
    )
    increment_apy()
    assert sorted(values(history.read(), "apy_norm")) == [11.0, 12.0]
    assert read_data_files(tmp_path / "_superseded" / "add-ten") == old_files


@pytest.mark.parametrize("move", range(1, 6))
def test_interrupted_save_is_atomic(spark, tmp_path, move):
    save(spark.range(0, 2, 1, 2), f"{tmp_path}/numbers")
    with stopping_at_move(move):
        save(spark.range(5, 7, 1, 2), f"{tmp_path}/numbers")
    table = Table(spark, tmp_path / "numbers", spark.range(0).schema)
    assert sorted(values(table.read(), "id")) == ([0, 1] if move == 1 else [5, 6])


@pytest.mark.parametrize("move", range(2, 7))
def test_rewrite_preserves_concurrently_appended_file(spark, tmp_path, move):
    history = History(spark, tmp_path)
    history.append(create_funding_df(spark, make_apy_row("12:00", 1.0)))
    stored_df = history.read_for_update()
    history.append(create_funding_df(spark, make_apy_row("13:00", 2.0)))
    with stopping_at_move(move):
        history.commit(
            create_funding_df(spark, make_apy_row("12:00", 3.0)), replaces=stored_df
        )
    assert sorted(values(history.read(), "apy_norm")) == [2.0, 3.0]
    history.finish_pending()
    assert sorted(values(spark.read.parquet(str(tmp_path)), "apy_norm")) == [2.0, 3.0]


def test_rename_count_is_independent_of_file_count(spark, tmp_path, monkeypatch):
    original_move, moved_paths = Folder.move, []
    monkeypatch.setattr(
        Folder,
        "move",
        lambda *args: moved_paths.append(args[1]) or original_move(*args),
    )
    df = create_funding_df(
        spark, *[make_apy_row(f"12:{n}", 1.0) for n in range(10, 30)]
    ).repartition(10)
    history = History(spark, tmp_path / "history")
    history.append(df)
    history.append(df)
    history.replace(df)
    save(df, f"{tmp_path}/saved")
    assert len(read_data_files(tmp_path / "history")) > 1
    assert not [path for path in moved_paths if path.endswith(".parquet")]


def test_spans_cover_batch_and_exclude_long_gaps(spark):
    times = [
        parse_utc_timestamp("00:10"),
        parse_utc_timestamp("00:14"),
        parse_utc_timestamp("00:18"),
        parse_utc_timestamp("2024-01-05 08:00"),
    ]
    spans = compute_covering_spans(
        create_funding_df(spark, *[make_apy_row(time, 1.0) for time in times]), "ts_utc"
    )
    assert spans == [Span(times[0], times[2]), Span(times[3], times[3])]
    assert spans[1].days() == [date(2024, 1, 5)]

    sparse_df = create_funding_df(
        spark,
        *[make_apy_row(times[0] + timedelta(hours=n * n), 1.0) for n in range(80)],
    )
    spans = compute_covering_spans(sparse_df, "ts_utc")
    assert len(spans) < 50
    assert sparse_df.where(is_within_spans("ts_utc", spans)).count() == 80


def test_versioned_table_logs_only_changed_rows(spark, tmp_path):
    schema = columns(ts=TIMESTAMP, name=STRING, value=DOUBLE)
    table = VersionedTable(spark, tmp_path, schema, ["ts", "name"], "ts")
    noon_ts = parse_utc_timestamp("12:00")
    later_ts = parse_utc_timestamp("15:00")

    def write_revision(ts, **values_by_name):
        rows = [(ts, *entry) for entry in values_by_name.items()]
        table.revise([Span(ts, ts)], create_local_df(spark, rows, schema))

    write_revision(later_ts, elsewhere=0.0)
    write_revision(noon_ts, same=None, changed=1.0, dropped=1.0, back=1.0)
    write_revision(noon_ts, same=None, changed=2.0)
    write_revision(noon_ts, same=None, changed=2.0, back=1.0)

    current_values = dict(values(table.read(), "name", "value"))
    assert current_values == {
        "elsewhere": 0.0,
        "same": None,
        "changed": 2.0,
        "back": 1.0,
    }
    change_counts = dict(values(table.changes().groupBy("name").count()))
    assert change_counts == {
        "elsewhere": 1,
        "same": 1,
        "changed": 2,
        "dropped": 2,
        "back": 3,
    }
