"""Tests for compacting day partitions that exceed the target file size."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from carrylens.lake.compaction import compact_closed_days
from carrylens.sources.history import History
from tests.rows import (
    parse_utc_timestamp,
    read_data_files,
    create_funding_df,
    make_apy_row,
    stopping_at_move,
    values,
)

DAY = date(2024, 1, 1)


@pytest.fixture
def large_day(spark, tmp_path) -> History:
    """Return a history with one day partition of 900 rows in six highly compressible files."""
    rows = [
        make_apy_row(parse_utc_timestamp("12:00") + timedelta(seconds=n), 1.0)
        for n in range(900)
    ]
    history = History(spark, tmp_path)
    history.append(create_funding_df(spark, *rows).repartition(6))
    return history


def test_compaction_splits_by_row_count_when_byte_size_is_small(large_day, tmp_path):
    assert compact_closed_days(large_day, target_file_rows=400) == [DAY]
    row_counts = [
        pq.read_metadata(tmp_path / file).num_rows for file in read_data_files(tmp_path)
    ]
    assert len(row_counts) == 3 and max(row_counts) <= 400 and sum(row_counts) == 900


def test_late_rows_are_merged_without_rewriting_full_files(spark, large_day, tmp_path):
    compact_closed_days(large_day, target_file_rows=400)
    full_files = read_data_files(tmp_path)
    for apy in (2.0, 3.0):
        large_day.append(create_funding_df(spark, make_apy_row("13:00", apy)))
        assert compact_closed_days(large_day, target_file_rows=400) == [DAY]
        assert (
            full_files.items() < read_data_files(tmp_path).items()
            and len(large_day.files(DAY)) == 4
        )
    assert compact_closed_days(large_day, target_file_rows=400) == []
    assert sorted(values(large_day.read(), "apy_norm")) == [1.0] * 900 + [2.0, 3.0]


@pytest.mark.parametrize("move", [2, 3, 5])
def test_interrupted_merge_of_late_rows_preserves_full_files(spark, large_day, move):
    compact_closed_days(large_day, target_file_rows=400)
    large_day.append(create_funding_df(spark, make_apy_row("13:00", 2.0)))
    with stopping_at_move(move):
        compact_closed_days(large_day, target_file_rows=400)
    assert sorted(values(large_day.read(), "apy_norm")) == [1.0] * 900 + [2.0]
    compact_closed_days(large_day, target_file_rows=400)
    assert sorted(values(large_day.read(), "apy_norm")) == [1.0] * 900 + [2.0]
    assert len(large_day.files(DAY)) == 4
