"""Compact closed day partitions from one small file per tick into a few sorted files."""

import math
from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql.functions import col

from carrylens.functions.clock import resolve_now
from carrylens.lake.verification import verify_copy
from carrylens.session import run_concurrently
from carrylens.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Each file is sorted by one task, whose memory use scales with row count regardless of compression.
TARGET_FILE_ROWS = 1_500_000

# Partition metadata lists the compacted files so that late-arriving files can be detected.
_COMPACTED_METADATA_KEY = "compacted"

# Sorted files that reach this fraction of the target size are not worth rewriting.
_MIN_FILL_RATIO = 1 / 3


def compact_closed_days(
    table: Table,
    *,
    now: datetime | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
    target_file_rows: int = TARGET_FILE_ROWS,
) -> list[date]:
    """Compact day partitions before the date of ``now`` as needed, and return the days compacted.

    New files replace the old ones only after their row counts and checksums match. A file that
    arrives during compaction is left in place for the next run. Late-arriving files are merged
    only with the partition's undersized sorted files, so the cost scales with the late data
    rather than the whole partition.
    """
    table.finish_pending()
    current_day = resolve_now(now).date()
    days_to_compact = [
        day
        for day in table.days()
        if day < current_day and _has_uncompacted_files(table, day)
    ]
    size_targets = (target_file_bytes, target_file_rows)
    run_concurrently(
        table.spark,
        [
            partial(_compact_partition, table, day, *size_targets)
            for day in days_to_compact
        ],
    )
    return days_to_compact


def _has_uncompacted_files(table: Table, day: date) -> bool:
    return not table.files(day).keys() <= table.notes(day, _COMPACTED_METADATA_KEY)


def _compute_fill_ratios(
    table: Table, paths: Mapping[str, str], target_bytes: int, target_rows: int
) -> dict[str, float]:
    """Map each file name to its fraction of ``target_bytes`` or ``target_rows``, whichever is larger."""
    grouped_by_file = table.read_files(paths.values()).groupBy(
        "_metadata.file_name", "_metadata.file_size"
    )
    file_stats = grouped_by_file.count().collect()
    return {
        name: max(num_bytes / target_bytes, num_rows / target_rows)
        for name, num_bytes, num_rows in file_stats
    }


def _compact_partition(
    table: Table, day: date, target_file_bytes: int, target_file_rows: int
) -> None:
    """Range-partition a day evenly by the table's sort order so that readers can skip most files.

    The row index in the source file breaks ties, which avoids skew even with many exact duplicates.
    """
    table.finish_pending()
    paths = table.files(day)
    fill_ratios = _compute_fill_ratios(
        table, paths, target_file_bytes, target_file_rows
    )
    retained_files = {
        name
        for name in table.notes(day, _COMPACTED_METADATA_KEY)
        if fill_ratios.get(name, 0) >= _MIN_FILL_RATIO
    }
    input_files = sorted(paths.keys() - retained_files)
    num_output_files = max(
        1,
        min(
            math.ceil(sum(fill_ratios.get(name, 0) for name in input_files)),
            len(input_files),
        ),
    )

    existing_df = table.read_files(paths[name] for name in input_files)
    indexed_df = existing_df.withColumn("_position", col("_metadata.row_index"))
    repartitioned_df = indexed_df.repartitionByRange(
        num_output_files, *table.best_order, "_position"
    )
    table.commit(
        repartitioned_df.sortWithinPartitions(*table.best_order),
        replaces=existing_df,
        note=(_COMPACTED_METADATA_KEY, None),
        still_noted=sorted(retained_files),
        inspect=partial(verify_copy, table, existing_df),
    )
