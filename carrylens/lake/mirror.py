"""Incrementally sync a read-only mirror of the history by copying only missing files."""

from datetime import date
from functools import partial

from carrylens.lake.verification import verify_copy
from carrylens.session import run_concurrently
from carrylens.sources.history import History

# Each mirror partition lists its source files in metadata that is committed with their rows.
_MIRRORED_METADATA_KEY = "mirrored"


def sync_mirror(source: History, mirror: History) -> dict[date, int]:
    """Sync the mirror and return the number of rows copied per day, omitting days with none.

    New files are detected by name, including late-arriving files in old partitions. A partition
    rewritten in the source by compaction or backfill is also overwritten in the mirror. Each
    partition is listed once, then verified and committed independently, so an interrupted sync
    resumes where it stopped. The source is never modified.
    """
    if not source.folder.exists():
        raise FileNotFoundError(f"there is no history at {source.folder.root}")
    mirror.finish_pending()
    days = sorted({*source.days(), *mirror.days()})
    row_counts = run_concurrently(
        source.spark, [partial(_sync_day, source, mirror, day) for day in days]
    )
    return {day: count for day, count in zip(days, row_counts, strict=True) if count}


def _sync_day(source: History, mirror: History, day: date) -> int:
    source_files = source.files(day)
    mirrored_files = mirror.notes(day, _MIRRORED_METADATA_KEY)
    is_append_only = bool(mirrored_files) and mirrored_files <= source_files.keys()
    files_to_copy = sorted(
        source_files.keys() - mirrored_files if is_append_only else source_files
    )
    if is_append_only and not files_to_copy:
        return 0
    source_df = source.read_files(source_files[name] for name in files_to_copy)
    return mirror.commit(
        source_df,
        replaces=None if is_append_only else mirror.read_for_update([day]),
        note=(_MIRRORED_METADATA_KEY, files_to_copy),
        inspect=partial(verify_copy, mirror, source_df),
    )
