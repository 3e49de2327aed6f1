"""Plain Parquet tables. Spark appends directly; only replays and rewrites go through ``guard``."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from posixpath import basename, dirname, join
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, collect_set, count, raise_error
from pyspark.sql.types import StructType

from carrylens.functions.clock import utc_day
from carrylens.operators.frames import create_local_df
from carrylens.schema import DATE, TIMESTAMP, columns, enforce_schema
from carrylens.session import run_concurrently, millisecond_parquet, using_setting
from carrylens.sources.days import (
    DAY_PARTITION_GLOB,
    DAY_PARTITION_SCHEMA,
    Span,
    day_folder,
    day_partition_columns,
    get_days_in_spans,
    folder_day,
    get_slot_index,
    get_day_slots,
    is_within_spans,
)
from carrylens.sources.folder import Folder, get_path_suffix
from carrylens.sources.guard import COMMITS_DIR, TableChange, TableGuard

# Price and liquidity columns have high cardinality, so dictionary encoding only slows writes.
_PARQUET_OPTIONS = {"compression": "zstd"} | {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("mark_price", "index_price", "open_interest_usd", "volume_24h_usd")
}

# A task that writes at most this many day partitions uses concurrent writers instead of sorting.
_CONCURRENT_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "20")

# Each write needs a unique attempt ID, or it would also commit the leftovers of a killed write.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


class Table:
    """A directory of zstd Parquet files, optionally partitioned by the UTC day of ``day_of``.

    Processes that append concurrently must pass batch IDs, and only one at a time may overwrite a
    given partition. ``best_order`` is the read-optimized sort order used by compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        day_of: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.schema = schema
        self.day_of = day_of
        self.best_order: tuple[str, ...] = (day_of,) if day_of else ()
        self._guard = TableGuard(self.folder)

    def days(self) -> list[date]:
        """Return the partition dates, including those of pending commits, oldest first."""
        pending_partitions = [
            partition
            for change in self._guard.pending().values()
            for partition in change.parts
        ]
        return sorted(
            set(
                map(
                    folder_day,
                    self.folder.find(DAY_PARTITION_GLOB) + pending_partitions,
                )
            )
        )

    def files(self, day: date) -> dict[str, str]:
        """Map file name to path for a day's data files, without opening them."""
        return self._guard.files(day_folder(day), self._guard.pending())

    def notes(self, day: date, name: str) -> set[str]:
        """Return the lines of a day's ``name`` sidecar files, written since its last overwrite."""
        sidecar_paths = self.folder.find(f"{day_folder(day)}/_{name}-*")
        return {line for path in sidecar_paths for line in self.folder.read_lines(path)}

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given days without listing other partitions.

        A partitioned table adds ``year``, ``month`` and ``day``. A missing directory reads as empty.
        """
        pending = self._guard.pending()
        if pending and self.day_of and days is None:
            days = self.days()
        partitions = [""] if days is None else list(map(day_folder, days))
        pending_partitions = [
            p
            for p in partitions
            if any(p in change.parts for change in pending.values())
        ]
        stable_partitions = [
            p
            for p in partitions
            if p not in pending_partitions and self.folder.exists(p)
        ]

        resolved_files = [
            file
            for p in pending_partitions
            for file in self._guard.files(p, pending).values()
        ]
        if not stable_partitions:
            return self.read_files(resolved_files)
        schema = (
            columns(self.schema, DAY_PARTITION_SCHEMA) if self.day_of else self.schema
        )
        reader = self.spark.read.schema(schema).option("basePath", self.folder.root)
        df = reader.parquet(*map(self.folder.url, stable_partitions))
        return df.unionByName(self.read_files(resolved_files)) if resolved_files else df

    def read_spans(self, spans: Sequence[Span]) -> DataFrame:
        """Read the rows whose ``day_of`` timestamp falls within any of the spans."""
        return self.read(get_days_in_spans(spans)).where(
            is_within_spans(self.day_of, spans)
        )

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read the given data files."""
        if urls := list(map(self.folder.url, paths)):
            df = self.spark.read.schema(self.schema).parquet(*urls)
        else:
            df = create_local_df(self.spark, [], self.schema)
        return (
            df.withColumns(day_partition_columns(self.row_day())) if self.day_of else df
        )

    def read_for_update(self, days: Iterable[date] | None = None) -> DataFrame:
        """Like ``read``, for read-modify-write jobs. Interrupted commits are completed first.

        Files are listed explicitly, so Spark can't reuse a stale cache of the directory.
        """
        self.finish_pending()
        partition_glob = DAY_PARTITION_GLOB if self.day_of else ""
        partitions = [partition_glob] if days is None else map(day_folder, days)
        listings = (
            self.folder.find(join(partition, "*.parquet")) for partition in partitions
        )
        return self.read_files(file for listing in listings for file in listing)

    def has_committed(self, batch: str) -> bool:
        """Return whether a batch with this ID has been committed."""
        self.finish_pending()
        return self.folder.exists(f"{COMMITS_DIR}/{batch}")

    def append(self, rows: DataFrame, *, batch: str | None = None) -> int:
        """Append rows without deduplicating, and return the number written.

        Existing files are not modified. With a ``batch`` ID, the write goes through ``commit``.
        """
        if batch is not None:
            return self.commit(rows, batch=batch)
        with self._guard.lock:
            row_count, slots = self._write(rows, self.folder.root)
        if row_count:
            self._guard.issue_receipt(uuid4().hex, slots)
        return row_count

    def commit(
        self,
        rows: DataFrame,
        *,
        batch: str | None = None,
        replaces: DataFrame | None = None,
        note: tuple[str, Iterable[str] | None] | None = None,
        still_noted: Sequence[str] = (),
        inspect: Callable[[DataFrame], object] | None = None,
    ) -> int:
        """Write rows to the table atomically, and return the number written.

        batch
            A batch ID of letters, digits and ``-_.``. Each ID is committed at most once.
        replaces
            A DataFrame from ``read_for_update``. Exactly its input files are replaced.
        note
            Name and lines of a sidecar file to write in each partition. If the lines are None,
            the names of the partition's new files are used.
        still_noted
            Earlier sidecar lines to carry over, since replacing files drops a partition's sidecars.
        inspect
            A validation callback run on the staged rows before the commit. It may raise to abort.
        """
        batch = batch or uuid4().hex
        if not batch[0].isalnum() or not all(c.isalnum() or c in "-_." for c in batch):
            raise ValueError(f"{batch!r} cannot name a batch")
        if self.has_committed(batch):
            return 0

        with self.folder.scratch("_staging/") as staging_dir:
            staging_table = Table(
                self.spark,
                self.folder.url(f"{staging_dir}/rows"),
                self.schema,
                self.day_of,
            )
            row_count, slots = self._write(rows, staging_table.folder.root)
            if inspect:
                inspect(staging_table.read())
            replaced_files = {} if replaces is None else self._files_behind(replaces)
            if not row_count and not replaced_files:
                return 0
            slots += [
                slot
                for p in replaced_files
                if p
                for slot in get_day_slots(folder_day(p))
            ]
            for partition in (
                staging_table.folder.find(DAY_PARTITION_GLOB) if self.day_of else [""]
            ):
                replaced_files.setdefault(partition, [])
                if note:
                    new_lines = (
                        staging_table._guard.files(partition, {})
                        if note[1] is None
                        else note[1]
                    )
                    all_lines = [*still_noted, *new_lines]
                    staging_table.folder.write_lines(
                        join(partition, f"_{note[0]}-{batch}"), all_lines
                    )
            self._guard.commit(staging_dir, batch, TableChange(replaced_files, slots))
        return row_count

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with the given rows."""
        if self.folder.exists():
            self.commit(rows, replaces=self.read_for_update())
        else:
            self.append(rows)

    def finish_pending(self) -> None:
        """Complete any commits left pending by an interrupted writer."""
        self._guard.finish()

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows, by day if partitioned, into few files; Spark splits skewed partitions."""
        if not self.day_of:
            return rows.hint("rebalance")
        return (
            rows.withColumn("_day", self.row_day())
            .hint("rebalance", "_day")
            .drop("_day")
        )

    def row_day(self) -> Column:
        """Return an expression for each row's partition date."""
        event_time = coalesce(
            self.day_of, raise_error(f"{self.day_of} must not be null")
        )
        return (
            event_time
            if self.schema[self.day_of].dataType == DATE
            else utc_day(event_time)
        )

    def _write(self, rows: DataFrame, url: str) -> tuple[int, list[int]]:
        """Append rows to a directory, and return the row count and the affected time slots."""
        spark = rows.sparkSession
        observation = Observation()
        metrics = [count("*").alias("count")]
        if self.day_of and self.schema[self.day_of].dataType == TIMESTAMP:
            metrics.append(collect_set(get_slot_index(self.day_of)).alias("slots"))
        partition_cols = (
            day_partition_columns(self.row_day(), padded=True) if self.day_of else {}
        )
        output_df = (
            enforce_schema(rows, self.schema)
            .observe(observation, *metrics)
            .withColumns(partition_cols)
        )
        options = _PARQUET_OPTIONS | {_ATTEMPT_OPTION: uuid4().int % 2**31}
        with millisecond_parquet(spark), using_setting(
            spark, *_CONCURRENT_WRITERS_SETTING
        ):
            output_df.write.options(**options).parquet(
                url, "append", list(partition_cols)
            )
        write_stats = observation.get
        return write_stats["count"], list(write_stats.get("slots", ()))

    def _files_behind(self, rows: DataFrame) -> dict[str, list[str]]:
        files_by_partition: dict[str, list[str]] = {}
        for url in rows.inputFiles():
            file = get_path_suffix(
                unquote(url), len(DAY_PARTITION_SCHEMA) + 1 if self.day_of else 1
            )
            files_by_partition.setdefault(dirname(file), []).append(basename(file))
        for partition, file_names in files_by_partition.items():
            if not self._guard.files(partition, self._guard.pending()).keys() >= set(
                file_names
            ):
                raise OSError(
                    f"{self.folder.url(partition)} was replaced by another job meanwhile"
                )
        return files_by_partition


def save(rows: DataFrame, root: str) -> DataFrame:
    """Overwrite an unpartitioned table with the given rows and read it back."""
    table = Table(rows.sparkSession, root, rows.schema)
    table.replace(rows)
    return table.read()


def save_all(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Save tables concurrently, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(save, df, f"{output_dir}/{name}") for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))
