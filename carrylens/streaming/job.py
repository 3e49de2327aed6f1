"""Shared base for streaming jobs: output paths, checkpoints, triggers and exactly-once batches."""

from abc import ABC, abstractmethod
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carrylens.config import Config
from carrylens.sources.folder import Folder
from carrylens.sources.table import Table

MAX_BYTES_PER_BATCH = 16 * 1024**3

# By default Spark silently skips files more than a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    *,
    names: str = "*",
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a directory as a file stream. A large backlog is split across micro-batches."""
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    return reader.load(
        path, pathGlobFilter=names, maxBytesPerTrigger=max_bytes_per_batch
    )


class StreamingJob(ABC):
    """A streaming job that maintains tables under ``<data_dir>/<name>``.

    ``logs`` lists the tables that gain files with every batch and therefore need compaction.
    """

    name: ClassVar[str]

    def __init__(self, spark: SparkSession, config: Config) -> None:
        self.spark = spark
        self.config = config
        self.logs: list[Table] = []

    def path(self, table_name: str) -> str:
        """Return the directory of one of the job's tables."""
        return self.config.path(f"{self.name}/{table_name}")

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, pass a single stream through."""
        (stream,) = streams
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch: str) -> None:
        """Update the tables with one micro-batch of the transformed stream.

        After a restart, an interrupted batch is replayed with the same ID. Committing to every
        table with that ID makes the retry idempotent: it performs only the remaining writes.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, *streams: DataFrame, until_caught_up: bool = False
    ) -> StreamingQuery:
        """Start or resume the job, at the configured trigger interval or until it has caught up."""
        checkpoint_dir = Folder(self.spark, self.path("checkpoint"))
        checkpoint_id = _get_checkpoint_id(checkpoint_dir)
        writer = (
            self.transform(*streams)
            .writeStream.option("checkpointLocation", checkpoint_dir.root)
            .foreachBatch(
                lambda df, batch_number: self.absorb(
                    df, f"{checkpoint_id}-{batch_number}"
                )
            )
        )
        if until_caught_up:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{self.config.poll_interval_s} seconds"
        ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Resume the job, process all data that has arrived since its last run, and stop."""
        self.start(*streams, until_caught_up=True).awaitTermination()


def is_first_batch(batch: str) -> bool:
    """Return whether this batch is the first since the job's checkpoint was created."""
    return batch.endswith("-0")


def _get_checkpoint_id(checkpoint_dir: Folder) -> str:
    """Get or create a unique ID that is stable for the lifetime of the checkpoint.

    Batch numbers restart at 0 with a new checkpoint; without this prefix, new batches would be
    mistaken for already committed ones.
    """
    if not checkpoint_dir.exists("lineage"):
        checkpoint_id = uuid4().hex
        checkpoint_dir.write_lines(f"lineage-{checkpoint_id}", [checkpoint_id])
        checkpoint_dir.move(f"lineage-{checkpoint_id}", "lineage")
    return checkpoint_dir.read_lines("lineage")[0]
