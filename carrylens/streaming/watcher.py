"""Track changes to a history table across appends, backfills and compactions."""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from carrylens.config import Config
from carrylens.functions.clock import DAY
from carrylens.schema import BIGINT, columns
from carrylens.sources.days import SLOT_DURATION, Span, compute_covering_spans
from carrylens.sources.guard import COMMITS_DIR
from carrylens.sources.history import History
from carrylens.streaming.job import StreamingJob, is_first_batch


def stream_changed_slots(history: History) -> DataFrame:
    """Stream the ``slot_start`` of every five-minute slot affected by a write to the history.

    Lists only the history's commit files, one small file per write, and never its data files.
    """
    # Use a glob so the path is accepted even before the first write creates the directory.
    commits_glob = history.folder.url(f"{{{COMMITS_DIR}}}")
    slots = history.spark.readStream.csv(commits_glob, columns(slot=BIGINT))
    return slots.select(
        timestamp_seconds(col("slot") * SLOT_DURATION.seconds).alias("slot_start")
    )


class HistoryWatcher(StreamingJob):
    """A streaming job that keeps results in sync with the configured history, which it only reads.

    A commit records the affected time ranges, not the row-level changes, and the watcher recomputes
    those ranges. Appends, overwrites and compactions are therefore handled the same way, and
    reprocessing a commit is idempotent. The first batch is a full refresh.
    """

    def __init__(self, spark: SparkSession, config: Config) -> None:
        super().__init__(spark, config)
        self.history = History(spark, config.history_dir)

    @abstractmethod
    def refresh(self, spans: Sequence[Span], batch: str | None) -> None:
        """Recompute the results from the history's rows in the given slot-aligned spans."""

    def start(
        self, *streams: DataFrame, until_caught_up: bool = False
    ) -> StreamingQuery:
        if not self.history.folder.exists(COMMITS_DIR):
            # A history written by another tool has no commit file to trigger the first batch.
            self._refresh_all(None)
        change_streams = streams or [stream_changed_slots(self.history)]
        return super().start(*change_streams, until_caught_up=until_caught_up)

    def absorb(self, batch_df: DataFrame, batch: str) -> None:
        if is_first_batch(batch):
            self._refresh_all(batch)
        elif spans := compute_covering_spans(batch_df, "slot_start"):
            self.refresh([span.widened(SLOT_DURATION) for span in spans], batch)

    def _refresh_all(self, batch: str | None) -> None:
        if days := self.history.days():
            first_day, last_day = (
                datetime.combine(day, time.min, UTC) for day in (days[0], days[-1])
            )
            self.refresh([Span(first_day, last_day).widened(DAY)], batch)
