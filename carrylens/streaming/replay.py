"""Replay recorded tables through a streaming job to rebuild its output or test a change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carrylens.operators.frames import union_by_name
from carrylens.sources.inputs import SCHEMAS, Inputs
from carrylens.streaming.job import StreamingJob, read_file_stream
from carrylens.streaming.watcher import HistoryWatcher

NUM_DELIVERIES = 2

# Spark never lists a file whose name starts with an underscore.
_NO_MATCH_GLOB = "_*"


def select_delivery_rows(
    df: DataFrame, delivery_index: int, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Select every ``num_deliveries``-th row of each Parquet file, from row ``delivery_index``.

    Each delivery covers the full time range and splits ticks, so all but the first are late data.
    """
    return df.where(col("_metadata.row_index") % num_deliveries == delivery_index)


def replay(
    job: StreamingJob,
    inputs: Inputs,
    *table_names: str,
    watcher: HistoryWatcher | None = None,
    num_deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Stream all rows of the named tables through a job, and return its result.

    The job stops after each delivery and resumes from its checkpoint for the next. Each delivery
    is a separate source over the table's files, and matches no files until it is due. If the job
    writes to a history, an optional ``watcher`` catches up after each delivery, and its result is
    returned instead.
    """
    for delivery_index in range(num_deliveries):
        job.catch_up(
            *[
                _get_delivered_rows(delivery_index, inputs, name, num_deliveries)
                for name in table_names
            ]
        )
        if watcher:
            watcher.catch_up()
    return (watcher or job).read()


def _get_delivered_rows(
    current_delivery: int, inputs: Inputs, table_name: str, num_deliveries: int
) -> DataFrame:
    def read_source(delivery_index: int) -> DataFrame:
        file_glob = "*" if delivery_index <= current_delivery else _NO_MATCH_GLOB
        return read_file_stream(
            inputs.spark,
            inputs.pattern(table_name),
            SCHEMAS[table_name],
            names=file_glob,
        )

    return union_by_name(
        select_delivery_rows(read_source(i), i, num_deliveries)
        for i in range(num_deliveries)
    )
