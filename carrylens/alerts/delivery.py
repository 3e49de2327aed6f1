"""Deliver alerts from the outbox and record a receipt for every attempt."""

import logging
import math
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from carrylens.alerts.outbox import ALERT_KEY
from carrylens.functions.clock import utc_day
from carrylens.operators.pairs import VENUE_PAIR
from carrylens.schema import BIGINT, STRING, TIMESTAMP, columns
from carrylens.session import checkpointed
from carrylens.sources.days import collect_distinct_days
from carrylens.sources.table import Table

log = logging.getLogger(__name__)

SENT = "sent"
FAILED = "failed"
SKIPPED = "skipped"
EXPIRED = "expired"

ALERTS_PER_CHUNK = 100

# An alert revised to a different venue pair is a new delivery, even with the same time and symbol.
_DELIVERY_KEY = [*ALERT_KEY, *VENUE_PAIR]

# Called with (title, message, priority); raises an exception if delivery fails.
type Sender = Callable[[str, str, int], None]

RECEIPTS_SCHEMA = columns(
    alert_ts=TIMESTAMP,
    symbol_canonical=STRING,
    short_venue=STRING,
    long_venue=STRING,
    title=STRING,
    status=STRING,
    detail=STRING,
    earlier_failures=BIGINT,
    run_id=STRING,
    attempted_at=TIMESTAMP,
)


class Receipts(Table):
    """Table that records the outcome of each alert delivery attempt."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, RECEIPTS_SCHEMA, day_of="alert_ts")


def deliver_alerts(
    alerts: DataFrame,
    receipts: Receipts,
    send: Sender | None,
    *,
    max_attempts: int = 3,
    connections: int = 2,
    alerts_per_chunk: int = ALERTS_PER_CHUNK,
    expire_before: datetime | None = None,
) -> DataFrame:
    """Make one delivery attempt for each pending alert and return this run's receipts.

    An alert stays pending, regardless of age, until it is sent or has failed ``max_attempts``
    times. If ``expire_before`` is set, older alerts are recorded as expired instead of sent. A
    failed send is recorded and does not abort the run. If ``send`` is None (e.g. credentials are
    missing), alerts are skipped and stay pending. ``connections`` caps the number of tasks that
    send concurrently, to respect the service's limits.

    Delivery is at-least-once. Receipts are committed roughly every ``alerts_per_chunk`` alerts,
    so an interrupted run or a lost task only resends messages from the in-flight chunk.
    """
    days = collect_distinct_days(alerts, utc_day("alert_ts"))
    prior_receipts = receipts.read_for_update(days)
    status = col("status")
    attempt_counts = prior_receipts.groupBy(*_DELIVERY_KEY).agg(
        count_if(status.isin(SENT, EXPIRED)).alias("settled"),
        count_if(status == FAILED).alias("earlier_failures"),
    )
    pending = checkpointed(
        alerts.groupBy(*_DELIVERY_KEY)
        .agg(F.max(struct("priority", "title", "message")).alias("wording"))
        .select(*_DELIVERY_KEY, "wording.*")
        .join(attempt_counts, _DELIVERY_KEY, "left")
        .fillna(0, ["settled", "earlier_failures"])
        .where((col("settled") == 0) & (col("earlier_failures") < max_attempts))
    )
    run_id = uuid4().hex

    def write_receipts(
        df: DataFrame, outcome: Column | str, detail: Column | str
    ) -> None:
        metadata = {"run_id": lit(run_id), "attempted_at": lit(datetime.now(UTC))}
        outcomes = df.withColumns(
            {"status": lit(outcome), "detail": lit(detail), **metadata}
        )
        receipts.commit(outcomes)

    if expire_before is not None:
        write_receipts(
            pending.where(col("alert_ts") < expire_before), EXPIRED, "too old to act on"
        )
        pending = pending.where(col("alert_ts") >= expire_before)
    if send is None:
        log.warning(
            "no credentials for the phone service, so alerts stay in the outbox"
        )
        write_receipts(pending, SKIPPED, "no credentials")
    else:
        for chunk in _split_into_chunks(pending, alerts_per_chunk):
            attempted = _send_alerts(
                chunk.repartition(connections, *_DELIVERY_KEY), send
            )
            write_receipts(
                attempted, when(isnull("detail"), SENT).otherwise(FAILED), col("detail")
            )
    return (
        receipts.read(days)
        .where(col("run_id") == run_id)
        .select(*RECEIPTS_SCHEMA.names)
    )


def _split_into_chunks(alerts: DataFrame, chunk_size: int) -> list[DataFrame]:
    """Split alerts into chunks of roughly ``chunk_size`` rows by hashing the delivery key."""
    count = math.ceil(alerts.count() / chunk_size)
    return [
        alerts.where(pmod(xxhash64(*_DELIVERY_KEY), count) == i) for i in range(count)
    ]


def _send_alerts(alerts: DataFrame, send: Sender) -> DataFrame:
    """Send each alert from the executors and add a ``detail`` column with the error, if any."""

    def try_send(alert: dict) -> str | None:
        try:
            send(alert["title"], alert["message"], alert["priority"])
        except Exception as error:
            return f"{type(error).__name__}: {error}"
        return None

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [try_send(alert) for alert in batch.to_pylist()]
            yield batch.append_column("detail", pa.array(errors, pa.string()))

    return alerts.mapInArrow(send_batches, columns(alerts.schema, detail=STRING))
