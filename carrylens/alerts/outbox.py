"""Build alerts for pairs that break even quickly and store them without duplicates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from carrylens.config import ALERT_MAX_EPOCHS
from carrylens.functions.clock import resolve_now
from carrylens.operators.frames import create_local_df, union_by_name
from carrylens.schema import BOOLEAN, DOUBLE, INT, STRING, TIMESTAMP, TINYINT, columns
from carrylens.sources.days import Span
from carrylens.sources.table import Table

NORMAL_PRIORITY = 0

_TITLE_TEMPLATE = "%s repays in %.1f epochs"
_MESSAGE_TEMPLATE = "Go short on %s and long on %s."

ALERT_KEY = ["alert_ts", "symbol_canonical"]

ALERTS_SCHEMA = columns(
    symbol_canonical=STRING,
    short_venue=STRING,
    long_venue=STRING,
    epoch_yield=DOUBLE,
    binding_interval_h=TINYINT,
    total_cost=DOUBLE,
    breakeven_epochs=DOUBLE,
    short_anomalous=BOOLEAN,
    long_anomalous=BOOLEAN,
    alert_ts=TIMESTAMP,
    priority=INT,
    title=STRING,
    message=STRING,
)

# Not every ranking provides these columns; missing ones are null in the resulting alerts.
OPTIONAL_ALERT_COLUMNS = ("total_cost", "short_anomalous", "long_anomalous")


def build_alerts(pairs: DataFrame, alert_ts: Column) -> DataFrame:
    """Add the ``alert_ts``, ``priority``, ``title`` and ``message`` columns to each pair."""
    return pairs.withColumns(
        {
            "alert_ts": alert_ts,
            "priority": lit(NORMAL_PRIORITY),
            "title": format_string(
                _TITLE_TEMPLATE, "symbol_canonical", "breakeven_epochs"
            ),
            "message": format_string(_MESSAGE_TEMPLATE, "short_venue", "long_venue"),
        }
    )


class Outbox(Table):
    """Table of alerts, one per timestamp and symbol. Delivery is handled separately."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, ALERTS_SCHEMA, day_of="alert_ts")

    def post(
        self,
        ranked_pairs: DataFrame,
        *,
        now: datetime | None = None,
        max_epochs: float = ALERT_MAX_EPOCHS,
    ) -> DataFrame:
        """Write an alert for each ranked pair that breaks even within ``max_epochs``.

        Symbols that already have an alert at ``now`` are skipped, so reruns are idempotent.
        Returns all alerts with that timestamp.
        """
        alert_ts = resolve_now(now)
        alert_ts = alert_ts.replace(microsecond=alert_ts.microsecond // 1000 * 1000)
        eligible_pairs = ranked_pairs.where(col("breakeven_epochs") <= max_epochs)
        alerts = build_alerts(eligible_pairs, lit(alert_ts))
        conformed_alerts = union_by_name(
            [create_local_df(self.spark, [], ALERTS_SCHEMA), alerts]
        )

        self.finish_pending()
        spans = [Span(alert_ts, alert_ts)]
        self.commit(
            conformed_alerts.join(self.read_spans(spans), ALERT_KEY, "left_anti")
        )
        return self.read_spans(spans).select(*ALERTS_SCHEMA.names)
