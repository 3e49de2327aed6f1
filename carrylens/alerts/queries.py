"""Alert queries over a directory of input tables, as of the latest tick with default settings."""

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from carrylens.alerts import delivery
from carrylens.alerts.outbox import OPTIONAL_ALERT_COLUMNS, Outbox
from carrylens.alerts.push import USER_KEY_ENV_VAR, PhonePush
from carrylens.config import Config
from carrylens.radar.current import breakeven_epochs
from carrylens.session import get_shared_dir, new_work_dir
from carrylens.sources.inputs import Inputs


def breakeven_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write outbox alerts for pairs that break even within three epochs, without sending them."""
    inputs = Inputs(spark, tables_dir)
    funding = inputs.read("funding")
    now = inputs.newest_tick()
    outbox = Outbox(spark, new_work_dir(spark, "outbox"))
    return outbox.post(breakeven_epochs(funding, now=now), now=now).drop(
        *OPTIONAL_ALERT_COLUMNS
    )


def deliver_alerts(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Send current alerts as push notifications if credentials are set, and return the outcomes.

    Receipts are stored in ``data_dir``. The default is a deterministic path under the shared
    directory, derived from ``tables_dir`` and the recipient, so reruns don't resend alerts.
    """
    route_key = f"{tables_dir}\n{os.environ.get(USER_KEY_ENV_VAR, '')}"
    default_dir = f"{get_shared_dir(spark)}/carrylens-deliveries/{sha256(route_key.encode()).hexdigest()}"
    receipts = delivery.Receipts(spark, Config(data_dir or default_dir).receipts_dir)
    alerts = breakeven_alerts(spark, tables_dir)
    outcomes = delivery.deliver_alerts(alerts, receipts, PhonePush.from_environment())
    return outcomes.drop("run_id", "attempted_at")
