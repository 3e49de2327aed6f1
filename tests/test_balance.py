"""Data skew tests: shuffles stay balanced when one series or duplicated row dominates the input.

The queries run in a subprocess, whose Spark event log provides per-task shuffle read metrics.
"""

import json
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from carrylens.catalog import QUERIES
from carrylens.session import build_session

ROWS_PER_GROUP = 90_000

CHECKED_QUERIES = (
    "anomaly_candidates",
    "anomaly_threshold_sweep",
    "anomaly_waves",
    "alert_realized_carry",
    "basis_anomalies",
    "freshness_by_exchange",
    "frozen_quotes",
    "half_life_survival",
    "hourly_apy_bars",
    "interval_periods",
    "post_payout_reversion",
    "single_tick_spikes",
    "stream_uptime_sessions",
    "symbol_history",
    "venue_outages",
)


def create_skewed_funding_df(spark: SparkSession) -> DataFrame:
    """Generate ten days of data in equal thirds: a hot series, duplicates of one row, normal rows."""
    return spark.sql(f"""
        SELECT ts_utc, exchange, symbol_canonical, apy_norm / 1095 AS funding_rate,
               8Y AS funding_interval_h, 0D AS predicted_rate,
               date_trunc('hour', ts_utc) + INTERVAL 1 HOUR AS next_funding_ts,
               100 + apy_norm AS mark_price, 100D AS index_price, 5e6 AS open_interest_usd,
               9e6 AS volume_24h_usd, apy_norm
        FROM (SELECT timestamp_millis(1704067200000 + n * 3200) AS ts_utc,
                     if(id % 3 = 2, concat('v', id % 7), 'v0') AS exchange,
                     if(id % 3 = 2, concat('S', id % 11), 'HOT') AS symbol_canonical,
                     round(sin(n / 40), 2) AS apy_norm
              FROM (SELECT id, if(id % 3 = 1, {3 * ROWS_PER_GROUP}, id) AS n
                    FROM range(0, {3 * ROWS_PER_GROUP}, 1, 16)))""")


def run_queries(work_dir: str) -> None:
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": f"{work_dir}/events",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    spark = build_session("local[8]", spark_conf)
    create_skewed_funding_df(spark).write.parquet(f"{work_dir}/funding.parquet")
    spark.sql("SELECT 'v0' AS exchange, true AS enabled").write.parquet(
        f"{work_dir}/venues.parquet"
    )
    for name in CHECKED_QUERIES:
        spark.sparkContext.setLocalProperty("query", name)
        QUERIES[name](spark, work_dir).write.format("noop").mode("append").save()
    spark.stop()


@pytest.fixture(scope="module")
def largest_reads(tmp_path_factory) -> dict[str, int]:
    """Return the maximum number of shuffle records read by a single task, for each query."""
    work_dir = tmp_path_factory.mktemp("skewed")
    (work_dir / "events").mkdir()
    command = [sys.executable, "-m", __name__, str(work_dir)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=900)

    query_by_stage = {}
    max_records_read = defaultdict(int)
    with next((work_dir / "events").glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                query_by_stage[event["Stage Info"]["Stage ID"]] = event[
                    "Properties"
                ].get("query")
            elif event["Event"] == "SparkListenerTaskEnd":
                query = query_by_stage[event["Stage ID"]]
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                max_records_read[query] = max(max_records_read[query], records_read)
    return max_records_read


@pytest.mark.parametrize("name", CHECKED_QUERIES)
def test_task_shuffle_read_is_below_half_of_hot_key_rows(largest_reads, name):
    assert 0 < largest_reads[name] < ROWS_PER_GROUP / 2


if __name__ == "__main__":
    run_queries(sys.argv[1])
