"""Tests for scan and shuffle counts in the executed plans of expensive queries."""

import re

import pytest
from pyspark.sql.functions import lit, nullif

from carrylens.catalog import QUERIES
from carrylens.config import Config
from carrylens.functions.payloads import parse_json_object
from carrylens.plans.collect import collect_polls
from carrylens.plans.dataset import build_anomaly_dataset
from carrylens.sources.inputs import Inputs
from tests.compare import get_physical_plan
from tests.rows import create_funding_df, make_apy_row, values


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("replay_breakeven", 1, 3),
        ("anomaly_half_life", 1, 8),
        ("live_spread_board", 3, 3),
    ],
)
def test_scan_and_shuffle_counts(spark, sample_dir, name, scans, shuffles):
    result_df = QUERIES[name](spark, sample_dir)
    result_df.collect()
    executed_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    operator_counts = [
        len(set(re.findall(rf"\b{operator} +\(\d+\)", executed_plan)))
        for operator in ("parquet", "Exchange")
    ]
    assert operator_counts == [scans, shuffles]


def test_payload_is_parsed_once(spark, sample_dir):
    parsed_df = (
        Inputs(spark, sample_dir)
        .read("raw_rates")
        .select(parse_json_object("info").alias("info"))
    )
    assert get_physical_plan(parsed_df).count("parseJson") == 1


def test_collector_reads_each_input_record_once(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    polls_df = inputs.read("polls").withColumn(
        "exchange", nullif("exchange", lit("beta"))
    )
    config = Config(str(tmp_path), inputs.enabled_venues())
    collect_polls(polls_df.mapInArrow(count_rows, polls_df.schema), config)
    assert rows_read.value == polls_df.count()


def test_anomaly_dataset_reuses_single_tick_aggregation(spark):
    quotes = [("12:00", 2.0, 101.0), ("12:00", 0.1, 103.0), ("12:01", 0.1, 150.0)]
    rows = [
        make_apy_row(time, apy, mark_price=mark_price, index_price=100.0)
        for time, apy, mark_price in quotes
    ]
    dataset_df = build_anomaly_dataset(create_funding_df(spark, *rows), abs_apy=0.5)
    assert not re.search(r"Keys \[3\]: \[ts_utc#", get_physical_plan(dataset_df))
    assert values(dataset_df, "mean_basis_bps", "duration_s") == [
        (pytest.approx(200), 60)
    ]
