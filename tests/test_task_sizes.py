"""Tests that larger feeds and backfills increase task count, not task size, with the same results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from carrylens import schema
from carrylens.catalog import QUERIES
from carrylens.ingest.feeds import canonicalize_feeds
from carrylens.lake import backfill
from carrylens.operators import skew
from carrylens.operators.frames import create_local_df
from carrylens.sources.history import History
from carrylens.sources.inputs import Feeds
from carrylens.statements import statement
from tests.awkward_tables import write_tables
from tests.compare import query_duckdb, assert_same_rows
from tests.rows import create_funding_df, make_apy_row, values

ROWS_PER_TASK = 100
NUM_KEYS = 2000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)


def get_max_partition_size(df: DataFrame) -> int:
    return max(values(df.groupBy(spark_partition_id()).count(), "count"))


def test_large_feed_join_has_bounded_partition_size(spark):
    records = [
        (n, "a", 0, f"S{n}", f"S{n}", 0.001, *[None] * 7) for n in range(NUM_KEYS)
    ]
    rates_df = create_local_df(spark, records, schema.RAW_RATES_SCHEMA)
    empty_dfs = (
        create_local_df(spark, [], s)
        for s in (schema.RAW_TICKERS_SCHEMA, schema.RAW_OPEN_INTEREST_SCHEMA)
    )
    canonical_df = canonicalize_feeds(Feeds(rates_df, *empty_dfs))
    assert sorted(values(canonical_df, "symbol_canonical")) == sorted(
        f"S{n}" for n in range(NUM_KEYS)
    )
    assert get_max_partition_size(canonical_df) < 1.5 * ROWS_PER_TASK


def test_large_backfill_lookup_has_bounded_partition_size(spark, tmp_path, monkeypatch):
    def create_batch_df(apy: float, start: int) -> DataFrame:
        symbol_ids = range(start, start + NUM_KEYS)
        return create_funding_df(
            spark, *(make_apy_row("12:00", apy, symbol=f"S{n}") for n in symbol_ids)
        )

    def join_without_broadcast(
        stored_df: DataFrame, lookup_df: DataFrame, *args
    ) -> DataFrame:
        joined_df = skew.join_lookup(stored_df, lookup_df, *args, max_broadcast_bytes=0)
        partition_sizes.append(get_max_partition_size(lookup_df))
        return joined_df

    history = History(spark, tmp_path)
    partition_sizes = []
    half = NUM_KEYS // 2
    history.append(create_batch_df(1.0, start=0))
    monkeypatch.setattr(backfill, "join_lookup", join_without_broadcast)
    merge_counts_df = backfill.merge_backfill(history, create_batch_df(2.0, start=half))
    assert values(merge_counts_df, "keys_inserted", "keys_replaced") == [(half, half)]
    assert sorted(values(history.read(), "apy_norm")) == [1.0] * half + [2.0] * NUM_KEYS
    assert max(partition_sizes) < ROWS_PER_TASK


@pytest.mark.parametrize("hot", [-1, None])
def test_hot_key_is_preaggregated_before_shuffle(spark, hot):
    def sum_copies(df: DataFrame) -> DataFrame:
        reducer_inputs.append(df)
        return df.groupBy("key").agg(F.sum("copies").alias("copies"))

    key = when(col("id") < NUM_KEYS, col("id")).otherwise(hot)
    reducer_inputs = []
    skewed_df = spark.range(2 * NUM_KEYS).select(
        key.alias("key"), lit(1).alias("copies")
    )
    reduced_rows = values(
        skew.reduce_by_key(skewed_df, ["key"], sum_copies).orderBy("key")
    )
    assert reduced_rows == [(hot, NUM_KEYS), *((n, 1) for n in range(NUM_KEYS))]
    assert get_max_partition_size(reducer_inputs[-1]) < ROWS_PER_TASK


@pytest.mark.parametrize(
    "name",
    [
        "canonicalize_feeds",
        "ingest_counts",
        "backfill_merge_feeds",
        "stream_join_feeds",
    ],
)
def test_partitioned_reduce_matches_reference_sql(spark, awkward_dir, name):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), query_duckdb(statement(name), awkward_dir)
    )


@pytest.mark.parametrize(
    "name", ["canonicalize_feeds", "ingest_counts", "backfill_merge_feeds"]
)
def test_query_with_skewed_tick_and_key_matches_reference_sql(spark, tmp_path, name):
    keys = ["S"] * 150 + [f"K{n}" for n in range(150)]
    rates = [(n, "a", 0, key, "S", n / 1e6, *[None] * 7) for n, key in enumerate(keys)]
    tables = {
        "raw_rates": rates,
        "raw_tickers": [(n, "a", 0, key, float(n)) for n, key in enumerate(keys)],
        "funding": [
            make_apy_row("1970-01-01 00:00", 1.0, symbol=symbol) for symbol in keys
        ],
    }
    input_dir = write_tables(tmp_path, tables)
    assert_same_rows(
        QUERIES[name](spark, input_dir), query_duckdb(statement(name), input_dir)
    )
