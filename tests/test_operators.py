"""Tests that skew-resistant operators match their naive, single-task equivalents."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, md5, spark_partition_id, struct, when

from carrylens.operators.frames import create_local_df, materialize
from carrylens.operators.graphs import page_rank
from carrylens.operators.quantiles import exact_quantiles
from carrylens.operators.sequences import (
    join_asof,
    find_consecutive_runs,
    get_slice_index,
    with_neighbours,
    with_running_aggregate,
)
from carrylens.operators.skew import join_lookup, replicate_rows, sort_salted
from carrylens.schema import BIGINT, DOUBLE, STRING, TIMESTAMP, columns
from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import parse_utc_timestamp, values

POINTS_SCHEMA = columns(key=STRING, ts=TIMESTAMP, state=BIGINT, value=BIGINT)

# Cover single-row slices, slices separated by empty ones, and one slice holding all rows.
SPANS = [
    timedelta(minutes=1),
    timedelta(minutes=17),
    timedelta(hours=2),
    timedelta(days=365),
]


def build_key_window():
    return Window.partitionBy("key").orderBy("ts")


@pytest.fixture(scope="module")
def point_rows() -> list[tuple]:
    rng = random.Random(7)
    series_specs = [
        ("a", 250, [0, 0, 1, 2]),
        ("b", 30, [0, 1]),
        ("c", 40, [1]),
        ("d", 1, [2]),
    ]
    return [
        (
            key,
            parse_utc_timestamp("00:00") + timedelta(minutes=minute),
            rng.choice(states),
            rng.randrange(-9, 9),
        )
        for key, size, states in series_specs
        for minute in sorted(rng.sample(range(600), size))
    ]


@pytest.fixture(scope="module")
def points(spark, point_rows):
    return create_local_df(spark, point_rows, POINTS_SCHEMA)


@pytest.mark.parametrize("span", SPANS)
def test_neighbours_match_lag_and_lead_across_slices(points, span):
    point = struct("ts", "value")
    expected_df = points.withColumns(
        {
            "previous": lag(point).over(build_key_window()),
            "next": lead(point).over(build_key_window()),
        }
    )
    assert_same_rows(
        with_neighbours(points, ["key"], "ts", ["value"], span=span), expected_df
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("fold", [F.sum, F.min, F.max])
def test_running_aggregate_matches_window_across_slices(points, fold, inclusive):
    value = when(col("state") != 0, col("value"))
    running_window = build_key_window().rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    window_kwargs = {
        "keys": ["key"],
        "order": ["ts"],
        "slice_by": get_slice_index("ts", SPANS[1]),
    }
    result_df = with_running_aggregate(
        points, "total", fold, value, inclusive=inclusive, **window_kwargs
    )
    assert_same_rows(
        result_df, points.withColumn("total", fold(value).over(running_window))
    )


@pytest.mark.parametrize(("unwanted", "min_ticks"), [(-1, 1), (0, 1), (-1, 3), (0, 2)])
@pytest.mark.parametrize("span", SPANS[:3])
def test_consecutive_runs_merge_across_slices(
    points, point_rows, span, unwanted, min_ticks
):
    runs = [list(rows) for _, rows in groupby(point_rows, lambda row: (row[0], row[2]))]
    expected = [
        (
            run[0][0],
            run[0][2],
            run[0][1],
            run[-1][1],
            len(run),
            max(row[3] for row in run),
        )
        for run in runs
        if run[0][2] != unwanted and len(run) >= min_ticks
    ]
    result_df = find_consecutive_runs(
        points,
        ["key"],
        "ts",
        ["state"],
        maxima={"peak": col("value")},
        wanted_state=col("state") != unwanted,
        min_ticks=min_ticks,
        span=span,
    )
    assert sorted(values(result_df)) == sorted(expected)


@pytest.mark.parametrize("span", SPANS)
def test_asof_join_matches_latest_strictly_earlier_event(points, point_rows, span):
    events = [(key, ts) for key, ts, _, value in point_rows if value > 6]
    expected = [(key, None, ts) for key, ts in events]
    for key, ts, *_ in point_rows:
        if earlier := [
            event_ts
            for event_key, event_ts in events
            if event_key == key and event_ts < ts
        ]:
            expected.append((key, ts, max(earlier)))
    events_df = create_local_df(
        points.sparkSession, events, columns(key=STRING, began=TIMESTAMP)
    )
    result_df = join_asof(points, events_df, ["key"], "ts", "began", span=span)
    assert Counter(values(result_df, "key", "ts", "began")) == Counter(expected)


@pytest.mark.parametrize("max_values_in_memory", [10, 1_000_000])
def test_quantiles_are_exact_for_any_distribution(spark, max_values_in_memory):
    rng = np.random.default_rng(3)
    groups = {
        "bell": rng.normal(size=40_000),
        "heavy tails": rng.standard_cauchy(30_000) * 1e9,
        "narrow": 45 + rng.random(20_000) * 1e-12,
        "mostly ties": np.where(rng.random(30_000) < 0.9, 0.0, rng.normal(size=30_000)),
        "split at the median": np.repeat([-1.0, 1.0], 5_000),
        "just sketched": rng.random(2_000),
        "just not sketched": rng.random(1_999),
        "constant": np.full(5_000, 0.1),
        "two": np.array([1.0, 2.0]),
        "one": np.array([7.0]),
    }
    rows = [(name, float(value)) for name, sample in groups.items() for value in sample]
    df = create_local_df(
        spark, [*rows, ("one", None)], columns(name=STRING, value=DOUBLE)
    )
    probabilities = {
        "least": 0,
        "p05": 0.05,
        "p50": 0.5,
        "p501": 0.501,
        "p999": 0.999,
        "most": 1,
    }
    result_df = exact_quantiles(
        df, ["name"], "value", probabilities, max_values_in_memory=max_values_in_memory
    )

    assert ("percentile(" in get_physical_plan(result_df)) == (
        max_values_in_memory > 10
    )
    stats_by_group = {name: stats for name, *stats in values(result_df)}
    for name, sample in groups.items():
        expected = [len(sample), *np.quantile(sample, list(probabilities.values()))]
        assert stats_by_group[name] == pytest.approx(
            expected, rel=1e-11, abs=1e-15
        ), name


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_limit_matches_regular_join(spark, how):
    key = when(col("id") % 3 == 0, 4).when(col("id") % 5 == 0, 7).otherwise(col("id"))
    skewed_df = spark.range(6_000).select(key.alias("key"), "id")
    lookup_df = spark.range(0, 6_000, 2).select(
        col("id").alias("key"), F.hex("id").alias("label")
    )
    result_df = join_lookup(skewed_df, lookup_df, ["key"], how, max_broadcast_bytes=100)
    assert_same_rows(result_df, skewed_df.join(lookup_df, "key", how))


def test_lookup_join_does_not_shuffle_hot_key_rows(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(6_000, numPartitions=6).select(key.alias("key"))
    joined_df = join_lookup(
        skewed_df,
        spark.range(6_000).toDF("key"),
        ["key"],
        "inner",
        max_broadcast_bytes=100,
    )
    row_partitions = values(joined_df.withColumn("task", spark_partition_id()))
    assert len({partition_id for key, partition_id in row_partitions if key == 0}) == 6


def test_replicate_rows_spreads_large_counts_across_partitions(spark):
    counts = {"many": 95_001, "none": 0, "one": 1, "bundle": 10_000}
    counts_df = create_local_df(spark, counts.items(), columns(x=STRING, n=BIGINT))
    replicated_df = replicate_rows(counts_df, "n", together=col("x"))
    row_partitions = values(replicated_df.withColumn("task", spark_partition_id()))
    assert Counter(x for x, _ in row_partitions) == Counter(counts)
    assert len({partition_id for x, partition_id in row_partitions if x == "many"}) > 1


def test_salted_sort_spreads_ties_across_partitions(spark):
    key = when(col("id") % 10 == 0, col("id")).otherwise(0).alias("key")
    skewed_df = spark.range(400_000, numPartitions=8).select(key, md5(F.hex("id")))
    sorted_pdf = (
        sort_salted(skewed_df, "key")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted_pdf.key.is_monotonic_increasing
    assert sorted_pdf[sorted_pdf.key == 0].task.nunique() > 1


@pytest.mark.parametrize(
    ("limit", "scan"), [(10, "LocalTableScan"), (9, "ExistingRDD")]
)
def test_materialize_uses_local_relation_only_within_row_limit(spark, limit, scan):
    materialized_df = materialize(spark.range(10), limit)
    assert scan in get_physical_plan(materialized_df)
    assert sorted(values(materialized_df, "id")) == list(range(10))


@pytest.mark.parametrize(
    ("iterations", "scores"),
    [
        (0, [1 / 3, 1 / 3, 1 / 3]),
        # Each node gets 0.05 from teleportation and 0.85 / 9 from dangling node c. Node b also
        # gets 3/4 of a's damped score; c gets the other 1/4 and all of b's.
        (1, [0.144444, 0.356944, 0.498611]),
        # Each node gets 0.05, plus 0.85 * 0.498611 / 3 = 0.141273 from c; edge shares as above.
        (2, [0.191273, 0.283356, 0.525370]),
    ],
)
def test_page_rank_on_small_graph(spark, iterations, scores):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2)]
    edges_df = create_local_df(
        spark, edges, columns(source=STRING, target=STRING, weight=BIGINT)
    )
    ranks = sorted(values(page_rank(edges_df, iterations=iterations)))
    assert [rank[:3] for rank in ranks] == [("a", 0, 4), ("b", 3, 2), ("c", 3, 0)]
    assert [rank[3] for rank in ranks] == pytest.approx(scores, abs=1e-6)
