"""Tests that mixing targets match exact fractions and rounding preserves totals and sampling rates."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from carrylens.llm.mixing import Mixture, assign_round_robin_weights
from carrylens.llm.queries import source_mixing
from carrylens.llm.tables import read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    words,
)
from tests.rows import values

WEIGHTS_SCHEMA = "source string, weight double"


def compute_exact_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        size_per_weight = Fraction(
            sum(source_sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if size_per_weight * weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_mix_matches_targets(plan, docs) -> None:
    rows = plan.collect()
    rows_by_source = defaultdict(list)
    doc_sizes = [
        (doc_id, len(words(text))) for doc_id, text in values(docs, "doc_id", "text")
    ]
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(doc_sizes)
    for row in rows:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_exact_targets(source_sizes).items():
        source_rows, rate = rows_by_source[source], Fraction(target) / max(
            source_sizes[source], 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                source_sizes[source],
                pytest.approx(float(target)),
            )
            assert row.taken in (
                row.size * math.floor(rate),
                row.size * math.ceil(rate),
            )


def test_sources_reach_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    doc_counts = {
        "a": 2,
        "b": 1500,
        "B": 40,
        "": 90,
        None: 200,
        "null": 30,
        "😀": 60,
        "\uffff": 250,
    }
    texts = [
        (" w" * rng.randint(1, 60), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    texts += [(text, "odd") for text in EDGE_CASE_TEXTS] + [(None, "silent")]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)],
    )
    plans = [
        Mixture(df, assign_round_robin_weights(df, (5, 2, 1)), fan_in=6).plan()
        for df in (docs, docs.repartition(5))
    ]
    assert_mix_matches_targets(plans[0], docs)
    assert sorted(values(plans[0], "doc_id", "taken")) == sorted(
        values(plans[1], "doc_id", "taken")
    )


def test_sample_mix_matches_targets(spark, sample_dir):
    assert_mix_matches_targets(
        source_mixing(spark, sample_dir), read_table(spark, sample_dir, "documents")
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "w " * 10 ** (n % 3), "en", "a") for n in range(9000)],
    )
    plan = Mixture(
        docs, table(spark, WEIGHTS_SCHEMA, [("a", 1.0)]), scale=1.3, fan_in=16
    ).plan()
    rates = dict(values(plan.groupBy("size").avg("copies")))
    assert rates == pytest.approx({1: 1.3, 10: 1.3, 100: 1.3}, abs=0.03)


def test_upsampling_duplicates_entire_rows(spark):
    rows = [(None, "a b", None, None), (1, "c d", "en", "x"), (1, "c d", "en", "x")]
    rows += [(2, "", "en", "x"), (3, "e " * 4, "en", "unweighted")]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "row key ticket size rate copies copy"
    )
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [(None, 9.0), ("x", 1.0), ("absent", 5.0), ("unweighted", None)],
    )
    mixed_df = Mixture(docs, weights).documents()
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "text", "copy")) == {
        ("a b", 1): 1,
        ("a b", 2): 1,
        ("a b", 3): 1,
        ("c d", 1): 2,
    }
    empty_df = docs.limit(0)
    assert (
        Mixture(empty_df, assign_round_robin_weights(empty_df, (1,)))
        .documents()
        .collect()
        == []
    )
