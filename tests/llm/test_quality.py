"""Tests for quality counts against brute force and for adaptive per-group thresholds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from carrylens.llm.quality import filter_quality, evaluate_quality
from carrylens.llm.queries import quality_rules
from carrylens.llm.sketches import (
    RELATIVE_ERROR,
    merge_sketches,
    build_sketches,
    estimate_quantiles,
)
from carrylens.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.rows import values


def reference_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def assert_counts(quality_df, docs) -> None:
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in values(docs, "doc_id", "text")
    ]
    assert sorted(values(quality_df.drop("kept", "outliers"))) == sorted(expected)
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "A", "#|", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    repeated_text = generate_text(rng, 15)
    texts += [generate_text(rng, n) for n in (2, 3, 49, 50, 150_000)] + [
        "ha " * 100_000,
        "a a a a",
    ]
    texts += [
        f"{repeated_text} {generate_text(rng, filler_length)} {repeated_text}"
        for filler_length in (29, 30)
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS)
    assert_counts(evaluate_quality(docs), docs)


def test_sample_filtering_matches_quality_labels(spark, sample_dir):
    quality_df = quality_rules(spark, sample_dir)
    assert_counts(quality_df, read_table(spark, sample_dir, "documents"))
    labelled_df = quality_df.where(~col("base_failed")).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert set(values(labelled_df, "quality", "kept")) == {(0, False), (1, True)}


def test_thresholds_are_per_group_with_fallback_to_coarser_groups(spark):
    rng = random.Random(2)

    def make_plain_text() -> str:
        return generate_text(rng, 80)

    def make_long_word_text() -> str:
        return generate_text(rng, 80, syllables=9)

    def make_tabular_text() -> str:
        return make_plain_text().replace(" ", " | ", 30)

    groups = [
        (make_plain_text, "en", "news", 200),
        (make_tabular_text, "en", None, 30),
        (make_long_word_text, None, "news", 30),
    ]
    baseline_rows = [
        (-1, make_text(), lang, source)
        for make_text, lang, source, n in groups
        for _ in range(n)
    ]
    test_rows = [
        (1, make_tabular_text(), "en", "news"),
        (2, make_long_word_text(), "en", "news"),
        (3, make_long_word_text(), None, "tiny source"),
        (4, make_long_word_text(), "tiny language", "news"),
        (5, make_plain_text(), "tiny language", "news"),
        (6, make_plain_text().upper(), "en", "news"),
    ]
    quality_df = evaluate_quality(
        table(spark, DOCUMENTS_SCHEMA, baseline_rows + test_rows), min_group_size=20
    )
    assert dict(values(quality_df.where(~col("kept")), "doc_id", "outliers")) == {
        1: "symbols",
        2: "word_length",
        4: "word_length",
        6: "capitals",
    }


def test_outlier_margin_scales_with_group_spread(spark):
    rng = random.Random(5)

    def make_capitalized_text(count: int) -> str:
        return f"{generate_text(rng, count).title()} {generate_text(rng, 200 - count)}"

    rows = [
        (-1, make_capitalized_text(rng.randint(11, 15)), "en", "even")
        for _ in range(200)
    ]
    rows += [
        (-1, make_capitalized_text(rng.randint(1, 60)), "en", "varied")
        for _ in range(200)
    ]
    rows += [
        (1, make_capitalized_text(115), "en", "even"),
        (2, make_capitalized_text(115), "en", "varied"),
    ]
    quality_df = evaluate_quality(table(spark, DOCUMENTS_SCHEMA, rows))
    assert values(quality_df.where(~col("kept")), "doc_id", "outliers") == [
        (1, "capitals")
    ]


def test_filter_returns_passing_rows_unchanged(spark):
    valid_text = generate_text(random.Random(3), 60)
    rows = [
        (None, valid_text, None, None),
        (1, valid_text, "en", "a"),
        (1, valid_text, "en", "a"),
        (1, "", "en", "a"),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "row group kept n_words words"
    )
    assert_same_rows(
        filter_quality(docs).toArrow().cast(docs.toArrow().schema),
        docs.where("text != ''"),
    )
    assert filter_quality(docs.limit(0)).columns == docs.columns
    assert evaluate_quality(docs.limit(0)).collect() == []


def test_sketches_merge_losslessly_and_stay_within_error_bound(spark):
    samples = np.append(np.random.default_rng(4).lognormal(0, 3, 3000), np.zeros(1000))
    df = table(
        spark,
        "part int, x double",
        [(n % 7, x) for n, x in enumerate([*samples, None])],
    )
    merged_df = merge_sketches(build_sketches(df, ["part"], "x"), [])
    assert sorted(values(merged_df)) == sorted(values(build_sketches(df, [], "x")))
    exact_quantiles = np.quantile(samples, [0.1, 0.5, 0.99], method="inverted_cdf")
    (actual,) = values(
        estimate_quantiles(merged_df, [], low=0.1, middle=0.5, high=0.99)
    )
    assert actual == pytest.approx((4000, *exact_quantiles), rel=RELATIVE_ERROR)
