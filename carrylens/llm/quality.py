"""Quality rules with adaptive thresholds per language and source.

German has longer words than French, and forums have more symbols than newspapers, so a global
threshold either keeps low-quality text or removes entire sources. Instead, each signal's quantiles
are sketched per language and source, and documents far outside their group's quartiles are
rejected. Unlike a fixed percentile cutoff, this removes nothing from a clean group.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from carrylens.llm.sketches import merge_sketches, build_sketches, estimate_quantiles
from carrylens.llm.tables import write_and_reload, pack_row
from carrylens.llm.text import WORD_PATTERN, count_matches, null_to_empty, split_words
from carrylens.operators.frames import with_columns_no_pushdown
from carrylens.operators.skew import join_lookup

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 100

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WINDOW_WORDS = 3


class QualitySignal(NamedTuple):
    """A quality metric defined as the ratio of two per-document counts.

    ``min_spread`` is a lower bound on the interquartile range (IQR), so that tiny deviations in a
    near-uniform group are not flagged as outliers. When the IQR is nonzero, this bound is capped at
    the range between the group's 1st and 99th percentiles.
    """

    name: str
    count: str
    per: str
    min_spread: float
    can_be_too_low: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return try_divide(self.count, self.per)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.6, can_be_too_low=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.04),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.15),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.06),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.06),
)


def evaluate_quality(
    docs_df: DataFrame,
    *,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return each row's text statistics, outlier signals and ``kept`` flag.

    ``base_failed`` flags highly repetitive texts and those under ``MIN_WORDS`` words, including
    empty and null texts. These are always rejected and excluded from threshold estimation. Other
    rows must be within ``iqr_multiplier`` interquartile ranges of their group's quartiles, bounds
    inclusive. Groups with fewer than ``min_group_size`` eligible rows fall back to language-level,
    then corpus-level thresholds. A null language or source is treated as a regular value.
    Duplicate rows are counted and reported individually.
    """
    evaluated_df = _apply_quality_rules(
        docs_df, struct("doc_id").alias("row"), iqr_multiplier, min_group_size
    )
    outliers = array_join("outliers", ",").alias("outliers")
    return evaluated_df.select(
        "row.doc_id", *_COUNT_COLUMNS, "base_failed", "kept", outliers
    )


def filter_quality(
    docs_df: DataFrame,
    *,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    return (
        _apply_quality_rules(docs_df, pack_row(), iqr_multiplier, min_group_size)
        .where("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs_df: DataFrame, row: Column, iqr_multiplier: float, min_group_size: int
) -> DataFrame:
    stats_df = write_and_reload(_compute_text_stats(docs_df, row))
    thresholds_df = write_and_reload(
        _compute_outlier_thresholds(
            stats_df.where(~col("base_failed")), iqr_multiplier, min_group_size
        )
    )
    outliers = [
        when(~s.value().between(col(f"{s.name}_low"), col(f"{s.name}_high")), s.name)
        for s in QUALITY_SIGNALS
    ]
    return (
        join_lookup(stats_df, thresholds_df, ["group"])
        .withColumn("outliers", array_compact(array(*outliers)))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
    )


def _compute_text_stats(docs_df: DataFrame, row: Column) -> DataFrame:
    """Compute the counts used by the quality signals, row by row and without a shuffle."""
    text, n_words = col("text"), col("n_words")
    texts_df = docs_df.select(
        row,
        to_json(struct("lang", "source"), {"ignoreNullFields": "false"}).alias("group"),
        to_json(struct("lang"), {"ignoreNullFields": "false"}).alias("language"),
        null_to_empty("text").alias("text"),
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized_df = _with_repeated_words(
        with_columns_no_pushdown(texts_df, words=split_words(text), lines=lines)
    )
    counts_df = tokenized_df.select(
        "row",
        "group",
        "language",
        size("words").cast("long").alias("n_words"),
        length(concat_ws("", "words")).cast("long").alias("word_chars"),
        count_matches(text, "[#*$%&|<>]").alias("n_symbols"),
        count_matches(text, r"\p{Lu}").alias("n_capitals"),
        count_matches(text, r"[^\p{L}\s\p{M}]").alias("n_non_letters"),
        size("lines").alias("n_lines"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return counts_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def _with_repeated_words(tokenized_df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by repeated trigrams.

    Sorting a text's trigrams makes duplicates adjacent and takes O(n log n) for n words.
    """
    n_ngrams = greatest(size("words") - _WINDOW_WORDS + 1, lit(0))
    shifted_words = [
        F.slice("words", i + 1, n_ngrams).alias(f"word{i}")
        for i in range(_WINDOW_WORDS)
    ]
    starts = F.slice(sequence(lit(0), n_ngrams), 1, n_ngrams).alias("start")
    sorted_ngrams = sort_array(
        arrays_zip(arrays_zip(*shifted_words).alias("words"), starts)
    )
    ngrams_df = with_columns_no_pushdown(tokenized_df, windows=sorted_ngrams)

    def equals_previous(index: Column) -> Column:
        return get("windows", index)["words"] == get("windows", index - 1)["words"]

    def get_covered_positions(index: Column) -> Column:
        pair_starts = (get("windows", index - lag)["start"] for lag in (0, 1))
        return array(
            *[start + i for start in pair_starts for i in range(_WINDOW_WORDS)]
        )

    duplicate_indices = F.filter(sequence(lit(0), n_ngrams), equals_previous)
    covered_positions = array_distinct(
        flatten(transform(duplicate_indices, get_covered_positions))
    )
    return ngrams_df.withColumn("n_repeat_words", size(covered_positions).cast("long"))


def _compute_outlier_thresholds(
    eligible_df: DataFrame, iqr_multiplier: float, min_group_size: int
) -> DataFrame:
    """Return one row per ``group`` with each signal's ``_low`` and ``_high`` thresholds."""
    signals_df = eligible_df.select(
        "group", "language", *[s.value().alias(s.name) for s in QUALITY_SIGNALS]
    )
    unpivoted_df = signals_df.unpivot(["group", "language"], None, "signal", "value")
    sketches_df = build_sketches(unpivoted_df, ["group", "language", "signal"], "value")

    # Roll up each group's sketch into three scopes, from narrowest to widest.
    scopes = posexplode(array("group", "language", lit("corpus"))).alias(
        "breadth", "scope"
    )
    merged_df = merge_sketches(sketches_df.select("*", scopes), ["scope", "signal"])
    probabilities = {"bottom": 0.01, "lower": 0.25, "upper": 0.75, "top": 0.99}
    quantiles_df = estimate_quantiles(merged_df, ["scope", "signal"], **probabilities)
    iqr = col("upper") - col("lower")
    p1_p99_range = col("top") - col("bottom")

    bounds = {}
    for signal in QUALITY_SIGNALS:
        # Valid texts extend well past the quartiles, but tail outliers must not widen the bounds.
        min_iqr = least(when(iqr > 0, p1_p99_range), lit(signal.min_spread))
        margin = iqr_multiplier * greatest(iqr, min_iqr)
        low = col("lower") - margin if signal.can_be_too_low else lit(0.0)
        for side, bound in (("low", low), ("high", col("upper") + margin)):
            bounds[f"{signal.name}_{side}"] = F.max(
                when(col("signal") == signal.name, bound)
            )
    valid_scopes_df = quantiles_df.where(
        (col("n") >= min_group_size) | (col("scope") == "corpus")
    )
    scope_bounds_df = valid_scopes_df.groupBy("scope").agg(
        *[bound.alias(name) for name, bound in bounds.items()]
    )

    group_scopes_df = (
        eligible_df.select("group", "language").distinct().select("group", scopes)
    )
    most_specific_bounds = [min_by(name, "breadth").alias(name) for name in bounds]
    return (
        group_scopes_df.join(scope_bounds_df, "scope")
        .groupBy("group")
        .agg(*most_specific_bounds)
    )
