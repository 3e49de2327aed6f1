"""Detect exact and edited copies of benchmark items in training documents.

Short n-grams survive editing, but most are not selective. A first pass over the corpus measures
the frequency of each benchmark n-gram, and the rare ones become seeds. A second pass extracts the
passages around seed matches. Only those passages are shuffled, joined to the items that contain the
seed, and aligned with them, once per distinct passage. The corpus itself is never shuffled, and the
only benchmark data broadcast to the tasks is a Bloom filter of bounded size.

Words are sequences of letters and digits, compared case-insensitively.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    percent_rank,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from carrylens.llm.alignment import MATCH_SCORE, align
from carrylens.llm.batches import hash_ngrams, hash_words, map_chunks, iter_rows
from carrylens.llm.joins import join_with_bloom_filter, join_salted
from carrylens.llm.tables import write_and_reload, pack_row
from carrylens.sources.folder import scratch_dir

MAX_FILTER_WORDS = 2**22

_FILTER_BIT_SHIFTS = (40, 46, 52, 58)
_MIN_FILTER_WORDS = 2**16


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for treating a passage as a copy of a benchmark item.

    Measured in words, an alignment scores 1 per match and -0.5 per substitution, insertion or
    deletion. The required score is ``min_share`` of the item's length, with a floor of
    ``min_words`` (or the whole item, if shorter) and a cap of ``sure_words``.

    A copy is detected if it preserves a rare n-gram of ``seed_words`` words. An n-gram's frequency
    is its number of distinct contexts in the corpus times the number of items that contain it.
    Edited copies make every n-gram in a passage frequent, so rarity is evaluated within each *span*
    of an item that is just long enough to count as a copy: an n-gram is rare if its frequency is at
    most ``rare_up_to`` times the span's minimum. Every span therefore has a seed, however often it
    is copied. The less frequent half of each item's n-grams also counts as rare.
    """

    seed_words: int = 3
    rare_up_to: int = 16
    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13

    def needed_score(self, item_length: int) -> float:
        """Return the minimum alignment score for a copy of an item with this many words."""
        required_words = max(
            self.min_share * item_length, min(self.min_words, item_length)
        )
        return MATCH_SCORE * min(required_words, self.sure_words)

    def stretch_runs(self, item_length: int) -> int:
        """Return the number of n-grams in the shortest span that can reach the minimum score."""
        return max(
            math.ceil(self.needed_score(item_length) / MATCH_SCORE)
            - self.seed_words
            + 1,
            1,
        )


EDITED_COPY = LeakRule()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = EDITED_COPY
) -> DataFrame:
    """Return the best alignment for each ``doc_id`` and each ``item_id`` it copies.

    Each row has the ``score``, the ``similarity`` (1 for a verbatim copy of the whole item) and the
    matched document range, from ``start_word`` up to ``end_word``. Ties go to the earliest match.
    Items shorter than a seed never match. Rows that share an id, even null, are reported as one.
    """
    texts = docs.select("doc_id", "text")
    with scratch_dir(docs.sparkSession, "decontamination") as scratch:
        items = write_and_reload(_hash_items(benchmark, rule), scratch)
        max_item_length = items.agg(F.max(F.size("item"))).first()[0] or 1
        seeds = write_and_reload(_find_rare_seeds(texts, items, rule), scratch)
        passages = write_and_reload(
            _extract_passages(
                texts, _build_bloom_filter(seeds), rule, margin=2 * max_item_length
            ),
            scratch,
        )
        alignments = _align_candidates(
            _find_candidates(passages, seeds, items, scratch), rule
        )
        return write_and_reload(
            _select_best_alignments(passages, write_and_reload(alignments, scratch))
        )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = EDITED_COPY
) -> DataFrame:
    """Drop rows whose text copies a benchmark item. Rows sharing an id are checked separately."""
    keyed = docs.select(xxhash64("doc_id", "text").alias("doc_id"), "text", pack_row())
    leaks = (
        find_leaks(keyed, benchmark, rule)
        .groupBy("doc_id")
        .agg(count("*").alias("items"))
    )
    joined = join_with_bloom_filter(keyed.drop("text"), leaks, "doc_id")
    return joined.where(col("items").isNull()).select("row.*")


def _normalize_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " ")
    )


def _hash_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Hash each item's words and n-grams, adding a surrogate key since ids may not be unique."""

    def hash_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        words, offsets = _normalize_and_hash_words(batch["text"])
        for ids, (start, end) in zip(
            iter_rows(batch, "item_key", "item_id"), pairwise(offsets), strict=True
        ):
            item = words[start:end]
            ngrams = hash_ngrams(item, rule.seed_words)
            yield *ids, item.view(np.int64), ngrams.view(np.int64), rule.stretch_runs(
                len(item)
            )

    keyed = benchmark.select(
        xxhash64("item_id", "text").alias("item_key"), "item_id", "text"
    )
    schema = "item_key long, item_id long, item array<long>, runs array<long>, stretch_runs int"
    return map_chunks(keyed, schema, hash_batch).distinct()


def _build_bloom_filter(ngrams: DataFrame) -> Broadcast:
    """Broadcast a blocked Bloom filter of column ``run``. Each hash sets bits in one 64-bit word."""
    size = min(
        max(1 << (4 * ngrams.count()).bit_length(), _MIN_FILTER_WORDS), MAX_FILTER_WORDS
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int((run >> {shift}) & 63))" for shift in _FILTER_BIT_SHIFTS
    )
    word_masks = ngrams.groupBy(col("run").bitwiseAND(size - 1)).agg(
        bit_or(expr(mask_expr))
    )
    indices, values = (column.to_numpy() for column in word_masks.toArrow().columns)
    bloom = np.zeros(size, np.int64)
    bloom[indices] = values
    return ngrams.sparkSession.sparkContext.broadcast(bloom)


def _probe_bloom_filter(
    words: np.ndarray, offsets: np.ndarray, bloom: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start position and hash of each n-gram that passes the filter."""
    ngrams = hash_ngrams(words, ngram_size).view(np.int64)
    starts = np.flatnonzero(bloom[ngrams & (len(bloom) - 1)])
    for shift in _FILTER_BIT_SHIFTS:
        hashes = ngrams[starts]
        starts = starts[
            bloom[hashes & (len(bloom) - 1)] >> (hashes >> shift & 63) & 1 == 1
        ]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + ngram_size <= offsets[text_indices + 1]
    return text_indices[in_bounds], starts[in_bounds], ngrams[starts[in_bounds]]


def _find_rare_seeds(texts: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each item's rare n-grams as distinct (``run``, ``item_key``) pairs."""
    item_ngrams = items.select("item_key", explode(array_distinct("runs")).alias("run"))
    bloom = _build_bloom_filter(item_ngrams)

    def hash_contexts(batch: pa.RecordBatch) -> Iterator[tuple]:
        words, offsets = _normalize_and_hash_words(batch["text"])
        text_indices, starts, ngrams = _probe_bloom_filter(
            words, offsets, bloom.value, rule.seed_words
        )
        prev_words = words[np.maximum(starts - 1, offsets[text_indices])]
        next_words = words[
            np.minimum(starts + rule.seed_words, offsets[text_indices + 1] - 1)
        ]
        yield ngrams, (prev_words + 3 * next_words).view(np.int64)

    context_counts = (
        map_chunks(
            texts.select("text"), "run array<long>, context array<long>", hash_contexts
        )
        .select(inline(arrays_zip("run", "context")))
        .groupBy("run")
        .agg(approx_count_distinct("context", rsd=0.15).alias("contexts"))
    )
    frequency = (col("count") * greatest("contexts", lit(1))).alias("commonness")
    ngram_stats = (
        item_ngrams.groupBy("run")
        .count()
        .join(context_counts, "run", "left")
        .select("run", frequency)
    )
    rank = percent_rank().over(Window.partitionBy("item_key").orderBy("commonness"))
    min_frequency = F.min("commonness").over(Window.partitionBy("item_key", "stretch"))
    return (
        item_ngrams.join(ngram_stats, "run")
        .withColumn("rank", rank)
        .join(_explode_item_spans(items), ["item_key", "run"])
        .withColumn("limit", rule.rare_up_to * min_frequency)
        .where((col("commonness") <= col("limit")) | (col("rank") <= 0.5))
        .select("run", "item_key")
        .distinct()
    )


def _explode_item_spans(items: DataFrame) -> DataFrame:
    """Pair each n-gram (``run``) with the start index (``stretch``) of every span containing it."""
    position = col("at")
    span_size = col("stretch_runs")
    last_start = (F.size("runs") - span_size).alias("last")
    exploded = items.select(
        "item_key", span_size, last_start, posexplode("runs").alias("at", "run")
    )
    span_starts = sequence(
        greatest(position - span_size + 1, lit(0)), least(position, "last")
    )
    return exploded.select("item_key", "run", explode(span_starts).alias("stretch"))


def _extract_passages(
    texts: DataFrame, bloom: Broadcast, rule: LeakRule, margin: int
) -> DataFrame:
    """Extract the seed matches in each ``margin``-word window, plus ``margin`` words on each side.

    The margin is twice the longest item, so a copy fits even if insertions extend it to that length.
    Identical passages share a 128-bit ``passage_key``, regardless of where they occur.
    """

    def extract_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        words, offsets = _normalize_and_hash_words(batch["text"])
        text_indices, starts, ngrams = _probe_bloom_filter(
            words, offsets, bloom.value, rule.seed_words
        )
        window_starts = starts - (starts - offsets[text_indices]) % margin
        doc_ids = batch["doc_id"].to_pylist()
        for lo, hi in pairwise(
            [*np.flatnonzero(np.diff(window_starts, prepend=-1)), len(window_starts)]
        ):
            text_start, text_end = offsets[text_indices[lo] : text_indices[lo] + 2]
            passage_start = max(starts[lo] - margin, text_start)
            passage = words[
                passage_start : min(starts[hi - 1] + margin, text_end)
            ].view(np.int64)
            yield doc_ids[
                text_indices[lo]
            ], passage_start - text_start, passage, np.unique(ngrams[lo:hi])

    schema = "doc_id long, offset long, passage array<long>, runs array<long>"
    key_parts = [
        xxhash64(lit(part), "passage", "runs").alias(part) for part in ("high", "low")
    ]
    return map_chunks(texts, schema, extract_batch).withColumn(
        "passage_key", struct(*key_parts)
    )


def _find_candidates(
    passages: DataFrame, seeds: DataFrame, items: DataFrame, scratch: str
) -> DataFrame:
    """Join each distinct passage to every item that shares a seed with it."""
    deduplicated = write_and_reload(
        passages.select("passage_key", "passage", "runs").distinct(), scratch
    )
    seed_matches = deduplicated.select(
        "passage_key", explode("runs").alias("run")
    ).join(seeds, "run")
    pairs = seed_matches.select("passage_key", "item_key").distinct()
    joined = pairs.join(deduplicated.drop("runs"), "passage_key").join(
        items.drop("runs"), "item_key"
    )
    return joined.select("passage_key", "item_id", "passage", "item")


def _align_candidates(candidates: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the candidates that reach the minimum score, with the matched passage range."""

    def align_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        id_rows = iter_rows(batch, "passage_key", "item_id")
        for ids, item, passage in zip(
            id_rows, batch["item"], batch["passage"], strict=True
        ):
            alignment = align(item.values.to_numpy(), passage.values.to_numpy())
            if alignment.score >= rule.needed_score(len(item)):
                similarity = alignment.score / (MATCH_SCORE * len(item))
                yield *ids, alignment.score, similarity, alignment.start, alignment.end

    key_schema = "passage_key struct<high: long, low: long>, item_id long"
    alignment_schema = "score long, similarity double, start_word long, end_word long"
    return map_chunks(candidates, f"{key_schema}, {alignment_schema}", align_batch)


def _select_best_alignments(passages: DataFrame, alignments: DataFrame) -> DataFrame:
    occurrences = passages.select("passage_key", "doc_id", "offset")
    aligned = join_salted(
        occurrences, alignments, "passage_key", "inner", by="doc_id"
    ).withColumns(
        {column: col("offset") + col(column) for column in ("start_word", "end_word")}
    )
    alignment = struct("score", "similarity", "start_word", "end_word")
    best = min_by(
        alignment, struct(-col("score"), "start_word", "end_word", "similarity")
    )
    best_per_pair = aligned.groupBy("doc_id", "item_id").agg(best.alias("best"))
    return best_per_pair.select("doc_id", "item_id", "best.*")
