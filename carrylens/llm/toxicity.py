"""Sentence-level toxicity detection trained on document-level labels.

A single toxic sentence makes a document toxic, regardless of its length. A logistic model assigns
each sentence a probability, and a document is clean only if all its sentences are (noisy-or
multiple-instance learning). Fitting this to document labels lets the model identify the toxic
sentences. Its features, called *cues*, are character n-grams, words and word bigrams, so it
generalizes to inflected and compound words in any language.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    inline,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from carrylens.llm.batches import map_chunks, iter_rows
from carrylens.llm.noisy_or import Bags, NoisyOr, fit_noisy_or
from carrylens.llm.tables import write_and_reload
from carrylens.operators.frames import union_by_name
from carrylens.sources.folder import scratch_dir

THRESHOLD = 0.3
MAX_EXAMPLES_PER_LABEL = 10_000
MAX_CUES = 2_000

_SENTENCE_END = re.compile(r"[.!?…]\s+|[\n。！？]\s*")
_NON_WORD_CHAR = re.compile(r"[^\w ]")
_CHAR_NGRAM_LENGTHS = (4, 5, 6)
_MIN_TOXIC_EXAMPLES = 2
_MIN_LIFT = 3

# Cap each cue's count per sentence: a second occurrence adds signal, but heavy repetition does not.
_MAX_COUNTED_OCCURRENCES = 2


def _normalize_text(text: str) -> str:
    """Lowercase text, replace non-word characters with spaces and pad each end with a space.

    Characters map one-to-one, so offsets shift only by the leading space.
    """
    return f" {_NON_WORD_CHAR.sub(' ', text.replace('İ', 'I').lower())} "


def _extract_word_cues(word: str) -> list[str]:
    padded = f" {word} "
    ngrams = (
        padded[i : i + n]
        for n in _CHAR_NGRAM_LENGTHS
        for i in range(len(padded) - n + 1)
    )
    return [padded, *ngrams]


class _CueMatcher:
    """Matches all cues in a single pass over the text using Aho-Corasick."""

    def __init__(self, cues: Sequence[str]) -> None:
        self._count = len(cues)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for cue_id, cue in enumerate(cues):
            self._automaton.add_word(cue, cue_id)
        self._automaton.make_automaton()

    def find(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Return sentence end offsets and the sentence and cue indices of each counted match."""
        sentence_ends = [match.end() for match in _SENTENCE_END.finditer(text)]
        if text and sentence_ends[-1:] != [len(text)]:
            sentence_ends.append(len(text))
        matches = (
            list(self._automaton.iter(_normalize_text(text))) if self._count else []
        )
        match_ends, cue_ids = np.array(matches, np.int64).reshape(-1, 2).T
        # Subtract 1 for the leading padding and 1 for the cue's possible trailing space.
        sentence_ids = np.searchsorted(sentence_ends, match_ends - 2, "right")
        pair_ids, counts = np.unique(
            sentence_ids * self._count + cue_ids, return_counts=True
        )
        capped_pair_ids = np.repeat(
            pair_ids, np.minimum(counts, _MAX_COUNTED_OCCURRENCES)
        )
        return sentence_ends, *np.divmod(capped_pair_ids, max(self._count, 1))


@dataclass(frozen=True)
class ToxicityModel:
    """A cue vocabulary and a noisy-or model with one weight per cue."""

    cues: Sequence[str]
    noisy_or: NoisyOr

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each document's ``score``, ``predicted`` label and flagged ``sentences``.

        Documents and sentences scoring at or above the threshold are toxic. If a toxic document
        has no such sentence, its highest-scoring sentences are flagged instead. Offsets are in
        code points with exclusive ends. Scores depend only on the text, and empty text scores 0.
        Rows are not deduplicated.
        """
        matcher = _CueMatcher(self.cues)

        def score_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc_id, text in iter_rows(batch, "doc_id", "text"):
                sentence_ends, sentence_ids, cue_ids = matcher.find(text or "")
                doc_hazard, sentence_hazards = self.noisy_or.hazards(
                    len(sentence_ends), sentence_ids, cue_ids
                )
                doc_score, sentence_scores = 1 - np.exp(-doc_hazard), 1 - np.exp(
                    -sentence_hazards
                )
                cutoff = (
                    min(threshold, sentence_scores.max(initial=0))
                    if doc_score >= threshold
                    else threshold
                )
                flagged_sentences = [
                    (
                        sentence_ends[i - 1] if i else 0,
                        sentence_ends[i],
                        sentence_scores[i],
                    )
                    for i in np.flatnonzero(sentence_scores >= cutoff)
                ]
                yield doc_id, doc_score, int(doc_score >= threshold), flagged_sentences

        sentences_type = "array<struct<start: long, end: long, score: double>>"
        schema = f"doc_id long, score double, predicted int, sentences {sentences_type}"
        return map_chunks(docs.select("doc_id", "text"), schema, score_batch)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Fit a model to the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Up to ``max_examples_per_label`` documents per label are sampled by ID hash and weighted to
    preserve the original class proportions. Cue counting and selection of the top ``max_cues``
    features run in Spark; only the sparse feature rows are collected to the driver for fitting.

    Null IDs and other label values are ignored, an ID with both labels is treated as toxic, and
    texts are deduplicated. Without toxic examples, the model never predicts toxicity.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    hash_ordered = doc_labels.orderBy(xxhash64("doc_id"), "doc_id")
    sampled_labels = union_by_name(
        hash_ordered.where(col("toxic") == label).limit(max_examples_per_label)
        for label in (0, 1)
    )
    non_empty_docs = docs.select("doc_id", "text").where(col("text") != "")
    labelled_docs = non_empty_docs.join(broadcast(sampled_labels), "doc_id")
    deduplicated_docs = labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))

    with scratch_dir(docs.sparkSession, "toxicity") as temp_dir:
        examples = write_and_reload(deduplicated_docs, temp_dir)
        cues = _select_top_cues(examples, max_cues)
        bags = _build_sentence_bags(
            examples, cues, toxic_share=doc_labels.agg(avg("toxic")).first()[0] or 0.0
        )
    return ToxicityModel(cues, fit_noisy_or(bags, len(cues)))


def _select_top_cues(examples: DataFrame, max_cues: int) -> list[str]:
    """Select the top cues overrepresented in toxic examples, ranked by log-likelihood ratio."""

    def count_cues(batch: pa.RecordBatch) -> Iterator[tuple]:
        doc_freqs = (Counter(), Counter())
        get_word_cues = cache(_extract_word_cues)
        for text, label in iter_rows(batch, "text", "toxic"):
            words = _normalize_text(text).split()
            bigrams = {f" {first} {second} " for first, second in pairwise(words)}
            doc_freqs[label].update(bigrams.union(*map(get_word_cues, set(words))))
        for label, counts in enumerate(doc_freqs):
            yield label, list(counts), list(counts.values())

    def llr_term(observed: Column, expected: Column) -> Column:
        return zeroifnull(observed * log(try_divide(observed, expected)))

    toxic_share = examples.agg(avg("toxic")).first()[0] or 0.0
    n_toxic = col("in_toxic")
    n_clean = col("in_all") - col("in_toxic")
    expected_toxic = col("in_all") * toxic_share
    llr = llr_term(n_toxic, expected_toxic) + llr_term(
        n_clean, col("in_all") - expected_toxic
    )
    ranked_cues = (
        map_chunks(examples, "toxic int, cue array<string>, n array<long>", count_cues)
        .select("toxic", inline(arrays_zip("cue", "n")))
        .groupBy("cue")
        .agg(
            F.sum(col("toxic") * col("n")).alias("in_toxic"), F.sum("n").alias("in_all")
        )
        .where(
            (n_toxic >= _MIN_TOXIC_EXAMPLES)
            & (n_toxic * (1 - toxic_share) >= _MIN_LIFT * n_clean * toxic_share)
        )
        .orderBy(llr.desc(), "cue")
    )
    return [row.cue for row in ranked_cues.take(max_cues)]


def _build_sentence_bags(
    examples: DataFrame, cues: Sequence[str], toxic_share: float
) -> Bags:
    """Convert examples to bags of sentences, in an order independent of partitioning."""
    matcher = _CueMatcher(cues)

    def extract_features(batch: pa.RecordBatch) -> Iterator[tuple]:
        for sort_key, text, label in iter_rows(batch, "order", "text", "toxic"):
            sentence_ends, sentence_ids, cue_ids = matcher.find(text)
            _, cues_per_sentence = np.unique(sentence_ids, return_counts=True)
            yield sort_key, label, len(sentence_ends), cues_per_sentence, cue_ids

    schema = "order long, toxic int, size long, n_cues array<long>, cues array<long>"
    features_df = map_chunks(
        examples.withColumn("order", xxhash64("text")), schema, extract_features
    )
    table = features_df.toArrow().sort_by("order")
    n_cues, features = (table[name].combine_chunks() for name in ("n_cues", "cues"))
    cues_per_instance = n_cues.flatten().to_numpy()
    labels = table["toxic"].to_numpy()
    target_class_counts = np.array([1 - toxic_share, toxic_share]) * len(labels)
    return Bags(
        labels=labels,
        importance=target_class_counts[labels] / np.bincount(labels)[labels],
        sizes=table["size"].to_numpy(),
        bag_of=n_cues.value_parent_indices().to_numpy(),
        instance_of=np.repeat(np.arange(len(cues_per_instance)), cues_per_instance),
        features=features.flatten().to_numpy(),
    )
