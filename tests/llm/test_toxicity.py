"""Tests for held-out toxicity accuracy and sentence attribution. The insults are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from carrylens.llm.noisy_or import Bags, NoisyOr, fit_noisy_or
from carrylens.llm.queries import toxicity_scores
from carrylens.llm.tables import read_table
from carrylens.llm.toxicity import ToxicityModel, train_toxicity
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import values

LABELS = "doc_id long, toxic int"


def test_learns_sentence_attribution_from_document_labels(spark):
    rng = random.Random(1)
    texts = []
    toxic_sentences = {}
    for doc_id in range(900):
        sentences = [f"{generate_text(rng, 8)}. " for _ in range(rng.randint(2, 30))]
        if doc_id % 5 == 0:
            insult = rng.choice(["Zorgh", "wyxf"]) + generate_text(rng, 1)
            toxic_sentences[doc_id] = f"İ {generate_text(rng, 3)} {insult}! "
            sentences.insert(rng.randrange(len(sentences)), toxic_sentences[doc_id])
        texts.append("".join(sentences))
    texts.append("".join(f"{generate_text(rng, 8)}. " for _ in range(20_000)))
    labels = [(doc_id, int(doc_id in toxic_sentences)) for doc_id in range(600)]

    docs = documents(spark, texts)
    model = train_toxicity(
        docs, table(spark, LABELS, labels), max_examples_per_label=300
    )
    for row in model.score(docs.where("doc_id >= 600")).collect():
        assert row.predicted == (row.doc_id in toxic_sentences)
        flagged_sentences = [
            texts[row.doc_id][span.start : span.end] for span in row.sentences
        ]
        assert flagged_sentences == (
            [toxic_sentences[row.doc_id]] if row.predicted else []
        )


def test_sentence_scores_combine_by_noisy_or(spark):
    model = ToxicityModel(
        [" meh "], NoisyOr(np.array([30 + np.log(0.5)]), bias=-30, log_leak=-30)
    )
    docs = documents(spark, ["Fine. Meh, well. So. Yes.", "meh\nfine. Meh. So", "mehr"])
    one_match, two_matches, no_match = values(model.score(docs).drop("doc_id"))
    assert one_match == (pytest.approx(0.2), 0, [])
    assert two_matches[:2] == (pytest.approx(0.36), 1)
    assert [(span["start"], span["end"]) for span in two_matches[2]] == [
        (0, 4),
        (10, 15),
    ]
    assert no_match == (pytest.approx(0), 0, [])


def test_detects_single_insult_regardless_of_document_length(spark):
    # Of 400 documents with 22 sentences each, the first 100 contain the insult; 75 of those are toxic.
    insult_doc_ids = np.arange(100)
    labels = np.arange(400) < 75
    bags = Bags(
        labels,
        np.ones(400),
        np.full(400, 22),
        insult_doc_ids,
        insult_doc_ids,
        np.zeros(100, int),
    )
    model = ToxicityModel([" zorgh "], fit_noisy_or(bags, n_features=1))
    insult = "You zorgh! "
    clean_sentence = "The river rose in the night once more. "
    texts = [insult + clean_sentence * count for count in (21, 2_500, 25_000)] + [
        clean_sentence * 25_000
    ]
    *toxic_rows, clean_row = model.score(documents(spark, texts)).collect()
    for row in toxic_rows:
        assert row.predicted and row.score == pytest.approx(0.75, abs=0.05)
        assert [(span.start, span.end) for span in row.sentences] == [(0, len(insult))]
    assert not clean_row.predicted


def test_held_out_accuracy_on_sample(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, tables_dir).join(
        read_table(spark, tables_dir, "labels"), "doc_id"
    )
    held_out_rows = values(scored_df.where("held_out"), "predicted", "toxic", "quality")
    predicted, toxic, is_prose = np.array(held_out_rows, bool).T
    assert 2 * (predicted & toxic).sum() / (predicted.sum() + toxic.sum()) > 0.93
    # Measure recall on prose only: some low-quality texts are labelled toxic but contain no insult.
    assert toxic[predicted].mean() > 0.93 and predicted[toxic & is_prose].mean() > 0.93


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    baseline_rows = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in baseline_rows
    )
    is_held_out = col("doc_id").isin(
        [row.doc_id for row in baseline_rows if row.held_out]
    )
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_table(spark, sample_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        baseline_rows
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(3, 0)],
        [(3, 1), (4, 1)],
        [(None, 1), (0, 1), (3, None), (4, 0), (4, 1), (5, 0)],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, "a", None, None)]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "toxic score order"
    )
    model = train_toxicity(
        docs, with_conflicting_columns(table(spark, LABELS, labels), "text")
    )
    scores = values(model.score(docs), "score")
    assert len(scores) == len(rows) and scores[:2] == [0, 0]
    assert all(0 <= score <= 1 for score in scores)
    assert model.score(docs.limit(0)).collect() == []
