"""Pipeline tests on a synthetic corpus with a case for each stage. The credential is fake."""

import random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from carrylens.llm.tables import read_table, write_and_reload
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import values


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    tables_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text, texts = generate_text(rng, 30), {
        doc_id: generate_text(rng, 120) for doc_id in range(150)
    }
    texts |= {
        200: texts[0].replace(" ", " ### "),
        201: texts[1],
        202: texts[2] + " more",
    }
    texts |= {
        203: f"{generate_text(rng, 90)} {benchmark_text}",
        204: f"{generate_text(rng, 90)} token=k3J9x0Qw7Lp2",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=300))
    rows = [
        (doc_id, text, "en", ["a", "b", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, [*rows, rows[5]])
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    with_conflicting_columns(docs, "row kept size spans").write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    table(spark, "item_id long, text string", [(0, benchmark_text)]).write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def test_each_stage_affects_only_expected_documents(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    removed_ids = []
    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        input_docs = docs
        docs = write_and_reload(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        removed_ids.append(
            set(values(input_docs, "doc_id")) - set(values(docs, "doc_id"))
        )
    assert removed_ids == [{200, *range(300, 306)}, {201, 202}, {203}, set()]
    assert docs.count() == 151 and docs.where("n_chars != length(text)").isEmpty()
    assert values(docs.where(col("text").endswith("token=<SECRET>")), "doc_id") == [204]

    source_counts = dict(
        values(mix_stage(spark, docs, corpus_dir).groupBy("source").count())
    )
    assert source_counts == pytest.approx(
        {"a": 151 * 5 / 8, "b": 151 * 2 / 8, None: 151 / 8}, abs=1
    )


def test_empty_corpus_produces_empty_output(spark, corpus_dir, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
