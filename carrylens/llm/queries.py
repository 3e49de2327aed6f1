"""Queries that run the corpus operators with default settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    size,
    sort_array,
    transform,
)

from carrylens.llm.decontamination import find_leaks
from carrylens.llm.extraction import extract_main_text
from carrylens.llm.jaccard import find_near_duplicate_groups
from carrylens.llm.licenses import scan_licenses
from carrylens.llm.mixing import Mixture, assign_round_robin_weights
from carrylens.llm.quality import evaluate_quality
from carrylens.llm.tables import read_table
from carrylens.llm.toxicity import train_toxicity

SOURCE_WEIGHTS = (5, 2, 1)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate documents against the quality thresholds for their language and source."""
    return evaluate_quality(read_table(spark, tables_dir, "documents"))


def jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and an 80% Jaccard threshold."""
    return find_near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sampled word counts per document, using round-robin source weights of 5, 2 and 1."""
    docs_df = read_table(spark, tables_dir, "documents")
    return Mixture(docs_df, assign_round_robin_weights(docs_df, SOURCE_WEIGHTS)).plan()


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity, excluding the 25% ``held_out`` labels from training."""
    docs_df = read_table(spark, tables_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(
        docs_df, read_table(spark, tables_dir, "labels").where(~is_held_out)
    )
    spans = transform(
        "sentences", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        array_join(spans, ",").alias("sentences"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents containing verbatim or edited benchmark items, with match positions."""
    docs_df, benchmark_df = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs_df, benchmark_df)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's license labels and its first and last base phrase positions."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "detections.label")).alias("labels"),
        "score",
    )
