"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from carrylens.llm.decontamination import drop_leaks
from carrylens.llm.jaccard import drop_near_duplicates
from carrylens.llm.mixing import Mixture, assign_round_robin_weights
from carrylens.llm.quality import filter_quality
from carrylens.llm.queries import SOURCE_WEIGHTS
from carrylens.llm.secrets import SecretScan
from carrylens.llm.tables import read_table, write_and_reload
from carrylens.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that fail the quality rules for their language and source."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live credentials with a placeholder and recompute ``n_chars``. Drops no documents."""
    return (
        SecretScan(docs).redacted().withColumn("n_chars", length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and number the document copies."""
    return Mixture(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).documents()


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables_dir).write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
