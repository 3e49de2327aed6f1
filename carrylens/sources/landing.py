"""The landing directory, where pollers write one record per venue poll with its raw responses."""

from pyspark.sql import DataFrame, SparkSession

from carrylens.schema import POLLS_SCHEMA, STRING, columns, enforce_schema

# Spark stores the raw text of a malformed JSON line in the _corrupt_record column.
POLLS_WITH_CORRUPT_RECORD_SCHEMA = columns(POLLS_SCHEMA, _corrupt_record=STRING)


def land_polls(polls_df: DataFrame, path: str) -> None:
    """Append polls to a landing directory as JSON Lines files."""
    enforce_schema(polls_df, POLLS_SCHEMA).write.mode("append").json(path)


def read_polls(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Read landed polls. Responses stay unparsed, so a malformed one can't fail the read."""
    return spark.read.schema(POLLS_SCHEMA).format(file_format).load(path)
