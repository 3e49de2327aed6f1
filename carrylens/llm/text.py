"""Text column expressions shared by the operators that run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count, regexp_extract_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(col_name), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an ordered array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regex pattern in the text."""
    return regexp_count(text, lit(pattern)).cast("long")
