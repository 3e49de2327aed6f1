"""Small synthetic corpora and pure-Python reference implementations of shared operator logic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from carrylens.operators.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Texts that tend to break code: null, blank, very short, non-ASCII, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "İß É é\u00a0x 😀 雲\u2028\x00 \x1c end\n",
    "x" * 200_000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English documents from a single source, with ids starting at 0."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "en", "web") for n, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's own, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("extra") for name in [*column_names.split(), "odd.name"]}
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_words(rng: random.Random, num_words: int, syllables: int = 3) -> list[str]:
    def generate_word() -> str:
        num_syllables = rng.randint(1, syllables)
        return "".join(
            rng.choice("bdklmnprst") + rng.choice("aeiou") for _ in range(num_syllables)
        )

    return [generate_word() for _ in range(num_words)]


def generate_text(rng: random.Random, num_words: int, syllables: int = 3) -> str:
    return " ".join(generate_words(rng, num_words, syllables))


def with_replaced_words(
    rng: random.Random, original: Sequence[str], num_replacements: int
) -> str:
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_replacements):
        edited[index] = f"new{rng.getrandbits(30)}"
    return " ".join(edited)
