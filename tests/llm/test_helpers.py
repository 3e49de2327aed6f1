"""Tests for the join and Python batching helpers shared by the operators."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, unhex, when

from carrylens.llm.batches import CHUNK_BYTES, map_chunks, iter_rows
from carrylens.llm.jaccard import find_near_duplicate_groups
from carrylens.llm.joins import join_with_bloom_filter, join_salted
from carrylens.session import get_shared_dir
from tests.llm.corpora import documents
from tests.rows import values


@pytest.fixture
def sides(spark):
    """Return skewed rows (a third share a key, some keys are null) and a lookup with duplicate keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 > 0, col("id"))
    lookup_df = spark.range(40).select(
        (col("id") % 30 * 7).alias("key"), col("id").alias("found")
    )
    return spark.range(3000).withColumn("key", key), lookup_df


def collect_matches(joined_df) -> list[tuple]:
    return sorted(values(joined_df, "id", "found"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(sides, how):
    skewed_df, lookup_df = sides
    expected = collect_matches(skewed_df.join(lookup_df, "key", how))
    assert (
        collect_matches(join_salted(skewed_df, lookup_df, "key", how, by="id"))
        == expected
    )


def test_bloom_filter_join_matches_left_join(sides):
    skewed_df, lookup_df = sides
    expected = collect_matches(skewed_df.join(lookup_df, "key", "left"))
    assert (
        collect_matches(
            join_with_bloom_filter(skewed_df, lookup_df, "key", max_filter_bytes=64)
        )
        == expected
    )


def test_map_chunks_bounds_chunk_size_and_replaces_invalid_utf8(spark):
    invalid_utf8 = concat(repeat(lit("x"), 99_999), unhex(lit("FF")).cast("string"))
    texts = spark.range(0, 100, 1, 1).select(invalid_utf8.alias("text"))

    def describe_chunk(chunk):
        return ((chunk.num_rows, text[-1]) for (text,) in iter_rows(chunk, "text"))

    actual = values(map_chunks(texts, "rows long, last string", describe_chunk))
    assert len(actual) == 100 and {last_char for _, last_char in actual} == {"\ufffd"}
    assert max(actual)[0] <= CHUNK_BYTES // 100_000 + 1


def test_operator_cleans_up_intermediate_files(spark):
    scratch_dir = Path(get_shared_dir(spark).removeprefix("file:"), "carrylens")
    existing_paths = set(scratch_dir.glob("*"))
    find_near_duplicate_groups(documents(spark, ["the same text"] * 2))
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
