"""Tests that incremental token counts after edits match a full re-encoding of the text."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from carrylens.llm.token_tree import Edit, TokenTree
from carrylens.llm.tokens import (
    DEFAULT_RANKS_FILE,
    PRE_TOKEN_PATTERN,
    TokenCounter,
    apply_edits,
    index_tokens,
    with_edits,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import values

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"
TEXT_FRAGMENTS = [
    *" \n\t'.,_1é雲。😀\u00a0\x1c\u0301",
    "  ",
    "'s",
    "'ll",
    "re",
    "the",
    "ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter()


@pytest.fixture(scope="module")
def encoded_length():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("leaf_chars", [1, 5, 40])
def test_token_count_stays_exact_after_repeated_edits(
    counter, encoded_length, leaf_chars
):
    rng = random.Random(leaf_chars)
    for _ in range(100):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(80)))
        tree = TokenTree.of(text, counter, leaf_chars)
        for _ in range(15):
            offsets = sorted(rng.sample(range(len(text) + 6), 2 * rng.randrange(4)))
            edits, expected = [], text
            for start, max_end in reversed(
                list(zip(offsets[::2], offsets[1::2], strict=True))
            ):
                end = rng.choice([start, start + 1, max_end])
                if end <= len(text):
                    replacement = "".join(
                        rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 30]))
                    )
                    edits.append(Edit(start, end, replacement))
                    expected = expected[:start] + replacement + expected[end:]
            text, _ = tree.edit(text, edits, counter, leaf_chars)
            assert (text, tree.chars[1], tree.total) == (
                expected,
                len(text),
                encoded_length(text),
            )


def test_edit_reencodes_only_nearby_text(spark, counter, encoded_length, tmp_path):
    text = generate_text(random.Random(1), 100_000)
    index_tokens(documents(spark, [text]), counter).write.parquet(
        str(tmp_path / "index")
    )
    indexed_df = spark.read.parquet(str(tmp_path / "index"))
    for start in (250_000, 7):
        edits = table(spark, EDITS_SCHEMA, [(0, start, start + 3, "new words")])
        indexed_df = apply_edits(with_edits(indexed_df, edits), "edits", counter)
        previous_text = text
        text = text[:start] + "new words" + text[start + 3 :]
        (row,) = indexed_df.collect()
        assert row.text == text and row.n_chars_encoded < 600
        assert (row.n_tokens_before, row.n_tokens) == (
            encoded_length(previous_text),
            encoded_length(text),
        )


def test_handles_edge_case_rows_and_edits(spark, counter, encoded_length):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "abcdefgh"]), "n_tokens edits char_sums"
    )
    edits = [
        (0, 5, 9, "from nothing"),
        (3, -4, 99, None),
        (4, None, 2, "x"),
        (None, 0, 1, "x"),
    ]
    edits += [
        (6, 1, 4, "X"),
        (6, 1, 4, "X"),
        (6, 2, 6, "Y"),
        (6, 8, 0, "!"),
        (99, 0, 0, "x"),
    ]
    indexed_df = index_tokens(docs.union(docs), counter)
    edited_df = apply_edits(
        with_edits(indexed_df, table(spark, EDITS_SCHEMA, edits)), "edits", counter
    )
    texts = ["from nothing", "", EDGE_CASE_TEXTS[2], "", *EDGE_CASE_TEXTS[4:], "aXYgh!"]
    expected = [
        (doc_id, text, encoded_length(text)) for doc_id, text in enumerate(texts)
    ]
    assert sorted(values(edited_df, "doc_id", "text", "n_tokens")) == sorted(
        expected * 2
    )
    assert index_tokens(docs.limit(0), counter).collect() == []


def test_counts_tokens_in_very_long_whitespace_run(counter):
    assert counter(" " * 1_500_000 + "a") == 1_500_000
