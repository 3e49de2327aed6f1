"""Exact token counts, updated incrementally after edits.

``index_tokens`` encodes a corpus once and builds a small segment tree that can be stored with each
document. Cleaning steps that change a few characters then re-encode only the affected regions.
"""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, struct

from carrylens.llm.batches import map_chunks, iter_rows
from carrylens.llm.token_tree import LEAF_CHARS, Edit, TokenTree

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for this family of byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_INDEX_SCHEMA = "doc_id long, text string, n_tokens long, char_sums array<int>, token_sums array<int>"
_MAX_CACHED_CHARS = 4_000_000


class TokenCounter:
    """Counts tokens using the BPE ranks in a ``.tiktoken`` file.

    The file is read on the driver and its contents are serialized with the tasks. It defaults to
    ``DEFAULT_RANKS_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, ranks_path: str | None = None) -> None:
        path = Path(ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        self._ranks_file = path.read_bytes()
        self._split = regex.compile(PRE_TOKEN_PATTERN)
        self._counts: _PreTokenCountCache | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_counts": None}

    def __call__(self, text: str) -> int:
        """Count the tokens in ``text``, treating special tokens as ordinary text."""
        if self._counts is None:
            self._counts = _PreTokenCountCache(self._ranks_file)
        return sum(map(self._counts.__getitem__, self._split.findall(text)))


class _PreTokenCountCache(dict):
    """A size-bounded cache of token counts per pre-token, populated on first access."""

    def __init__(self, ranks_bytes: bytes) -> None:
        lines = map(bytes.split, ranks_bytes.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._chars = 0

    def __missing__(self, pre_token: str) -> int:
        if self._chars > _MAX_CACHED_CHARS:
            self.clear()
            self._chars = 0
        self._chars += len(pre_token)
        count = self[pre_token] = len(self._encoding.encode_ordinary(pre_token))
        return count


def index_tokens(
    docs: DataFrame, counter: TokenCounter, *, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Build the token index for each document.

    Returns ``doc_id``, ``text``, ``n_tokens`` and the tree as ``char_sums`` and ``token_sums``.
    Null text becomes an empty string with 0 tokens. Rows are not deduplicated.
    """

    def index_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in iter_rows(batch, "doc_id", "text"):
            tree = TokenTree.of(text or "", counter, leaf_chars)
            yield doc_id, text or "", tree.total, tree.chars, tree.tokens

    return map_chunks(docs.select("doc_id", "text"), _TOKEN_INDEX_SCHEMA, index_batch)


def with_edits(indexed_docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Join each document's edits onto it as an ``edits`` array column.

    The ``edits`` table has ``doc_id``, ``start``, ``end`` and ``replacement`` columns. Edits are
    deduplicated, and those with no matching document are ignored.
    """
    distinct_edits = collect_set(struct("start", "end", "replacement")).alias("edits")
    return indexed_docs.drop("edits").join(
        edits.groupBy("doc_id").agg(distinct_edits), "doc_id", "left"
    )


def apply_edits(
    indexed_docs: DataFrame,
    edits: Column | str,
    counter: TokenCounter,
    *,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply edits and return the updated index with ``n_tokens_before`` and ``n_chars_encoded``.

    ``edits`` is an array column of ``start``, ``end`` and ``replacement`` structs. Offsets are code
    point positions in the current text and are clamped to its bounds. Edits are ordered by start,
    end and replacement, and an overlapping edit is trimmed to start at the end of the previous one.
    A null replacement deletes the range. A null array, edit or offset is a no-op. The result can
    be edited again.
    """

    def edit_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text, char_sums, token_sums, raw_edits in iter_rows(
            batch, *batch.schema.names
        ):
            valid_edits = [
                Edit(edit["start"], edit["end"], edit["replacement"] or "")
                for edit in raw_edits or ()
                if edit and edit["start"] is not None and edit["end"] is not None
            ]
            tree = TokenTree(char_sums, token_sums)
            n_tokens_before = tree.total
            edited_text, n_chars_encoded = tree.edit(
                text, valid_edits, counter, leaf_chars
            )
            yield doc_id, edited_text, tree.total, tree.chars, tree.tokens, n_tokens_before, n_chars_encoded

    edits_col = (col(edits) if isinstance(edits, str) else edits).alias("edits")
    input_df = indexed_docs.select(
        "doc_id", "text", "char_sums", "token_sums", edits_col
    )
    return map_chunks(
        input_df,
        f"{_TOKEN_INDEX_SCHEMA}, n_tokens_before long, n_chars_encoded long",
        edit_batch,
    )
