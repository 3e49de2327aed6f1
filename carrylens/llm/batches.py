"""Running Python over texts a few megabytes at a time, and hashing their words with Arrow."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 1024 * 1024

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_chunks(
    rows: DataFrame, schema: str, produce: Callable[[pa.RecordBatch], Iterable[tuple]]
) -> DataFrame:
    """The tuples that ``produce`` makes of the rows, as a table with the given schema.

    It is shown about ``PIECE_BYTES`` of text at a time, so a task's memory follows the longest
    row and not the size of its partition. Bytes that are no UTF-8 arrive as U+FFFD.
    """
    result = StructType.fromDDL(schema)
    layout = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch):
                if columns := list(zip(*produce(piece), strict=True)):
                    yield pa.record_batch(
                        list(map(pa.array, columns, layout.types)), layout
                    )

    texts = [name for name, kind in rows.dtypes if kind in ("string", "void")]
    valid = rows.withColumns({name: make_valid_utf8(name) for name in texts})
    return valid.mapInArrow(run, result)


def iter_rows(piece: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """Some columns of a piece, row by row, as Python values."""
    return zip(*(piece[name].to_pylist() for name in names), strict=True)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (pa.string(), pa.large_string()):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of the texts, and the bounds of each text's share of them."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten()
    coded = words.dictionary_encode()
    vocabulary = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    words_before = np.concatenate([[0], np.cumsum(is_word)])
    return (
        hashes[coded.indices.to_numpy()[is_word]],
        words_before[split.offsets.to_numpy()],
    )


def hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for every run of ``width`` consecutive word hashes, by its first word."""
    count = max(len(words) - width + 1, 0)
    runs = np.zeros(count, np.uint64)
    for offset in range(width):
        runs += words[offset : offset + count]
        runs *= _HASH_MULTIPLIER
        runs ^= runs >> np.uint64(29)
    return runs
