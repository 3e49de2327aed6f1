"""Verify that copied day partitions contain the same rows as the original, ignoring row order."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, shiftright, xxhash64

from carrylens.session import run_concurrently
from carrylens.sources.table import Table


class CopyMismatchError(RuntimeError):
    """Raised when a rewritten or copied day partition doesn't match its source rows."""


class _Digest(NamedTuple):
    rows: int
    hash_xor: int
    hash_sum: int


def verify_copy(table: Table, original: DataFrame, copy: DataFrame) -> None:
    """Raise ``CopyMismatchError`` if the row count or checksums differ for any day."""
    expected, actual = run_concurrently(
        table.spark,
        [
            lambda: _compute_digests(table, original),
            lambda: _compute_digests(table, copy),
        ],
    )
    mismatched_days = sorted(
        day for day in expected | actual if expected.get(day) != actual.get(day)
    )
    if mismatched_days:
        raise CopyMismatchError(
            f"the copy differs on {', '.join(map(str, mismatched_days))}"
        )


def _compute_digests(table: Table, df: DataFrame) -> dict[date, _Digest]:
    row_hash = xxhash64(*table.schema.names)
    # Duplicates cancel out in the XOR but not in the sum, which uses the top 24 bits to avoid overflow.
    checksums = bit_xor(row_hash), F.sum(shiftright(row_hash, 40))
    digests_df = df.groupBy(table.row_day()).agg(count("*"), *checksums)
    return {day: _Digest(*totals) for day, *totals in digests_df.collect()}
