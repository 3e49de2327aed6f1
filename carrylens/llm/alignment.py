"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


class Alignment(NamedTuple):
    """The best alignment score and its span in the passage; ``end`` is exclusive."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, finding its start by aligning the reversed prefixes."""
    score, query_end, passage_end = _find_best_alignment_end(query, passage)
    _, _, length = _find_best_alignment_end(
        query[:query_end][::-1], passage[:passage_end][::-1]
    )
    return Alignment(score, passage_end - length, passage_end)


def _find_best_alignment_end(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the score matrix's maximum and its position, keeping only one row in memory.

    The gap penalty is linear, so gaps within a row can be scored with a cumulative maximum.
    """
    gap_penalties = np.arange(len(passage) + 1) * -GAP_SCORE
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, start=1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH_SCORE, MISMATCH_SCORE),
            row[1:] + GAP_SCORE,
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_penalties) - gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = int(row[passage_end]), query_end, passage_end
    return best
