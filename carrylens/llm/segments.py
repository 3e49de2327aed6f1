"""Signatures for a partition-based set similarity join (Deng, Li, Wen and Feng, 2015).

Similar sets differ in few elements. If the element universe is partitioned into more segments than
that, the sets match exactly in at least one segment and differ by at most one element in many. The
segment count depends on the size *band* of the smaller set; a band is identified by its maximum
size. Signatures are sums of element hashes, so collisions can add candidates but never drop any.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carrylens.llm.batches import hash_ngrams, hash_words

PARITY_WORDS = 16

_FIRST_BAND_SIZE = 8
_BAND_GROWTH = 1.6

# Extra segments beyond the minimum let a set skip those with long posting lists.
_SPARE_SEGMENTS_SHARE = 0.2
_SPARE_SEGMENTS = 3


def parity_bitmap(elements: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """Flip one bit per element, so Hamming distance is at most the symmetric difference size."""
    n_bits = 64 * words
    return np.packbits(np.bincount(elements % n_bits, minlength=n_bits) & 1).view(
        np.int64
    )


class SegmentedSet(NamedTuple):
    """A set partitioned into the segments of one size band."""

    elements: np.ndarray
    segment_of: np.ndarray
    subsets: np.ndarray

    def occupied(self) -> np.ndarray:
        """Return the signatures of non-empty segments, in segment order."""
        return self.subsets[
            np.bincount(self.segment_of, minlength=len(self.subsets)) > 0
        ]

    def deletions(self) -> np.ndarray:
        """Return each element's segment signature with that element removed."""
        return self.subsets[self.segment_of] - self.elements

    def postings(self) -> np.ndarray:
        """Return the set's index keys. One-deletion keys are bitwise inverted."""
        return np.concatenate([self.subsets, ~self.deletions()])

    def lookups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return segments, distances and keys; a key finds sets at that distance in that segment.

        A set at distance 1 has either one extra or one missing element.
        """
        segments = np.arange(len(self.subsets))
        keys = np.concatenate([self.subsets, ~self.subsets, self.deletions()])
        distances = (np.arange(len(keys)) >= len(segments)).astype(np.int64)
        return np.concatenate([segments, segments, self.segment_of]), distances, keys


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over ``width``-word shingles, with a match threshold of ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set, with A-Z lowercased. A short text is a single shingle."""
        words = text.encode().lower().split()
        shifted_words = (words[i:] for i in range(min(self.width, len(words))))
        return set(zip(*shifted_words, strict=False))

    def hashed_shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as distinct 64-bit hashes."""
        word_hashes, offsets = hash_words(pc.ascii_lower(texts))
        ngram_hashes = hash_ngrams(word_hashes, self.width).view(np.int64)
        for start, end in pairwise(offsets.tolist()):
            if end - start < self.width:
                yield hash_ngrams(word_hashes[start:end], max(end - start, 1)).view(
                    np.int64
                )
            else:
                sorted_hashes = np.sort(ngram_hashes[start : end - self.width + 1])
                yield sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]

    def band(self, size: int) -> int:
        """Return the band for a set size. Bands are wide enough that a set needs at most two."""
        upper_bound = _FIRST_BAND_SIZE
        while upper_bound < size:
            upper_bound = max(
                math.ceil(upper_bound * _BAND_GROWTH), self.largest_partner(upper_bound)
            )
        return upper_bound

    def bands(self, size: int) -> list[int]:
        """Return the bands in which a set can be matched, or an empty list for an empty set."""
        min_match_size = -(-size * self.percent // 100)
        return sorted({self.band(min_match_size), self.band(size)}) if size else []

    def largest_partner(self, size: int) -> int:
        """Return the maximum size of a set that can match one of the given size."""
        return size * 100 // self.percent

    def max_distance(self, size: int, other_size: int) -> int:
        """Return the maximum symmetric difference size for matching sets of the given sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def max_distance_in(self, band: int, size: int) -> int:
        """Return the maximum symmetric difference size between a set and a match in ``band``."""
        return self.max_distance(
            size, self.largest_partner(size) if size <= band else band
        )

    def segment(self, elements: np.ndarray, band: int) -> SegmentedSet:
        """Partition a set of hashes into the segments of a band."""
        max_distance = self.max_distance_in(band, band)
        n_segments = (
            math.ceil(max_distance * (1 + _SPARE_SEGMENTS_SHARE)) + _SPARE_SEGMENTS
        )
        segment_ids = ((elements >> 32) + 2**31) * n_segments >> 32
        signatures = np.arange(band << 32, (band << 32) + n_segments)
        np.add.at(signatures, segment_ids, elements)
        return SegmentedSet(elements, segment_ids, signatures)
