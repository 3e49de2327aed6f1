"""License detection using an ordered table of regex rules.

Running hundreds of regular expressions over every text would be slow, so a rule runs only on texts
that contain one of its keywords. Several rules can match the same statement: "GNU Lesser General
Public License" contains the name of another license. Detections nested in a longer one are
therefore dropped, and remaining overlaps are resolved by priority.

Text is normalized to words joined by single spaces. Words are runs of ASCII alphanumeric or
non-ASCII characters, with A-Z lowercased, and are indexed from 0.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from carrylens.llm.batches import map_chunks, iter_rows

NO_LICENSE = "-"

_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_WORD_GAP_PATTERN = "(?: [^ ]+){0,8}?"
_DETECTIONS_SCHEMA = (
    "array<struct<label: string, start: long, end: long, confidence: double>>"
)


class LicenseRule(NamedTuple):
    """A whole-word regular expression whose matches must each contain one of ``keywords``.

    ``confidence`` is also the rule's priority. A rule labelled ``NO_LICENSE`` is never reported
    and only suppresses overlapping detections.
    """

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


class Detection(NamedTuple):
    """A rule match spanning word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    label: str
    start: int
    end: int
    confidence: float


# Literal phrases that are always reported, regardless of overlapping rule matches.
BASE_PHRASES = (
    LicenseRule("cc-by", ("cc",), "cc by", 0.5),
    LicenseRule("gpl", ("general",), "general public license", 0.5),
    LicenseRule("reserved", ("reserved",), "all rights reserved", 0.5),
)


def load_built_in_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt`` in file order."""
    rules, confidence = [], 0.0
    for line in (
        files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines()
    ):
        if line.startswith("["):
            confidence = float(line.strip("[]"))
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            expanded = pattern.replace(" ...", _WORD_GAP_PATTERN)
            rules.append(
                LicenseRule(label, tuple(keywords.split(",")), expanded, confidence)
            )
    return rules


def scan_licenses(
    docs_df: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return ``n_words``, ``base`` phrase matches, resolved ``detections`` and ``score`` per row.

    Both arrays are sorted by position. The score is the probability that at least one reported
    label is correct, using each label's highest confidence; it is 0 for texts with no labels,
    including empty ones. Priority ties between overlapping detections are broken by longer match,
    then by earlier rule. Duplicate rows are preserved. The scan does not require a shuffle.
    """
    scanner = LicenseScanner(load_built_in_rules() if rules is None else rules)

    def scan_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in iter_rows(batch, "doc_id", "text"):
            yield doc_id, *scanner.scan(text or "")

    schema = f"doc_id long, n_words long, base {_DETECTIONS_SCHEMA}, detections {_DETECTIONS_SCHEMA}"
    return map_chunks(
        docs_df.select("doc_id", "text"), f"{schema}, score double", scan_batch
    )


class LicenseScanner:
    """Matches text against license rules indexed by keyword."""

    def __init__(self, rules: Sequence[LicenseRule]) -> None:
        self._rules = [*BASE_PHRASES, *rules]
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(self._rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated)

    def scan(self, text: str) -> tuple[int, list[Detection], list[Detection], float]:
        """Return the word count, base phrase matches, detections and score for a text."""
        words = text.encode().translate(_NORMALIZATION_TABLE).split()
        rule_ids = sorted(
            {
                i
                for word in self._keywords.intersection(words)
                for i in self._gated[word]
            }
        )
        normalized_text = f" {b' '.join(words).decode()} " if rule_ids else ""
        base_matches, rule_matches = [], []
        for rule_id in rule_ids:
            matches = _find_matches(self._rules[rule_id], normalized_text)
            (base_matches if rule_id < len(BASE_PHRASES) else rule_matches).extend(
                matches
            )
        detections = [
            d
            for d in _resolve_overlaps(_drop_nested_detections(rule_matches))
            if d.label != NO_LICENSE
        ]

        by_confidence = sorted(base_matches + detections, key=lambda d: d.confidence)
        max_confidence_by_label = {d.label: d.confidence for d in by_confidence}
        score = 1.0 - math.prod(
            1 - confidence for confidence in max_confidence_by_label.values()
        )
        return (
            len(words),
            _sort_by_position(base_matches),
            _sort_by_position(detections),
            score,
        )


def _sort_by_position(detections: list[Detection]) -> list[Detection]:
    return sorted(detections, key=lambda d: d.start)


def _find_matches(rule: LicenseRule, normalized_text: str) -> Iterator[Detection]:
    word_offset = char_offset = 0
    for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text):
        word_offset += normalized_text.count(" ", char_offset, match.start())
        char_offset = match.start()
        yield Detection(
            rule.label, word_offset, word_offset + match[0].count(" "), rule.confidence
        )


def _drop_nested_detections(detections: list[Detection]) -> list[Detection]:
    """Drop detections contained in a longer detection, preserving input order."""
    outer_spans, max_end = set(), 0
    for start, negated_end in sorted({(d.start, -d.end) for d in detections}):
        if -negated_end > max_end:
            max_end = -negated_end
            outer_spans.add((start, max_end))
    return [d for d in detections if (d.start, d.end) in outer_spans]


def _resolve_overlaps(detections: list[Detection]) -> Iterator[Detection]:
    """Greedily select non-overlapping detections by descending confidence, then length."""
    covered_offsets: set[int] = set()
    for detection in sorted(detections, key=lambda d: (-d.confidence, d.start - d.end)):
        if covered_offsets.isdisjoint(range(detection.start, detection.end)):
            covered_offsets.update(range(detection.start, detection.end))
            yield detection
