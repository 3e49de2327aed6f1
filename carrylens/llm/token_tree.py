"""A segment tree over pre-tokens for incrementally updating a text's token count after edits.

A BPE tokenizer first splits text into pre-tokens and never merges across them, so token counts can
be summed over any partition of the text into chunks of whole pre-tokens. These chunks are the
leaves. Each node stores the character and token counts of its subtree: character counts map an
offset to its leaf, and the root's token count is the total for the text.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

LEAF_CHARS = 256

# Pre-token boundaries that depend only on the two adjacent characters: non-whitespace followed by
# whitespace, or a letter or digit followed by punctuation.
_SAFE_BOUNDARY = re.compile(r"\S(?=[ \t\n\r])|[^\W_](?=[!-/:-@\[-`{-~、。，])")

# A leaf that grows beyond this many chunks is split, which requires rebuilding the tree.
_MAX_LEAF_GROWTH_FACTOR = 4

TokenCountFn = Callable[[str], int]


class Edit(NamedTuple):
    """A replacement of the code points in the range ``[start, end)``."""

    start: int
    end: int
    replacement: str


class _EditRegion(NamedTuple):
    first_leaf: int
    last_leaf: int
    start: int
    end: int
    edits: list[Edit]


class TokenTree:
    """Character and token sums in heap layout: the root at index 1, leaves in the second half."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def of(
        cls, text: str, count_tokens: TokenCountFn, leaf_chars: int = LEAF_CHARS
    ) -> "TokenTree":
        """Build a tree by tokenizing the full text."""
        chunks = list(_split_into_chunks(text, leaf_chars))
        return cls(
            _build_sum_tree([len(chunk) for chunk in chunks]),
            _build_sum_tree([count_tokens(chunk) for chunk in chunks]),
        )

    @property
    def total(self) -> int:
        """The number of tokens in the text."""
        return self.tokens[1]

    def edit(
        self,
        text: str,
        edits: Iterable[Edit],
        count_tokens: TokenCountFn,
        leaf_chars: int = LEAF_CHARS,
    ) -> tuple[str, int]:
        """Apply edits and return the new text and the number of characters re-encoded.

        ``text`` must be the tree's current text. All offsets are relative to it and clamped to its
        bounds. Edits are applied in sorted order, and an overlapping edit is trimmed to start at
        the end of the previous one.
        """
        parts = []
        changed_leaves = {}
        position = 0
        n_chars_encoded = 0
        for region in self._regions(_normalize_edits(edits, len(text))):
            rewritten = _apply_region_edits(text, region)
            chunk_sizes = [
                (len(chunk), count_tokens(chunk))
                for chunk in _split_into_chunks(rewritten, leaf_chars)
            ]
            for i, leaf in enumerate(range(region.first_leaf, region.last_leaf + 1)):
                changed_leaves[leaf] = (
                    chunk_sizes[i:]
                    if leaf == region.last_leaf
                    else chunk_sizes[i : i + 1]
                )
            parts += [text[position : region.start], rewritten]
            position = region.end
            n_chars_encoded = n_chars_encoded + len(rewritten)

        if any(
            len(chunk_sizes) > _MAX_LEAF_GROWTH_FACTOR
            for chunk_sizes in changed_leaves.values()
        ):
            self._rebuild(changed_leaves)
        else:
            for leaf, chunk_sizes in changed_leaves.items():
                self._update(
                    leaf,
                    sum(size[0] for size in chunk_sizes),
                    sum(size[1] for size in chunk_sizes),
                )
        return "".join([*parts, text[position:]]), n_chars_encoded

    def _regions(self, edits: Iterable[Edit]) -> list[_EditRegion]:
        """Return the leaf ranges affected by the edits, with one character of context per side.

        The context keeps the two characters around each range boundary unchanged, so it remains a
        valid pre-token boundary.
        """
        regions: list[_EditRegion] = []
        for edit in edits:
            first_leaf, start = self._leaf_at(max(edit.start - 1, 0))
            last_leaf, last_start = self._leaf_at(edit.end)
            end = last_start + self.chars[last_leaf]
            if regions and first_leaf <= regions[-1].last_leaf:
                regions[-1] = regions[-1]._replace(last_leaf=last_leaf, end=end)
            else:
                regions.append(_EditRegion(first_leaf, last_leaf, start, end, []))
            regions[-1].edits.append(edit)
        return regions

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing ``offset`` (clamped to the last character) and its start."""
        node = 1
        start = 0
        offset = min(offset, self.chars[1] - 1)
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _update(self, leaf: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[leaf]
        token_delta = tokens - self.tokens[leaf]
        node = leaf
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _rebuild(self, changed_leaves: dict[int, list[tuple[int, int]]]) -> None:
        """Rebuild the tree to fit additional leaves, reusing the counts of unchanged leaves."""
        leaves = range(len(self.chars) // 2, len(self.chars))
        sizes_per_leaf = (
            changed_leaves.get(leaf, [(self.chars[leaf], self.tokens[leaf])])
            for leaf in leaves
        )
        chunk_sizes = [size for sizes in sizes_per_leaf for size in sizes if size[0]]
        self.chars, self.tokens = (
            _build_sum_tree(values) for values in zip(*chunk_sizes, strict=True)
        )


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + list(leaves) + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


def _split_into_chunks(text: str, leaf_chars: int) -> Iterator[str]:
    """Yield chunks of whole pre-tokens, split at the first safe boundary after ``leaf_chars``."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + leaf_chars - 1)
        end = boundary.end() if boundary else len(text)
        yield text[start:end]
        start = end


def _normalize_edits(edits: Iterable[Edit], text_length: int) -> Iterator[Edit]:
    position = 0
    for edit in sorted(edits):
        start = min(max(edit.start, position), text_length)
        position = min(max(edit.end, start), text_length)
        yield Edit(start, position, edit.replacement)


def _apply_region_edits(text: str, region: _EditRegion) -> str:
    parts, position = [], region.start
    for edit in region.edits:
        parts += [text[position : edit.start], edit.replacement]
        position = edit.end
    return "".join([*parts, text[position : region.end]])
