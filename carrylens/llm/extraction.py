"""Extract the main text of web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently, by length, stop word density and link density.
Short blocks such as headings can't be classified that way, so the second pass labels them from
their nearest good or bad neighbours.

Markup provides context. Menus, sidebars, comments and other boilerplate are bad regardless of their
text. The article is the element marked up as such, or else the one with the most prose in the first
pass. Within it, a block without stop words is undecided rather than bad, since tables and verse
have none, and the article's boundaries count as good neighbours. An unmarked article may extend
beyond the inferred element, so the surrounding blocks go through both passes as well.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from enum import Enum, auto
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

from carrylens.llm.batches import map_chunks, iter_rows
from carrylens.llm.html_blocks import Block, Box, Region, split_blocks

SHORT_BLOCK_CHARS = 70
LONG_BLOCK_CHARS = 200
LOW_STOP_WORD_DENSITY = 0.10
HIGH_STOP_WORD_DENSITY = 0.18
MAX_LINK_DENSITY = 0.35
MAX_ARTICLE_LINK_DENSITY = 0.65

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the their
    they this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine einen er es für im ist mit nicht sich sie
    und von war wird zu
    au avec ce dans de du elle en est et il la le les ne par pas plus pour que qui se sont sur un
    une
    al como con del el las lo los más no para pero por su una y
    """.split())

# Treat a marked article with no headline as a teaser if the prose outside exceeds it by this factor.
_TEASER_RATIO = 4

# Article scoring weights: the discount for non-prose blocks and the boost for having the headline.
_UNDECIDED_WEIGHT = 0.5
_HEADLINE_WEIGHT = 8

_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\d ]*(reader )?(comments|leave a (comment|reply)|kommentare|commentaires|comentarios)"
    r"[\d ():]*",
    re.IGNORECASE,
)


class BlockLabel(Enum):
    """A block's classification. ``GOOD`` and ``BAD`` are decided; the rest depend on context."""

    GOOD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()
    BAD = auto()


def extract_main_text(
    pages: DataFrame, stop_words: frozenset[str] = STOP_WORDS
) -> DataFrame:
    """Return each row's ``page_id`` and ``url``, the main ``text`` of its ``html``, and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A page that is null, empty or all boilerplate produces an empty string.
    Duplicate rows are preserved. This is a narrow transformation and requires no shuffle.
    """

    def extract_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for page_id, url, html in iter_rows(batch, "page_id", "url", "html"):
            text = extract_page_text(html or "", stop_words)
            yield page_id, url, text, len(text)

    schema = "page_id long, url string, text string, n_chars long"
    return map_chunks(pages.select("page_id", "url", "html"), schema, extract_batch)


def extract_page_text(html: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """Extract the main text of a single page."""
    blocks = split_blocks(html)
    _mark_comments(blocks)
    labels = [_classify_block(block, stop_words) for block in blocks]
    article, is_marked = _find_article_blocks(blocks, labels)
    article_labels = [
        _classify_block(block, stop_words, in_article=True) for block in article
    ]
    content_blocks = list(
        compress(
            article, _classify_by_context(article, article_labels, BlockLabel.GOOD)
        )
    )
    if not is_marked:
        labels = _label_around_article(
            content_blocks, blocks, _apply_length_fallback(blocks, labels)
        )
        content_blocks = compress(
            blocks, _classify_by_context(blocks, labels, BlockLabel.BAD)
        )
    return "\n".join(block.text for block in content_blocks)


def _mark_comments(blocks: Sequence[Block]) -> None:
    """Mark each comment section heading, and the rest of its container, as boilerplate."""
    comments_end = -1
    for index, block in enumerate(blocks):
        if (
            block.tag in _HEADINGS
            and block.tag != "h1"
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            comments_end = max(comments_end, block.box.last)
        if index <= comments_end:
            block.region = Region.FURNITURE


def _mark_threads(blocks: Sequence[Block], article_end: Block) -> None:
    """Mark posts after the article as boilerplate: same-class siblings that start with bylines."""
    end_index = blocks.index(article_end)
    siblings = defaultdict(list)
    for index in range(end_index + 1, len(blocks)):
        box = blocks[index].box
        if box.first == index and box.tag == "div" and box.parent.first > end_index:
            siblings[box.parent, box.classes].append(box)
    for posts in siblings.values():
        if len(posts) > 1 and all(_is_byline(blocks[post.first]) for post in posts):
            for post in posts:
                for block in blocks[post.first : post.last + 1]:
                    block.region = Region.FURNITURE


def _is_byline(block: Block) -> bool:
    return (
        block.tag == "div"
        and len(block.text) < SHORT_BLOCK_CHARS
        and block.text[-1] not in ".!?"
    )


def _classify_block(
    block: Block, stop_words: frozenset[str], *, in_article: bool = False
) -> BlockLabel:
    """Classify a block independently of its neighbours (first pass)."""
    if not _may_be_content(block, in_article):
        return BlockLabel.BAD
    if len(block.text) < SHORT_BLOCK_CHARS:
        return BlockLabel.SHORT
    words = block.text.lower().split()
    density = sum(map(stop_words.__contains__, words)) / len(words)
    is_long = len(block.text) >= LONG_BLOCK_CHARS
    has_high_density = density >= HIGH_STOP_WORD_DENSITY
    if (is_long or has_high_density) if in_article else (is_long and has_high_density):
        return BlockLabel.GOOD
    return (
        BlockLabel.NEARLY_GOOD
        if in_article or density >= LOW_STOP_WORD_DENSITY
        else BlockLabel.BAD
    )


def _may_be_content(block: Block, in_article: bool = False) -> bool:
    if block.region in (Region.FURNITURE, Region.FORM):
        return False
    if in_article:
        return block.tag == "h1" or block.link_density <= MAX_ARTICLE_LINK_DENSITY
    return block.link_density <= MAX_LINK_DENSITY and "©" not in block.text


def _find_article_blocks(
    blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> tuple[list[Block], bool]:
    """Return the article's blocks (possibly none) and whether the markup defines its boundaries."""
    if marked := _get_region_blocks(blocks, labels, Region.ARTICLE):
        return marked, True
    inferred = _infer_article_blocks(blocks, labels)
    main = _get_region_blocks(blocks, labels, Region.MAIN)
    if not inferred or (main and not _is_headline(inferred[0])):
        return main, bool(main)
    _mark_threads(blocks, inferred[-1])
    combined = {*inferred, *main}
    return [block for block in blocks if block in combined], bool(main)


def _get_region_blocks(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], region: Region
) -> list[Block]:
    """Return a region's blocks. Given several articles, use only the one with the headline."""
    headline = next(filter(_is_headline, blocks), None)
    for box in headline.box.outwards() if headline else ():
        if box.tag == "article":
            blocks, labels = (
                values[box.first : box.last + 1] for values in (blocks, labels)
            )
            break
    region_chars = sum(len(block.text) for block in blocks if block.region is region)
    outside_chars = sum(
        len(block.text)
        for block, label in zip(blocks, labels, strict=True)
        if block.region is not region and label is BlockLabel.GOOD
    )
    marked = [
        block
        for block in blocks
        if block.region is region
        or (block.region is Region.ARTICLE_HEADER and block.tag in _HEADINGS)
    ]
    if region_chars and (
        outside_chars <= _TEASER_RATIO * region_chars or any(map(_is_headline, marked))
    ):
        return _find_preceding_headline(blocks, blocks.index(marked[0])) + marked
    return []


def _infer_article_blocks(
    blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> list[Block]:
    """Return the blocks of the element group with the most prose, or none if it spans the page."""
    scores, extents = Counter(), {}
    for index, (block, label) in enumerate(zip(blocks, labels, strict=True)):
        if _may_be_content(block):
            group = _get_element_group(blocks, block.box)
            is_prose = label in (BlockLabel.GOOD, BlockLabel.NEARLY_GOOD)
            scores[group] += len(block.text) * (1 if is_prose else _UNDECIDED_WEIGHT)
            first, last = (index, index) if group is block.box else block.box.extent()
            extents.setdefault(group, [first, last])[1] = last
    for group, (first, _) in extents.items():
        if _is_headline(blocks[first]) or _find_preceding_headline(blocks, first):
            scores[group] *= _HEADLINE_WEIGHT
    for group, _ in scores.most_common(1):
        first, last = extents[group]
        if last - first + 1 < len(blocks):
            return _find_preceding_headline(blocks, first) + list(
                blocks[first : last + 1]
            )
    return []


def _get_element_group(blocks: Sequence[Block], box: Box) -> object:
    """Return the grouping key used to score an element.

    An element that starts with the headline is grouped with its children. Otherwise, sibling
    sections are grouped together, as are siblings of the same class.
    """
    for container in filter(None, (box, box.parent)):
        first_block = blocks[container.first]
        is_whole_page = container.extent() == (0, len(blocks) - 1)
        if (
            first_block.box is container
            and _is_headline(first_block)
            and not is_whole_page
        ):
            return container
    return (
        (box.parent, box.tag, box.classes)
        if box.classes or box.tag == "section"
        else (box,)
    )


def _is_headline(block: Block) -> bool:
    return block.tag == "h1" and _may_be_content(block, in_article=True)


def _find_preceding_headline(blocks: Sequence[Block], start: int) -> list[Block]:
    """Return any headline directly before an article, unless the article starts with its own."""
    headline_precedes = (
        start and _is_headline(blocks[start - 1]) and not _is_headline(blocks[start])
    )
    return [blocks[start - 1]] if headline_precedes else []


def _apply_length_fallback(
    blocks: Sequence[Block], labels: list[BlockLabel]
) -> list[BlockLabel]:
    """If no block is good, as in a short note or an unknown language, let length alone decide."""
    if BlockLabel.GOOD in labels:
        return labels
    return [
        (
            BlockLabel.GOOD
            if _may_be_content(block) and len(block.text) >= SHORT_BLOCK_CHARS
            else label
        )
        for block, label in zip(blocks, labels, strict=True)
    ]


def _label_around_article(
    article: Sequence[Block], blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> list[BlockLabel]:
    """Relabel the page's blocks, treating the given article blocks as good.

    A nearly good standalone ``td`` or ``div`` alongside the article is downgraded to short.
    """
    article_blocks = set(article)
    ancestors = set(article[0].box.outwards() if article else ())

    def relabel(block: Block, label: BlockLabel) -> BlockLabel:
        if block in article_blocks:
            return BlockLabel.GOOD
        if not _may_be_content(block):
            return BlockLabel.BAD
        is_standalone = block.box in ancestors and block.tag in ("div", "td")
        return (
            BlockLabel.SHORT
            if is_standalone and label is BlockLabel.NEARLY_GOOD
            else label
        )

    return list(map(relabel, blocks, labels))


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], boundary_label: BlockLabel
) -> Iterator[bool]:
    """Yield whether to keep each block, based on its nearest decided neighbours (second pass).

    A nearly good block or short paragraph needs one good neighbour. Other short blocks need two,
    except headings, which only need the following one. Within an article one is always enough, and
    a block without links is kept even between two bad blocks, such as adverts.
    """
    if boundary_label is BlockLabel.GOOD:
        for block, label, *adjacent_labels in zip(
            blocks, labels, *_get_neighbour_labels(labels, boundary_label), strict=True
        ):
            is_likely_content = (
                BlockLabel.GOOD in (label, *adjacent_labels) or not block.link_density
            )
            yield label is not BlockLabel.BAD and is_likely_content
        return
    resolved_labels = [
        (
            (BlockLabel.GOOD if BlockLabel.GOOD in adjacent_labels else BlockLabel.BAD)
            if label is BlockLabel.NEARLY_GOOD
            else label
        )
        for label, *adjacent_labels in zip(
            labels, *_get_neighbour_labels(labels, boundary_label), strict=True
        )
    ]
    neighbours = _get_neighbour_labels(resolved_labels, boundary_label)
    for block, label, prev_label, next_label in zip(
        blocks, resolved_labels, *neighbours, strict=True
    ):
        if label is not BlockLabel.SHORT:
            yield label is BlockLabel.GOOD
        elif block.tag == "p" and not block.link_density:
            yield BlockLabel.GOOD in (prev_label, next_label)
        else:
            yield next_label is BlockLabel.GOOD and (
                prev_label is BlockLabel.GOOD or block.tag in _HEADINGS
            )


def _get_neighbour_labels(
    labels: Sequence[BlockLabel], boundary_label: BlockLabel
) -> tuple[list[BlockLabel], list[BlockLabel]]:
    """Return the nearest decided label before and after each block."""

    def iter_previous_labels(
        ordered_labels: Sequence[BlockLabel],
    ) -> Iterator[BlockLabel]:
        prev_label = boundary_label
        for label in ordered_labels:
            yield prev_label
            prev_label = (
                label if label in (BlockLabel.GOOD, BlockLabel.BAD) else prev_label
            )

    return (
        list(iter_previous_labels(labels)),
        list(iter_previous_labels(labels[::-1]))[::-1],
    )
