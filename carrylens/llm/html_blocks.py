"""Split a web page into text blocks annotated with metadata from the markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is not rendered as page text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the elements it implicitly closes, whose end tags are optional.
_IMPLICITLY_CLOSED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id tokens that commonly identify page regions.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer discussion
    foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice overlay
    pager pagination paywall popup promo recommended related replies reply respond responses share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box container links list posts section slot top wrap wrapper".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?:^| )(?:article|story|(?:article|entry|main|post|story)[-_]?(?:body|content|text))(?: |$)"
)
# Modifiers such as has-sidebar and tag-social describe an element's context or topic, not its role.
_MODIFIER_NAME_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Eight digits already exceed the Unicode range, and Python's int() rejects thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Region(Enum):
    """The page region a block belongs to, as inferred from the markup."""

    UNMARKED = auto()
    MAIN = auto()
    ARTICLE = auto()
    ARTICLE_HEADER = auto()
    FORM = auto()
    FURNITURE = auto()
    UNSEEN = auto()


@dataclass(eq=False, repr=False, slots=True)
class Box:
    """A block-level element, with the indices of the ``first`` and ``last`` blocks it contains."""

    tag: str
    classes: str | None
    parent: "Box | None"
    first: int
    last: int = -1

    def extent(self) -> tuple[int, int]:
        """Return the indices of the first and last blocks."""
        return self.first, self.last

    def outwards(self) -> Iterator["Box"]:
        """Yield this element and its ancestors, innermost first."""
        box = self
        while box:
            yield box
            box = box.parent


@dataclass(eq=False, slots=True)
class Block:
    """A paragraph, heading, list item or table cell, with whitespace collapsed.

    ``box`` is the innermost element that also contains other blocks, or else the document root.
    """

    text: str
    tag: str
    region: Region
    link_density: float
    box: Box


class _Element(NamedTuple):
    tag: str
    box: Box
    region: Region
    is_link: bool


def split_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order. Tolerates unclosed, misnested or truncated markup.

    An element with a boilerplate class, such as ``sidebar-left``, is treated as a wrapper if it
    contains the headline and most of the text. The page is then reparsed, ignoring that class.
    """
    # Browsers parse a marked section as a comment.
    markup = _OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html).replace("<![", "<!_[")
    blocks = _BlockParser(wrappers=frozenset()).split(markup)
    headline = next((block for block in reversed(blocks) if block.tag == "h1"), None)
    if headline is None or headline.region is not Region.FURNITURE:
        return blocks
    char_offsets = [0, *accumulate(len(block.text) for block in blocks)]
    half_length = char_offsets[-1] / 2
    wrappers = frozenset(
        box.classes
        for box in headline.box.outwards()
        if box.classes
        and char_offsets[box.last + 1] - char_offsets[box.first] > half_length
    )
    return _BlockParser(wrappers).split(markup) if wrappers else blocks


class _BlockParser(HTMLParser):
    def __init__(self, wrappers: frozenset[str]) -> None:
        super().__init__()
        self._wrappers = wrappers
        self._blocks: list[Block] = []
        self._boxes = [Box("", None, None, first=0)]
        self._open = [_Element("", self._boxes[0], Region.UNMARKED, is_link=False)]
        self._open_count: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._holder: _Element | None = None
        self._after_break = False

    def split(self, markup: str) -> list[Block]:
        self.feed(markup)
        has_truncated_tag = re.match("<[A-Za-z/!?]", self.rawdata)
        if not has_truncated_tag:
            self.close()
        self._end_block()

        for box in reversed(self._boxes[1:]):
            box.parent.last = max(box.parent.last, box.last)
        containers = {}
        for box in self._boxes:
            containers[box] = (
                containers[box.parent] if box.parent and box.last <= box.first else box
            )
        for block in self._blocks:
            block.box = containers[block.box]
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        while is_block and self._open[-1].box.tag in (
            "p",
            *_IMPLICITLY_CLOSED_BY.get(tag, ()),
        ):
            self._close(self._open[-1].box.tag)
        if tag in _VOID_TAGS:
            return

        parent, attributes = self._open[-1], dict(attrs)
        box, classes = parent.box, attributes.get("class")
        if is_block:
            box = Box(tag, classes, box, first=len(self._blocks))
            self._boxes.append(box)
        # In code blocks, classes such as "comment" are only used for syntax highlighting.
        if classes in self._wrappers or parent.box.tag == "pre":
            attributes.pop("class", None)
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        # The HTML standard reserves nested articles for comments on the outer article.
        is_comment = tag == "article" and self._open_count[tag]
        region = (
            Region.FURNITURE
            if is_comment
            else _classify_region(tag, attributes, parent.region)
        )
        self._open.append(_Element(tag, box, region, is_link))
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_count[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.region is Region.UNSEEN:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._holder = self._holder or element
            self._after_break = False
            if element.is_link:
                self._link_chars += len("".join(data.split()))

    def _end_block(self) -> None:
        if self._holder and (words := "".join(self._pieces).split()):
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            box = self._holder.box
            box.last = len(self._blocks)
            self._blocks.append(
                Block(text, box.tag, self._holder.region, link_density, box)
            )
        self._pieces, self._link_chars, self._holder, self._after_break = (
            [],
            0,
            None,
            False,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_count[closed_tag] -= 1


def _classify_region(
    tag: str, attributes: dict[str, str | None], parent_region: Region
) -> Region:
    """Determine an element's region from its tag, its attributes and its parent's region."""
    if parent_region is Region.UNSEEN or tag in _NON_TEXT_TAGS:
        return Region.UNSEEN
    if tag in ("html", "body"):
        return parent_region
    role = attributes.get("role")
    names = ""
    tokens = frozenset()
    if attributes.keys() - {"href"}:
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            return Region.UNSEEN
        names = _get_element_names(
            attributes, in_article=parent_region is Region.ARTICLE
        )
        tokens = _tokenize_names(names)

    if tag == "main" or role == "main":
        return parent_region if parent_region is Region.ARTICLE else Region.MAIN
    if parent_region is Region.FURNITURE:
        return parent_region
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or tokens & _BOILERPLATE_WORDS
    ):
        return Region.FURNITURE if tag in _BLOCK_TAGS else Region.UNSEEN
    if (
        tag == "article"
        or role == "article"
        or _ARTICLE_NAME_PATTERN.search(names.lower())
    ):
        return Region.ARTICLE
    if tag == "header" or (tag == "div" and "header" in tokens):
        in_content = parent_region in (
            Region.MAIN,
            Region.ARTICLE,
            Region.ARTICLE_HEADER,
        )
        return Region.ARTICLE_HEADER if in_content else Region.FURNITURE
    return Region.FORM if tag == "form" else parent_region


def _get_element_names(attributes: dict[str, str | None], *, in_article: bool) -> str:
    """Return the class, id and itemprop names that describe an element's role.

    Within an article, an id such as ``side-effects`` names a topic and is ignored.
    """
    name_attrs = {key: attributes.get(key) or "" for key in ("class", "id", "itemprop")}
    if (
        in_article
        and not _tokenize_names(name_attrs["id"]) <= _BOILERPLATE_WORDS | _LAYOUT_WORDS
    ):
        del name_attrs["id"]
    return _MODIFIER_NAME_PATTERN.sub("", " ".join(name_attrs.values()))


def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(word.lower() for word in _NAME_WORD_PATTERN.findall(names))
