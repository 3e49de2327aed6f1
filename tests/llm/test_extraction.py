"""Tests for main-text extraction from synthetic pages, with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carrylens.llm.extraction import extract_main_text, extract_page_text
from carrylens.llm.queries import html_extraction
from carrylens.llm.tables import read_table
from tests.llm.corpora import table, with_conflicting_columns
from tests.rows import values

LONG_TEXT = (
    "The river rose in the night, and by the morning it was at the doors of the town. "
    * 3
).strip()
OTHER_LONG_TEXT = LONG_TEXT.replace("river", "tide")
MEDIUM_TEXT = (
    "It was the first flood in a generation, and nobody had thought to move the boats."
)
KEYWORDS = "floods rivers boats weather insurance sandbags pumps cheap deals discount offers today"
MENU_HTML = '<div><a href="/">Home</a> | <a href="/news">News</a></div>'

CASES = {
    "short between good": (
        f"{MENU_HTML}<div>{LONG_TEXT}</div><div>So.</div><div>{OTHER_LONG_TEXT}</div>",
        [LONG_TEXT, "So.", OTHER_LONG_TEXT],
    ),
    "short beside bad": (
        f"<div>Log in</div>{MENU_HTML}<div>{LONG_TEXT}</div><div>Top</div>{MENU_HTML}",
        [LONG_TEXT],
    ),
    "heading above good": (
        f"{MENU_HTML}<h2>Flood</h2><p>{LONG_TEXT}</p><h2>More</h2>{MENU_HTML}",
        ["Flood", LONG_TEXT],
    ),
    "nearly good": (
        f"<p>{LONG_TEXT}<p>{MEDIUM_TEXT}</p>{MENU_HTML}<p>{MEDIUM_TEXT}!</p>{MENU_HTML}",
        [LONG_TEXT, MEDIUM_TEXT],
    ),
    "no stop words": (f"<p>{LONG_TEXT}</p><p>{KEYWORDS}</p>", [LONG_TEXT]),
    "all links": (
        f'<p>{LONG_TEXT}</p><p><a href="/x">{OTHER_LONG_TEXT}</a></p>',
        [LONG_TEXT],
    ),
    "unknown language": (f"{MENU_HTML}<p>{KEYWORDS}</p><p>© site</p>", [KEYWORDS]),
    "named furniture": (
        f'<div id="cookieNotice">{OTHER_LONG_TEXT}</div><div class="has-sidebar"><p>{LONG_TEXT}</p></div>'
        f'<section class="comments"><article>{OTHER_LONG_TEXT}</article></section><aside>{OTHER_LONG_TEXT}</aside>',
        [LONG_TEXT],
    ),
    "whole article": (
        f"<header><h1>Site</h1></header><div>{OTHER_LONG_TEXT}</div><article><header><h1>Title</h1>By me"
        f"</header><p>{KEYWORDS}<ul><li>one<li>two</ul><table><tr><td>3<td>4</table></article>",
        ["Title", KEYWORDS, "one", "two", "3", "4"],
    ),
    "furniture within an article": (
        f'<article><p>One.</p><div class="ad">{OTHER_LONG_TEXT}</div><p>Two.</p><form>Email<input></form>'
        f"<p hidden>Unseen</p>{MENU_HTML}<footer>Tags</footer></article>",
        ["One.", "Two."],
    ),
    "unnamed article among unnamed comments": (
        f"<div>{MEDIUM_TEXT}</div>{MENU_HTML}<div><h1>Title</h1><p>So.</p><p>{KEYWORDS}</p><p>{LONG_TEXT}</div>"
        f'<div><div class="x"><b>Sam</b><p>{OTHER_LONG_TEXT}</p></div><div class="x">Kim<p>{OTHER_LONG_TEXT}</div>',
        ["Title", "So.", KEYWORDS, LONG_TEXT],
    ),
    "table layout": (
        f"<table><tr><td>{MENU_HTML}<td>{LONG_TEXT}<br><br>So.<br><br>{OTHER_LONG_TEXT}<tr><td>{MEDIUM_TEXT}</table>",
        [LONG_TEXT, "So.", OTHER_LONG_TEXT],
    ),
    "sections under a headline": (
        f"{MENU_HTML}<div><h1>Title</h1><section><h2>A</h2><p>{LONG_TEXT}</p></section>"
        f"<section><h2>B</h2><p>{MEDIUM_TEXT}</p></section></div><div>Imprint</div>",
        ["Title", "A", LONG_TEXT, "B", MEDIUM_TEXT],
    ),
    "wrapper named like furniture": (
        f'<div class="layout sidebar-right"><article><h1>Title</h1><p>{LONG_TEXT}</p></article>'
        f'<div class="sidebar">{MEDIUM_TEXT}</div></div>',
        ["Title", LONG_TEXT],
    ),
    "topics named like furniture": (
        '<article><h2 id="side-effects">Side effects</h2><pre>x <span class="comment"># y</span>'
        '</pre><div id="ad-slot-2">Buy</div></article>',
        ["Side effects", "x # y"],
    ),
    "comments without a class": (
        f"<article><h1>Title</h1><p>{LONG_TEXT}</p><article>{OTHER_LONG_TEXT}</article><h3>2 Comments</h3>"
        f"<p>{OTHER_LONG_TEXT}</p></article><article><h2>Next</h2><p>{OTHER_LONG_TEXT}</p></article>",
        ["Title", LONG_TEXT],
    ),
    "article in two parts": (
        f'{MENU_HTML}<div><h1>Title</h1><div><p>So.<p>{LONG_TEXT}</div><div class="ad">{MEDIUM_TEXT}</div>'
        f"<div><p>{MEDIUM_TEXT}<p>End.</div></div><div>{MEDIUM_TEXT}</div>",
        ["Title", "So.", LONG_TEXT, MEDIUM_TEXT, "End."],
    ),
    "introduction and rest of a main element": (
        f"<main><div class=intro><h1>Title</h1><p>{LONG_TEXT}</p></div>"
        f"<div class=rest><p>{OTHER_LONG_TEXT}</p><p>{MEDIUM_TEXT}</p><ul><li>one<li>two</ul></div></main>",
        ["Title", LONG_TEXT, OTHER_LONG_TEXT, MEDIUM_TEXT, "one", "two"],
    ),
    "introduction above a main element": (
        f"<div><h1>Title</h1><p>{LONG_TEXT}</p></div><main><p>{OTHER_LONG_TEXT}</p><p>End.</p></main>{MENU_HTML}",
        ["Title", LONG_TEXT, OTHER_LONG_TEXT, "End."],
    ),
    "introduction and rest without markup": (
        f"{MENU_HTML}<div class=intro><h1>Title</h1><p>{LONG_TEXT}</p></div><div class=rest><h2>A</h2>"
        f"<div><p>{OTHER_LONG_TEXT}</p><p>{MEDIUM_TEXT}</p></div></div>{MENU_HTML}<div>Imprint</div>",
        ["Title", LONG_TEXT, "A", OTHER_LONG_TEXT, MEDIUM_TEXT],
    ),
    "prose on both sides of the longest part": (
        f"<div class=a><p>{OTHER_LONG_TEXT}<p>So.</div>{MENU_HTML}<div class=b><p>{LONG_TEXT}<p>{LONG_TEXT}</div>{MENU_HTML}"
        f"<div class=c>{OTHER_LONG_TEXT}</div>",
        [OTHER_LONG_TEXT, "So.", LONG_TEXT, LONG_TEXT, OTHER_LONG_TEXT],
    ),
    "teaser": (
        f"<div>{LONG_TEXT}</div>{MENU_HTML}<article>Read this too</article>",
        [LONG_TEXT],
    ),
    "page in a form": (
        f"<form>{MENU_HTML}<main><p>{LONG_TEXT}</p></main></form>",
        [LONG_TEXT],
    ),
    "unclosed furniture": (
        f'<article><p class="promo"><b>Buy<p>{LONG_TEXT}</article>',
        [LONG_TEXT],
    ),
    "scripts": (
        '<title>T</title><article><script>let a = "</p><p>x";</script><style>p{}</style>'
        "<!-- <p>no</p> --><![if old]>Text<![endif]></article>",
        ["Text"],
    ),
    "references and spaces": (
        "<article><p> a&amp;b\n\t&lt;p&gt; &#x1F600;&nbsp;un<i>ti</i>ed<br>next"
        "<br><br>new &amp;lt;",
        ["a&b <p> 😀 untied next", "new &lt;"],
    ),
    "cut off": ('<article><p>Kept</p></b></div><p>Also<a href="/cut', ["Kept", "Also"]),
    "nothing": (f"<nav>{LONG_TEXT}</nav>{MENU_HTML}", []),
}


@pytest.mark.parametrize(("page", "blocks"), CASES.values(), ids=CASES)
def test_extracts_main_content_blocks(page, blocks):
    assert extract_page_text(page) == "\n".join(blocks)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/![]-&#;='\" \nx9",
                "<p",
                "<li>",
                "</p>",
                "<article>",
                "<h1>",
                "<![",
                "<a href>",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    nested_html = "<article>" + "<div><b>" * 20_000 + "<p>word</p>" * 50_000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", f"<p>{LONG_TEXT}"),
        (2, "u", f"<p>{LONG_TEXT}"),
    ]
    rows += [(3, None, nested_html), (4, "u", f"<article>&#{'9' * 5000};")]
    pages = with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows), "text n_chars"
    )
    texts = ["", "", LONG_TEXT, LONG_TEXT, "\n".join(["word"] * 50_000), "\ufffd"]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert values(extract_main_text(pages)) == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_extraction_matches_article_text(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(" ".join(block) for block in blocks if block)

    pages = values(read_table(spark, sample_dir, "pages"), "page_id", "html")
    actual = dict(values(html_extraction(spark, sample_dir), "page_id", "text"))
    assert actual == {page_id: extract_article_text(page) for page_id, page in pages}
