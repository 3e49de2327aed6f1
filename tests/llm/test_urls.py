"""Tests for URL rules, canonicalization and exact results despite Bloom filter false positives."""

import pytest
from pyspark.sql.functions import col

from carrylens.llm.bloom import BloomFilter
from carrylens.llm.urls import Rule, canonicalize_url, classify_urls
from tests.compare import get_physical_plan
from tests.llm.corpora import table, with_conflicting_columns
from tests.rows import values

RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/en/1"),
    Rule("block", "com", "/de/"),
]


def create_pages_df(spark, urls):
    return table(spark, "page_id long, url string", enumerate(urls))


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = {
        "HTTP://A.Example.ORG/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "https://myexample.org/en/1": ("myexample.org", "/en/1", "org/", "allow"),
        "https://example.org/listed": ("example.org", "/listed", "org/", "allow"),
        "https://example.org?/en/1": ("example.org", "", None, "allow"),
        "https://example.net/listed": ("example.net", "/listed", None, "block"),
        "x://É.com/de/://b.org/": ("É.com", "/de/://b.org/", "com/de/", "block"),
        "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://com/de/\n"
        + "x" * 100_000: ("com", "/de/\n" + "x" * 100_000, "com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = create_pages_df(
        spark, ["http://example.org/listed", "http://example.net/listed/", None, ""] * 2
    )
    pages = with_conflicting_columns(
        create_pages_df(spark, expected), "host canonical hit listed _block rule"
    )
    classified_df = classify_urls(pages.union(pages), blocklist, RULES).drop("listed")
    assert sorted(values(classified_df)) == sorted(
        [(page_id, *row) for page_id, row in enumerate(expected.values())] * 2
    )


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "https://example.net/a?p=1&q=2",
        "http://user:made-up@WWW.Example.NET.:443/a/index.html?utm_source=x&q=2&&p=1#top",
    ]
    other_urls = [
        "https://example.net/A?p=1&q=2",
        "https://example.net:8080/a/",
        "file:///a",
        None,
    ]
    actual = values(
        create_pages_df(spark, equivalent_urls + other_urls).select(
            canonicalize_url(col("url")).alias("c")
        ),
        "c",
    )
    assert actual == [
        *["example.net/a?p=1&q=2"] * 2,
        "example.net/A?p=1&q=2",
        "example.net:8080/a",
        None,
        None,
    ]


@pytest.mark.parametrize("filter_bytes", [64, 2**20])
def test_blocklist_matches_are_exact_regardless_of_bloom_filter_size(
    spark, filter_bytes
):
    urls = [f"https://example.net/{n}" for n in range(3000)] + [
        "https://example.net/0"
    ] * 1500
    blocklist = set(urls[::7])
    classified_df = classify_urls(
        create_pages_df(spark, urls),
        create_pages_df(spark, blocklist),
        max_filter_bytes=filter_bytes,
    )
    assert sorted(values(classified_df, "page_id", "listed")) == [
        (page_id, url in blocklist) for page_id, url in enumerate(urls)
    ]
    assert "ShuffledHashJoin" in get_physical_plan(classified_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(20_000), "id")
    hits = bloom.probe(spark.range(120_000), "id", "hit").where("hit")
    assert hits.where("id < 20000").count() == 20_000
    assert hits.where("id >= 20000").count() < 300


def test_handles_empty_tables(spark):
    nonempty_df = create_pages_df(spark, ["https://example.net/"])
    empty_df = create_pages_df(spark, [])
    assert values(classify_urls(nonempty_df, empty_df), "verdict") == ["allow"]
    assert classify_urls(empty_df, nonempty_df, RULES).collect() == []
