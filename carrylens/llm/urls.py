"""URL filtering with a small set of site rules that take precedence over a large blocklist.

The blocklist may be too large to broadcast, so its Bloom filter is broadcast instead. The filter
rules out nearly all pages, which are classified without a shuffle. Only candidate matches are
shuffled to an exact hash join that removes false positives. The join is salted to handle URL skew.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from carrylens.llm.bloom import MAX_FILTER_BYTES
from carrylens.llm.joins import join_with_bloom_filter, join_salted
from carrylens.llm.tables import write_and_reload
from carrylens.llm.text import null_to_empty
from carrylens.operators.frames import with_columns_no_pushdown

# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|mc_[ce]id)(=|\z)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the path, query or fragment; lowercase A-Z."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, credentials, ``www.``, default port, index file, trailing slash, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = regexp_replace(extract_path(url), r"/(index\.(html?|php))?\z", "")
    params = split(regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(non_tracking_params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Classify each page as allowed or blocked by its URL.

    Returns ``page_id``, ``host``, ``path``, the matched ``rule``, ``verdict`` and ``listed``.

    The longest matching rule applies, with ties broken by input order. If no rule matches, a page
    is blocked if and only if a blocklist ``url`` has the same canonical form. A URL that is null
    or lacks ``://`` has an empty host and path, never matches the blocklist, and is allowed. Pages
    are not deduplicated; duplicate blocklist entries have no effect.
    """
    url = null_to_empty("url")
    blocked_urls = write_and_reload(
        blocklist.select(canonicalize_url(url).alias("canonical")).distinct()
    )
    url_cols = {
        "host": extract_host(url),
        "path": extract_path(url),
        "canonical": canonicalize_url(url),
    }
    joined = join_with_bloom_filter(
        with_columns_no_pushdown(pages.select("page_id", "url"), **url_cols),
        blocked_urls.withColumn("listed", lit(True)),
        "canonical",
        join=_join_blocklist,
        max_filter_bytes=max_filter_bytes,
    )
    rule = _match_longest_rule(rules)
    is_listed = col("listed").isNotNull()
    return joined.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], when(is_listed, "block").otherwise("allow")).alias(
            "verdict"
        ),
        is_listed.alias("listed"),
    )


def _join_blocklist(
    hits: DataFrame, listed: DataFrame, key: str, how: str
) -> DataFrame:
    return join_salted(hits, listed.hint("shuffle_hash"), key, how, by="page_id")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
