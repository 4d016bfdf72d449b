"""Tests for URL filtering with a Bloom filter cascade. All URLs are synthetic."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from roomtally.llm import queries
from roomtally.llm.bloom_cascade import build_cascade
from roomtally.llm.url_filter import (
    BLOCKED_HOST_WORDS,
    classify_urls,
    filter_allowed_urls,
)
from tests.llm.corpus import (
    ascii_lower,
    count_exchanges,
    create_df,
    with_conflicting_columns,
)
from tests.support import bag, read_table, rows

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"
DEFAULT_RULES = [tuple(rule.values()) for rule in queries.URL_RULES]
EDGE_CASE_URLS = [
    *(None, "", "example.net/en/", "://", "http:///de/", "http://net/", "http://a.net"),
    *(
        "HTTP://A.Example.NET/en/x",
        "http://a.example.net/EN/",
        "http://badexample.net/en/",
    ),
    *(
        "http://a.net?x=/",
        "http://a.net#/",
        "http://a.net:80/",
        "http://a.net./",
        "x://É.org/fr/",
    ),
    *(
        "http://a.com/?next=http://b.net/",
        "http://example.com/de",
        "http://example.com/de/\nx",
    ),
    *("http://casino.org/fr/", "http://big-casino7.org/", "http://roads.org/casino"),
    "http://" + "a." * 50_000 + "example.com/de/" + "b" * 100_000,
]


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    blocked_words = set(re.findall("[a-z]+", host)) & set(BLOCKED_HOST_WORDS)
    *_, verdict, rule = max(
        matching_rules, default=("block" if blocked_words else "allow", None)
    )
    return host, path, rule, verdict


def test_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(300_000).select(col("id").cast("string").alias("key"))
    cascade = build_cascade(universe_df.filter(col("key").endswith("7")), universe_df)
    keys = [str(number) for number in range(300_000)]
    assert cascade.contains(pa.array(keys)).tolist() == [
        key.endswith("7") for key in keys
    ]
    assert len(cascade.levels) > 2
    assert sum(level.bits.nbytes for level in cascade.levels) < 2 * 30_000
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(universe_df, universe_df, max_bytes=1000)


def test_sample_verdicts_match_reference(spark, sample_tables):
    pages = read_table(sample_tables, "pages")
    result_df = queries.url_verdicts(spark, sample_tables)
    assert count_exchanges(result_df) == 0
    expected = Counter(
        (page["page_id"], *reference_url_verdict(page["url"], DEFAULT_RULES))
        for page in pages
    )
    assert bag(result_df.drop("reason")) == expected


def test_edge_case_urls_and_rules(spark):
    tied_rules = [
        ("allow", "a.org", "/"),
        ("block", "org", "/xy"),
        ("block", "org", "/fr/"),
    ]
    valid_rules = [*DEFAULT_RULES, *DEFAULT_RULES, *tied_rules, ("block", "b.org", "")]
    raw_rules = [
        *valid_rules[:-1],
        ("block", "B.org", None),
        (None, "org", "/"),
        ("block", None, "/"),
    ]
    urls = [*EDGE_CASE_URLS, "http://a.org/xy", "http://b.org", "http://b.org"]
    records = [(n if n % 5 else None, url) for n, url in enumerate(urls)] * 2
    pages_df = with_conflicting_columns(create_df(spark, PAGES, records))
    rules_df = create_df(spark, RULES, raw_rules)
    expected = Counter(
        (n, *reference_url_verdict(url, valid_rules)) for n, url in records
    )
    assert bag(classify_urls(pages_df, rules_df).drop("reason")) == expected

    allowed_df = filter_allowed_urls(pages_df, rules_df)
    assert allowed_df.columns == pages_df.columns
    expected_allowed = Counter(
        page
        for page in records
        if reference_url_verdict(page[1], valid_rules)[-1] == "allow"
    )
    assert bag(allowed_df.select("page_id", "url")) == expected_allowed


def test_empty_pages_or_rules(spark):
    assert (
        rows(
            classify_urls(
                create_df(spark, PAGES, []), create_df(spark, RULES, DEFAULT_RULES)
            )
        )
        == []
    )
    result_df = classify_urls(
        create_df(spark, PAGES, [(1, "http://a.net/")]), create_df(spark, RULES, []), []
    )
    assert rows(result_df) == [(1, "a.net", "/", None, "allow", None)]
