"""Apply URL allowlists and blocklists to a corpus using a Bloom filter cascade.

Each URL is expanded into the lookup keys of all entries that could match it. Together these cover
every key the corpus will query, so a cascade built against them is exact, and pages are classified
in a single scan without a join to the lists.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from roomtally.llm.bloom_cascade import build_cascade
from roomtally.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"
_WORD_KIND = "word"
# Hostname keywords that indicate an adult, gambling, pharmacy-spam or advertising site.
BLOCKED_HOST_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)


def _rule_key(kind: Column, entry: Column) -> Column:
    return concat(kind, lit(" "), entry)


def _candidate_keys(url_col: str, rules: DataFrame) -> Column:
    """Return the lookup keys of every rule and host keyword that could match the URL."""
    host, path = url_host(url_col), url_path(url_col)
    # Collects one row per (host label count, path length), however many rules share that pair.
    rule_shapes = (
        rules.select(size(split("host", r"\.")), length("path")).distinct().collect()
    )
    patterns = zip_with(
        lit([num_labels for num_labels, _ in rule_shapes]).cast("array<int>"),
        lit([path_length for _, path_length in rule_shapes]).cast("array<int>"),
        lambda num_labels, path_length: concat(
            call_function("substring_index", host, lit("."), -num_labels),
            left(path, path_length),
        ),
    )
    rule_keys = transform(
        patterns,
        lambda pattern: array(*(_rule_key(lit(v), pattern) for v in (ALLOW, BLOCK))),
    )
    word_keys = transform(
        split(host, "[^a-z]+"), lambda word: _rule_key(lit(_WORD_KIND), word)
    )
    return concat(flatten(rule_keys), word_keys)


def _precedence_struct(key: Column) -> Column:
    """Convert a matched key to a struct that sorts in ascending order of precedence."""
    kind = substring_index(key, " ", 1)
    rule = when(kind != _WORD_KIND, substr(key, length(kind) + 2))
    return struct(
        length(rule).alias("length"),
        length(substring_index(rule, "/", 1)).alias("host_length"),
        when(kind == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict"),
        rule.alias("rule"),
        key.alias("reason"),
    )


def _best_matching_rule(
    pages: DataFrame, rules: DataFrame, host_words: Sequence[str]
) -> Column:
    spark = pages.sparkSession
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        url_host(concat(lit("://"), "host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rules = rules.filter((col("path") == "") | col("path").startswith("/"))
    word_keys = lit([f"{_WORD_KIND} {word.lower()}" for word in host_words]).cast(
        "array<string>"
    )
    listed_keys = rules.select(
        _rule_key(col("verdict"), concat("host", "path")).alias("key")
    ).union(spark.range(1, numPartitions=1).select(explode(word_keys)))
    lookup_keys = _candidate_keys("url", rules)
    cascade = build_cascade(
        listed_keys, pages.select(explode(lookup_keys).alias("key"))
    )
    return array_max(
        transform(cascade.listed_among(spark, lookup_keys), _precedence_struct)
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, host_words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``reason``.

    A rule has a ``verdict`` (allow or block), a ``host`` and a ``path`` that is null, empty or
    starts with ``/``. Invalid rules are ignored. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest matching rule is applied, with ties broken
    by the longer host and then in favour of block.

    If no rule matches, a URL is blocked when its host contains one of ``host_words`` delimited by
    non-letters, and allowed otherwise. A null URL has no host and is therefore allowed. Duplicate
    rows are preserved, and other columns are ignored.
    """
    classified_df = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        _best_matching_rule(pages, rules, host_words).alias("entry"),
    )
    verdict = coalesce("entry.verdict", lit(ALLOW)).alias("verdict")
    return classified_df.select(
        "page_id", "host", "path", "entry.rule", verdict, "entry.reason"
    )


def filter_allowed_urls(
    pages: DataFrame, rules: DataFrame, host_words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Filter ``pages`` to the rows whose ``url`` is allowed by :func:`classify_urls`."""
    return pages.filter(
        ~_best_matching_rule(pages, rules, host_words)["verdict"].eqNullSafe(BLOCK)
    )
