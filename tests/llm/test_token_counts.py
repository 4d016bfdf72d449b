"""Tests for token counts computed by dynamic programming, compared with SentencePiece."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from roomtally.llm import queries
from roomtally.llm.prefix_counts import PrefixCounter
from roomtally.llm.token_counts import TokenCounter, load_vocabulary, truncate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    count_exchanges,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, read_table, rows

TEXT_FRAGMENTS = [
    *"aet =-.\r\n\t▁é́梦🙂",
    "    ",
    "the",
    "ing",
    "tion",
    "<s>",
    "<0x41>",
    "12",
    ");",
]


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return SentencePieceProcessor(model_file=tokenizer_file)


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return PrefixCounter(load_vocabulary(tokenizer_file))


def count_prefix_tokens(tokenizer, text: str | None) -> list[int]:
    return [
        len(tokenizer.encode((text or "")[:end])) for end in range(len(text or "") + 1)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_prefix_counts_match_sentencepiece(library, counter, texts):
    expected = [count for text in texts for count in count_prefix_tokens(library, text)]
    assert counter.counts(texts)[0].tolist() == expected


@pytest.mark.parametrize("unit", [" ", "=", "a", "ab", "\r", "—"])
def test_long_runs_of_identical_merges(library, counter, unit):
    text = unit * 150 + "x"
    assert counter.counts([text])[0].tolist() == count_prefix_tokens(library, text)


def test_counts_match_for_every_vocabulary_piece(library, counter, tokenizer_file):
    texts = ["\n" + piece for piece in load_vocabulary(tokenizer_file)]
    counts, offsets = counter.counts(texts)
    assert counts[offsets[1:] - 1].tolist() == list(map(len, library.encode(texts)))


def test_sample_and_edge_case_rows(spark, library, sample_tables, tmp_path):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table(sample_tables, "documents")
    ]
    docs += [
        (None, text)
        for text in (*EDGE_CASE_TEXTS, generate_text(1, 80_000), "ha" * 100_000)
    ] + [docs[0]]
    with_conflicting_columns(documents(spark, docs)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.token_counts(spark, str(tmp_path))
    assert count_exchanges(result_df) == 0
    sizes = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in docs
    ]
    assert bag(result_df.drop("fit_chars", "fit_tokens")) == Counter(
        (*s, s[2] > 4096) for s in sizes
    )


@pytest.mark.parametrize("budget", [0, 1, 4])
def test_truncates_to_longest_prefix_within_budget(
    spark, library, tokenizer_file, budget
):
    texts = [*EDGE_CASE_TEXTS, "international understanding of unbelievable things"]
    token_counter = TokenCounter(spark, tokenizer_file)
    docs_df = documents(spark, enumerate(texts)).withColumn(
        "counts", token_counter.prefix_counts("text")
    )
    result_df = docs_df.select(
        "text",
        truncate("text", "counts", budget),
        token_counter.measure("text", budget),
    )
    expected = Counter()
    for text in texts:
        counts = count_prefix_tokens(library, text)
        fit_chars = max(chars for chars, count in enumerate(counts) if count <= budget)
        expected[
            text, text and text[:fit_chars], (counts[-1], fit_chars, counts[fit_chars])
        ] += 1
    assert bag(result_df) == expected


def test_empty_input(spark, tokenizer_file):
    counts_col = TokenCounter(spark, tokenizer_file).prefix_counts("text")
    assert rows(documents(spark, []).select(counts_col)) == []
