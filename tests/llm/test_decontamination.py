"""Tests for BM25 retrieval and leak verification. Benchmark items defined here are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from roomtally.llm import queries
from roomtally.llm.bm25 import Bm25Index, compute_impacts
from roomtally.llm.decontamination import (
    contamination_report,
    decontaminate,
    find_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    count_exchanges,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.support import bag, read_table, rows

ITEM_SCHEMA = "item_id bigint, text string"


def test_impacts_are_normalized_bm25_weights():
    entries = [[1, 1, 2], [2, 3], [3, 4, 5, 2]]

    def bm25_weight(word: int, entry: list[int]) -> float:
        doc_freq = sum(word in other for other in entries)
        term_freq = entry.count(word)
        idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / 3))
        )

    actual = compute_impacts(np.repeat(range(3), [3, 2, 4]), np.concatenate(entries))
    assert {(w, e): impact for w, e, impact in actual.itertuples(index=False)} == {
        (word, i): pytest.approx(
            bm25_weight(word, entry) / sum(bm25_weight(w, entry) for w in set(entry))
        )
        for i, entry in enumerate(entries)
        for word in entry
    }


@pytest.mark.parametrize("block_size", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.0512, 0.3123, 0.8123])
def test_search_matches_brute_force_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    entries = np.repeat(np.arange(600), rng.integers(1, 20, 600))
    words = (rng.random(len(entries)) ** 2 * 500).astype(np.uint64)
    query_matrix = rng.random((80, 500)) < rng.random((80, 1)) ** 3
    postings = compute_impacts(entries, words)
    weights = np.zeros((500, 600))
    weights[postings["word"], postings["entry"]] = postings["impact"]
    scores = query_matrix @ weights

    index = Bm25Index(entries, words, block_size)
    query_ids, word_ids = np.nonzero(query_matrix)
    terms = index.terms(word_ids.astype(np.uint64))
    hits = sorted(index.search(query_ids[terms >= 0], terms[terms >= 0], threshold))
    assert (
        [[q, e] for q, e, _ in hits] == np.argwhere(scores >= threshold).tolist() != []
    )
    assert [score for *_, score in hits] == pytest.approx(scores[scores >= threshold])


def test_flags_sample_documents_containing_benchmark_items(spark, sample_tables):
    items = [item["text"] for item in read_table(sample_tables, "benchmark")]
    docs = read_table(sample_tables, "documents")
    expected = {
        doc["doc_id"]: any(item in doc["text"] for item in items) for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(row[:2] for row in rows(queries.benchmark_leaks(spark, sample_tables)))
        == expected
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_finds_item_at_any_offset(spark, shard_bytes):
    items = {size: generate_text(size, size) for size in (5, 15, 64, 65, 400)}
    docs = [
        (
            1000 * size + offset,
            f"{generate_text('before', offset)} {item} {generate_text('after', offset % 3 * 70)}",
        )
        for size, item in items.items()
        for offset in (0, 1, 30, 63, 64, 65, 127, 128, 700)
    ]
    benchmark = create_df(spark, ITEM_SCHEMA, items.items())
    leaks = find_leaks(documents(spark, docs), benchmark, shard_bytes=shard_bytes)
    assert count_exchanges(leaks) == 0
    assert bag(leaks) == Counter(
        (doc_id, doc_id // 1000, 1.0, 1.0, 1.0, 1.0) for doc_id, _ in docs
    )


def test_question_and_answer_are_verified_separately(spark):
    question = generate_text("question", 40)
    answer = generate_text("answer", 10)
    docs = [
        (1, f"Q: {question.replace('é', 'É').replace(' ', ', ')}?\nA: {answer}"),
        (2, question),
        (3, answer),
        (4, f"{replace_words(question, 10, 30)} {answer}"),
        (5, " ".join(sorted(f"{question} {answer}".split()))),
        (6, " ".join(question.split()[:12])),
    ]
    benchmark = create_df(
        spark, f"{ITEM_SCHEMA}, answer string", [(7, question, answer)]
    )
    leaks = find_leaks(documents(spark, docs), benchmark)
    overlaps = leaks.select("doc_id", "question_overlap", "answer_overlap")
    assert sorted(rows(overlaps)) == [(1, 1.0, 1.0), (2, 1.0, 0.0), (4, 0.95, 1.0)]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_long_ngram_match_is_flagged_regardless_of_overlap_ratio(spark, shard_bytes):
    short = generate_text("short", 59).split()
    long = generate_text("long", 400).split()
    items = [short, long, [*generate_text("twin", 90).split(), *long[-13:]]]
    excerpts = [short[-29:], long[100:240], long[52:65], long[-13:], long[52:64]]
    excerpts.append(short[-7:] + long[:7])
    docs = [
        (i, f"{generate_text(i, 60)} {' '.join(words)} end")
        for i, words in enumerate(excerpts)
    ]
    docs += [(6, " ".join(long[:7])), (7, " ".join(long[7:14]))]
    benchmark = create_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    leaks = sorted(
        rows(find_leaks(documents(spark, docs), benchmark, shard_bytes=shard_bytes))
    )
    assert [leak[:3] for leak in leaks] == [
        (0, 0, 29 / 59),
        (1, 1, 140 / 400),
        (2, 1, 13 / 400),
        (3, 1, 13 / 400),
        (3, 2, 13 / 103),
    ]
    assert leaks[0][4] == 1.0 and 0 < leaks[2][5] < 0.4


def test_edge_case_rows(spark):
    item = generate_text("item", 20)
    other_item = generate_text("other", 20)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, other_item),
        *((9, text) for text in EDGE_CASE_TEXTS),
    ]
    contaminated = [
        (20, f"{generate_text('long', 100_000)} {item}"),
        (None, other_item),
        (21, item),
        (21, item),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *contaminated])
    )
    report = contamination_report(docs, create_df(spark, ITEM_SCHEMA, items))
    clean = [(i, False, 0, None) for i in range(len(EDGE_CASE_TEXTS))]
    flagged = [
        (20, True, 2, 2),
        (None, True, 1, None),
        (21, True, 2, 2),
        (21, True, 2, 2),
    ]
    assert bag(report["doc_id", "contaminated", "n_items", "item_id"]) == Counter(
        clean + flagged
    )
    assert bag(decontaminate(docs, create_df(spark, ITEM_SCHEMA, items))) == bag(
        docs.filter("doc_id < 20")
    )


def test_empty_corpus_or_benchmark(spark):
    records = [(1, generate_text(1, 30))]
    assert (
        rows(find_leaks(documents(spark, []), create_df(spark, ITEM_SCHEMA, records)))
        == []
    )
    assert (
        rows(find_leaks(documents(spark, records), create_df(spark, ITEM_SCHEMA, [])))
        == []
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_keeps_clean_row_sharing_id_with_contaminated_row(spark, shard_bytes):
    items = [(i, generate_text(f"item {i}", 30)) for i in range(3)]
    clean = [
        (1, generate_text("first", 60)),
        (None, generate_text("second", 60)),
        (3, None),
        (3, None),
    ]
    contaminated = [
        (doc_id, f"{generate_text(i, 20)} {text}")
        for doc_id, (i, text) in zip((1, None, 2), items)
    ]
    benchmark = create_df(spark, ITEM_SCHEMA, items)
    result = decontaminate(
        documents(spark, clean + contaminated), benchmark, shard_bytes=shard_bytes
    )
    assert count_exchanges(result) == 0
    assert bag(result.select("doc_id", "text")) == Counter(clean)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_report_evaluates_rows_with_duplicate_ids_independently(spark, shard_bytes):
    items = [(i, generate_text(f"item {i}", 30)) for i in range(3)]
    all_items_text = " ".join(text for _, text in items)
    cases = [
        *[(1, all_items_text, 3, 2)] * 2,
        *((None, text, 1, i) for i, text in items),
        (1, generate_text("first", 60), 0, None),
        (None, generate_text("second", 60), 0, None),
        (None, None, 0, None),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    report = contamination_report(
        docs, create_df(spark, ITEM_SCHEMA, items), shard_bytes=shard_bytes
    )
    assert (count_exchanges(report) == 0) == (shard_bytes > 400)
    expected = Counter(
        (doc_id, n_items > 0, n_items, item_id) for doc_id, _, n_items, item_id in cases
    )
    assert bag(report["doc_id", "contaminated", "n_items", "item_id"]) == expected
