"""Tests for PPM code lengths and language identification."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roomtally.llm import queries
from roomtally.llm.language import (
    identify_language,
    filter_by_language_confidence,
    train_language_model,
)
from roomtally.llm.ppm import ContextTree, compute_code_lengths, grams
from tests.llm.corpus import (
    documents,
    count_exchanges,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, read_table, rows

ENGLISH_TEXT = (
    "the weather is fine and the children are playing in the garden with their friends"
)
GERMAN_TEXT = "das wetter ist schön und die kinder spielen mit ihren freunden im garten"


def build_context_tree(texts: list[str], order: int) -> ContextTree:
    ngrams = np.concatenate([chunk for chunk, _ in grams(pa.array(texts), order)])
    return ContextTree(*np.unique(ngrams, return_counts=True), order)


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length of ``text`` with a naive implementation of PPM-C with exclusions."""

    def iter_byte_contexts(text: str):
        data = b"\xff" * order + text.encode()
        for i in range(order, len(data)):
            yield data[i], [data[start:i] for start in range(i - order, i + 1)]

    counts, bits = defaultdict(Counter), 0.0
    for byte, contexts in (
        pair for sample in training_texts for pair in iter_byte_contexts(sample)
    ):
        for context in contexts:
            counts[context][byte] += 1
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, contexts)):
            total = len(byte_counts) + sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            )
            bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@given(
    st.lists(st.text("abé ", min_size=1), min_size=1, max_size=3),
    st.lists(st.text("abcé "), min_size=1, max_size=4),
    st.sampled_from([0, 1, 3, 7]),
)
def test_code_lengths_match_reference_implementation(training_texts, texts, order):
    actual = compute_code_lengths(
        pa.array(texts), [build_context_tree(training_texts, order)]
    )[:, 0]
    assert actual == pytest.approx(
        [reference_ppm_bits(training_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"the", b"zhe", b"zzz", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(context):
    ngrams = np.arange(256, dtype=np.uint64) | int.from_bytes(context) << 8
    assert np.exp2(
        -build_context_tree([ENGLISH_TEXT], 3).bits(ngrams)
    ).sum() == pytest.approx(1)


def test_long_text_is_not_truncated():
    texts = pa.array([GERMAN_TEXT * repeats for repeats in (1, 2, 20_000)])
    bits_once, bits_twice, bits_long = compute_code_lengths(
        texts, [build_context_tree([ENGLISH_TEXT], 3)]
    )
    assert bits_long == pytest.approx(
        bits_once + 19_999 * (bits_twice - bits_once), rel=1e-10
    )


def test_held_out_labels_are_predicted_and_excluded_from_training(
    spark, sample_tables, tmp_path
):
    docs = read_table(sample_tables, "documents")
    held_out = {
        d["doc_id"]: d["lang"] for d in docs if crc32(b"%d" % d["doc_id"]) % 4 == 2
    }
    masked_labels = dict.fromkeys(held_out, "hidden")
    masked_docs = [
        (d["doc_id"], d["text"], masked_labels.get(d["doc_id"], d["lang"]))
        for d in docs
    ]
    documents(spark, masked_docs).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.document_languages(spark, str(tmp_path))
    assert count_exchanges(result) == 0
    actual = rows(result)
    predictions = {
        doc_id: lang for doc_id, is_held_out, lang, *_ in actual if is_held_out
    }
    assert len(actual) == len(docs) and all(0 <= row[3] <= 1 for row in actual)
    assert (
        predictions.keys() == held_out.keys() and "hidden" not in predictions.values()
    )
    assert len(predictions.items() & held_out.items()) >= 0.98 * len(held_out)


def test_edge_case_rows(spark):
    labelled = [
        (1, ENGLISH_TEXT, "en"),
        (1, ENGLISH_TEXT, "en"),
        (None, GERMAN_TEXT, "de"),
        (2, None, "fr"),
    ]
    unlabelled = [
        (3, "", "es"),
        (4, "12 ?!"),
        (5, "日本語の文章です"),
        (6, "die kinder " * 60_000),
    ]
    docs = with_conflicting_columns(documents(spark, labelled + unlabelled))
    model = train_language_model(docs)
    predictions = dict(
        rows(docs.select("doc_id", identify_language(spark, model, "text")))
    )
    assert list(model.trees) == ["de", "en"]
    assert [predictions[doc_id][0] for doc_id in (1, None, 6)] == ["en", "de", "de"]
    assert [predictions[doc_id] for doc_id in (2, 3, 4)] == [("und", 0, None)] * 3
    assert predictions[5][0] in model.trees
    expected = docs.filter("doc_id in (1, 6) or doc_id is null")
    assert bag(filter_by_language_confidence(docs, model)) == bag(expected)


def test_tie_resolves_to_first_language_and_fails_confidence_filter(spark):
    docs = documents(spark, [(1, ENGLISH_TEXT, "en-us"), (2, ENGLISH_TEXT, "en-gb")])
    model = train_language_model(docs)
    predictions = rows(docs.select(identify_language(spark, model, "text")))
    assert {prediction[:2] for (prediction,) in predictions} == {("en-gb", 0.5)}
    assert rows(filter_by_language_confidence(docs, model)) == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(i, generate_text(i, 30), "xx") for i in range(400)])
    texts = pa.array([generate_text(i, 30) for i in range(400)])
    models = [
        train_language_model(df, training_bytes=2000)
        for df in (docs, docs.repartition(7))
    ]
    trees = [model.trees["xx"] for model in models]
    first, second = compute_code_lengths(texts, trees).T / [
        len(text.as_buffer()) for text in texts
    ]
    assert first.tolist() == second.tolist()
    assert 1 <= np.count_nonzero(first < 2) <= 9


def test_empty_training_set_predicts_undetermined_language(spark):
    model = train_language_model(documents(spark, []))
    prediction = identify_language(spark, model, "text")
    assert rows(documents(spark, [(1, ENGLISH_TEXT)]).select(prediction)) == [
        (("und", 0, None),)
    ]
    filtered = filter_by_language_confidence(
        documents(spark, [(1, ENGLISH_TEXT), (2, "42"), (3, None)]), model
    )
    assert rows(filtered.select("doc_id")) == [(1,)]
