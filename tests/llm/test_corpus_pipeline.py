"""Tests for the five-stage pipeline that turns raw documents into a training mix."""

from collections import Counter

import pytest

import corpus_pipeline
from roomtally.llm.shuffles import settle
from roomtally.llm.tables import CORPUS_TABLES, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import bag, read_table, rows


def test_each_stage_processes_previous_stage_output(spark, sample_tables):
    originals = read_table(sample_tables, "documents")
    longest_text = max((doc["text"] for doc in originals), key=len)
    edge_cases = [(5000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    edge_cases += [
        (None, "The and of the."),
        (6000, " ".join(sorted(longest_text.split()) * 30)),
    ]
    docs = read_corpus_table(spark, sample_tables, "documents")
    docs = docs.union(docs.filter("doc_id = 1")).union(
        create_df(spark, CORPUS_TABLES["documents"], edge_cases)
    )
    docs = with_conflicting_columns(docs)
    columns, outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = settle(stage(spark, docs, sample_tables), name)
        outputs.append(docs.toArrow().to_pylist())
    filtered, deduped, trimmed, clean, mixed = (
        {d["doc_id"]: d["text"] for d in output} for output in outputs
    )

    assert sum(doc["doc_id"] in filtered for doc in originals) >= 0.99 * len(originals)
    assert (
        not filtered.keys() & {5000, 5001, 5002, 5006, 5007}
        and {None, 6000} <= filtered.keys()
    )
    assert len(set(deduped.values())) == len(deduped) < len(filtered)
    assert deduped.items() <= filtered.items()

    ngram_counts = Counter()
    for words in map(words_of, trimmed.values()):
        ngram_counts.update(
            {" ".join(words[i : i + 50]) for i in range(len(words) - 49)}
        )
    assert max(ngram_counts.values()) == 1
    assert 0.85 * len(deduped) < len(trimmed.items() & deduped.items()) < len(deduped)
    assert all(doc["n_chars"] == len(doc["text"]) > 0 for doc in outputs[2])

    items = [item["text"] for item in read_table(sample_tables, "benchmark")]
    assert not any(item in text for item in items for text in clean.values())
    assert 0.9 * len(trimmed) < len(clean) < len(trimmed)

    assert docs.columns == [*columns, "epoch"] and mixed.items() < clean.items()
    before, after = (
        sum(len(words_of(doc["text"])) for doc in output) for output in outputs[3:]
    )
    assert abs(after - before) < 0.1 * before and {
        doc["epoch"] for doc in outputs[4]
    } <= {1, 2, 3}


@pytest.mark.parametrize(
    "stage, copies",
    [
        (corpus_pipeline.keep_known_languages, [0, 0, 0, 2, 1, 1]),
        (corpus_pipeline.keep_one_of_each_group, [0, 1, 0, 1, 1, 1]),
        (corpus_pipeline.cut_repeated_passages, [1, 1, 1, 2, 1, 1]),
        (corpus_pipeline.drop_benchmark_leaks, [1, 1, 1, 2, 1, 1]),
        (corpus_pipeline.mix_to_weights, [0, 0, 0, 6, 3, 1]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(
    spark, sample_tables, stage, copies
):
    edge_cases = [
        (None, None, None, None),
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        (3, generate_text("twice", 80), "en", "a"),
        (None, generate_text("nameless", 80), None, None),
        (4, generate_text("long", 50_000), "en", "b"),
    ]
    edge_cases = [(*doc, None if doc[1] is None else len(doc[1])) for doc in edge_cases]
    docs = create_df(spark, CORPUS_TABLES["documents"], [*edge_cases, edge_cases[3]])
    result = stage(spark, with_conflicting_columns(docs), sample_tables)
    assert result.drop("epoch").columns == with_conflicting_columns(docs).columns
    row_counts = bag(result.select(docs.columns))
    assert [
        row_counts[doc] for doc in edge_cases
    ] == copies and row_counts.total() == sum(copies)


def test_drops_document_with_only_duplicate_passages(spark, sample_tables):
    passage = generate_text("passage", 60)
    docs = create_df(
        spark, CORPUS_TABLES["documents"], [(1, f"Title\n{passage}"), (2, passage)]
    )
    result = corpus_pipeline.cut_repeated_passages(spark, docs, sample_tables)
    assert rows(result.select("doc_id", "n_chars")) == [(1, len(passage) + 6)]


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "benchmark"):
        create_df(spark, CORPUS_TABLES[name], []).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
