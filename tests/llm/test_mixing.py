"""Tests for mixing sources according to target weights."""

import random
from collections import Counter, defaultdict
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from roomtally.llm import queries
from roomtally.llm.mixing import MixBudget, mix_sources, plan_mix, assign_cyclic_weights
from roomtally.llm.subset_sum import fit_budget
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    LARGE_DATA_CONF,
    bag,
    get_partition_sizes,
    read_table,
    rows,
    settings,
)


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    """Compute targets by repeatedly capping sources at 3x their size and redistributing the excess."""
    capped = {}
    while uncapped := {
        source: w for source, w in weights.items() if source not in capped
    }:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = {
            s: 3 * sizes[s]
            for s, w in uncapped.items()
            if w * words_per_weight > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * words_per_weight for source, weight in uncapped.items()
            }
        capped |= over_cap
    return capped


def min_target_deviation(sizes: list[int], target: int) -> int:
    """Return the smallest gap between a subset sum of ``sizes`` and the target left after full epochs."""
    subset_sums, remainder = 1, target % (sum(sizes) or 1)
    for size in sizes:
        subset_sums |= subset_sums << size
    return min(
        abs(total - remainder)
        for total, bit in enumerate(f"{subset_sums:b}"[::-1])
        if bit == "1"
    )


def assert_valid_plan(docs: list[tuple], plan: list[tuple]) -> None:
    doc_sizes = {doc_id: len(words_of(text)) for doc_id, text, *_ in docs}
    source_sizes = Counter()
    sampled_words = defaultdict(int)
    for doc_id, _, _, source, *_ in docs:
        source_sizes[source] += doc_sizes[doc_id]
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = reference_source_targets(
        source_sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    assert Counter(row[0] for row in plan) == Counter(doc[0] for doc in docs)
    for doc_id, doc_size, source_size, target, words, copies, source in plan:
        assert (doc_size, source_size, words) == (
            doc_sizes[doc_id],
            source_sizes[source],
            doc_size * copies,
        )
        assert target == pytest.approx(targets[source]) and 0 <= copies <= 3
        assert not doc_size or abs(copies - target / source_size) < 1
        sampled_words[source] += words
    for source, target in targets.items():
        source_doc_sizes = [row[1] for row in plan if row[-1] == source]
        assert abs(sampled_words[source] - round(target)) == min_target_deviation(
            source_doc_sizes, round(target)
        )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_fit_budget_matches_brute_force_optimum(histogram, data):
    lengths, counts = np.array(list(histogram.items())).T
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    selected = fit_budget(lengths, counts, budget)
    candidates = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(lengths @ selected - budget) == min(
        abs(lengths @ candidate - budget) for candidate in candidates
    )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(1, 5001)
    counts = np.full(5000, 1_000_003)
    budget = int(lengths @ counts) // 3 + 7
    selected = fit_budget(lengths, counts, budget)
    assert lengths @ selected == budget
    assert selected[50:] / counts[50:] == pytest.approx(1 / 3, abs=0.01)


def test_plan_minimizes_target_deviation_on_sample_data(spark, sample_tables):
    docs = [tuple(doc.values()) for doc in read_table(sample_tables, "documents")]
    assert_valid_plan(docs, rows(queries.source_mix(spark, sample_tables)))


@pytest.fixture(scope="module")
def odd_docs() -> list[tuple]:
    rng = random.Random(3)
    sources = [
        "Z",
        *["a"] * 3,
        *["é"] * 30,
        *["\U0001f642"] * 9,
        *["\uff21"] * 9,
        *[None] * 20,
    ]
    docs = [
        (i, "w " * rng.randint(1, 9), None, rng.choice(sources)) for i in range(900)
    ]
    docs += [(1000 + i, text, None, "é") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [*docs, *docs[:20], (None, "no id", None, "a"), (2000, None, None, "empty")]


def test_edge_case_plan_is_independent_of_partitioning(spark, odd_docs):
    docs = with_conflicting_columns(documents(spark, odd_docs))
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan = rows(plan_mix(docs, weights))
    assert_valid_plan(odd_docs, plan)
    assert any(target == 3 * source_size > 0 for _, _, source_size, target, *_ in plan)

    with settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        mixed = mix_sources(docs.repartition(5), weights)
        assert mixed.columns == [*docs.columns, "epoch"]
        expected = Counter((row[0], i + 1) for row in plan for i in range(row[5]))
        assert bag(mixed.select("doc_id", "epoch")) == expected


def test_equal_length_documents_are_sampled_by_seed_without_skew(spark):
    docs = spark.range(4000).select(col("id").alias("doc_id"), lit("s").alias("source"))
    weights = create_df(
        spark, "source string, weight double", [("s", 1.0), ("absent", 9.0)]
    )
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "16"}):
        plans = [
            plan_mix(docs, weights, MixBudget(7000, seed=seed), lit(7))
            for seed in (1, 2)
        ]
        first, second = (
            set(rows(plan.filter("copies = 1").select("doc_id"))) for plan in plans
        )
        assert max(get_partition_sizes(plans[0].filter("copies >= 0"))) < 1000
    assert len(first) == len(second) == 1000 and len(first & second) < 350


def test_mix_shuffles_documents_only_when_cutoffs_exceed_size_limit(spark, monkeypatch):
    docs = documents(
        spark, [(i, "w " * (i % 5), None, "ab"[i % 2]) for i in range(200)]
    )
    weights = create_df(spark, "source string, weight double", [("a", 5.0), ("b", 2.0)])

    def is_shuffled(df) -> bool:
        return "hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()

    with settings(spark, LARGE_DATA_CONF):
        by_cutoff = mix_sources(docs, weights)
        monkeypatch.setattr("roomtally.llm.mixing.MAX_CUTOFF_BYTES", 0)
        by_rank = mix_sources(docs, weights)
        assert is_shuffled(by_rank) and not is_shuffled(by_cutoff)
    assert bag(by_cutoff) == bag(by_rank)


def test_budget_is_met_exactly_when_cutoff_splits_duplicate_rows(spark):
    docs = documents(spark, [(None, "a b", None, "s")] * 10)
    weights = create_df(spark, "source string, weight double", [("s", 1.0)])
    assert bag(mix_sources(docs, weights, MixBudget(26)).select("epoch")) == {
        (1,): 10,
        (2,): 3,
    }


def test_long_document_and_unweighted_source(spark):
    docs = documents(
        spark, [(1, "w " * 300_000, None, "long"), (2, "a b", None, "unweighted")]
    )
    weights = create_df(spark, "source string, weight double", [("long", 1.0)])
    plan = plan_mix(docs, weights, MixBudget(500_000)).select(
        "doc_id", "target", "taken"
    )
    assert sorted(rows(plan)) == [(1, 500_000, 600_000), (2, 0, 0)]


def test_empty_corpus(spark):
    docs = documents(spark, [])
    assert rows(plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))) == []
