"""Tests for duplicate passage removal, compared with brute force."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest

from roomtally.llm import jaccard, queries
from roomtally.llm.jaccard import build_similarity_edges, find_similar_to_earlier
from roomtally.llm.minhash import compute_band_keys, tune_bands
from roomtally.llm.substring_dedup import (
    find_duplicate_passages,
    remove_duplicate_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    replace_words,
    generate_text,
    create_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import bag, read_table, rows


def find_similar_pairs(sets: dict) -> list[tuple]:
    inverted_index = defaultdict(list)
    for key, elements in sets.items():
        for element in elements:
            inverted_index[element].append(key)
    pairs = {pair for keys in inverted_index.values() for pair in combinations(keys, 2)}
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    ]


def build_shingles(words: list[str]) -> set[tuple]:
    return set(zip(*(words[n:] for n in range(5))))


def wrap_text(text: str, *words_per_line: int) -> str:
    lines = pairwise(accumulate(words_per_line, initial=0))
    return "\n".join(" ".join(text.split()[start:end]) for start, end in lines)


def brute_force_removal_positions(docs: dict[int, str]) -> dict[int, set[int]]:
    """Return the positions of the words to remove from each document."""
    removed = {doc_id: set() for doc_id in docs}
    first_doc_by_ngram = {}
    paragraphs = {}
    windows = {}
    for doc_id, text in sorted(docs.items()):
        words = words_of(text)
        for pos in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(" ".join(words[pos : pos + 50]), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(pos, pos + 50))
        lines = pairwise(
            accumulate(map(len, map(words_of, text.split("\n"))), initial=0)
        )
        for is_short, run in groupby(lines, lambda line: line[1] - line[0] < 50):
            run = list(run)
            for start, end in run + [(run[0][0], run[-1][1])] * is_short:
                if end - start >= 13:
                    paragraphs[doc_id, start, end] = build_shingles(words[start:end])
            for start, _ in run * is_short:
                if ends := [end for _, end in run if end >= start + 50]:
                    windows[doc_id, start, ends[0]] = build_shingles(
                        words[start : ends[0]]
                    )
    sources = list(
        find_connected_components(paragraphs, find_similar_pairs(paragraphs)).items()
    )
    sources += [(max(pair), min(pair)) for pair in find_similar_pairs(windows)]
    for (doc_id, start, end), source in sources:
        if source[0] < doc_id:
            removed[doc_id].update(range(start, end))
    return removed


def check(docs: dict[int, str], result_df) -> None:
    removed = brute_force_removal_positions(docs)
    actual = rows(result_df["doc_id", "text", "removed_words", "spans"])
    assert sorted(row[0] for row in actual) == sorted(docs) and any(removed.values())
    for doc_id, text, removed_count, spans in actual:
        assert {pos for span in spans for pos in range(*span)} == removed[doc_id]
        assert removed_count == len(removed[doc_id]) and (
            removed_count or text == docs[doc_id]
        )
        expected_words = [
            word
            for pos, word in enumerate(words_of(docs[doc_id]))
            if pos not in removed[doc_id]
        ]
        assert words_of(text) == expected_words


def test_lsh_bands_meet_target_recall_at_threshold():
    num_bands, rows_per_band = tune_bands(0.8, 0.995)
    shingles = np.random.default_rng(5).integers(
        2**64, size=(5000, 100), dtype=np.uint64
    )
    starts = np.arange(5000) * 90
    a, b = (
        compute_band_keys(
            shingles[:, offset : offset + 90].ravel(), starts, num_bands, rows_per_band
        )
        for offset in (0, 10)
    )
    assert (num_bands, rows_per_band) == (11, 4)
    assert (a == b).any(axis=1).mean() > 0.993
    assert (a == b).mean() == pytest.approx(0.8**4, abs=0.01)


def test_large_bucket_components_match_brute_force_regardless_of_pivot(spark):
    rng, sets = random.Random(6), {0: set(range(40))}
    for unit in range(1, 250):
        shared_shingles = rng.sample(sorted(rng.choice(list(sets.values()))), 33)
        sets[unit] = {
            *shared_shingles,
            *rng.sample(range(44), rng.randint(0, 40)),
            1000 + unit,
        }
    records = [
        (unit, sorted(shingles), len(shingles), [7]) for unit, shingles in sets.items()
    ]
    schema = "unit bigint, shingles array<bigint>, size bigint, bands array<bigint>"
    edges = rows(
        build_similarity_edges(
            create_df(spark, schema, records), 0.8, tile_shingles=500
        )
    )
    expected = find_connected_components(sets, find_similar_pairs(sets))
    assert (
        find_connected_components(sets, edges) == expected
        and 1 < len(set(expected.values())) < 200
    )


def create_single_bucket_df(spark, sets: dict):
    records = [
        (unit, unit, list(shingles), len(shingles), [7])
        for unit, shingles in sets.items()
    ]
    schema = "unit bigint, doc_id bigint, shingles array<bigint>, size bigint, bands array<bigint>"
    return create_df(spark, schema, records)


def test_comparisons_scale_linearly_when_near_duplicates_do_not_match_pivot(
    spark, monkeypatch
):
    # The smallest set becomes the pivot. It matches no other set, while the rest all match each other.
    sets = {0: range(20)} | {unit: [*range(40), 1000 + unit] for unit in range(1, 401)}
    bucket_df = create_single_bucket_df(spark, sets)
    original_tile_pairs = jaccard._tile_pairs
    comparison_counts = []

    def tile_pairs_spy(*args):
        pairs_df = original_tile_pairs(*args)
        comparison_counts.extend(
            len(unmatched) * len(members) for unmatched, members in rows(pairs_df)
        )
        return pairs_df

    monkeypatch.setattr(jaccard, "_tile_pairs", tile_pairs_spy)
    edges = rows(build_similarity_edges(bucket_df, 0.8, tile_shingles=400))
    assert find_connected_components(sets, edges) == {0: 0} | dict.fromkeys(
        range(1, 401), 1
    )
    assert len(edges) < len(sets) and sum(comparison_counts) < 30 * len(sets)

    comparison_counts.clear()
    duplicates = rows(find_similar_to_earlier(bucket_df, 0.8, tile_shingles=400))
    assert sorted(duplicates) == [(unit, unit) for unit in range(2, 401)]
    assert sum(comparison_counts) < 30 * len(sets)


def test_finds_single_match_in_any_tile_of_bucket(spark):
    units = random.Random(7).sample(range(1, 201), 200)
    pairs = list(zip(units[::2], units[1::2]))
    sets = {unit: range(100 * a, 100 * a + 40) for a, b in pairs for unit in (a, b)}
    bucket_df = create_single_bucket_df(spark, sets)
    edges = rows(build_similarity_edges(bucket_df, 0.8, tile_shingles=400))
    assert find_connected_components(sets, edges) == find_connected_components(
        sets, pairs
    )
    duplicates = rows(find_similar_to_earlier(bucket_df, 0.8, tile_shingles=400))
    assert sorted(unit for unit, _ in duplicates) == sorted(map(max, pairs))


def test_sample_matches_brute_force(spark, sample_tables):
    docs = {
        doc["doc_id"]: doc["text"] for doc in read_table(sample_tables, "documents")
    }
    check(docs, queries.repeated_passages(spark, sample_tables))


def test_finds_passages_within_lines_across_lines_and_with_edits(spark):
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 49)
    paragraph = generate_text("paragraph", 120)
    rewrapped = "\n".join(
        " ".join(passage.split()[pos : pos + 7]) for pos in range(0, 50, 7)
    )
    texts = [
        *(
            f"{generate_text(n, n)} {passage} {generate_text(-n, 3 * n)}\n{short_passage}"
            for n in range(1, 40)
        ),
        f"Intro\n{rewrapped}\nOutro",
        paragraph,
        replace_words(paragraph, 39, 80),
        replace_words(paragraph, 39, 80, 10, 110),
        replace_words(paragraph, *range(0, 120, 20), mark="far"),
        f"{generate_text('intro', 20)}\n{rewrapped}\n{generate_text('outro', 20)}",
        f"{generate_text('left', 20)} {short_passage} {generate_text('right', 20)}",
    ]
    docs = dict(enumerate(texts))
    # The block from Intro to Outro is a near duplicate of the first line of each of the first two
    # documents, which puts those lines in the same connected component.
    expected = [0, 58 + 49, *[50 + 49] * 37, 52, 0, 120, 120, 0, 50, 0]
    assert [
        len(positions) for positions in brute_force_removal_positions(docs).values()
    ] == expected
    check(docs, find_duplicate_passages(documents(spark, docs.items())))


def test_removes_edited_short_line_passages_without_exact_substring_match(spark):
    article = generate_text("article", 96)
    verse = generate_text("verse", 160)
    note = generate_text("note", 20)
    sentence = generate_text("sentence", 13)
    phrase = generate_text("phrase", 12)

    def pad_with_filler_lines(seed: int, passage: str) -> str:
        before, after = (
            wrap_text(generate_text((seed, side), 70), *[7] * 10) for side in "ab"
        )
        return f"{before}\n{generate_text(seed, seed)}\n{passage}\n{after}"

    cases = [
        (wrap_text(article, 25, 48, 2, 21), 0),
        (wrap_text(replace_words(article, 25, 48), 25, 48, 2, 21), 96),
        (replace_words(article, 47, mark="unwrapped"), 96),
        (pad_with_filler_lines(1, wrap_text(verse, *[8] * 20)), 0),
        # The only window covering the first line has two edits, giving a similarity of 0.79.
        (
            pad_with_filler_lines(
                4, wrap_text(replace_words(verse, 0, 45, 90, 135), *[8] * 20)
            ),
            152,
        ),
        (
            pad_with_filler_lines(
                5, f"{note}\n{generate_text('a', 9)}\n{sentence}\n{phrase}"
            ),
            0,
        ),
        (pad_with_filler_lines(6, replace_words(note, 19)), 20),
        (pad_with_filler_lines(7, sentence), 13),
        (pad_with_filler_lines(8, phrase), 0),
    ]
    docs = {doc_id: text for doc_id, (text, _) in enumerate(cases)}
    assert [
        len(positions) for positions in brute_force_removal_positions(docs).values()
    ] == [n for _, n in cases]
    check(docs, find_duplicate_passages(documents(spark, docs.items())))


def test_overlapping_windows_preserve_new_lines_after_duplicate_passage(spark):
    old_text = generate_text("old", 60)
    new_text = generate_text("new", 200)
    texts = [
        old_text,
        f"{old_text} {new_text}",
        replace_words(f"{old_text} {new_text}", *range(0, 260, 60)),
    ]
    docs = enumerate(wrap_text(text, *[2] * 130) for text in texts)
    deduplicated = dict(
        rows(find_duplicate_passages(documents(spark, docs))["doc_id", "text"])
    )
    assert words_of(deduplicated[0]) == words_of(old_text) and deduplicated[2] == ""
    assert (
        words_of(deduplicated[1])[-196:] == words_of(new_text)[-196:]
        and len(words_of(deduplicated[1])) <= 200
    )


def test_large_bucket_returns_exactly_the_sets_similar_to_an_earlier_one(spark):
    rng = random.Random(7)
    sets = {
        unit: set(range(start := rng.randrange(600), start + 40)) for unit in range(250)
    }
    doc_ids = {unit: rng.randrange(12) for unit in sets}
    records = [
        (unit, doc_ids[unit], sorted(shingles), len(shingles), [7])
        for unit, shingles in sets.items()
    ]
    schema = "unit bigint, doc_id bigint, shingles array<bigint>, size bigint, bands array<bigint>"
    result_df = find_similar_to_earlier(
        create_df(spark, schema, records), 0.8, tile_shingles=500
    )
    expected_units = {
        max(a, b, key=doc_ids.get)
        for a, b in find_similar_pairs(sets)
        if doc_ids[a] != doc_ids[b]
    }
    assert (
        sorted(rows(result_df))
        == [(unit, doc_ids[unit]) for unit in sorted(expected_units)]
        != []
    )


def test_edge_case_rows_preserve_columns_and_line_breaks(spark):
    passage = generate_text("one", 60)
    other_passage = generate_text("other", 60)
    long_text = generate_text("long", 100_000)
    tail = generate_text("tail", 30)
    end = generate_text("end", 30)
    cases = [
        *((n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (
            10,
            f"{passage}\n{passage}\n{other_passage}",
            f"{passage}\n{passage}\n{other_passage}",
        ),
        (11, f" Héad\n{passage} {tail} ", f" Héad\n{tail} "),
        (12, f"a {passage} b\t{other_passage}\nc", "a b\nc"),
        (13, f" {passage.replace('a', 'A')}\n", ""),
        *[(14, f"{other_passage} {end}", end)] * 2,
        (14, "same id, other text", "same id, other text"),
        (15, f"{long_text} {passage}", long_text),
        (16, "la " * 5000, "la " * 5000),
        (None, passage, passage),
    ]
    docs_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    result_df = remove_duplicate_passages(docs_df)
    assert result_df.columns == docs_df.columns
    expected = Counter(
        (doc_id, expected_text, "own spans") for doc_id, _, expected_text in cases
    )
    assert bag(result_df["doc_id", "text", "spans"]) == expected


def test_empty_input(spark):
    assert rows(find_duplicate_passages(documents(spark, []))) == []
