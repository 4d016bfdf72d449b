"""Tests for license templates and the token automaton. Copyright holders here are fictional."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roomtally.llm import queries
from roomtally.llm.license_templates import FULL_TEXT_TEMPLATES, TEMPLATES
from roomtally.llm.licenses import scan_licenses
from roomtally.llm.token_automaton import TokenAutomaton
from roomtally.llm.words import NOT_SPACE_OR_PUNCTUATION, TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    count_exchanges,
    with_conflicting_columns,
)
from tests.support import bag, read_table, rows

LICENSE_BY_PHRASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
ISC = """Copyright (c) 2020, Ada Example

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness. In no event shall Example
Works Ltd. be liable for any special, direct, indirect, or consequential damages or any damages
whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence
or other tortious action, arising out of or in connection with the use or performance of this
software."""
DEFAULT_AUTOMATON = TokenAutomaton([template.markup for template in TEMPLATES])
# Templates over single-letter tokens, mapped to their equivalent regular expressions.
SMALL_TEMPLATE_REGEXES = {
    "a <<beginOptional>> b <<beginOptional>> c <<endOptional>> <<endOptional>> a": "a(bc?)?a",
    '<<beginOptional>> c <<endOptional>> b <<var;name="x";match=".+">> c': "c?b.{0,2}c",
    'c <<var;match="a|b b">> <<beginOptional>> c <<endOptional>>': "c(a|bb)c?",
    "<<var>> b <<var>>": "b",
}


def matches(automaton: TokenAutomaton, *texts: str) -> list[tuple]:
    return automaton.matches(TokenizedTexts(pa.array(texts), NOT_SPACE_OR_PUNCTUATION))


def reference_base_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    hits = [
        (i, label)
        for phrase, label in LICENSE_BY_PHRASE.items()
        for i in range(len(words))
        if words[i] in phrase and words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        len(words),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@given(st.text("abcz", max_size=14))
def test_automaton_agrees_with_regex(letters):
    expected = []
    for template_id, pattern in enumerate(SMALL_TEMPLATE_REGEXES.values()):
        offsets = range(len(letters) + 1)
        spans = [
            (a, b)
            for a in offsets
            for b in offsets
            if re.fullmatch(pattern, letters[a:b])
        ]
        maximal_spans = [
            (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
        ]
        expected += [(a, b, template_id) for a, b in maximal_spans]
    automaton = TokenAutomaton(list(SMALL_TEMPLATE_REGEXES), max_variable_words=2)
    assert matches(automaton, " ".join(letters)) == sorted(expected)


@pytest.mark.parametrize(
    "text, labels",
    [
        (ISC, {"isc"}),
        (ISC.replace("and/or", "and").partition("\n")[2], {"isc"}),
        (ISC.replace("with or without fee", "without fee"), set()),
        (
            "Licensed under the GNU General Public License, version 3.",
            {"gpl", "gpl-3.0"},
        ),
        ("released under the terms of the GNU LGPL v2.1", {"lgpl-2.1"}),
        ("Licensed under the Apache License, Version 2.0", {"apache", "apache-2.0"}),
        ("Licensed under CC BY-NC 4.0.", {"cc-by", "cc-by-nc-4.0"}),
        ("Creative Commons Attribution-ShareAlike 3.0", {"cc-by-sa-3.0"}),
        ("We submit license requests, and admit licenses.", set()),
    ],
    ids=range(9),
)
def test_match_requires_only_mandatory_text(text, labels):
    assert {
        TEMPLATES[template_id].label
        for *_, template_id in matches(DEFAULT_AUTOMATON, text)
    } == labels


@pytest.mark.parametrize("holder_words", [31, 5000])
@pytest.mark.parametrize(
    "template", FULL_TEXT_TEMPLATES, ids=lambda template: template.label
)
def test_matches_copyright_holder_list_of_any_length(template, holder_words):
    mandatory_markup = re.sub(
        "<<beginOptional>>.*?<<endOptional>>", "", template.markup
    )
    text = re.sub("<<var.*?>>", "Example " * holder_words, mandatory_markup)
    assert matches(DEFAULT_AUTOMATON, text) == [
        (0, reference_base_metrics(text)[0], TEMPLATES.index(template))
    ]


def test_wildcard_does_not_consume_text_between_licenses():
    num_words = reference_base_metrics(ISC)[0]
    filler = " other" * 100 + " "
    truncated = ISC.partition("Ltd")[0]
    both_matches = matches(DEFAULT_AUTOMATON, ISC + filler + ISC)
    assert [match[:2] for match in both_matches] == [
        (0, num_words),
        (num_words + 100, 2 * num_words + 100),
    ]
    for prefix in ("Copyright", truncated, truncated * 2000):
        start = reference_base_metrics(prefix + filler)[0]
        actual = matches(DEFAULT_AUTOMATON, prefix + filler + ISC)
        assert [match[:2] for match in actual] == [(start, start + num_words)]
    assert matches(DEFAULT_AUTOMATON, truncated, ISC.removeprefix(truncated)) == []


@given(st.text("abcz", max_size=40))
def test_wildcards_agree_with_regex(letters):
    actual = matches(TokenAutomaton(["a b <<var>> c c <<var>> a"]), " ".join(letters))
    assert bool(actual) == bool(re.search("ab.*cc.*a", letters))
    assert all(
        re.fullmatch("ab.*cc.*a", letters[start:end]) for start, end, _ in actual
    )


def test_match_does_not_cross_document_boundaries():
    assert matches(DEFAULT_AUTOMATON, "the MIT", "", "License") == []


@pytest.mark.parametrize(
    "markup", ["", "<<var>>", "a <<beginOptional>>", "a <<endOptional>>"]
)
def test_rejects_invalid_template(markup):
    with pytest.raises(ValueError):
        TokenAutomaton([markup])


def test_labels_match_reference_on_sample_and_edge_cases(
    spark, sample_tables, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc_by\nCC cc by",
        "mit licenseé",
        "x " * 400_000 + "MIT\tLicense",
    ]
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table(sample_tables, "documents")
    ]
    docs += [(None, text) for text in texts] + [docs[0]]
    with_conflicting_columns(documents(spark, docs)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.license_labels(spark, str(tmp_path))
    assert count_exchanges(result) == 0
    actual = rows(result)
    assert Counter(row[:6] for row in actual) == Counter(
        (doc_id, *reference_base_metrics(t)) for doc_id, t in docs
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


def test_scan_reports_match_positions(spark):
    scanned = scan_licenses(
        with_conflicting_columns(documents(spark, [(1, "So: MIT License"), (2,)]))
    )
    assert bag(scanned) == {(1, 3, 2, (("mit", "name", 1, 2),)): 1, (2, 0, 0, ()): 1}


def test_empty_corpus(spark):
    assert rows(scan_licenses(documents(spark, []))) == []
