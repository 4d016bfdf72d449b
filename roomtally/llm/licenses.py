"""Detect licence names, licence notices and verbatim licence texts in documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, array_sort

from roomtally.llm.batches import list_array, map_texts, ranges, struct_array
from roomtally.llm.license_templates import TEMPLATES, LicenseTemplate
from roomtally.llm.token_automaton import TokenAutomaton
from roomtally.llm.words import NOT_SPACE_OR_PUNCTUATION, TokenizedTexts

_SCAN_RESULT_SCHEMA = """struct<
    n_words: bigint,
    matched_words: bigint,
    matches: array<struct<label: string, kind: string, first_word: bigint, n_words: bigint>>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the ``matched_words`` count and ``matches`` for each row.

    Each match has its template's ``label`` and ``kind``, a zero-based ``first_word`` offset and a
    length in ``n_words``. Matches from different templates may overlap; all are listed in text
    order. Words are split on ASCII whitespace and punctuation, and null text is treated as empty.
    Every input row produces one output row regardless of its id, and other columns are ignored.
    No shuffle is required.
    """
    automaton = TokenAutomaton([template.markup for template in templates])
    labels = pa.array([template.label for template in templates], pa.string())
    kinds = pa.array([template.kind for template in templates], pa.string())

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, NOT_SPACE_OR_PUNCTUATION)
        starts, ends, template_indices = (
            np.array(automaton.matches(words), np.int64).reshape(-1, 3).T
        )
        text_indices = words.text_of(starts)
        matches = struct_array(
            label=labels.take(template_indices),
            kind=kinds.take(template_indices),
            first_word=starts - words.bounds[text_indices],
            n_words=ends - starts,
        )
        matched_word_text_indices = words.text_of(
            np.unique(ranges(starts, ends - starts))
        )
        return struct_array(
            n_words=words.counts,
            matched_words=np.bincount(matched_word_text_indices, minlength=len(texts)),
            matches=list_array(
                matches, np.bincount(text_indices, minlength=len(texts))
            ),
        )

    scanned_df = docs.select(
        "doc_id", map_texts("text", scan_batch, _SCAN_RESULT_SCHEMA).alias("scan")
    )
    return scanned_df.select("doc_id", "scan.*")


def format_match_labels(matches: Column) -> Column:
    """Return the distinct labels in ``matches`` as a sorted, comma-separated string."""
    return array_join(array_sort(array_distinct(matches["label"])), ",")
