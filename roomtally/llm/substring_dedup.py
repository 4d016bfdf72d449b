"""Cross-document passage deduplication using MinHash LSH banding of paragraphs.

1. Documents are split into paragraphs, and identical ones are merged, regardless of their number.
2. Distinct paragraphs that collide in a band become candidates. Only their words are fetched.
3. Candidates are linked by exact Jaccard similarity. In each connected component, only paragraphs
   from the document with the smallest id are kept.

Short lines are also combined into blocks, which are treated like paragraphs, and into overlapping
windows. Transitive matching of windows would spread along a text into unique content, so a window
is removed only if it is directly similar to a window in an earlier document.

A passage embedded in the middle of a line does not make the whole line similar to any other. So in
addition to the paragraph-level bands, each n-gram ("stretch") of ``min_words`` words has a band.
Units (paragraphs, blocks or windows) that collide on these bands are verified per n-gram, and the
n-grams that appear verbatim in an earlier document are removed.

Words are compared by their 64-bit hashes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from roomtally.llm import paragraphs
from roomtally.llm.batches import limit_arrow_batch_size, sanitize_text
from roomtally.llm.jaccard import build_similarity_edges, find_similar_to_earlier
from roomtally.llm.paragraphs import DuplicateRule
from roomtally.llm.shuffles import settle, split_by_ids, with_other_owner_flags
from roomtally.operators.components import connected_components
from roomtally.operators.skew import with_group_aggregates

_ROW_KEY_COLUMNS = ["doc_id", "digest"]


def _text_digest() -> Column:
    """Return a hash of the text, used to distinguish rows that share an id."""
    return xxhash64("text").alias("digest")


def _find_band_collisions(units: DataFrame, owner_col: str) -> DataFrame:
    """Return each colliding ``unit`` with the ``bands`` and ``stretch_bands`` it collides in.

    Whole-unit bands collide only between units with different values of ``owner_col``.
    """
    distinct_units = units.groupBy("unit").agg(
        F.min("doc_id").alias("doc_id"),
        any_value(size("bands")).alias("whole_bands"),
        any_value(concat("bands", "stretch_bands")).alias("bands"),
    )
    distinct_units = distinct_units.sortWithinPartitions("unit")
    is_whole = col("place") < col("whole_bands")
    # Adjacent units of a text overlap, so n-gram collisions count only across documents.
    owner = when(is_whole, col(owner_col)).otherwise(col("doc_id")).alias("owner")
    band_keys = distinct_units.select(
        "*", posexplode("bands").alias("place", "band")
    ).select("unit", "band", owner, is_whole.alias("is_whole"))
    collisions = (
        with_other_owner_flags(band_keys, "band", "owner")
        .filter("has_other")
        .groupBy("unit")
    )
    return collisions.agg(
        collect_list(when(col("is_whole"), col("band"))).alias("bands"),
        collect_list(when(~col("is_whole"), col("band"))).alias("stretch_bands"),
    )


def _build_candidate_evidence(
    texts: DataFrame, units: DataFrame, rule: DuplicateRule
) -> DataFrame:
    """Fetch the words of each colliding unit from the earliest document that contains it."""
    earliest = F.min(
        struct(*_ROW_KEY_COLUMNS, "first_word", "end_word", "is_window")
    ).alias("earliest")
    # Windows only match other windows, so their keys need not be on disk alongside the other keys.
    window_collisions = settle(
        _find_band_collisions(units.filter("is_window"), "doc_id"), "collisions"
    )
    other_collisions = settle(
        _find_band_collisions(units.filter(~col("is_window")), "unit"), "collisions"
    )
    candidates = (
        units.groupBy("unit")
        .agg(earliest)
        .join(other_collisions.union(window_collisions), "unit")
    )
    position_cols = ("earliest.first_word", "earliest.end_word", "earliest.is_window")
    candidate_struct = struct("unit", *position_cols, "bands", "stretch_bands")
    candidates_by_doc = candidates.groupBy("earliest.doc_id", "earliest.digest").agg(
        collect_list(candidate_struct).alias("suspects")
    )
    candidates_by_doc = settle(candidates_by_doc, "suspects")
    source_texts, _ = split_by_ids(texts, candidates_by_doc)
    gather_evidence = partial(paragraphs.gather_evidence, rule=rule)
    return source_texts.join(candidates_by_doc, _ROW_KEY_COLUMNS).mapInArrow(
        gather_evidence, paragraphs.EVIDENCE_SCHEMA
    )


def _verify_candidates(evidence: DataFrame, rule: DuplicateRule) -> DataFrame:
    """Return each candidate's ``is_near_copy`` flag and the offsets of its ``copied`` n-grams."""
    windows = evidence.filter("is_window")
    evidence = evidence.filter(~col("is_window"))
    edges = build_similarity_edges(evidence.filter(col("size") > 0), rule.similarity)
    components = connected_components(edges, "a", "b").withColumnRenamed("node", "unit")
    clustered_df = evidence.join(components, "unit", "left").select(
        "unit", "doc_id", coalesce("component", "unit").alias("cluster")
    )
    labelled_df = with_group_aggregates(
        clustered_df, "cluster", "unit", F.min("doc_id").alias("keeper")
    )

    ngrams = evidence.select("unit", "doc_id", inline("stretches"))
    duplicate_ngrams = with_other_owner_flags(ngrams, "stretch", "doc_id").filter(
        "has_earlier"
    )
    duplicate_ngrams = duplicate_ngrams.groupBy("unit").agg(
        collect_list("at").alias("copied")
    )
    is_near_copy = (col("doc_id") > col("keeper")).alias("is_near_copy")
    verified_df = labelled_df.select("unit", "doc_id", is_near_copy).join(
        duplicate_ngrams, "unit", "left"
    )
    duplicate_windows = find_similar_to_earlier(windows, rule.similarity).withColumn(
        "is_near_copy", lit(True)
    )
    return verified_df.unionByName(duplicate_windows, allowMissingColumns=True)


def _find_duplicate_spans(docs: DataFrame, rule: DuplicateRule) -> DataFrame:
    """Return the word ``spans`` to remove for each affected ``doc_id`` and ``digest``."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"),
        _text_digest(),
        sanitize_text("text").alias("text"),
    )
    compute_signatures = partial(paragraphs.sign_units, rule=rule)
    units = settle(
        texts.mapInArrow(compute_signatures, paragraphs.UNITS_SCHEMA), "paragraphs"
    )
    evidence = settle(_build_candidate_evidence(texts, units, rule), "evidence")
    verified_df = settle(_verify_candidates(evidence, rule), "verdicts")

    occurrences = with_other_owner_flags(
        units.drop("is_window", "bands", "stretch_bands"), "unit", "doc_id"
    )
    flagged_df = occurrences.join(verified_df, ["unit", "doc_id"], "left")

    def to_ngram_span(offset: Column) -> Column:
        start = col("first_word") + offset
        return struct(
            start.alias("first_word"), (start + rule.min_words).alias("end_word")
        )

    is_duplicate = col("has_earlier") | col("is_near_copy")
    spans = when(is_duplicate, array(struct("first_word", "end_word")))
    spans = spans.otherwise(transform("copied", to_ngram_span))
    merge_spans_udf = arrow_udf(paragraphs.merge_spans, paragraphs.SPANS_SCHEMA)
    spans_by_doc = flagged_df.filter(is_duplicate | col("copied").isNotNull()).groupBy(
        *_ROW_KEY_COLUMNS
    )
    spans_by_doc = spans_by_doc.agg(flatten(collect_list(spans)).alias("spans"))
    return settle(spans_by_doc.withColumn("spans", merge_spans_udf("spans")), "repeats")


def _apply_span_removal(docs: DataFrame, rule: DuplicateRule) -> DataFrame:
    """Return each row as a ``document`` struct with its removed ``spans`` and remaining ``text``."""
    keyed_df = docs.select("doc_id", _text_digest(), struct("*").alias("document"))
    duplicate_spans = _find_duplicate_spans(docs, rule)
    text = col("document.text")
    matched_df, unmatched_df = split_by_ids(keyed_df, duplicate_spans)
    # Mark the UDF nondeterministic so a downstream filter on the text does not evaluate it twice.
    cut_spans_udf = arrow_udf(paragraphs.cut_spans, "string").asNondeterministic()
    remaining_text = coalesce(cut_spans_udf(sanitize_text(text), "spans"), text).alias(
        "text"
    )
    matched_df = matched_df.join(duplicate_spans, _ROW_KEY_COLUMNS, "left").select(
        "document", "spans", remaining_text
    )
    return matched_df.unionByName(
        unmatched_df.select("document", text), allowMissingColumns=True
    )


def find_duplicate_passages(
    docs: DataFrame, rule: DuplicateRule = DuplicateRule()
) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text``, ``removed_words`` and removed ``spans``.

    A span is the zero-based, half-open range from ``first_word`` to ``end_word``. Words are split
    on ASCII whitespace and compared ignoring ASCII case. All occurrences of a passage are kept in
    the document with the smallest id. Rows that share an id count as one document, and rows with a
    null id are excluded from matching. Null, empty and short texts are returned unchanged, a fully
    duplicated text becomes empty, and other columns are ignored.
    """
    deduped_df = _apply_span_removal(docs.select("doc_id", "text"), rule)
    deduped_df = deduped_df.withColumn("spans", coalesce("spans", array()))
    span_lengths = transform("spans", lambda span: span.end_word - span.first_word)
    removed_words = aggregate(
        span_lengths, lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return deduped_df.select(
        "document.doc_id", "text", removed_words.alias("removed_words"), "spans"
    )


def remove_duplicate_passages(
    docs: DataFrame,
    rule: DuplicateRule = DuplicateRule(),
    *,
    drop_emptied: bool = False
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in :func:`find_duplicate_passages`.

    All rows and columns are preserved by default. With ``drop_emptied``, rows whose text was fully
    duplicated are dropped; rows that were already empty are kept.
    """
    deduped_df = _apply_span_removal(docs, rule)
    if drop_emptied:
        deduped_df = deduped_df.filter(col("spans").isNull() | (col("text") != ""))
    updated_document = col("document").withField("text", col("text")).alias("document")
    return deduped_df.select(updated_document).select("document.*")
