"""Mix sources to target weights by sampling whole documents to fit each source's budget.

Each source is first repeated for as many full epochs as fit in its target. To fill the remainder,
documents are counted by exact length, a subset sum decides how many of each length get an extra
copy, and a seeded hash (``draw``) decides which ones. Only a source's length histogram has to fit
in a single task: a source of ``n`` words has fewer than ``sqrt(2n) + 1`` distinct lengths.

Within each source and length, extra copies go to the documents whose hash is at or below a cutoff.
Building the mix only needs those cutoffs, so it can avoid shuffling the document text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roomtally.llm.shuffles import settle
from roomtally.llm.subset_sum import fit_budget
from roomtally.llm.words import WORD_PATTERN
from roomtally.operators.ranking import number_rows

# Broadcast size limit for the cutoffs, and the estimated bytes per row excluding the source name.
MAX_CUTOFF_BYTES = 128 << 20
_CUTOFF_BYTES = 160
_SOURCE_SIZE_COLUMNS = ["key", "size"]


@dataclass(frozen=True)
class MixBudget:
    """Size limits and sampling seed for a mix.

    ``total`` is split across the sources and defaults to the combined size of all documents. No
    document appears more than ``max_epochs`` times. ``seed`` controls sampling among documents of
    equal length.
    """

    total: float | None = None
    max_epochs: int = 3
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are sorted in code point order, nulls last.
    """
    sources_df = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    pattern_index = ((col("place") - 1) % len(pattern)).cast("int")
    return sources_df.select(
        "source", get(lit(list(map(float, pattern))), pattern_index).alias("weight")
    )


def _source_key() -> Column:
    """Build a null-safe join key by wrapping ``source`` in an array, where nulls compare equal."""
    return array(col("source").cast("string")).alias("key")


def _select_sampling_columns(
    docs: DataFrame, size: Column | None, seed: int, *extra_cols: Column | str
) -> DataFrame:
    size = word_count("text") if size is None else greatest(size.cast("bigint"), lit(0))
    sample_hash = xxhash64(lit(seed), "doc_id").alias("draw")
    return docs.select(_source_key(), size.alias("size"), sample_hash, *extra_cols)


def _compute_source_targets(
    length_counts_df: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's ``max_epochs``."""
    source_sizes_df = length_counts_df.groupBy("key").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    weights = weights.groupBy(_source_key()).agg(F.max("weight").alias("weight"))
    sources_df = settle(source_sizes_df.join(weights, "key", "left"), "sources")
    weight = greatest("weight", lit(0.0))
    max_target = col("source_size") * budget.max_epochs
    total = F.sum("source_size") if budget.total is None else lit(budget.total)
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_target
        remaining_budget = total - F.sum(when(is_capped, max_target).otherwise(0))
        (next_scale,) = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            target = least(weight * scale, max_target).alias("target")
            return sources_df.select("key", "source_size", target)
        scale = next_scale


def _compute_quotas(
    length_counts_df: DataFrame, targets_df: DataFrame, seed: int
) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of extra copies per source and length."""

    def fit_source(source_pdf: pd.DataFrame) -> pd.DataFrame:
        source_pdf = source_pdf.sort_values("size").assign(epochs=0, quota=0)
        is_non_empty = source_pdf["size"] > 0
        if is_non_empty.any():
            epochs, remainder = divmod(
                round(source_pdf["target"].iat[0]), source_pdf["source_size"].iat[0]
            )
            sizes, counts = source_pdf.loc[is_non_empty, ["size", "count"]].to_numpy().T
            source_pdf.loc[is_non_empty, "epochs"] = epochs
            source_pdf.loc[is_non_empty, "quota"] = fit_budget(
                sizes, counts, int(remainder), seed
            )
        return source_pdf

    joined_df = length_counts_df.join(targets_df, "key")
    output_schema = (
        f"{joined_df.schema.toNullable().toDDL()}, epochs bigint, quota bigint"
    )
    return (
        joined_df.groupBy("key").applyInPandas(fit_source, output_schema).drop("count")
    )


def _with_draw_range(df: DataFrame) -> DataFrame:
    """Bucket rows by hash range to avoid skew when many documents share a source and length."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("range", shiftright("draw", 64 - num_partitions.bit_length()))


def _compute_range_quotas(
    sizes_df: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Compute source statistics and the remaining ``quota`` per source, length and hash range."""
    range_counts_df = settle(
        _with_draw_range(sizes_df).groupBy(*_SOURCE_SIZE_COLUMNS, "range").count(),
        "lengths",
    )
    length_counts_df = range_counts_df.groupBy(_SOURCE_SIZE_COLUMNS).agg(
        F.sum("count").alias("count")
    )
    quotas_df = _compute_quotas(
        length_counts_df,
        _compute_source_targets(length_counts_df, weights, budget),
        budget.seed,
    )
    running_count = F.sum("count").over(
        Window.partitionBy(_SOURCE_SIZE_COLUMNS).orderBy("range")
    )
    remaining_quota = col("quota") - running_count + col("count")
    return settle(
        range_counts_df.join(quotas_df, _SOURCE_SIZE_COLUMNS)
        .withColumn("quota", remaining_quota)
        .drop("count"),
        "quotas",
    )


def _assign_copies_by_rank(df: DataFrame, range_quotas_df: DataFrame) -> DataFrame:
    """Add source statistics and ``copies`` to each row, filling quotas in ascending hash order."""
    bucket_keys = [*_SOURCE_SIZE_COLUMNS, "range"]
    rank = row_number().over(Window.partitionBy(bucket_keys).orderBy("draw"))
    copies = col("epochs") + (rank <= col("quota")).cast("int")
    return (
        _with_draw_range(df)
        .join(range_quotas_df, bucket_keys)
        .withColumn("copies", copies)
    )


def _compute_cutoffs(plan_df: DataFrame) -> DataFrame:
    """Compute ``last_draw``, the largest hash given an extra copy, per source and length.

    ``is_tied`` is true if a row without an extra copy has that same hash.
    """
    has_extra_copy = col("copies") > col("epochs")
    last_draw = F.max(when(has_extra_copy, col("draw")))
    next_draw = F.min(when(~has_extra_copy, col("draw")))
    is_tied = (last_draw == next_draw).eqNullSafe(True).alias("is_tied")
    return plan_df.groupBy(*_SOURCE_SIZE_COLUMNS, "epochs").agg(
        last_draw.alias("last_draw"), is_tied
    )


def _assign_copies_by_cutoff(
    df: DataFrame, sizes_df: DataFrame, range_quotas_df: DataFrame
) -> DataFrame:
    """Assign the same ``copies`` as :func:`_assign_copies_by_rank` using broadcast cutoffs.

    Falls back to ranking for any source and length whose cutoff falls between duplicate ids, or
    for all rows if the cutoffs are too large to broadcast.
    """
    cutoffs_df = settle(
        _compute_cutoffs(_assign_copies_by_rank(sizes_df, range_quotas_df)), "cutoffs"
    )
    estimated_bytes = F.sum(octet_length(concat_ws("", "key")) + _CUTOFF_BYTES)
    exceeds_broadcast_limit, has_ties = cutoffs_df.agg(
        estimated_bytes > MAX_CUTOFF_BYTES, bool_or("is_tied")
    ).first()
    if exceeds_broadcast_limit:
        return _assign_copies_by_rank(df, range_quotas_df)
    copies = col("epochs") + (col("draw") <= col("last_draw")).eqNullSafe(True).cast(
        "int"
    )
    untied_df = df.join(
        broadcast(cutoffs_df.where(~col("is_tied"))), _SOURCE_SIZE_COLUMNS
    )
    untied_df = untied_df.withColumn("copies", copies)
    if not has_ties:
        return untied_df
    tied_df = df.join(
        broadcast(cutoffs_df.where("is_tied")), _SOURCE_SIZE_COLUMNS, "left_semi"
    )
    return untied_df.unionByName(
        _assign_copies_by_rank(tied_df, range_quotas_df), allowMissingColumns=True
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: MixBudget = MixBudget(),
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each document the mix includes.

    Returns one row per input row with ``doc_id``, ``size``, ``source_size``, the source's
    ``target``, ``taken`` (size times copies), ``copies`` and ``source``.

    ``weights`` has a ``weight`` per ``source``; sources without a positive weight get no copies.
    Null is treated as a regular source. ``size`` is the document size and defaults to the word
    count. Documents with null or zero size get no copies. Duplicate rows count as separate
    documents, null ids are sampled like any other id, and other columns are ignored. The result
    does not depend on partitioning.
    """
    sizes_df = settle(
        _select_sampling_columns(docs, size, budget.seed, "doc_id", "source"), "sizes"
    )
    sampled_size = (col("copies") * col("size")).alias("taken")
    plan_df = _assign_copies_by_rank(
        sizes_df, _compute_range_quotas(sizes_df, weights, budget)
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: MixBudget = MixBudget(),
    size: Column | None = None,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, with one row per copy and all input columns.

    ``epoch`` numbers the copies of each row from 1 and overwrites any existing column of that name.
    """
    keyed_df = _select_sampling_columns(
        docs, size, budget.seed, struct("*").alias("document")
    )
    sizes_df = settle(keyed_df.drop("document"), "sizes")
    sampled_df = _assign_copies_by_cutoff(
        keyed_df, sizes_df, _compute_range_quotas(sizes_df, weights, budget)
    ).where(col("copies") > 0)
    exploded_df = sampled_df.select(
        "document", explode(sequence(lit(1), "copies")).alias("epoch")
    )
    document_with_epoch = col("document").withField("epoch", col("epoch"))
    return exploded_df.select(document_with_epoch.alias("document")).select(
        "document.*"
    )
