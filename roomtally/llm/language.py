"""Language identification: predict the language whose PPM model compresses the text best."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from roomtally.llm.batches import (
    broadcast_model,
    map_texts,
    struct_array,
    sanitize_text,
)
from roomtally.llm.ppm import MAX_ORDER, ContextTree, compute_code_lengths, grams

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per trained language, with languages in code point order."""

    trees: dict[str, ContextTree]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute the :func:`identify_language` fields for a batch of texts."""
        best_lang = np.full(len(texts), len(self.trees))
        score = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self.trees and len(valid_rows):
            valid_texts = texts.take(valid_rows)
            bits = compute_code_lengths(valid_texts, list(self.trees.values()))
            min_bits = bits.min(axis=1)
            best_lang[valid_rows] = bits.argmin(axis=1)
            score[valid_rows] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[valid_rows] = (
                min_bits / pc.binary_length(valid_texts).to_numpy()
            )
        labels = pa.array([*self.trees, UNDETERMINED]).take(best_lang)
        return struct_array(
            lang=labels,
            score=score,
            bits_per_byte=pa.array(bits_per_byte, from_pandas=True),
        )


def train_language_model(
    labelled_df: DataFrame, order: int = 3, training_bytes: int = 8 << 20, seed: int = 0
) -> LanguageModel:
    """Train PPM contexts of up to ``order`` bytes on a seeded sample of ``text`` and ``lang``.

    ``training_bytes`` is split equally between languages, and each takes whole texts until its
    budget is reached. This bounds the model, which has at most ``order + 1`` nodes per byte. Texts
    are deduplicated, rows without a language or text are skipped, and no other column is read.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}")
    sample_key = (
        shiftrightunsigned(xxhash64(lit(seed), "text"), 11) / 2.0**53
    ).alias("draw")
    valid_df = labelled_df.where(col("lang").isNotNull() & (col("text") != ""))
    valid_df = valid_df.select("lang", "text", sample_key)
    lang_stats = (
        valid_df.groupBy("lang")
        .agg(F.sum(octet_length("text")), F.min("draw"))
        .collect()
    )
    if not lang_stats:
        return LanguageModel({})
    byte_budget = training_bytes / len(lang_stats)
    # Oversample to leave enough after deduplication, and always include one text per language.
    cutoffs = map_from_arrays(
        lit([lang for lang, _, _ in lang_stats]),
        lit(
            [max(1.5 * byte_budget / size, min_key) for _, size, min_key in lang_stats]
        ),
    )

    def count_ngrams(lang_sample: pa.Table) -> pa.Table:
        texts = lang_sample.sort_by("draw")["text"].combine_chunks()
        num_texts = (
            np.searchsorted(np.cumsum(pc.binary_length(texts).to_numpy()), byte_budget)
            + 1
        )
        ngram_batches = [batch for batch, _ in grams(texts[:num_texts], order)]
        ngrams, counts = np.unique(np.concatenate(ngram_batches), return_counts=True)
        lang = pa.repeat(lang_sample["lang"][0], len(ngrams))
        return pa.table({"lang": lang, "gram": ngrams.view(np.int64), "count": counts})

    sample = valid_df.where(col("draw") <= cutoffs[col("lang")]).distinct()
    by_language = sample.withColumn("text", sanitize_text("text")).groupBy("lang")
    ngram_counts = by_language.applyInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    return LanguageModel(
        {
            lang: ContextTree(
                group["gram"].to_numpy().view(np.uint64), group["count"].values, order
            )
            for lang, group in ngram_counts.toArrow().to_pandas().groupby("lang")
        }
    )


def identify_language(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Return a struct column with the predicted ``lang``, its ``score`` and ``bits_per_byte``.

    ``lang`` has the shortest code length for the whole text, with ties broken by code point order.
    ``score`` is its posterior probability under a uniform prior. Texts that are null or contain no
    letters get ``und``, a score of 0 and a null ``bits_per_byte``, as does every text if the model
    has no languages.
    """
    model_broadcast = broadcast_model(spark, model)
    return_type = "struct<lang: string, score: double, bits_per_byte: double>"
    return map_texts(
        text, lambda texts: model_broadcast.value.predict(texts), return_type
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    max_bits_per_byte: float = 6.0,
) -> DataFrame:
    """Keep the rows whose ``text`` is confidently identified as one of the trained languages.

    ``min_score`` rejects texts that are undetermined or ambiguous between languages.
    ``max_bits_per_byte`` rejects texts that fit no language, such as other scripts and encoded data.
    If the model has no languages, every text that contains a letter is kept.
    """
    if not model.trees:
        return docs.where(col("text").rlike(_LETTER_PATTERN))
    prediction = identify_language(docs.sparkSession, model, "text")
    return docs.where(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )
