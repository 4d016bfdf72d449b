"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Its result is checkpointed to the shared working directory, so losing an executor never recomputes
an earlier stage. All stages return the columns of ``documents``; the last adds ``epoch``.

Every stage passes extra columns through regardless of their names, processes text of any length
without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roomtally.llm.decontamination import decontaminate
from roomtally.llm.language import filter_by_language_confidence, train_language_model
from roomtally.llm.mixing import mix_sources, assign_cyclic_weights
from roomtally.llm.queries import SOURCE_WEIGHTS
from roomtally.llm.shuffles import settle
from roomtally.llm.simhash import drop_near_duplicates
from roomtally.llm.substring_dedup import remove_duplicate_passages
from roomtally.llm.tables import read_corpus_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the labelled documents and drop those clearly in no known language.

    Also drops texts that are null, empty, contain no letters or tie between two languages. The filter
    depends only on the text, so duplicates are kept or dropped together and other columns may be null.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Null ids sort last, and exactly one row is kept among duplicate rows or tied ids. Null and empty
    texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty as a result.

    ``n_chars`` is recomputed. Null and empty texts are unchanged, as are rows with a null id. Rows
    that share an id, including exact duplicates, are not deduplicated against each other.
    """
    deduplicated_df = remove_duplicate_passages(docs, drop_emptied=True)
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are contaminated with a benchmark item.

    The filter depends only on the text, so duplicates are kept or dropped together. Null and empty
    texts are kept.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of words.

    A null source is treated as its own source, and duplicate rows count as separate documents. Null
    and empty texts are dropped. Ties in length are broken by a seeded hash of the id, which may be
    null. Any existing ``epoch`` column is overwritten.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
