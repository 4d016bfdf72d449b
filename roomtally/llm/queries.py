"""Queries that run each corpus operator with production settings on a full table in ``sf_dir``."""

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    size,
)

from roomtally.llm.decontamination import contamination_report
from roomtally.llm.language import identify_language, train_language_model
from roomtally.llm.license_templates import NAME
from roomtally.llm.licenses import format_match_labels, scan_licenses
from roomtally.llm.mixing import plan_mix, assign_cyclic_weights
from roomtally.llm.neighbours import find_nearest_neighbours
from roomtally.llm.page_text import extract_main_text
from roomtally.llm.simhash import find_near_duplicate_groups
from roomtally.llm.substring_dedup import find_duplicate_passages
from roomtally.llm.tables import read_corpus_table, read_embeddings
from roomtally.llm.token_counts import TokenCounter
from roomtally.llm.url_filter import ALLOW, BLOCK, classify_urls

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the words to sample per document, with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "partner_id", "deleted_lines"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return classify_urls(read_corpus_table(spark, sf_dir, "pages"), rules)


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses each document names or applies, scored by fraction of words matched."""
    scanned = scan_licenses(read_corpus_table(spark, sf_dir, "documents"))
    name_matches = F.filter("matches", lambda match: match["kind"] == NAME)
    return scanned.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("bigint").alias("n_base"),
        array_min(name_matches["first_word"]).alias("first_word"),
        array_max(name_matches["first_word"]).alias("last_word"),
        format_match_labels(name_matches).alias("base_labels"),
        format_match_labels(col("matches")).alias("labels"),
        (col("matched_words") / greatest("n_words", lit(1))).alias("score"),
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's tokens and measure how much fits in a 4,096-token context window.

    ``tokenizers`` is the directory containing the vocabulary file. It defaults to the
    ``TOKENIZER_DIR`` environment variable.
    """
    model_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    doc_sizes = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        TokenCounter(spark, model_file).measure("text", CONTEXT_TOKENS).alias("size"),
    )
    over_limit = (col("size.n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return doc_sizes.select(
        "doc_id",
        "n_bytes",
        "size.n_tokens",
        over_limit,
        "size.fit_chars",
        "size.fit_tokens",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, and the overlap."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return contamination_report(
        read_corpus_table(spark, sf_dir, "documents"), benchmark
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth vector."""
    vectors = read_embeddings(spark, sf_dir)
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = identify_language(
        spark, train_language_model(docs.filter(~is_held_out)), "text"
    )
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages from each document that already appear in an earlier document."""
    deduplicated = find_duplicate_passages(
        read_corpus_table(spark, sf_dir, "documents")
    )
    has_repeats = (col("removed_words") > 0).alias("has_repeats")
    return deduplicated.select("doc_id", has_repeats, "removed_words", "spans", "text")
