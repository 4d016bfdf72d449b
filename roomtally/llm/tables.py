"""Schemas and readers for the input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.sources.tables import input_location

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one of ``CORPUS_TABLES`` from ``input_dir`` using its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(
        input_location(input_dir, name)
    )


def read_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``vec_id`` and ``embedding`` columns, preserving the stored precision."""
    return spark.read.parquet(input_location(input_dir, "embeddings")).select(
        "vec_id", "embedding"
    )
