"""Synthetic test corpora and pure Python reference implementations."""

import random
import re
import string
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two\x0bWORDS",
    "É\xa0é \x00 🙂\u2003x",
    "?! 42 ...",
]
EDGE_CASE_TEXTS += ["x" * 70]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """size key range draw count document fingerprint component _salt unit digest spans host
    path place lines part score rank leaky_id entry scan guess""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int) -> str:
    """Generate a text of random words. Texts with different seeds rarely share a word."""
    rng = random.Random(str(seed))
    letters = string.ascii_lowercase + "éß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 12))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words of ``text`` at the given positions with placeholders."""
    return " ".join(
        f"edit{mark}x{i}" if i in positions else w
        for i, w in enumerate(text.split(" "))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples, padding with nulls."""
    return create_df(
        spark, "doc_id bigint, text string, lang string, source string", rows
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def count_exchanges(df: DataFrame) -> int:
    """Count the shuffle and broadcast exchanges in the physical plan. Call before executing ``df``."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
