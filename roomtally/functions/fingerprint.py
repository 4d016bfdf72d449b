"""Row fingerprints that can be reproduced outside Spark.

A fingerprint is the SHA-256 of ``json.dumps(row, sort_keys=True, ensure_ascii=False)``. Spark's
``to_json`` differs in whitespace, escaping and number formatting, so the JSON is built field by
field. Numbers never use scientific notation, even at 10**16 and above, where Python would.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    sha2,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

# Spark formats doubles of this magnitude or greater in scientific notation.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7
# Matches strings that need no JSON escaping: no quotes, backslashes or control characters.
_NO_ESCAPE_PATTERN = r'\A[^"\\\x00-\x1f]*+\z'


def _to_json_value(field: StructField) -> Column:
    value = col(field.name)
    match field.dataType:
        case StringType():
            quoted = concat(lit('"'), value, lit('"'))
            escaped = btrim(to_json(array(value)), lit("[]"))
            return when(value.rlike(_NO_ESCAPE_PATTERN), quoted).otherwise(escaped)
        case LongType():
            text = value.cast("string")
        case DoubleType():
            fixed_point = call_function("format_number", value, lit("0.0#"))
            text = when(
                F.abs(value) < _SCIENTIFIC_NOTATION_THRESHOLD, value.cast("string")
            ).otherwise(fixed_point)
        case _:
            raise TypeError(f"Cannot fingerprint {field.simpleString()}")
    return coalesce(text, lit("null"))


def _lowercase_unicode_escapes(json_text: Column) -> Column:
    """Lowercase the hex digits of escaped control characters."""
    lowercased = json_text
    for digit in "ABCDEF":
        pattern = rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}"
        lowercased = regexp_replace(lowercased, pattern, f"$1{digit.lower()}")
    return when(json_text.contains("\\"), lowercased).otherwise(json_text)


def with_fingerprint(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add the hex fingerprint of ``columns``, which may be strings, longs or two-decimal doubles."""
    schema = df.schema
    json_parts = []
    for column in sorted(columns):
        prefix = ", " if json_parts else "{"
        key = json.dumps(column, ensure_ascii=False)
        json_parts += [lit(f"{prefix}{key}: "), _to_json_value(schema[column])]
    json_df = df.withColumn(output_column, concat(*json_parts, lit("}")))
    return json_df.withColumn(
        output_column, sha2(_lowercase_unicode_escapes(col(output_column)), 256)
    )
