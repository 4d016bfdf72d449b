"""Nightly price statistics."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, nvl2, rint, when

from roomtally.functions.labels import neighbourhood, or_unknown
from roomtally.functions.parsing import parse_double
from roomtally.operators.aggregates import histogram_quantiles

QUARTILES = {"price_q1": 0.25, "price_median": 0.5, "price_q3": 0.75}


def price_quartiles(listings: DataFrame, highest_price: float = math.inf) -> DataFrame:
    """Compute exact quartiles of prices rounded to the cent, by neighbourhood and room type.

    ``unpriced_rows`` counts the excluded listings: those whose price is missing, malformed, below
    one cent, large enough to overflow a double, or above ``highest_price``.
    """
    group_cols = {"quartier": neighbourhood(), "room_type": or_unknown("room_type")}
    cents_df = listings.withColumns(
        group_cols | {"value": rint(parse_double("price") * 100)}
    )
    histogram_df = cents_df.groupBy(*group_cols, "value").agg(
        count("*").alias("frequency")
    )
    is_valid = histogram_df.value.between(1, highest_price * 100) & (
        histogram_df.value < math.inf
    )
    histogram_df = histogram_df.withColumn("value", when(is_valid, histogram_df.value))
    stats_df = histogram_df.groupBy(*group_cols).agg(
        F.sum(nvl2("value", "frequency", lit(0))).alias("priced_rows"),
        F.sum(nvl2("value", lit(0), "frequency")).alias("unpriced_rows"),
        histogram_quantiles(list(QUARTILES.values())).alias("cents"),
    )
    quartiles = {name: stats_df.cents[i] / 100 for i, name in enumerate(QUARTILES)}
    return stats_df.withColumns(quartiles).drop("cents")
