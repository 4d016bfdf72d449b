"""A like-for-like booking-rate index that controls for listing fixed effects.

The plain monthly mean is sensitive to which listings are scraped. The index models each rate as a
listing effect plus a month effect, fitted by least squares. Demeaning by listing eliminates the
listing effects and leaves one equation per month: a graph Laplacian in which shared listings form
edges between months. Spark aggregates the edge weights, and the driver solves the sparse system.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    inline,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from roomtally.models.features import scrapes_with_valid_rate

# A schedule with more months than this gets an auxiliary node with one edge to each month. This
# gives the same solution as pairwise edges while avoiding a quadratic number of them.
_MAX_PAIRED_MONTHS = 600

_INDEX_SCHEMA = pa.schema(
    [
        ("mois", pa.date32()),
        ("observations", pa.int64()),
        ("adjusted_rate_pct", pa.float64()),
    ]
)


def _group_by_scrape_schedule(scrapes: DataFrame) -> DataFrame:
    """Aggregate listings with identical monthly scrape counts into one row per schedule."""
    monthly_scrapes = scrapes.groupBy("listing_id", "mois").agg(
        count("*").alias("scrapes"), F.sum("rate").alias("total")
    )
    # The collected array is bounded: one entry per month, regardless of the number of scrapes.
    listings = monthly_scrapes.groupBy("listing_id").agg(
        sort_array(collect_list(struct("mois", "scrapes"))).alias("schedule"),
        F.sum("scrapes").alias("scrapes"),
        F.sum("total").alias("total"),
    )
    return listings.groupBy("schedule").agg(
        count("*").alias("listings"),
        F.sum(1 / listings.scrapes).alias("weight"),
        F.sum(listings.total / listings.scrapes).alias("means"),
    )


def _build_edge_weights(scrapes: DataFrame) -> pd.DataFrame:
    """Return the weight (``strength``) of each edge between a month and an ``other`` node.

    A month's self-loop instead holds the sum, over its scrapes, of each listing's mean rate.
    """

    def build_edge(other: Column, weight_per_scrape: Column) -> Column:
        weight = (col("scrapes") * weight_per_scrape).cast("double")
        return struct(other.cast("bigint").alias("other"), weight.alias("strength"))

    later_months = F.filter("schedule", lambda entry: entry.mois > col("mois"))
    pairwise_edges = transform(
        later_months,
        lambda entry: build_edge(entry.mois, entry.scrapes * col("weight")),
    )
    aux_edges = array(build_edge(col("own_unknown"), col("listings")))
    edges = when(size("schedule") > _MAX_PAIRED_MONTHS, aux_edges).otherwise(
        pairwise_edges
    )
    aux_node_id = xxhash64("schedule").bitwiseOR(1 << 62).bitwiseAND(2**63 - 1)
    schedules = _group_by_scrape_schedule(scrapes).withColumn(
        "own_unknown", aux_node_id
    )
    exploded_edges = schedules.select("*", inline("schedule")).select(
        "mois", inline(array_append(edges, build_edge(col("mois"), col("means"))))
    )
    edge_weights = exploded_edges.groupBy("mois", "other").agg(
        F.sum("strength").alias("strength")
    )
    return edge_weights.toArrow().to_pandas().sort_values(["mois", "other"])


def _solve_fixed_effects(
    src: np.ndarray, dst: np.ndarray, weights: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve the weighted Laplacian system ``L @ effects = rhs`` by preconditioned conjugate gradient.

    Effects are relative to the first node. Nodes that are not connected to it get NaN.
    """
    num_nodes = len(rhs)
    connected = np.arange(num_nodes) == 0
    while (frontier := connected[src] != connected[dst]).any():
        connected[src[frontier]] = connected[dst[frontier]] = True
    degree = np.bincount(src, weights, num_nodes) + np.bincount(dst, weights, num_nodes)
    preconditioner = np.divide(
        1, degree, np.zeros(num_nodes), where=connected & (np.arange(num_nodes) > 0)
    )

    effects, residual = np.zeros(num_nodes), rhs
    direction = preconditioner * residual
    error = residual @ direction
    tolerance = 1e-28 * error
    while error > tolerance:
        weighted_diff = weights * (direction[src] - direction[dst])
        matvec = np.bincount(src, weighted_diff, num_nodes) - np.bincount(
            dst, weighted_diff, num_nodes
        )
        step = error / (direction @ matvec)
        effects = effects + step * direction
        residual = residual - step * matvec
        error, prev_error = residual @ (preconditioner * residual), error
        direction = preconditioner * residual + error / prev_error * direction
    return np.where(connected, effects, np.nan)


def like_for_like_rate_index(calendars: DataFrame) -> DataFrame:
    """Return each month's 30-day rate, adjusted to the listing mix of the first month."""
    spark = calendars.sparkSession
    month = unix_date(trunc("scrape_date", "month")).alias("mois")
    scrapes = scrapes_with_valid_rate(calendars).select("listing_id", month, "rate")
    monthly_stats = sorted(
        scrapes.groupBy("mois").agg(count("*"), F.sum("rate")).collect()
    )
    if not monthly_stats:
        return spark.createDataFrame(_INDEX_SCHEMA.empty_table())

    months, observations, totals = map(list, zip(*monthly_stats))
    edges = _build_edge_weights(scrapes)
    self_loops = edges[edges.mois == edges.other]
    edges = edges[edges.mois != edges.other]
    nodes = np.union1d(months, edges.other)
    rhs = np.zeros(len(nodes))
    rhs[: len(months)] = totals - self_loops.strength.to_numpy()
    src, dst = np.searchsorted(nodes, [edges.mois, edges.other])
    effects = _solve_fixed_effects(src, dst, edges.strength.to_numpy(), rhs)[
        : len(months)
    ]
    index = totals[0] / observations[0] + effects
    columns = [months, observations, pa.array(index, mask=np.isnan(index))]
    return spark.createDataFrame(pa.table(columns, schema=_INDEX_SCHEMA))
