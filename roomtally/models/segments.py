"""K-means segmentation of calendars by availability, such as open, seasonal, busy and closed."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, lit

from roomtally.models.features import valid_unavailability_rate
from roomtally.schema import AVAILABILITY_COLUMNS, CALENDAR_KEY
from roomtally.workspace import cached

_RATE_HORIZONS = {f"rate_{days}": days for days in AVAILABILITY_COLUMNS}
_POINTS_PER_TASK = 50_000


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to a row's rates."""
    distances = array(
        *(
            sum(
                F.pow(col(rate) - coordinate, 2)
                for rate, coordinate in zip(_RATE_HORIZONS, centroid)
            )
            for centroid in centroids
        )
    )
    return array_position(distances, array_min(distances))


def _fit_segment_expr(points: DataFrame, num_segments: int, seed: int) -> Column:
    """Fit k-means on distinct points weighted by ``count`` and return the segment expression."""
    num_points = points.count()
    if min(num_segments, num_points) < 2:
        return lit(1).cast("bigint")
    # K-means initialization depends on row order, so partition and sort deterministically.
    num_partitions = math.ceil(num_points / _POINTS_PER_TASK)
    sorted_points = points.repartition(
        num_partitions, *_RATE_HORIZONS
    ).sortWithinPartitions(*_RATE_HORIZONS)
    kmeans = KMeans(
        k=min(num_segments, num_points),
        weightCol="count",
        seed=seed,
        maxIter=100,
        tol=0.05,
    )
    model = kmeans.fit(
        sorted_points.withColumn("features", array_to_vector(array(*_RATE_HORIZONS)))
    )

    cluster_id = _nearest_centroid(
        [centroid.tolist() for centroid in model.clusterCenters()]
    )
    mean_yearly_rate = F.sum(points.rate_365 * points["count"]) / F.sum("count")
    yearly_rates = dict(
        sorted(points.groupBy(cluster_id).agg(mean_yearly_rate).collect())
    )
    return array_position(lit(sorted(yearly_rates, key=yearly_rates.get)), cluster_id)


def availability_segments(
    calendars: DataFrame, segments: int = 4, seed: int = 1
) -> DataFrame:
    """Assign a segment to each history row whose four rates are valid.

    Segments are numbered from 1 by mean 365-day rate, so the last one holds closed calendars. The
    model is fitted on all rows, with duplicates collapsed into weighted points. Integer day counts
    limit these to 63 million, and the result does not depend on the history's storage layout.
    """
    rates = [
        valid_unavailability_rate(col(AVAILABILITY_COLUMNS[days]), days).alias(name)
        for name, days in _RATE_HORIZONS.items()
    ]
    rates_df = calendars.select(*CALENDAR_KEY, *rates).dropna(
        subset=list(_RATE_HORIZONS)
    )
    with cached(rates_df.groupBy(*_RATE_HORIZONS).count()) as points:
        segment = _fit_segment_expr(points, segments, seed)
    return rates_df.select(*CALENDAR_KEY, segment.alias("segment"))
