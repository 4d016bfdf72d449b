"""Forecast each listing's next booking rate, holding out its latest scrape for evaluation."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    dayofyear,
    greatest,
    lag,
    lead,
    least,
    lit,
    sin,
)

from roomtally.history.timelines import listing_timeline_window
from roomtally.models.features import valid_unavailability_rate, scrapes_with_valid_rate
from roomtally.schema import AVAILABILITY_COLUMNS
from roomtally.workspace import materialize


def forecast_examples(calendars: DataFrame) -> DataFrame:
    """Build ``features`` for each scrape after a listing's first, from its date and history."""
    history_window = listing_timeline_window().rowsBetween(
        Window.unboundedPreceding, -1
    )

    def lagged_rate(days: int) -> Column:
        rate = coalesce(
            valid_unavailability_rate(col(AVAILABILITY_COLUMNS[days]), days), "rate"
        )
        return lag(rate).over(listing_timeline_window()).alias(f"previous_{days}")

    history_df = scrapes_with_valid_rate(calendars).select(
        "listing_id",
        "scrape_date",
        "rate",
        lead("rate").over(listing_timeline_window()).isNull().alias("is_latest"),
        *map(lagged_rate, (30, 90, 365)),
        avg("rate").over(history_window).alias("usual"),
        count("*").over(history_window).alias("seen"),
    )
    # Fully unavailable calendars have no seasonality, and a listing's historical mean rate is
    # less reliable when it is based on few scrapes.
    is_open = (history_df.previous_365 < 100).cast("double")
    seasonal_angle = dayofyear("scrape_date") * (math.tau / 365.25)
    features = array(
        "previous_30",
        "previous_90",
        "previous_365",
        "usual",
        is_open,
        is_open * sin(seasonal_angle),
        is_open * cos(seasonal_angle),
        is_open / history_df.seen,
        is_open * history_df.usual / history_df.seen,
    )
    return history_df.filter(history_df.seen > 0).select(
        "listing_id",
        "scrape_date",
        "rate",
        "previous_30",
        "is_latest",
        features.alias("features"),
    )


def forecast_booking_rate(calendars: DataFrame) -> DataFrame:
    """Return each listing's latest, previous and predicted 30-day rates.

    A linear regression is trained with each listing's latest scrape held out, so predictions are
    out of sample. If there is no training data, the prediction falls back to the previous rate.
    """
    examples = materialize(forecast_examples(calendars), "forecast-examples")
    examples = examples.withColumn("features", array_to_vector(examples.features))
    train_df = examples.filter(~examples.is_latest)
    test_df = examples.filter(examples.is_latest)
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", test_df.previous_30)
    else:
        regression = LinearRegression(labelCol="rate", solver="normal", regParam=0.01)
        predictions = regression.fit(train_df).transform(test_df)
    return predictions.select(
        "listing_id",
        col("scrape_date").alias("target_date"),
        F.round("rate", 2).alias("actual_pct"),
        F.round("previous_30", 2).alias("previous_pct"),
        greatest(lit(0.0), least("prediction", lit(100.0))).alias("predicted_pct"),
    )
