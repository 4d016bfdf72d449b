"""Predict the probability that a host is a superhost from the host's listings."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    get,
    lit,
    log,
    log1p,
    pmod,
    signum,
    xxhash64,
)

from roomtally.functions.labels import is_set, is_truthy, parse_flag
from roomtally.functions.parsing import parse_long, parse_review_count
from roomtally.models.features import valid_unavailability_rate
from roomtally.reports.hosts import listings_with_host
from roomtally.session import run_concurrently
from roomtally.workspace import materialize


def host_features(listings: DataFrame) -> DataFrame:
    """Return each host's ``is_superhost`` label (null if unknown) and ``features`` that exclude it."""
    log_reviews = log1p(parse_review_count())
    month_rate = valid_unavailability_rate(parse_long("availability_30"), 30)
    year_rate = valid_unavailability_rate(parse_long("availability_365"), 365)
    features = [
        log(count("*")),
        avg(log_reviews),
        signum(count(log_reviews)),
        avg(month_rate),
        avg(year_rate),
        avg((year_rate == 100).cast("double")),
        avg(is_set("has_availability").cast("double")),
        avg(is_truthy("instant_bookable").cast("double")),
    ]
    by_host = listings_with_host(listings).groupBy("host_id")
    return by_host.agg(
        bool_or(parse_flag("host_is_superhost")).alias("is_superhost"),
        array(*(coalesce(feature, lit(0.0)) for feature in features)).alias("features"),
    )


def _score_fold(hosts: DataFrame, fold: int) -> DataFrame:
    """Score one fold with a model trained on the labelled hosts in the other folds."""
    holdout_df = hosts.filter(hosts.fold == fold)
    train_df = hosts.filter((hosts.fold != fold) & hosts.label.isNotNull())
    if train_df.isEmpty():
        return holdout_df.select("host_id", "is_superhost", lit(0.5).alias("score"))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
    score = coalesce(get(vector_to_array(col("probability")), 1), lit(0.0))
    return model.transform(holdout_df).select(
        "host_id", "is_superhost", score.alias("score")
    )


def predict_superhost(listings: DataFrame, folds: int = 3) -> DataFrame:
    """Return every host with its known status, if any, and an out-of-fold ``score`` from 0 to 1.

    Hosts are hashed into folds by id, and each fold is scored by a logistic regression trained on
    the others. This avoids label leakage, so labelled and unlabelled hosts are scored alike.
    """
    if folds < 2:
        raise ValueError("Scoring each fold from the others needs at least two folds")
    hosts = materialize(host_features(listings), "host-features").withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("is_superhost").cast("double"),
            "fold": pmod(xxhash64("host_id"), lit(folds)),
        }
    )
    scored_folds = run_concurrently(
        listings.sparkSession, partial(_score_fold, hosts), range(folds)
    )
    return reduce(DataFrame.unionByName, scored_folds)
