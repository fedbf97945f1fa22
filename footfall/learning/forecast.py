"""Forecast each company's visitor count one day ahead.

A single linear model is shared by all companies. It uses four lag and rolling-mean features, with
separate weights for each weekday.
"""

from __future__ import annotations

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    first,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from footfall.functions.vectors import dot
from footfall.operators.rollups import daily_visitors
from footfall.session import shuffle_partitions
from footfall.sinks.scratch import materialize, materialize_with_metrics
from footfall.sources.dataset import Dataset

log = logging.getLogger(__name__)

# Features and their prior weights, which dominate when training data is sparse.
_PRIOR_WEIGHTS = {
    "day_ago": 0.0,
    "two_days_ago": 0.0,
    "week_mean": 1.0,
    "month_mean": 0.0,
}
_FEATURES = list(_PRIOR_WEIGHTS)


def daily_history(daily_counts: DataFrame, last_day: date) -> DataFrame:
    """Return gap-filled daily `actual` visitors and lag features from each company's first day."""
    window = Window.partitionBy("cik").orderBy("day_label")
    gap_end = coalesce(date_sub(lead("day_label").over(window), 1), lit(last_day))
    exploded_days = posexplode(sequence("day_label", "quiet_until")).alias(
        "offset", "day_label"
    )

    def trailing_mean(days: int) -> Column:
        lagged_totals = [
            lag("total", offset, 0).over(window) for offset in (1, days + 1)
        ]
        return (lagged_totals[0] - lagged_totals[1]) / days

    return (
        daily_counts.filter(col("day_label") <= last_day)
        .repartition(shuffle_partitions(daily_counts.sparkSession), "cik")
        .withColumns(
            {
                "first_day": first("day_label").over(window),
                "total": F.sum("visitors").over(window),
                "quiet_until": gap_end,
            }
        )
        .select("cik", "first_day", "visitors", "total", exploded_days)
        .withColumn("actual", when(col("offset") == 0, col("visitors")).otherwise(0))
        .select(
            "cik",
            "first_day",
            "day_label",
            "actual",
            lag("actual", 1, 0).over(window).alias("day_ago"),
            lag("actual", 2, 0).over(window).alias("two_days_ago"),
            lag("actual", 7, 0).over(window).alias("week_ago"),
            trailing_mean(7).alias("week_mean"),
            trailing_mean(28).alias("month_mean"),
        )
    )


def fit_weights(history: DataFrame) -> list[list[float]]:
    """Fit feature weights for each weekday, Monday first, using regularised least squares.

    A single aggregation computes the normal equations. Variance grows with the count, so rows for
    high-traffic companies get lower sample weights.
    """
    sample_weight = 1 / (1 + col("week_mean"))
    products = [
        F.sum(sample_weight * col(a) * col(b))
        for a in _FEATURES
        for b in (*_FEATURES, "actual")
    ]
    normal_equations = history.groupBy(F.weekday("day_label")).agg(array(products))

    prior = np.array(list(_PRIOR_WEIGHTS.values()))
    weights = np.tile(prior, (7, 1))
    for weekday, sums in normal_equations.collect():
        sums = np.reshape(sums, (len(prior), -1))
        weights[weekday] = np.linalg.solve(
            sums[:, :-1] + np.eye(len(prior)), sums[:, -1] + prior
        )
    return weights.tolist()


def forecast_visitors(
    visits: DataFrame, first_day: date, last_day: date
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return day-ahead forecasts, and total squared errors for the model and a week-ago baseline.

    The model is trained on days before `first_day` and only forecasts companies visited by then.
    """
    history = daily_history(materialize(daily_visitors(visits)), last_day)
    is_training = col("day_label") < first_day
    weights = lit(fit_weights(history.filter(is_training)))[F.weekday("day_label")]
    predicted = greatest(dot(array(_FEATURES), weights), lit(0.0)).alias("predicted")
    test_df = history.filter(~is_training & (col("first_day") < first_day))
    forecasts, errors = materialize_with_metrics(
        test_df.select("cik", "day_label", "actual", predicted, "week_ago"),
        model=F.sum((col("predicted") - col("actual")) ** 2),
        week_ago_guess=F.sum((col("week_ago") - col("actual")) ** 2),
    )
    return forecasts.drop("week_ago"), errors


def popularity_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted and actual visitors per company for each day of June 2017."""
    visits = Dataset(spark, sf_dir).tracked_visits()
    forecasts, errors = forecast_visitors(visits, date(2017, 6, 1), date(2017, 6, 30))
    log.info("total squared errors: %s", errors)
    return forecasts
