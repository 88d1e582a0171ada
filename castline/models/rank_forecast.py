"""Forecast a show's next-day chart rank with linear regression on its rank history.

Ranks drift and are noisy, so combining several recent ranks predicts better than using only the latest.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, datediff, lit, log, sqrt

from castline.schemas import LIST_KEY

SERIES_KEY = (*LIST_KEY, "normalized_title")
LAGS = range(1, 6)
FEATURE_COLUMNS = ("log_rank", *(f"change_{lag}" for lag in LAGS))

_REGULARIZATION = 1e-3


def rank_history(titled_entries: DataFrame, last_day: date) -> DataFrame:
    """Return one row per series and ranked day, with its ``age`` in days, features and next-day change (``move``).

    Features never look ahead, and a missing lagged rank counts as no change. The window runs over one row per day.
    """
    rank = col("rank").cast("double")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("age")

    def lagged_rank(days: int) -> Column:
        return F.min("rank").over(series_window.rangeBetween(days, days))

    daily = titled_entries.groupBy(
        *SERIES_KEY, datediff(lit(last_day), "chart_date").alias("age")
    )
    return daily.agg(F.min("rank").alias("rank")).select(
        "*",
        log(rank).alias("log_rank"),
        *(
            coalesce(rank - lagged_rank(lag), lit(0.0)).alias(f"change_{lag}")
            for lag in LAGS
        ),
        (lagged_rank(-1) - rank).alias("move"),
    )


def _assemble_features(history: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(history)


def train(history: DataFrame, model_path: str) -> None:
    """Fit a model of the next-day rank change in a single pass and save it.

    An all-zero training example is added so that the model predicts no change
    when the history is empty.
    """
    columns = (*FEATURE_COLUMNS, "move")
    zero_row = history.sparkSession.range(1, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in columns)
    )
    examples = history.select(*columns).dropna(subset="move").union(zero_row)
    regression = LinearRegression(
        labelCol="move", solver="normal", regParam=_REGULARIZATION
    )
    regression.fit(_assemble_features(examples)).write().overwrite().save(model_path)


def predict(history: DataFrame, model_path: str) -> DataFrame:
    """Return each series with its previous_rank and the next day's actual_rank (if known) and predicted_rank."""
    predictions = LinearRegressionModel.load(model_path).transform(
        _assemble_features(history)
    )
    return predictions.selectExpr(
        *SERIES_KEY,
        "rank AS previous_rank",
        "int(rank + move) AS actual_rank",
        "greatest(rank + prediction, 1) AS predicted_rank",
    )


def evaluate(forecast: DataFrame) -> DataFrame:
    """Return one row with the RMSE against actual_rank for the model and for a no-change baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("actual_rank"), 2)))

    return forecast.agg(
        count("actual_rank").alias("held_out_rows"),
        rmse("predicted_rank").alias("error"),
        rmse("previous_rank").alias("baseline_error"),
    )
