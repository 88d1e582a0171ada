"""Predict transcription runtime with linear regression on audio duration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regr_intercept, regr_slope, when

from castline.functions.dates import seconds_between
from castline.operators.tasks import (
    COMPLETE,
    PROGRESS,
    QUEUED,
    STARTED,
    TIME_LIMIT_SECONDS,
    first_event_time,
)


def get_audio_durations(jobs: DataFrame) -> DataFrame:
    """Return the maximum positive duration across all jobs for each output."""
    return (
        jobs.filter(col("duration") > 0)
        .groupBy("output")
        .agg(F.max("duration").alias("duration"))
    )


def get_single_attempt_runs(events: DataFrame) -> DataFrame:
    """Return output and run_s for tasks queued, started and completed once, with no other non-progress events."""
    queued_output = when(col("status") == QUEUED, col("output_uri"))
    return (
        events.filter(col("status") != PROGRESS)
        .select("event_id", "task_id", "status", "ts", queued_output.alias("output"))
        .distinct()
        .groupBy("task_id")
        .agg(
            count("*").alias("events"),
            F.max("output").alias("output"),
            seconds_between(
                first_event_time(STARTED), first_event_time(COMPLETE)
            ).alias("run_s"),
        )
        .filter(col("events") == 3)
        .select("output", "run_s")
        .dropna()
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Regress run_s on duration by least squares in a single pass, and save the slope and intercept.

    Both are null unless the examples have at least two distinct durations.
    """
    can_fit = F.min("duration") < F.max("duration")
    coefficients = examples.dropna(subset=["duration", "run_s"]).agg(
        when(can_fit, regr_slope("run_s", "duration")).alias("slope"),
        when(can_fit, regr_intercept("run_s", "duration")).alias("intercept"),
        count("*").alias("examples"),
    )
    coefficients.write.mode("overwrite").parquet(model_path)


def predict(
    durations: DataFrame, model_path: str, limit_seconds: float = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Apply the saved model, adding predicted_s and an over_limit flag for jobs likely to time out."""
    model = (
        durations.sparkSession.read.schema("slope double, intercept double")
        .parquet(model_path)
        .first()
    )
    predicted = (lit(model.intercept) + lit(model.slope) * col("duration")).cast(
        "double"
    )
    return durations.withColumns(
        {"predicted_s": predicted, "over_limit": predicted > limit_seconds}
    )
