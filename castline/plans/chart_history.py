"""Queries over historical chart data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castline.models import rank_forecast
from castline.operators import chart_history
from castline.operators.charts import filter_titled_entries, with_chart_date
from castline.scratch import materialize, new_scratch_path
from castline.sources.tables import read_table, overwrite_table

logger = logging.getLogger(__name__)


def daily_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chart list with its previous scrape to find rank changes, new entries and dropped entries."""
    return chart_history.compute_rank_movements(
        read_table(spark, data_dir, "chart_entries")
    )


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each show's streaks of consecutive days in a country's top 15."""
    return chart_history.find_streaks(read_table(spark, data_dir, "chart_entries"))


def consensus_walk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a consensus score per show and country from full lists, which Borda scoring would have to truncate."""
    return chart_history.compute_consensus_scores(
        read_table(spark, data_dir, "chart_entries")
    )


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each chart site's agreement with other sites that mirror the same charts."""
    return chart_history.compute_mirror_agreement(
        read_table(spark, data_dir, "chart_entries")
    )


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct charting shows for any combination of days and countries from stored daily sketches."""
    sketches = chart_history.title_sketches(
        read_table(spark, data_dir, "chart_entries")
    )
    return chart_history.combine_title_sketches(
        overwrite_table(sketches, new_scratch_path(spark, "title-sketches"))
    )


def next_day_rank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest chart date's ranks from earlier dates only, and return them with the actual ranks."""
    entries = read_table(spark, data_dir, "chart_entries")
    holdout_date = with_chart_date(entries).agg(F.max("chart_date")).first()[0]
    history = materialize(
        rank_forecast.rank_history(filter_titled_entries(entries), holdout_date)
    )
    scratch_dir = new_scratch_path(spark, "rank-forecast")
    # Rows with age = 1 describe rank changes into the holdout date, so exclude them from training to avoid leakage.
    rank_forecast.train(history.filter("age > 1"), f"{scratch_dir}/model")
    forecast = rank_forecast.predict(history.filter("age = 1"), f"{scratch_dir}/model")
    report = overwrite_table(
        rank_forecast.evaluate(forecast), f"{scratch_dir}/evaluation"
    )
    logger.info("Rank forecast on the held-out day: %s", report.first().asDict())
    return forecast
