"""Title matching and master rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from castline.jobs.catalog import TitleRegistry
from castline.operators import clusters, ranking
from castline.operators.approximate_pairs import most_similar_pairs
from castline.operators.charts import build_normalized_title_lookup, with_chart_date
from castline.scratch import new_scratch_path
from castline.sources.tables import read_table

_ENTRY_COLUMNS = (
    "chart_date",
    "country",
    "job_id",
    "rank",
    "source",
    "platform",
    "sort_by",
)


def title_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw chart title to the normalized form used for matching."""
    return build_normalized_title_lookup(read_table(spark, data_dir, "chart_entries"))


def similar_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of chart titles that are similar enough to be the same show."""
    return clusters.find_similar_titles(read_table(spark, data_dir, "chart_entries"))


def approx_similar_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar title pairs approximately, for inputs too large for exact search. May miss a few pairs."""
    return clusters.find_similar_titles(
        read_table(spark, data_dir, "chart_entries"), search=most_similar_pairs
    )


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's titles under the first similar title of that day."""
    return clusters.cluster_titles(read_table(spark, data_dir, "chart_entries"))


def cluster_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clustering results across similarity thresholds for tuning."""
    return clusters.sweep_thresholds(read_table(spark, data_dir, "chart_entries"))


def title_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the title registry from chart history, merge in the latest day and return the registry."""
    entries = with_chart_date(read_table(spark, data_dir, "chart_entries"))
    latest_date = entries.agg(F.max("chart_date")).first()[0]
    registry = TitleRegistry(spark, new_scratch_path(spark, "title-registry"))
    registry.merge(entries.filter(col("chart_date") < latest_date))
    registry.merge(entries.filter(col("chart_date") == latest_date))
    return registry.read()


def show_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into shows by any shared ID, across renames and ID changes."""
    return clusters.group_titles_by_shared_id(
        read_table(spark, data_dir, "chart_entries")
    )


def adaptive_top_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate all charts for each day and country to the same top N entries."""
    scored = ranking.score_entries(read_table(spark, data_dir, "chart_entries"))
    return scored.select(*_ENTRY_COLUMNS, "podcast_title", "top_used")


def weighted_borda_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Borda scores, weighted so that a chart mirrored by multiple sources counts once."""
    scored = ranking.score_entries(read_table(spark, data_dir, "chart_entries"))
    return scored.select(
        *_ENTRY_COLUMNS, "source_count", "source_weight", "borda_score"
    )


def title_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the total score, first raw title, platforms and genres per show, day and country."""
    return ranking.compute_show_scores(read_table(spark, data_dir, "chart_entries"))


def master_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all charts into a daily top 50 per country."""
    return ranking.rank_shows(read_table(spark, data_dir, "chart_entries"))


def genre_master_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master ranking from the top 10 entries of the overall charts for 'us' and 'pl'."""
    settings = ranking.RankingSettings(
        top=10, countries=("us", "pl"), genres="top_podcasts"
    )
    return ranking.rank_shows(read_table(spark, data_dir, "chart_entries"), settings)


def weekly_master_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly top 50 per country using registry titles, which are stable across days."""
    entries = read_table(spark, data_dir, "chart_entries")
    return ranking.build_weekly_rankings(entries, clusters.register_titles(entries))
