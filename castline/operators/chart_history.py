"""Historical metrics for charts, shows and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lag,
    last,
    lead,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from castline.operators.charts import DEFAULT_TOP, filter_titled_entries
from castline.operators.ordered import find_consecutive_runs
from castline.operators.random_walk import compute_stationary_distribution
from castline.operators.ranking import (
    CHART_KEY,
    RankingSettings,
    build_clustered_entries,
)
from castline.operators.sizing import measure, task_count
from castline.schemas import ENTRY_KEY, LIST_KEY
from castline.scratch import materialize

# With 2^14 registers a distinct count has a standard error of 0.8%.
SKETCH_PRECISION = 14
ROLLUP_WILDCARD = "*"

_RANKS_PER_BLOCK = 4096
_PLACINGS_PER_TASK = 1_000_000


def compute_rank_movements(entries: DataFrame) -> DataFrame:
    """Compare each list with its previous scrape and classify each show as new, dropped, up, down or same.

    Each entry feeds a single aggregation twice: for its own date and for its list's next scrape date. The only
    window runs over a list's dates. There are about as many groups as entries, so map-side aggregation would
    only waste memory. Rows are repartitioned first, with a partition count that scales with the row count.
    """
    titled_entries = filter_titled_entries(entries)
    date_window = Window.partitionBy(*LIST_KEY).orderBy("chart_date")
    chart_date = col("chart_date")
    comparisons = array(
        struct(
            chart_date.alias("later_date"),
            lag(chart_date).over(date_window).alias("previous_date"),
        ),
        struct(
            lead(chart_date).over(date_window).alias("later_date"),
            chart_date.alias("previous_date"),
        ),
    )
    date_pairs = measure(
        titled_entries.select(chart_date, *LIST_KEY)
        .distinct()
        .withColumn("comparisons", comparisons)
        .select(chart_date, *LIST_KEY, inline_outer("comparisons"))
        .dropna()
    )
    rank = col("rank")
    previous_rank = col("previous_rank")
    movement = (
        when(previous_rank.isNull(), "new")
        .when(rank.isNull(), "dropped")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    partition_key = ["later_date", *LIST_KEY, "normalized_title"]
    return (
        titled_entries.join(date_pairs.for_join(), ["chart_date", *LIST_KEY])
        .repartition(
            task_count(entries.sparkSession, 2 * entries.count(), _PLACINGS_PER_TASK),
            *partition_key,
        )
        .groupBy(*partition_key, "previous_date")
        .agg(
            F.min(when(chart_date == col("later_date"), rank)).alias("rank"),
            F.min(when(chart_date == col("previous_date"), rank)).alias(
                "previous_rank"
            ),
        )
        .withColumnRenamed("later_date", "chart_date")
        .withColumn("movement", movement)
    )


def find_streaks(entries: DataFrame, top: int = DEFAULT_TOP) -> DataFrame:
    """Find each show's runs of consecutive calendar days within the ``top`` ranks of any list in a country."""
    show_key = ["country", "normalized_title"]
    top_entries = entries.filter(col("rank") <= top).select(
        *ENTRY_KEY, "country", "scraped_at", "podcast_title"
    )
    days_charted = row_number().over(
        Window.partitionBy(*show_key).orderBy("chart_date")
    )
    return (
        filter_titled_entries(top_entries)
        .groupBy(*show_key, "chart_date")
        .agg(
            F.min("rank").alias("best_rank"),
            count_distinct(*ENTRY_KEY).alias("entries"),
        )
        .withColumn("days_missed", unix_date("chart_date") - days_charted)
        .groupBy(*show_key, "days_missed")
        .agg(
            F.min("chart_date").alias("first_date"),
            F.max("chart_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            F.min("best_rank").alias("best_rank"),
            F.sum("entries").alias("entry_count"),
        )
        .drop("days_missed")
    )


def _with_preceding_title(entries: DataFrame) -> DataFrame:
    """Add ``above``, the normalized title of the preceding entry in the same job's list.

    Lists are partitioned into blocks of ranks. The window over the whole list only processes
    each block's first entry, which carries the block's last title.
    """
    block_window = Window.partitionBy("job_id", "block").orderBy("rank")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_title = lag("normalized_title").over(block_window)
    last_title = when(
        preceding_title.isNull(), last("normalized_title").over(full_block_window)
    )
    blocks = entries.withColumn("block", floor(col("rank") / _RANKS_PER_BLOCK))
    lagged_entries = materialize(
        blocks.withColumns({"above": preceding_title, "closing": last_title})
    )
    previous_block_title = lag("closing").over(
        Window.partitionBy("job_id").orderBy("block")
    )
    block_starts = lagged_entries.filter(col("above").isNull()).withColumn(
        "above", previous_block_title
    )
    return (
        lagged_entries.dropna(subset="above")
        .union(block_starts)
        .drop("block", "closing")
    )


def compute_consensus_scores(entries: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank-style scores for each country's shows from lists of any length.

    Each entry votes for the title ranked directly above it. A show's score is its stationary
    probability in a random walk over the resulting graph.
    """
    title = col("normalized_title")
    preceding_title = col("above")
    ranked = (
        filter_titled_entries(entries).select(*ENTRY_KEY, "country", title).distinct()
    )
    targets = when(preceding_title != title, array(title, preceding_title)).otherwise(
        array(title)
    )
    edges = materialize(
        _with_preceding_title(ranked)
        .select(
            col("country").alias("graph"),
            title.alias("node"),
            explode(targets).alias("target"),
        )
        .groupBy("graph", "node", "target")
        .agg(count_if(col("node") != col("target")).alias("votes"))
    )
    votes_received = edges.groupBy("graph", col("target").alias("node")).agg(
        F.sum("votes").alias("votes_received")
    )
    scores = compute_stationary_distribution(edges, damping).join(
        votes_received, ["graph", "node"]
    )
    return scores.withColumnsRenamed({"graph": "country", "node": "normalized_title"})


def compute_mirror_agreement(
    entries: DataFrame, settings: RankingSettings = RankingSettings()
) -> DataFrame:
    """Per source, count the entries confirmed by other mirrors of the same chart and compute the mean rank difference.

    Both windows run over aggregated rows, one for each site that mirrors the chart.
    """
    mirror_window = Window.partitionBy("clustered_title", *CHART_KEY)
    rank = col("placing")
    mean_other_rank = try_divide(
        F.sum(rank).over(mirror_window) - rank, count("*").over(mirror_window) - 1
    )
    return (
        build_clustered_entries(entries, settings, keep_copies=True)
        .groupBy("clustered_title", *CHART_KEY, "source")
        .agg(F.min("rank").alias("placing"))
        .withColumn("gap", F.abs(rank - mean_other_rank))
        .groupBy(*CHART_KEY, "source")
        .agg(
            count("*").alias("placings"),
            count("gap").alias("confirmed"),
            F.sum("gap").alias("gaps"),
        )
        .withColumn("sources", count("*").over(Window.partitionBy(*CHART_KEY)))
        .filter("sources > 1")
        .groupBy("source")
        .agg(
            F.sum("placings").alias("placings"),
            F.sum("confirmed").alias("confirmed"),
            (F.sum("confirmed") / F.sum("placings")).alias("confirmed_share"),
            try_divide(F.sum("gaps"), F.sum("confirmed")).alias("mean_gap"),
        )
    )


def find_outages(jobs: DataFrame) -> DataFrame:
    """Find each list's runs of consecutive failed scrapes and their recovery times."""
    runs = find_consecutive_runs(jobs, LIST_KEY, ["scraped_at", "job_id"], "status")
    return runs.filter(col("status") == "failed").select(
        col("first.job_id").alias("first_job_id"),
        *LIST_KEY,
        col("first.scraped_at").alias("first_failed_at"),
        col("last.scraped_at").alias("last_failed_at"),
        col("run_length").alias("failures"),
        col("next.scraped_at").alias("recovered_at"),
    )


def title_sketches(entries: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the charting shows per day and country, with the exact row count."""
    return (
        filter_titled_entries(entries)
        .groupBy("chart_date", "country")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("normalized_title", SKETCH_PRECISION).alias("sketch"),
        )
    )


def combine_title_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct show counts per day and country, per day, per country and overall; '*' means all."""
    return (
        sketches.withColumn("period", col("chart_date").cast("string"))
        .cube("period", "country")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_titles"),
        )
        .fillna(ROLLUP_WILDCARD, ["period", "country"])
    )
