"""Aggregate charts into a single ranking using source-weighted Borda scores over title clusters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bit_count,
    bit_or,
    bround,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    lag,
    least,
    lit,
    shiftright,
    struct,
    trim,
    try_divide,
    weekday,
    when,
)

from castline.concurrency import run_concurrently
from castline.functions.arrays import bit_mask, collect_in_order
from castline.functions.dates import week_start
from castline.functions.titles import id_or_empty, id_or_null
from castline.operators.charts import (
    DEFAULT_TOP,
    filter_by_allowlists,
    require_supported_countries,
    with_chart_date,
    with_normalized_title,
)
from castline.operators.clusters import (
    CLUSTER_THRESHOLD,
    TITLE_FORMS,
    WORD_SORTED,
    build_daily_cluster_labels,
)
from castline.operators.form_clusters import PairFinder, pairs_unless_crowded
from castline.operators.ordered import deduplicate_and_sort, top_n_per_group
from castline.operators.sizing import SizedFrame, measure, task_count
from castline.schemas import ENTRY_COLUMNS, ENTRY_KEY, LIST_KEY
from castline.validation import (
    Names,
    require_between,
    require_columns,
    require_bool,
    require_one_of,
    require_positive_int,
)

# There is one ranking per day and country. Several sources may mirror the same chart.
RANKING_KEY = ("chart_date", "country")
CHART_KEY = (*RANKING_KEY, "platform", "sort_by")

RANKING_LIMIT = 50
SCORE_DECIMALS = 6

# Target number of entries per scoring task, counted before filtering to the top ranks.
_ENTRIES_PER_TASK = 100_000


@dataclass(frozen=True)
class RankingSettings:
    """Settings for a master ranking's input filters, title clustering and output size."""

    top: int = DEFAULT_TOP
    cluster_threshold: float = CLUSTER_THRESHOLD
    limit: int = RANKING_LIMIT
    countries: Names = None
    genres: Names = None
    # Use the first non-missing id among a show's entries instead of the id of its first entry.
    prefer_known_id: bool = False
    similarity: str = WORD_SORTED

    def __post_init__(self) -> None:
        require_positive_int("top", self.top)
        require_between("cluster_threshold", self.cluster_threshold, 0, 100)
        require_positive_int("limit", self.limit)
        require_supported_countries(self.countries)
        require_bool("prefer_known_id", self.prefer_known_id)
        require_one_of("similarity", self.similarity, TITLE_FORMS)


def _compute_list_sizes(entries: DataFrame) -> DataFrame:
    """Compute each list's distinct row count and best rank.

    Ranks are aggregated into 64-bit bitmaps. This deduplicates them before the shuffle, which then
    moves only a few rows per list instead of every entry.
    """
    return (
        entries.groupBy("chart_date", *LIST_KEY, "job_id", shiftright("rank", 6))
        .agg(
            bit_or(bit_mask(col("rank") % 64)).alias("ranks"),
            F.min("rank").alias("best_rank"),
        )
        .groupBy("chart_date", *LIST_KEY)
        .agg(
            F.sum(bit_count("ranks")).alias("size"),
            F.min("best_rank").alias("best_rank"),
        )
    )


def _compute_chart_sizes(entries: DataFrame) -> SizedFrame:
    """Compute the minimum list size, source count and entry count per chart and best_rank."""
    return measure(
        _compute_list_sizes(entries)
        .groupBy(*CHART_KEY, "best_rank")
        .agg(
            F.min("size").alias("size"),
            count("*").alias("sources"),
            F.sum("size").alias("entries"),
        )
    )


def _compute_chart_depths(sizes: SizedFrame, top: int) -> DataFrame:
    """Build a per-chart lookup of the rank cutoff (top_used) and the number of sources with entries within it.

    The cutoff is the size of the shortest list for that day and country, capped at ``top``.
    """
    depths = sizes.frame.groupBy(*RANKING_KEY).agg(
        least(F.min("size"), lit(top)).cast("int").alias("top_used")
    )
    return sizes.for_join(
        sizes.frame.join(sizes.for_join(depths), list(RANKING_KEY))
        .filter("best_rank <= top_used")
        .groupBy(*CHART_KEY, "top_used")
        .agg(F.sum("sources").alias("source_count"))
    )


def _deduplicate_entries(joined: DataFrame, sizes: SizedFrame) -> DataFrame:
    """Deduplicate entries that were joined to the chart depths derived from ``sizes``.

    A shuffle join has already co-located the duplicates. Otherwise a shuffle is needed, and range partitioning keeps
    each ranking's lists adjacent, which compresses well and lets a show's entries pre-aggregate before the next one.
    """
    if not sizes.is_small:
        return joined.distinct()
    entry_count = sizes.frame.agg(F.sum("entries")).first()[0] or 0
    num_partitions = task_count(joined.sparkSession, entry_count, _ENTRIES_PER_TASK)
    return deduplicate_and_sort(joined, [*RANKING_KEY, *ENTRY_KEY], num_partitions)


def score_entries(
    entries: DataFrame, top: int = DEFAULT_TOP, keep_copies: bool = False
) -> DataFrame:
    """Score the distinct entries, truncating lists to ``top`` or the shortest list for their day and country.

    An entry scores ``top + 1 - rank`` points, even when lists are truncated to fewer than ``top`` entries. Points
    are divided by the chart's source count, so a chart counts once however many sites mirror it.
    Callers that tolerate duplicates can set ``keep_copies`` to avoid a shuffle.
    """
    require_columns(entries, ENTRY_COLUMNS)
    require_positive_int("top", top)
    dated = with_chart_date(entries).select("chart_date", *ENTRY_COLUMNS)
    top_entries = dated.filter(col("rank") <= top)
    sizes = _compute_chart_sizes(dated)
    truncated = top_entries.join(
        _compute_chart_depths(sizes, top), list(CHART_KEY)
    ).filter(col("rank") <= col("top_used"))
    # Deduplicate after filtering, when fewer rows remain.
    return (
        (truncated if keep_copies else _deduplicate_entries(truncated, sizes))
        .withColumn("source_weight", 1 / col("source_count"))
        .withColumn("borda_score", (top + 1 - col("rank")) * col("source_weight"))
    )


def _collect_distinct_names(column: str) -> Column:
    return array_remove(
        array_distinct(collect_in_order(trim(column), "first")), ""
    ).alias(column)


def _merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return partials.groupBy("clustered_title", *keys).agg(
        *(F.min(name).alias(name) for name in ("first", "first_with_id")),
        *(F.sum(name).alias(name) for name in ("rank", "borda_score", "entry_count")),
        F.max("scraped_at").alias("scraped_at"),
        *extra_aggs,
    )


def aggregate_by_show(
    clustered: DataFrame, prefer_known_id: bool = False, with_charts: bool = True
) -> DataFrame:
    """Aggregate scored, clustered entries into one row per day, country and clustered_title.

    ``with_charts`` adds arrays of each show's platforms and genres. Entries are then pre-aggregated per chart,
    so the arrays are built from one row per chart regardless of how many entries the show has.
    """
    partials = clustered.withColumns(
        {
            "first": struct(*ENTRY_KEY, "podcast_title", "source", "itunes_id"),
            "first_with_id": when(
                id_or_null(col("itunes_id")).isNotNull(),
                struct(*ENTRY_KEY, "itunes_id"),
            ),
            "entry_count": lit(1),
        }
    )
    chart_cols = ("platform", "sort_by") if with_charts else ()
    if with_charts:
        partials = _merge_partial_aggregates(partials, CHART_KEY).repartition(
            *RANKING_KEY, "clustered_title"
        )
    return _merge_partial_aggregates(
        partials, RANKING_KEY, *map(_collect_distinct_names, chart_cols)
    ).select(
        *RANKING_KEY,
        "clustered_title",
        "first.podcast_title",
        "first.source",
        id_or_empty(
            col("first_with_id.itunes_id" if prefer_known_id else "first.itunes_id")
        ).alias("itunes_id"),
        *chart_cols,
        (col("rank") / col("entry_count")).alias("rank"),
        bround("borda_score", SCORE_DECIMALS).alias("raw_score"),
        "scraped_at",
        "entry_count",
    )


def build_clustered_entries(
    entries: DataFrame,
    settings: RankingSettings = RankingSettings(),
    keep_copies: bool = False,
    find_pairs: PairFinder = pairs_unless_crowded,
) -> DataFrame:
    """Return the scored entries that have a title, labeled with their clustered_title.

    Titles are clustered over all of a day's entries, regardless of the country and genre filters,
    so a show has the same label in every ranking for that day.
    """
    require_columns(entries, ENTRY_COLUMNS)
    filtered = filter_by_allowlists(
        entries, countries=settings.countries, genres=settings.genres
    )
    title_form = TITLE_FORMS[settings.similarity]
    scored, labels = run_concurrently(
        entries.sparkSession,
        lambda: score_entries(filtered, settings.top, keep_copies),
        lambda: build_daily_cluster_labels(
            entries, settings.cluster_threshold, title_form, find_pairs, settings.top
        ),
    )
    return scored.join(labels, ["chart_date", "podcast_title"])


def compute_show_scores(
    entries: DataFrame,
    settings: RankingSettings = RankingSettings(),
    with_charts: bool = True,
) -> DataFrame:
    """Compute every show's raw score and mean rank per day and country, without applying the ranking limit."""
    return aggregate_by_show(
        build_clustered_entries(entries, settings),
        settings.prefer_known_id,
        with_charts,
    )


def rank_top_shows(shows: DataFrame, limit: int) -> DataFrame:
    """Return each ranking's top ``limit`` shows, with their position and a borda_score from 0 to 1.

    borda_score is raw_score min-max scaled over all shows in the ranking, or 0 if all scores are equal. Scaling
    only needs the extremes, so each task emits just its top shows and its lowest scores. ``shows`` is read once
    and no task holds a whole country.
    """
    score = col("raw_score")
    from_top = col("from_top")
    detail_cols = {
        name: when(from_top, col(name))
        for name in shows.drop(*RANKING_KEY, "raw_score").columns
    }
    exploded = shows.withColumn("from_top", explode(lit([True, False]))).withColumns(
        detail_cols
    )
    order = [
        when(from_top, -score).otherwise(score).asc_nulls_last(),
        "rank",
        "clustered_title",
    ]
    top_and_bottom = top_n_per_group(exploded, [*RANKING_KEY, "from_top"], order, limit)
    min_score, max_score = (
        agg_func(score).over(Window.partitionBy(*RANKING_KEY))
        for agg_func in (F.min, F.max)
    )
    scaled = try_divide(score - min_score, max_score - min_score)
    return (
        top_and_bottom.withColumn("borda_score", coalesce(scaled, lit(0.0)))
        .filter(from_top)
        .drop("from_top")
    )


def rank_shows(
    entries: DataFrame,
    settings: RankingSettings = RankingSettings(),
    with_charts: bool = True,
    find_pairs: PairFinder = pairs_unless_crowded,
) -> DataFrame:
    """Build the master ranking: the top shows per day and country, with scores from 0 to 1.

    Setting ``with_charts=False`` omits the platform and genre arrays, which avoids a shuffle.
    """
    shows = aggregate_by_show(
        build_clustered_entries(entries, settings, find_pairs=find_pairs),
        settings.prefer_known_id,
        with_charts,
    )
    return rank_top_shows(shows, settings.limit).select(
        *RANKING_KEY,
        "position",
        "clustered_title",
        "podcast_title",
        "source",
        *(("platform", "sort_by") if with_charts else ()),
        "rank",
        "borda_score",
        "scraped_at",
        "itunes_id",
    )


def build_weekly_rankings(
    entries: DataFrame,
    registry: DataFrame,
    top: int = DEFAULT_TOP,
    limit: int = RANKING_LIMIT,
) -> DataFrame:
    """Return the top shows per week and country under their registered titles, with the previous week's position."""
    week_key = ["week_start", "country"]
    shows = (
        score_entries(entries, top)
        .groupBy(
            week_start(col("chart_date")).alias("week_start"),
            "country",
            "podcast_title",
        )
        .agg(
            F.sum("borda_score").alias("score"),
            F.sum("rank").alias("rank_sum"),
            count("*").alias("entries"),
            bit_or(bit_mask(weekday("chart_date"))).alias("weekdays"),
        )
        .transform(with_normalized_title)
        .join(registry.select("normalized_title", "show_title"), "normalized_title")
        .groupBy(*week_key, "show_title")
        .agg(
            bround(F.sum("score"), SCORE_DECIMALS).alias("raw_score"),
            (F.sum("rank_sum") / F.sum("entries")).alias("mean_rank"),
            bit_count(bit_or("weekdays")).alias("day_count"),
        )
    )
    ranked = top_n_per_group(
        shows, week_key, [desc("raw_score"), "mean_rank", "show_title"], limit
    )
    show_window = Window.partitionBy("country", "show_title").orderBy("week_start")
    was_ranked_last_week = lag("week_start").over(show_window) == date_sub(
        "week_start", 7
    )
    previous_position = when(
        was_ranked_last_week, lag("position").over(show_window)
    ).alias("previous_position")
    return ranked.select(
        *week_key,
        "position",
        "show_title",
        "raw_score",
        "mean_rank",
        "day_count",
        previous_position,
    )
