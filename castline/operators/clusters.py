"""Cluster spelling variants of show titles.

Titles are compared by their ``form``: the normalized words in sorted order. Titles with the same form
always share a cluster, so the similarity graph has one node per form, regardless of how many entries,
spellings or word orders map to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from castline.concurrency import run_concurrently
from castline.functions.titles import id_or_null, sort_words
from castline.operators.charts import (
    build_normalized_title_lookup,
    with_chart_date,
    with_normalized_title,
)
from castline.operators.components import connected_components
from castline.operators.form_clusters import (
    NODE_KEY,
    PairFinder,
    assign_leaders_by_threshold,
    match_nodes_to_leaders,
    find_leader_assignments,
    build_form_nodes,
    pairs_unless_crowded,
)
from castline.operators.similarity_join import similar_pairs
from castline.operators.sizing import SizedFrame, measure, on_all_cores
from castline.schemas import ENTRY_KEY
from castline.scratch import materialize

CLUSTER_THRESHOLD = 80

# Maps a normalized title to the text used for comparison.
TitleTransform = Callable[[Column], Column]
# Takes a DataFrame of texts and a threshold, and returns text_a, text_b and similarity, one row per pair.
PairSearch = Callable[[DataFrame, float], DataFrame]

# Similarity modes available in settings. The plain mode is sensitive to word order.
WORD_SORTED = "word_sorted"
TITLE_FORMS: dict[str, TitleTransform] = {
    WORD_SORTED: sort_words,
    "plain": lambda title: title,
}

# Forms are only compared within a period, so the search scales linearly with history length, not quadratically.
_DAYS_PER_PERIOD = 32


class _ClusteredDays(NamedTuple):
    """Daily clustering results, scoped by chart date."""

    # Distinct titles per day, with their form, row_count, best_rank and first occurrence.
    spellings: SizedFrame
    nodes: SizedFrame
    claims: DataFrame


def _get_daily_title_variants(
    entries: DataFrame, extra_keys: Sequence[str], form: TitleTransform
) -> DataFrame:
    """Aggregate titles by day in one scan. Days are collected into an array so each title is normalized only once."""
    # Use a numeric sort key: min over a number allows hash aggregation, while min over a struct forces a sort.
    sort_key = col("job_id").cast("decimal(19, 0)") * 2**32 + col("rank")
    return (
        with_chart_date(entries.filter("podcast_title IS NOT NULL"))
        .groupBy("podcast_title", *extra_keys, col("chart_date").alias("scope"))
        .agg(
            F.min(sort_key).alias("place"),
            count("*").alias("row_count"),
            F.min("rank").alias("best_rank"),
        )
        .repartition(
            entries.sparkSession.sparkContext.defaultParallelism,
            "podcast_title",
            *extra_keys,
        )
        .groupBy("podcast_title", *extra_keys)
        .agg(
            collect_list(
                struct("scope", struct("place").alias("seen"), "row_count", "best_rank")
            ).alias("days")
        )
        .transform(with_normalized_title)
        .withColumn("form", form(col("normalized_title")))
        .select(
            "podcast_title", *extra_keys, "normalized_title", "form", inline("days")
        )
    )


def _cluster_days(
    entries: DataFrame,
    thresholds: Sequence[float],
    extra_keys: Sequence[str] = (),
    form: TitleTransform = sort_words,
    find_pairs: PairFinder = pairs_unless_crowded,
) -> _ClusteredDays:
    period = date_sub("scope", pmod(unix_date("scope"), _DAYS_PER_PERIOD)).alias(
        "period"
    )
    stats = Observation()
    counts = approx_count_distinct("form"), approx_count_distinct(
        xxhash64("form", period)
    )
    variants = measure(
        _get_daily_title_variants(entries, extra_keys, form).observe(
            stats, *counts, avg(length("form"))
        )
    )
    form_count, form_period_count, mean_length = stats.get.values()

    def with_size_estimate(df: DataFrame, row_count: int) -> SizedFrame:
        """Attach an approximate size, which is enough because it only affects how the search is partitioned."""
        return SizedFrame(df, row_count, round(row_count * (16 + (mean_length or 0))))

    texts = variants.frame.filter("form != ''").select(
        col("form").alias("text"), period
    )
    forms = with_size_estimate(texts, form_count)
    by_period = with_size_estimate(texts.distinct(), form_period_count)
    nodes, pairs = run_concurrently(
        entries.sparkSession,
        lambda: build_form_nodes(variants.frame),
        lambda: find_pairs(forms, by_period, min(thresholds)),
    )
    return _ClusteredDays(
        variants, nodes, assign_leaders_by_threshold(nodes, pairs, thresholds)
    )


def _with_leader_title(
    titles: DataFrame, nodes: SizedFrame, assignments: DataFrame, output_col: str
) -> DataFrame:
    """Add the title of each form's cluster leader. A leader uses the first title of its own form.

    Most forms have a single title, so the first-title lookup only includes forms with several.
    """
    first_titles = (
        nodes.for_join()
        .filter("title_count > 1")
        .selectExpr(*NODE_KEY, "seen.normalized_title AS first")
    )
    leaders = nodes.for_join(assignments.select(*NODE_KEY, "leader"))
    labelled = (
        titles.dropna(subset=NODE_KEY)
        .join(first_titles, NODE_KEY, "left")
        .join(leaders, NODE_KEY, "left")
    )
    return labelled.withColumn(
        output_col, coalesce("leader", "first", "normalized_title")
    ).drop("first", "leader")


def build_daily_cluster_labels(
    entries: DataFrame,
    threshold: float = CLUSTER_THRESHOLD,
    form: TitleTransform = sort_words,
    find_pairs: PairFinder = pairs_unless_crowded,
    top_n: int | None = None,
) -> DataFrame:
    """Return chart_date, podcast_title and clustered_title for each title variant, ready to join to the entries.

    If ``top_n`` is set, all variants are still clustered, but only those with that rank or better are returned.
    """
    variants, nodes, assignments = _cluster_days(
        entries, [threshold], form=form, find_pairs=find_pairs
    )
    selected = (
        variants.frame
        if top_n is None
        else variants.frame.filter(col("best_rank") <= top_n)
    )
    labelled = _with_leader_title(selected, nodes, assignments, "clustered_title")
    return variants.for_join(
        labelled.selectExpr("scope AS chart_date", "podcast_title", "clustered_title")
    )


def cluster_titles(
    entries: DataFrame,
    threshold: float = CLUSTER_THRESHOLD,
    form: TitleTransform = sort_words,
) -> DataFrame:
    """Return each day's normalized titles with their clustered_title and distinct entry count.

    Each day's titles are processed in order of first occurrence. An unassigned title becomes a cluster leader,
    and all later unassigned titles similar to it are labelled with its title. ``form`` controls how titles
    are compared: for example, the identity transform makes the comparison sensitive to word order.
    """
    distinct_entries = entries.select(
        *ENTRY_KEY, "scraped_at", "podcast_title"
    ).distinct()
    variants, nodes, assignments = _cluster_days(
        distinct_entries, [threshold], form=form
    )
    return (
        _with_leader_title(variants.frame, nodes, assignments, "clustered_title")
        .groupBy(
            col("scope").alias("chart_date"), "normalized_title", "clustered_title"
        )
        .agg(F.sum("row_count").alias("entry_count"))
    )


def sweep_thresholds(
    entries: DataFrame, thresholds: Sequence[int] = (80, 85, 90, 95, 100)
) -> DataFrame:
    """Count clusters and their mismatches with iTunes ids, per threshold and day.

    A mixed cluster contains multiple ids, and a split id spans multiple clusters.
    """
    thresholds = sorted(set(thresholds))
    with_ids = entries.withColumn("itunes_id", id_or_null(col("itunes_id")))
    daily = _cluster_days(with_ids, thresholds, ["itunes_id"])
    titles = daily.spellings.frame
    assignments = measure(daily.claims.withColumn("leader", sort_words(col("leader"))))
    group_keys = ["threshold", "scope"]

    def with_cluster(forms: DataFrame) -> DataFrame:
        per_threshold = forms.withColumn("threshold", explode(lit(thresholds)))
        with_leaders = per_threshold.join(
            assignments.for_join(), [*group_keys, "form"], "left"
        )
        return with_leaders.withColumn("cluster", coalesce("leader", "form"))

    cluster_stats = (
        titles.groupBy("form", "scope")
        .agg(
            count_distinct("normalized_title").alias("titles"),
            F.min("itunes_id").alias("lowest_id"),
            F.max("itunes_id").alias("highest_id"),
        )
        .transform(with_cluster)
        .groupBy("cluster", *group_keys)
        .agg(
            F.sum("titles").alias("titles"),
            (F.min("lowest_id") < F.max("highest_id")).alias("is_mixed"),
        )
        .groupBy(group_keys)
        .agg(
            F.sum("titles").alias("title_count"),
            count("*").alias("cluster_count"),
            F.max("titles").alias("largest_cluster"),
            count_if("is_mixed").alias("mixed_clusters"),
        )
    )
    # Only the few ids with multiple forms on the same day can be split, so filter to those first.
    id_forms = titles.select("itunes_id", *NODE_KEY).dropna().distinct()
    multi_form_ids = id_forms.groupBy("itunes_id", "scope").count().filter("count > 1")
    split_id_counts = (
        with_cluster(id_forms.join(multi_form_ids, ["itunes_id", "scope"], "left_semi"))
        .groupBy("itunes_id", *group_keys)
        .agg((F.min("cluster") < F.max("cluster")).alias("is_split"))
        .groupBy(group_keys)
        .agg(count_if("is_split").alias("split_ids"))
    )
    return (
        cluster_stats.join(split_id_counts, group_keys, "left")
        .fillna(0, ["split_ids"])
        .withColumnRenamed("scope", "chart_date")
    )


def find_similar_titles(
    entries: DataFrame,
    threshold: float = CLUSTER_THRESHOLD,
    search: PairSearch = similar_pairs,
) -> DataFrame:
    """Return pairs of normalized titles (title_a < title_b) that are similar enough to be the same show.

    ``search`` finds the pairs with different forms. Titles with the same form always match, with similarity 100.
    """
    non_empty = (
        build_normalized_title_lookup(entries)
        .select(col("normalized_title").alias("title"))
        .filter(col("title") != "")
    )
    titles = measure(non_empty.distinct().withColumn("form", sort_words(col("title"))))
    self_pairs = (
        titles.frame.groupBy("form")
        .count()
        .filter(col("count") > 1)
        .select("form", "form", lit(100.0))
    )
    return (
        search(titles.frame.select("form"), threshold)
        .union(self_pairs)
        .join(titles.for_join(titles.frame.toDF("one", "text_a")), "text_a")
        .join(titles.for_join(titles.frame.toDF("other", "text_b")), "text_b")
        .filter((col("text_a") != col("text_b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("title_a"),
            greatest("one", "other").alias("title_b"),
            "similarity",
        )
    )


def _get_title_date_ranges(entries: DataFrame) -> DataFrame:
    """Return each normalized title with its first occurrence (``seen``) and its first and last chart dates."""
    return (
        with_chart_date(entries.filter("podcast_title IS NOT NULL"))
        .groupBy("podcast_title")
        .agg(
            F.min(struct("chart_date", *ENTRY_KEY)).alias("seen"),
            F.max("chart_date").alias("last_seen"),
        )
        .transform(on_all_cores)
        .transform(with_normalized_title)
        .groupBy("normalized_title")
        .agg(F.min("seen").alias("seen"), F.max("last_seen").alias("last_seen"))
        .select("*", col("seen.chart_date").alias("first_seen"))
    )


def register_titles(
    entries: DataFrame,
    registry: DataFrame | None = None,
    threshold: float = CLUSTER_THRESHOLD,
    form: TitleTransform = sort_words,
) -> DataFrame:
    """Build registry rows for the titles in ``entries``, using the existing ``registry`` if provided.

    Registered titles keep their show_title and are never reclustered. Each new title is assigned to the
    earliest similar leader in the registry, and unmatched titles are clustered among themselves.
    """
    columns = ["normalized_title", "show_title", "first_seen", "last_seen", "seen"]
    node_key_cols = {"scope": lit("registry"), "form": form(col("normalized_title"))}
    date_ranges = _get_title_date_ranges(entries).withColumns(node_key_cols)

    def cluster_new_titles(titles: DataFrame) -> DataFrame:
        nodes = build_form_nodes(titles)
        return _with_leader_title(
            titles, nodes, find_leader_assignments(nodes, threshold), "show_title"
        ).select(columns)

    if registry is None:
        return cluster_new_titles(materialize(date_ranges))

    registered = registry.selectExpr(
        "normalized_title", "show_title", "seen AS registered"
    )
    titles = date_ranges.join(registered, "normalized_title", "left")
    titles = materialize(titles.withColumn("seen", coalesce("registered", "seen")))
    leaders = build_form_nodes(
        registry.filter("normalized_title = show_title").withColumns(node_key_cols)
    )
    new_nodes = build_form_nodes(titles.filter("show_title IS NULL"))
    titles = titles.join(
        new_nodes.for_join(match_nodes_to_leaders(leaders, new_nodes, threshold)),
        NODE_KEY,
        "left",
    )
    titles = materialize(
        titles.withColumn("show_title", coalesce("show_title", "leader")).drop("leader")
    )
    unmatched = titles.filter("show_title IS NULL").drop("show_title")
    return (
        titles.filter("show_title IS NOT NULL")
        .select(columns)
        .union(cluster_new_titles(unmatched))
    )


def group_titles_by_shared_id(entries: DataFrame) -> DataFrame:
    """Group normalized titles that ever shared an id into shows, across renames and id changes.

    Each group is labelled with its smallest title. A title is linked only to the smallest title of each
    of its ids, so the edge count is linear in the number of titles per id rather than quadratic.
    """
    title = col("normalized_title")
    variants = entries.select(
        "podcast_title", id_or_null(col("itunes_id")).alias("itunes_id")
    ).distinct()
    title_ids = measure(
        with_normalized_title(variants)
        .filter(title != "")
        .select(title, "itunes_id")
        .distinct()
    )
    hubs = title_ids.frame.dropna().groupBy("itunes_id").agg(F.min(title).alias("hub"))
    components = connected_components(
        title_ids.frame.join(title_ids.for_join(hubs), "itunes_id").select(title, "hub")
    )
    members = title_ids.frame.join(
        components.toDF("normalized_title", "component"), "normalized_title", "left"
    )
    members = members.withColumn("component", coalesce("component", title))
    groups = members.groupBy("component").agg(
        F.min(title).alias("group_title"),
        count_distinct(title).alias("title_count"),
        count_distinct("itunes_id").alias("id_count"),
    )
    return (
        members.select(title, "component")
        .distinct()
        .join(title_ids.for_join(groups), "component")
        .drop("component")
    )
