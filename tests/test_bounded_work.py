"""Tests that per-task memory, shuffle volume and repeated searches stay bounded as tables grow."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, concat, lit, rpad, spark_partition_id

from castline.functions import paragraphs
from castline.functions.batches import in_slices
from castline.operators import chart_history, lemmas, similarity_join
from castline.operators.random_walk import compute_stationary_distribution
from castline.operators.ranking import RankingSettings, rank_shows
from castline.operators.transcripts import with_paragraphs
from castline.schemas import CHART_ENTRIES
from castline.streaming.rankings import LiveRankings
from castline.streaming.replay import replay
from tests.support import settings, collect_sorted_tuples

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def long_texts(spark):
    """Yield 24 MB of synthetic transcripts in one partition, with the session's Arrow batch size limit unset."""
    with settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        text = concat(
            lit("[00:00:00 --> 00:00:02] "), rpad(col("id").cast("string"), 40_000, "x")
        )
        yield spark.range(600, numPartitions=1).select(
            col("id").cast("string").alias("path"), text.alias("text")
        )


def enforce_batch_size_limit(monkeypatch, module):
    def checked_in_slices(values, function):
        if values.nbytes > 8 * 1024 * 1024:
            raise MemoryError(f"a batch of {values.nbytes} bytes")
        return in_slices(values, function)

    monkeypatch.setattr(module, "in_slices", checked_in_slices)


def test_transcripts_are_segmented_in_small_batches(long_texts, monkeypatch):
    enforce_batch_size_limit(monkeypatch, paragraphs)
    segmented_df = with_paragraphs(long_texts.withColumnRenamed("text", "body"))
    assert collect_sorted_tuples(
        segmented_df.selectExpr("sum(length(paragraphs[0].text))")
    ) == [(24_000_000,)]


def test_paragraphs_are_lemmatized_in_small_batches(spark, long_texts, monkeypatch):
    enforce_batch_size_limit(monkeypatch, lemmas)
    lexicon_df = spark.createDataFrame(
        [("the", None, True)], "form string, lemma string, is_stopword boolean"
    )
    lemmatized_df = lemmas.with_lemmas(
        long_texts, lemmas.build_lemma_lookup(lexicon_df)
    )
    assert collect_sorted_tuples(
        lemmatized_df.selectExpr("count_if(endswith(element_at(finished, -1), 'xxx'))")
    ) == [(600,)]


def test_random_walk_ending_in_cycle_converges_in_few_iterations(spark, monkeypatch):
    edges = [(0, 1), (1, 0), *((node, 0) for node in range(2, 10))]
    rows = [("us", *edge, 1) for edge in edges] + [
        ("us", node, node, 0) for node in range(10)
    ]
    votes_df = spark.createDataFrame(
        rows, "graph string, node int, target int, votes bigint"
    )
    original_checkpoint = type(votes_df).checkpoint
    checkpointed_dfs = []

    def spy_checkpoint(df, eager):
        checkpointed_dfs.append(df)
        return original_checkpoint(df, eager)

    monkeypatch.setattr(type(votes_df), "checkpoint", spy_checkpoint)
    expected_top_score = 0.015 * (1 + 9 * 0.85) / (1 - 0.85**2)
    scores = [
        score
        for _, score in collect_sorted_tuples(
            compute_stationary_distribution(votes_df), "node", "score"
        )
    ]
    assert scores == pytest.approx(
        [expected_top_score, 0.015 + 0.85 * expected_top_score, *[0.015] * 8], rel=1e-9
    )
    assert len(checkpointed_dfs) <= 8


def create_chart_df(spark, day, titles):
    scraped_at = datetime(2024, 9, day, 6, tzinfo=UTC)
    rows = [
        (day, "site", "app", "us", "news", rank, title, scraped_at, "")
        for rank, title in enumerate(titles, 1)
    ]
    return spark.createDataFrame(rows, CHART_ENTRIES).coalesce(1)


def test_ranking_stream_runs_similarity_search_only_for_new_titles(
    spark, tmp_path, monkeypatch
):
    original_gram_postings = similarity_join.gram_postings
    title_counts_per_run = []

    def spy_gram_postings(texts, threshold):
        title_counts_per_run[-1].append(texts.frame.count())
        return original_gram_postings(texts, threshold)

    monkeypatch.setattr(similarity_join, "gram_postings", spy_gram_postings)
    titles_by_day = {
        2: ["morning brief", "garden talk"],
        3: ["morning briefs"],
        4: ["morning briefs", "morning brief"],
    }
    for day, titles in titles_by_day.items():
        title_counts_per_run.append([])
        ranking_df = replay(
            LiveRankings(spark, f"{tmp_path}/in", f"{tmp_path}/out"),
            [create_chart_df(spark, day, titles)],
        )
    assert title_counts_per_run == [[2], [1, 3], []]
    assert collect_sorted_tuples(
        ranking_df.filter("day(chart_date) = 4"), "clustered_title", "rank"
    ) == [("morning briefs", 1.5)]


def test_rank_movement_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(chart_history, "_PLACINGS_PER_TASK", 100, raising=False)
    titles = [f"title{index}x" for index in range(300)]
    movements_df = chart_history.compute_rank_movements(
        create_chart_df(spark, 2, titles).union(create_chart_df(spark, 3, titles[::-1]))
    )
    partition_sizes = [
        row_count
        for _, row_count in collect_sorted_tuples(
            movements_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 300 and max(partition_sizes) <= 50


def test_large_ranking_checkpoints_normalized_titles_once_and_labels_only_top_entries(
    spark, monkeypatch
):
    news_df = create_chart_df(spark, 2, ["garden talk", "quiz night", "morning brief"])
    arts_df = create_chart_df(spark, 2, ["morning briefs"]).withColumns(
        {"job_id": lit(9), "sort_by": lit("arts")}
    )
    original_checkpoint = type(news_df).checkpoint
    checkpointed_dfs = []

    def spy_checkpoint(df, eager):
        checkpointed_dfs.append(result_df := original_checkpoint(df, eager))
        return result_df

    monkeypatch.setattr(type(news_df), "checkpoint", spy_checkpoint)
    with settings(spark, {"spark.castline.maxBroadcastBytes": "-1"}):
        ranking_df = rank_shows(news_df.union(arts_df), RankingSettings(top=1))
        assert collect_sorted_tuples(ranking_df, "clustered_title") == [
            ("garden talk",),
            ("morning brief",),
        ]
    assert [
        df.count() for df in checkpointed_dfs if "clustered_title" in df.columns
    ] == [2]
    assert not any({"seen_a", "seen_b"} & set(df.columns) for df in checkpointed_dfs)
