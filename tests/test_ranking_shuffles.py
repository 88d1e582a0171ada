"""Test ranking shuffle volume, and that edge-case rows rank the same regardless of partitioning."""

import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from castline.operators.clusters import build_daily_cluster_labels
from castline.operators.ranking import rank_top_shows, score_entries
from castline.schemas import CHART_ENTRIES
from tests.support import LARGE_INPUT_CONF, settings, collect_sorted_tuples

NOON = datetime(2024, 9, 5, 12, tzinfo=UTC)
SHOWS_SCHEMA = "chart_date date, country string, clustered_title string, rank double, raw_score double"


def test_score_entries_partitions_by_ranking_and_splits_skewed_ranking(spark, tmp_path):
    country_expr = "if(id < 240000, 'us', string(id div 10 % 20))"
    spark.range(300_000).selectExpr(
        "id div 10 AS job_id",
        "'site' AS source",
        "'app' AS platform",
        f"{country_expr} AS country",
        "string(id div 10) AS sort_by",
        "int(id % 10 + 1) AS rank",
        "'quiz night' AS podcast_title",
        "timestamp'2024-09-05 12:00:00' AS scraped_at",
        "'' AS itunes_id",
    ).write.parquet(f"{tmp_path}/entries")
    entries_df = spark.read.parquet(f"{tmp_path}/entries")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts = collect_sorted_tuples(
            score_entries(entries_df).groupBy("country", spark_partition_id()).count()
        )
    sizes = [size for *_, size in counts]
    partition_ids = {partition_id for _, partition_id, _ in counts}
    assert sum(sizes) == 300_000 and max(sizes) < 120_000
    assert len(counts) < 21 + len(partition_ids)


def test_rank_top_shows_applies_window_group_limit_before_shuffle(spark, capsys):
    rank_top_shows(
        spark.createDataFrame(
            [(NOON.date(), "us", "quiz night", 1.0, 15.0)], SHOWS_SCHEMA
        ),
        50,
    ).explain()
    assert "WindowGroupLimit" in capsys.readouterr().out.rpartition("Exchange")[2]


@pytest.mark.parametrize("trimmed_up_to", ["1000", "1"])
def test_min_max_scaling_includes_shows_beyond_limit(spark, trimmed_up_to):
    shows = [
        ("us", "c", 2.0, 9.0),
        ("us", "b", 2.0, 9.0),
        ("us", "d", 1.0, 9.0),
        ("us", "a", 5.0, 11.0),
        ("us", "e", 9.0, 1.0),
        ("us", "unscored", 1.0, None),
        ("pl", "alone", 1.0, 4.0),
        (None, "", 1.0, 2.0),
        (None, None, 1.0, 2.0),
        (None, "unscored", None, None),
    ]
    shows_df = spark.createDataFrame(
        [(NOON.date(), *show) for show in shows], SHOWS_SCHEMA
    )
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": trimmed_up_to}
    ):
        assert collect_sorted_tuples(
            rank_top_shows(shows_df, 3),
            "country",
            "position",
            "clustered_title",
            "borda_score",
        ) == [
            ("pl", 1, "alone", 0.0),
            ("us", 1, "a", 1.0),
            ("us", 2, "d", 0.8),
            ("us", 3, "b", 0.8),
            (None, 1, None, 0.0),
            (None, 2, "", 0.0),
            (None, 3, "unscored", 0.0),
        ]


@pytest.mark.parametrize("size", [{}, LARGE_INPUT_CONF], ids=["small", "as if large"])
def test_score_entries_deduplicates_only_identical_rows(spark, size):
    entries = [
        (1, "quiz", "7"),
        (1, "quiz", None),
        (1, "talk", "7"),
        (2, "", ""),
        (3, None, None),
    ]
    rows = [
        (1, "site", "app", "us", "news", rank, title, NOON, itunes_id)
        for rank, title, itunes_id in entries
    ]
    null_country_row = (2, "site", "app", None, "news", 1, "quiz", NOON, "")
    null_timestamp_row = (3, "site", "app", "us", "arts", 1, "quiz", None, "")
    with settings(spark, size):
        scored_df = score_entries(
            spark.createDataFrame(
                [*rows, null_country_row, null_timestamp_row] * 3, CHART_ENTRIES
            )
        )
        assert (
            collect_sorted_tuples(scored_df, "rank", "podcast_title", "itunes_id")
            == entries
        )
        assert score_entries(spark.createDataFrame([], CHART_ENTRIES)).isEmpty()


@pytest.fixture
def spellings(spark):
    titles = [
        "quiz night",
        "night quiz",
        "morning brief",
        "morning briefs",
        "garden talk",
        "",
        None,
    ]
    rows = [
        (1, "site", "app", "us", "news", rank, title, NOON, "")
        for rank, title in enumerate(titles, 1)
    ]
    return spark.createDataFrame(
        [*rows, (2, "site", "app", "us", "arts", 1, "no day", None, "")] * 2,
        CHART_ENTRIES,
    )


@pytest.mark.parametrize(
    "size",
    [{}, {"spark.castline.maxBroadcastBytes": "-1"}],
    ids=["broadcast", "shuffled"],
)
def test_labels_dated_titles_with_shared_or_unique_canonical_forms(
    spark, spellings, size
):
    with settings(spark, size):
        assert collect_sorted_tuples(
            build_daily_cluster_labels(spellings), "podcast_title", "clustered_title"
        ) == [
            ("", ""),
            ("garden talk", "garden talk"),
            ("morning brief", "morning brief"),
            ("morning briefs", "morning brief"),
            ("night quiz", "quiz night"),
            ("quiz night", "quiz night"),
        ]


def test_broadcasts_small_pairs_table_instead_of_all_forms(spark, spellings, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        build_daily_cluster_labels(spellings).explain()
    assert re.search(
        r"BroadcastHashJoin \[text_a#\d+\].*BuildLeft", capsys.readouterr().out
    )
