"""Test similarity joins and clustering against all-pairs and sequential references, using synthetic misspellings."""

import random
from datetime import UTC, datetime
from itertools import combinations, pairwise, product

import pytest

from castline.operators import form_clusters, similarity_join
from castline.operators.approximate_pairs import miss_probability, most_similar_pairs
from castline.operators.clusters import cluster_titles
from castline.operators.similarity_join import find_similar_matches, similar_pairs
from tests.brute_force.titles import assign_cluster_leaders, compute_ratio_with_cutoff
from tests.support import LARGE_INPUT_CONF, settings, collect_sorted_tuples

LETTERS = "bcdghjklmnoqruxyz"
ENTRIES_SCHEMA = "job_id bigint, rank int, scraped_at timestamp, podcast_title string"


def misspell(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(LETTERS)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def generate_similar_texts(seed, count):
    """Generate misspelt variants of texts of varying length, plus pairs with evenly spaced edits."""
    rng = random.Random(seed)
    base_texts = [
        "".join(rng.choices(LETTERS, k=rng.choice((1, 2, 3, 5, 10, 20, 30, 65, 110))))
        for _ in range(count)
    ]
    texts = {
        misspell(rng, base, rng.randrange(2 + len(base) // 4))
        for base in base_texts
        for _ in range(4)
    }
    texts |= {
        "bcdghj",
        "bcxdgxhjx",
        "bxcdxghxj",
        "bc",
        "bxc",
        *("b" * length for length in (40, 60, 64, 96, 144)),
    }
    return sorted(texts - {""})


def create_texts_df(spark, texts):
    return spark.createDataFrame(
        [(text,) for text in [*texts, *texts[:5], "", None]], "text string"
    )


def find_similar_pairs(pairs, threshold):
    return {
        (a, b, score)
        for a, b in pairs
        if (score := compute_ratio_with_cutoff(a, b, threshold)) >= threshold
    }


def in_order(pairs_df):
    return sorted(
        (*sorted(pair), score) for *pair, score in collect_sorted_tuples(pairs_df)
    )


@pytest.mark.parametrize("threshold", [0, 60, 200 / 3, 80, 90, 100])
def test_similar_pairs_matches_brute_force(spark, threshold):
    texts = generate_similar_texts(1, 12 if threshold < 70 else 60)
    expected = find_similar_pairs(combinations(texts, 2), threshold)
    assert in_order(similar_pairs(create_texts_df(spark, texts), threshold)) == sorted(
        expected
    )


@pytest.mark.parametrize("tile", ["20", "150"])
def test_tiling_skewed_ngrams_preserves_all_pairs(spark, tile):
    texts = sorted(
        f"{text} podcast" for text in generate_similar_texts(2, 70) if len(text) < 25
    )
    small_tile_conf = {
        "spark.castline.maxTextsPerTile": tile,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, LARGE_INPUT_CONF | small_tile_conf):
        assert in_order(similar_pairs(create_texts_df(spark, texts), 80)) == sorted(
            find_similar_pairs(combinations(texts, 2), 80)
        )
        matches_df = find_similar_matches(
            create_texts_df(spark, texts[::2]), create_texts_df(spark, texts[40:]), 90
        )
        assert sorted(collect_sorted_tuples(matches_df)) == sorted(
            find_similar_pairs(product(texts[::2], texts[40:]), 90)
        )


def test_approximate_search_has_high_recall_and_no_false_positives(spark):
    texts = sorted(
        text + suffix
        for text in generate_similar_texts(3, 60)
        if len(text) < 40
        for suffix in ("", " podcast")
    )
    expected = find_similar_pairs(combinations(texts, 2), 80)
    actual = in_order(most_similar_pairs(create_texts_df(spark, texts), 80))
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)


def test_approximate_search_maintains_recall_on_large_input_with_common_ngrams(
    spark, monkeypatch
):
    rng = random.Random(5)
    texts = ["".join(rng.choices(LETTERS[:10], k=30)) for _ in range(24_000)]
    spaced_edit_pairs = [
        (text, f"z{text[1:10]}z{text[11:20]}z{text[21:29]}z") for text in texts[:5]
    ]
    expected = find_similar_pairs(
        map(
            sorted,
            spaced_edit_pairs
            + [(text, misspell(rng, text, 9)) for text in texts[5:200]],
        ),
        80,
    )
    texts_df = create_texts_df(
        spark, texts + [text for *pair, _ in expected for text in pair]
    )
    original_search = similarity_join.similar_in_cells
    candidate_counts = []

    def search_spy(cells_df, *args):
        candidate_counts.append(
            cells_df.groupBy("cell").count().selectExpr("sum(count * count)").first()[0]
        )
        return original_search(cells_df, *args)

    monkeypatch.setattr(similarity_join, "similar_in_cells", search_spy)
    assert (
        len(expected.intersection(in_order(most_similar_pairs(texts_df, 80))))
        >= 0.95 * len(expected)
        > 150
    )
    similar_pairs(texts_df, 80)
    assert candidate_counts[0] < candidate_counts[1] / 8


def test_miss_probability_matches_exhaustive_enumeration():
    def max_segment_length(split_points):
        return max(
            b - a for a, b in pairwise([*sorted(split_points), min(split_points) + 9])
        )

    missed = [
        max_segment_length(split_points) < 4
        for split_points in product(range(9), repeat=4)
    ]
    assert miss_probability(8, 4, 4) == pytest.approx(sum(missed) / len(missed))


def test_prefiltering_and_length_bucketing_preserve_all_long_text_pairs(spark):
    rng = random.Random(6)
    base_texts = [
        "".join(rng.choices(LETTERS, k=rng.randrange(60, 200))) for _ in range(25)
    ]
    texts = sorted(
        {
            misspell(rng, base, rng.randrange(len(base) // 3))
            for base in base_texts
            for _ in range(4)
        }
    )
    expected = sorted(find_similar_pairs(combinations(texts, 2), 80))
    for tile_size in ("4096", "300"):
        with settings(spark, {"spark.castline.maxTextsPerTile": tile_size}):
            assert (
                in_order(similar_pairs(create_texts_df(spark, texts), 80))
                == expected
                != []
            )


def build_daily_entries(day, titles):
    return [
        (day, rank, datetime(2024, 9, day, tzinfo=UTC), title)
        for rank, title in enumerate(titles, 1)
    ]


def test_clustering_is_not_transitive(spark):
    titles = ["bcdghjklmn", "bcdghjklxy", "bcdghjuzxy"]
    clusters_df = cluster_titles(
        spark.createDataFrame(build_daily_entries(1, titles), ENTRIES_SCHEMA)
    )
    assert dict(
        collect_sorted_tuples(clusters_df, "normalized_title", "clustered_title")
    ) == dict(zip(titles, [titles[0], titles[0], titles[2]]))


def test_titles_are_clustered_per_day_across_long_history(spark):
    titles_by_month = {
        1: ["bcdghjklmn"],
        5: ["bcdghjklmx"],
        9: ["bcdghjklmx", "bcdghjklmn"],
    }
    rows = [
        (month, rank, datetime(2024, month, 1, tzinfo=UTC), title)
        for month, titles in titles_by_month.items()
        for rank, title in enumerate(titles, 1)
    ]
    clusters_df = cluster_titles(spark.createDataFrame(rows, ENTRIES_SCHEMA))
    assert [
        leader[-1]
        for _, leader in collect_sorted_tuples(
            clusters_df, "chart_date", "clustered_title"
        )
    ] == list("nxxx")


def test_clustering_with_identity_form_is_sensitive_to_word_order(spark):
    entries_df = spark.createDataFrame(
        build_daily_entries(1, ["morning quiz", "quiz morning"]), ENTRIES_SCHEMA
    )
    assert collect_sorted_tuples(
        cluster_titles(entries_df, form=lambda title: title), "clustered_title"
    ) == [
        ("morning quiz",),
        ("quiz morning",),
    ]


def test_clusters_near_duplicates_without_materializing_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    variants = sorted(
        {
            misspell(rng, "bcdghjklmnoqruxyzbdhkmoruy", rng.choice((2, 2, 2, 3)))
            for _ in range(500)
        }
    )
    titles_by_day = {
        day: rng.sample(variants + generate_similar_texts(day, 20), len(variants))
        for day in (1, 2)
    }
    rows = [
        row
        for day, titles in titles_by_day.items()
        for row in build_daily_entries(day, titles)
    ]
    entries_df = spark.createDataFrame(rows, ENTRIES_SCHEMA)

    edge_counts = []
    original_follow_leaders = form_clusters.follow_leaders

    def follow_leaders_spy(edges_df):
        edge_counts.append(edges_df.count())
        return original_follow_leaders(edges_df)

    monkeypatch.setattr(form_clusters, "follow_leaders", follow_leaders_spy)
    with settings(spark, {"spark.castline.maxTextsPerTile": "200"}):
        clusters = collect_sorted_tuples(
            cluster_titles(entries_df),
            "chart_date",
            "normalized_title",
            "clustered_title",
        )

    for day, titles in titles_by_day.items():
        assert {
            title: leader for date, title, leader in clusters if date.day == day
        } == assign_cluster_leaders(titles)
    assert sum(edge_counts) < len(variants) ** 2 / 10


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        similar_pairs(create_texts_df(spark, ["a"]), 101)
