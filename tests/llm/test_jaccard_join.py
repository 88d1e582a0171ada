import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from castline.llm.jaccard_join import (
    JoinSettings,
    PrefixIndex,
    build_index,
    drop_near_duplicates,
)
from tests.llm.support import TEXTS_SCHEMA, create_texts_df, find_connected_components
from tests.support import (
    LARGE_INPUT_CONF,
    collect_rows,
    settings,
    collect_sorted_tuples,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_jaccard_pairs(texts, width=5, threshold_pct=75):
    shingle_sets = [shingles(text, width) for text in texts]
    return {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    }


def generate_near_duplicates(seed):
    """Generate texts by mutating earlier ones, producing near-duplicate chains and many pairs near any threshold."""
    rng = random.Random(seed)
    shared_passage = [f"p{i}" for i in range(25)]
    texts = [
        [f"w{rng.randrange(60)}" for _ in range(rng.randint(1, 50))]
        + shared_passage * (i % 2)
        for i in range(16)
    ]
    for _ in range(280):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 3)] = [
                f"W{rng.randrange(60)}" for _ in range(rng.randint(0, 3))
            ]
        texts.append(words)
    edge_cases = [None, None, "", "", " ", "É", "é", "a\xa0b"]
    return [
        rng.choice([" ", " ", "\n\x0b"]).join(words) for words in texts
    ] + edge_cases


@pytest.mark.parametrize(
    "options, session",
    [
        (JoinSettings(), {}),
        (JoinSettings(documents_per_task=5), LARGE_INPUT_CONF),
        (JoinSettings(width=1, percent=90, max_matches=3), {}),
        (JoinSettings(width=2, percent=40, documents_per_task=40), {}),
    ],
)
def test_edges_and_components_match_brute_force(spark, options, session):
    texts = generate_near_duplicates(options.documents_per_task + options.width)
    expected_edges = brute_force_jaccard_pairs(texts, options.width, options.percent)
    component_ids = find_connected_components(range(len(texts)), expected_edges)
    first_occurrence_ids = {texts.index(text) for text in texts}
    with settings(spark, session):
        index = build_index(create_texts_df(spark, texts), options)
        assert sorted(
            collect_sorted_tuples(index.groups(), "id", "n_shingles", "component_id")
        ) == [
            (doc_id, len(shingles(text, options.width)), component_ids[doc_id])
            for doc_id, text in enumerate(texts)
        ]
        actual_edges = sorted(
            (*sorted(pair), jaccard)
            for *pair, jaccard in collect_sorted_tuples(index.links())
        )
    assert actual_edges == [
        (*pair, jaccard)
        for pair, jaccard in expected_edges.items()
        if first_occurrence_ids.issuperset(pair)
    ]
    assert index.profiles.frame.select("matches").distinct().count() > 1


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(200_000)]
    other_words = [f"v{i}" for i in range(100_000)]
    texts = [
        "a b c d e f g",
        "A b c d e f g h",
        "q r s t u v",
        "q r s t u v w",
        "one two",
        "ONE  two",
        "one",
    ]
    texts += map(" ".join, [words, words[9:], words[:100_000] + other_words])
    deduplicated_df = drop_near_duplicates(create_texts_df(spark, texts))
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (0,),
        (2,),
        (3,),
        (4,),
        (6,),
        (7,),
        (9,),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(120)]
    edit_positions = [rng.randrange(120) for _ in range(1500)]
    texts = [
        " ".join([*words[:position], f"own{i}", *words[position + 1 :]])
        for i, position in enumerate(edit_positions)
    ]
    original_verify = PrefixIndex._verified
    candidate_counts = []

    def spy_verify(index, candidates_df):
        candidate_counts.append(
            candidates_df.select("id", "other_id").distinct().count()
        )
        return original_verify(index, candidates_df)

    monkeypatch.setattr(PrefixIndex, "_verified", spy_verify)
    assert collect_sorted_tuples(
        build_index(create_texts_df(spark, texts))
        .groups()
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(candidate_counts) < 10 * len(texts)


def test_near_duplicates_with_multiple_pivots_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    words = [f"w{i}" for i in range(200)]
    variants = [words[start : start + 120] for start in range(0, 60, 6)]
    texts = [" ".join([*variants[i % len(variants)], f"own{i}"]) for i in range(1000)]
    original_verify = PrefixIndex._verified
    candidate_counts = []

    def spy_verify(index, candidates_df):
        candidate_counts.append(
            candidates_df.select("id", "other_id").distinct().count()
        )
        return original_verify(index, candidates_df)

    monkeypatch.setattr(PrefixIndex, "_verified", spy_verify)
    assert collect_sorted_tuples(
        build_index(create_texts_df(spark, texts))
        .groups()
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(candidate_counts) < 20 * len(texts)


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "a b"),
        (None, "a b"),
        (4, "c"),
        (4, "d"),
        (5, None),
    ]
    docs_df = spark.createDataFrame(rows, TEXTS_SCHEMA).select(
        lit("x").alias("id"), "*", lit(0).alias("component_id")
    )
    assert collect_sorted_tuples(
        build_index(docs_df).groups(), "id", "n_shingles", "component_id"
    ) == [
        (2, 1, 2),
        (3, 1, 2),
        (4, 1, 4),
        (5, 0, 5),
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(docs_df.filter("NOT doc_id <=> 3").distinct())
    relabelled_df = (
        docs_df.withColumn("id", lit("y")).union(docs_df).filter("doc_id = 2")
    )
    assert collect_sorted_tuples(drop_near_duplicates(relabelled_df)) == [
        ("x", 2, "a b", 0)
    ]
    assert collect_rows(build_index(docs_df.limit(0)).groups()) == []
