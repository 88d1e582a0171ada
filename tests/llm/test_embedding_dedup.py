import numpy as np
import pytest
from pyspark.sql.functions import lit

from castline.llm import embedding_dedup
from castline.llm.embedding_dedup import GridSettings, deduplicate_embeddings
from tests.llm.support import find_connected_components
from tests.support import (
    LARGE_INPUT_CONF,
    collect_rows,
    settings,
    collect_sorted_tuples,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(embeddings, labels, min_cosine):
    normalized = embeddings.astype(float) / np.linalg.norm(
        embeddings.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(embeddings), dtype=bool)
    )
    component_ids = find_connected_components(
        range(len(embeddings)), zip(*np.nonzero(adjacency))
    )
    return [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            vec_id == component_ids[vec_id],
        )
        for vec_id in range(len(embeddings))
    ]


def result(spark, embeddings, labels, options):
    rows = list(zip(range(len(embeddings)), embeddings.tolist(), labels.tolist()))
    return sorted(
        collect_sorted_tuples(
            deduplicate_embeddings(spark.createDataFrame(rows, VECTORS_SCHEMA), options)
        )
    )


@pytest.mark.parametrize(
    "options, session",
    [(GridSettings(), {}), (GridSettings(0.9, 3, 50), LARGE_INPUT_CONF)],
)
def test_edges_and_components_match_brute_force(spark, options, session):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(1500, 7)) * rng.lognormal(size=(1500, 1))
    embeddings[:250] = embeddings[0] + rng.normal(scale=0.05, size=(250, 7))
    embeddings[250:500] = embeddings[250]
    embeddings = rng.permutation(embeddings).astype(np.float32)
    labels = rng.choice([0, 0, 0, 1, 2], 1500)
    with settings(spark, session):
        assert result(spark, embeddings, labels, options) == brute_force(
            embeddings, labels, options.min_cosine
        )


def test_prunes_distant_blocks_and_merges_cross_block_chain_into_one_component(
    spark, monkeypatch
):
    angles = np.random.default_rng(2).permutation(np.linspace(0, 5, 800))
    embeddings = np.column_stack(
        [np.cos(angles), np.sin(angles), np.zeros(800)]
    ).astype(np.float32)
    original_join = embedding_dedup._join_blocks
    block_pair_counts = []

    def spy_join_blocks(sorted_vectors, block_pairs_df, *args):
        block_pair_counts.append(block_pairs_df.count())
        return original_join(sorted_vectors, block_pairs_df, *args)

    monkeypatch.setattr(embedding_dedup, "_join_blocks", spy_join_blocks)
    labels = np.zeros(800, int)
    assert result(spark, embeddings, labels, GridSettings(0.999, 2, 20)) == brute_force(
        embeddings, labels, 0.999
    )
    assert block_pair_counts[0] < 40 * 41 / 2 / 3


def test_handles_invalid_vectors_null_labels_duplicate_rows_column_collisions_and_empty_input(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [3e38, 3e38], 0),
        (3, [1.0, 1.0], 1),
        (None, [1.0, 1.0], 0),
    ]
    rows += [
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], None),
        *((10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)),
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["id", "vector", "kept"], lit("x"))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [3, 4, 5, *range(10, 24)]]
    assert sorted(collect_sorted_tuples(deduplicate_embeddings(vectors_df))) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *singletons,
    ]
    unlabelled_df = deduplicate_embeddings(vectors_df, label=None).filter("n_links > 0")
    assert collect_sorted_tuples(unlabelled_df) == [
        (vec_id, 4, 1, vec_id == 1) for vec_id in range(1, 6)
    ]
    assert collect_sorted_tuples(
        deduplicate_embeddings(vectors_df.filter("vec_id = 10"))
    ) == [(10, 0, 10, True)]
    assert collect_rows(deduplicate_embeddings(vectors_df.limit(0))) == []
