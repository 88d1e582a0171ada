"""Tests for the generic operators used by the jobs: graphs, ordered groups, size estimation and checkpoints."""

import random
from itertools import accumulate, groupby, pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, collect_list, sort_array

from castline.concurrency import run_concurrently
from castline.operators.components import connected_components
from castline.operators.leaders import follow_leaders
from castline.operators.ordered import (
    find_consecutive_runs,
    in_order,
    sum_before,
    top_n_per_group,
)
from castline.operators.sizing import measure
from castline.scratch import new_scratch_path, get_checkpoint_dir
from tests.support import LARGE_INPUT_CONF, settings, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Yield (key, place, value) rows skewed toward one hot key, as a sorted list and as a DataFrame."""
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z"]), position, rng.randrange(3))
        for position in range(600)
    ]
    with settings(spark, LARGE_INPUT_CONF | {"spark.sql.shuffle.partitions": "7"}):
        yield sorted(rows), spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, place int, value int"
        )


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


def test_running_totals_span_partitions_of_skewed_group(skewed):
    rows, df = skewed
    ordered = in_order(df, ["key"], ["place"])
    totals_df = ordered.with_running(before=sum_before(col("value"))).rows
    expected = [
        (*row, prefix_sum)
        for group in group_by_key(rows)
        for row, prefix_sum in zip(group, accumulate([0] + [r[2] for r in group]))
    ]
    assert (
        sorted(collect_sorted_tuples(totals_df, "key", "place", "value", "before"))
        == expected
    )
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                ordered.sliced.groupBy("_slice").count()
            )
        )
        < len(rows) / 4
    )


def test_consecutive_runs_span_partitions_of_skewed_group(skewed):
    rows, df = skewed
    runs_df = find_consecutive_runs(df, ["key"], ["place"], "value")
    expected = [
        (group[0][0], run_no, value, len(list(run)))
        for group in group_by_key(rows)
        for run_no, (value, run) in enumerate(groupby(row[2] for row in group), 1)
    ]
    assert (
        sorted(collect_sorted_tuples(runs_df, "key", "run_no", "value", "run_length"))
        == expected
    )


def test_two_pass_top_n_above_window_group_limit_threshold(spark, skewed):
    rows, df = skewed
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        top_df = top_n_per_group(df, ["key"], ["place"], 5)
    assert sorted(collect_sorted_tuples(top_df)) == [
        (*row, n) for group in group_by_key(rows) for n, row in enumerate(group[:5], 1)
    ]


@pytest.mark.parametrize("edges_per_task", ["10", "1000"])
def test_leader_clustering_matches_sequential_algorithm(spark, edges_per_task):
    rng = random.Random(2)
    edges = sorted({tuple(sorted(rng.sample(range(80), 2))) for _ in range(150)})
    expected = {}
    for earlier, later in edges:
        if earlier not in expected:
            expected.setdefault(later, earlier)
    schema = "scope int, seen struct<place int>, earlier int, later int"
    edges_df = spark.createDataFrame(
        [(0, (earlier,), earlier, later) for earlier, later in edges], schema
    )
    with settings(spark, {"spark.castline.maxEdgesPerTask": edges_per_task}):
        assert sorted(
            collect_sorted_tuples(follow_leaders(edges_df), "later", "earlier")
        ) == sorted(expected.items())


def test_connected_components_of_long_chain_and_star(spark):
    chain = [f"chain{n}" for n in range(200)]
    star = [f"star{n}" for n in range(50)]
    edges = [*pairwise(chain), *((node, star[0]) for node in star), ("alone", "alone")]
    labels_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_tuples(components_df, "nodes") == [
        (sorted(chain),),
        (sorted(star),),
    ]


def test_plan_size_estimate_stays_bounded_across_connected_components_iterations(spark):
    components_df = connected_components(
        spark.range(60, numPartitions=1).selectExpr("id", "id + 1")
    )
    assert components_df.select("component").distinct().count() == 1
    assert (
        int(
            str(
                components_df._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        < 10**200
    )


def test_broadcasts_only_when_measured_size_is_within_limit(spark):
    measured = measure(
        spark.range(100).selectExpr("id", "struct(repeat('x', 1000)) AS payload")
    )
    assert measured.rows == 100
    assert 100_000 < measured.size_bytes < 110_000
    for limit, expected_join in (
        ("200000", "BroadcastHashJoin"),
        ("50000", "SortMergeJoin"),
    ):
        with settings(
            spark, LARGE_INPUT_CONF | {"spark.castline.maxBroadcastBytes": limit}
        ):
            assert (
                expected_join
                in spark.range(1000)
                .join(measured.for_join(), "id")
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: conf.get("spark.checkpoint.dir")
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}
    )
    paths = {new_scratch_path(session, "part") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs://shared/checkpoints/part-") for path in paths)


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
