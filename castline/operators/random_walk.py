"""Compute the stationary distribution of a random walk (PageRank) for many independent graphs at once.

Teleports and dangling nodes both lead to a uniformly chosen node, so the distribution is proportional
to the solution of ``visits = 1 + damping * inflow(visits)``. This form needs no global sum during
iteration; scores are normalized to sum to 1 per graph at the end.
"""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
)

from castline.operators.sizing import measure, task_count
from castline.scratch import materialize
from castline.validation import require_between

_STEPS_PER_CHECKPOINT = 6
_TRANSITIONS_PER_TASK = 4_000_000
# Residuals that decay at least this slowly, relative to the decay from damping alone, indicate rank sinks.
_SLOW_DECAY_THRESHOLD = 0.7


def _run_power_iterations(
    visits: DataFrame, transitions: DataFrame, num_partitions: int
) -> tuple[DataFrame, float]:
    """Run a batch of power iterations and return the visits and the last iteration's maximum relative change."""
    inflow = expr("1 + sum(visits * chance) AS visits")
    previous_visits = expr("max(visits) FILTER (WHERE chance = 0) AS before")
    for _ in range(_STEPS_PER_CHECKPOINT):
        contribs = transitions.join(
            visits.select("id", "visits")
            .repartition(num_partitions, "id")
            .hint("shuffle_hash"),
            "id",
        )
        visits = (
            contribs.groupBy("target_id")
            .agg(inflow, previous_visits)
            .withColumnRenamed("target_id", "id")
        )
    observation = Observation()
    visits = materialize(
        visits.observe(
            observation, expr("max(abs(visits - before) / visits) AS change")
        )
    )
    return visits.drop("before"), observation.get["change"] or 0


def _extrapolate(previous: DataFrame, current: DataFrame, decay: float) -> DataFrame:
    """Cancel the error component that decayed by a factor of exactly ``decay`` (Haveliwala et al. 2003)."""
    combined = current.union(previous.withColumn("visits", -decay * col("visits")))
    return combined.groupBy("id").agg(
        greatest(F.sum("visits") / (1 - decay), lit(1.0)).alias("visits")
    )


def _iterate_until_converged(
    transitions: DataFrame, num_partitions: int, damping: float, tolerance: float
) -> DataFrame:
    """Iterate until the visits converge.

    ``transitions`` must be partitioned by id into ``num_partitions``, so that only partial sums are shuffled.
    """
    visits = transitions.filter("id = target_id").select(
        "id", lit(1 / (1 - damping)).alias("visits")
    )
    decay = damping**_STEPS_PER_CHECKPOINT
    cumulative_decay = 1.0
    previous_residual = math.inf
    while True:
        next_visits, residual = _run_power_iterations(
            visits, transitions, num_partitions
        )
        if residual <= tolerance:
            return next_visits
        cumulative_decay *= decay
        # Extrapolation can amplify other errors by 2 / (1 - decay), so wait until they would still end up halved.
        if (
            4 * cumulative_decay < 1 - decay
            and residual > _SLOW_DECAY_THRESHOLD * decay * previous_residual
        ):
            next_visits = _extrapolate(visits, next_visits, decay)
            cumulative_decay = 1.0
        visits, previous_residual = next_visits, residual


def compute_stationary_distribution(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return graph, node and score, where score is the node's stationary probability within its graph.

    ``edges`` has columns graph, node, target and ``votes`` (the edge weight). Every node must have one self-loop
    with 0 votes. Iteration stops when no score's relative change in one step exceeds ``tolerance``.
    """
    require_between("damping", damping, 0.01, 0.99)
    require_between("tolerance", tolerance, 1e-12, 0.1)
    out_degrees = edges.groupBy("graph", "node").agg(
        F.sum("votes").alias("cast"), count("*").alias("edges")
    )
    # The generated ids are checkpointed with the nodes to keep them stable across task retries.
    nodes = measure(out_degrees.withColumn("id", monotonically_increasing_id()))
    transitions = measure(
        edges.join(nodes.for_join(), ["graph", "node"])
        .join(
            nodes.for_join(
                nodes.frame.selectExpr("graph", "node AS target", "id AS target_id")
            ),
            ["graph", "target"],
        )
        .select(
            "id",
            "target_id",
            (damping * col("votes") / greatest("cast", lit(1))).alias("chance"),
        )
    )
    # Each task emits one partial sum per target, so fewer, larger partitions minimize the shuffle.
    num_partitions = task_count(
        edges.sparkSession, transitions.rows, _TRANSITIONS_PER_TASK
    )
    cached_transitions = transitions.frame.repartition(num_partitions, "id").persist()
    try:
        # Spark only knows a cached DataFrame's partitioning once the cache is materialized.
        cached_transitions.count()
        visits = _iterate_until_converged(
            cached_transitions, num_partitions, damping, tolerance
        )
    finally:
        cached_transitions.unpersist()
    visits = materialize(
        visits.join(nodes.for_join(), "id").select("graph", "node", "visits")
    )
    totals = nodes.for_join(visits.groupBy("graph").agg(F.sum("visits").alias("total")))
    return visits.join(totals, "graph").selectExpr(
        "graph", "node", "visits / total AS score"
    )
