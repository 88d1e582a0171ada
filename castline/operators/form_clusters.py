"""Greedy leader clustering of title forms, run for many scopes at once.

The input is ``nodes``: one row per scope and form. Its ``seen`` struct orders the forms within a scope,
and ends with the normalized_title of the form's first occurrence. The output is leader assignments: scope,
form and leader (the title of the earliest similar leader). A form with no assignment is itself a leader.

Forms repeat across scopes, so one similarity search serves many scopes. That search would enumerate every pair
in a dense group of near-duplicates. Such groups are detected by sampling random pairs and processed in stages,
comparing their members with the leader rather than with each other. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from castline.functions.similarity import similarity
from castline.operators.leaders import follow_leaders, walk_scopes
from castline.operators.ordered import top_n_per_group
from castline.operators.similarity_join import (
    get_distinct_texts,
    pairs_within,
    find_similar_matches,
)
from castline.operators.sizing import SizedFrame, measure, task_edge_limit, tile_limit
from castline.operators.unions import union_all
from castline.scratch import materialize
from castline.validation import require_between

NODE_KEY = ["scope", "form"]

# Same contract as ``pairs_unless_crowded``, but may also return similar pairs of other texts.
PairFinder = Callable[[SizedFrame, SizedFrame, float], SizedFrame | None]

# Typical data has fewer similar pairs than titles. Above this many pairs per form, it is treated as dense.
_PAIRS_PER_FORM = 20


def build_form_nodes(titles: DataFrame) -> SizedFrame:
    """Aggregate rows of scope, form, normalized_title and a ``seen`` struct into nodes with a title_count."""
    first_seen = F.min(struct("seen.*", "normalized_title")).alias("seen")
    return measure(
        titles.groupBy("form", "scope").agg(first_seen, count("*").alias("title_count"))
    )


def _select_pair_side(nodes: DataFrame, side: str) -> DataFrame:
    return nodes.selectExpr("scope", f"form AS text_{side}", f"seen AS seen_{side}")


def match_nodes_to_leaders(
    leaders: SizedFrame, nodes: SizedFrame, threshold: float
) -> DataFrame:
    """Assign later ``nodes`` to their earliest match among the existing ``leaders`` in the same scope."""
    return (
        find_similar_matches(
            leaders.frame.select("form"), nodes.frame.select("form"), threshold
        )
        .join(_select_pair_side(leaders.for_join(), "a"), "text_a")
        .join(
            _select_pair_side(nodes.for_join(), "b"), ["scope", "text_b"], "left_semi"
        )
        .groupBy(col("text_b").alias("form"), "scope")
        .agg(F.min("seen_a")["normalized_title"].alias("leader"))
    )


def _sample_dense_forms(forms: SizedFrame, threshold: float) -> DataFrame | None:
    """Return a sample of forms from dense groups, or None if there are few enough similar pairs to enumerate.

    The n forms are hashed into buckets of about three, and two forms per bucket are compared. This samples
    about n / 4 random pairs, so each similar pair in the sample represents about 2n pairs overall.
    """
    max_pairs = _PAIRS_PER_FORM * max(forms.rows, tile_limit(forms.frame.sparkSession))
    if forms.rows**2 / 2 <= max_pairs:
        return None
    text_hash = xxhash64("text")
    dense_forms = (
        forms.frame.groupBy(pmod(text_hash, forms.rows // 3))
        .agg(min_by("text", text_hash).alias("a"), max_by("text", text_hash).alias("b"))
        .filter("a != b")
        .withColumn("similarity", similarity(col("a"), col("b")))
        .filter(col("similarity") >= threshold)
        .select(explode(array("a", "b")).alias("form"))
    )
    min_dense_count = max_pairs // forms.rows + 1
    return (
        dense_forms
        if len(dense_forms.take(min_dense_count)) == min_dense_count
        else None
    )


def pairs_unless_crowded(
    forms: SizedFrame,
    by_period: SizedFrame,
    threshold: float,
    search: Callable[[SizedFrame, float], DataFrame] = pairs_within,
) -> SizedFrame | None:
    """Return similar text pairs within each period, or None if dense groups in ``forms`` would produce too many."""
    require_between("threshold", threshold, 0, 100)
    return (
        measure(search(by_period, threshold))
        if _sample_dense_forms(forms, threshold) is None
        else None
    )


def _assign_leaders_from_pairs(
    nodes: SizedFrame,
    pairs: DataFrame,
    thresholds: Sequence[float],
    assign_leaders: Callable[[DataFrame], DataFrame],
    broadcast_pairs: bool = False,
) -> DataFrame:
    pairs, nodes_a = (
        (broadcast(pairs), nodes.frame)
        if broadcast_pairs
        else (pairs, nodes.for_join())
    )
    edges = (
        pairs.join(_select_pair_side(nodes_a, "a"), "text_a")
        .join(_select_pair_side(nodes.for_join(), "b"), ["scope", "text_b"])
        .withColumn("threshold", explode(lit(list(thresholds))))
        .filter("similarity >= threshold")
        .selectExpr(
            "struct(threshold, scope) AS scope",
            "least(seen_a, seen_b) AS seen",
            "if(seen_a < seen_b, text_a, text_b) AS earlier",
            "if(seen_a < seen_b, text_b, text_a) AS later",
        )
    )
    return assign_leaders(edges).selectExpr(
        "scope.*", "later AS form", "seen.normalized_title AS leader"
    )


def _split_nodes_at_cutoff(
    nodes: SizedFrame, dense_forms: SizedFrame, reach: int
) -> tuple[SizedFrame, SizedFrame]:
    """Split each scope's nodes into head and tail, ending the head at the last of its first ``reach`` dense forms."""
    first_dense = top_n_per_group(
        nodes.frame.join(dense_forms.for_join(), "form"), ["scope"], ["seen"], reach
    )
    cutoffs = measure(first_dense.groupBy("scope").agg(F.max("seen").alias("cut")))
    with_cutoff = nodes.frame.join(cutoffs.for_join(), "scope", "left")
    head, tail = (
        measure(with_cutoff.filter(predicate).drop("cut"))
        for predicate in ("cut IS NULL OR seen <= cut", "seen > cut")
    )
    return head, tail


def find_leader_assignments(
    nodes: SizedFrame, threshold: float, reach: int = 1
) -> DataFrame:
    """Cluster forms in order: each unassigned form becomes the leader of all later, similar, unassigned forms.

    With dense groups, each scope is first resolved up to its first ``reach`` sampled forms. The resulting leaders
    cover most of their groups, and the remaining nodes are processed recursively with a larger ``reach``.
    """

    def assign_from_all_pairs(node_subset: SizedFrame, forms: SizedFrame) -> DataFrame:
        return _assign_leaders_from_pairs(
            node_subset, pairs_within(forms, threshold), [threshold], follow_leaders
        ).drop("threshold")

    require_between("threshold", threshold, 0, 100)
    forms = get_distinct_texts(nodes.frame.select("form"))
    dense_forms = _sample_dense_forms(forms, threshold)
    if dense_forms is None:
        return assign_from_all_pairs(nodes, forms)
    head, tail = _split_nodes_at_cutoff(nodes, measure(dense_forms), reach)
    head_matches = materialize(
        assign_from_all_pairs(head, get_distinct_texts(head.frame.select("form")))
    )
    tail_matches = materialize(
        match_nodes_to_leaders(
            measure(head.frame.join(head_matches, NODE_KEY, "left_anti")),
            tail,
            threshold,
        )
    )
    remaining_matches = find_leader_assignments(
        measure(tail.frame.join(tail_matches, NODE_KEY, "left_anti")),
        threshold,
        4 * reach,
    )
    return union_all([head_matches, tail_matches, remaining_matches])


def assign_leaders_by_threshold(
    nodes: SizedFrame, pairs: SizedFrame | None, thresholds: Sequence[float]
) -> DataFrame:
    """Return leader assignments per ``threshold``, given the result of ``pairs_unless_crowded`` for the lowest one."""
    for threshold in thresholds:
        require_between("threshold", threshold, 0, 100)
    if pairs is not None:
        # The pair count is an upper bound on the number of edges in any scope.
        fits_in_task = pairs.rows <= task_edge_limit(nodes.frame.sparkSession)
        # If both sides are small enough to broadcast, broadcast the smaller one.
        broadcast_pairs = nodes.is_small and pairs.size_bytes < nodes.size_bytes
        return _assign_leaders_from_pairs(
            nodes,
            pairs.frame,
            thresholds,
            walk_scopes if fits_in_task else follow_leaders,
            broadcast_pairs,
        )
    assignments = (
        find_leader_assignments(nodes, threshold).withColumn(
            "threshold", lit(threshold)
        )
        for threshold in thresholds
    )
    return union_all(assignments)
