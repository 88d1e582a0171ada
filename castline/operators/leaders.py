"""Greedy leader assignment on a similarity graph.

Nodes are processed in order: an unassigned node becomes the leader of its later, unassigned
neighbours. The leaders form the lexicographically first maximal independent set, which can be
computed in parallel (Blelloch, Fineman and Shun 2012): a node is resolved as soon as all its earlier
neighbours are.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, struct, xxhash64

from castline.operators.components import connected_components
from castline.operators.sizing import SizedFrame, measure, task_edge_limit
from castline.operators.unions import union_all
from castline.scratch import materialize


def _assign_leaders_in_scope(edges: pa.Table) -> pa.Table:
    """Process one scope's remaining edges in order and return those that assign a node to a leader."""
    sort_keys = edges.select(["seen"]).flatten()
    edges = edges.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
    assignments: dict[str, int] = {}
    for index, (earlier, later) in enumerate(
        zip(edges["earlier"].to_pylist(), edges["later"].to_pylist())
    ):
        if earlier not in assignments:
            assignments.setdefault(later, index)
    return edges.take(pa.array(assignments.values(), pa.int64()))


def walk_scopes(edges: DataFrame) -> DataFrame:
    """Assign leaders like ``follow_leaders``, in a single pass. Each scope must be within the per-task edge limit."""
    return edges.groupBy("scope").applyInArrow(_assign_leaders_in_scope, edges.schema)


def _scope_by_component(edges: SizedFrame) -> DataFrame:
    """Narrow each edge's scope to its connected component, since assignments never cross components."""

    def node_id(endpoint_col: str) -> Column:
        return xxhash64("scope", endpoint_col)

    components = measure(
        connected_components(edges.frame.select(node_id("earlier"), node_id("later")))
    )
    labelled_edges = edges.frame.withColumn("node", node_id("earlier")).join(
        components.for_join(), "node", "left"
    )
    return labelled_edges.select(
        struct("scope", "component").alias("scope"), "seen", "earlier", "later"
    )


def _max_scope_edge_count(edges: SizedFrame) -> int:
    return edges.frame.groupBy("scope").count().agg(F.max("count")).first()[0]


def _select_endpoints_as_earlier(edges: DataFrame, *endpoint_cols: str) -> DataFrame:
    return edges.select(
        "scope", explode(array(*endpoint_cols)).alias("earlier")
    ).distinct()


def follow_leaders(edges: DataFrame) -> DataFrame:
    """Return the edges that assign a node to a leader. Nodes with no incoming edge in the result are leaders.

    ``edges`` has one row per pair of similar nodes: scope, earlier, later, and ``seen``, a flat struct
    holding the sort key of ``earlier`` within its scope.

    Iterative joins resolve nodes until each connected component's unresolved edges fit the per-task limit.
    Each component is then finished in a single pass, which avoids one iteration per edge on long chains.
    """
    edge_limit = task_edge_limit(edges.sparkSession)
    unresolved = measure(
        _scope_by_component(measure(edges.select("scope", "seen", "earlier", "later")))
    )
    resolved_dfs = []
    while (
        unresolved.rows > edge_limit and _max_scope_edge_count(unresolved) > edge_limit
    ):
        df = unresolved.frame
        leader_edges = materialize(
            df.join(
                _select_endpoints_as_earlier(df, "later"),
                ["scope", "earlier"],
                "left_anti",
            )
        )
        resolved_dfs.append(leader_edges)
        resolved_nodes = _select_endpoints_as_earlier(leader_edges, "earlier", "later")
        unresolved = measure(df.join(resolved_nodes, ["scope", "earlier"], "left_anti"))

    candidates = union_all([walk_scopes(unresolved.frame), *resolved_dfs])
    earliest_leader = F.min(struct("seen", "earlier")).alias("leader")
    return (
        candidates.groupBy("scope.scope", "later")
        .agg(earliest_leader)
        .select("scope", "leader.*", "later")
    )
