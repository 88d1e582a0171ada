"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

import itertools
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from castline.operators.sizing import SizedFrame, measure
from castline.scratch import materialize, new_scratch_path
from castline.sources.tables import overwrite_table

# Checkpoints inherit Spark's size estimate, which each iteration's joins cube. After a dozen iterations it has
# millions of digits and query planning dominates the runtime. Writing to Parquet resets it to the actual size.
_ITERATIONS_PER_FILE = 3


def _relabel(df: DataFrame, column: str, parents: SizedFrame) -> DataFrame:
    mapping = parents.for_join(parents.frame.toDF(column, "_parent"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("_parent", column))
        .drop("_parent")
    )


def _to_undirected_edges(edges: DataFrame) -> SizedFrame:
    canonical = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return measure(canonical.distinct())


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return node and component for every node connected to another node in a two-column edge list.

    Each component is labelled with one of its nodes. Every iteration uses a new hash salt and merges each
    node into the neighbour with the smallest hash. This shrinks any graph by a constant fraction, so the
    iteration count is logarithmic even for a long chain. High-degree nodes are aggregated map-side.
    """
    edges = _to_undirected_edges(edge_list.toDF("a", "b"))
    labels = edges.frame.toDF("node", "component")
    for salt in itertools.count():
        if edges.rows == 0:
            return labels
        min_endpoint = least(
            *(
                struct(xxhash64(side, lit(salt)), col(side).alias("node"))
                for side in "ab"
            )
        )
        parents = measure(
            edges.frame.select(
                explode(array("a", "b")).alias("node"), min_endpoint.alias("choice")
            )
            .groupBy("node")
            .agg(F.min("choice")["node"].alias("component"))
        )
        if salt == 0:
            labels = parents.frame
        else:
            labels = materialize(
                _relabel(labels, "component", parents).select("node", "component")
            )
        edges = _to_undirected_edges(
            _relabel(_relabel(edges.frame, "a", parents), "b", parents)
        )
        if edges.rows and (salt + 1) % _ITERATIONS_PER_FILE == 0:
            edges = replace(
                edges,
                frame=overwrite_table(
                    edges.frame, new_scratch_path(edge_list.sparkSession, "edges")
                ),
            )
