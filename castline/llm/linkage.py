"""Group linked near-duplicates into connected components labelled by their smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode

from castline.operators.components import connected_components
from castline.operators.sizing import SizedFrame, measure
from castline.scratch import materialize


def apply_mapping(
    df: DataFrame, column: str, mapping: SizedFrame, output_column: str | None = None
) -> DataFrame:
    """Look up ``column`` in a two-column mapping, falling back to the original value if there is no match."""
    joined = df.join(mapping.for_join().toDF(column, "translated"), column, "left")
    return joined.withColumn(
        output_column or column, coalesce("translated", column)
    ).drop("translated")


def smallest_reachable(edges: DataFrame, hubs: SizedFrame) -> SizedFrame:
    """Map each vertex of a two-column edge list to the smallest id in its connected component.

    ``hubs`` maps some ids to an id in the same component. Contracting these first shrinks dense groups, leaving little
    work for the iterative connected components search.
    """
    edges = edges.toDF("a", "b")
    hub_edges = apply_mapping(apply_mapping(edges, "a", hubs), "b", hubs).select(
        "a", "b"
    )
    components = measure(connected_components(hub_edges))
    vertices = edges.select(explode(array("a", "b")).alias("id")).distinct()
    grouped = materialize(
        apply_mapping(apply_mapping(vertices, "id", hubs, "group"), "group", components)
    )
    min_ids = measure(grouped.groupBy("group").agg(F.min("id").alias("smallest")))
    return measure(apply_mapping(grouped, "group", min_ids).select("id", "group"))
