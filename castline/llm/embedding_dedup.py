"""Find near-duplicate embeddings with an exact epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel 2001).

Unit vectors with cosine similarity of at least t are at most epsilon = sqrt(2 - 2t) apart, and orthogonal projection
never increases that distance. Vectors are sorted by cell in a grid of width epsilon over the leading principal axes.
Two intervals of this sequence are joined by recursive splitting, pruning pairs whose bounding boxes are more than
epsilon apart. Spark runs the recursion from whole labels down to blocks, and a task continues it within a block pair.

Exact duplicates are collapsed first, and tasks emit neighbor counts and a spanning forest instead of every pair in a
dense cluster. Bounding boxes cannot prune isotropic data, in which case all blocks with that label are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from castline.llm.batches import add_columns
from castline.llm.linkage import smallest_reachable, apply_mapping
from castline.llm.vectors import (
    as_matrix,
    is_valid_with_dimension,
    normalize_rows,
    most_common_dimension,
)
from castline.operators.ordered import number_rows
from castline.operators.sizing import measure
from castline.scratch import materialize
from castline.sources.tables import empty_dataframe
from castline.validation import require_between, require_positive_int

_FAN_OUT = 8
_LEAF_ROWS = 128
_LINKS_SCHEMA = "id bigint, links bigint, root bigint"


@dataclass(frozen=True)
class GridSettings:
    """Grid join settings. ``axes`` (number of principal axes) and ``rows_per_block`` affect only performance."""

    min_cosine: float = 0.93
    axes: int = 8
    rows_per_block: int = 2048

    def __post_init__(self):
        require_between("min_cosine", self.min_cosine, -1, 1)
        require_positive_int("axes", self.axes)
        require_positive_int("rows_per_block", self.rows_per_block)

    @property
    def epsilon(self) -> float:
        """Euclidean distance threshold, with a tolerance so that rounding errors never prune a true match."""
        return math.sqrt(2 - 2 * self.min_cosine) + 1e-7


def _principal_axes(rows: DataFrame, dimension: int, count: int) -> np.ndarray:
    """Return the top principal axes of the normalized vectors as columns. Only one moment matrix is collected."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dimension + 1, dimension + 1))
        for batch in batches:
            augmented = np.pad(
                normalize_rows(as_matrix(batch["vector"], dimension)),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            moments += augmented.T @ augmented
        yield pa.record_batch({"line": np.arange(dimension + 1), "sums": list(moments)})

    def sum_moments(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "line": group["line"][:1],
                "sums": [as_matrix(group["sums"], dimension + 1).sum(axis=0)],
            }
        )

    schema = "line bigint, sums array<double>"
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    partial_moments = (
        rows.select("vector").coalesce(parallelism).mapInArrow(compute_moments, schema)
    )
    summed = partial_moments.groupBy("line").applyInArrow(sum_moments, schema).toArrow()
    moments = as_matrix(summed.sort_by("line")["sums"], dimension + 1)
    scatter = (
        moments[:-1, :-1]
        - np.outer(moments[-1, :-1], moments[-1, :-1]) / moments[-1, -1]
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :count].copy()


def _assign_grid_blocks(
    rows: DataFrame, axes: np.ndarray, settings: GridSettings
) -> DataFrame:
    """Add ``point`` (projection onto the axes), ``place`` (row number in grid order per label) and ``block``."""

    def project(vectors: pa.Array) -> list[pa.Array]:
        points = normalize_rows(as_matrix(vectors, len(axes))) @ axes
        return [
            pa.ListArray.from_arrays(
                np.arange(0, points.size + 1, points.shape[1]), points.ravel()
            )
        ]

    projected = add_columns(
        rows, [col("vector")], "point array<double>", lambda: project
    )
    with_cells = projected.withColumn(
        "cell", transform("point", lambda value: floor(value / settings.epsilon))
    )
    ordered = number_rows(
        with_cells, ["label"], ["cell", "point", "id"], "place", start=0
    ).drop("cell")
    return materialize(
        ordered.withColumn("block", floor(col("place") / settings.rows_per_block))
    )


def _find_candidate_block_pairs(
    ordered: DataFrame, axes: int, epsilon: float
) -> DataFrame:
    """Return (label, left, right) for block pairs that may contain a match, pruning top-down within each label."""
    low, high = ([col(name)[axis] for axis in range(axes)] for name in ("low", "high"))
    bbox_aggs = array(*map(F.min, low)).alias("low"), array(*map(F.max, high)).alias(
        "high"
    )
    points = ordered.select(
        "label", "block", col("point").alias("low"), col("point").alias("high")
    )
    blocks = materialize(points.groupBy("label", "block").agg(*bbox_aggs))

    def axis_gap(axis: int):
        gaps = (
            col(f"{a}_low")[axis] - col(f"{b}_high")[axis]
            for a, b in (("left", "right"), ("right", "left"))
        )
        return greatest(*gaps, lit(0.0))

    span = 1
    last_block = blocks.agg(F.max("block")).first()[0]
    while span <= last_block:
        span *= _FAN_OUT
    pairs = (
        blocks.filter(col("block") == 0)
        .select("label", "block", "block")
        .toDF("label", "left", "right")
    )
    while span := span // _FAN_OUT:
        boxes = measure(
            blocks.groupBy("label", floor(col("block") / span).alias("interval")).agg(
                *bbox_aggs
            )
        )
        for side in ("left", "right"):
            child_intervals = explode(
                sequence(col(side) * _FAN_OUT, (col(side) + 1) * _FAN_OUT - 1)
            )
            side_boxes = boxes.for_join().toDF(
                "label", side, f"{side}_low", f"{side}_high"
            )
            pairs = pairs.withColumn(side, child_intervals).join(
                side_boxes, ["label", side]
            )
        is_candidate = (col("left") <= col("right")) & (
            sum(axis_gap(axis) ** 2 for axis in range(axes)) <= epsilon**2
        )
        pairs = materialize(
            pairs.filter(is_candidate)
            .select("label", "left", "right")
            .repartition("label", "left", "right")
        )
    return pairs


def _find_candidate_interval_pairs(
    left: np.ndarray, right: np.ndarray, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of leaf intervals from two point sequences whose bounding boxes are within ``epsilon``."""
    stack = [(slice(0, len(left)), slice(0, len(right)))]
    while stack:
        a, b = stack.pop()
        gaps = np.maximum(
            left[a].min(axis=0) - right[b].max(axis=0),
            right[b].min(axis=0) - left[a].max(axis=0),
        )
        if np.linalg.norm(gaps.clip(min=0)) > epsilon:
            continue
        child_pairs = [
            (child_a, child_b)
            for child_a in _bisect_interval(a)
            for child_b in _bisect_interval(b)
        ]
        if len(child_pairs) == 1:
            yield a, b
        else:
            stack += child_pairs


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]


def _find_component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given nodes 0..count-1 and edges (a[i], b[i])."""
    roots = np.arange(count, dtype=np.int32)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        crosses_components = roots[a] != roots[b]
        a = roots[a[crosses_components]]
        b = roots[b[crosses_components]]
    return roots


def _join_blocks(
    ordered: DataFrame, pairs: DataFrame, axes: np.ndarray, settings: GridSettings
) -> DataFrame:
    """Return each matched vector's ID, neighbor count and smallest reachable ID within each block pair."""

    def join_block_pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, copy_counts, block_ids = (
            rows[name].to_numpy() for name in ("id", "copies", "block")
        )
        vectors = normalize_rows(as_matrix(rows["vector"], len(axes)))
        grid_order = rows["place"].to_numpy().argsort().astype(np.int32)
        left, right = (
            grid_order[block_ids[grid_order] == block_id]
            for block_id in (block_ids.min(), block_ids.max())
        )
        adjacency = np.zeros((len(left), len(right)), bool)
        for a, b in _find_candidate_interval_pairs(
            vectors[left] @ axes, vectors[right] @ axes, settings.epsilon
        ):
            if left[0] != right[0] or a.start <= b.start:
                adjacency[a, b] = (
                    vectors[left[a]] @ vectors[right[b]].T >= settings.min_cosine
                )
        src, dst = np.nonzero(
            np.triu(adjacency, 1) if left[0] == right[0] else adjacency
        )
        src, dst = left[src], right[dst]
        degrees = np.bincount(src, copy_counts[dst], len(ids)) + np.bincount(
            dst, copy_counts[src], len(ids)
        )
        result = pa.table(
            {
                "id": ids,
                "links": degrees.astype(np.int64),
                "root": ids[_find_component_roots(len(ids), src, dst)],
            }
        )
        return result.filter(degrees > 0)

    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    pair_rows = ordered.drop("point").join(
        measure(pair_blocks).for_join(), ["label", "block"]
    )
    return pair_rows.groupBy("label", "left", "right").applyInArrow(
        join_block_pair, _LINKS_SCHEMA
    )


def deduplicate_embeddings(
    rows: DataFrame,
    settings: GridSettings = GridSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ID with ``n_links`` (number of direct neighbors), ``component_id`` (smallest ID in the
    component) and ``kept`` (whether the ID equals ``component_id``).

    Two vectors match if their double-precision cosine similarity meets the threshold and they share a non-null label;
    with ``label=None``, all vectors are compared. Vectors never match if they are null, zero, contain a null or
    non-finite element, or differ from the most common dimension. Identical vectors match like any other pair. Rows with
    a null ID are dropped, and duplicate IDs resolve to the greatest valid (label, vector). Empty input yields no rows,
    and other columns are ignored.
    """
    label_expr = (col(label) if label else lit(0)).alias("label")
    rows = rows.select(
        col(id_column).cast("bigint").alias("id"),
        label_expr,
        col(vector_column).alias("vector"),
    )
    dimension = most_common_dimension(rows.dropna(subset=["id", "label"]))
    row = struct(
        (is_valid_with_dimension(dimension) & col("label").isNotNull()).alias("usable"),
        "label",
        "vector",
    )
    rows = materialize(
        rows.dropna(subset="id")
        .groupBy("id")
        .agg(F.max(row).alias("row"))
        .select("id", "row.*")
    )
    digest = when(col("usable"), unhex(sha2(to_json(struct("label", "vector")), 256)))
    rows = rows.withColumn("digest", digest)

    distinct = rows.filter("usable").groupBy("digest", "label", "vector")
    distinct = materialize(
        distinct.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    if dimension:
        axes = _principal_axes(distinct, dimension, settings.axes)
        ordered = _assign_grid_blocks(distinct.drop("digest"), axes, settings)
        pairs = _find_candidate_block_pairs(ordered, axes.shape[1], settings.epsilon)
        matches = materialize(_join_blocks(ordered, pairs, axes, settings))
    else:
        matches = empty_dataframe(rows.sparkSession, _LINKS_SCHEMA)

    exact_duplicates = measure(
        distinct.filter(col("copies") > 1).select(
            "digest", col("id").alias("first"), "copies"
        )
    )
    degrees = measure(
        matches.groupBy(col("id").alias("first")).agg(F.sum("links").alias("links"))
    )
    components = smallest_reachable(
        matches.select("id", "root"), measure(matches.groupBy("id").agg(F.min("root")))
    )
    members = rows.join(exact_duplicates.for_join(), "digest", "left").withColumn(
        "first", coalesce("first", "id")
    )
    members = apply_mapping(
        members.join(degrees.for_join(), "first", "left"),
        "first",
        components,
        "component_id",
    )
    return members.select(
        col("id").alias(id_column),
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
    )
