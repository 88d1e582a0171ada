"""Approximate nearest neighbours by inner product, with stable projections (Sun, Wang, Qin, Zhang and Lin 2014).

One extra coordinate puts all vectors on the unit sphere, where the largest inner product is the least distance
(Neyshabur and Srebro 2015). Gaussian projections then map them to m dimensions, in which a squared distance is the true
one times a chi-square variable with m degrees of freedom. A search verifies a kd-tree's points by growing projected
distance. It stops once a point nearer than its k-th best would have turned up with the wanted confidence, which is
therefore a lower bound on the expected recall, whatever the data.

The top of the tree is fitted on a sample and routes every row to a shard of bounded size; tasks build the rest. A query
searches its home shard first, and then only the shards that the stopping test can't rule out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    desc,
    explode,
    greatest,
    hypot,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from castline.llm.batches import add_columns, offsets_of
from castline.llm.kd_tree import KdNode, build_tree
from castline.llm.vectors import (
    as_matrix,
    is_valid_with_dimension,
    normalize_rows,
    most_common_dimension,
)
from castline.operators.ordered import top_n_per_group
from castline.operators.sizing import measure
from castline.scratch import materialize
from castline.sources.tables import empty_dataframe
from castline.validation import require_between, require_positive_int

_LEAF_SIZE = 128
_QUERY_BATCH = 512
_SHELLS = 6
_NEIGHBOURS_SCHEMA = "query_id bigint, id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """``sample_rows`` bounds what the top of the tree is fitted on; a task gets about one shard and one query block."""

    projections: int = 10
    confidence: float = 0.98
    sample_rows: int = 100_000
    rows_per_shard: int = 8192
    queries_per_block: int = 8192
    seed: int = 0

    def __post_init__(self):
        for name in (
            "projections",
            "sample_rows",
            "rows_per_shard",
            "queries_per_block",
        ):
            require_positive_int(name, getattr(self, name))
        require_between("confidence", self.confidence, 0, 1 - 1e-12)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The value below which a chi-square variable stays with this probability."""

    def below(value: float) -> float:
        powers = (degrees / 2 + step for step in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _ProjectionSpace:
    """The projection of vectors no longer than ``longest``, and the stopping test's chi-square quantile."""

    directions: np.ndarray
    longest: float
    quantile: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors, len(self.directions) - 1)

    def project_rows(self, rows: np.ndarray) -> np.ndarray:
        scaled = rows / self.longest
        lift = np.sqrt((1 - (scaled**2).sum(axis=1, keepdims=True)).clip(min=0))
        return np.hstack([scaled, lift]) @ self.directions

    def project_queries(self, queries: np.ndarray) -> np.ndarray:
        return normalize_rows(queries) @ self.directions[:-1]

    def stopping_radii(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The squared projected distance at which the test holds, given each query's k-th best score."""
        squared_distance = 2 - 2 * scores / (
            np.linalg.norm(queries, axis=1) * self.longest
        )
        return self.quantile * (squared_distance.clip(min=0) + 1e-12)


class _Shard:
    """One task's part of the index."""

    def __init__(self, rows: pa.Table, space: _ProjectionSpace):
        self.space = space
        self.ids = rows["id"].to_numpy()
        self.vectors = space.matrix(rows["vector"])
        self.points = space.project_rows(self.vectors)
        self.tree = build_tree(self.points, _LEAF_SIZE)

    def _contenders(
        self,
        queries: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
        floors: np.ndarray,
    ) -> np.ndarray:
        """Verify the points between two squared projected radii: the (query, row) pairs that may reach the floor."""
        centres = self.space.project_queries(queries)
        pairs = [np.zeros((2, 0), np.int32)]
        floors = floors - 1e-12 * np.linalg.norm(queries, axis=1) * self.space.longest
        for leaf, asking in self.tree.leaves_within(
            centres, np.where(outer > inner, outer, -1)
        ):
            points = self.points[leaf.members]
            near = centres[asking]
            squared = (
                (near**2).sum(axis=1)[:, None]
                + (points**2).sum(axis=1)
                - 2 * near @ points.T
            )
            in_shell = (squared > inner[asking, None] - 1e-9) & (
                squared <= outer[asking, None] + 1e-9
            )
            asking = asking[in_shell.any(axis=1)]
            in_shell = in_shell[in_shell.any(axis=1)]
            scores = queries[asking] @ self.vectors[leaf.members].T
            query, member = np.nonzero(in_shell & (scores >= floors[asking, None]))
            pairs.append(np.array([asking[query], leaf.members[member]], np.int32))
        return np.hstack(pairs)

    def search(self, batch: pa.RecordBatch, k: int) -> pa.Table:
        """Each query's best k of the rows that score at least its ``floor``."""
        ids = batch["id"].to_numpy()
        queries = self.space.matrix(batch["vector"])
        floors = np.array(batch["floor"])
        best = np.zeros((2, 0), np.int32)
        searched = np.full(len(ids), -1.0)
        for shell in [
            *(4 * self.space.quantile / 2 ** np.arange(_SHELLS, 0, -1)),
            np.inf,
        ]:
            outer = np.minimum(shell, self.space.stopping_radii(queries, floors))
            query, row = np.hstack(
                [best, self._contenders(queries, searched, outer, floors)]
            )
            searched = np.maximum(searched, outer)
            # Summed in the order of the components, equal vectors get equal scores wherever they are stored.
            scores = sum(
                mine[query] * theirs[row]
                for mine, theirs in zip(queries.T, self.vectors.T)
            )
            order = np.lexsort((self.ids[row], -scores, query))
            is_new = (np.diff(query[order], prepend=-1) != 0) | (
                np.diff(row[order], prepend=-1) != 0
            )
            order = order[is_new & (ids[query[order]] != self.ids[row[order]])]
            place = np.arange(len(order)) - query[order].searchsorted(query[order])
            kth = order[place == k - 1]
            kept = order[place < k]
            floors[query[kth]] = np.maximum(floors[query[kth]], scores[kth])
            best = np.array([query[kept], row[kept]])
        return pa.table(
            {"query_id": ids[best[0]], "id": self.ids[best[1]], "score": scores[kept]}
        )


def _fit_partition_tree(
    rows: DataFrame, count: int, space: _ProjectionSpace, settings: SearchSettings
) -> KdNode:
    """Cuts that leave about one shard of rows in each cell. Only projections of the sample are collected."""

    def project(vectors: pa.Array) -> list[list]:
        return [list(space.project_rows(space.matrix(vectors)))]

    draw = pmod(xxhash64("id", lit(settings.seed)), count)
    sample = rows.filter(draw < 2 * settings.sample_rows)
    sample = add_columns(
        sample, [col("vector")], "point array<double>", lambda: project
    ).select("id", "point")
    points = as_matrix(
        sample.orderBy(draw, "id").limit(settings.sample_rows).toArrow()["point"],
        settings.projections,
    )
    points = points if len(points) else np.zeros((1, settings.projections))
    unbounded = np.full(settings.projections, np.inf)
    return build_tree(
        points, max(1, len(points) * settings.rows_per_shard // count)
    ).covering(-unbounded, unbounded)


@dataclass(frozen=True)
class _Index:
    """``rows`` carry their shard as cell and part. ``parts`` says into how many each cell is split."""

    rows: DataFrame
    parts: DataFrame
    top: KdNode
    space: _ProjectionSpace
    queries_per_block: int

    @classmethod
    def build(cls, rows: DataFrame, dimension: int, settings: SearchSettings) -> _Index:
        length = aggregate("vector", lit(0.0), hypot)
        count, longest = rows.agg(F.count("*"), F.max(length)).first()
        directions = np.random.default_rng(settings.seed).standard_normal(
            (dimension + 1, settings.projections)
        )
        space = _ProjectionSpace(
            directions,
            longest,
            chi_square_quantile(settings.confidence, settings.projections),
        )
        top = _fit_partition_tree(rows, count, space, settings)

        def locate(vectors: pa.Array) -> list[np.ndarray]:
            return [top.locate(space.project_rows(space.matrix(vectors)))]

        located = materialize(
            add_columns(rows, [col("vector")], "cell bigint", lambda: locate)
        )
        # A cell that the cuts couldn't keep small, such as one full of copies, is split by hash.
        splits = greatest(F.round(F.count("*") / settings.rows_per_shard), lit(1)).cast(
            "bigint"
        )
        parts = measure(located.groupBy("cell").agg(splits.alias("parts"))).for_join()
        return cls(
            _assign_cell_partitions(located, parts),
            parts,
            top,
            space,
            settings.queries_per_block,
        )

    def home_shards(self, queries: DataFrame) -> DataFrame:
        top, space = self.top, self.space

        def locate(vectors: pa.Array) -> list[np.ndarray]:
            return [top.locate(space.project_queries(space.matrix(vectors)))]

        return _assign_cell_partitions(
            add_columns(queries, [col("vector")], "cell bigint", lambda: locate),
            self.parts,
        )

    def shards_in_reach(self, queries: DataFrame) -> DataFrame:
        top, space = self.top, self.space

        def cells_in_reach(vectors: pa.Array, floors: pa.Array) -> list[pa.Array]:
            matrix = space.matrix(vectors)
            radii = space.stopping_radii(matrix, floors.to_numpy())
            leaves, asking = zip(
                *top.leaves_within(space.project_queries(matrix), radii)
            )
            cells = np.repeat([leaf.number for leaf in leaves], list(map(len, asking)))
            owners = np.concatenate(asking)
            return [
                pa.ListArray.from_arrays(
                    offsets_of(np.bincount(owners)), cells[owners.argsort()]
                )
            ]

        inputs = [col("vector"), col("floor")]
        reached = add_columns(
            queries,
            inputs,
            "cell array<bigint>",
            lambda: cells_in_reach,
            slice_bytes=32 * 1024,
        )
        in_cells = reached.withColumn("cell", explode("cell")).join(self.parts, "cell")
        return in_cells.withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        ).drop("parts")

    def search(self, visits: DataFrame, k: int) -> DataFrame:
        """Answer queries in the shards they name. A shard is copied once for each block of its own visitors."""
        space = self.space
        keys = ["cell", "part", "block"]
        shard = ["cell", "part"]

        def answer(rows: pa.Table, queries: pa.Table) -> pa.Table:
            search = _Shard(rows, space).search
            return pa.concat_tables(
                search(batch, k) for batch in queries.to_batches(_QUERY_BATCH)
            )

        visits = materialize(visits)
        needed = measure(
            visits.groupBy(shard).agg(
                ceil(F.count("*") / self.queries_per_block).alias("blocks")
            )
        )
        visits = visits.join(needed.for_join(), shard).withColumn(
            "block", pmod(F.hash("id"), "blocks")
        )
        copies = self.rows.join(
            measure(visits.select(keys).distinct()).for_join(), shard
        )
        return (
            copies.groupBy(keys)
            .cogroup(visits.toDF(*visits.columns).groupBy(keys))
            .applyInArrow(answer, _NEIGHBOURS_SCHEMA)
        )


def _assign_cell_partitions(rows: DataFrame, parts: DataFrame) -> DataFrame:
    return (
        rows.join(parts, "cell")
        .withColumn("part", pmod(xxhash64("id"), "parts"))
        .drop("parts")
    )


def _deduplicate_vectors_by_id(rows: DataFrame, dimension: int) -> DataFrame:
    usable = rows.filter(col("id").isNotNull() & is_valid_with_dimension(dimension))
    return materialize(usable.groupBy("id").agg(F.min("vector").alias("vector")))


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """query_id, rank from 1, the neighbour's id and score: each query's k largest inner products found among all rows.

    Scores are exact, in double precision, and ties go to the smaller id. A query never finds its own id, and gets all
    other rows if there are at most k. No part is taken by rows without an id, nor by vectors that are null, zero, hold
    a null or non-finite component, or differ in length from most. Of rows that repeat an id, the least vector counts.
    An empty table gives no rows, and other columns play no part.
    """
    require_positive_int("k", k)
    columns = col(id_column).cast("bigint").alias("id"), col(vector).alias("vector")
    rows = rows.select(*columns)
    queries = queries.select(*columns)
    dimension = most_common_dimension(rows.filter(col("id").isNotNull()))
    if not dimension:
        return empty_dataframe(
            rows.sparkSession,
            f"query_id bigint, rank int, `{id_column}` bigint, score double",
        )
    index = _Index.build(
        _deduplicate_vectors_by_id(rows, dimension), dimension, settings
    )
    queries = _deduplicate_vectors_by_id(queries, dimension)

    def best(found: DataFrame) -> DataFrame:
        return top_n_per_group(found, ["query_id"], [desc("score"), "id"], k, "rank")

    homes = materialize(index.home_shards(queries))
    at_home = materialize(
        best(index.search(homes.withColumn("floor", lit(-math.inf)), k))
    )
    floors = at_home.filter(col("rank") == k).select(
        col("query_id").alias("id"), col("score").alias("floor")
    )
    bounded = queries.join(floors, "id", "left").fillna({"floor": -math.inf})
    elsewhere = index.search(
        index.shards_in_reach(bounded).join(homes, ["id", "cell", "part"], "left_anti"),
        k,
    )
    ranked = best(at_home.drop("rank").unionByName(elsewhere))
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")
