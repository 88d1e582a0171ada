"""Exact Jaccard self-join of shingle sets using adaptive prefix filtering (Wang, Li and Feng 2012).

Shingles are ordered by ascending frequency. If two sets must overlap in o shingles, their first |set| - o + m shingles
share at least m. A larger m means longer prefixes to join but fewer candidate pairs, so each document uses the m with
the lowest estimated cost. Pairs whose prefix overlap reaches the smaller of their m values are verified exactly.

A document is represented by its runs (see ``shingles``). Shingles unique to it sort first and match nothing, so most
documents have an empty prefix and are filtered out before any join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from castline.llm.batches import text_or_empty
from castline.llm.linkage import smallest_reachable, apply_mapping
from castline.llm.shingles import (
    find_hot_shingles,
    profile_shingles,
    find_shared_runs,
    with_overlaps,
)
from castline.operators.components import connected_components
from castline.operators.sizing import SizedFrame, measure
from castline.operators.unions import union_all
from castline.scratch import materialize
from castline.validation import require_between, require_positive_int

# Verifying a pair costs about as much as joining this many prefix rows, plus one for each run to compare.
_VERIFY_COST = 4
# Stop adding pivots once a pass leaves more than this fraction of the prefix collisions among unlinked documents.
_MAX_REMAINING_RATIO = 0.75
_PREFIX_COLUMNS = ("id", "size", "shared", "matches", "start", "weight")


@dataclass(frozen=True)
class JoinSettings:
    """Documents are linked if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    The other settings only affect performance: ``max_matches`` is the largest m, and ``documents_per_task`` is the
    threshold for splitting the documents that share a shingle across several tasks.
    """

    width: int = 5
    percent: int = 75
    max_matches: int = 8
    documents_per_task: int = 10_000

    def __post_init__(self):
        for name, value in vars(self).items():
            require_positive_int(name, value)
        require_between("percent", self.percent, 1, 100)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs to match any other set."""
        return ceil(size * self.percent / 100)

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the overlap two sets of these sizes need to reach the similarity threshold."""
        return ceil((size + other_size) * self.percent / (100 + self.percent))


def _count_in_prefix(prefix_length: Column, side: str = "") -> Column:
    """Count the shingles of a run that fall within its document's first ``prefix_length`` shingles."""
    return greatest(
        least(prefix_length - col(f"{side}start"), col(f"{side}weight")), lit(0)
    )


def _choose_prefixes(runs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return size, shared, matches (m), typicality and runs for each document with enough shared shingles to match."""
    doc_window = Window.partitionBy("id")
    suffix_window = doc_window.orderBy(desc("frequency"), desc("run")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    size = col("size")
    min_overlap = settings.least_overlap(col("size"))
    weight_sum = F.sum("weight")
    positioned = runs.withColumns(
        {
            "shared": weight_sum.over(doc_window),
            "start": size - weight_sum.over(suffix_window),
        }
    )

    def estimate_cost(matches: int) -> Column:
        # Assume matching documents are of similar size, and that each candidate accounts for m prefix collisions.
        collisions = F.sum(
            (col("frequency") - 1.0)
            * _count_in_prefix(size - settings.overlap(size, size) + matches)
        )
        estimate = collisions + collisions / matches * (_VERIFY_COST + count("*"))
        return struct(estimate.alias("cost"), lit(matches).alias("matches"))

    optimal_matches = array_min(
        array(*map(estimate_cost, range(1, settings.max_matches + 1)))
    )["matches"]
    # This ranks an original as more typical than its near-duplicates, which gain nothing from common boilerplate.
    rarity = size - col("shared") + F.sum(col("weight") / col("frequency"))
    return (
        positioned.filter(col("shared") >= min_overlap)
        .groupBy("id", "size", "shared")
        .agg(
            least(optimal_matches, min_overlap).alias("matches"),
            (1 - rarity / size).alias("typicality"),
            collect_list(struct("run", "frequency", "start", "weight")).alias("runs"),
        )
    )


def _alias_as_other(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.select(
        *join_keys, *(col(name).alias(f"other_{name}") for name in _PREFIX_COLUMNS)
    )


@dataclass(frozen=True)
class PrefixIndex:
    """Prefix index of a corpus for the Jaccard self-join.

    ``members`` has id, n_shingles, n_rows (row count per id) and representative (the smallest id with the same text).
    """

    members: DataFrame
    profiles: SizedFrame
    settings: JoinSettings

    def _prefixes(self) -> DataFrame:
        """Return one row per run in each document's prefix. Frequent runs are salted into tiles to reduce skew."""
        size = col("size")
        runs = self.profiles.frame.select(
            "id", "size", "shared", "matches", "typicality", inline("runs")
        )
        return (
            runs.filter(
                col("start") < size - self.settings.least_overlap(size) + col("matches")
            )
            .withColumn(
                "tiles", ceil(col("frequency") / self.settings.documents_per_task)
            )
            .withColumn("tile", pmod(xxhash64("id"), "tiles"))
        )

    def _verified(self, collisions: DataFrame) -> DataFrame:
        """Return id, other_id and jaccard for the pairs that pass the prefix filter and the exact overlap check."""
        required = col("needed")
        matches = col("matches")
        in_both = least(
            *(
                _count_in_prefix(col(f"{side}size") - required + matches, side)
                for side in ("", "other_")
            )
        )
        candidates = (
            collisions.withColumn(
                "needed", self.settings.overlap(col("size"), col("other_size"))
            )
            .withColumn("matches", least("matches", "other_matches"))
            .filter((least("shared", "other_shared") >= required) & (in_both > 0))
            .groupBy(
                "id",
                "other_id",
                "needed",
                "matches",
                (col("size") + col("other_size")).alias("sizes"),
            )
            .agg(F.sum(in_both).alias("found"))
            .filter(col("found") >= matches)
        )
        overlap = col("overlap")
        return (
            with_overlaps(measure(candidates.drop("matches", "found")), self.profiles)
            .filter(overlap >= required)
            .select(
                "id", "other_id", (overlap / (col("sizes") - overlap)).alias("jaccard")
            )
        )

    def _links_to_pivots(self, eligible: DataFrame) -> DataFrame:
        """Find links to each run's pivot (its most typical ``eligible`` document), with one comparison per prefix row."""
        prefixes = self._prefixes()
        pivots = eligible.groupBy("run", "tiles").agg(
            F.max(struct("typicality", *_PREFIX_COLUMNS)).alias("pivot")
        )
        pivots = _alias_as_other(
            _replicate_across_tiles(pivots.select("run", "tiles", "pivot.*")),
            "run",
            "tile",
        )
        return self._verified(
            prefixes.join(pivots, ["run", "tile"]).filter(col("id") != col("other_id"))
        )

    def _cheap_links(self) -> DataFrame:
        """Find links to pivots, picking new pivots from unlinked documents while that reduces the join cost."""
        unlinked, link_dfs = self._prefixes(), []
        pass_cost = unlinked.count()
        previous_collisions = math.inf
        while True:
            links = measure(self._links_to_pivots(unlinked).select("id", "other_id"))
            link_dfs.append(links.frame)
            linked_ids = links.for_join(
                links.frame.select(explode(array("id", "other_id")).alias("id"))
            )
            unlinked = materialize(unlinked.join(linked_ids, "id", "left_anti"))
            collisions = (
                unlinked.groupBy("run")
                .count()
                .selectExpr("sum(count / 2 * (count - 1))")
                .first()[0]
                or 0
            )
            if (
                collisions <= pass_cost
                or collisions > _MAX_REMAINING_RATIO * previous_collisions
            ):
                return union_all(link_dfs)
            previous_collisions = collisions

    def _links_between_hubs(self, prefixes: DataFrame) -> DataFrame:
        """Find all links between documents with different ``hub`` values, probing one summary row per run and hub."""
        size = col("size")
        matches = col("matches")
        hub = col("hub").alias("other_hub")
        # The smaller document of a pair must share a larger fraction of its shingles, so a shorter prefix suffices.
        indexed = prefixes.filter(
            col("start") < size - self.settings.overlap(size, size) + matches
        )
        summaries = indexed.groupBy("run", "tiles", hub).agg(
            F.min(size).alias("least_size"),
            F.min("tile").alias("first_tile"),
            F.max("tile").alias("last_tile"),
        )
        min_overlap = self.settings.overlap(size, col("least_size"))
        probes = (
            prefixes.join(_replicate_across_tiles(summaries), ["run", "tile"])
            .filter((col("hub") != col("other_hub")) & (col("least_size") <= size))
            .filter(
                (col("start") < size - min_overlap + matches)
                & (col("shared") >= min_overlap)
            )
            .withColumn("tile", explode(sequence("first_tile", "last_tile")))
        )
        join_keys = ["run", "other_hub", "tile"]
        collisions = probes.join(
            _alias_as_other(indexed.withColumn("other_hub", hub), *join_keys), join_keys
        )
        is_larger = (size > col("other_size")) | (
            (size == col("other_size")) & (col("id") > col("other_id"))
        )
        return self._verified(collisions.filter(is_larger))

    def links(self) -> DataFrame:
        """Return id, other_id and jaccard, with one row per linked pair of representatives.

        The output is quadratic in the size of a near-duplicate group. Use ``groups`` unless you need the pairs.
        """
        return self._links_between_hubs(self._prefixes().withColumn("hub", col("id")))

    def groups(self) -> DataFrame:
        """Return ``members`` with component_id, the smallest id in each document's connected component.

        Documents are first linked to pivots, and each resulting component is assigned one hub. The full join skips
        pairs within a hub, so the cost is linear in the size of a near-duplicate group, however many pivots it has.
        """
        pivot_links = self._cheap_links()
        hubs = measure(connected_components(pivot_links))
        cross_hub_links = self._links_between_hubs(
            apply_mapping(self._prefixes(), "id", hubs, "hub")
        )
        links = pivot_links.union(materialize(cross_hub_links.select("id", "other_id")))
        return apply_mapping(
            self.members,
            "representative",
            smallest_reachable(links, hubs),
            "component_id",
        )


def _replicate_across_tiles(df: DataFrame) -> DataFrame:
    return df.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1))).drop(
        "tiles"
    )


def build_index(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> PrefixIndex:
    """Shingle each full text and build the prefix index. Exact duplicates are represented by their smallest id.

    Null texts and texts without words have no shingles and never match, even each other. The similarity threshold is
    inclusive. Rows with a null id are excluded, and rows that share an id count as one document, using the text with
    the smallest digest. Empty input gives empty results. Other columns are ignored.
    """
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"), text_or_empty(text).alias("text")
    )
    texts = texts.filter(col("id").isNotNull()).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    profiled = materialize(profile_shingles(texts, settings.width).drop("text"))

    by_id = profiled.groupBy("id").agg(
        F.min(struct("digest", "n_shingles")), count("*")
    )
    documents = materialize(
        by_id.toDF("id", "text", "n_rows").select("id", "text.*", "n_rows")
    )
    by_digest = documents.filter("n_shingles > 0").groupBy("digest")
    duplicates = (
        by_digest.agg(F.min("id").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    members = documents.join(measure(duplicates).for_join(), "digest", "left")
    members = materialize(
        members.withColumn("representative", coalesce("first", "id")).drop("first")
    )

    representatives = members.filter(col("id") == col("representative"))
    skipped = measure(
        profiled.select("id", "digest")
        .distinct()
        .join(representatives, ["id", "digest"], "left_anti")
    )
    runs = find_shared_runs(
        texts.join(skipped.for_join(), ["id", "digest"], "left_anti").select(
            "id", "text"
        ),
        settings.width,
        representatives.agg(F.sum("n_shingles")).first()[0] or 0,
        find_hot_shingles(profiled, settings.documents_per_task),
    )
    runs_with_size = runs.join(
        representatives.select("id", col("n_shingles").alias("size")), "id"
    )
    return PrefixIndex(
        members.drop("digest"),
        measure(_choose_prefixes(runs_with_size, settings)),
        settings,
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, with all columns. Rows with no id or no words are not grouped.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    """
    index = build_index(docs, settings, id_column, text)
    doc_id = col("id").alias(id_column)
    ids_to_drop = measure(
        index.groups().filter(col("id") != col("component_id")).select(doc_id)
    )
    retained = docs.join(ids_to_drop.for_join(), id_column, "left_anti").select(
        docs["*"]
    )
    duplicate_ids = measure(index.members.filter(col("n_rows") > 1).select(doc_id))
    if not duplicate_ids.rows:
        return retained
    unique, duplicates = (
        retained.join(duplicate_ids.for_join(), id_column, how).select(retained["*"])
        for how in ("anti", "semi")
    )
    row = struct(retained["*"])
    deduped = duplicates.groupBy(struct(id_column, text).alias("key")).agg(
        min_by(row, to_json(row)).alias("row")
    )
    return unique.union(deduped.select("row.*"))
