"""PII detection by bootstrapping from well-formed identifiers (after Brin 1998; Agichtein and Gravano 2000).

Strictly formatted email addresses, IP addresses, card numbers and phone numbers are the seeds. The surrounding words
are context patterns, which form a corpus-wide bipartite graph with identifier-like strings (instances). Iterative joins
propagate confidence: a pattern is trusted for a PII kind if most of its instances are of that kind, and an instance is
accepted if it occurs with a trusted pattern. For example, "reach me at 030 1234567" is detected once "reach me at" has
been learned from other texts. Edges are deduplicated, so duplicate texts cannot inflate a pattern's support.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    product,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from castline.llm.batches import add_columns, temp_column_name, text_or_empty
from castline.llm.pii_mentions import KINDS, MENTION_PREFILTER_PATTERN, find_mentions
from castline.operators.sizing import SizedFrame, measure
from castline.scratch import materialize
from castline.validation import require_between, require_positive_int

_MENTION_SCHEMA = "struct<kind string, start int, end int, is_seed boolean, value string, patterns array<string>>"


@dataclass(frozen=True)
class BootstrapSettings:
    """A pattern needs ``min_support`` distinct labeled instances; patterns and instances need ``min_confidence``."""

    min_support: int = 3
    min_confidence: float = 0.6
    max_passes: int = 4

    def __post_init__(self):
        require_positive_int("min_support", self.min_support)
        require_between("min_confidence", self.min_confidence, 0.5, 1)
        require_positive_int("max_passes", self.max_passes)


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that tolerates null or duplicate ids and avoids the skew of joining on text alone."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def _extract_mentions(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one row per mention. Values and patterns are hashed to keep plaintext PII out of intermediate files."""
    candidate_docs = docs.filter(col(text_column).rlike(MENTION_PREFILTER_PATTERN))
    candidate_docs = candidate_docs.select(
        _document_key(id_column, text_column).alias("document"),
        text_or_empty(text_column).alias("text"),
    )

    def extract_batch(texts: pa.Array) -> list[list]:
        return [[find_mentions(text) for text in texts.to_pylist()]]

    with_mentions = add_columns(
        candidate_docs,
        [col("text")],
        f"mentions array<{_MENTION_SCHEMA}>",
        lambda: extract_batch,
    )
    hashed_columns = {
        "instance": xxhash64("value"),
        "patterns": transform("patterns", lambda pattern: xxhash64(pattern)),
    }
    return materialize(
        with_mentions.select("document", inline("mentions"))
        .withColumns(hashed_columns)
        .drop("value")
    )


def _build_pattern_graph(mentions: DataFrame, min_support: int) -> DataFrame:
    """Build pattern-instance edges, with the instance's kind if it is a seed and the pattern's instance count.

    Patterns that cannot yield new instances are pruned: those with too few instances, and those with only seeds.
    """
    edges = mentions.select(explode("patterns").alias("pattern"), "instance", "kind")
    edges = materialize(
        edges.groupBy("pattern", "instance").agg(F.min("kind").alias("kind"))
    )
    pattern_counts = edges.groupBy("pattern").agg(
        count("*").alias("reach"), count("kind").alias("seeds")
    )
    eligible_patterns = pattern_counts.filter(
        (col("reach") > min_support) & (col("reach") > col("seeds"))
    ).drop("seeds")
    return materialize(edges.join(measure(eligible_patterns).for_join(), "pattern"))


def _expand_seeds(graph: DataFrame, settings: BootstrapSettings) -> SizedFrame:
    """Propagate seed labels and return the instance, kind and confidence of each newly discovered identifier."""
    seed_edges = graph.filter(col("kind").isNotNull()).withColumn(
        "confidence", lit(1.0)
    )
    unlabeled_edges = graph.filter(col("kind").isNull()).drop("kind")
    is_confident = col("confidence") >= settings.min_confidence
    # Smoothing the denominator keeps precision below 1. Rounding removes noise from floating-point summation order.
    precision = F.round(F.sum("confidence") / (F.max("reach") + 1), 9)
    noisy_or = F.round(1 - product(1 - col("confidence")), 9)

    labeled_edges, previous_count = seed_edges, 0
    for _ in range(settings.max_passes):
        trusted_patterns = measure(
            labeled_edges.groupBy("pattern", "kind")
            .agg(count("*").alias("support"), precision.alias("confidence"))
            .filter((col("support") >= settings.min_support) & is_confident)
        )
        discovered = measure(
            unlabeled_edges.join(trusted_patterns.for_join(), "pattern")
            .groupBy("instance", "kind")
            .agg(noisy_or.alias("confidence"))
            .groupBy("instance")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .select("instance", "best.*")
        )
        if discovered.rows == previous_count:
            break
        previous_count = discovered.rows
        labeled_edges = seed_edges.unionByName(
            unlabeled_edges.join(discovered.for_join(), "instance")
        )
    return discovered


def find_personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add ``pii_spans``: kind, start, end, is_seed and confidence of each match, ordered by ``KINDS`` and then start.

    Offsets are in code points, and ends are exclusive. Every seed produces a span, even if it overlaps a seed of
    another kind, as does a valid number that failed the seed check only because of an adjacent number. Discovered
    identifiers produce a span at every occurrence; ties between kinds go to the last name alphabetically. Null and
    empty texts have no spans, and long texts are not truncated. Returns one row per input row, including rows with null
    or duplicate ids; empty input yields no rows. Other columns are preserved; an existing ``pii_spans`` is overwritten.
    """
    mentions = _extract_mentions(docs, id_column, text_column)
    discovered = _expand_seeds(
        _build_pattern_graph(mentions, settings.min_support), settings
    )
    valid_mentions = mentions.filter(col("kind").isNotNull()).withColumn(
        "confidence", lit(1.0)
    )
    inferred_mentions = (
        mentions.filter(col("kind").isNull())
        .drop("kind")
        .join(discovered.for_join(), "instance")
    )

    span = struct("kind", "start", "end", "is_seed", "confidence").alias("span")
    sorted_spans = array_sort(
        collect_set(struct(array_position(lit(list(KINDS)), col("kind")), span))
    )
    join_key = temp_column_name()
    spans_column = temp_column_name()
    spans_by_doc = (
        valid_mentions.unionByName(inferred_mentions)
        .groupBy(col("document").alias(join_key))
        .agg(sorted_spans["span"].alias(spans_column))
    )
    joined = docs.withColumn(join_key, _document_key(id_column, text_column)).join(
        measure(spans_by_doc).for_join(), join_key, "left"
    )
    return joined.withColumn("pii_spans", coalesce(spans_column, array())).drop(
        join_key, spans_column
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact(
    docs: DataFrame, text_column: str = "text", spans_column: str = "pii_spans"
) -> DataFrame:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first span's tag.

    Texts without spans, including nulls, are unchanged and never leave the JVM.
    """

    def mask_batch(texts: pa.Array, span_lists: pa.Array) -> list[list]:
        return [
            [
                text and _mask_spans(text, spans)
                for text, spans in zip(texts.to_pylist(), span_lists.to_pylist())
            ]
        ]

    masked_column = temp_column_name()
    inputs = [
        when(size(spans_column) > 0, text_or_empty(text_column)),
        col(spans_column),
    ]
    masked_docs = add_columns(
        docs, inputs, f"{masked_column} string", lambda: mask_batch
    )
    return masked_docs.withColumn(
        text_column, coalesce(masked_column, text_column)
    ).drop(masked_column)
