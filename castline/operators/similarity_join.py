"""Exact text similarity joins that use n-gram blocking to avoid an all-pairs comparison.

Treat each text as a circular string with an end sentinel. If two texts of total length S share a subsequence
of length L, their S - 2L unmatched characters split the L + 1 matched ones into at most S - 2L
runs. So at similarity t, one run is longer than t / (2 * (100 - t)): similar texts share an
n-gram of 3 characters at 80 and of 5 at 90, regardless of their length.

Texts are therefore shuffled by n-gram and compared only within a cell (comparison block), and tasks emit only
similar pairs. Two long texts would share dozens of n-grams by chance, so they are blocked by length instead
and compared once. A skewed n-gram is split into tiles of texts with similar lengths, and a text is replicated
only to tiles with compatible lengths. No n-gram is dropped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    rpad,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from castline.functions.similarity import SHORT_TEXT
from castline.operators.screening import (
    BOTH,
    LEFT,
    RIGHT,
    WHOLE_TEXT,
    max_length_ratio,
    similar_in_cells,
)
from castline.operators.sizing import SizedFrame, measure, tile_limit
from castline.validation import require_between

MAX_NGRAM_SIZE = 8

_END_SENTINEL = "\n"
_TEXTS_PER_TASK = 750
# Load is estimated in units of typical-length texts, whose rows take about this many bytes.
_TYPICAL_TEXT_BYTES = 40
# Window range bounds must be integers, so log lengths are scaled by this factor.
_LOG_STEPS = 1e6


def shared_ngram_size(threshold: float) -> int:
    """Return the size of the n-gram that any two texts meeting the threshold are guaranteed to share."""
    if threshold >= 100:
        return MAX_NGRAM_SIZE
    return min(MAX_NGRAM_SIZE, 1 + math.floor(threshold / (2 * (100 - threshold))))


def get_distinct_texts(texts: DataFrame) -> SizedFrame:
    """Return the distinct non-empty values of a single-column DataFrame as ``text``."""
    return measure(texts.toDF("text").filter("text != ''").distinct())


def _estimate_load(*sides: SizedFrame) -> int:
    return sum(side.size_bytes for side in sides) // _TYPICAL_TEXT_BYTES


def _estimate_task_count(spark: SparkSession, load: int) -> int:
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + load // _TEXTS_PER_TASK
    )


def gram_postings(
    texts: SizedFrame, threshold: float, widths: Column | None = None
) -> DataFrame:
    """Build (text, place, gram) postings: one per n-gram of texts that can match a short text, plus one per long text.

    ``widths`` is an array of n-gram sizes overriding the default, which guarantees full recall. Any extra columns
    in ``texts`` become part of the blocking key, so only texts with equal values in them are compared.
    """
    df, spark = texts.frame, texts.frame.sparkSession
    if _estimate_load(texts) > tile_limit(spark):
        df = df.repartition(_estimate_task_count(spark, _estimate_load(texts)))
    width = col("width")
    length = F.length("text")
    position = col("place")
    terminated_text = concat("text", lit(_END_SENTINEL))
    first_position = when(length > SHORT_TEXT, WHOLE_TEXT).otherwise(0)
    last_position = when(
        length > SHORT_TEXT * max_length_ratio(threshold), WHOLE_TEXT
    ).otherwise(length)
    ngram = when(position == WHOLE_TEXT, "").otherwise(
        substring("unrolled", position + 1, width)
    )
    return (
        df.withColumn(
            "width",
            lit(shared_ngram_size(threshold)) if widths is None else explode(widths),
        )
        .withColumn("unrolled", rpad(terminated_text, length + width, terminated_text))
        .withColumn("place", explode(sequence(first_position, last_position)))
        .select(
            "text", "place", xxhash64(ngram, *df.drop("text").columns).alias("gram")
        )
    )


def _compute_tile_layout(
    postings: DataFrame, limit: int, threshold: float
) -> DataFrame:
    """Compute the tile layout per skewed n-gram, text length and join side, with texts sorted by length.

    Each group occupies ``weight`` slots from ``start``. ``reach`` is the first and last tile with compatible lengths.
    """
    length_window = Window.partitionBy("gram").orderBy(
        F.round(log("length") * _LOG_STEPS).cast("bigint")
    )
    log_ratio = math.ceil(math.log(max_length_ratio(threshold)) * _LOG_STEPS) + 1
    # Long texts are more expensive to screen, so fewer of them fit in a tile.
    weight = when(
        col("place") == WHOLE_TEXT, least(ceil(col("length") / 16), lit(limit))
    ).otherwise(1)

    def build_side_layout(side: str) -> Column:
        def cumulative_weight(bound: int) -> Column:
            return coalesce(
                F.sum(side).over(
                    length_window.rangeBetween(Window.unboundedPreceding, bound)
                ),
                lit(0),
            )

        start = cumulative_weight(-log_ratio - 1)
        stop = cumulative_weight(log_ratio)
        tile_range = when(
            stop > start, array(floor(start / limit), floor((stop - 1) / limit))
        )
        return struct(
            cumulative_weight(-1).alias("start"),
            col(side).alias("weight"),
            tile_range.alias("reach"),
        ).alias(side)

    opposite_sides = {"lefts": RIGHT, "rights": LEFT}
    max_side_weight = greatest(
        *(F.sum(side).over(Window.partitionBy("gram")) for side in opposite_sides)
    ).alias("largest")
    return (
        postings.groupBy("gram", "length")
        .agg(
            *(
                F.sum(when(col("side") != opposite, weight)).alias(side)
                for side, opposite in opposite_sides.items()
            )
        )
        .select(
            "gram", "length", *map(build_side_layout, opposite_sides), max_side_weight
        )
        .filter(col("largest") > limit)
    )


def _split_skewed_ngrams(
    postings: DataFrame, limit: int, threshold: float
) -> DataFrame:
    """Split each side of a skewed n-gram into tiles and assign a cell to each pair of tiles to be compared."""
    postings = postings.withColumn("length", F.length("text"))
    input_side = col("side")
    layout = when(input_side == RIGHT, col("rights")).otherwise(col("lefts"))
    tile_range = when(input_side == RIGHT, col("lefts.reach")).otherwise(
        col("rights.reach")
    )
    tile = coalesce(
        floor((layout["start"] + pmod(xxhash64("text"), layout["weight"])) / limit),
        lit(0),
    )
    candidate_tiles = when(col("largest").isNull(), array(lit(0))).otherwise(
        sequence(tile_range[0], tile_range[1])
    )
    other_tile = col("other_tile")
    side = (
        when(input_side != BOTH, input_side)
        .when(tile < other_tile, LEFT)
        .when(tile > other_tile, RIGHT)
        .otherwise(BOTH)
    )
    cell = when(side == RIGHT, xxhash64("gram", other_tile, tile)).otherwise(
        xxhash64("gram", tile, other_tile)
    )
    return (
        postings.join(
            measure(_compute_tile_layout(postings, limit, threshold)).for_join(),
            ["gram", "length"],
            "left",
        )
        .withColumn("other_tile", explode(candidate_tiles))
        .withColumns({"cell": cell, "side": side})
    )


def _search_postings(postings: DataFrame, load: int, threshold: float) -> DataFrame:
    spark = postings.sparkSession
    if load > tile_limit(spark):
        cell_postings = _split_skewed_ngrams(postings, tile_limit(spark), threshold)
    else:
        cell_postings = postings.withColumnRenamed("gram", "cell")
    return similar_in_cells(cell_postings, threshold, _estimate_task_count(spark, load))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.selectExpr(
        "least(text_a, text_b) AS text_a",
        "greatest(text_a, text_b) AS text_b",
        "similarity",
    )
    return ordered.filter("text_a != text_b").distinct()


def find_pairs_from_postings(
    texts: SizedFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """Return the similar pairs (text_a < text_b) that share a blocking key in ``postings``, with their similarity."""
    return _deduplicate_pairs(
        _search_postings(
            postings.withColumn("side", lit(BOTH)), _estimate_load(texts), threshold
        )
    )


def pairs_within(texts: SizedFrame, threshold: float) -> DataFrame:
    """Like ``similar_pairs``, but takes the output of ``get_distinct_texts``."""
    return find_pairs_from_postings(texts, gram_postings(texts, threshold), threshold)


def match_distinct_texts(
    left: SizedFrame, right: SizedFrame, threshold: float
) -> DataFrame:
    """Like ``find_similar_matches``, but takes two outputs of ``get_distinct_texts``."""
    left_postings = gram_postings(left, threshold)
    right_postings = gram_postings(right, threshold)
    postings = left_postings.withColumn("side", lit(LEFT)).union(
        right_postings.withColumn("side", lit(RIGHT))
    )
    return _search_postings(postings, _estimate_load(left, right), threshold).distinct()


def pairs_involving(some: SizedFrame, texts: SizedFrame, threshold: float) -> DataFrame:
    """Return the subset of ``pairs_within(texts)`` where at least one text is in ``some``."""
    return _deduplicate_pairs(match_distinct_texts(some, texts, threshold))


def similar_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs text_a < text_b of non-empty texts meeting the threshold. ``texts`` must have one column."""
    require_between("threshold", threshold, 0, 100)
    return pairs_within(get_distinct_texts(texts), threshold)


def find_similar_matches(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return all pairs of non-empty text_a from ``left`` and text_b from ``right`` meeting the threshold."""
    require_between("threshold", threshold, 0, 100)
    return match_distinct_texts(
        get_distinct_texts(left), get_distinct_texts(right), threshold
    )
