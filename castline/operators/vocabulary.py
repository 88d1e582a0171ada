"""Transcript vocabulary analysis: lemma counts, keywords, trends and an inverted index.

Most functions take ``indexed`` files, which hold pre-aggregated word counts. This avoids shuffling
individual tokens and reduces distinct counts of files or paragraphs to sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    log,
    regexp_extract,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from castline.functions.arrays import prevent_inlining
from castline.functions.dates import utc_date
from castline.operators.lemmas import with_lemma_lists, with_postings
from castline.operators.ordered import top_n_per_group
from castline.operators.sizing import SizedFrame, measure
from castline.operators.transcripts import with_paragraphs
from castline.scratch import materialize
from castline.validation import require_between

# Scores that agree to nine decimals count as tied.
_SCORE_SCALE = 1e9


def index_files(files: DataFrame, words: SizedFrame) -> DataFrame:
    """Replace each transcript's body with ``postings`` and paragraph ``starts``, dropping files with no lemmas."""
    paragraph_columns = {
        "texts": col("paragraphs.text"),
        "starts": col("paragraphs.start_s"),
    }
    return with_postings(
        with_paragraphs(files).withColumns(paragraph_columns).drop("paragraphs"), words
    )


def compute_lemma_usage(indexed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count each lemma's occurrences and the paragraphs, files and shows that contain it."""
    lexicon_lemmas = (
        lexicon.select("lemma").distinct().withColumn("in_lexicon", lit(True))
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("occurrences", "paragraph_count", "file_count")
    ]
    return (
        indexed.select("podcast_id", inline("postings"))
        .withColumns(
            {"paragraph_count": array_size("segment_ids"), "file_count": lit(1)}
        )
        .groupBy("lemma", "podcast_id")
        .agg(*sum_exprs)
        .groupBy("lemma")
        .agg(*sum_exprs, count("podcast_id").alias("show_count"))
        .join(lexicon_lemmas, "lemma", "left")
        .fillna(False, ["in_lexicon"])
    )


def extract_keywords(indexed: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` lemmas per file by smoothed TF-IDF."""
    files = measure(indexed.select("path", "postings.lemma", "postings.occurrences"))
    file_counts = measure(
        files.frame.select(explode("lemma").alias("lemma")).groupBy("lemma").count()
    )
    scored = (
        files.frame.select("path", inline(arrays_zip("lemma", "occurrences")))
        .join(file_counts.for_join(), "lemma")
        .withColumn(
            "score", col("occurrences") * log((files.rows + 1) / (col("count") + 1))
        )
    )
    keywords = top_n_per_group(
        scored, ["path"], [rint(col("score") * _SCORE_SCALE).desc(), "lemma"], limit
    )
    return keywords.selectExpr(
        "path", "position", "lemma", "occurrences", "count AS file_count", "score"
    )


def find_trending_lemmas(
    indexed: DataFrame, window_days: int = 7, min_occurrences: int = 5, limit: int = 20
) -> DataFrame:
    """Return each day's top lemmas by frequency relative to the preceding ``window_days`` days."""
    day = col("spoken_date")
    days_ago = col("days_ago")
    postings = indexed.select(
        utc_date(col("written_at")).alias("spoken_date"), inline("postings")
    )
    daily_counts = materialize(
        postings.groupBy(day, "lemma").agg(F.sum("occurrences").alias("occurrences"))
    )
    totals = (
        daily_counts.groupBy(day)
        .agg(F.sum("occurrences").alias("tokens"))
        .withColumn("days_ago", explode(sequence(lit(0), lit(window_days))))
        .groupBy(date_add(day, days_ago).alias("spoken_date"))
        .agg(
            F.sum(when(days_ago == 0, col("tokens"))).alias("day_total"),
            F.sum(when(days_ago > 0, col("tokens"))).alias("earlier_total"),
        )
        .dropna()
    )
    lookback_window = (
        Window.partitionBy("lemma")
        .orderBy(unix_date(day))
        .rangeBetween(-window_days, -1)
    )
    occurrences = col("occurrences")
    prior_occurrences = col("earlier")
    candidates = (
        daily_counts.withColumn(
            "earlier", coalesce(F.sum(occurrences).over(lookback_window), lit(0))
        )
        .filter(occurrences >= min_occurrences)
        .withColumn("growth", occurrences / (prior_occurrences + 1))
    )
    lift = (occurrences / col("day_total")) / (
        (prior_occurrences + 1) / col("earlier_total")
    )
    return (
        top_n_per_group(
            candidates,
            ["spoken_date"],
            [desc("growth"), occurrences.desc(), "lemma"],
            limit,
        )
        .join(totals, "spoken_date")
        .select(
            day, "position", "lemma", occurrences, prior_occurrences, lift.alias("lift")
        )
    )


def build_inverted_index(indexed: DataFrame) -> DataFrame:
    """Return one row per lemma and file with its count, paragraph ids and first matching paragraph's start time."""
    return indexed.select("path", "starts", inline("postings")).selectExpr(
        "lemma",
        "path",
        "occurrences",
        "segment_ids",
        "starts[segment_ids[0] - 1] AS first_start_s",
    )


def _count_bigrams(files: DataFrame, words: SizedFrame) -> DataFrame:
    """Compute occurrences and file_count for each bigram of two different lemmas within a paragraph.

    Each file's bigrams are sorted within the row to flag their first occurrence in that file, so a single
    partial aggregation computes both counts.
    """

    def extract_bigrams(lemmas: Column) -> Column:
        def build_bigram(lemma: Column, index: Column) -> Column:
            return struct(
                lemma.alias("first_lemma"), get(lemmas, index + 1).alias("second_lemma")
            )

        return F.filter(
            transform(lemmas, build_bigram),
            lambda bigram: bigram["first_lemma"] != bigram["second_lemma"],
        )

    def flag_first_occurrence(bigram: Column, index: Column) -> Column:
        return bigram.withField("is_first", ~bigram.eqNullSafe(get("pairs", index - 1)))

    texts = with_paragraphs(files.select("path", "body")).select(
        "path", col("paragraphs.text").alias("texts")
    )
    return (
        with_lemma_lists(texts, words)
        .select(
            prevent_inlining(
                sort_array(flatten(transform("lists", extract_bigrams)))
            ).alias("pairs")
        )
        .select(inline(transform("pairs", flag_first_occurrence)))
        .groupBy("first_lemma", "second_lemma")
        .agg(count("*").alias("occurrences"), count_if("is_first").alias("file_count"))
    )


def find_collocations(
    files: DataFrame, words: SizedFrame, min_files: int = 3, min_lift: int = 10
) -> DataFrame:
    """Find bigrams in ``min_files`` or more files that occur at least ``min_lift`` times as often as by chance."""
    observation = Observation()
    bigrams = materialize(
        _count_bigrams(files, words).observe(
            observation, F.sum("occurrences").alias("pairs")
        )
    )
    candidates = bigrams.filter(col("file_count") >= min_files)
    for side in ("first", "second"):
        marginals = bigrams.groupBy(f"{side}_lemma").agg(
            F.sum("occurrences").cast("decimal(17, 0)").alias(f"as_{side}")
        )
        candidates = candidates.join(measure(marginals).for_join(), f"{side}_lemma")
    # Use decimals because these products can overflow 64 bits and the threshold comparison must be exact.
    observed = col("occurrences").cast("decimal(17, 0)") * (
        observation.get["pairs"] or 0
    )
    expected = col("as_first") * col("as_second")
    lift = (observed.cast("double") / expected.cast("double")).alias("lift")
    return candidates.filter(observed >= expected * min_lift).select(
        *bigrams.columns, lift
    )


def find_frequent_lemmas(paragraphs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find each country's most frequent lemmas using one fixed-size frequent-items sketch per task and country.

    Every lemma with at least ``min_share`` of the country's tokens is reported, and none with less than
    half that share. The sketch is sized to keep the count error below a quarter of that share.
    """
    require_between("min_share", min_share, 0.0001, 1)
    top_items = call_function(
        "approx_top_k",
        col("lemma"),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(20 / min_share)),
    )
    return (
        paragraphs.select("country", explode("finished").alias("lemma"))
        .groupBy("country")
        .agg(top_items.alias("items"), count("*").alias("total_tokens"))
        .select(
            "country",
            inline_outer("items").alias("lemma", "estimated_count"),
            "total_tokens",
        )
        .filter(col("estimated_count") >= 0.75 * min_share * col("total_tokens"))
    )


def with_country(files: DataFrame) -> DataFrame:
    """Add ``country`` from each path's country=C partition directory, dropping files without one."""
    pattern = "/country=([^/]*)/"
    return files.filter(col("path").rlike(pattern)).withColumn(
        "country", regexp_extract("path", pattern, 1)
    )
