"""Match chart titles to catalog ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode_outer,
    row_number,
    struct,
    try_divide,
    when,
)

from castline.functions.similarity import similarity
from castline.functions.text import null_to_empty
from castline.functions.titles import id_or_empty, id_or_null, normalize_title
from castline.operators.charts import (
    build_normalized_title_lookup,
    with_chart_date,
    with_normalized_title,
)
from castline.operators.payloads import (
    APIS,
    INDEX,
    STORE,
    parse_search_hits,
    filter_valid_responses,
)
from castline.operators.ranking import RANKING_KEY
from castline.operators.similarity_join import find_similar_matches
from castline.operators.sizing import measure
from castline.schemas import ENTRY_KEY
from castline.validation import require_between, require_one_of, require_positive_int

# The threshold is exclusive: a match must score strictly above it.
MATCH_THRESHOLD = 90
CANDIDATES_PER_SEARCH = 3
ID_REQUIREMENTS = ("both", "any")
UNKNOWN_CATEGORY = "Unknown"


def find_best_search_matches(
    responses: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    candidate_limit: int = CANDIDATES_PER_SEARCH,
) -> DataFrame:
    """Return the most similar hit for each api and search_term, or nulls if none exceeds the threshold.

    Only the first ``candidate_limit`` hits of the latest valid response are considered. Ties go to the earlier hit.
    """
    require_between("threshold", threshold, 0, 100)
    require_positive_int("candidate_limit", candidate_limit)
    search_key = ["api", "search_term"]
    hits = F.slice(parse_search_hits(), 1, candidate_limit).alias("hits")
    score = similarity(col("normalized_title"), normalize_title(col("hit.title")))
    match = struct("similarity", -col("place"), "hit.podcast_id", "hit.title")
    return (
        filter_valid_responses(responses.filter("request_key IS NOT NULL"), "search")
        .groupBy("api", col("request_key").alias("search_term"))
        .agg(F.max(struct("fetched_at", "response_id", hits))["hits"].alias("hits"))
        .transform(with_normalized_title, "search_term")
        .select(
            *search_key,
            "normalized_title",
            posexplode_outer("hits").alias("place", "hit"),
        )
        .withColumn("similarity", score)
        .groupBy(*search_key)
        .agg(F.max(when(col("similarity") > threshold, match)).alias("best"))
        .select(
            *search_key,
            "best.podcast_id",
            col("best.title").alias("matched_title"),
            "best.similarity",
        )
    )


def resolve_ids(
    ranking: DataFrame,
    responses: DataFrame,
    require: str = "both",
    threshold: float = MATCH_THRESHOLD,
    candidate_limit: int = CANDIDATES_PER_SEARCH,
) -> DataFrame:
    """Fill a master ranking's missing ids from search results and keep shows with 'both' or 'any' of the ids.

    Positions are renumbered; scores are unchanged. Only search responses for ranked titles are parsed.
    """
    require_one_of("require", require, ID_REQUIREMENTS)
    ranked = measure(ranking)
    search_terms = ranked.for_join(
        ranked.frame.select(col("podcast_title").alias("request_key"))
    )
    matched_ids = (
        find_best_search_matches(
            responses.join(search_terms, "request_key", "left_semi"),
            threshold,
            candidate_limit,
        )
        .groupBy(col("search_term").alias("podcast_title"))
        .agg(
            *(
                F.max(when(col("api") == api, col("podcast_id"))).alias(f"{api}_id")
                for api in APIS
            )
        )
    )
    resolved = ranked.frame.join(
        ranked.for_join(matched_ids), "podcast_title", "left"
    ).withColumns(
        {
            "itunes_id": null_to_empty(
                coalesce(id_or_null(col("itunes_id")), "store_id")
            ),
            "podcasting_index_id": null_to_empty(col("index_id")),
        }
    )
    has_store_id = col("itunes_id") != ""
    has_index_id = col("podcasting_index_id") != ""
    return resolved.filter(
        has_store_id & has_index_id
        if require == "both"
        else has_store_id | has_index_id
    ).select(
        *RANKING_KEY,
        row_number()
        .over(Window.partitionBy(*RANKING_KEY).orderBy("position"))
        .alias("position"),
        "clustered_title",
        "podcast_title",
        "rank",
        "borda_score",
        "scraped_at",
        "itunes_id",
        "podcasting_index_id",
    )


def backfill_ids(entries: DataFrame, matches: DataFrame) -> DataFrame:
    """Backfill chart entries with store ids from search matches and report the outcome for each entry.

    If any entry for a given day and title is missing its id, all entries for that day and title get
    the matched id so that they stay consistent.
    """
    join_keys = ["chart_date", "podcast_title"]
    dated = with_chart_date(entries).select(
        *ENTRY_KEY, *join_keys, id_or_empty(col("itunes_id")).alias("old_id")
    )
    old_id = col("old_id")
    new_id = coalesce("podcast_id", "old_id")
    store_ids = matches.filter(
        (col("api") == STORE) & (col("podcast_id") != "")
    ).select(col("search_term").alias("podcast_title"), "podcast_id")
    id_updates = measure(
        dated.filter(old_id == "")
        .select(join_keys)
        .distinct()
        .join(store_ids, "podcast_title")
    )
    outcome = (
        when(new_id == "", "missing")
        .when(old_id == "", "filled")
        .when(old_id != new_id, "replaced")
    )
    return (
        dated.distinct()
        .join(id_updates.for_join(), join_keys, "left")
        .select(
            *ENTRY_KEY,
            "podcast_title",
            new_id.alias("itunes_id"),
            outcome.otherwise("kept").alias("outcome"),
        )
    )


def match_catalog(
    entries: DataFrame, shows: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return the most similar catalog show above the threshold for each normalized chart title and api.

    Shows are grouped by normalized title before comparison. Ties go to the lexicographically smallest id.
    """
    catalog_titles = measure(
        with_normalized_title(shows, "title")
        .groupBy("api", col("normalized_title").alias("text_b"))
        .agg(F.min("podcast_id").alias("podcast_id"), count("*").alias("shows"))
    )
    chart_titles = build_normalized_title_lookup(entries).select("normalized_title")
    return (
        find_similar_matches(
            chart_titles, catalog_titles.frame.select("text_b"), threshold
        )
        .filter(col("similarity") > threshold)
        .join(catalog_titles.for_join(), "text_b")
        .groupBy(col("text_a").alias("normalized_title"), "api")
        .agg(
            F.min(struct(-col("similarity"), "podcast_id"))["podcast_id"].alias(
                "podcast_id"
            ),
            F.max("similarity").alias("similarity"),
            F.sum("shows").alias("candidate_count"),
        )
    )


def compute_category_shares(resolved: DataFrame, shows: DataFrame) -> DataFrame:
    """Compute each index category's share of the total ranking score per day and country.

    A show's score is split equally among its categories.
    """
    lookup = shows.filter(col("api") == INDEX).select(
        col("podcast_id").alias("podcasting_index_id"), "categories"
    )
    names = array_distinct(array_compact("categories"))
    categories = when(array_size(names) > 0, names).otherwise(
        array(lit(UNKNOWN_CATEGORY))
    )
    return (
        resolved.join(lookup, "podcasting_index_id", "left")
        .withColumn("part", col("borda_score") / array_size(categories))
        .withColumn("category", explode(categories))
        .groupBy(*RANKING_KEY, "category")
        .agg(
            count("*").alias("show_count"),
            F.min("position").alias("best_position"),
            F.sum("part").alias("score"),
        )
        .withColumn(
            "share",
            try_divide("score", F.sum("score").over(Window.partitionBy(*RANKING_KEY))),
        )
    )
