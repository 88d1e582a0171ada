"""Parse raw responses from the two catalog APIs, 'store' and 'index', into a common schema.

These functions work row by row and keep duplicate responses. Aggregations that pick one record per key
are unaffected by duplicates; callers that list rows add ``distinct()``. Neither case shuffles payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    lit,
    map_values,
    posexplode,
    rint,
    struct,
    transform,
    when,
)

from castline.functions.arrays import prevent_inlining
from castline.functions.dates import iso_to_epoch
from castline.functions.json_text import is_json_object, parse_validated_json
from castline.functions.text import null_to_empty
from castline.operators.sizing import ensure_parallelism
from castline.schemas import INDEX_EPISODES, INDEX_SEARCH, STORE_EPISODES, STORE_SEARCH

STORE, INDEX = "store", "index"
APIS = (STORE, INDEX)


def filter_valid_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the endpoint's successful responses whose payload is a single complete JSON object."""
    successful = ensure_parallelism(
        responses.filter((col("endpoint") == endpoint) & (col("http_status") == 200))
    )
    return (
        successful.withColumn("whole", prevent_inlining(is_json_object(col("payload"))))
        .filter("whole")
        .drop("whole")
    )


def response_rejection_reason() -> Column:
    """Return the reason a response is rejected, or null if it is valid."""
    return (
        when(~col("http_status").eqNullSafe(200), "http_error")
        .when(col("payload").isNull(), "no_payload")
        .when(~is_json_object(col("payload")), "malformed_json")
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct rejected responses, with the rejection reason in place of the payload."""
    return (
        responses.withColumn("reason", response_rejection_reason())
        .dropna(subset="reason")
        .drop("payload")
        .distinct()
    )


def _by_api(store_value: Column, index_value: Column) -> Column:
    return when(col("api") == STORE, store_value).otherwise(index_value)


def _payload_array(schema: str) -> Column:
    """Parse the payload and return the single array field defined by ``schema``."""
    return parse_validated_json(col("payload"), schema)[schema.split()[0]]


def parse_search_hits() -> Column:
    """Parse a valid search response into an array of (podcast_id, title, categories) structs."""

    def to_hit(podcast_id: Column, title: Column, categories: Column) -> Column:
        return struct(
            null_to_empty(podcast_id).alias("podcast_id"),
            null_to_empty(title).alias("title"),
            coalesce(categories, array()).alias("categories"),
        )

    return _by_api(
        transform(
            _payload_array(STORE_SEARCH),
            lambda s: to_hit(s["collectionId"], s["collectionName"], s["genres"]),
        ),
        transform(
            _payload_array(INDEX_SEARCH),
            lambda s: to_hit(s["id"], s["title"], map_values(s["categories"])),
        ),
    )


def extract_search_candidates(responses: DataFrame) -> DataFrame:
    """Return one row per search hit, with its 1-based position."""
    return (
        filter_valid_responses(responses, "search")
        .select("*", posexplode(parse_search_hits()).alias("place", "hit"))
        .select(
            "response_id",
            (col("place") + 1).alias("position"),
            "api",
            col("request_key").alias("search_term"),
            "fetched_at",
            "hit.*",
        )
    )


def _explode_episodes(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return one row per episode, as a struct in the ``store`` or ``index`` column, with its 1-based position."""
    episode_arrays = [
        coalesce(when(col("api") == api, _payload_array(schema)), array()).alias(api)
        for api, schema in ((STORE, STORE_EPISODES), (INDEX, INDEX_EPISODES))
    ]
    metadata_cols = ["response_id", "api", "request_key", "fetched_at"]
    return (
        filter_valid_responses(responses, endpoint)
        .select(*metadata_cols, *episode_arrays)
        .select(
            *metadata_cols,
            posexplode(arrays_zip(STORE, INDEX)).alias("place", "element"),
        )
        .select(*metadata_cols, (col("place") + 1).alias("position"), "element.*")
    )


def _episode_fields() -> list[Column]:
    store, index = col(STORE), col(INDEX)
    store_seconds = rint(store["trackTimeMillis"] / 1000).try_cast("int")
    return [
        null_to_empty(_by_api(store["trackId"], index["id"])).alias("episode_id"),
        null_to_empty(_by_api(store["trackName"], index["title"])).alias(
            "episode_title"
        ),
        _by_api(iso_to_epoch(store["releaseDate"]), index["datePublished"]).alias(
            "release_date"
        ),
        coalesce(_by_api(store_seconds, index["duration"]), lit(0)).alias("duration"),
        _by_api(lit(None), null_to_empty(index["transcriptUrl"])).alias(
            "transcription"
        ),
        null_to_empty(_by_api(store["trackViewUrl"], index["enclosureUrl"])).alias(
            "audio_source"
        ),
    ]


def extract_lookup_episodes(responses: DataFrame) -> DataFrame:
    """Return one row per episode in a show lookup, dropping the record the store includes for the show itself."""
    episodes = _explode_episodes(responses, "episodes").select(
        "response_id",
        "position",
        "api",
        col("request_key").alias("podcast_id"),
        "fetched_at",
        *_episode_fields(),
    )
    return episodes.filter(
        ~((col("api") == STORE) & col("episode_id").eqNullSafe(col("podcast_id")))
    )


def extract_polled_episodes(responses: DataFrame) -> DataFrame:
    """Return one row per episode in a recent-episodes poll. Only the index API provides feed_id and feed_title."""
    index = col(INDEX)
    return _explode_episodes(responses, "recent").select(
        "response_id",
        "position",
        "api",
        "fetched_at",
        _by_api(lit(None), null_to_empty(index["feedId"])).alias("feed_id"),
        _by_api(lit(None), null_to_empty(index["feedTitle"])).alias("feed_title"),
        *_episode_fields(),
    )
