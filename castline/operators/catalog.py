"""Build deduplicated show and episode tables from overlapping catalog observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    inline,
    lit,
    percentile,
    struct,
    unix_seconds,
    when,
)

from castline.functions.dates import DAY_SECONDS, epoch_day, epoch_to_text
from castline.functions.uris import audio_url_or_null
from castline.operators.ordered import (
    find_consecutive_runs,
    in_order,
    max_before,
    top_n_per_group,
)
from castline.operators.payloads import (
    APIS,
    STORE,
    extract_lookup_episodes,
    extract_polled_episodes,
    extract_search_candidates,
)
from castline.validation import Names, as_names, require_between, require_one_of

SHOW_KEY = ("api", "podcast_id")
EPISODE_KEY = (*SHOW_KEY, "episode_id")
EPISODE_FIELDS = (
    "episode_title",
    "release_date",
    "duration",
    "transcription",
    "audio_source",
)

EPISODES_PER_SHOW = 5
# Maximum number of episodes that either API returns for one show.
MAX_EPISODE_LIMIT = 3000


def _get_latest_records(
    sightings: DataFrame, key: tuple[str, ...], fields: tuple[str, ...]
) -> DataFrame:
    """Return the latest record for each key, with the key's earliest first_seen."""
    recency = ("fetched_at", "response_id", (-col("position")).alias("earliness"))
    return (
        sightings.groupBy(*key)
        .agg(
            F.max(struct(*recency, *fields)).alias("newest"),
            F.min("first_seen").alias("first_seen"),
        )
        .select(*key, "newest.*", "first_seen")
        .withColumn("position", -col("earliness"))
        .drop("earliness")
    )


def extract_show_observations(responses: DataFrame) -> DataFrame:
    """Return the search candidates that have a show id."""
    candidates = extract_search_candidates(responses).filter(col("podcast_id") != "")
    return candidates.withColumn("first_seen", col("fetched_at"))


def extract_episode_observations(responses: DataFrame) -> DataFrame:
    """Return the episodes from lookup responses that have both a show id and an episode id."""
    episodes = extract_lookup_episodes(responses).filter(
        (col("podcast_id") != "") & (col("episode_id") != "")
    )
    return episodes.withColumn("first_seen", col("fetched_at"))


def merge_shows(sightings: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per show. The result can be merged with more observations in any order."""
    return _get_latest_records(sightings, SHOW_KEY, ("title", "categories"))


def merge_episodes(sightings: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per episode. The result can be merged with more observations in any order."""
    return _get_latest_records(sightings, EPISODE_KEY, EPISODE_FIELDS)


def current_shows(responses: DataFrame) -> DataFrame:
    return merge_shows(extract_show_observations(responses))


def current_episodes(responses: DataFrame) -> DataFrame:
    return merge_episodes(extract_episode_observations(responses))


def build_title_history(responses: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each show's title. Reverting to an earlier title creates a new version."""
    titled = extract_show_observations(responses).filter(col("title") != "")
    order_by = ["fetched_at", "response_id", "position"]
    runs = find_consecutive_runs(
        titled.select(*SHOW_KEY, *order_by, "title").distinct(),
        SHOW_KEY,
        order_by,
        "title",
    )
    return runs.select(
        *SHOW_KEY,
        col("run_no").cast("int").alias("version"),
        "title",
        col("first.fetched_at").alias("valid_from"),
        col("next.fetched_at").alias("valid_to"),
        col("run_length").alias("sightings"),
    )


def episode_limit(api: str, limit: int) -> int:
    """Return the API's effective episode limit. The store rejects out-of-range values; the index clamps them."""
    require_one_of("api", api, APIS)
    if api == STORE:
        require_between("limit", limit, 1, MAX_EPISODE_LIMIT)
    return min(max(limit, 1), MAX_EPISODE_LIMIT)


def newest_first() -> list[Column]:
    return [desc_nulls_last("release_date"), asc("episode_id")]


def latest_episodes(
    episodes: DataFrame, limit: int = EPISODES_PER_SHOW, apis: Names = None
) -> DataFrame:
    """Return each show's latest episodes that have a release date. URLs that aren't playable audio become null."""
    apis = as_names(apis) or APIS
    limit = min(episode_limit(api, limit) for api in apis)
    dated_episodes = episodes.filter(col("api").isin(*apis)).dropna(
        subset="release_date"
    )
    return top_n_per_group(
        dated_episodes, SHOW_KEY, newest_first(), limit, "recency"
    ).select(
        *SHOW_KEY,
        "recency",
        "episode_id",
        "episode_title",
        "release_date",
        "duration",
        audio_url_or_null(col("audio_source")).alias("audio_source"),
    )


def recent_feed(
    responses: DataFrame, limit: int = EPISODES_PER_SHOW, lookback_days: int = 1
) -> DataFrame:
    """For each poll of a recent-episodes feed, return the latest episodes released within the lookback period."""
    cutoff = unix_seconds("fetched_at") - lookback_days * DAY_SECONDS
    recent = (
        extract_polled_episodes(responses)
        .filter(col("release_date") >= cutoff)
        .distinct()
    )
    return top_n_per_group(
        recent, ["response_id"], [desc("release_date"), "position"], limit, "recency"
    ).select(
        "response_id",
        "recency",
        "api",
        "feed_id",
        "feed_title",
        "episode_id",
        "episode_title",
        "release_date",
        epoch_to_text(col("release_date")).alias("released_text"),
        "duration",
        "audio_source",
    )


def compute_publishing_profile(episodes: DataFrame) -> DataFrame:
    """Compute each show's publishing frequency and playable audio totals.

    The median gap is exact and needs one counter per distinct gap. Since a show's gaps sum to the time span
    of its releases, there are at most sqrt(2 * span) distinct gaps, regardless of the episode count.
    """
    release_date = col("release_date")
    is_playable = audio_url_or_null(col("audio_source")).isNotNull()
    per_timestamp = episodes.groupBy(*SHOW_KEY, release_date).agg(
        count("*").alias("episodes"),
        count_if(is_playable).alias("playable"),
        F.sum(when(is_playable, greatest("duration", lit(0))).otherwise(0)).alias(
            "seconds"
        ),
    )
    ordered_releases = in_order(per_timestamp, SHOW_KEY, ["release_date"])
    gap_counts = array(
        struct(
            (release_date.cast("double") - col("previous")).alias("gap"),
            lit(1).cast("bigint").alias("times"),
        ),
        struct(lit(0.0).alias("gap"), (col("episodes") - 1).alias("times")),
    )
    medians = (
        ordered_releases.with_running(previous=max_before(release_date))
        .rows.dropna(subset="release_date")
        .select(*SHOW_KEY, inline(gap_counts))
        .filter(col("times") > 0)
        .groupBy(*SHOW_KEY)
        .agg(percentile("gap", 0.5, col("times")).alias("median_gap_s"))
    )
    totals = (
        ordered_releases.rows.groupBy(*SHOW_KEY, epoch_day(release_date).alias("day"))
        .agg(
            *(F.sum(name).alias(name) for name in ("episodes", "playable", "seconds")),
            F.min(release_date).alias("first"),
            F.max(release_date).alias("last"),
        )
        .groupBy(*SHOW_KEY)
        .agg(
            F.sum("episodes").alias("episode_count"),
            F.min("first").alias("first_release"),
            F.max("last").alias("last_release"),
            F.max(when(col("day").isNotNull(), col("episodes")).otherwise(0)).alias(
                "busiest_day_count"
            ),
            F.sum("playable").alias("playable_count"),
            F.sum("seconds").alias("playable_seconds"),
        )
    )
    return totals.join(medians, list(SHOW_KEY), "left").select(
        *SHOW_KEY,
        "episode_count",
        "first_release",
        "last_release",
        "median_gap_s",
        "busiest_day_count",
        "playable_count",
        "playable_seconds",
    )
