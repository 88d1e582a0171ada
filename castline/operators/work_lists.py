"""Join ranked shows to their episodes and build transcription job lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    explode,
    format_string,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from castline.functions.dates import DAY_SECONDS, epoch_day
from castline.functions.uris import DEFAULT_CONNECTION, STORAGE_TYPES, audio_url_or_null
from castline.operators.catalog import (
    EPISODE_FIELDS,
    EPISODES_PER_SHOW,
    SHOW_KEY,
    current_episodes,
    newest_first,
)
from castline.operators.ordered import number_rows, top_n_per_group
from castline.operators.payloads import INDEX, STORE
from castline.operators.ranking import RANKING_KEY
from castline.operators.sizing import measure
from castline.validation import (
    require_bool,
    require_one_of,
    require_positive_int,
    require_non_empty_string,
)

JOBS_PER_COUNTRY = 3


@dataclass(frozen=True)
class TranscriptTarget:
    """Output location for the transcription queue's results."""

    connection: str = DEFAULT_CONNECTION
    storage_type: str = "az"
    storage_unit: str = "media"
    folder: str = "transcriptions"

    def __post_init__(self) -> None:
        require_one_of("storage_type", self.storage_type, STORAGE_TYPES)
        for name in ("connection", "storage_unit", "folder"):
            require_non_empty_string(name, getattr(self, name))

    def uri(self, day: Column, country: Column, job_index: Column) -> Column:
        root = (
            f"{self.connection}+{self.storage_type}://{self.storage_unit}/{self.folder}"
        )
        return format_string(
            "%s/date=%s/country=%s/%d.txt",
            lit(root),
            day.cast("string"),
            country,
            job_index,
        )


def lookback_start(days: int) -> Column:
    """Return the start, in epoch seconds, of the ``days``-day window ending on chart_date (inclusive)."""
    return (unix_date("chart_date").cast("bigint") + 1 - days) * DAY_SECONDS


def attach_episodes(
    resolved_ranking: DataFrame,
    responses: DataFrame,
    limit: int = EPISODES_PER_SHOW,
    lookback_days: int = 1,
    since: Column | int | None = None,
) -> DataFrame:
    """Join each ranked show to its latest episodes in the ``lookback_days`` window ending on its chart date.

    ``since``, in epoch seconds, overrides the window start with an earlier or later time; as a column it may depend
    on chart_date. Episodes come from the index API if the show has an index id, otherwise from the store API. Only
    lookups for ranked shows are parsed, and episodes are capped at ``limit`` per show and day before the join.
    """
    require_positive_int("lookback_days", lookback_days)
    has_index_id = col("podcasting_index_id") != ""
    window_start = lookback_start(lookback_days) if since is None else lit(since)
    last_day = unix_date("chart_date").cast("bigint")
    shows = measure(
        resolved_ranking.select(
            *RANKING_KEY,
            col("clustered_title").alias("podcast_clustered_title"),
            "podcast_title",
            when(has_index_id, "podcasting_index_id")
            .otherwise("itunes_id")
            .alias("podcast_api_id"),
            when(has_index_id, col("podcasting_index_id"))
            .otherwise(col("itunes_id"))
            .alias("podcast_id"),
            "rank",
            "borda_score",
            "scraped_at",
            when(has_index_id, INDEX).otherwise(STORE).alias("api"),
            explode(sequence(least(epoch_day(window_start), last_day), last_day)).alias(
                "release_day"
            ),
        )
    )
    request_keys = shows.for_join(
        shows.frame.select("api", col("podcast_id").alias("request_key"))
    )
    episodes = current_episodes(
        responses.join(request_keys, ["api", "request_key"], "left_semi")
    )
    join_keys = [*SHOW_KEY, "release_day"]
    dated_episodes = episodes.withColumn("release_day", epoch_day(col("release_date")))
    joined = top_n_per_group(dated_episodes, join_keys, newest_first(), limit).join(
        shows.for_join(), join_keys
    )
    if lookback_days > 1 or since is not None:
        in_window = joined.filter(col("release_date") >= window_start)
        joined = top_n_per_group(
            in_window, [*RANKING_KEY, "podcast_clustered_title"], newest_first(), limit
        )
    show_columns = [
        name for name in shows.frame.columns if name not in ("api", "release_day")
    ]
    return joined.select(
        *show_columns, "fetched_at", "episode_id", *EPISODE_FIELDS
    ).withColumn("audio_source", audio_url_or_null(col("audio_source")))


def select_transcription_jobs(
    episodes: DataFrame,
    job_limit: int = JOBS_PER_COUNTRY,
    take_turns: bool = True,
    target: TranscriptTarget = TranscriptTarget(),
    playable_only: bool = False,
) -> DataFrame:
    """Select episodes to transcribe per day and country, and assign each a job_index and an output URI.

    With ``take_turns``, episodes are selected round-robin across shows; otherwise by score alone. An episode
    without audio keeps its slot and is flagged as not submittable, unless ``playable_only`` is set.
    The ranking and episode limits bound the rows per day, so all windows share one shuffle on chart_date.
    """
    require_positive_int("job_limit", job_limit)
    require_bool("take_turns", take_turns)
    if playable_only:
        episodes = episodes.dropna(subset="audio_source")
    episodes = episodes.repartition("chart_date")
    by_score = [desc("borda_score"), asc("rank")]
    show_window = Window.partitionBy(*RANKING_KEY, "podcast_id").orderBy(
        *by_score, *newest_first(), "podcast_clustered_title"
    )
    order = (
        ["turn", *by_score, "podcast_id"]
        if take_turns
        else [*by_score, "podcast_id", "turn"]
    )
    day_window = Window.partitionBy("chart_date").orderBy(desc("country"), "slot")
    return (
        top_n_per_group(
            episodes.withColumn("turn", row_number().over(show_window)),
            RANKING_KEY,
            order,
            job_limit,
            "slot",
        )
        .withColumn("job_index", row_number().over(day_window) - 1)
        .withColumn(
            "output", target.uri(col("chart_date"), col("country"), col("job_index"))
        )
        .withColumnRenamed("audio_source", "input")
        .withColumn("is_submittable", col("input").isNotNull())
        .drop("slot")
    )


def prioritize_backlog(episodes: DataFrame, resolved_ranking: DataFrame) -> DataFrame:
    """Number all playable index API episodes round-robin across shows, highest score first within each round."""
    best_score = F.round(F.max("borda_score"), 9).alias("best_score")
    scores = measure(
        resolved_ranking.groupBy(col("podcasting_index_id").alias("podcast_id")).agg(
            best_score
        )
    )
    playable = episodes.filter(
        (col("api") == INDEX) & audio_url_or_null(col("audio_source")).isNotNull()
    ).select(
        "podcast_id", "episode_id", "release_date", col("audio_source").alias("input")
    )
    ranked = number_rows(playable, ["podcast_id"], newest_first(), "turn").drop(
        "release_date"
    )
    order = ["turn", desc_nulls_last("best_score"), "podcast_id"]
    backlog = number_rows(
        ranked.join(scores.for_join(), "podcast_id", "left"),
        [],
        order,
        "job_index",
        start=0,
    )
    return backlog.select(
        "job_index",
        "podcast_id",
        "episode_id",
        col("turn").cast("int"),
        "best_score",
        "input",
    )
