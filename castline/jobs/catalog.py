"""Storage for the show and episode catalog and the chart title registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from castline.operators.catalog import (
    EPISODE_FIELDS,
    EPISODE_KEY,
    SHOW_KEY,
    extract_episode_observations,
    merge_episodes,
    merge_shows,
    extract_show_observations,
)
from castline.operators.clusters import (
    CLUSTER_THRESHOLD,
    TITLE_FORMS,
    WORD_SORTED,
    register_titles,
)
from castline.operators.payloads import get_rejected_responses
from castline.sources.merge_table import MergeOnReadTable, distinct_rows
from castline.validation import require_one_of

# Each row records its source observation so that older, late-arriving data can't overwrite it.
_OBSERVATION_SCHEMA = (
    "fetched_at timestamp, response_id bigint, position int, first_seen timestamp"
)
SHOWS_SCHEMA = f"api string, podcast_id string, title string, categories array<string>, {_OBSERVATION_SCHEMA}"
EPISODES_SCHEMA = (
    "api string, podcast_id string, episode_id string, episode_title string, release_date bigint, "
    f"duration int, transcription string, audio_source string, {_OBSERVATION_SCHEMA}"
)
UNUSABLE_RESPONSES_SCHEMA = (
    "response_id bigint, api string, endpoint string, request_key string, fetched_at timestamp, "
    "http_status int, reason string"
)
TITLES_SCHEMA = (
    "normalized_title string, show_title string, first_seen date, last_seen date, "
    "seen struct<chart_date date, job_id bigint, rank int>"
)


class CatalogStore:
    """Stores the latest observation of each show and episode. Loads may overlap, repeat or arrive out of order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shows = MergeOnReadTable(
            spark, f"{path}/shows", SHOWS_SCHEMA, merge_shows
        )
        self._episodes = MergeOnReadTable(
            spark, f"{path}/episodes", EPISODES_SCHEMA, merge_episodes
        )
        self.unusable = MergeOnReadTable(
            spark, f"{path}/unusable", UNUSABLE_RESPONSES_SCHEMA, distinct_rows
        )

    def set_aside(self, responses: DataFrame) -> None:
        """Quarantine responses that produce no rows, along with the rejection reason."""
        self.unusable.upsert(get_rejected_responses(responses))

    def load_searches(self, responses: DataFrame) -> None:
        self._shows.upsert(extract_show_observations(responses))

    def load_lookups(self, responses: DataFrame) -> None:
        self._episodes.upsert(extract_episode_observations(responses))

    def shows(self) -> DataFrame:
        last_seen = col("fetched_at").alias("last_seen")
        return self._shows.read().select(
            *SHOW_KEY, "title", "categories", "first_seen", last_seen
        )

    def episodes(self) -> DataFrame:
        return self._episodes.read().select(
            *EPISODE_KEY, *EPISODE_FIELDS, "fetched_at", "first_seen"
        )


def _merge_titles(rows: DataFrame) -> DataFrame:
    return rows.groupBy("normalized_title", "show_title", "seen").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


class TitleRegistry:
    """Maps each normalized chart title to a show. Once assigned, a mapping never changes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: float = CLUSTER_THRESHOLD,
        similarity: str = WORD_SORTED,
    ) -> None:
        require_one_of("similarity", similarity, TITLE_FORMS)
        self._table = MergeOnReadTable(spark, path, TITLES_SCHEMA, _merge_titles)
        self._threshold = threshold
        self._form = TITLE_FORMS[similarity]

    def merge(self, entries: DataFrame) -> None:
        """Upsert titles from chart entries, registering new ones and extending the date range of existing ones."""
        existing_titles = self._table.read() if self._table.exists() else None
        self._table.upsert(
            register_titles(entries, existing_titles, self._threshold, self._form)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("seen")
