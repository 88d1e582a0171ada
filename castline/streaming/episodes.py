"""Streaming job that detects new playable episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_subtract, unix_seconds

from castline.functions.uris import audio_url_or_null
from castline.operators.catalog import EPISODE_KEY, extract_episode_observations
from castline.schemas import API_RESPONSES
from castline.sources.merge_table import MergeOnReadTable
from castline.streaming.base import StreamJob

_EPISODE_FIELDS = ("episode_title", "release_date", "audio_source")
_NEW_EPISODES_SCHEMA = (
    "api string, podcast_id string, episode_id string, first_seen timestamp, response_id bigint, "
    "position int, episode_title string, release_date bigint, audio_source string"
)


def _keep_earliest(sightings: DataFrame) -> DataFrame:
    earliest = F.min(struct("first_seen", "response_id", "position", *_EPISODE_FIELDS))
    return (
        sightings.groupBy(*EPISODE_KEY)
        .agg(earliest.alias("earliest"))
        .select(*EPISODE_KEY, "earliest.*")
    )


class NewEpisodes(StreamJob):
    """Maintains one row per playable episode, taken from the earliest lookup response in which it is playable."""

    input_schema = API_RESPONSES

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._announced = MergeOnReadTable(
            spark, f"{self.output_dir}/announced", _NEW_EPISODES_SCHEMA, _keep_earliest
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return extract_episode_observations(stream_df).filter(
            audio_url_or_null(col("audio_source")).isNotNull()
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._announced.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        delay = try_subtract(unix_seconds("first_seen"), col("release_date"))
        return self._announced.read().select(
            *EPISODE_KEY, *_EPISODE_FIELDS, "first_seen", delay.alias("delay_seconds")
        )
