"""Streaming job that updates the master rankings as chart entries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castline.operators.charts import with_chart_date
from castline.operators.ranking import RankingSettings, rank_shows
from castline.schemas import CHART_ENTRIES
from castline.scratch import materialize
from castline.sources.dated_table import DatePartitionedTable
from castline.sources.merge_table import MergeOnReadTable, all_rows
from castline.streaming.base import StreamJob
from castline.streaming.known_pairs import SimilarPairStore

_ENTRIES_SCHEMA = f"chart_date date, {CHART_ENTRIES}"
MASTER_RANKING_SCHEMA = (
    "country string, position int, clustered_title string, podcast_title string, source string, "
    "rank double, borda_score double, scraped_at timestamp, itunes_id string"
)


class LiveRankings(StreamJob):
    """Recomputes rankings for a batch's dates from all their entries and overwrites only those partitions.

    A single late row can truncate every list for its country or change a cluster's canonical title, so a
    date's ranking cannot be updated incrementally. Dates are independent, however, and most titles recur, so
    the results of the expensive similarity search are reused across batches.
    """

    input_schema = CHART_ENTRIES

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        settings: RankingSettings = RankingSettings(),
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._settings = settings
        self._received = MergeOnReadTable(
            spark,
            f"{self.output_dir}/entries",
            _ENTRIES_SCHEMA,
            all_rows,
            by_day="chart_date",
        )
        self._rankings = DatePartitionedTable(
            spark, f"{self.output_dir}/rankings", MASTER_RANKING_SCHEMA, bounded=True
        )
        self._pairs = SimilarPairStore(spark, f"{self.output_dir}/title-pairs")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_chart_date(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._received.upsert(batch_df, batch_id)
        affected_partitions = set(self._rankings.partitions_in(batch_df))
        if not affected_partitions:
            return
        entries_df = self._received.read([day for (day,) in affected_partitions])
        ranking_df = rank_shows(
            entries_df, self._settings, with_charts=False, find_pairs=self._pairs.find
        )
        written_partitions, _ = self._rankings.write(materialize(ranking_df))
        self._rankings.write_empty(
            (affected_partitions - written_partitions) & self._rankings.finished()
        )

    def result(self) -> DataFrame:
        return self._rankings.read()
