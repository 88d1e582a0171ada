"""Similar title pairs, persisted across batches so that only new titles need a similarity search."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_and, col, explode, lit

from castline.operators.form_clusters import pairs_unless_crowded
from castline.operators.similarity_join import pairs_involving, pairs_within
from castline.operators.sizing import SizedFrame, measure
from castline.sources.merge_table import MergeOnReadTable, all_rows
from castline.streaming.base import collect_distinct_dates

# A null text_b marks text_a as processed: it has been compared with every other processed text in its period.
_PAIRS_SCHEMA = "period date, text_a string, text_b string, similarity double"


def _rows_to_store(new_texts: SizedFrame, pairs: SizedFrame) -> DataFrame:
    exploded_df = pairs.frame.withColumn("text", explode(array("text_a", "text_b")))
    period_pairs_df = (
        exploded_df.join(new_texts.for_join(), "text").drop("text").distinct()
    )
    return period_pairs_df.unionByName(
        new_texts.frame.withColumnRenamed("text", "text_a"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class SimilarPairStore:
    """Stores each period's processed texts and similar pairs. Both commit in one load, so a failure loses no pairs."""

    spark: SparkSession
    path: str

    def find(
        self, forms: SizedFrame, by_period: SizedFrame, threshold: float
    ) -> SizedFrame | None:
        """Implement ``PairFinder``. Texts that would make the stored set too dense are searched but not persisted."""
        table = MergeOnReadTable(
            self.spark,
            f"{self.path}/threshold-{threshold}",
            _PAIRS_SCHEMA,
            all_rows,
            by_day="period",
        )
        periods = collect_distinct_dates(forms.frame, col("period"))
        processed_df = (
            table.read(periods)
            .filter("text_b IS NULL")
            .select("text_a", "period", lit(False))
        )
        combined_df = forms.frame.select(
            "text", "period", lit(True).alias("is_new")
        ).union(processed_df)
        flagged_texts = measure(
            combined_df.groupBy("text", "period").agg(
                bool_and("is_new").alias("is_new")
            )
        )
        all_texts = replace(flagged_texts, frame=flagged_texts.frame.drop("is_new"))
        new_texts = measure(flagged_texts.frame.filter("is_new").drop("is_new"))
        if new_texts.rows:
            # A one-sided join compares pairs of new texts twice, so it is cheaper only if fewer than half are new.
            join_fn = (
                partial(pairs_involving, new_texts)
                if 2 * new_texts.rows < all_texts.rows
                else pairs_within
            )
            pairs = pairs_unless_crowded(all_texts, all_texts, threshold, join_fn)
            if pairs is None:
                return pairs_unless_crowded(forms, by_period, threshold)
            table.upsert(_rows_to_store(new_texts, pairs))
        return measure(table.read(periods).dropna().drop("period").distinct())
