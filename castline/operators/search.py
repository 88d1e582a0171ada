"""Execute batches of searches against the postings of the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    sort_array,
    struct,
)

from castline.operators.lemmas import with_lemmas
from castline.operators.ordered import number_rows
from castline.operators.sizing import SizedFrame, measure

# Up to this many lemmas are pushed down as a scan filter, which skips most of the index. Larger sets use a semi join.
_MAX_FILTER_LEMMAS = 100


def _filter_postings_by_terms(postings: DataFrame, terms: SizedFrame) -> SizedFrame:
    lemmas = terms.frame.select("lemma").distinct()
    if terms.rows <= _MAX_FILTER_LEMMAS:
        return measure(
            postings.filter(col("lemma").isin([lemma for (lemma,) in lemmas.collect()]))
        )
    return measure(postings.join(terms.for_join(lemmas), "lemma", "left_semi"))


def execute_searches(
    searches: DataFrame, postings: DataFrame, words: SizedFrame
) -> DataFrame:
    """For each search_id and text, return the files containing all its lemmas, ranked by occurrence count.

    segment_ids lists the paragraphs containing every lemma, and first_start_s is when any is first spoken. Candidate
    files come from the rarest lemma, so common lemmas cost one lookup per candidate instead of a full posting list.
    """
    lemmas = with_lemmas(
        searches.select("search_id", "text").dropna().distinct(), words
    )
    terms = measure(
        lemmas.select("search_id", explode(array_distinct("finished")).alias("lemma"))
    )
    term_postings = _filter_postings_by_terms(postings, terms)
    file_counts = terms.for_join(term_postings.frame.groupBy("lemma").count())
    # A lemma missing from the index has a null count and sorts as the rarest, so its search has no candidates.
    search_plans = (
        terms.frame.join(file_counts, "lemma", "left")
        .groupBy("search_id")
        .agg(
            F.min(struct("count", "lemma"))["lemma"].alias("lemma"),
            collect_list("lemma").alias("lemmas"),
        )
    )
    segment_id_lists = collect_list("segment_ids")
    hits = (
        term_postings.frame.join(terms.for_join(search_plans), "lemma")
        .select(
            "search_id",
            "path",
            array_size("lemmas").alias("wanted"),
            explode("lemmas").alias("lemma"),
        )
        .join(term_postings.for_join(), ["lemma", "path"])
        .groupBy("search_id", "path", "wanted")
        .agg(
            count("*").alias("held"),
            F.sum("occurrences").alias("occurrences"),
            sort_array(
                aggregate(segment_id_lists, get(segment_id_lists, 0), array_intersect)
            ).alias("segment_ids"),
            F.min("first_start_s").alias("first_start_s"),
        )
        .filter("held = wanted")
    )
    ranked = number_rows(hits, ["search_id"], [desc("occurrences"), "path"], "position")
    position = col("position").cast("int")
    return ranked.select(
        "search_id", "path", position, "occurrences", "segment_ids", "first_start_s"
    )
