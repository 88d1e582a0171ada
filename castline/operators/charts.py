"""Filter, enrich and validate stored chart entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    shiftright,
    when,
)

from castline.functions.arrays import bit_mask, prevent_inlining
from castline.functions.dates import utc_date
from castline.functions.text import is_blank
from castline.functions.titles import id_or_null, normalize_title
from castline.operators.sizing import measure, on_all_cores
from castline.schemas import ENTRY_COLUMNS, LIST_KEY
from castline.validation import (
    Names,
    as_names,
    require_columns,
    require_one_of,
    require_positive_int,
)

# Countries that a ranking run accepts.
SUPPORTED_COUNTRIES = ("us", "pl")
ALL_GENRES = "*"
DEFAULT_TOP = 15


def with_chart_date(rows: DataFrame) -> DataFrame:
    """Prepend chart_date, the UTC date of scraped_at, unless the column already exists."""
    if "chart_date" in rows.columns:
        return rows
    return rows.select(utc_date(col("scraped_at")).alias("chart_date"), "*")


def with_normalized_title(rows: DataFrame, title: str = "podcast_title") -> DataFrame:
    return rows.withColumn(
        "normalized_title", prevent_inlining(normalize_title(col(title)))
    )


def require_supported_countries(countries: Names) -> None:
    for country in as_names(countries):
        require_one_of("country", country, SUPPORTED_COUNTRIES)


def filter_by_allowlists(
    rows: DataFrame,
    sources: Names = None,
    platforms: Names = None,
    countries: Names = None,
    genres: Names = None,
) -> DataFrame:
    """Keep the rows that match every allowlist. An empty allowlist matches all values, as does the genre '*'."""
    genres = None if ALL_GENRES in as_names(genres) else genres
    for column, allowlist in zip(
        LIST_KEY, map(as_names, (sources, platforms, countries, genres))
    ):
        if allowlist:
            rows = rows.filter(col(column).isin(*allowlist))
    return rows


def charts_in_scope(
    entries: DataFrame,
    sources: Names = None,
    platforms: Names = None,
    countries: Names = None,
    genres: Names = None,
    top: int = DEFAULT_TOP,
) -> DataFrame:
    """Return the deduplicated entries in scope for a run, with defaults for any missing ranking columns."""
    require_columns(entries, ENTRY_COLUMNS)
    require_supported_countries(countries)
    require_positive_int("top", top)
    defaults = {"podcasting_index_id": lit(""), "borda_score": top + 1 - col("rank")}
    scoped = with_chart_date(
        filter_by_allowlists(entries, sources, platforms, countries, genres).distinct()
    )
    return scoped.select(
        "*",
        *(
            value.alias(name)
            for name, value in defaults.items()
            if name not in entries.columns
        ),
    )


def build_normalized_title_lookup(entries: DataFrame) -> DataFrame:
    """Build a lookup table from each distinct podcast_title to its normalized_title."""
    return with_normalized_title(
        on_all_cores(entries.select("podcast_title").dropna().distinct())
    )


def filter_titled_entries(entries: DataFrame) -> DataFrame:
    """Add chart_date and normalized_title, keeping only entries whose normalized title is non-empty.

    Titles repeat often, so it is cheaper to normalize each once and broadcast the lookup table. If the table is
    too large to broadcast, each row is normalized directly. Neither path shuffles the entries.
    """
    lookup = measure(build_normalized_title_lookup(entries))
    normalized = (
        entries.join(lookup.for_join(), "podcast_title")
        if lookup.is_small
        else with_normalized_title(entries)
    )
    return with_chart_date(normalized.filter(col("normalized_title") != ""))


def validate_scrape_jobs(entries: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count duplicate rows, blank and duplicate titles, rank gaps and missing ids for each scrape job.

    A job is consistent if it succeeded and has entries, or failed and has none.
    """
    require_columns(entries, ENTRY_COLUMNS)
    title = col("podcast_title")
    rank = col("rank")

    def count_distinct_ranks(condition: Column) -> Column:
        return bit_count(bit_or(when(condition, bit_mask(rank % 64)).otherwise(0)))

    # Aggregate ranks into 64-bit bitmaps to deduplicate them without shuffling the duplicate rows.
    blocks = entries.groupBy("job_id", shiftright(rank, 6)).agg(
        count("*").alias("rows"),
        F.max(rank).alias("last_rank"),
        count_distinct_ranks(lit(True)).alias("entries"),
        count_distinct_ranks(is_blank(title)).alias("blanks"),
        count_distinct_ranks(id_or_null(col("itunes_id")).isNull()).alias("without_id"),
    )
    titles = (
        entries.filter(~is_blank(title))
        .select("job_id", title)
        .distinct()
        .selectExpr("job_id", "1 AS titles")
    )
    metrics = {
        "entry_count": "sum(entries)",
        "repeated_rows": "sum(rows - entries)",
        "blank_titles": "sum(blanks)",
        "repeated_titles": "sum(entries - blanks) - count(titles)",
        "missing_ranks": "max(last_rank) - sum(entries)",
        "missing_ids": "sum(without_id)",
    }
    job_metrics = (
        blocks.unionByName(titles, allowMissingColumns=True)
        .groupBy("job_id")
        .agg(*(expr(expression).alias(name) for name, expression in metrics.items()))
    )
    expected_status = when(col("entry_count") > 0, "success").otherwise("failed")
    return (
        jobs.select("job_id", "status")
        .join(job_metrics, "job_id", "full")
        .fillna(0, list(metrics))
        .withColumn("consistent", col("status").eqNullSafe(expected_status))
    )


def find_missing_lists(
    plans: DataFrame, jobs: DataFrame, entries: DataFrame
) -> DataFrame:
    """Find planned lists that have no entries on a scrape day, with a reason: 'not_attempted', 'failed' or 'empty'."""
    day_key = ["chart_date", *LIST_KEY]
    attempts = with_chart_date(jobs)
    # With one value per calendar day, the set is small enough to attach to every planned list.
    scrape_days = attempts.agg(collect_set("chart_date")).scalar()
    expected = (
        plans.select(
            "source", "platform", "genres", explode("countries").alias("country")
        )
        .select("source", "platform", "country", explode("genres").alias("sort_by"))
        .dropna()
        .distinct()
        .withColumn("scrape_days", scrape_days)
        .select(
            explode_outer("scrape_days").alias("chart_date"),
            *LIST_KEY,
            lit("planned").alias("evidence"),
        )
    )
    list_statuses = (
        expected.dropna()
        .union(attempts.select(*day_key, "status"))
        .union(with_chart_date(entries).select(*day_key, lit("entry")))
    )
    statuses = ("planned", "entry", "success", "failed")
    reason = (
        when(col("success"), "empty")
        .when(col("failed"), "failed")
        .otherwise("not_attempted")
    )
    return (
        list_statuses.groupBy(*day_key)
        .agg(*(bool_or(col("evidence") == status).alias(status) for status in statuses))
        .filter(col("planned") & ~col("entry"))
        .select(*day_key, reason.alias("reason"))
    )
