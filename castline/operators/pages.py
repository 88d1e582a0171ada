"""Parse raw chart pages into ranked entries and a scrape status per page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from castline.functions import markup
from castline.functions.arrays import prevent_inlining
from castline.functions.json_text import parse_validated_json, parse_object
from castline.functions.text import null_to_empty, collapse_whitespace
from castline.operators.charts import with_chart_date
from castline.operators.sizing import ensure_parallelism
from castline.schemas import EMBEDDED_CHART, EMBEDDED_SHOW, ENTRY_COLUMNS, LIST_KEY

CARDS = "cards"
TABLE = "table"
EMBEDDED = "embedded"

_PAGE_COLUMNS = ("job_id", *LIST_KEY, "scraped_at")


def _show_struct(title: Column, itunes_id: Column) -> Column:
    return struct(
        title.alias("podcast_title"), null_to_empty(itunes_id).alias("itunes_id")
    )


def _shows_from_titles(titles: Column) -> Column:
    return transform(
        titles, lambda title: _show_struct(collapse_whitespace(title), lit(""))
    )


def _parse_embedded_shows(script: Column) -> Column:
    elements = parse_object(script, EMBEDDED_CHART)["props"]["pageProps"]["podcasts"]
    shows = transform(
        elements, lambda element: parse_validated_json(element, EMBEDDED_SHOW)
    )
    return transform(shows, lambda show: _show_struct(show["name"], show["itunes_id"]))


def _with_titles(pages: DataFrame) -> DataFrame:
    """Add ``titles`` for card and table pages. Steps are not inlined, since each is referenced repeatedly."""
    has_cards = col("layout") == CARDS
    has_table = col("layout") == TABLE
    html = col("html")
    parsed_cols = (col("pieces"), col("elements"))
    card_tokens, table_tokens = (
        markup.split_at_tags(html, tags)
        for tags in (markup.CARD_TAGS, markup.TABLE_TAGS)
    )
    steps = {
        "pieces": when(has_cards, card_tokens).when(has_table, table_tokens),
        "elements": markup.find_elements(col("pieces")),
        "undecoded": when(has_cards, markup.extract_card_titles(*parsed_cols)).when(
            has_table, markup.extract_table_titles(*parsed_cols)
        ),
        "titles": markup.decode_titles(col("undecoded")),
    }
    for name, expr in steps.items():
        pages = pages.withColumn(name, prevent_inlining(expr))
    return pages


def extract_charts(
    pages: DataFrame, layout: str | None = None, keep_copies: bool = False
) -> DataFrame:
    """Return one row per distinct page with its ``shows`` in chart order, optionally filtered by ``layout``.

    ``shows`` is null if the scrape failed. An embedded page with no data script succeeds with no shows,
    while one with a malformed script fails. Deduplication runs after extraction to avoid shuffling HTML.
    Callers that deduplicate in their own shuffle can set ``keep_copies`` to skip this one.
    """
    scripts = col("scripts")
    shows = when(array_size(scripts) == 0, array()).otherwise(
        _parse_embedded_shows(get(scripts, 0))
    )
    pages = ensure_parallelism(
        pages.filter(col("layout") == layout) if layout else pages
    )
    embedded_scripts = when(
        col("layout") == EMBEDDED, markup.extract_data_scripts(col("html"))
    )
    pages = pages.withColumn("scripts", prevent_inlining(embedded_scripts))
    if layout != EMBEDDED:
        pages = _with_titles(pages)
        shows = coalesce(_shows_from_titles(col("titles")), shows)
    charts = pages.select(*_PAGE_COLUMNS, prevent_inlining(shows).alias("shows"))
    return with_chart_date(charts if keep_copies else charts.distinct())


def explode_chart_entries(charts: DataFrame) -> DataFrame:
    """Return one chart entry per extracted show, ranked by its 1-based position on the page."""
    return (
        charts.select(
            "chart_date", *_PAGE_COLUMNS, posexplode("shows").alias("place", "show")
        )
        .select("*", (col("place") + 1).alias("rank"), "show.*")
        .select("chart_date", *ENTRY_COLUMNS)
    )


def get_page_status(charts: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each page's scrape status and entry count, plus any ``extra_cols``."""
    return charts.select(
        "chart_date",
        *_PAGE_COLUMNS,
        when(col("shows").isNull(), "failed").otherwise("success").alias("status"),
        coalesce(array_size("shows"), lit(0)).cast("bigint").alias("entry_count"),
        *extra_cols,
    )
