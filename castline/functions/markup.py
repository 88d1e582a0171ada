"""Extract charts from HTML pages using Spark's built-in regex and array functions.

A page is split into *fragments*, each starting at a tag relevant to its layout. All other markup is consumed whole,
so tags inside comments, scripts and attribute values are ignored. Tags must be properly nested, as in
browser-serialised HTML. Only titles containing character references are sent to Python, which has the full entity table.
"""

import html
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    exists,
    get,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

# Selectors that identify the chart in each layout, as (tag, attribute, value).
CARD_SHELF = ("div", "aria-label", "Top Shows")
CARD_TITLE = ("span", "data-testid", "product-lockup-title")
TABLE_TITLE = ("a", "data-testid", "podcastTitle")
EMBEDDED_LIST = ("div", "role", "list")
EMBEDDED_SCRIPT = ("script", "id", "__NEXT_DATA__")

CARD_TAGS = "div|span"
TABLE_TAGS = "table|tr|td|th|a"

# All repeated groups are possessive, so Java matches them iteratively rather than recursively.
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_REST_OF_TAG = rf"""(?:[^>"']++|{_QUOTED})*+>"""
_COMMENT_OR_TAG = rf"<!--(?s:.*?)(?:-->|\z)|</?[a-zA-Z]{_REST_OF_TAG}"
# Placeholder for a stripped tag. Prevents a character reference from spanning a tag boundary.
_GAP = "<a>"


def _raw_content_pattern(tag_name: str) -> str:
    return rf"(?:[^<]++|<(?!/{tag_name}\s*>))*+"


def _until_tag_pattern(tag_pattern: str) -> str:
    """Build a regex matching up to the next ``tag_pattern`` outside comments, raw text and attribute values."""
    raw_text_tags = ("script", "style", "textarea", "title", "noscript")
    raw_text_pattern = "|".join(
        rf"<{name}(?=[\s>]){_REST_OF_TAG}{_raw_content_pattern(name)}"
        for name in raw_text_tags
    )
    return rf"(?:[^<]++|(?!{tag_pattern})(?:{raw_text_pattern}|{_COMMENT_OR_TAG}|<))*+"


def _marker_tag_pattern(selector: tuple[str, str, str]) -> str:
    tag_name, attribute, value = selector
    preceding_attrs = rf"""(?:[^>"'\s]++|{_QUOTED}|\s(?!{attribute}\s*=))*+"""
    return rf"""<{tag_name}(?=\s){preceding_attrs}\s{attribute}\s*=\s*(?:"{value}"|'{value}'){_REST_OF_TAG}"""


def extract_data_scripts(page: Column) -> Column:
    """Return the first data script's content as an array of at most one element, or null if the chart list is missing."""
    list_tag = _marker_tag_pattern(EMBEDDED_LIST)
    script_tag = _marker_tag_pattern(EMBEDDED_SCRIPT)
    matches = regexp_extract_all(
        page,
        lit(
            rf"\A{_until_tag_pattern(script_tag)}{script_tag}({_raw_content_pattern('script')})"
        ),
        1,
    )
    return when(page.rlike(rf"\A{_until_tag_pattern(list_tag)}{list_tag}"), matches)


def split_at_tags(page: Column, tag_names: str) -> Column:
    """Split a page into fragments, each running from an opening or closing tag in ``tag_names`` up to the next."""
    tag = rf"</?(?:{tag_names})(?=[\s>]){_REST_OF_TAG}"
    return regexp_extract_all(
        page, lit(rf"\G{_until_tag_pattern(tag)}({tag}{_until_tag_pattern(tag)})"), 1
    )


def find_elements(fragments: Column) -> Column:
    """Return each element's opening (``first``) and closing (``stop``) fragment indices, sorted by depth, then index.

    The n-th opening or closing tag is preceded by n tags of the same kind, so its index determines its depth. Once
    sorted, opening and closing tags pair up by position. Unclosed elements in a truncated page extend to its end.
    """
    count = array_size(fragments)
    indices = transform(fragments, lambda _, index: index)
    open_indices = F.filter(
        indices, lambda index: ~get(fragments, index).startswith("</")
    )
    padded_indices = sequence(lit(0), greatest(count, 2 * array_size(open_indices)))
    close_indices = F.filter(
        padded_indices,
        lambda index: (index >= count) | get(fragments, index).startswith("</"),
    )

    def sort_by_depth(
        tag_indices: Column, get_depth: Callable[[Column, Column], Column]
    ) -> Column:
        tags = transform(
            tag_indices,
            lambda index, n: struct(
                get_depth(index, n).alias("depth"), index.alias("place")
            ),
        )
        return sort_array(F.filter(tags, lambda tag: tag.depth > 0))["place"]

    starts = sort_by_depth(open_indices, lambda index, n: 2 * n + 1 - index)
    stops = sort_by_depth(close_indices, lambda index, n: index - 2 * n)
    return arrays_zip(starts, stops).cast("array<struct<first int, stop int>>")


def _filter_by_tag(fragments: Column, elements: Column, tag_pattern: str) -> Column:
    return F.filter(
        elements,
        lambda element: get(fragments, element["first"]).rlike(rf"\A{tag_pattern}"),
    )


def _filter_descendants(containers: Column, elements: Column) -> Column:
    """Return the elements inside any of ``containers`` in document order, or null if there are no containers."""

    def filter_within(ancestors: Column) -> Column:
        def is_descendant(element: Column) -> Column:
            return exists(
                ancestors,
                lambda ancestor: element["first"].between(
                    ancestor["first"], ancestor["stop"]
                ),
            )

        return when(
            array_size(ancestors) > 0, sort_array(F.filter(elements, is_descendant))
        )

    return _bind_once(containers, filter_within)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return get(transform(array(value), func), 0)


def _extract_texts(fragments: Column, elements: Column) -> Column:
    def extract_text(element: Column) -> Column:
        parts = transform(
            sequence(element["first"], element["stop"] - 1),
            lambda index: get(fragments, index),
        )
        return regexp_replace(array_join(parts, ""), _COMMENT_OR_TAG, _GAP)

    return transform(elements, extract_text)


def extract_card_titles(fragments: Column, elements: Column) -> Column:
    """Extract raw card titles from a page split at ``CARD_TAGS``, or null if ``CARD_SHELF`` is missing."""
    containers, titles = (
        _filter_by_tag(fragments, elements, _marker_tag_pattern(selector))
        for selector in (CARD_SHELF, CARD_TITLE)
    )
    return _extract_texts(fragments, _filter_descendants(containers, titles))


def extract_table_titles(fragments: Column, elements: Column) -> Column:
    """Extract the first raw title in each row's second cell from a page split at ``TABLE_TAGS``, or null if no rows."""

    def is_second_cell(cell: Column, index: Column) -> Column:
        sibling = get(elements, index - 1)
        follows_first_cell = (sibling["stop"] + 1 == cell["first"]) & get(
            fragments, sibling["first"] - 1
        ).startswith("<tr")
        return get(fragments, cell["first"]).startswith("<td") & follows_first_cell

    def get_first_links(links: Column) -> Column:
        def get_first_link(cell: Column) -> Column:
            return array_min(
                F.filter(
                    links,
                    lambda link: link["first"].between(cell["first"], cell["stop"]),
                )
            )

        return F.filter(
            transform(
                _filter_descendants(tables, F.filter(elements, is_second_cell)),
                get_first_link,
            ),
            isnotnull,
        )

    tables, rows, links = (
        _filter_by_tag(fragments, elements, tag)
        for tag in ("<table", "<tr", _marker_tag_pattern(TABLE_TITLE))
    )
    return when(
        array_size(_filter_descendants(tables, rows)) > 0,
        _extract_texts(fragments, _bind_once(links, get_first_links)),
    )


def _unescape(pages: pa.Array) -> pa.Array:
    def unescape_title(title: str | None) -> str | None:
        return title and "".join(map(html.unescape, title.split(_GAP)))

    return pa.array(
        [titles and list(map(unescape_title, titles)) for titles in pages.to_pylist()],
        pa.list_(pa.string()),
    )


def decode_titles(titles: Column) -> Column:
    """Convert raw titles to plain text, removing tag placeholders and decoding character references once."""
    escaped_titles = transform(titles, lambda title: when(title.contains("&"), title))
    decoded_titles = arrow_udf(_unescape, "array<string>")(escaped_titles)
    return zip_with(
        decoded_titles,
        titles,
        lambda decoded, raw: coalesce(decoded, replace(raw, lit(_GAP))),
    )
