"""Reference implementations for chart page parsing (using a full element tree) and ingest validation."""

import re
from collections import Counter
from functools import cache
from html.parser import HTMLParser
from itertools import groupby, product
from xml.etree.ElementTree import TreeBuilder

from tests.brute_force.chart_history import CHART_LIST_KEY
from tests.brute_force.common import (
    WHITESPACE,
    make_key_func,
    get_column_values,
    groups,
    index,
    load_json,
    to_str_or_empty,
)
from tests.brute_force.ranking import entries, real_id
from tests.brute_force.text import SEGMENT_PATTERN
from tests.brute_force.transcription import batch_submit_job

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


class _HtmlTreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.builder = TreeBuilder()
        self.builder.start("root", {})
        self.feed(html)
        self.close()
        self.builder.end("root")
        self.root = self.builder.close()

    def handle_starttag(self, tag, attrs):
        if tag not in VOID_TAGS:
            self.builder.start(tag, dict(attrs))

    def handle_endtag(self, tag):
        if tag not in VOID_TAGS:
            self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data)


def _extract_titles(elements):
    return [
        (re.sub(f"[{WHITESPACE}]+", " ", "".join(element.itertext())).strip(" "), "")
        for element in elements
    ]


def _parse_card_entries(root):
    containers = root.findall(".//div[@aria-label='Top Shows']")
    title_spans = {
        span
        for container in containers
        for span in container.findall(".//span[@data-testid='product-lockup-title']")
    }
    return (
        _extract_titles(span for span in root.iter("span") if span in title_spans)
        if containers
        else None
    )


def _table(root):
    table_rows = set(root.findall(".//table//tr"))
    cells_by_row = [
        [cell for cell in row if cell.tag in ("td", "th")]
        for row in root.iter("tr")
        if row in table_rows
    ]
    links = (
        row[1].find(".//a[@data-testid='podcastTitle']")
        for row in cells_by_row
        if len(row) > 1 and row[1].tag == "td"
    )
    return (
        _extract_titles(link for link in links if link is not None)
        if table_rows
        else None
    )


def _parse_embedded_entries(root):
    if root.find(".//div[@role='list']") is None:
        return None
    script = root.find(".//script[@id='__NEXT_DATA__']")
    if script is None:
        return []
    try:
        shows = load_json(script.text, dict)["props"]["pageProps"]["podcasts"]
    except (KeyError, TypeError):
        return None
    if not isinstance(shows, list):
        return None
    return [
        ((show or {}).get("name"), to_str_or_empty((show or {}).get("itunes_id")))
        for show in shows
    ]


@cache
def scrape_status(tables):
    result = []
    for page in tables.distinct("chart_pages"):
        parser = {
            "cards": _parse_card_entries,
            "table": _table,
            "embedded": _parse_embedded_entries,
        }.get(page["layout"])
        shows = (
            parser(_HtmlTreeParser(page["html"]).root)
            if parser and page["html"] is not None
            else None
        )
        outcome = {
            "status": "failed" if shows is None else "success",
            "entry_count": len(shows or []),
        }
        result.append(
            {
                **page,
                **outcome,
                "chart_date": page["scraped_at"].date(),
                "shows": shows or [],
            }
        )
    return result


def chart_ingest_job(tables):
    return [
        {**page, "rank": rank, "podcast_title": title, "itunes_id": itunes_id}
        for page in scrape_status(tables)
        for rank, (title, itunes_id) in enumerate(page["shows"], 1)
    ]


def card_page_entries(tables):
    return [row for row in chart_ingest_job(tables) if row["layout"] == "cards"]


def table_page_entries(tables):
    return [row for row in chart_ingest_job(tables) if row["layout"] == "table"]


def embedded_page_entries(tables):
    return [row for row in chart_ingest_job(tables) if row["layout"] == "embedded"]


def chart_day_overwrite(tables):
    scraped_entries = chart_ingest_job(tables)
    overwritten_days = set(get_column_values(scraped_entries, "chart_date"))
    return scraped_entries + [
        row for row in entries(tables) if row["chart_date"] not in overwritten_days
    ]


def chart_ingest_restart(tables):
    entry_counts = Counter(map(make_key_func("chart_date", "job_id"), entries(tables)))
    existing_jobs = [
        {**job, "chart_date": job["scraped_at"].date()}
        for job in tables.rows("scrape_jobs")
    ]
    existing_jobs = [
        {**job, "entry_count": entry_counts[job["chart_date"], job["job_id"]]}
        for job in existing_jobs
    ]
    completed_days = set(get_column_values(existing_jobs, "chart_date")) & set(
        get_column_values(entries(tables), "chart_date")
    )
    days_to_write = (
        set(get_column_values(chart_ingest_job(tables), "chart_date")) - completed_days
    )
    new_jobs = [
        page for page in scrape_status(tables) if page["chart_date"] in days_to_write
    ]
    return new_jobs + [
        job for job in existing_jobs if job["chart_date"] not in days_to_write
    ]


def chart_validation(tables):
    statuses = {job["job_id"]: job["status"] for job in tables.rows("scrape_jobs")}
    raw_row_counts = Counter(get_column_values(tables.rows("chart_entries"), "job_id"))
    entries_by_job = index(entries(tables), "job_id")
    result = []
    for job_id in statuses | raw_row_counts:
        rows = entries_by_job[(job_id,)]
        titles = [
            title
            for title in get_column_values(rows, "podcast_title")
            if to_str_or_empty(title).strip(WHITESPACE)
        ]
        counts = {
            "entry_count": len(rows),
            "repeated_rows": raw_row_counts[job_id] - len(rows),
            "blank_titles": len(rows) - len(titles),
            "repeated_titles": len(titles) - len(set(titles)),
            "missing_ranks": max(get_column_values(rows, "rank"), default=0)
            - len(rows),
            "missing_ids": sum(not real_id(row["itunes_id"]) for row in rows),
        }
        is_consistent = statuses.get(job_id) == ("success" if rows else "failed")
        result.append(
            {
                "job_id": job_id,
                "status": statuses.get(job_id),
                **counts,
                "consistent": is_consistent,
            }
        )
    return result


def chart_scope_filter(tables):
    return [
        {**row, "podcasting_index_id": "", "borda_score": 16 - row["rank"]}
        for row in entries(tables)
        if row["platform"] in ("orvella", "nosuch")
        and row["country"] in ("us", "pl")
        and row["sort_by"] in ("top_podcasts", "news")
    ]


def missing_chart_lists(tables):
    jobs = [
        {**job, "chart_date": job["scraped_at"].date()}
        for job in tables.rows("scrape_jobs")
    ]
    attempts = index(jobs, "chart_date", *CHART_LIST_KEY)
    actual_keys = set(
        map(make_key_func("chart_date", *CHART_LIST_KEY), entries(tables))
    )
    days = set(get_column_values(jobs, "chart_date"))
    expected_keys = {
        (day, plan["source"], plan["platform"], country, genre)
        for plan in tables.rows("chart_plans")
        for day, country, genre in product(
            days, plan["countries"] or [], plan["genres"] or []
        )
        if country is not None and genre is not None
    }
    result = []
    for key in expected_keys - actual_keys:
        statuses = get_column_values(attempts[key], "status")
        reason = (
            "empty"
            if "success" in statuses
            else "failed" if statuses else "not_attempted"
        )
        result.append(
            {**dict(zip(("chart_date", *CHART_LIST_KEY), key)), "reason": reason}
        )
    return result


def scrape_outages(tables):
    result = []
    for key, attempts in groups(
        sorted(tables.rows("scrape_jobs"), key=make_key_func("scraped_at", "job_id")),
        *CHART_LIST_KEY,
    ):
        runs = [list(run) for _, run in groupby(attempts, key=make_key_func("status"))]
        for run, next_run in zip(runs, runs[1:] + [None]):
            if run[0]["status"] == "failed":
                outage_window = {
                    "first_failed_at": run[0]["scraped_at"],
                    "last_failed_at": run[-1]["scraped_at"],
                }
                recovery = {
                    "failures": len(run),
                    "recovered_at": next_run and next_run[0]["scraped_at"],
                }
                result.append(
                    {
                        **key,
                        "first_job_id": run[0]["job_id"],
                        **outage_window,
                        **recovery,
                    }
                )
    return result


def _validate_landed_items(tables):
    """Yield (landing timestamp, kind, rejection reason) for each item; the reason is False for valid items."""
    for page in scrape_status(tables):
        yield page["scraped_at"], "chart_page", not page["shows"] and page[
            "status"
        ].replace("success", "no_entries")
    for row in tables.distinct("api_responses"):
        reason = (
            "no_payload"
            if row["payload"] is None
            else load_json(row["payload"], dict) is None and "malformed_json"
        )
        yield row["fetched_at"], "catalog_answer", (
            reason if row["http_status"] == 200 else "http_error"
        )
    for job in batch_submit_job(tables):
        yield job["written_at"], "batch_job", job["outcome"] != "submitted" and job[
            "outcome"
        ]
    for file in tables.rows("transcript_files"):
        for line in re.split("[\r\n]", file["body"]):
            if line.startswith("[") and "-->" in line:
                yield file["written_at"], "transcript_line", not SEGMENT_PATTERN.match(
                    line
                ) and "malformed"
    for file in tables.rows("paragraph_files"):
        yield file["written_at"], "paragraph_file", load_json(
            file["body"], list
        ) is None and "malformed_json"
    for row in tables.distinct("log_requests"):
        body = load_json(row["body"], dict)
        has_required_fields = body and all(
            isinstance(body.get(field), str) and body[field]
            for field in ("aciName", "logs")
        )
        reason = (
            "invalid_json"
            if body is None
            else not has_required_fields and "missing_fields"
        )
        yield row["received_at"], "log_request", reason


def rejected_input_report(tables):
    validation_results = [
        (landed_at.date(), kind, reason)
        for landed_at, kind, reason in _validate_landed_items(tables)
    ]
    total_counts = Counter((day, kind) for day, kind, _ in validation_results)
    return [
        {
            "landed_date": day,
            "kind": kind,
            "reason": reason,
            "items": item_count,
            "share": item_count / total_counts[day, kind],
        }
        for (day, kind, reason), item_count in Counter(validation_results).items()
        if reason
    ]
