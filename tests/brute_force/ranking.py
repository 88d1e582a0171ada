"""Reference implementations for title clustering, Borda scoring and rankings."""

from collections import Counter
from datetime import timedelta
from fractions import Fraction
from functools import cache
from itertools import combinations

from tests.brute_force.common import (
    make_key_func,
    get_column_values,
    groups,
    index,
    add_row_numbers,
)
from tests.brute_force.titles import (
    assign_cluster_leaders,
    normalize,
    compute_ratio_with_cutoff,
    sorted_form,
)


def real_id(itunes_id):
    return "" if itunes_id in (None, "None") else itunes_id


def prepare_entries(rows):
    return [
        {
            **row,
            "chart_date": row["scraped_at"].date(),
            "normalized_title": normalize(row["podcast_title"]),
        }
        for row in sorted(rows, key=make_key_func("job_id", "rank"))
    ]


@cache
def entries(tables):
    return prepare_entries(tables.distinct("chart_entries"))


def drop_null_titles(rows):
    return [row for row in rows if row["podcast_title"] is not None]


def assign_title_clusters(rows, threshold=80):
    leaders_by_day = {
        day: assign_cluster_leaders(
            get_column_values(day_rows, "normalized_title"), threshold
        )
        for (day,), day_rows in index(drop_null_titles(rows), "chart_date").items()
    }
    return [
        {
            **row,
            "clustered_title": leaders_by_day.get(row["chart_date"], {}).get(
                row["normalized_title"]
            ),
        }
        for row in rows
    ]


@cache
def clustered_entries(tables):
    return assign_title_clusters(entries(tables))


def score_entries(rows, top=15):
    result = []
    for _, group_rows in groups(rows, "chart_date", "country"):
        rank_cutoff = min(
            top,
            *Counter(
                map(make_key_func("source", "platform", "sort_by"), group_rows)
            ).values(),
        )
        for _, chart_rows in groups(
            [row for row in group_rows if row["rank"] <= rank_cutoff],
            "platform",
            "sort_by",
        ):
            source_count = len(set(get_column_values(chart_rows, "source")))
            for row in chart_rows:
                score = Fraction(top + 1 - row["rank"], source_count)
                score_fields = {
                    "source_count": source_count,
                    "source_weight": 1 / source_count,
                    "borda_score": float(score),
                }
                result.append(
                    {
                        **row,
                        **score_fields,
                        "top_used": rank_cutoff,
                        "exact_score": score,
                    }
                )
    return sorted(result, key=make_key_func("job_id", "rank"))


def _aggregate_scores(rows):
    raw_score = float(round(sum(get_column_values(rows, "exact_score")), 6))
    return {
        "raw_score": raw_score,
        "rank": sum(get_column_values(rows, "rank")) / len(rows),
    }


def roll_up_entries(rows):
    def collect_distinct(cluster_rows, column):
        return list(
            dict.fromkeys(
                filter(None, (row[column].strip(" ") for row in cluster_rows))
            )
        )

    return [
        {
            **cluster_rows[0],
            **_aggregate_scores(cluster_rows),
            "itunes_id": real_id(cluster_rows[0]["itunes_id"]),
            "platform": collect_distinct(cluster_rows, "platform"),
            "sort_by": collect_distinct(cluster_rows, "sort_by"),
            "scraped_at": max(get_column_values(cluster_rows, "scraped_at")),
            "entry_count": len(cluster_rows),
        }
        for _, cluster_rows in groups(
            drop_null_titles(rows), "chart_date", "country", "clustered_title"
        )
    ]


def rank_entries(rows, top=15, limit=50):
    result = []
    for _, shows in groups(
        roll_up_entries(score_entries(rows, top)), "chart_date", "country"
    ):
        shows.sort(
            key=lambda show: (-show["raw_score"], show["rank"], show["clustered_title"])
        )
        max_score = shows[0]["raw_score"]
        min_score = shows[-1]["raw_score"]
        for show in add_row_numbers(shows[:limit], "position"):
            result.append(
                {
                    **show,
                    "borda_score": (
                        (show["raw_score"] - min_score) / (max_score - min_score)
                        if max_score > min_score
                        else 0.0
                    ),
                }
            )
    return result


def title_normalize(tables):
    return [
        title_rows[0]
        for _, title_rows in groups(drop_null_titles(entries(tables)), "podcast_title")
    ]


@cache
def similar_title_pairs(tables):
    titles = sorted(
        set(filter(None, get_column_values(entries(tables), "normalized_title")))
    )
    return [
        {"title_a": title_a, "title_b": title_b, "similarity": score}
        for title_a, title_b in combinations(titles, 2)
        if (
            score := compute_ratio_with_cutoff(
                sorted_form(title_a), sorted_form(title_b), 80
            )
        )
        >= 80
    ]


def title_clusters(tables):
    daily_title_groups = groups(
        drop_null_titles(clustered_entries(tables)), "chart_date", "normalized_title"
    )
    return [
        {**title_rows[0], "entry_count": len(title_rows)}
        for _, title_rows in daily_title_groups
    ]


def cluster_threshold_sweep(tables):
    def count_distinct_by(rows, key_column, value_column):
        return [
            len(set(get_column_values(group_rows, value_column)))
            for _, group_rows in groups(rows, key_column)
        ]

    result = []
    for threshold in (80, 85, 90, 95, 100):
        for key, rows in groups(
            drop_null_titles(assign_title_clusters(entries(tables), threshold)),
            "chart_date",
        ):
            cluster_sizes = count_distinct_by(
                rows, "clustered_title", "normalized_title"
            )
            rows_with_id = [row for row in rows if real_id(row["itunes_id"])]
            counts = {
                "title_count": sum(cluster_sizes),
                "cluster_count": len(cluster_sizes),
                "largest_cluster": max(cluster_sizes),
                "mixed_clusters": sum(
                    id_count > 1
                    for id_count in count_distinct_by(
                        rows_with_id, "clustered_title", "itunes_id"
                    )
                ),
                "split_ids": sum(
                    cluster_count > 1
                    for cluster_count in count_distinct_by(
                        rows_with_id, "itunes_id", "clustered_title"
                    )
                ),
            }
            result.append({**key, "threshold": threshold, **counts})
    return result


@cache
def title_registry_merge(tables):
    rows = sorted(
        drop_null_titles(entries(tables)),
        key=make_key_func("chart_date", "job_id", "rank"),
    )
    canonical_titles = assign_cluster_leaders(
        get_column_values(rows, "normalized_title")
    )
    return [
        {
            **key,
            "show_title": canonical_titles[key["normalized_title"]],
            "first_seen": title_rows[0]["chart_date"],
            "last_seen": title_rows[-1]["chart_date"],
        }
        for key, title_rows in groups(rows, "normalized_title")
    ]


def show_identity_groups(tables):
    components = []
    for (title,), rows in index(entries(tables), "normalized_title").items():
        if title:
            titles, ids = {title}, set(
                filter(real_id, get_column_values(rows, "itunes_id"))
            )
            for overlapping in [
                component for component in components if component[1] & ids
            ]:
                components.remove(overlapping)
                titles, ids = titles | overlapping[0], ids | overlapping[1]
            components.append((titles, ids))
    return [
        {
            "normalized_title": title,
            "group_title": min(titles),
            "title_count": len(titles),
            "id_count": len(ids),
        }
        for titles, ids in components
        for title in titles
    ]


def adaptive_top_entries(tables):
    return score_entries(entries(tables))


def weighted_borda_entries(tables):
    return score_entries(entries(tables))


def title_rollup(tables):
    return roll_up_entries(score_entries(clustered_entries(tables)))


@cache
def master_ranking(tables):
    return rank_entries(clustered_entries(tables))


def genre_master_ranking(tables):
    rows = clustered_entries(tables)
    return rank_entries(
        [
            row
            for row in rows
            if row["sort_by"] == "top_podcasts" and row["country"] in ("us", "pl")
        ],
        top=10,
    )


def weekly_master_ranking(tables):
    canonical_titles = {
        row["normalized_title"]: row["show_title"]
        for row in title_registry_merge(tables)
    }
    rows = [
        {
            **row,
            "show_title": canonical_titles[row["normalized_title"]],
            "week_start": row["chart_date"]
            - timedelta(days=row["chart_date"].weekday()),
        }
        for row in drop_null_titles(score_entries(entries(tables)))
    ]
    weekly_totals = [
        {
            **key,
            **_aggregate_scores(show_rows),
            "day_count": len(set(get_column_values(show_rows, "chart_date"))),
        }
        for key, show_rows in groups(rows, "week_start", "country", "show_title")
    ]
    weekly_totals.sort(
        key=lambda show: (-show["raw_score"], show["rank"], show["show_title"])
    )
    top_shows = [
        show
        for _, week_rows in groups(weekly_totals, "week_start", "country")
        for show in add_row_numbers(week_rows[:50], "position")
    ]
    previous_positions = {
        (
            show["week_start"] + timedelta(days=7),
            show["country"],
            show["show_title"],
        ): show["position"]
        for show in top_shows
    }
    join_key = make_key_func("week_start", "country", "show_title")
    return [
        {
            **show,
            "mean_rank": show["rank"],
            "previous_position": previous_positions.get(join_key(show)),
        }
        for show in top_shows
    ]
