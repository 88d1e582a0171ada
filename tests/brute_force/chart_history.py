"""Reference implementations for multi-day chart analysis."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise
from statistics import fmean

import numpy as np

from tests.brute_force.common import make_key_func, get_column_values, groups, index
from tests.brute_force.ranking import (
    clustered_entries,
    entries,
    score_entries,
    drop_null_titles,
)

CHART_LIST_KEY = ("source", "platform", "country", "sort_by")


def get_entries_with_title(tables):
    return [row for row in entries(tables) if row["normalized_title"]]


def get_best_ranks(rows, key_column="normalized_title"):
    return {
        key: min(get_column_values(group_rows, "rank"))
        for (key,), group_rows in index(rows, key_column).items()
    }


def _classify_rank_change(rank, previous_rank):
    if previous_rank is None or rank is None:
        return "new" if previous_rank is None else "dropped"
    return "same" if rank == previous_rank else "up" if rank < previous_rank else "down"


def daily_rank_movers(tables):
    result = []
    for key, rows in groups(get_entries_with_title(tables), *CHART_LIST_KEY):
        ranks_by_day = {
            day: get_best_ranks(day_rows)
            for (day,), day_rows in index(rows, "chart_date").items()
        }
        for previous_day, day in pairwise(sorted(ranks_by_day)):
            for title in ranks_by_day[previous_day] | ranks_by_day[day]:
                rank = ranks_by_day[day].get(title)
                previous_rank = ranks_by_day[previous_day].get(title)
                rank_change = {
                    "rank": rank,
                    "previous_rank": previous_rank,
                    "movement": _classify_rank_change(rank, previous_rank),
                }
                result.append(
                    {
                        **key,
                        "chart_date": day,
                        "previous_date": previous_day,
                        "normalized_title": title,
                        **rank_change,
                    }
                )
    return result


def chart_streaks(tables):
    result = []
    for key, rows in groups(
        [row for row in get_entries_with_title(tables) if row["rank"] <= 15],
        "country",
        "normalized_title",
    ):
        days = sorted(set(get_column_values(rows, "chart_date")))
        for _, streak in groupby(
            days, key=lambda day: day.toordinal() - days.index(day)
        ):
            streak = list(streak)
            ranks = [row["rank"] for row in rows if row["chart_date"] in streak]
            date_range = {
                "first_date": streak[0],
                "last_date": streak[-1],
                "day_count": len(streak),
            }
            result.append(
                {
                    **key,
                    **date_range,
                    "best_rank": min(ranks),
                    "entry_count": len(ranks),
                }
            )
    return result


def solve_stationary_distribution(nodes, edges, damping=0.85):
    """Compute PageRank with a direct linear solve; ``edges`` holds (source, target) node pairs."""
    node_index = {node: i for i, node in enumerate(nodes)}
    node_count = len(nodes)
    transitions = np.zeros((node_count, node_count))
    for source, target in edges:
        transitions[node_index[target], node_index[source]] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(node_count) - damping * transitions / transitions.sum(axis=0),
        np.full(node_count, (1 - damping) / node_count),
    )
    return dict(zip(nodes, scores.tolist()))


def consensus_walk_ranking(tables):
    result = []
    for key, rows in groups(get_entries_with_title(tables), "country"):
        title_lists = (
            get_column_values(job_rows, "normalized_title")
            for _, job_rows in groups(rows, "job_id")
        )
        edges = [
            (below, above)
            for titles in title_lists
            for above, below in pairwise(titles)
            if above != below
        ]
        in_degree = Counter(target for _, target in edges)
        for title, score in solve_stationary_distribution(
            sorted(set(get_column_values(rows, "normalized_title"))), edges
        ).items():
            result.append(
                {
                    **key,
                    "normalized_title": title,
                    "score": score,
                    "votes_received": in_degree[title],
                }
            )
    return result


def source_agreement(tables):
    gaps_by_source = defaultdict(list)
    for _, chart_rows in groups(
        drop_null_titles(score_entries(clustered_entries(tables))),
        "chart_date",
        "country",
        "platform",
        "sort_by",
    ):
        if len(set(get_column_values(chart_rows, "source"))) > 1:
            for _, show_rows in groups(chart_rows, "clustered_title"):
                placements = get_best_ranks(show_rows, "source")
                for source, source_rank in placements.items():
                    other_ranks = [
                        rank
                        for other_source, rank in placements.items()
                        if other_source != source
                    ]
                    gaps_by_source[source].append(
                        abs(source_rank - fmean(other_ranks)) if other_ranks else None
                    )
    result = []
    for source, placements in gaps_by_source.items():
        non_null_gaps = [gap for gap in placements if gap is not None]
        counts = {
            "placings": len(placements),
            "confirmed": len(non_null_gaps),
            "confirmed_share": len(non_null_gaps) / len(placements),
        }
        result.append(
            {
                "source": source,
                **counts,
                "mean_gap": fmean(non_null_gaps) if non_null_gaps else None,
            }
        )
    return result


def get_ranks_by_series(tables, day):
    rows = [
        {**row, "series": make_key_func(*CHART_LIST_KEY, "normalized_title")(row)}
        for row in get_entries_with_title(tables)
        if row["chart_date"] == day
    ]
    return get_best_ranks(rows, "series")
