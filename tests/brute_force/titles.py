"""Title normalisation, similarity and greedy clustering."""

import re
import unicodedata
from collections import Counter
from functools import cache

STOPWORDS = "the a an show episode with and featuring versus by of in on for to at from about as that this it is"
# (abbreviation, expansion) pairs, applied in order.
ABBREVIATIONS = [
    ("/w", "with"),
    ("w/", "with"),
    ("&", "and"),
    ("feat.", "featuring"),
    ("ft.", "featuring"),
    ("vs.", "versus"),
    ("vs", "versus"),
    ("ep.", "episode"),
    ("ep", "episode"),
]
REMOVAL_PATTERNS = [
    r"\bs\d{1,2}e\d{1,2}\b",
    r"\b(?:ep|episode|saison|season)\s*\d{1,2}\b",
    r"\b\d+\b",
    r"[^\w\s]",
]


@cache
def normalize(title):
    if title is None:
        return None
    text = title.lower()
    for abbreviation, expansion in ABBREVIATIONS:
        text = text.replace(abbreviation, expansion)
    text = "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))
    for pattern in REMOVAL_PATTERNS:
        text = re.sub(pattern, "", text)
    return " ".join(word for word in text.split() if word not in STOPWORDS.split())


def compute_lcs_length(first, second):
    row = [0] * (len(second) + 1)
    for char in first:
        prev_row, row = row, [0]
        for j, other_char in enumerate(second):
            row.append(
                prev_row[j] + 1 if char == other_char else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


@cache
def ratio(first, second):
    return (
        200 * compute_lcs_length(first, second) / (len(first) + len(second))
        if first or second
        else 100.0
    )


@cache
def _to_char_multiset(text):
    return frozenset(
        (char, occurrence)
        for char, count in Counter(text).items()
        for occurrence in range(count)
    )


def compute_ratio_with_cutoff(first, second, cutoff):
    """Return the similarity ratio, or -1 if the strings share too few characters to reach ``cutoff``."""
    if 200 * len(_to_char_multiset(first) & _to_char_multiset(second)) < cutoff * (
        len(first) + len(second)
    ):
        return -1
    return ratio(first, second)


@cache
def sorted_form(title):
    return " ".join(sorted(title.split()))


def assign_cluster_leaders(titles, threshold=80):
    """Map each title to its cluster leader, clustering greedily in order of first occurrence."""
    leaders, leader_by_title = [], {}
    for title in dict.fromkeys(titles):
        matches = (
            leader
            for leader in leaders
            if compute_ratio_with_cutoff(
                sorted_form(leader), sorted_form(title), threshold
            )
            >= threshold
        )
        leader_by_title[title] = next(matches, title)
        if leader_by_title[title] == title:
            leaders.append(title)
    return leader_by_title
