"""Classify pages by URL using explicit allow/block rules, falling back to a weighted vocabulary.

A single Aho-Corasick pass finds all vocabulary terms in a URL. Terms match only as whole words, with no letter on
either side, so "essex" and "sextant" do not match. Any strict term blocks the URL. Soft terms also have legitimate
uses, so they block only if enough distinct terms match and their total weight reaches a threshold.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, translate

from castline.llm.batches import add_columns, temp_column_name, text_or_empty
from castline.validation import require_one_of

ALLOW, BLOCK = "allow", "block"

# Terms that are sufficient on their own to flag adult, gambling and piracy sites.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "hentai",
    "keygen",
    "onlinecasino",
    "porn",
    "porno",
    "sexcam",
    "warez",
    "xxx",
)

# Weaker signals of such sites or of spam, mapped to their weights.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "betting",
            "casino",
            "erotic",
            "escort",
            "fetish",
            "jackpot",
            "nsfw",
            "nude",
            "sex",
        ),
        0.75,
    ),
    **dict.fromkeys(
        (
            "adult",
            "crack",
            "payday",
            "pills",
            "poker",
            "roulette",
            "slots",
            "torrent",
            "webcam",
        ),
        0.5,
    ),
    **dict.fromkeys(
        ("bet", "bonus", "cheap", "dating", "free", "girls", "hot", "loans", "replica"),
        0.25,
    ),
}


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocklist terms. Soft terms block when at least ``min_soft_terms`` distinct matches reach ``min_soft_weight``."""

    strict: Iterable[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


class _UrlClassifier:
    """Per-task URL classifier with an Aho-Corasick automaton and rules indexed by host."""

    def __init__(self, rules: list[Rule], vocabulary: UrlVocabulary):
        self.vocabulary = vocabulary
        self.strict = {term.lower() for term in vocabulary.strict}
        self.soft = {term.lower(): weight for term, weight in vocabulary.soft.items()}
        self.automaton = ahocorasick.Automaton()
        for term in self.strict | self.soft.keys():
            self.automaton.add_word(term, term)
        self.automaton.make_automaton()
        self.rules: dict[str, list[Rule]] = {}
        for rule in rules:
            self.rules.setdefault(rule.host, []).append(rule)
        self.most_labels = max((host.count(".") + 1 for host in self.rules), default=0)

    def _terms(self, url: str) -> set[str]:
        padded = f" {unquote(url).lower()} "
        matches = self.automaton.iter(padded) if len(self.automaton) else ()
        return {
            term
            for end, term in matches
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        }

    def _rule(self, host: str, path: str) -> Rule | None:
        labels = host.rsplit(".", self.most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matching_rules = (
            rule
            for domain in domains
            for rule in self.rules.get(domain, ())
            if path.startswith(rule.path)
        )
        return max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )

    def _judge(self, url: str, host: str, path: str) -> tuple:
        terms = self._terms(url)
        soft_terms = sorted(terms - self.strict)
        soft_weight = float(sum(self.soft[term] for term in soft_terms))
        meets_thresholds = (
            len(soft_terms) >= self.vocabulary.min_soft_terms
            and soft_weight >= self.vocabulary.min_soft_weight
        )
        match_stats = len(terms) - len(soft_terms), len(soft_terms), soft_weight
        if rule := self._rule(host, path):
            return rule.host + rule.path, rule.verdict, *match_stats
        return (
            None,
            BLOCK if terms & self.strict or meets_thresholds else ALLOW,
            *match_stats,
        )

    def judge(self, *columns: pa.Array) -> list[tuple]:
        return list(zip(*map(self._judge, *(column.to_pylist() for column in columns))))


def _parse_host_and_path(url: Column) -> dict[str, Column]:
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
    url: str = "url",
) -> DataFrame:
    """Add host, path, rule, verdict, and statistics on distinct matched terms: strict_hits, soft_hits and soft_weight.

    The host is everything between the first ``://`` and the path, query or fragment. The longest matching rule applies;
    ties prefer the longer host, then block over allow. If no rule matches, the vocabulary is applied to the full
    percent-decoded URL. Null URLs are treated as empty, and URLs without ``://`` have an empty host and path. Returns
    one row per input row, including duplicates; empty input yields no rows. Other columns are preserved unless they
    share an output name.
    """
    rules = [Rule(verdict, host.lower(), path) for verdict, host, path in rules]
    for rule in rules:
        require_one_of("verdict", rule.verdict, (ALLOW, BLOCK))
    full_url_column = temp_column_name()
    parsed = pages.withColumn(full_url_column, text_or_empty(url)).withColumns(
        _parse_host_and_path(col(full_url_column))
    )
    schema = "rule string, verdict string, strict_hits int, soft_hits int, soft_weight double"
    inputs = [col(full_url_column), col("host"), col("path")]
    return add_columns(
        parsed, inputs, schema, lambda: _UrlClassifier(rules, vocabulary).judge
    ).drop(full_url_column)
