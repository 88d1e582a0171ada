"""All URLs in these tests are synthetic."""

import random
import re

import pytest

from castline.llm.queries import URL_RULES
from castline.llm.url_filter import Rule, UrlVocabulary, classify_urls
from tests.support import collect_rows, collect_sorted_tuples


def run_url_filter(spark, urls, *columns, **options):
    rows = collect_rows(
        classify_urls(
            spark.createDataFrame([(url,) for url in urls], "url string"), **options
        )
    )
    return {row["url"]: tuple(row[name] for name in columns) for row in rows}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.NET/en/a?x=/#y": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?x": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://net/a://b\n": ("net", "/a://b\n", "net/", "block"),
        "http://É.org/fr/porn": ("É.org", "/fr/porn", "org/fr/", "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "http://"
        + "a." * 200_000
        + "net/": ("a." * 200_000 + "net", "/", "net/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        run_url_filter(
            spark, expected, "host", "path", "rule", "verdict", rules=URL_RULES
        )
        == expected
    )


def test_blocks_urls_with_one_strict_term_or_enough_distinct_soft_terms(spark):
    expected = {
        "http://a.example/PORN2": ("block", 1, 0),
        "http://a.example/?q=%70orn": ("block", 1, 0),
        "http://essex.example/sextant/adulthood": ("allow", 0, 0),
        "http://a.example/sex-education/sex/sex": ("allow", 0, 1),
        "http://a.example/free-hot-tea": ("allow", 0, 2),
        "http://casino.example/bonus": ("block", 0, 2),
    }
    assert (
        run_url_filter(spark, expected, "verdict", "strict_hits", "soft_hits")
        == expected
    )


def test_overlapping_term_detection_matches_regex_search(spark):
    rng = random.Random(1)
    soft_weights = {"a": 0.25, "ab": 0.5, "b-a": 0.5, "ba": 0.75}
    urls = {"".join(rng.choices("aab-1", k=12)) for _ in range(1500)}
    for url, actual in run_url_filter(
        spark,
        urls,
        "verdict",
        "soft_weight",
        vocabulary=UrlVocabulary(["aba"], soft_weights),
    ).items():
        matched_terms = {
            term
            for term in ["aba", *soft_weights]
            if re.search(f"(?<![a-z]){term}(?![a-z])", url)
        }
        total_weight = sum(soft_weights.get(term, 0) for term in matched_terms)
        assert actual == (
            "block" if "aba" in matched_terms or total_weight >= 1 else "allow",
            total_weight,
        )


def test_handles_tied_rules_duplicate_rows_column_collisions_and_empty_input(spark):
    rules = [
        Rule("allow", "b.c", "/"),
        Rule("block", "b.c", "/"),
        Rule("allow", "c", "/xy"),
    ]
    pages_df = spark.createDataFrame(
        [(None, "x://b.c/xy", 1, 2)] * 2,
        "page_id int, url string, host int, verdict int",
    )
    result_df = classify_urls(pages_df, rules, UrlVocabulary([], {}))
    assert (
        collect_sorted_tuples(result_df, "page_id", "host", "rule", "verdict")
        == [(None, "b.c", "b.c/", "block")] * 2
    )
    assert collect_rows(classify_urls(pages_df.limit(0))) == []
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages_df, [Rule("maybe", "c", "/")])
