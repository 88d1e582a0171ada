"""Test the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from castline.operators.lemmas import build_lemma_lookup
from castline.operators.paragraph_files import (
    serialize_paragraph_files,
    with_cleaned_texts,
    with_parsed_paragraphs,
)
from castline.plans import get_all_queries
from castline.sources.tables import read_table
from tests.support import LARGE_INPUT_CONF, settings

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(spark, small, capsys, monkeypatch):
    """Return a function that captures the plan of each checkpoint in a query, followed by its final plan."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df, eager):
        df.explain("formatted")
        return original_checkpoint(df, eager)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)

    def explain(query_name):
        QUERIES[query_name](spark, small.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("weighted_borda_entries", "LessThanOrEqual(rank,15)"),
        ("chart_scope_filter", "In(country, [pl,us])"),
        ("card_page_entries", "EqualTo(layout,cards)"),
        ("recent_episode_feed", "EqualTo(endpoint,recent)"),
        ("job_freshness", "StringEndsWith(path,batch_job.json)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert any(
        pushed in filters for filters in re.findall("PushedFilters: .*", plan_of(name))
    )


@pytest.mark.parametrize(
    "name, unread",
    [
        ("transcription_resume_plan", ("body", "text", "message")),
        ("missing_chart_lists", ("podcast_title",)),
        ("title_normalize", ("job_id", "source")),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan_of(name)))
    assert read_schemas
    assert not [column for column in unread if f"{column}:" in read_schemas]


@pytest.mark.parametrize(
    "name", ["pause_islands", "naive_clean_job", "transcript_segments", "job_freshness"]
)
def test_per_file_queries_do_not_shuffle_by_key(plan_of, name):
    assert not re.search(
        "hashpartitioning|rangepartitioning|SinglePartition", plan_of(name)
    )


def test_paragraph_files_are_cleaned_without_hash_shuffle(spark, small, capsys):
    files_df, lexicon_df = (
        read_table(spark, small.folder, name) for name in ("paragraph_files", "lexicon")
    )
    serialize_paragraph_files(
        with_cleaned_texts(
            with_parsed_paragraphs(files_df), build_lemma_lookup(lexicon_df)
        )
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and plan.count("from_json(") == 2


@pytest.mark.parametrize(
    "name, steps",
    [
        ("embedded_page_entries", 0),
        ("scrape_status", 1),
        ("search_best_match", 1),
        ("lemma_frequencies", 2),
    ],
)
def test_python_udfs_use_arrow_and_are_evaluated_once(plan_of, name, steps):
    assert (
        re.findall(r"\(\d+\) (\w+EvalPython)", plan_of(name))
        == ["ArrowEvalPython"] * steps
    )


@pytest.mark.parametrize(
    "name",
    [
        "similar_title_pairs",
        "chart_id_backfill",
        "show_mentions",
        "missing_chart_lists",
        "transcription_work_list",
    ],
)
def test_large_inputs_avoid_broadcast_and_cross_joins(spark, plan_of, name):
    with settings(spark, LARGE_INPUT_CONF):
        assert not re.search("Broadcast|Cartesian", plan_of(name))


def test_master_ranking_uses_three_scans_and_four_checkpoints(plan_of):
    plans = plan_of("master_ranking")
    assert len(re.findall("Location: .*chart_entries", plans)) == 3
    assert plans.count("== Physical Plan ==") - 1 == 4
