"""Test approximate queries against their error bounds and ML models against held-out data."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.ml import PipelineModel

from castline.models import categories, rank_forecast, topics
from castline.plans import get_all_queries
from tests.awkward import write_tables
from tests.brute_force import catalog, chart_history, ranking, text, transcription
from tests.brute_force.common import Tables, make_key_func, get_column_values, index
from tests.brute_force.titles import normalize
from tests.query_columns import QUERY_SCHEMAS
from tests.support import collect_rows, collect_sorted_tuples

QUERIES = get_all_queries()
SERIES_KEY = ("source", "platform", "country", "sort_by", "normalized_title")


@pytest.fixture(scope="module")
def large(data_root):
    """Return tables with enough rows to train the models."""
    return Tables(f"{data_root}/sf0.1")


def run(query_name, spark, tables):
    result_df = QUERIES[query_name](spark, tables.folder)
    assert ", ".join(map(" ".join, result_df.dtypes)) == QUERY_SCHEMAS[query_name]
    return collect_rows(result_df)


def test_approx_distinct_titles_are_within_five_percent(spark, tables):
    titles = {}
    for row in tables.rows("chart_entries"):
        for period in (
            (str(row["scraped_at"].date()), "*")
            if normalize(row["podcast_title"])
            else ()
        ):
            for country in (row["country"], "*"):
                titles.setdefault((period, country), []).append(
                    normalize(row["podcast_title"])
                )
    estimates = index(run("approx_distinct_titles", spark, tables), "period", "country")
    assert estimates.keys() == titles.keys()
    for key, (row,) in estimates.items():
        assert row["row_count"] == len(titles[key])
        assert row["distinct_titles"] == pytest.approx(
            len(set(titles[key])), rel=0.05, abs=2
        )


def test_approx_frequent_lemmas_includes_frequent_and_excludes_rare(spark, tables):
    counts = {}
    for row in text.transcript_text_job(tables):
        country, slash, _ = row["path"].partition("/country=")[2].partition("/")
        if slash:
            counts.setdefault(country, Counter()).update(row["finished"])
    estimates = index(run("approx_frequent_lemmas", spark, tables), "country", "lemma")
    for country, lemmas in counts.items():
        min_count = 0.002 * lemmas.total()
        assert all(
            (country, lemma) in estimates
            for lemma, count in lemmas.items()
            if count >= min_count
        )
    for (country, lemma), (row,) in estimates.items():
        count, total = counts[country][lemma], counts[country].total()
        assert row["total_tokens"] == total
        assert abs(row["estimated_count"] - count) <= 0.001 * total <= count


def test_approx_similar_title_pairs_has_high_recall(spark, tables):
    expected = set(
        map(
            make_key_func("title_a", "title_b", "similarity"),
            ranking.similar_title_pairs(tables),
        )
    )
    actual = [
        tuple(row.values()) for row in run("approx_similar_title_pairs", spark, tables)
    ]
    missed = expected.difference(actual)
    assert len(actual) == len(expected) - len(missed)
    assert len(missed) <= math.ceil(0.05 * len(expected))
    assert all(score < 100 for *_, score in missed)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, tables):
    exact = index(
        transcription.get_wait_and_run_durations(tables), "start_date", "measure"
    )
    estimates = index(
        run("approx_task_percentiles", spark, tables), "start_date", "measure"
    )
    assert estimates.keys() == exact.keys()
    for key, (row,) in estimates.items():
        values = sorted(get_column_values(exact[key], "seconds"))
        assert (row["value_count"], row["max_s"]) == (len(values), values[-1])
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            low, high = (
                values[math.ceil((quantile + offset) * len(values)) - 1]
                for offset in (-0.005, 0.005)
            )
            assert low <= row[name] <= high


def test_forecast_covers_previous_day_series(spark, tables):
    rows = run("next_day_rank_forecast", spark, tables)
    last_days = sorted(
        {row["scraped_at"].date() for row in tables.rows("chart_entries")}
    )[-1:]
    expected = {
        series: (rank, chart_history.get_ranks_by_series(tables, day).get(series))
        for day in last_days
        for series, rank in chart_history.get_ranks_by_series(
            tables, day - timedelta(days=1)
        ).items()
    }
    assert {
        make_key_func(*SERIES_KEY)(row): (row["previous_rank"], row["actual_rank"])
        for row in rows
    } == expected
    assert all(1 <= row["predicted_rank"] < math.inf for row in rows)


def test_held_out_day_does_not_leak_into_forecast(spark, small, tmp_path):
    entries = small.rows("chart_entries")
    last_day = max(row["scraped_at"] for row in entries).date()
    modified = [
        (
            {**row, "rank": 500 - row["rank"]}
            if row["scraped_at"].date() == last_day
            else row
        )
        for row in entries
    ]
    modified_tables = Tables(
        write_tables({"chart_entries": modified}, tmp_path, like=small.folder)
    )
    before, after = (
        {
            make_key_func(*SERIES_KEY)(row): row["predicted_rank"]
            for row in run("next_day_rank_forecast", spark, tables)
        }
        for tables in (small, modified_tables)
    )
    assert after == pytest.approx(before, rel=1e-9)


def test_long_rank_history_keeps_all_examples_with_correct_lags(spark):
    last_day = date(2024, 12, 31)
    ranks = {age: age * age + 1 for age in range(48) if age != 20}
    rows = [
        (*SERIES_KEY, last_day - timedelta(days=age), rank)
        for age, rank in ranks.items()
    ]
    history_df = rank_forecast.rank_history(
        spark.createDataFrame(rows, [*SERIES_KEY, "chart_date", "rank"]), last_day
    )
    moves = {
        age: ranks[age - 1] - rank for age, rank in ranks.items() if age - 1 in ranks
    }
    assert sorted(
        collect_sorted_tuples(history_df, "age", "move", "change_1", "change_5")
    ) == [
        (age, moves.get(age), *(rank - ranks.get(age + lag, rank) for lag in (1, 5)))
        for age, rank in ranks.items()
    ]


def test_category_and_topic_models_keep_rare_lemmas_in_large_vocabulary(
    spark, tmp_path
):
    common_df = spark.range(60).selectExpr(
        "transform(sequence(1, 9000), n -> concat(id % 30, '_', n))", "'common'"
    )
    rare_df = spark.range(1).selectExpr(
        "transform(sequence(1, 300), n -> concat('rare', n))", "'rare'"
    )
    docs_df = common_df.union(rare_df).toDF("finished", "label")
    categories.train(docs_df, f"{tmp_path}/categories")
    assert (
        categories.predict(docs_df.filter("label = 'rare'"), f"{tmp_path}/categories")
        .first()
        .predicted
        == "rare"
    )
    topics.train(docs_df, f"{tmp_path}/topics", steps=1)
    vectorizer, _ = PipelineModel.load(f"{tmp_path}/topics/mixture").stages
    assert (
        vectorizer.transform(docs_df.filter("label = 'rare'"))
        .first()
        .features.values.sum()
        == 300
    )
    assert spark.read.parquet(f"{tmp_path}/topics/vocabulary").count() == 270_300


def test_forecast_beats_no_change_baseline(spark, large):
    rows = [
        row for row in run("next_day_rank_forecast", spark, large) if row["actual_rank"]
    ]
    actual = get_column_values(rows, "actual_rank")
    model_error, baseline_error = (
        math.dist(get_column_values(rows, name), actual)
        for name in ("predicted_rank", "previous_rank")
    )
    assert len(rows) >= 5000
    assert model_error < baseline_error


def test_assigns_topic_to_every_paragraph_with_tokens(spark, tables):
    rows = run("paragraph_topics", spark, tables)
    paragraphs = [row for row in text.transcript_text_job(tables) if row["finished"]]
    expected = [
        (row["path"], row["segment_id"], len(row["finished"])) for row in paragraphs
    ]
    assert sorted(
        map(make_key_func("path", "segment_id", "token_count"), rows)
    ) == sorted(expected)
    vocabulary = {lemma for row in paragraphs for lemma in row["finished"]}
    for row in rows:
        assert (
            len(row["weights"]) == 8
            and min(row["weights"]) >= 0
            and sum(row["weights"]) == pytest.approx(1)
        )
        assert row["topic"] == row["weights"].index(max(row["weights"]))
        assert (
            len(vocabulary.intersection(row["top_terms"]))
            == len(row["top_terms"])
            == min(10, len(vocabulary))
        )


def test_topic_agreement_is_higher_within_files_than_across_files(spark, large):
    rows = run("paragraph_topics", spark, large)

    def count_pairs(*group_cols):
        return sum(
            math.comb(len(group), 2) for group in index(rows, *group_cols).values()
        )

    within_file_rate = count_pairs("path", "topic") / count_pairs("path")
    cross_file_rate = (count_pairs("topic") - count_pairs("path", "topic")) / (
        count_pairs() - count_pairs("path")
    )
    assert len(index(rows, "topic")) >= 4
    assert within_file_rate > 1.5 * cross_file_rate


def test_assigns_split_and_known_category_to_every_file_with_tokens(spark, tables):
    rows = run("transcript_category_classifier", spark, tables)
    shows = [
        show
        for show in catalog.catalog_upsert(tables)
        if show["api"] == "index" and show["categories"]
    ]
    labels = {show["podcast_id"]: show["categories"][0] for show in shows}
    last_day = max(
        (file["written_at"].date() for file in tables.rows("transcript_files")),
        default=None,
    )
    expected = set()
    for row in text.transcript_text_job(tables):
        label = labels.get(row["podcast_id"])
        is_recent = (last_day - row["written_at"].date()).days < 4
        if row["finished"]:
            expected.add(
                (
                    row["path"],
                    "unlabelled" if label is None else "test" if is_recent else "train",
                    label,
                )
            )
    assert sorted(map(make_key_func("path", "split", "label"), rows)) == sorted(
        expected
    )
    train_labels = {row["label"] for row in rows if row["split"] == "train"}
    assert set(get_column_values(rows, "predicted")) <= (train_labels or {None})
    assert all(
        0 <= row["confidence"] <= 1 if train_labels else row["confidence"] is None
        for row in rows
    )


def test_classifier_beats_majority_class_baseline(spark, large):
    splits = index(run("transcript_category_classifier", spark, large), "split")
    ((majority_label, _),) = Counter(
        get_column_values(splits["train",], "label")
    ).most_common(1)
    test_rows = splits["test",]
    accuracy_gain = sum(
        (row["predicted"] == row["label"]) - (majority_label == row["label"])
        for row in test_rows
    ) / len(test_rows)
    assert accuracy_gain >= 0.2
