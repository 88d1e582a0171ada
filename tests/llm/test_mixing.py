import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from castline.llm.mixing import named_weights, plan_mix, word_count
from castline.llm.queries import plan_training_mix
from tests.support import (
    LARGE_INPUT_CONF,
    evaluate_column_function,
    collect_rows,
    settings,
    collect_sorted_tuples,
)

SOURCES_SCHEMA = "doc_id bigint, source string, text string"
MAX_DOC_LENGTH = 30


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["B"] * 20 + ["a"] * 400 + ["b"] * 300 + ["é"] * 150 + [None] * 100
    rows = [
        (doc_id, source, "w " * rng.randint(0, MAX_DOC_LENGTH))
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame([*rows, (-1, "🙂", None)], SOURCES_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_training_mix(docs)


def test_word_count_splits_on_ascii_whitespace_only(spark):
    assert evaluate_column_function(
        spark, word_count, [None, "", " \x0b", "a\tb\r\nc ", "a\xa0b\x1cc"]
    ) == [0, 0, 0, 3, 1]


def test_mix_caps_targets_redistributes_excess_and_meets_targets(mix):
    rows = collect_rows(mix.usage())
    sizes, targets = (
        {row["source"]: row[name] for row in rows} for name in ("source_size", "target")
    )
    weights = {"B": 5, "a": 2, "b": 1, "é": 5, "🙂": 2, None: 1}
    budget, capped = 1.5 * sum(row["size"] for row in rows), {}
    while True:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[name] for name in weights.keys() - capped.keys()
        )
        next_capped = {
            name: 2 * sizes[name]
            for name, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[name]
        }
        if next_capped == capped:
            break
        capped = next_capped
    assert 0 < len(capped) < len(weights) - 1
    assert targets == pytest.approx(
        {
            name: capped.get(name, weight * budget_per_weight)
            for name, weight in weights.items()
        }
    )

    assert budget - MAX_DOC_LENGTH < sum(row["taken"] for row in rows) <= budget
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert sum(row["size"] for row in source_rows) == sizes[source]
        assert abs(sum(row["taken"] for row in source_rows) - target) < MAX_DOC_LENGTH
        copy_counts = {row["copies"] for row in source_rows if row["size"]} or {0}
        assert max(copy_counts) <= min(2, min(copy_counts) + 1)


def test_every_mix_prefix_is_proportional_to_source_targets(mix):
    targets = {row["source"]: row["target"] for row in collect_rows(mix.usage())}
    words_by_source, finish_times = Counter(), []
    for row in sorted(collect_rows(mix.rows()), key=lambda row: row["mix_offset"]):
        assert row["mix_offset"] == words_by_source.total()
        words_by_source[row["source"]] += len(row["text"].split())
        finish_times.append(words_by_source[row["source"]] / targets[row["source"]])
        assert all(
            -1e-6 <= finish_times[-1] * target - words_by_source[name] <= MAX_DOC_LENGTH
            for name, target in targets.items()
        )
    assert finish_times == sorted(finish_times)


def test_mix_depends_on_seed_but_not_on_partitioning(spark, docs, mix):
    with settings(spark, LARGE_INPUT_CONF):
        assert collect_sorted_tuples(
            plan_training_mix(docs.repartition(7)).rows()
        ) == collect_sorted_tuples(mix.rows())
    seeded_mixes = [
        plan_mix(
            docs, named_weights({None: 1}), word_count(), budget_share=0.05, seed=seed
        )
        for seed in (1, 2)
    ]
    first, second = (
        collect_sorted_tuples(seeded_mix.rows(), "source", "doc_id")
        for seeded_mix in seeded_mixes
    )
    assert first != second and {source for source, _ in first + second} == {None}


def test_handles_duplicate_rows_ties_large_document_column_collisions_and_empty_input(
    spark,
):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "b", "x y"),
        (2, "c", "w " * 300_000),
        (3, "c", ""),
    ]
    docs_df = spark.createDataFrame(rows, SOURCES_SCHEMA).withColumns(
        dict.fromkeys(["size", "document", "mix_pass"], lit("x"))
    )
    mix = plan_mix(
        docs_df, named_weights({}, others=1), word_count(), budget_share=5, max_passes=2
    )
    assert collect_sorted_tuples(mix.usage(), "id", "taken") == [
        (1, 4),
        (2, 600_000),
        (3, 0),
        (None, 4),
    ]
    mix_rows = collect_sorted_tuples(mix.rows(), "doc_id", "mix_pass", "size")
    assert mix_rows == [
        (doc_id, mix_pass, "x") for doc_id in (1, 2, None) for mix_pass in (0, 1)
    ]
    empty_mix = plan_training_mix(docs_df.limit(0))
    assert collect_rows(empty_mix.usage()) == collect_rows(empty_mix.rows()) == []
    assert collect_sorted_tuples(
        plan_training_mix(docs_df.filter("text = ''")).usage(), "id", "target", "taken"
    ) == [(3, 0.0, 0)]


def test_keeps_distinct_texts_with_duplicate_or_null_ids(spark):
    docs_df = spark.createDataFrame(
        [(doc_id, "a", text) for doc_id in (1, None) for text in ("x y", "y x")],
        SOURCES_SCHEMA,
    )
    uniform_weights = named_weights({}, others=1)
    mix = plan_mix(docs_df, uniform_weights, word_count())
    assert collect_sorted_tuples(mix.rows(), *docs_df.columns) == collect_sorted_tuples(
        docs_df
    )
    assert collect_sorted_tuples(mix.usage(), "source_size", "taken") == [(8, 2)] * 4
    assert collect_sorted_tuples(
        plan_mix(docs_df.drop("text"), uniform_weights, lit(2), text=None).rows(),
        "doc_id",
    ) == [(1,), (None,)]
