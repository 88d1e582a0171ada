import random

import numpy as np
import pytest

from castline.llm.language_id import MAX_LANGUAGES, fit_language_model
from tests.llm.support import (
    SYLLABLES,
    TEXTS_SCHEMA,
    collect_column_by_id,
    create_texts_df,
    generate_text,
)
from tests.support import collect_rows, collect_sorted_tuples

LABELLED_SCHEMA = "text string, lang string"


def generate_labelled_texts(seed, texts_per_language):
    rng = random.Random(seed)
    return [
        (generate_text(rng, rng.randint(3, 60), language), language)
        for language in SYLLABLES
        for _ in range(texts_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "north"), ("", "west"), ("123 !", "west"), ("sk ett", None)]
    rows = generate_labelled_texts(1, 150) + invalid_rows + [("la la", "south")] * 300
    return fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), rows_per_language=40, landmarks=30
    )


def test_predicts_language_of_held_out_texts(spark, model):
    rows = collect_rows(
        model.predict(
            spark.createDataFrame(generate_labelled_texts(2, 200), LABELLED_SCHEMA)
        )
    )
    assert model.languages == ("east", "north", "south")
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) >= 0.99
    assert all(1 / 3 <= row["score"] <= 1 for row in rows)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        }

    def compute_kernel(left_texts, right_texts):
        return np.array(
            [
                [
                    len(a & b) / (len(a) * len(b)) ** 0.5
                    for b in map(extract_ngrams, right_texts)
                ]
                for a in map(extract_ngrams, left_texts)
            ]
        )

    texts, languages = zip(*generate_labelled_texts(3, 6))
    mixed_texts = [f"{a.upper()} {b}" for a, b in zip(texts, texts[4:])]
    targets = np.equal.outer(languages, sorted(SYLLABLES))
    outputs = (
        compute_kernel(mixed_texts, texts)
        @ np.linalg.solve(compute_kernel(texts, texts) + 0.1 * np.eye(18), targets)
    ).clip(min=0)
    model = fit_language_model(
        spark.createDataFrame(list(zip(texts, languages)), LABELLED_SCHEMA), ridge=0.1
    )
    scores = collect_column_by_id(
        model.predict(create_texts_df(spark, mixed_texts)), "score"
    )
    assert scores == pytest.approx(outputs.max(axis=1) / outputs.sum(axis=1), abs=0.01)


def test_prediction_does_not_truncate_long_text(spark, model):
    text = "sk " + "1 " * 500_000 + generate_text(random.Random(4), 100, "east")
    assert collect_column_by_id(
        model.predict(create_texts_df(spark, [text])), "lang_pred"
    ) == ["east"]


def test_handles_texts_without_letters_duplicate_rows_and_column_collisions(
    spark, model
):
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, "12 ?", "x"),
        (None, "кано", None),
        (None, "кано", None),
        (4, "ሀ", "x"),
    ]
    docs_df = spark.createDataFrame(rows, f"{TEXTS_SCHEMA}, score string")
    predictions = collect_sorted_tuples(
        model.predict(docs_df), "doc_id", "lang_pred", "score"
    )
    assert predictions[:3] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert (
        predictions[3][1] in model.languages
        and predictions[4] == predictions[5]
        and predictions[4][1] == "east"
    )
    assert model.predict(docs_df.limit(0)).count() == 0


def test_conflicting_labels_produce_tied_scores(spark):
    model = fit_language_model(
        spark.createDataFrame([("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    assert collect_sorted_tuples(
        model.predict(create_texts_df(spark, ["same"])), "lang_pred", "score"
    ) == [("a", 0.5)]


def test_fit_accepts_empty_input_and_rejects_too_many_languages(spark):
    model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        model.predict(create_texts_df(spark, ["words"])), "lang_pred", "score"
    ) == [("und", 0.0)]
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr("'a' AS text", "id AS lang")
        )
