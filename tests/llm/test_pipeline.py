import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    library_encoder,
    generate_text,
)
from tests.support import collect_rows, collect_sorted_tuples


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = [
        (generate_text(rng, 80, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    # The email address is synthetic.
    pii_doc = (generate_text(rng, 80) + " ann@example.org", None)
    rejected_docs = [
        clean_docs[0],
        (clean_docs[1][0] + " sk", "north"),
        (None, "north"),
        ("", None),
        ("1 2 3", "east"),
    ]
    rows = [
        (doc_id, text, lang, "only", len(text or ""))
        for doc_id, (text, lang) in enumerate([*clean_docs, pii_doc, *rejected_docs])
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    encoded_rows = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    expected = [
        *clean_docs,
        (pii_doc[0].replace("ann@example.org", "[EMAIL]"), "north"),
    ]
    for row in encoded_rows:
        text, lang = expected[row["doc_id"]]
        assert (row["token_ids"], row["lang"]) == (library_encoder()(text), lang)
    copy_counts = Counter(row["doc_id"] for row in encoded_rows)
    assert (
        copy_counts.keys() == set(range(61))
        and set(copy_counts.values()) == {1, 2}
        and copy_counts.total() == 91
    )


EDGE_CASE_ROWS = [
    (1, "sk ett", "north", "a", 6),
    (1, "sk ett", "north", "a", 6),
    (2, "sk ett", None, None, None),
    (3, None, "north", "a", 0),
    (4, "", "north", "a", 0),
    (None, "orn " * 200_000, "north", "a", 800_000),
]
EXPECTED_EDGE_CASE_IDS = {
    "language_id": [1, 1, 2, None],
    "jaccard_join": [1, 3, 4, None],
    "pii": [1, 1, 2, 3, 4, None],
    "byte_bpe": [1, 1, 2, 3, 4, None],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, name, stage):
    extra_columns = dict.fromkeys(
        ["score", "lang_pred", "id", "pii_spans", "size", "token_ids"], lit("x")
    )
    docs_df = spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    result_df = stage(spark, docs_df.withColumns(extra_columns), "")
    assert name == "byte_bpe" or result_df.dtypes == docs_df.dtypes
    doc_ids = [doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")]
    if name == "source_mix":
        assert set(doc_ids) == {1, 2, None} and doc_ids.count(1) <= 2 == doc_ids.count(
            2
        )
    else:
        assert doc_ids == EXPECTED_EDGE_CASE_IDS[name]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
