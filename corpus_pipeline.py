"""Pipeline that converts raw documents into the token IDs of a training mix. This file is part of ``castline.llm``.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet under the shared directory and
read back by the next stage, so losing an executor never causes more than one stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from castline.llm.byte_bpe import encode
from castline.llm.jaccard_join import drop_near_duplicates
from castline.llm.language_id import fit_language_model
from castline.llm.pii import find_personal_data, redact
from castline.llm.queries import (
    NEAR_DUPLICATE_SETTINGS,
    read_corpus_table,
    plan_training_mix,
    load_training_vocabulary,
)
from castline.operators.sizing import ensure_parallelism
from castline.scratch import new_scratch_path
from castline.sources.tables import overwrite_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no dominant known language. Fill in missing labels."""
    docs = ensure_parallelism(docs.select(DOCUMENT_COLUMNS))
    accepted_df = (
        fit_language_model(docs)
        .predict(docs)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest doc_id per group.

    Documents without words are never treated as duplicates.
    """
    return drop_near_duplicates(
        ensure_parallelism(docs.select(DOCUMENT_COLUMNS)), NEAR_DUPLICATE_SETTINGS
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and update n_chars. Documents with no PII or with null text are unchanged."""
    redacted_df = redact(find_personal_data(docs.select(DOCUMENT_COLUMNS)))
    n_chars = when(size("pii_spans") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, returning zero, one or two rows per document. Documents without words are excluded."""
    return (
        plan_training_mix(docs.select(DOCUMENT_COLUMNS)).rows().select(DOCUMENT_COLUMNS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return doc_id, lang, source, token_ids and n_tokens. Null text yields no tokens."""
    encoded_df = encode(
        ensure_parallelism(docs.select(DOCUMENT_COLUMNS)), load_training_vocabulary()
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table. An empty table gives an empty result; extra columns are ignored."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
