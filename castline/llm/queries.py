"""Queries that run each operator on its full table with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from castline.llm.byte_bpe import BpeVocabulary, encode_and_decode
from castline.llm.embedding_dedup import GridSettings, deduplicate_embeddings
from castline.llm.jaccard_join import JoinSettings, build_index
from castline.llm.language_id import fit_language_model
from castline.llm.mixing import Mix, cyclic_weights, plan_mix, word_count
from castline.llm.neighbours import nearest_neighbours
from castline.llm.pii import find_personal_data
from castline.llm.pii_mentions import KINDS
from castline.llm.sharding import assign_shards, line_bytes
from castline.llm.token_counts import count_tokens
from castline.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from castline.operators.sizing import ensure_parallelism

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
NEAR_DUPLICATE_SETTINGS = JoinSettings(width=5, percent=75)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_training_vocabulary(tokenizer_dir: str | None = None) -> BpeVocabulary:
    return BpeVocabulary.from_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def plan_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix with cyclic source weights 5, 2, 1, a budget of 150% of corpus words and at most two passes."""
    return plan_mix(
        docs, cyclic_weights([5, 2, 1]), word_count(), budget_share=1.5, max_passes=2
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each crawled page as allowed or blocked based on its URL."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings (cosine similarity >= 0.93) within each label and flag the ones to keep."""
    return deduplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), GridSettings(min_cosine=0.93)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded text."""
    return encode_and_decode(
        _read_documents(spark, data_dir), load_training_vocabulary()
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 3 == 1
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    usage = plan_training_mix(read_corpus_table(spark, data_dir, "documents")).usage()
    return usage.select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards. Sharding is not key-based, so grown_shard is always null."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", line_bytes().alias("size"), checksum
    )
    return assign_shards(doc_sizes, 8, col("size"), order=doc_sizes.columns).select(
        *doc_sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: seed counts by kind, a digest of seed spans, and all seed and non-seed spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    seeds = F.filter("pii_spans", lambda span: span.is_seed)
    counts = {
        kind: size(seeds) - size(array_remove(seeds["kind"], kind)) for kind in KINDS
    }
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count.cast("bigint").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(serialize_spans(seeds), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using unigram segmentation with the 32k vocabulary."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path("piece_bpe_32k.model")
    )
    return token_counts.select("doc_id", "n_tokens")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components (Jaccard similarity >= 75% on 5-word shingles)."""
    groups = build_index(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_SETTINGS
    ).groups()
    return groups.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "representative"
    )
