"""Parse, clean and serialize JSON paragraph files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    struct,
    transform,
    zip_with,
)

from castline.functions.arrays import prevent_inlining
from castline.functions.json_text import is_json_array, parse_array, to_json_with_nulls
from castline.functions.text import naive_words
from castline.operators.lemmas import with_lemma_lists
from castline.operators.sizing import SizedFrame, ensure_parallelism
from castline.schemas import PARAGRAPH


def with_parsed_paragraphs(files: DataFrame) -> DataFrame:
    """Return each file's path and ``paragraphs`` with non-null text, keeping their original 1-based positions.

    A missing segment_id defaults to that position, and a missing episode_id to the first one in the file.
    """

    def normalize_paragraph(paragraph: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("position"),
            coalesce(paragraph["episode_id"], "file_episode_id").alias("episode_id"),
            coalesce(paragraph["segment_id"], index + 1).alias("segment_id"),
            paragraph["start"].alias("start_s"),
            paragraph["end"].alias("end_s"),
            paragraph["text"].alias("text"),
        )

    paragraphs = F.filter(
        transform("elements", normalize_paragraph),
        lambda paragraph: paragraph["text"].isNotNull(),
    )
    return (
        ensure_parallelism(files.select("path", "body"))
        .select(
            "path",
            prevent_inlining(parse_array(col("body"), PARAGRAPH)).alias("elements"),
        )
        .withColumn(
            "file_episode_id",
            prevent_inlining(get(array_compact("elements.episode_id"), 0)),
        )
        .select("path", prevent_inlining(paragraphs).alias("paragraphs"))
        .filter(array_size("paragraphs") > 0)
    )


def explode_stored_paragraphs(files: DataFrame) -> DataFrame:
    """Explode the output of ``with_parsed_paragraphs`` into one row per paragraph."""
    return with_parsed_paragraphs(files).select("path", inline("paragraphs"))


def with_cleaned_texts(files: DataFrame, lexicon: SizedFrame | None) -> DataFrame:
    """Replace each paragraph's text with its lemmas, or with its ``naive_words`` if ``lexicon`` is None."""

    def replace_text(paragraph: Column, tokens: Column) -> Column:
        return paragraph.withField("text", array_join(tokens, " "))

    texts = col("paragraphs.text")
    if lexicon is None:
        tokenized = files.withColumn("lists", transform(texts, naive_words))
    else:
        tokenized = with_lemma_lists(files.withColumn("texts", texts), lexicon)
    return tokenized.select(
        "path", zip_with("paragraphs", "lists", replace_text).alias("paragraphs")
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the paths of files whose body is not a complete JSON array."""
    return files.filter(~is_json_array(col("body"))).select("path")


def serialize_paragraph_files(files: DataFrame) -> DataFrame:
    """Serialize the output of ``with_parsed_paragraphs`` to a path and a JSON array body per file."""

    def to_paragraph_struct(paragraph: Column) -> Column:
        fields = (
            paragraph[name]
            for name in ("start_s", "end_s", "text", "episode_id", "segment_id")
        )
        return struct(*fields).cast(PARAGRAPH)

    return files.select(
        "path",
        to_json_with_nulls(transform("paragraphs", to_paragraph_struct)).alias("body"),
    )


def transcripts_to_paragraph_files(transcripts: DataFrame) -> DataFrame:
    """Return a path and JSON array body per transcript with ``paragraphs``, using the transcript path as episode_id."""

    def to_paragraph_struct(paragraph: Column, index: Column) -> Column:
        return struct(
            paragraph["start_s"],
            paragraph["end_s"],
            paragraph["text"],
            "path",
            index + 1,
        ).cast(PARAGRAPH)

    return (
        transcripts.filter(array_size("paragraphs") > 0)
        .select(
            "path",
            to_json_with_nulls(transform("paragraphs", to_paragraph_struct)).alias(
                "body"
            ),
        )
        .withColumn("path", concat("path", lit(".json")))
    )


def clean_without_lexicon(paragraphs: DataFrame) -> DataFrame:
    """Replace each text with its ``naive_words`` and add word_count. No lexicon is required."""
    tokenized = paragraphs.withColumn(
        "words", prevent_inlining(naive_words(col("text")))
    )
    return tokenized.withColumns(
        {"text": array_join("words", " "), "word_count": array_size("words")}
    ).drop("words")
