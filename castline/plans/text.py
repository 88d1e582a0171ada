"""Transcript parsing, paragraph segmentation and text analysis."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from castline.concurrency import run_concurrently
from castline.jobs import text
from castline.models import categories, topics
from castline.operators import transcripts, vocabulary
from castline.operators.catalog import current_shows
from castline.operators.lemmas import with_lemmas, build_lemma_lookup
from castline.operators.mentions import find_mentions
from castline.operators.paragraph_files import (
    clean_without_lexicon,
    explode_stored_paragraphs,
)
from castline.operators.payloads import INDEX
from castline.operators.sizing import measure
from castline.scratch import materialize, new_scratch_path
from castline.sources.tables import (
    empty_dataframe,
    read_table,
    overwrite_table,
    table_path,
)

logger = logging.getLogger(__name__)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transcript_files")


def _build_indexed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.index_files(
        _files(spark, data_dir),
        build_lemma_lookup(read_table(spark, data_dir, "lexicon")),
    )


def _lemmatize_texts(texts: DataFrame, data_dir: str) -> DataFrame:
    """Add a lemma array to each text and drop rows with no lemmas."""
    lemma_lookup = build_lemma_lookup(
        read_table(texts.sparkSession, data_dir, "lexicon")
    )
    return with_lemmas(texts, lemma_lookup).filter(array_size("finished") > 0)


def _read_index_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_shows(
        read_table(spark, data_dir, "api_responses").filter(col("api") == INDEX)
    )


def transcript_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all transcripts into timestamped segments and quarantine malformed lines."""
    files = _files(spark, data_dir).select("path", "body")
    overwrite_table(
        transcripts.malformed_lines(files), new_scratch_path(spark, "malformed-lines")
    )
    return transcripts.segments(files)


def pause_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transcripts into intervals of continuous speech based only on pauses (gaps and islands)."""
    return transcripts.find_speech_islands(_files(spark, data_dir))


def show_speech_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount of transcribed speech, speaking rate and pause count per show."""
    return transcripts.compute_speech_profiles(_files(spark, data_dir))


def paragraph_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paragraphs of all transcripts and write them as one JSON array per transcript."""
    output_path = new_scratch_path(spark, "paragraphs")
    return text.run_segmentation(
        spark, table_path(data_dir, "transcript_files"), output_path, "packed"
    )


def transcript_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full text stage: segment transcripts into paragraphs and write cleaned lemma lists."""
    input_paths = table_path(data_dir, "transcript_files"), table_path(
        data_dir, "lexicon"
    )
    return text.run_text(spark, *input_paths, new_scratch_path(spark, "text"), "packed")


def paragraph_token_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize, clean and lemmatize stored paragraph files, and write them as lemma lists."""
    input_paths = table_path(data_dir, "paragraph_files"), table_path(
        data_dir, "lexicon"
    )
    return text.run_tokenization(
        spark, *input_paths, new_scratch_path(spark, "tokens"), "packed"
    )


def paragraph_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored paragraphs to lemmatized text, fill in missing IDs and write the result as JSON."""
    source_path = table_path(data_dir, "paragraph_files")
    lexicon_path = table_path(data_dir, "lexicon")
    return text.run_cleaning(
        spark, source_path, new_scratch_path(spark, "cleaned"), lexicon_path, "packed"
    )


def naive_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stored paragraphs without a lexicon by removing punctuation, five stop words and plural suffixes."""
    paragraphs = explode_stored_paragraphs(
        read_table(spark, data_dir, "paragraph_files")
    )
    return clean_without_lexicon(paragraphs.select("path", "position", "text"))


def lemma_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term and document frequency of each lemma across all transcripts."""
    return vocabulary.compute_lemma_usage(
        _build_indexed_files(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def transcript_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten most distinctive lemmas of each transcript."""
    return vocabulary.extract_keywords(_build_indexed_files(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lemmas whose daily frequency is much higher than in the preceding week."""
    return vocabulary.find_trending_lemmas(_build_indexed_files(spark, data_dir))


def approx_frequent_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent lemmas per country, using approximate counts with bounded error."""
    texts = transcripts.with_full_text(vocabulary.with_country(_files(spark, data_dir)))
    return vocabulary.find_frequent_lemmas(_lemmatize_texts(texts, data_dir))


def transcript_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index from each lemma to the transcripts and timestamps where it occurs."""
    input_paths = table_path(data_dir, "transcript_files"), table_path(
        data_dir, "lexicon"
    )
    return text.run_indexing(
        spark, *input_paths, new_scratch_path(spark, "index"), "packed"
    )


def transcript_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index and query it for the transcripts containing all lemmas of each saved search."""
    index_dir = new_scratch_path(spark, "index")
    text.run_indexing(
        spark,
        table_path(data_dir, "transcript_files"),
        table_path(data_dir, "lexicon"),
        index_dir,
        "packed",
    )
    return text.search_index(
        spark, index_dir, read_table(spark, data_dir, "saved_searches")
    )


def spoken_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations: lemma bigrams that occur in at least three files and ten times as often as by chance."""
    return vocabulary.find_collocations(
        _files(spark, data_dir),
        build_lemma_lookup(read_table(spark, data_dir, "lexicon")),
    )


def show_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions of catalog shows in transcripts, as an indicator of reach beyond the charts."""
    return find_mentions(
        transcripts.segments(_files(spark, data_dir)),
        _read_index_shows(spark, data_dir),
    )


def paragraph_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an eight-topic model on all paragraphs and return each paragraph's topic weights."""
    texts = transcripts.paragraphs(_files(spark, data_dir)).select(
        "path", "segment_id", "text"
    )
    paragraphs = materialize(
        _lemmatize_texts(texts, data_dir).withColumn(
            "token_count", array_size("finished")
        )
    )
    if paragraphs.isEmpty():
        return empty_dataframe(
            spark,
            f"path string, segment_id int, token_count int, {topics.ASSIGNMENT_SCHEMA}",
        )
    model_path = new_scratch_path(spark, "topic-model")
    topics.train(paragraphs, model_path)
    return topics.assign_topics(paragraphs, model_path).drop("finished")


def transcript_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transcript's category from its lemmas, alongside the catalog label where available."""
    files = _files(spark, data_dir)
    lemmatized, labels = run_concurrently(
        spark,
        lambda: _lemmatize_texts(
            transcripts.with_full_text(files.select("path", "body")), data_dir
        ),
        lambda: measure(
            categories.label_files(files, _read_index_shows(spark, data_dir))
        ),
    )
    documents = materialize(lemmatized.join(labels.for_join(), "path"))
    training = documents.filter(col("split") == categories.TRAIN)
    if training.isEmpty():
        null_predictions = {
            "predicted": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return documents.drop("finished").withColumns(null_predictions)
    output_dir = new_scratch_path(spark, "category-model")
    categories.train(training, f"{output_dir}/model")
    predictions = materialize(categories.predict(documents, f"{output_dir}/model"))
    metrics = overwrite_table(
        categories.evaluate(predictions), f"{output_dir}/evaluation"
    )
    logger.info(
        "Category classifier on the held-out days: %s", metrics.first().asDict()
    )
    return predictions
