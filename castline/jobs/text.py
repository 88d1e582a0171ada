"""Text processing jobs that convert transcripts to paragraphs, lemma lists and a search index.

Each job reads either a directory of plain files or a packed table with one file per row. Parquet output is
overwritten. Unreadable input is quarantined alongside the output and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from castline.concurrency import run_concurrently
from castline.functions.paragraphs import MAX_PARAGRAPH_CHARS, MAX_PAUSE_SECONDS
from castline.operators.job_lists import summarize_episode_rankings, with_episode
from castline.operators.lemmas import with_lemmas, build_lemma_lookup
from castline.operators.paragraph_files import (
    serialize_paragraph_files,
    explode_stored_paragraphs,
    transcripts_to_paragraph_files,
    unreadable_files,
    with_cleaned_texts,
    with_parsed_paragraphs,
)
from castline.operators.search import execute_searches
from castline.operators.sizing import SizedFrame, measure
from castline.operators.transcripts import (
    malformed_lines,
    explode_paragraphs,
    paragraphs,
    with_full_text,
    with_paragraphs,
)
from castline.operators.vocabulary import index_files, build_inverted_index
from castline.schemas import LEXICON
from castline.scratch import materialize
from castline.sources.files import FILE_FORMATS, WRITTEN, load_files, store_files
from castline.sources.locations import require_reachable
from castline.sources.tables import read_parquet, overwrite_table
from castline.validation import require_one_of


def _words(spark: SparkSession, lexicon_path: str) -> SizedFrame:
    return build_lemma_lookup(read_parquet(spark, lexicon_path, LEXICON))


def _load_transcripts(
    spark: SparkSession, input_path: str, file_format: str
) -> DataFrame:
    files = load_files(spark, input_path, file_format, "*.txt")
    return (
        files
        if "podcast_id" in files.columns
        else files.withColumn("podcast_id", lit(None).cast("string"))
    )


def _validate_output_dir(
    spark: SparkSession, output_dir: str, output_format: str
) -> None:
    require_one_of("output_format", output_format, FILE_FORMATS)
    if output_format == "files":
        require_reachable(spark, output_dir)


def _save(files: DataFrame, output_dir: str, name: str, output_format: str) -> None:
    if output_format == "packed":
        overwrite_table(files, f"{output_dir}/{name}")
    else:
        outcomes = store_files(files, f"{output_dir}/{name}")
        overwrite_table(
            outcomes.filter(col("outcome") != WRITTEN), f"{output_dir}/unstored"
        )


def run_text(
    spark: SparkSession,
    input_path: str,
    lexicon_path: str,
    output_dir: str,
    file_format: str = "files",
    max_pause: float = MAX_PAUSE_SECONDS,
    max_chars: int = MAX_PARAGRAPH_CHARS,
) -> DataFrame:
    """Write the lemmas of each transcript paragraph to ``tokens`` and unparseable lines to ``malformed_lines``."""
    files = _load_transcripts(spark, input_path, file_format)

    def write_tokens() -> DataFrame:
        segmented = paragraphs(files, max_pause, max_chars)
        texts = segmented.select(
            "path", "segment_id", "podcast_id", "start_s", "end_s", "text"
        )
        return overwrite_table(
            with_lemmas(texts, _words(spark, lexicon_path)), f"{output_dir}/tokens"
        )

    def write_malformed_lines() -> None:
        overwrite_table(malformed_lines(files), f"{output_dir}/malformed_lines")

    return run_concurrently(spark, write_tokens, write_malformed_lines)[0]


def run_segmentation(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    file_format: str = "files",
    max_pause: float = MAX_PAUSE_SECONDS,
    max_chars: int = MAX_PARAGRAPH_CHARS,
    clock_unit: str = "seconds",
    output_format: str = "files",
) -> DataFrame:
    """Write each transcript's paragraphs to ``paragraphs`` as a JSON array, appending '.json' to its file name."""
    _validate_output_dir(spark, output_dir, output_format)
    files = _load_transcripts(spark, input_path, file_format).select("path", "body")
    segmented = materialize(with_paragraphs(files, max_pause, max_chars, clock_unit))
    _save(
        transcripts_to_paragraph_files(segmented),
        output_dir,
        "paragraphs",
        output_format,
    )
    return explode_paragraphs(segmented)


def run_tokenization(
    spark: SparkSession,
    input_path: str,
    lexicon_path: str,
    output_dir: str,
    file_format: str = "files",
) -> DataFrame:
    """Write the lemmas of each stored paragraph to ``tokens`` and unparseable files to ``unreadable_files``."""
    files = load_files(spark, input_path, file_format, "*.json", with_empty=True)

    def write_tokens() -> DataFrame:
        texts = explode_stored_paragraphs(files).select("path", "position", "text")
        return overwrite_table(
            with_lemmas(texts, _words(spark, lexicon_path)), f"{output_dir}/tokens"
        )

    def write_unreadable_files() -> None:
        overwrite_table(unreadable_files(files), f"{output_dir}/unreadable_files")

    return run_concurrently(spark, write_tokens, write_unreadable_files)[0]


def run_cleaning(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    lexicon_path: str | None = None,
    file_format: str = "files",
    output_format: str = "files",
) -> DataFrame:
    """Write paragraph files to ``cleaned`` with their text lemmatized, or naively tokenized if no lexicon is given."""
    _validate_output_dir(spark, output_dir, output_format)
    parsed = with_parsed_paragraphs(
        load_files(spark, input_path, file_format, "*.json")
    )
    cleaned = materialize(
        with_cleaned_texts(
            parsed, _words(spark, lexicon_path) if lexicon_path else None
        )
    )
    _save(serialize_paragraph_files(cleaned), output_dir, "cleaned", output_format)
    return cleaned.select("path", inline("paragraphs"))


def run_indexing(
    spark: SparkSession,
    input_path: str,
    lexicon_path: str,
    index_dir: str,
    file_format: str = "files",
) -> DataFrame:
    """Write an inverted index from lemmas to transcripts, laid out for data skipping.

    Postings for a lemma go to one file, or several if the lemma is very frequent. Files are sorted by lemma, so
    page statistics limit a lookup to at most one page per file. The lemma lookup table is also saved so that
    queries are lemmatized the same way as the transcripts.
    """
    files = _load_transcripts(spark, input_path, file_format).select("path", "body")
    lemma_lookup = _words(spark, lexicon_path)
    overwrite_table(lemma_lookup.frame, f"{index_dir}/words")
    postings = build_inverted_index(index_files(files, lemma_lookup))
    return overwrite_table(
        postings.hint("rebalance", "lemma").sortWithinPartitions("lemma"),
        f"{index_dir}/postings",
    )


def search_index(
    spark: SparkSession, index_dir: str, queries: str | DataFrame
) -> DataFrame:
    """Search a stored index for a query string or a DataFrame of (search_id, text), without reading transcripts."""
    if isinstance(queries, str):
        queries = spark.range(1).select(
            col("id").alias("search_id"), lit(queries).alias("text")
        )
    postings, lemma_lookup = (
        spark.read.parquet(f"{index_dir}/{name}") for name in ("postings", "words")
    )
    return execute_searches(queries, postings, measure(lemma_lookup))


def run_episode_table(
    transcripts: DataFrame, jobs: DataFrame, lexicon_path: str, output_dir: str
) -> DataFrame:
    """Write one row per transcribed episode to ``episodes``, with chart rankings and its latest transcript's lemmas.

    Transcripts that match no episode are listed in ``unassigned``. Only the selected transcripts are lemmatized.
    """
    assigned = materialize(with_episode(transcripts, jobs))
    has_episode = col("podcast_id").isNotNull() & col("episode_id").isNotNull()
    reason = when(col("job").isNull(), "no_job").otherwise("no_ids").alias("reason")
    overwrite_table(
        assigned.filter(~has_episode).select("path", reason), f"{output_dir}/unassigned"
    )

    episodes = measure(summarize_episode_rankings(assigned.filter(has_episode)))
    latest_transcripts = transcripts.select("path", "body").join(
        episodes.for_join(), "path"
    )
    lemmatized = with_lemmas(
        with_full_text(latest_transcripts),
        _words(transcripts.sparkSession, lexicon_path),
    )
    return overwrite_table(
        lemmatized.select(*episodes.frame.columns, "finished"), f"{output_dir}/episodes"
    )
