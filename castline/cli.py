"""The command line: one command per job, and ``query`` for the ready-made reports."""

from __future__ import annotations

import logging
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
)
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from castline import schemas
from castline.functions.paragraphs import MAX_PARAGRAPH_CHARS, MAX_PAUSE_SECONDS
from castline.functions.timecodes import CLOCK_UNITS
from castline.jobs import text
from castline.jobs.catalog import CatalogStore, TitleRegistry
from castline.jobs.daily import DAILY_SETTINGS, run_daily
from castline.jobs.enrich import EnrichSettings, run_enrich
from castline.jobs.ingest import ChartStore, run_ingest
from castline.jobs.logs import LogArchive
from castline.jobs.recognition import run_recognition
from castline.jobs.transcription import (
    JobQueue,
    run_redo_check,
    run_submit,
    store_transcripts,
)
from castline.operators.clusters import TITLE_FORMS, WORD_SORTED
from castline.operators.job_lists import BATCH_FILE_NAME, get_submitted_jobs
from castline.operators.ranking import RankingSettings
from castline.operators.work_lists import TranscriptTarget
from castline.plans import get_all_queries
from castline.session import build_session
from castline.sources.files import FILE_FORMATS, load_files
from castline.sources.tables import read_parquet
from castline.streaming.episodes import NewEpisodes
from castline.streaming.progress import ProgressFeed
from castline.streaming.rankings import LiveRankings
from castline.streaming.results import OutputResults
from castline.streaming.task_state import RetrySchedule, TaskStates
from castline.streaming.throughput import QueueThroughput
from castline.streaming.timeouts import TimeoutWatch
from castline.streaming.transcripts import LiveChunkTexts, TranscriptIngestStream

Handler = Callable[[SparkSession, Namespace], DataFrame | None]

STREAMS = {
    "progress": ProgressFeed,
    "task-states": TaskStates,
    "retries": RetrySchedule,
    "timeouts": TimeoutWatch,
    "results": OutputResults,
    "throughput": QueueThroughput,
    "rankings": LiveRankings,
    "new-episodes": NewEpisodes,
    "chunk-texts": LiveChunkTexts,
}


def _add_settings_arguments(parser: ArgumentParser, *kinds: type) -> None:
    """One option for every number, text and switch of these settings classes."""
    for field in (field for kind in kinds for field in fields(kind)):
        flag = f"--{field.name.replace('_', '-')}"
        label = field.name.replace("_", " ")
        if isinstance(field.default, bool):
            parser.add_argument(
                flag, action=BooleanOptionalAction, default=field.default, help=label
            )
        elif isinstance(field.default, (int, float, str)):
            value_type = (
                float if field.type in (float, "float") else type(field.default)
            )
            parser.add_argument(
                flag, type=value_type, default=field.default, help=label
            )


def _get_settings_kwargs(kind: type, options: Namespace) -> dict[str, object]:
    return {
        field.name: getattr(options, field.name)
        for field in fields(kind)
        if field.name in options
    }


def _build_enrich_settings(options: Namespace) -> EnrichSettings:
    return EnrichSettings(
        ranking=RankingSettings(**_get_settings_kwargs(RankingSettings, options)),
        target=TranscriptTarget(**_get_settings_kwargs(TranscriptTarget, options)),
        **_get_settings_kwargs(EnrichSettings, options),
    )


def _load_transcripts_and_jobs(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame]:
    batches = load_files(spark, options.batches, options.format, f"*{BATCH_FILE_NAME}")
    return load_files(
        spark, options.transcripts, options.format, "*.txt"
    ), get_submitted_jobs(batches)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Turn landed chart pages into the dated chart store."""
    allowed = options.sources, options.platforms, options.countries
    run_ingest(spark, options.pages, options.output, options.overwrite, *allowed)


def enrich(spark: SparkSession, options: Namespace) -> None:
    """Turn stored charts into rankings, episode lists and job lists."""
    settings = _build_enrich_settings(options)
    run_enrich(
        spark,
        options.charts,
        options.responses,
        options.output,
        settings,
        options.days,
        options.overwrite,
    )


def daily(spark: SparkSession, options: Namespace) -> None:
    """Ingest and then enrich, keeping each stage's log."""
    run_daily(
        spark,
        options.pages,
        options.responses,
        options.output,
        _build_enrich_settings(options),
        options.overwrite,
    )


def load_catalog(spark: SparkSession, options: Namespace) -> None:
    """Merge landed catalog answers into the stored shows and episodes."""
    responses = read_parquet(spark, options.responses, schemas.API_RESPONSES)
    store = CatalogStore(spark, options.output)
    store.set_aside(responses)
    store.load_searches(responses)
    store.load_lookups(responses)


def register_titles(spark: SparkSession, options: Namespace) -> None:
    """Merge stored charts into the title registry."""
    entries = ChartStore(spark, options.charts).entries.read(options.days)
    TitleRegistry(spark, options.output, similarity=options.similarity).merge(entries)


def submit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Put batch files, or one job, on the transcription queue."""
    outcomes = run_submit(
        spark,
        options.queue,
        options.batch,
        options.input_uri,
        options.output_uri,
        options.format,
    )
    return outcomes.groupBy("outcome").count()


def recognise(spark: SparkSession, options: Namespace) -> DataFrame:
    """Transcribe the landed audio of the queued jobs with an acoustic model."""
    jobs = JobQueue(spark, options.queue).queue.read()
    audio = read_parquet(spark, options.audio, schemas.AUDIO_FILES)
    model = read_parquet(spark, options.model, schemas.SPEECH_MODEL)
    return (
        run_recognition(jobs, audio, model, options.output, overwrite=options.overwrite)
        .groupBy("status")
        .count()
    )


def check_transcripts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Look for faulty transcripts, and write their jobs as batch files to submit again."""
    report, batches = run_redo_check(
        *_load_transcripts_and_jobs(spark, options), options.output
    )
    logging.getLogger("castline").info("The jobs to redo are in %s", batches)
    return report.groupBy("verdict", "redo").count()


def episodes(spark: SparkSession, options: Namespace) -> None:
    """Write every transcribed episode once, with its chart standing and its lemmas."""
    text.run_episode_table(
        *_load_transcripts_and_jobs(spark, options), options.lexicon, options.output
    )


def assemble(spark: SparkSession, options: Namespace) -> None:
    """Store the transcripts of completed tasks from segments that were recognised elsewhere."""
    segments = read_parquet(spark, options.segments, schemas.SPEECH_SEGMENTS)
    store_transcripts(
        segments,
        read_parquet(spark, options.events, schemas.TASK_EVENTS),
        options.output,
    )


def segment(spark: SparkSession, options: Namespace) -> None:
    """Fold transcripts into paragraph files."""
    limits = options.max_pause, options.max_chars
    text.run_segmentation(
        spark,
        options.transcripts,
        options.output,
        options.format,
        *limits,
        options.clock_unit,
        options.output_format,
    )


def lemmatize(spark: SparkSession, options: Namespace) -> None:
    """Fold transcripts into paragraphs and write their lemma lists."""
    limits = options.max_pause, options.max_chars
    text.run_text(
        spark,
        options.transcripts,
        options.lexicon,
        options.output,
        options.format,
        *limits,
    )


def tokenize(spark: SparkSession, options: Namespace) -> None:
    """Write the lemma lists of paragraph files."""
    text.run_tokenization(
        spark, options.paragraphs, options.lexicon, options.output, options.format
    )


def clean(spark: SparkSession, options: Namespace) -> None:
    """Write paragraph files again with cleaned texts."""
    text.run_cleaning(
        spark,
        options.paragraphs,
        options.output,
        options.lexicon,
        options.format,
        options.output_format,
    )


def index(spark: SparkSession, options: Namespace) -> None:
    """Build the search index of transcripts."""
    text.run_indexing(
        spark, options.transcripts, options.lexicon, options.output, options.format
    )


def search(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Find the indexed transcripts that hold all the given words, or answer a table of searches."""
    if bool(options.words) == bool(options.searches):
        raise ValueError("Give either words or a table of searches")
    searches = " ".join(options.words) or read_parquet(
        spark, options.searches, schemas.SAVED_SEARCHES
    )
    hits = text.search_index(spark, options.index, searches)
    return (
        hits.write.parquet(options.save)
        if options.save
        else hits.orderBy("search_id", "position")
    )


def archive_logs(spark: SparkSession, options: Namespace) -> None:
    """Add handed-in run logs to the archive."""
    LogArchive(spark, options.output).add(
        read_parquet(spark, options.requests, schemas.LOG_REQUESTS)
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    STREAMS[options.job](spark, options.input, options.output).start(
        options.interval
    ).awaitTermination()


def pick_up(spark: SparkSession, options: Namespace) -> None:
    """Process the packed transcripts that have arrived since the last run."""
    TranscriptIngestStream(
        spark, options.input, options.output, options.lexicon
    ).run_available()


def query(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a ready-made query over a folder of input tables; show its rows, or save them to a new folder."""
    rows = get_all_queries()[options.name](spark, options.tables)
    return rows.write.parquet(options.save) if options.save else rows


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "castline", description="Podcast charts, catalogs and transcripts on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't choose it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(handler: Handler, *locations: str) -> ArgumentParser:
        added = commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        added.set_defaults(handler=handler)
        for location in locations:
            added.add_argument(location)
        return added

    ingesting = command(ingest, "pages", "output")
    enriching = command(enrich, "charts", "responses", "output")
    chaining = command(daily, "pages", "responses", "output")
    command(load_catalog, "responses", "output")
    registering = command(register_titles, "charts", "output")
    submitting = command(submit, "queue")
    recognising = command(recognise, "queue", "audio", "model", "output")
    checking = command(check_transcripts, "transcripts", "batches", "output")
    tabling = command(episodes, "transcripts", "batches", "lexicon", "output")
    command(assemble, "segments", "events", "output")
    segmenting = command(segment, "transcripts", "output")
    lemmatizing = command(lemmatize, "transcripts", "lexicon", "output")
    tokenizing = command(tokenize, "paragraphs", "lexicon", "output")
    cleaning = command(clean, "paragraphs", "output")
    indexing = command(index, "transcripts", "lexicon", "output")
    searching = command(search, "index")
    command(archive_logs, "requests", "output")
    streaming = command(stream)
    command(pick_up, "input", "lexicon", "output")
    querying = command(query)

    for options in (ingesting, enriching, chaining, recognising):
        options.add_argument(
            "--overwrite",
            action="store_true",
            help="replace outputs that are already finished",
        )
    for options in (ingesting, enriching, chaining):
        options.add_argument("--countries", nargs="+", help="only these countries")
    for options in (enriching, registering):
        options.add_argument(
            "--days", nargs="+", metavar="YYYY-MM-DD", help="only these chart days"
        )
    for options in (enriching, chaining):
        options.add_argument("--genres", nargs="+", help="only these genres")
        _add_settings_arguments(
            options, RankingSettings, EnrichSettings, TranscriptTarget
        )
    for options in (
        submitting,
        checking,
        tabling,
        segmenting,
        lemmatizing,
        tokenizing,
        cleaning,
        indexing,
    ):
        options.add_argument(
            "--format",
            choices=FILE_FORMATS,
            default="files",
            help="plain files, or Parquet rows",
        )
    for options in (segmenting, cleaning):
        options.add_argument(
            "--output-format",
            choices=FILE_FORMATS,
            default="files",
            help="the same, for the output",
        )
    for options in (segmenting, lemmatizing):
        options.add_argument(
            "--max-pause",
            type=float,
            default=MAX_PAUSE_SECONDS,
            help="seconds within a paragraph",
        )
        options.add_argument(
            "--max-chars",
            type=int,
            default=MAX_PARAGRAPH_CHARS,
            help="length that ends a paragraph",
        )
    for options in (searching, querying):
        options.add_argument("--save", help="write the rows to this Parquet folder")

    ingesting.add_argument("--sources", nargs="+", help="only these chart sites")
    ingesting.add_argument("--platforms", nargs="+", help="only these platforms")
    chaining.set_defaults(countries=DAILY_SETTINGS.ranking.countries)
    submitting.add_argument(
        "--batch", nargs="+", default=[], help="batch files, or folders of them"
    )
    submitting.add_argument("--input-uri", help="the audio of a single job")
    submitting.add_argument("--output-uri", help="the transcript of a single job")
    registering.add_argument(
        "--similarity",
        choices=TITLE_FORMS,
        default=WORD_SORTED,
        help="how titles are compared",
    )
    searching.add_argument("words", nargs="*")
    searching.add_argument("--searches", help="a Parquet table of search_id and text")
    segmenting.add_argument(
        "--clock-unit",
        choices=CLOCK_UNITS,
        default="seconds",
        help="how times are read",
    )
    cleaning.add_argument(
        "--lexicon", help="lemmatize with this table instead of cleaning naively"
    )
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("input")
    streaming.add_argument("output")
    streaming.add_argument(
        "--interval", help="keep running and look this often, such as '30 seconds'"
    )
    querying.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help=", ".join(get_all_queries()),
    )
    querying.add_argument("tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(
        format="%(asctime)s [%(levelname)s] %(message)s", datefmt="%Y-%m-%d %H:%M:%S"
    )
    logging.getLogger("castline").setLevel(logging.INFO)
    shown = options.handler(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
    if shown is not None:
        shown.show(options.rows, truncate=80)


if __name__ == "__main__":
    main()
