"""Scheduled daily pipeline: runs ingest, then enrichment, and saves each stage's log."""

from __future__ import annotations

import io
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from castline.jobs.enrich import EnrichReport, EnrichSettings, run_enrich
from castline.jobs.ingest import IngestReport, run_ingest
from castline.operators.ranking import RankingSettings
from castline.sources import filesystem

logger = logging.getLogger(__name__)

CHARTS_FOLDER = "charts"
ENRICHED_FOLDER = "enriched"
LOGS_FOLDER = "logs"
DAILY_SETTINGS = EnrichSettings(ranking=RankingSettings(countries="us"))


@contextmanager
def saved_log(spark: SparkSession, folder: str, stage: str) -> Iterator[None]:
    """Capture castline logs emitted inside the block and write them to STAGE_logs/TIME.txt, even on failure."""
    log_buffer = io.StringIO()
    formatter = logging.Formatter(
        "%(asctime)s [%(levelname)s] %(message)s", "%Y-%m-%d %H:%M:%S"
    )
    formatter.converter = time.gmtime
    handler = logging.StreamHandler(log_buffer)
    handler.setFormatter(formatter)
    package_logger = logging.getLogger("castline")
    previous_level = package_logger.level
    package_logger.setLevel(logging.INFO)
    package_logger.addHandler(handler)
    try:
        logger.info("Stage %s started", stage)
        yield
        logger.info("Stage %s finished", stage)
    except Exception:
        logger.exception("Stage %s failed", stage)
        raise
    finally:
        package_logger.removeHandler(handler)
        package_logger.setLevel(previous_level)
        path = f"{folder}/{stage}_logs/{datetime.now(UTC):%Y-%m-%d--%H-%M-%S}.txt"
        filesystem.write_text_atomically(spark, path, log_buffer.getvalue())


def run_daily(
    spark: SparkSession,
    pages_path: str,
    responses_path: str,
    output_dir: str,
    settings: EnrichSettings = DAILY_SETTINGS,
    overwrite: bool = False,
) -> tuple[IngestReport, EnrichReport]:
    """Ingest the raw chart pages, then enrich the days they cover using the stored entries."""
    charts_dir = f"{output_dir}/{CHARTS_FOLDER}"
    logs_dir = f"{output_dir}/{LOGS_FOLDER}"
    with saved_log(spark, logs_dir, "ingest"):
        ingest_report = run_ingest(spark, pages_path, charts_dir, overwrite)
    days = ingest_report.written_days + ingest_report.kept_days
    with saved_log(spark, logs_dir, "enrich"):
        if not days:
            logger.warning("No day has entries: nothing to enrich")
            return ingest_report, EnrichReport([])
        enriched_dir = f"{output_dir}/{ENRICHED_FOLDER}"
        return ingest_report, run_enrich(
            spark, charts_dir, responses_path, enriched_dir, settings, days, overwrite
        )
