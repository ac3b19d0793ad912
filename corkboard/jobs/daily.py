"""Idempotent daily rebuild of the cleaned tables, callable from any scheduler."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, timedelta
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.jobs.batch import clean_topics, read_cleaned, union_topics
from corkboard.model import KEY
from corkboard.sources.topics import TopicFolders

RETRIES = 3
RETRY_DELAY = timedelta(minutes=30)

log = logging.getLogger(__name__)


def _folder(output: str, run_date: date) -> str:
    return f"{output}/{run_date.isoformat()}"


def run_daily(
    topics: TopicFolders,
    output: str,
    run_date: date,
    table_format: str = "parquet",
    retries: int = RETRIES,
    retry_delay: timedelta = RETRY_DELAY,
) -> dict[str, str]:
    """Clean every file that had landed by the end of ``run_date`` into ``<output>/<run_date>``.

    Runs are independent, so missed days are not backfilled. A run overwrites only its own date's
    tables, each atomically, which makes it safe to retry. A mistyped root or account fails
    without retrying. Returns the table paths, as :func:`clean_topics` does.
    """
    landed_topics = replace(topics, landed_by=run_date)
    for attempt in range(1, retries + 1):
        try:
            return clean_topics(landed_topics, _folder(output, run_date), table_format)
        except FileNotFoundError:
            raise
        except Exception:
            log.exception(
                "Attempt %d for %s failed; trying again in %s.",
                attempt,
                run_date,
                retry_delay,
            )
            sleep(retry_delay.total_seconds())
    return clean_topics(landed_topics, _folder(output, run_date), table_format)


def summarise_run(
    spark: SparkSession, output: str, run_date: date, table_format: str = "parquet"
) -> DataFrame:
    """Return the row count, null-key row count (from unparseable lines) and maximum key per topic for a run date."""
    cleaned_tables = read_cleaned(spark, _folder(output, run_date), table_format)
    return (
        union_topics(cleaned_tables)
        .groupBy(F.lit(run_date).alias("run_date"), "topic")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(F.col(KEY).isNull()).alias("keyless_rows"),
            F.max(KEY).alias("max_ind"),
        )
    )
