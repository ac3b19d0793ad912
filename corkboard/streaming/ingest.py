"""Streaming ingestion: decode, clean and append each stream to its catalog table."""

from __future__ import annotations

from pyspark.sql import functions as F

from corkboard.model import DEFAULT_ACCOUNT, KEY, KINDS, PostTables, RecordKind
from corkboard.operators.cleaning import CLEAN_COLUMNS, clean
from corkboard.operators.decoding import decode_payloads
from corkboard.operators.repeats import deduplicate_within_batches
from corkboard.sources.streams import Streams
from corkboard.streaming.job import RunningJobs, StreamJob
from corkboard.streaming.records import WATERMARK_DELAY, parse_keyed_records
from corkboard.streaming.sinks import CatalogTables, JobOutput, append_job


def cleaning_job(
    streams: Streams,
    kind: RecordKind,
    tables: CatalogTables,
    account: str = DEFAULT_ACCOUNT,
    **audit_columns: int,
) -> StreamJob:
    """Clean and append each key's first record to ``<account>_<kind>_table``. Malformed records never fail the job.

    ``audit_columns`` are added as literal columns, such as the ID of the run that writes the rows.
    """
    cleaned_df = clean(decode_payloads(streams(kind), kind), kind)
    output_df = cleaned_df.select(
        "*", *[F.lit(value).alias(name) for name, value in audit_columns.items()]
    )
    return tables.appending(kind.table_name(account), output_df)


def start_ingest(
    streams: Streams,
    tables: CatalogTables,
    account: str = DEFAULT_ACCOUNT,
    until_consumed: bool = False,
) -> RunningJobs:
    """Start the three cleaning jobs concurrently and return a handle for awaiting or stopping them."""
    jobs = (cleaning_job(streams, kind, tables, account) for kind in KINDS)
    return RunningJobs(jobs, until_consumed)


def read_ingested_tables(
    tables: CatalogTables, account: str = DEFAULT_ACCOUNT
) -> PostTables:
    """Read the data that the three cleaning jobs have written so far."""
    return PostTables.build(lambda kind: tables.read(kind.table_name(account)))


def bounded_cleaning_job(
    streams: Streams,
    kind: RecordKind,
    output: JobOutput,
    state_ttl: str = "1 hour",
    disorder: str = WATERMARK_DELAY,
) -> StreamJob:
    """Clean and deduplicate a stream, keeping each key in state for at least ``state_ttl`` after it arrives.

    State stays bounded however long the stream runs, but a key redelivered after its state expires is
    appended again. The watermark uses arrival time, so old or unparseable post timestamps never drop records.
    """
    records = deduplicate_within_batches(
        parse_keyed_records(streams(kind), kind, CLEAN_COLUMNS[kind], ["arrived_at"]),
        [KEY],
    )
    deduplicated_df = records.withWatermark(
        "arrived_at", f"{state_ttl} {disorder}"
    ).dropDuplicatesWithinWatermark([KEY])
    return append_job(f"bounded_cleaning_{kind.name}", deduplicated_df, output)
