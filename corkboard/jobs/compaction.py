"""Compact small landed files into a few large files per day."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.times import utc_date
from corkboard.model import ReconciliationError
from corkboard.operators.relational import collect_scalar
from corkboard.operators.skew import join_lookup, compute_salt
from corkboard.session import staged
from corkboard.sources.files import HadoopFiles, escape_glob

TARGET_FILE_BYTES = 128_000_000

_PARTITION_COLUMNS = ["topic", "partition_no", "landed_on"]
_OUTPUT_STATS_COLUMNS = ["line_count", "line_bytes", "files_out"]


class CompactionResult(NamedTuple):
    """The ``root`` of the compacted topic folders, usable as batch job input, and a per-partition ``report``."""

    root: str
    report: DataFrame


def get_latest_compacted_root(spark: SparkSession, output: str) -> str | None:
    """Return the root that :func:`compact_lines` last published in ``output``, if any."""
    success_markers = HadoopFiles(spark).matching(output, "run-*/_SUCCESS")
    return (
        f"{output}/{success_markers[-1].removesuffix('/_SUCCESS')}"
        if success_markers
        else None
    )


def compact_lines(
    lines_df: DataFrame, output: str, file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Write landed lines to ``topics/<topic>/partition=<n>/landed_on=<date>`` under a new root in ``output``.

    Empty and space-only lines are dropped; all others are written unchanged. Each partition's file
    count scales with its size, so a large day is written by many tasks and a small one as a single
    file. The output is published only if every partition's read-back line count matches its input.
    """
    spark = lines_df.sparkSession
    fs = HadoopFiles(lines_df.sparkSession)
    non_blank_df = lines_df.filter(F.trim("line") != "").withColumn(
        "landed_on", utc_date(F.col("landed_at"))
    )
    partition_stats_df = non_blank_df.groupBy(*_PARTITION_COLUMNS).agg(
        F.count_distinct("file_name").alias("files_in"),
        F.count("*").alias("lines_in"),
        F.ceil(F.sum(F.octet_length("line")) / file_bytes).alias("files"),
    )
    plan_df = staged(partition_stats_df, "compaction-plan")
    salted_df = join_lookup(
        non_blank_df, plan_df, _PARTITION_COLUMNS, "line_id"
    ).withColumn("file", compute_salt("line_id", F.col("files")))
    repartitioned_df = salted_df.repartition(
        collect_scalar(plan_df, F.sum("files")) or 1, *_PARTITION_COLUMNS, "file"
    ).select(*_PARTITION_COLUMNS, "line")
    repartitioned_df = repartitioned_df.withColumnRenamed("partition_no", "partition")

    run_number = (
        max(
            (int(name.split("-")[1]) for name in fs.matching(output, "run-*")),
            default=0,
        )
        + 1
    )
    root = f"{output}/run-{run_number:08d}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{root}/unchecked"
    repartitioned_df.write.partitionBy("topic", "partition", "landed_on").text(
        staging_path, compression="none", lineSep="\n"
    )
    topic_folders = fs.matching(staging_path, "topic=*")
    written_df = repartitioned_df.limit(0).withColumn("path", F.lit(""))
    if topic_folders:
        written_df = spark.read.schema(repartitioned_df.schema).text(
            escape_glob(staging_path), lineSep="\n"
        )
        written_df = written_df.withColumn("path", F.col("_metadata.file_path"))
    report_df = staged(
        plan_df.join(_describe_files(written_df), _PARTITION_COLUMNS, "full"),
        "compaction-report",
    )
    if mismatch := report_df.filter(
        ~F.col("lines_in").eqNullSafe(F.col("line_count"))
    ).first():
        raise ReconciliationError(
            f"A compacted folder does not hold the lines that it was given: {mismatch}"
        )
    for folder in topic_folders:
        # Escape dot-only topic names such as "..", which would resolve to a different folder.
        topic = folder.removeprefix("topic=")
        fs.move(
            f"{staging_path}/{folder}",
            f"{root}/topics/{topic if topic.strip('.') else topic.replace('.', '%2E')}",
        )
    fs.write_text(f"{root}/_SUCCESS", "")
    return CompactionResult(
        root, report_df.select(*_PARTITION_COLUMNS, "files_in", *_OUTPUT_STATS_COLUMNS)
    )


def _describe_files(written_df: DataFrame) -> DataFrame:
    # A partition path cannot represent an empty topic, so it is read back as null.
    normalised_df = written_df.fillna("", ["topic"]).withColumnRenamed(
        "partition", "partition_no"
    )
    return normalised_df.groupBy(*_PARTITION_COLUMNS).agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line")).alias("line_bytes"),
        F.count_distinct("path").alias("files_out"),
    )
