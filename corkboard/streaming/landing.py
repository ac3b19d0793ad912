"""Land raw stream records in the topic folders, connecting the streaming and batch pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.times import utc_date
from corkboard.model import KEY, KINDS, RecordKind
from corkboard.operators.decoding import decode_payloads
from corkboard.operators.relational import union_by_name
from corkboard.sources.files import HadoopFiles
from corkboard.sources.streams import Streams
from corkboard.sources.topics import TopicFolders
from corkboard.streaming.job import StreamJob


def _payloads_to_lines(stream: DataFrame, kind: RecordKind) -> DataFrame:
    """Convert each non-empty payload to one line, replacing line breaks with spaces.

    All other bytes are preserved, even if they are not valid UTF-8.
    """
    line = F.col("data").cast("string")
    for line_break in "\r\n":
        line = F.replace(line, F.lit(line_break), F.lit(" "))
    partition_cols = [
        F.lit(kind.name).alias("kind"),
        utc_date(F.col("arrived_at")).alias("landed_on"),
    ]
    return stream.filter(F.length("data") > 0).select(
        *partition_cols, line.alias("line")
    )


def count_landed_lines_by_key(topics: TopicFolders) -> DataFrame:
    """Count landed lines and bytes by topic, landing date and key. Lines without a key are grouped under null."""

    def read_keyed_lines(kind: RecordKind) -> DataFrame:
        payloads = topics.lines(kind).withColumn("data", F.col("line").cast("binary"))
        keyed = decode_payloads(
            payloads, kind, [kind.key], keep=["landed_on", "data"]
        ).withColumnRenamed(kind.key, KEY)
        return keyed.withColumn("topic", F.lit(kind.name))

    grouped = union_by_name(map(read_keyed_lines, KINDS)).groupBy(
        "topic", "landed_on", KEY
    )
    return grouped.agg(
        F.count("*").alias("line_count"), F.sum(F.length("data")).alias("line_bytes")
    )


def landing_job(streams: Streams, topics: TopicFolders, staging_dir: str) -> StreamJob:
    """Build a job that writes each non-empty payload exactly once to ``.json`` files partitioned by arrival date.

    Each micro-batch is fully written to ``staging_dir``, which must be on the topics' file system, and
    then moved to the topic folders. A retry that finds a completed attempt only moves its remaining files.
    """
    files = HadoopFiles(topics.spark)
    target_dirs = {f"kind={kind.name}": topics.folder(kind) for kind in KINDS}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{staging_dir}/batches/{batch_id}"
        if not files.matching(batch_dir, "*/_landed"):
            attempt_dir = f"{batch_dir}/{len(files.matching(batch_dir, '*'))}"
            batch_df.write.partitionBy("kind", "landed_on").text(
                attempt_dir, compression="none", lineSep="\n"
            )
            files.write_text(f"{attempt_dir}/_landed", "")
        completed_dir = (
            f"{batch_dir}/{files.matching(batch_dir, '*/_landed')[0].split('/')[0]}"
        )
        for part_file in files.matching(completed_dir, "kind=*/landed_on=*/part-*"):
            kind, day, name = part_file.split("/")
            files.move(
                f"{completed_dir}/{part_file}",
                f"{target_dirs[kind]}/{day}/{name.removesuffix('.txt')}.json",
            )

    for target_dir in target_dirs.values():
        files.make_folder(target_dir)
    return StreamJob(
        name="land_topic_files",
        rows=union_by_name(_payloads_to_lines(streams(kind), kind) for kind in KINDS),
        checkpoint=f"{staging_dir}/checkpoint",
        sink=lambda writer: writer.foreachBatch(process_batch).start(),
        result=lambda: count_landed_lines_by_key(topics),
    )
