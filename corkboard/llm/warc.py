"""Write web pages to WARC archives and read them back, tolerating corruption.

Tasks stream files through Arrow filesystems, so a folder may be on a shared mount, HDFS, S3, GCS
or Azure storage. Each file is read by a single task, one record at a time.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corkboard.llm.arrays import CHUNK_BYTES, iter_chunks
from corkboard.llm.joins import salted_left_join, approx_semi_join
from corkboard.llm.warc_format import (
    BLANK_LINE,
    MAX_MEMBER_BYTES,
    Gap,
    Record,
    compute_labelled_digest,
    serialize_record,
    recover_records,
)
from corkboard.session import staged
from corkboard.sources.files import HadoopFiles, escape_glob

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

ARCHIVE_SCHEMA = (
    "file string, start bigint, end bigint, fault string, record_type string, record_id string, refers_to_id string, "
    "page_id bigint, url string, date string, payload_digest string, payload_bytes bigint, payload binary"
)

_COLUMN_TO_WARC_FIELD = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_id": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
}

_BUFFER_BYTES = 2**20
_GZIP_LEVEL = 3


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    """Build a response record, or a revisit record with only HTTP headers if the page has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    digest = compute_labelled_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f]", lambda match: quote(match[0]), page["url"] or UNKNOWN_URL
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": original and REVISIT_PROFILE,
        "WARC-Refers-To": original
        and _make_record_id(original["page_id"], original["url"], digest),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return serialize_record(
        fields, headers.encode() + BLANK_LINE + (b"" if original else payload)
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and the ``original`` page with that payload (null for the original itself)."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    page_key = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    candidates = payloads.where(F.length("payload") >= min_revisit_bytes)
    groups = candidates.groupBy("content").agg(
        F.min(page_key).alias("first"), F.count("*").alias("size")
    )
    duplicate_groups = staged(groups.where(F.col("size") > 1), "repeated-payloads")
    original = F.when(F.col("first") != page_key, F.col("first")).alias("original")
    return salted_left_join(
        payloads, duplicate_groups, "content", "size", "page_id"
    ).select("page_id", "url", "payload", original)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``folder`` and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by ``page_id``, then ``url``,
    is written as a response and the rest as revisits. Rows identical in all three columns produce identical
    records. A null ``html`` is treated as empty, a null ``url`` becomes ``about:blank``, and a null ``page_id``
    sorts last and is omitted from the record. Other columns are ignored.

    Each task writes gzip members to one temporary file and renames it on completion. A retried task
    overwrites its own output, so retries do not duplicate records.
    """
    files = HadoopFiles(pages.sparkSession)
    if files.exists(folder):
        raise FileExistsError(folder)
    files.make_folder(folder)
    output_uri = files.qualified(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for chunk in iter_chunks(batches, "payload")
            for page in chunk.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _resolve_filesystem(output_uri)
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for record_count, page in enumerate(chain([first_row], rows), 1):
                file.write(
                    gzip.compress(_build_page_record(page, date), _GZIP_LEVEL, mtime=0)
                )
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz")
        yield pa.record_batch({"records": [record_count]})

    counts = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records bigint"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def _to_row(item: Record | Gap) -> dict:
    if isinstance(item, Gap):
        return item._asdict()
    row = {
        column: item.fields.get(field)
        for column, field in _COLUMN_TO_WARC_FIELD.items()
    }
    page_id = item.fields.get("warc-page-id", "")
    if re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63:
        row["page_id"] = int(page_id)
    if row["record_type"] != "revisit":
        payload = item.payload
        row |= {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": compute_labelled_digest(payload),
        }
    return row | {"start": item.start, "end": item.end}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            len(value) for value in row.values() if isinstance(value, (str, bytes))
        )
        if size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(
    spark: SparkSession, folder: str, max_member_bytes: int = MAX_MEMBER_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` into one ``ARCHIVE_SCHEMA`` row per record or gap.

    A valid record has a version line, complete and well-formed headers, the declared length, a matching
    block digest, and a gzip member that is intact or continues to another record. Byte ranges with no
    valid record are quarantined as rows with only ``fault``, ``file``, ``start`` and ``end`` set.
    ``payload_digest`` is computed from the payload, except for revisits, which have no payload of their own.
    """
    schema = to_arrow_schema(StructType.fromDDL(ARCHIVE_SCHEMA))

    def read_file(uri: str, size: int) -> Iterator[dict]:
        fs, path = _resolve_filesystem(uri)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
            for item in recover_records(stream, size, max_member_bytes):
                yield _to_row(item) | {"file": uri}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch.to_pylist())
        return _to_record_batches(
            (
                row
                for file in files
                for row in read_file(unquote(file["uri"]), file["length"])
            ),
            schema,
        )

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    listing = spark.read.load(escape_glob(folder), "binaryFile", **options)
    return listing.select(
        F.col("_metadata.file_path").alias("uri"), "length"
    ).mapInArrow(read_partition, ARCHIVE_SCHEMA)


def recover_archives(
    spark: SparkSession,
    folder: str,
    gap_log_path: str,
    with_payloads: bool = True,
    max_member_bytes: int = MAX_MEMBER_BYTES,
) -> DataFrame:
    """Read the archives once, append gaps to the Parquet table at ``gap_log_path``, and return the valid records.

    Each revisit gets the ``payload_bytes`` of the record it references, and that record's ``page_id`` as
    ``refers_to``. Both are null if the referenced record is missing.
    """
    archive_rows = read_archives(spark, folder, max_member_bytes)
    archive_rows = staged(
        archive_rows if with_payloads else archive_rows.drop("payload"),
        "archive-records",
    )
    archive_rows.where(F.col("fault").isNotNull()).select(
        "file", "start", "end", "fault"
    ).write.parquet(gap_log_path, "append")
    records = archive_rows.where(F.col("fault").isNull()).drop("fault")

    revisits = records.where(F.col("record_type") == "revisit")
    targets = records.where(F.col("record_type") != "revisit").withColumn(
        "refers_to_id", F.col("record_id")
    )
    originals = approx_semi_join(targets, revisits, "refers_to_id").groupBy(
        "refers_to_id"
    )
    originals = originals.agg(
        F.min("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("original_bytes"),
    )
    originals_lookup = staged(
        originals.join(revisits.groupBy("refers_to_id").count(), "refers_to_id"),
        "revisited",
    )
    resolved = salted_left_join(
        records, originals_lookup, "refers_to_id", "count", "record_id"
    )
    return resolved.withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "original_bytes")
    ).select(*records.columns, "refers_to")
