"""Tests for writing and recovering WARC archives, using synthetic pages and deliberately corrupted data."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from corkboard.llm import gzip_members, queries, warc_format
from corkboard.llm.warc import recover_archives, write_archives
from corkboard.llm.warc_format import Gap, Record, serialize_record, recover_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_as_dicts, rows, create_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
BLOCKS = [generate_text(seed, 40).encode() for seed in range(5)]


def base32_sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def archive(compressed):
    records = [serialize_record(WARC_HEADERS, block) for block in BLOCKS]
    return (
        [gzip.compress(record, mtime=0) for record in records]
        if compressed
        else records
    )


def recover_blocks_and_gaps(data):
    """Return the recovered blocks and gaps, asserting that records and gaps together cover every input byte."""
    items = list(recover_records(io.BytesIO(data), len(data)))
    ranges = list(dict.fromkeys((item.start, item.end) for item in items))
    assert [0, *(end for _, end in ranges)] == [
        *(start for start, _ in ranges),
        len(data),
    ]
    return [item.block for item in items if isinstance(item, Record)], [
        item for item in items if isinstance(item, Gap)
    ]


@pytest.mark.parametrize(
    "compressed, damage, fault",
    [
        (
            False,
            lambda record: record.replace(b"WARC/1.1", b"WARC/one"),
            "no_version_line",
        ),
        (
            False,
            lambda record: record.replace(b"WARC-Date:", b"WARC-Date"),
            "bad_header",
        ),
        (False, lambda record: record[:40], "bad_header"),
        (
            False,
            lambda record: record.replace(b"Length: ", b"Length: 99999999"),
            "truncated",
        ),
        (False, lambda record: record[:-20], "bad_length"),
        (False, lambda record: record.replace(b" w", b" W"), "bad_digest"),
        (True, lambda member: member[:-8] + bytes(8), "bad_gzip"),
        (True, lambda member: gzip.compress(b"not a record"), "no_version_line"),
        (
            True,
            lambda member: random.Random(0).randbytes(50_000)
            + b"\x1f\x8b\x08WARC/1.0\r\n",
            "no_version_line",
        ),
    ],
)
def test_quarantines_only_corrupt_record(compressed, damage, fault):
    records = archive(compressed)
    records[2] = damage(records[2])
    _, start, end, *_ = accumulate(map(len, records))
    assert recover_blocks_and_gaps(b"".join(records)) == (
        BLOCKS[:2] + BLOCKS[3:],
        [Gap(start, end, fault)],
    )


@given(st.booleans(), st.integers(0, 2200), st.integers(0, 600), st.binary(max_size=40))
def test_recovers_intact_records_after_arbitrary_corruption(
    compressed, offset, num_deleted, noise
):
    records = archive(compressed)
    data = b"".join(records)
    end_offsets = list(accumulate(map(len, records)))
    intact_blocks = {
        block
        for block, start, end in zip(BLOCKS, [0, *end_offsets], end_offsets)
        if end <= offset or offset + num_deleted <= start
    }
    assert (
        intact_blocks
        <= set(
            recover_blocks_and_gaps(
                data[:offset] + noise + data[offset + num_deleted :]
            )[0]
        )
        <= set(BLOCKS)
    )


def test_quarantines_member_exceeding_decompressed_size_limit():
    gzip_bomb = gzip.compress(bytes(10**6))
    valid_member = archive(compressed=True)[0]
    gap, record = recover_records(
        io.BytesIO(gzip_bomb + valid_member),
        len(gzip_bomb + valid_member),
        max_member_bytes=10**5,
    )
    assert (gap, record.block) == (Gap(0, len(gzip_bomb), "too_large"), BLOCKS[0])


@pytest.fixture(params=[1000, gzip_members.SEGMENT_BYTES])
def many_blocks(request, monkeypatch):
    """Return blocks for a single-member gzip file, parametrized over single-segment and multi-segment reads."""
    monkeypatch.setattr(gzip_members, "SEGMENT_BYTES", request.param)
    return [generate_text(seed, 1 + seed * 7 % 400).encode() for seed in range(10, 310)]


def gzip_as_single_member(blocks, level=6):
    return gzip.compress(
        b"".join(serialize_record(WARC_HEADERS, block) for block in blocks),
        level,
        mtime=0,
    )


def test_recovers_all_records_from_multi_record_member(many_blocks):
    assert recover_blocks_and_gaps(
        gzip_as_single_member(many_blocks) + b"".join(archive(True))
    ) == (many_blocks + BLOCKS, [])


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("later", [[], BLOCKS])
def test_recovers_records_before_truncation_exactly_once(many_blocks, level, later):
    member = gzip_as_single_member(many_blocks, level)
    truncated = member[: len(member) // 2]
    blocks, gaps = recover_blocks_and_gaps(
        truncated + b"".join(archive(True)[: len(later)])
    )
    num_recovered = len(blocks) - len(later)
    assert blocks == many_blocks[:num_recovered] + later
    assert num_recovered > 0.4 * len(many_blocks)
    assert gaps[-1].end == len(truncated)


def test_recovery_requires_block_digest_after_gzip_checksum_mismatch():
    records = archive(compressed=False)
    records[2] = records[2].replace(b"WARC-Block-Digest", b"X-Unchecked")
    blocks, (gap,) = recover_blocks_and_gaps(
        gzip.compress(b"".join(records) + random.Random(0).randbytes(20_000))[:-8]
        + bytes(8)
    )
    assert (blocks, gap.fault) == (BLOCKS[:2], "bad_gzip")


def test_streams_large_member_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(gzip_members, "SEGMENT_BYTES", 2**20)
    data = gzip_as_single_member([bytes(100_000)] * 600, level=1)
    tracemalloc.start()
    try:
        assert [
            len(record.block) for record in recover_records(io.BytesIO(data), len(data))
        ] == [100_000] * 600
        assert tracemalloc.get_traced_memory()[1] < 12 * 2**20
    finally:
        tracemalloc.stop()


def test_quarantines_oversized_record(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_RECORD_BYTES", 1000)
    oversized_record = serialize_record(WARC_HEADERS, bytes(1001))
    assert recover_blocks_and_gaps(oversized_record + b"".join(archive(False))) == (
        BLOCKS,
        [Gap(0, len(oversized_record), "too_large")],
    )


def test_reads_format_variants_from_other_tools():
    block = serialize_record(WARC_HEADERS, b"a record within a record")
    headers = b"warc-type: resource\r\nWARC-Record-ID:\r\n <urn:folded>\r\nWARC-Date: 2024\r\nWARC-Block-Digest: md5:"
    digest = hashlib.md5(block).hexdigest().encode()
    record = b"WARC/1.0\r\n%b%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        digest,
        len(block),
        block,
    )
    assert recover_blocks_and_gaps(record + gzip.compress(record * 2)) == (
        [block] * 3,
        [],
    )
    assert recover_blocks_and_gaps(b"") == ([], [])


def test_pages_round_trip_through_archives(spark, typical_dir):
    expected, first_id_by_html = Counter(), {}
    for page_id, html in sorted(
        (row["page_id"], row["html"] or "")
        for row in read_parquet_rows(typical_dir, "pages")
    ):
        record_fields = (
            ("revisit", first_id_by_html[html])
            if html in first_id_by_html
            else ("response", None)
        )
        expected[page_id, len(html.encode()), base32_sha1(html), *record_fields] += 1
        first_id_by_html.setdefault(html, page_id)
    assert rows(queries.archive_round_trip(spark, typical_dir)) == expected


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        generate_text(0, 200_000),
    ] * 2 + ["<p>hot</p>"] * 200
    pages = [(900 - i, f"http://a.example/{i}", html) for i, html in enumerate(bodies)]
    pages += [
        (-(2**63), None, "only"),
        (-(2**63), None, "only"),
        (None, "http://b.example/a b\r\nX: é", "only"),
    ]
    archive_dir = f"{tmp_path}/crawl 100%"
    pages_df = with_conflicting_columns(create_df(spark, PAGE_SCHEMA, pages))
    assert write_archives(pages_df, archive_dir, min_revisit_bytes) == len(pages)

    expected = Counter()
    for page_id, url, html in pages:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, body in pages
            if (body or "") == (html or "") and other_id is not None
        )
        is_revisit = page_id != first_id and len(payload) >= min_revisit_bytes
        record_fields = (
            ("revisit", first_id, None) if is_revisit else ("response", None, payload)
        )
        target_uri = (
            (url or "about:blank").replace(" ", "%20").replace("\r\n", "%0D%0A")
        )
        expected[
            page_id,
            target_uri,
            len(payload),
            f"sha1:{base32_sha1(html or '')}",
            *record_fields,
        ] += 1
    recovered_df = recover_archives(spark, archive_dir, f"{tmp_path}/gaps")
    columns = [
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert rows(recovered_df.select(columns)) == expected
    assert spark.read.parquet(f"{tmp_path}/gaps").isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_logs_gap_and_keeps_revisit_when_response_is_corrupt(spark, tmp_path):
    write_archives(
        create_df(spark, PAGE_SCHEMA, [(1, "u", "x"), (2, "u", "x"), (3, "u", "y")]),
        f"{tmp_path}/whole",
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("whole/*.warc.gz")
    )
    corrupt_path = tmp_path / "damaged" / "all.warc"
    corrupt_path.parent.mkdir()
    corrupt_path.write_bytes(decompressed.replace(b"\r\n\r\nx", b"\r\n\r\n?"))

    recovered_df = recover_archives(spark, str(corrupt_path.parent), f"{tmp_path}/gaps")
    assert rows(recovered_df["page_id", "payload_bytes", "refers_to"]) == Counter(
        [(2, None, None), (3, 1, None)]
    )
    (gap,) = collect_as_dicts(spark.read.parquet(f"{tmp_path}/gaps"))
    assert gap["file"].endswith(str(corrupt_path)) and gap["fault"] == "bad_digest"
    assert corrupt_path.read_bytes()[gap["start"] : gap["end"]].endswith(b"?\r\n\r\n")
