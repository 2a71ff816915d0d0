"""Tests for reading and writing WARC files. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from collections import Counter
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from notesift.llm import queries, warc
from notesift.llm.warc_format import (
    PayloadPiece,
    serialize_records,
    read_pieces,
    with_running_digests,
)
from notesift.sources.readers import create_local_df
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    NO_BROADCAST_SETTINGS,
    assert_equals_sql,
    generate_text,
    rows_of,
)

FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\r\x00\n"
PAGES = [
    (1, "https://example.com/a", "<p>same é</p>"),
    (3, "https://example.com/b c\r\nPage-ID: 7", "<p>same é</p>"),
    (None, "https://example.com/c", "<p>same é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "https://example.com/é", FAKE_RECORD_HEADER),
    (7, "https://example.com/long", generate_text(1, 40_000)),
    (8, "https://example.com/twice", "twice"),
    (8, "https://example.com/twice", "twice"),
    (9, "https://example.com/x", "tied"),
    (9, "https://example.com/y", "tied"),
    (10, "https://example.com/exact", "x" * 2_000),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark, rows):
    df = create_local_df(spark, rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, "payload", "page")}
    )


def read_raw_records(archive_dir) -> list[tuple[dict, bytes]]:
    """Parse each gzip member into header fields and a content block, without using notesift."""
    records = []
    for file in sorted(archive_dir.glob("*.warc.gz")):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            remaining = decompressor.unused_data
            assert decompressor.eof and version == "WARC/1.1"
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            assert {
                "WARC-Record-ID",
                "WARC-Date",
                "WARC-Type",
                "WARC-Target-URI",
            } <= fields.keys()
            records.append((fields, block[:-4]))
    return records


def make_external_record(
    record_id: str, block: bytes, extra_headers: str = "", record_type: str = "resource"
) -> bytes:
    fields = f"warc-type: {record_type}\r\nWARC-Record-Id: <{record_id}>\r\n{extra_headers}content-length:{len(block)}"
    return b"WARC/1.0\r\n%b\r\n\r\n%b\r\n\r\n" % (fields.encode(), block)


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web") / "my archives"
    records_df = warc.build_page_records(
        pages(spark, PAGES), captured=datetime(2024, 1, 2, tzinfo=UTC)
    )
    warc.write_archives(
        warc.chunk_records(records_df, 1_000), str(archive_dir), segment_bytes=50_000
    )
    return archive_dir


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.binary(max_size=9) | st.just(FAKE_RECORD_HEADER.encode()), min_size=1
        )
    ),
    st.integers(1, 60),
    st.integers(1, 60),
)
def test_payloads_round_trip_for_any_segment_and_chunk_size(
    payloads, segment_bytes, chunk_bytes
):
    pieces = [
        PayloadPiece(
            f"<{record_id}>",
            "WARC-Type: resource\r\n",
            b"",
            data,
            part_number == len(parts),
        )
        for record_id, parts in enumerate(payloads)
        for part_number, data in enumerate(parts, start=1)
    ]
    archive = b"".join(serialize_records(with_running_digests(pieces), segment_bytes))
    parsed = list(read_pieces(io.BytesIO(archive), chunk_bytes))
    assert all(
        len(piece.data) <= chunk_bytes and not piece.is_cut_off for piece in parsed
    )
    by_record = groupby(parsed, lambda piece: piece.record_id)
    assert [b"".join(p.data for p in group) for _, group in by_record] == [
        *map(b"".join, payloads)
    ]


def test_streams_large_record_with_bounded_memory(tmp_path):
    data = random.Random(1).randbytes(1 << 15)
    count = 2_000
    pieces = (
        PayloadPiece("<huge>", "", b"", data, n == count - 1) for n in range(count)
    )
    tracemalloc.start()
    with open(tmp_path / "huge.warc", "wb") as file:
        file.writelines(serialize_records(with_running_digests(pieces), 1 << 18))
    with open(tmp_path / "huge.warc", "rb") as file:
        chunks = with_running_digests(read_pieces(file, 1 << 15))
        (last_chunk,) = (chunk for chunk in chunks if chunk["is_last"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(data) * count / 20
    assert (last_chunk["chunk"], last_chunk["digest_so_far"]) == (
        count - 1,
        digest(data * count),
    )


def test_writes_valid_warc_files_with_deduplicated_payloads(archives):
    records = read_raw_records(archives)
    type_counts = Counter(fields["WARC-Type"] for fields, _ in records)
    assert (
        type_counts["response"] + type_counts["revisit"] == len(PAGES)
        and type_counts["continuation"] > 2
    )
    assert sum("same é".encode() in block for _, block in records) == 1
    assert max(len(block) for _, block in records) < 51_000
    assert {fields["WARC-Date"] for fields, _ in records} == {"2024-01-02T00:00:00Z"}
    segments = [
        (fields, block) for fields, block in records if "WARC-Segment-Number" in fields
    ]
    reassembled = b"".join(block for _, block in segments)
    assert reassembled.endswith(PAGES[6][2].encode())
    assert int(segments[-1][0]["WARC-Segment-Total-Length"]) == len(reassembled)


def test_chunks_include_running_payload_digest(spark, archives):
    chunks_df = warc.read_chunks(spark, str(archives), chunk_bytes=7_000)
    page_chunks = rows_of(
        chunks_df.filter(warc.header_field("page-id") == "7").orderBy("chunk")
    )
    payload = b""
    for index, chunk in enumerate(page_chunks):
        payload += chunk["data"]
        assert len(chunk["data"]) <= 7_000 and chunk["is_last"] == (
            chunk is page_chunks[-1]
        )
        actual = (chunk["chunk"], chunk["bytes_so_far"], chunk["digest_so_far"])
        assert actual == (index, len(payload), digest(payload))
    assert payload == PAGES[6][2].encode()


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_SETTINGS])
def test_pages_round_trip_with_full_payloads(spark, configure, archives, session):
    configure(session)
    records = rows_of(warc.list_records(warc.read_chunks(spark, str(archives))))
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert Counter(tuple(row.values())[:3] for row in records) == Counter(
        (page_id, len(payload), digest(payload)) for page_id, payload in payloads
    )
    assert {row["problem"] for row in records} == {None}
    assert {
        row["url"]: row["refers_to"]
        for row in records
        if row["record_type"] == "revisit"
    } == {
        "https://example.com/a": 3,
        "https://example.com/c": 3,
        "about:blank": 5,
        "https://example.com/x": 9,
    }


def test_deduplicates_hot_payload_but_not_small_payloads(spark, configure):
    configure(NO_BROADCAST_SETTINGS)
    rows = [(n, "u", "large" if n % 3 else "tiny") for n in range(3_000)]
    records_df = warc.build_page_records(pages(spark, rows), min_revisit_bytes=5)
    assert Counter(row["payload"] for row in rows_of(records_df)) == {
        b"tiny": 1_000,
        b"large": 1,
        b"": 1_999,
    }


def test_archives_can_be_filtered_and_rewritten_chunk_by_chunk(
    spark, archives, tmp_path
):
    chunks_df = warc.read_chunks(spark, str(archives), 500)
    shuffled_df = chunks_df.filter(
        warc.header_field("Page-ID").isin("1", "7")
    ).repartition(3)
    with pytest.raises(PySparkException, match="not together and in order"):
        warc.write_archives(shuffled_df, str(tmp_path / "broken"))
    warc.write_archives(warc.repartition_by_record(shuffled_df), str(tmp_path / "copy"))
    records_df = warc.list_records(warc.read_chunks(spark, str(tmp_path / "copy")))
    assert dict(records_df.select("page_id", "problem").collect()) == {
        1: "no_original",
        7: None,
    }


def test_reads_external_archives_and_flags_corrupt_records(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 20_000})
    payload = random.Random(2).randbytes(100_000)
    digest_header = f"WARC-Payload-Digest: sha1:{digest(payload)}\r\n"
    http_fields = f"Content-Type: application/http; msgtype=response\r\n{digest_header}"
    (tmp_path / "plain.warc").write_bytes(
        make_external_record("binary", payload, digest_header)
        + b"stray text\n"
        + make_external_record("altered", payload[1:], digest_header)
    )
    http_record = make_external_record(
        "http", b"HTTP/1.1 200 OK\n\n" + payload, http_fields, "response"
    )
    (tmp_path / "short.warc.gz").write_bytes(
        gzip.compress(http_record + make_external_record("cut", payload)[:5_000])
    )
    (tmp_path / "next.warc.gz").write_bytes(
        gzip.compress(make_external_record("next", b""))
    )
    records_df = warc.list_records(warc.read_chunks(spark, str(tmp_path)))
    assert dict(records_df.select("record_id", "problem").collect()) == {
        "<binary>": None,
        "<altered>": "wrong_digest",
        "<http>": None,
        "<cut>": "cut_off",
        "<next>": None,
    }


@pytest.mark.parametrize("copies", [0, 2])
def test_report_matches_reference_sql(spark, small, tmp_path, copies):
    base_table = pq.read_table(f"{small}/pages.parquet")
    rows = [*base_table.to_pylist(), {}, {"html": ""}] * copies
    rows_with_ids = [row | {"page_id": page_id} for page_id, row in enumerate(rows)]
    pq.write_table(
        pa.Table.from_pylist(rows_with_ids, base_table.schema),
        tmp_path / "pages.parquet",
    )
    report_df = queries.archived_pages(spark, str(tmp_path))
    assert_equals_sql(report_df, queries.ARCHIVED_PAGES_SQL, str(tmp_path), "pages")
