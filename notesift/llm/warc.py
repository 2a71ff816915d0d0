"""Read and write web archives (WARC) through a table of chunks.

A record spans one or more rows, keyed by `record_id` and `chunk` number, each with a bounded slice
of the payload in `data`. Each row carries the running size and base32 SHA-1 of the payload, so the
`is_last` row describes the whole record and no step has to load a full record into memory.

    pages -> build_page_records -> chunk_records -> write_archives -> read_chunks -> list_records

File I/O uses Spark's built-in data sources, so any storage backend works and a failed task leaves
no partial output.
"""

import gzip
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    greatest,
    inline,
    length,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from notesift.functions.columns import let
from notesift.llm.groups import join_lookup
from notesift.llm.warc_format import (
    PayloadPiece,
    serialize_records,
    read_pieces,
    with_running_digests,
)
from notesift.llm.words import binary_buffers
from notesift.sources.files import StorageFolder
from notesift.sources.workspace import materialize

CHUNK_BYTES = 32 << 10
SEGMENT_BYTES = 4 << 20
PAGE_ID_FIELD = "Page-ID"

# The WARC profile URI for a revisit whose payload is identical to an archived one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_MAX_MEMBER_BYTES = (1 << 24) - 1
_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk": pa.int32(),
        "is_last": pa.bool_(),
        "is_cut_off": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "header": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
    }
)


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 0, captured: datetime | None = None
) -> DataFrame:
    """Build a (record_id, header, http_head, payload) record for each (page_id, url, html) row.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a `response`, and the others become `revisit` records with no payload. Null ids sort
    first, and ties are broken by URL. All records are dated `captured`, which defaults to now.

    Null HTML is treated as empty and a null URL as `about:blank`; spaces, tabs and line breaks in a
    URL are percent-encoded. Duplicate rows produce identical records with the same record id. Other
    columns are ignored, and empty input gives empty output.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        struct(col("page_id").cast("long").alias("id"), "url").alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = col("original") != col("page")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": lit(
            f"{(captured or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": _target_uri("page"),
        "WARC-Payload-Digest": concat(
            lit("sha1:"), let(F.sha1("payload"), _hex_to_base32)
        ),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri("original")),
        PAGE_ID_FIELD: col("page.id").cast("string"),
        "Content-Type": lit("application/http;msgtype=response"),
    }
    lines = (
        concat(lit(f"{name}: "), value, lit("\r\n")) for name, value in fields.items()
    )
    return join_lookup(
        hashed_pages, originals, "content", "left", spread_by=["page"]
    ).select(
        _record_id("page").alias("record_id"),
        concat_ws("", *lines).alias("header"),
        format_string(_HTTP_HEADER_TEMPLATE, length("payload"))
        .cast("binary")
        .alias("http_head"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split (record_id, header, http_head, payload) rows into a chunk table without a shuffle.

    An empty payload yields one empty chunk. Payloads are split before they reach Python workers.
    """

    def split_payload(payload: Column) -> Column:
        size = length(payload)
        return transform(
            sequence(lit(1), greatest(size, lit(1)), lit(chunk_bytes)),
            lambda start: struct(
                substring(payload, start, lit(chunk_bytes)).alias("data"),
                (size - start < chunk_bytes).alias("is_last"),
            ),
        )

    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _chunk_batches(PayloadPiece(**row) for row in _rows(batches))

    chunk_columns = inline(let(col("payload"), split_payload))
    return records.select("record_id", "header", "http_head", chunk_columns).mapInArrow(
        add_digests, from_arrow_schema(_CHUNK_SCHEMA)
    )


def write_archives(
    chunks: DataFrame, output_dir: str, segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Write one `.warc.gz` file per partition of a chunk table into a new `output_dir`.

    Each record is a separate gzip member. A record with chunks remaining after `segment_bytes` is
    split into segments, which bounds writer and reader memory to roughly that size. A record's
    chunks must be contiguous and ordered, as returned by `chunk_records` and `read_chunks`; after a
    shuffle, call `repartition_by_record`. Empty input gives an archive with no records.
    """

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark appends a separator to each row. A gzip member under 16 MiB ends with a zero byte,
        # so strip that byte and let Spark write it as the separator.
        trimmed_members = (
            gzip.compress(
                record[start : start + _MAX_MEMBER_BYTES], compresslevel=3, mtime=0
            )[:-1]
            for record in serialize_records(_rows(batches), segment_bytes)
            for start in range(0, len(record), _MAX_MEMBER_BYTES)
        )
        for member_batch in _batch_by_size(
            (member, len(member)) for member in trimmed_members
        ):
            yield pa.record_batch({"member": pa.array(member_batch, pa.binary())})

    members = chunks.mapInArrow(compress_records, "member binary").select(
        col("member").cast("string")
    )
    members.write.text(output_dir, compression="none", lineSep="\0")
    archives = StorageFolder(chunks.sparkSession, output_dir)
    for name in archives.names():
        if name.endswith(".txt"):
            archives.rename(name, name.removesuffix(".txt") + ".warc.gz")


def repartition_by_record(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks, then repartition and sort so each record is contiguous and ordered."""
    partitioned = chunks.dropDuplicates(["record_id", "chunk"]).repartition("record_id")
    return partitioned.sortWithinPartitions("record_id", "chunk")


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc.gz` and `.warc` files at or under `path` into a chunk table.

    Files are streamed line by line, so a task holds one line and one batch of chunks regardless of
    file or record size. Consecutive segments are merged into one record. A truncated record keeps
    the available data, and its last chunk has `is_cut_off` set.
    """

    def read_lines(pattern: str) -> DataFrame:
        lines = spark.read.text(
            path, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
        )
        return lines.select(
            xxhash64("_metadata.file_path").alias("file"),
            concat("value", lit("\n")).cast("binary").alias("line"),
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "place"
            ),
        )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks in groupby(_file_blocks(batches), itemgetter(0)):
            archive = io.BufferedReader(_BlockStream(block for _, block in blocks))
            yield from _chunk_batches(read_pieces(archive, chunk_bytes))

    # Spark splits uncompressed files across tasks, so regroup their lines by file and sort them.
    uncompressed = (
        read_lines("*.warc").repartition("file").sortWithinPartitions("file", "place")
    )
    schema = from_arrow_schema(_CHUNK_SCHEMA)
    return DataFrame.union(
        *(
            df.drop("place").mapInArrow(parse, schema)
            for df in (read_lines("*.warc.gz"), uncompressed)
        )
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record of a chunk table, with its type, URL, page id and any `problem`.

    `payload_bytes` and `payload_digest` are computed while reading. A revisit takes both from its
    original record, whose page id is in `refers_to`. `problem` is 'cut_off', 'no_original' or, if
    the declared base32 SHA-1 does not match the computed one, 'wrong_digest'.
    """
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            header_field("WARC-Payload-Digest").alias("declared"),
            header_field("WARC-Refers-To").alias("original_id"),
            struct("bytes_so_far", "digest_so_far").alias("payload"),
            "is_cut_off",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    referenced_ids = (
        records.where(is_revisit)
        .select(col("original_id").alias("record_id"))
        .distinct()
    )
    originals = (
        records.join(referenced_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("original_id"))
        .agg(F.max(struct("payload", "page_id")).alias("original"))
    )
    revisits = join_lookup(
        records.where(is_revisit), originals, "original_id", "left", ["record_id"]
    )

    payload = when(is_revisit, col("original.payload")).otherwise(col("payload"))
    declared_digest = nullif(
        regexp_extract("declared", "^(?i:sha1):([A-Z2-7]{32})$", 1), lit("")
    )
    problem = (
        when(col("is_cut_off"), "cut_off")
        .when(payload.isNull(), "no_original")
        .when(declared_digest != payload["digest_so_far"], "wrong_digest")
    )
    return revisits.unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        payload["bytes_so_far"].alias("payload_bytes"),
        payload["digest_so_far"].alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "record_id",
        "url",
        problem.alias("problem"),
    )


def header_field(name: str) -> Column:
    """Extract a WARC field from a chunk's `header` by case-insensitive name, or null if absent."""
    value = regexp_extract("header", rf"(?i)(?:^|\n)\Q{name}\E:[ \t]*+([^\r\n]*)", 1)
    return nullif(value, lit(""))


class _BlockStream(io.RawIOBase):
    """A readable stream over an iterator of non-empty byte blocks."""

    def __init__(self, blocks: Iterator[np.ndarray]):
        self._blocks, self._rest = blocks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._blocks, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _file_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (file id, bytes) for each run of lines from one file, contiguous in the Arrow buffer."""
    for batch in batches:
        file_ids, (data, offsets) = batch["file"].to_numpy(), binary_buffers(
            batch["line"]
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(file_ids)) + 1, len(file_ids)]
        ):
            yield file_ids[start], data[offsets[start] : offsets[end]]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 128):
            yield from batch.slice(start, 128).to_pylist()


def _chunk_batches(pieces: Iterable[PayloadPiece]) -> Iterator[pa.RecordBatch]:
    sized_rows = (
        (row, len(row["data"]) + len(row["header"]))
        for row in with_running_digests(pieces)
    )
    return (
        pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
        for rows in _batch_by_size(sized_rows)
    )


def _batch_by_size(sized_items: Iterable[tuple[object, int]]) -> Iterator[list]:
    batch, total_bytes = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_bytes += size
        if total_bytes >= _BATCH_BYTES:
            yield batch
            batch, total_bytes = [], 0
    if batch:
        yield batch


def _record_id(page_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its original's id without a lookup."""
    md5_hex = md5(to_json(struct(f"{page_col}.id", f"{page_col}.url", "content")))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(page_col: str) -> Column:
    uri = coalesce(nullif(col(f"{page_col}.url"), lit("")), lit("about:blank"))
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to base32, mapping each 10 hex digits to 8 base32 digits."""
    groups = (
        lpad(conv(sha1.substr(start, 10), 16, 32), 8, "0") for start in range(1, 40, 10)
    )
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(concat(*groups), digits, alphabet)
