"""Write web pages to ``.warc.zst`` archives and read those archives into a DataFrame.

Tasks only encode and decode bytes. Spark's built-in writer and reader handle the file I/O, so archives can be stored
on any file system that Spark supports, and output from failed or duplicate task attempts is never visible.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.columns import col
from tablewright.llm.warc_format import (
    BLANK_LINE,
    SKIPPABLE_MAGICS,
    ArchiveEntry,
    build_archive_compressor,
    iter_archive_entries,
    parse_fields,
    serialize_record,
    sha1_base32,
    build_skippable_frame,
    parse_int64,
)
from tablewright.operators.joins import attach
from tablewright.sources.files import HadoopFolder
from tablewright.sources.scratch import ScratchSpace

ARCHIVE_SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 32 * 1024 * 1024
# Archives up to this size are loaded whole by Spark's binaryFile source, which cannot read part of a file.
MAX_WHOLE_FILE_BYTES = 2 * ARCHIVE_BYTES

RECORD_SCHEMA = """
    archive string, offset bigint, frame_bytes bigint, error string,
    record_type string, record_id string, date string, url string, page_id bigint, refers_to bigint,
    payload binary, payload_bytes bigint, payload_digest string
"""

# Size of the compression dictionary's training sample (a task's first records), and of each output batch when reading.
_BUFFER_BYTES = 1024 * 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per page, with its UTF-8 HTML as the payload, to ``folder``, which must not exist yet.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a ``response``, and the others as ``revisit`` records that refer to it and store no payload. Ids are integers,
    stored in the ``Page-ID`` and ``Refers-To-Page-ID`` fields. An archive is closed once it reaches ``archive_bytes``.

    Null HTML becomes an empty payload, and long payloads are never truncated. A null URL is written as
    ``about:blank``, and characters that are invalid in a URI are percent-encoded. Null ids sort last, and rows that
    tie for the smallest id are all written as responses. Other columns are ignored, and empty input writes no records.
    """
    payload = F.coalesce(col(html_column), F.lit("")).cast("binary")
    captures = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        col(url_column).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    first_capture = F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias(
        "original"
    )
    payload_groups = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = payload_groups.agg(first_capture, F.count("*").alias("copies")).filter(
        "copies > 1"
    )
    originals = duplicates.selectExpr(
        "content", "original.page_id AS original_id", "original.url AS original_url"
    )

    pack_partition = partial(
        _pack_archives, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), archive_bytes
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        archives = attach(captures, scratch.pin(originals), ["content"]).mapInArrow(
            pack_partition, "archive binary"
        )
        # The text writer copies string bytes unchanged, and maxRecordsPerFile=1 writes each archive to its own file.
        writer = archives.select(F.col("archive").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(folder, compression="none", lineSep="\n")
    HadoopFolder(pages.sparkSession, folder).change_suffixes(".txt", ARCHIVE_SUFFIX)


def read_archives(
    spark: SparkSession, path: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into a DataFrame with ``RECORD_SCHEMA`` and one row per record.

    Tasks decode one record at a time, validating the frame checksum, the record's version, mandatory fields and
    length, and any SHA-1 payload digest. An invalid record produces a row with only its location and an ``error``,
    and reading continues. An empty archive produces no rows.

    Archives can be any size. Those larger than ``whole_file_bytes`` are fetched with range reads through PyArrow, which
    supports local files, HDFS, S3, GCS and Azure. On other file systems, raise that limit as far as memory allows.

    The payload is the body for HTTP messages and the whole content block for other records. A revisit record has a
    null ``payload``, along with the size and digest of the payload it refers to.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(path)
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    is_small = F.col("length") <= whole_file_bytes
    small_files = files.filter(is_small).select("path", "content")
    large_files = files.filter(~is_small).select("path", F.lit(None))
    return small_files.union(large_files).mapInArrow(
        partial(_unpack_archives, to_arrow_schema(schema)), schema
    )


def _pack_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(max_chunksize=256)
    )
    records = (
        _build_capture_record(date, **row)
        for chunk in chunks
        for row in chunk.to_pylist()
    )
    samples = next(
        _batch_by_size(((record, len(record)) for record in records), _BUFFER_BYTES), []
    )
    leading_frame, compressor = build_archive_compressor(samples)
    # The newline that the text writer appends to each row becomes the content of a trailing skippable frame.
    trailer = build_skippable_frame(SKIPPABLE_MAGICS[0], b"\n").removesuffix(b"\n")
    frames = map(compressor.compress, chain(samples, records))
    for archive_frames in _batch_by_size(
        ((frame, len(frame)) for frame in frames), archive_bytes
    ):
        yield pa.record_batch(
            {"archive": [b"".join([leading_frame, *archive_frames, trailer])]}
        )


def _build_capture_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    is_revisit = original_id is not None and original_id != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, content),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(date, original_id, original_url, content),
            "WARC-Refers-To-Target-URI": _target_uri(original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return serialize_record(
        fields, b"".join([http_headers, BLANK_LINE, b"" if is_revisit else payload])
    )


def _record_id(date: str, page_id: int | None, url: str | None, content: bytes) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {content.hex()}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _unpack_archives(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open_file(path)
            ) as archive:
                sized_rows = (
                    (_entry_to_row(path, entry), len(entry.block) + 256)
                    for entry in iter_archive_entries(archive)
                )
                for rows in _batch_by_size(sized_rows, _BUFFER_BYTES):
                    yield pa.RecordBatch.from_pylist(rows, schema)


def _open_file(path: str) -> pa.NativeFile:
    """Open a Hadoop path with PyArrow. Hadoop paths are not percent-encoded, and use ``s3a`` or ``s3n`` for S3."""
    filesystem, file_path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
    return filesystem.open_input_file(file_path)


def _entry_to_row(path: str, entry: ArchiveEntry) -> dict[str, object]:
    location = {
        "archive": path,
        "offset": entry.offset,
        "frame_bytes": entry.frame_bytes,
    }
    fields = entry.fields
    if entry.error:
        return {**location, "error": entry.error}
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_headers, _, payload = (
        entry.block.partition(BLANK_LINE) if is_http else (b"", b"", entry.block)
    )
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    expected_digest = (
        expected_digest if algorithm == "SHA1" and len(expected_digest) == 32 else None
    )

    if fields["warc-type"] == "revisit":
        header_lines = [
            line
            for line in http_headers.decode("latin-1").split("\r\n")[1:]
            if ":" in line
        ]
        payload = None
        size = parse_int64(parse_fields(header_lines).get("content-length"))
        digest = expected_digest
    else:
        size, digest = len(payload), sha1_base32(payload)
        if expected_digest not in (None, digest):
            return {**location, "error": "the payload does not have its stated digest"}
    return {
        **location,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": parse_int64(fields.get("page-id")),
        "refers_to": parse_int64(fields.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _batch_by_size(
    items_with_sizes: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each batch as soon as its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item, size in items_with_sizes:
        batch.append(item)
        total_size += size
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
