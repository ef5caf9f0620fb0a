"""Tests for WARC archive round trips and for reporting and recovering from corrupt records."""

import io
import random
import struct

import pytest
import zstandard

from tablewright.llm import warc_format
from tablewright.llm.warc import read_archives, write_archives
from tablewright.llm.warc_format import (
    DICTIONARY_MAGIC,
    iter_archive_entries,
    serialize_record,
    sha1_base32,
    build_skippable_frame,
)
from tests.helpers import assert_rows

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
RECORD = serialize_record(FIELDS, b"hello")
ZSTD_FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_round_trip_with_revisits_and_edge_cases(
    request, spark, table, prose, tmp_path, joins
):
    request.getfixturevalue(joins)
    # Synthetic inputs: a page that mimics a record boundary and a URL that attempts header injection.
    boundary_html = "é\0\r\n\r\nWARC/1.1\r\n"
    injection_url = "http://a.test/é\r\nWARC-Type: x"
    long_html = prose(300_000)
    cases = [
        ((5, "http://a.test/5", boundary_html), "http://a.test/5", 2),
        (
            (2, injection_url, boundary_html),
            "http://a.test/%C3%A9%0D%0AWARC-Type:%20x",
            None,
        ),
        ((None, None, boundary_html), "about:blank", 2),
        ((-1, "u", None), "u", None),
        ((0, "u", ""), "u", -1),
        *[((7, "u", long_html), "u", None)] * 2,
        ((None, "u", "alone"), "u", None),
    ]
    pages_df = table(
        "page_id bigint, url string, html string, payload int",
        [(*page, 1) for page, _, _ in cases],
    )
    write_archives(pages_df, f"{tmp_path}/out")
    records_df = read_archives(spark, f"{tmp_path}/out")
    expected = []
    for (page_id, _, html), url, refers_to in cases:
        payload = (html or "").encode()
        type_and_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        expected.append(
            (
                page_id,
                url,
                refers_to,
                *type_and_payload,
                len(payload),
                sha1_base32(payload),
                None,
            )
        )
    columns = [
        "page_id",
        "url",
        "refers_to",
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
        "error",
    ]
    assert_rows(records_df.select(columns), expected)

    archives = (path.read_bytes() for path in tmp_path.glob("out/part*.warc.zst"))
    headers = [
        entry.fields for archive in archives for entry in iter_archive_entries(archive)
    ]
    response_ids = {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    assert {
        header["warc-refers-to"]
        for header in headers
        if header["warc-type"] == "revisit"
    } < response_ids


def test_archives_roll_over_and_decode_with_standard_zstd(
    spark, pages, prose, tmp_path
):
    html_docs = [*(f"<html>{prose(50)}</html>" for _ in range(300)), "tiny", "tiny"]
    pages_df = pages(("http://a.test/", html) for html in html_docs)
    write_archives(
        pages_df.coalesce(1),
        f"{tmp_path}/out",
        min_revisit_bytes=5,
        archive_bytes=30_000,
    )
    archives = [path.read_bytes() for path in tmp_path.glob("out/part*.warc.zst")]
    decompressed = b""
    for archive in archives:
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        decoder = zstandard.ZstdDecompressor(dictionary)
        decompressed += decoder.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        ).read()
        assert magic == DICTIONARY_MAGIC
    assert len(archives) > 1
    assert (
        decompressed.count(b"WARC-Type: response")
        == read_archives(spark, f"{tmp_path}/out").count()
        == 302
    )


def test_archive_larger_than_2gb_is_read_in_ranges(spark, tmp_path):
    archive_dir = tmp_path / "50% more"
    gap_bytes = 3 * 1024**3
    archive_dir.mkdir()
    with open(archive_dir / "huge.warc.zst", "wb") as archive:
        # The gap is a sparse skippable frame, so it uses no disk space. The invalid bytes after it are intentional.
        archive.write(
            ZSTD_FRAME + struct.pack("<II", warc_format.SKIPPABLE_MAGICS[0], gap_bytes)
        )
        archive.seek(gap_bytes, io.SEEK_CUR)
        archive.write(b"rubbish" * 2_000_000 + ZSTD_FRAME)
    gap_end = len(ZSTD_FRAME) + 8 + gap_bytes
    expected = [
        (0, b"hello", False),
        (gap_end, None, True),
        (gap_end + 14_000_000, b"hello", False),
    ]
    assert_rows(
        read_archives(spark, str(archive_dir)).selectExpr(
            "offset", "payload", "isnotnull(error)"
        ),
        expected,
    )


def test_records_are_independent_of_range_size(monkeypatch):
    archive = ZSTD_FRAME * 3 + ZSTD_FRAME[:30] + ZSTD_FRAME
    expected = list(iter_archive_entries(archive))
    monkeypatch.setattr(warc_format, "RANGE_BYTES", 7)
    assert list(iter_archive_entries(archive)) == expected


def test_round_trip_with_empty_table(spark, pages, tmp_path):
    write_archives(pages([]), f"{tmp_path}/out")
    assert read_archives(spark, f"{tmp_path}/out").collect() == []


def test_reads_uncompressed_dictionary_unsized_frames_and_folded_headers():
    blocks = [b"", b"a" * 400_000, random.Random(0).randbytes(300_000)]
    dictionary = zstandard.train_dictionary(
        2_000, [serialize_record(FIELDS, b"%d" % n) for n in range(200)]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = [
        compressor.compress(
            serialize_record({**FIELDS, "Note": "two\r\n\tlines"}, block)
        )
        for block in blocks
    ]
    archive = build_skippable_frame(
        DICTIONARY_MAGIC, dictionary.as_bytes()
    ) + build_skippable_frame(0x184D2A51, b"x").join(frames)
    assert [entry.block for entry in iter_archive_entries(archive)] == blocks
    assert {entry.fields["note"] for entry in iter_archive_entries(archive)} == {
        "two lines"
    }
    assert all(entry.error for entry in iter_archive_entries(b"".join(frames)))


# Each input is intentionally corrupted.
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (zstandard.compress(RECORD.replace(b"1.1", b"9.9")), "version"),
        (zstandard.compress(RECORD.replace(b"WARC-Date", b"Date")), "lacks warc-date"),
        (zstandard.compress(RECORD.replace(b"Type:", b"Type")), "no colon"),
        (
            zstandard.compress(RECORD.replace(b"Length: 5", b"Length: 6")),
            "Content-Length",
        ),
        (zstandard.compress(RECORD + RECORD), "Content-Length"),
        (ZSTD_FRAME[:-1] + bytes([ZSTD_FRAME[-1] ^ 1]), "checksum"),
        (b"rubbish", "no frame"),
    ],
    ids=range(7),
)
def test_reports_corrupt_record_and_continues_reading(damaged, problem):
    before, corrupt, after = iter_archive_entries(ZSTD_FRAME + damaged + ZSTD_FRAME)
    assert before.block == after.block == b"hello"
    assert (corrupt.offset, corrupt.frame_bytes) == (
        len(ZSTD_FRAME),
        len(damaged),
    ) and problem in corrupt.error


def test_reports_truncation_at_any_offset():
    for length in range(1, len(ZSTD_FRAME)):
        assert [
            bool(entry.error)
            for entry in iter_archive_entries(ZSTD_FRAME + ZSTD_FRAME[:length])
        ] == [False, True]


def test_reports_frame_exceeding_decompressed_size_limit(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_RECORD_BYTES", 1_000)
    [entry] = iter_archive_entries(
        zstandard.compress(serialize_record(FIELDS, bytes(10_000)))
    )
    assert "expands" in entry.error


def test_payload_digest_mismatch_produces_error_row(spark, tmp_path):
    bad_digest_record = serialize_record(
        {**FIELDS, "WARC-Payload-Digest": f"sha1:{sha1_base32(b'other')}"}, b"hello"
    )
    (tmp_path / "made-up.warc.zst").write_bytes(
        zstandard.compress(bad_digest_record) + ZSTD_FRAME
    )
    expected = [(None, "the payload does not have its stated digest"), (b"hello", None)]
    assert_rows(
        read_archives(spark, str(tmp_path)).select("payload", "error"), expected
    )
