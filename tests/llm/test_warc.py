"""Tests for Zstandard WARC files: exact round trips, frame layout and corrupt file handling."""

import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from shelfcast.llm import warc, warc_format
from shelfcast.llm.warc_format import (
    serialize_archive,
    labelled_digest,
    read_records,
    serialize_record,
)
from shelfcast.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
PAYLOADS = [
    f"<html><body>{generate_text(seed, 150)}</body></html>".encode()
    for seed in range(200)
]


def make_warc_record(payload, **header_overrides):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2020-01-02T03:04:05Z",
        "WARC-Target-URI": "https://example.org/",
        "WARC-Payload-Digest": labelled_digest(payload),
    }
    return serialize_record(headers | header_overrides, payload)


@pytest.mark.parametrize(
    "payloads", [PAYLOADS, PAYLOADS[:3], [b""], [bytes(5_000_000)]]
)
def test_archive_has_dictionary_frame_then_one_frame_per_record(payloads):
    records = [make_warc_record(payload) for payload in payloads]
    archive = serialize_archive(records)
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    parsed_records = list(read_records(archive))
    assert [record.payload for record in parsed_records] == payloads
    for record, serialized in zip(parsed_records, records):
        frame = archive[record.offset :]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        assert (
            zstandard.ZstdDecompressor(dictionary).decompressobj().decompress(frame)
            == serialized
        )


def test_rejects_archives_and_records_too_large_to_read_back(
    spark, tmp_path, monkeypatch
):
    with pytest.raises(ValueError, match="archive_size"):
        warc.write_archives(
            create_small_df(spark, [], SCHEMA), str(tmp_path), archive_size=1 << 30
        )
    monkeypatch.setattr(warc_format, "MAX_RECORD_BYTES", 1000)
    with pytest.raises(warc_format.WarcError, match="read back"):
        make_warc_record(bytes(1000))


def test_reads_archives_from_other_writers():
    dictionary = zstandard.train_dictionary(4096, PAYLOADS)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    folded_header_record = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:example:0>\r\n"
    )
    folded_header_record += (
        b"WARC-Date: 2020-01-02T03:04:05Z\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    frames = [
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes(),
        compressor.compress(folded_header_record),
        struct.pack("<II", 0x184D2A53, 3) + b"ext",
        compressor.compress(make_warc_record(b"z" * 500_000)),
    ]
    first, second = read_records(b"".join(frames))
    assert (first.headers["warc-record-id"], first.payload) == (
        "<urn:example:0>",
        b"hi",
    )
    assert second.payload == b"z" * 500_000


# Synthetic records, deliberately corrupted for this test.
@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (make_warc_record(b"x").replace(b"WARC/1.1", b"WARC/9"), "version"),
        (
            make_warc_record(b"x", **{"WARC-Record-ID": None}),
            "warc-record-id is missing",
        ),
        (make_warc_record(b"x", **{"WARC-Type": "revisit"}), "warc-profile is missing"),
        (make_warc_record(b"x", **{"WARC-Date": "yesterday"}), "yesterday"),
        (make_warc_record(b"x").replace(b"WARC-Type:", b"WARC-Type"), "colon"),
        (make_warc_record(b"x").replace(b"Length: 1", b"Length: 2"), "content-length"),
        (make_warc_record(b"x")[:-2], "content-length"),
        (make_warc_record(b"x") * 2, "content-length"),
        (make_warc_record(b"xyz").replace(b"xyz", b"abc"), "warc-block-digest"),
        (
            make_warc_record(b"x", **{"WARC-Payload-Digest": labelled_digest(b"y")}),
            "warc-payload-digest",
        ),
    ],
)
def test_reports_corrupt_record_and_reads_adjacent_records(damaged, complaint):
    before, corrupt, after = read_records(
        serialize_archive([make_warc_record(b"a"), damaged, make_warc_record(b"b")])
    )
    assert complaint in corrupt.error
    assert (before.payload, after.payload) == (b"a", b"b")


def test_reader_recovers_after_corrupt_frame():
    archive = bytearray(
        serialize_archive([make_warc_record(payload) for payload in PAYLOADS])
    )
    archive[list(read_records(bytes(archive)))[5].offset + 40] ^= 0xFF
    records = list(read_records(bytes(archive[:-3])))
    assert [record.payload for record in records] == [
        *PAYLOADS[:5],
        None,
        *PAYLOADS[6:-1],
        None,
    ]
    assert "ends inside" in records[-1].error


@pytest.mark.parametrize("least", [0, 6])
def test_pages_round_trip_through_archives(spark, many_tasks, tmp_path, least):
    htmls = [
        *EDGE_CASE_TEXTS * 2,
        *(p.decode() for p in PAYLOADS),
        *["<p>hot</p>"] * 100,
    ]
    htmls += ["a\r\n\r\nWARC/1.1\r\n\r\n", generate_text(0, 300_000)]
    urls = [
        None,
        "",
        "https://example.org/a b\r\nWARC-Type: x",
        "https://example.org/?q=%20&é",
    ]
    pages = [(1000 - i, urls[i % 4], html) for i, html in enumerate(htmls)]
    pages += [pages[20], (None, None, "<p>hot</p>")]
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, SCHEMA)
    ).repartition(3)
    warc.write_archives(pages_df, str(tmp_path / "out"), least, archive_size=60_000)
    assert len(list((tmp_path / "out").glob("part-*"))) > 3

    rows = warc.with_originals(
        warc.read_archives(spark, str(tmp_path / "out")), ["page_id", "payload"]
    ).collect()
    expected = []
    for page_id, _, html in pages:
        original_id = min(
            i for i, _, other_html in pages if (other_html or "") == (html or "") and i
        )
        payload = (html or "").encode()
        is_revisit = page_id not in (None, original_id) and len(payload) >= least
        type_and_original_id = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        expected.append((page_id, payload, *type_and_original_id))
    assert Counter(expected) == Counter(
        (
            r.page_id,
            bytes((r.original or r).payload),
            r.record_type,
            r.original and r.original[0],
        )
        for r in rows
    )
    assert all(
        r.payload_digest == labelled_digest((r.original or r).payload) for r in rows
    )
    assert {row.url for row in rows} == {
        "about:blank",
        "https://example.org/a%20b%0D%0AWARC-Type:%20x",
        "https://example.org/?q=%20&%C3%A9",
    }


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        serialize_archive([make_warc_record(b"a"), make_warc_record(b"b")])[:-1]
    )
    rows = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [(r.record_type, bool(r.error)) for r in rows] == [
        ("resource", False),
        (None, True),
    ]
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(create_small_df(spark, [], SCHEMA), str(tmp_path / "out"))
    assert warc.read_archives(spark, str(tmp_path / "out")).isEmpty()
