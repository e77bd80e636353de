"""All pages and corrupt archives in this module are synthetic test data."""

import gzip
import hashlib
import re

import pytest

from foldcensus.llm import queries, warc, warc_format
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns
from tests.support import read_table_rows, write_folder

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"4;note=x\r\nab\r\n\r\nA\r\n0123456789\r\n0\r\nTrailer: y\r\n\r\n"
)


def make_segment_record(origin_id, segment_number, block, total_length=None):
    if segment_number == 1:
        headers = {"WARC-Type": "response", "WARC-Record-ID": origin_id}
        headers["Content-Type"] = "application/http;\r\n msgtype=response"
    else:
        headers = {"WARC-Type": "continuation", "warc-segment-origin-id": origin_id}
    headers |= {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return warc_format.record(headers, block)


def test_sample_pages_round_trip(spark, sample_dir):
    rows = collect_by_id(queries.archive_round_trip(spark, sample_dir), "page_id")
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_table_rows(sample_dir, "pages")
    }
    assert rows == {
        i: (i, len(payload), hashlib.sha1(payload).hexdigest(), "response", None, None)
        for i, payload in payloads.items()
    }


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    html_with_delimiters = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n" + generate_text(
        100_000, 1, "aé漢"
    )
    htmls = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        html_with_delimiters,
        html_with_delimiters,
    ]
    rows = [
        (i, None if i == 4 else f"http://a.test/{i} \r\nX: 1", h)
        for i, h in enumerate(htmls)
    ]
    rows += [(None, None, "é" * 500), rows[8]]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    warc.write_archives(
        pages_df, str(tmp_path), warc.ArchiveLayout(chunk_bytes=300, segment_bytes=700)
    )
    records_df = warc.read_archives(spark, str(tmp_path))
    for record in records_df.filter("record_type = 'response'").collect():
        assert record.payload == (htmls[record.page_id] or "").encode()
        assert record.url in (
            "about:blank",
            f"http://a.test/{record.page_id}%20%0D%0AX:%201",
        )
    index = warc.index_pages(records_df).collect()
    assert len(index) == len(rows)
    revisits = {
        row.page_id: row.refers_to for row in index if row.record_type == "revisit"
    }
    assert revisits == {2: 4, 3: 4, None: 4, 7: 8}
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    digests = {
        (i, len(data), hashlib.sha1(data).hexdigest()) for i, data in payloads.items()
    }
    assert {row[:3] for row in index} == digests
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert re.search(
        rb"\r\n\r\nWARC/1\.1\r\nWARC-Type: continuation\r\n", archive_bytes
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_segments_are_reassembled_in_order_and_validated(spark, tmp_path):
    size = len(CHUNKED_RESPONSE)
    blocks = [
        CHUNKED_RESPONSE[start : start + 8]
        for start in range(0, len(CHUNKED_RESPONSE), 8)
    ]
    valid_segments = [
        make_segment_record("good", number, block)
        for number, block in enumerate(blocks[:-1], 1)
    ]
    valid_segments.append(make_segment_record("good", len(blocks), blocks[-1], size))
    invalid_segments = [
        *[
            make_segment_record("gap", 1, CHUNKED_RESPONSE[:9]),
            make_segment_record("gap", 3, CHUNKED_RESPONSE[9:], size),
        ],
        *[
            make_segment_record("short", 1, CHUNKED_RESPONSE[:9]),
            make_segment_record("short", 2, CHUNKED_RESPONSE[9:], size + 1),
        ],
        *[
            make_segment_record("open", 1, CHUNKED_RESPONSE),
            make_segment_record("orphan", 2, CHUNKED_RESPONSE, size),
        ],
    ]
    unsegmented_record = warc_format.record(
        {"WARC-Type": "resource", "WARC-Record-ID": "whole"}, b"block"
    )
    files = {
        "a b.warc.gz": b"".join(valid_segments[::-2] + invalid_segments),
        "plain.warc": gzip.decompress(
            b"".join(valid_segments[-2::-2] + valid_segments[3:4])
        ),
        "cut.warc.gz": unsegmented_record + unsegmented_record[:-15],
    }
    records = warc.read_archives(spark, write_folder(tmp_path, files)).collect()
    assert len(records) == 7
    payloads = {
        row.record_id: row.payload for row in records if row.payload or not row.error
    }
    assert payloads == {"good": b"ab\r\n0123456789", "whole": b"block"}
    errors = {row.record_id: row.error for row in records}
    assert "missing" in errors["gap"] and "missing" in errors["orphan"] and errors[None]
    assert "total length" in errors["short"] and "last" in errors["open"]


@pytest.mark.parametrize(
    "message",
    [
        CHUNKED_RESPONSE[:20],
        CHUNKED_RESPONSE[:70],
        CHUNKED_RESPONSE.replace(b"\nA", b"\nB"),
    ],
)
def test_raises_on_malformed_http_framing(message):
    with pytest.raises(warc_format.WarcFormatError):
        warc_format.parse_http_payload(message)


def test_handles_empty_input(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "new"))
    assert (
        warc.index_pages(warc.read_archives(spark, str(tmp_path / "new"))).collect()
        == []
    )


def test_segments_missing_origin_or_number_are_not_merged(spark, tmp_path):
    # These synthetic records deliberately omit required headers.
    missing_record_id = {"WARC-Type": "resource", "WARC-Segment-Number": 1}
    missing_origin_id = {
        "WARC-Type": "continuation",
        "WARC-Segment-Number": 2,
        "WARC-Segment-Total-Length": 4,
    }
    missing_number = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": "<urn:x>"}
    records = [
        warc_format.record(headers, b"ab")
        for headers in (missing_record_id, missing_origin_id, missing_number)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(records))
    rows = warc.read_archives(spark, str(tmp_path)).select("error", "payload").collect()
    assert rows == [("a segment lacks its origin or its number", None)] * 3
