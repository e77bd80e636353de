"""Write web pages to WARC archives and read archives back, reassembling segmented records."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    md5,
    sequence,
    sha1,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from foldcensus import filesystem
from foldcensus.checkpoints import checkpoint_to_parquet
from foldcensus.llm import warc_format
from foldcensus.llm.batches import Batches, make_arrow_udf, map_batches
from foldcensus.skew import join_aggregates
from foldcensus.tasks import force_evaluation

# Standard WARC profile for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

# Columns read directly from WARC header fields. Page-ID is an extension specific to this library.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "page_id": "page-id",
    "refers_to": "warc-refers-to",
}
_SEGMENT_FIELDS = {
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_SCAN_COLUMNS = [*_FIELDS, *_SEGMENT_FIELDS, "archive", "error"]
_BATCH_BYTES = 2 << 20
_BATCH_RECORDS = 4096


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds for payload deduplication, chunked encoding and record segmentation."""

    revisit_bytes: int = 1000
    chunk_bytes: int = 4096
    segment_bytes: int = 16384


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into an empty folder.

    Payloads of at least ``layout.revisit_bytes`` are deduplicated: the row with the largest
    ``page_id`` is written as a response and the rest as revisits. Null ids sort first. Null html is
    treated as empty, a null url becomes ``about:blank``, and whitespace in urls is percent-encoded.
    Duplicate rows are each written with the same record id. Empty input leaves the folder empty.

    Each task writes one archive, plus a second for continuation records. Both are committed by
    renaming to deterministic names, so retries after executor loss do not duplicate records.
    """
    folder = filesystem.join(folder)
    target = filesystem.Folder(folder)
    if any(target.files()):
        raise FileExistsError(f"{folder} already holds files.")
    target.create()
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    df = df.withColumn("sha", sha2("payload", 256))
    record_id = md5(to_json(struct("page_id", "url", "sha"))).alias("record_id")
    df = df.select("sha", "payload", struct("page_id", record_id, "url").alias("page"))
    duplicates = (
        df.filter(F.length("payload") >= layout.revisit_bytes)
        .groupBy("sha")
        .agg(F.max("page").alias("original"), count("*").alias("n_pages"))
        .filter(col("n_pages") > 1)
    )
    df = df.join(checkpoint_to_parquet(duplicates), "sha", "left").select(
        "page", "original", "payload"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_partition, folder=folder, layout=layout, date=date)
    force_evaluation(map_batches(df, write, "nothing BOOLEAN"))


def _write_partition(
    batches: Batches, folder: str, layout: ArchiveLayout, date: str
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is not None:
        target = filesystem.Folder(folder)
        stem = f"pages-{TaskContext.get().partitionId():06d}"
        with (
            target.replacing(f"{stem}-0.warc.gz") as archive,
            target.replacing(f"{stem}-1.warc.gz") as continuation_archive,
        ):
            for stream in (archive, continuation_archive):
                stream.write(_build_warcinfo(date))
            for batch in chain([first_batch], batches):
                pages = [
                    _build_page_records(**row, layout=layout, date=date)
                    for row in batch.to_pylist()
                ]
                archive.write(b"".join(records[0] for records in pages))
                continuation_archive.write(
                    b"".join(record for records in pages for record in records[1:])
                )
    return iter(())


def _build_warcinfo(date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _urn(uuid.uuid4().hex),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.record(
        fields, b"software: foldcensus\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_records(
    page: dict, original: dict | None, payload: bytes, layout: ArchiveLayout, date: str
) -> list[bytes]:
    """Build a page's response or revisit record, followed by any continuation records."""
    record_id = _urn(page["record_id"])
    capture_fields = {"WARC-Date": date, "WARC-Target-URI": _escape_uri(page["url"])}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **capture_fields,
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original not in (None, page):
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _urn(original["record_id"]),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        block = warc_format.build_http_header(f"Content-Length: {len(payload)}")
    else:
        block = warc_format.build_http_response(payload, layout.chunk_bytes)
    size = layout.segment_bytes
    if len(block) <= size:
        return [warc_format.record(fields, block)]
    records = [warc_format.record(fields | {"WARC-Segment-Number": 1}, block[:size])]
    for number, offset in enumerate(range(size, len(block), size), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _urn(
                hashlib.md5(f"{record_id}{number}".encode()).hexdigest()
            ),
            **capture_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + size >= len(block) else None
            ),
        }
        records.append(warc_format.record(continuation, block[offset : offset + size]))
    return records


def _urn(hex_id: str) -> str:
    return f"<{uuid.UUID(hex_id).urn}>"


def _escape_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per reassembled record.

    The columns are ``record_id``, ``record_type``, ``url``, ``captured_at``, ``content_type``,
    ``page_id``, ``refers_to`` (a record id), ``archive``, ``payload`` and ``error``. The payload is
    the dechunked body for HTTP messages, null for revisits, and the whole block otherwise.

    Segments may be spread across files, out of order or duplicated. Records with a missing segment
    or invalid length or framing get an ``error`` and a null payload, as do segments with no origin
    id or number. A corrupt file is read up to the point of corruption, which is reported as a
    separate error row. Only one record at a time needs to fit in memory.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(filesystem.join(folder))
    schema = ", ".join(
        [*(f"{name} STRING" for name in _SCAN_COLUMNS), "payload BINARY"]
    )
    standalone, segments = (
        map_batches(files.select("path"), partial(_scan, segmented=segmented), schema)
        for segmented in (False, True)
    )
    records = standalone.drop(*_SEGMENT_FIELDS).unionByName(
        _reassemble_segments(segments)
    )
    types = {"page_id": "long", "captured_at": "timestamp"}
    return records.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def _scan(batches: Batches, segmented: bool) -> Batches:
    """Yield segments with raw blocks if ``segmented``, else standalone records with payloads."""

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        *string_columns, payloads = zip(*rows)
        columns = {
            name: pa.array(values, pa.string())
            for name, values in zip(_SCAN_COLUMNS, string_columns)
        }
        return pa.record_batch({**columns, "payload": pa.array(payloads, pa.binary())})

    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _scan_file(path, segmented):
            rows.append(row)
            buffered_bytes += len(row[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                yield to_batch(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield to_batch(rows)


def _scan_file(path: str, segmented: bool) -> Iterator[tuple]:
    field_names = [*_FIELDS.values(), *_SEGMENT_FIELDS.values()]
    folder, _, filename = path.rpartition("/")
    with filesystem.Folder(folder).open(filename) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if filename.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            for fields, block in warc_format.read_records(stream):
                if segmented == _is_joinable_segment(fields):
                    result = (
                        (None, block)
                        if segmented
                        else _parse_standalone_record(fields, block)
                    )
                    yield *map(fields.get, field_names), path, *result
        except (
            warc_format.WarcFormatError,
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
        ) as exc:
            if not segmented:
                yield *[None] * len(field_names), path, str(exc), None


def _is_joinable_segment(fields: dict[str, str]) -> bool:
    """Return whether a record has the segment number and origin id needed for reassembly."""
    is_continuation = fields.get("warc-type") == "continuation"
    origin_field = (
        _SEGMENT_FIELDS["origin_id"] if is_continuation else _FIELDS["record_id"]
    )
    return _SEGMENT_FIELDS["number"] in fields and bool(fields.get(origin_field))


def _parse_standalone_record(fields: dict[str, str], block: bytes) -> tuple:
    record_type = fields.get("warc-type")
    if _SEGMENT_FIELDS["number"] in fields or record_type == "continuation":
        return "a segment lacks its origin or its number", None
    return _extract_payload(record_type, fields.get("content-type"), block)


def _extract_payload(
    record_type: str | None, content_type: str | None, block: bytes
) -> tuple:
    """Return ``(error, payload)`` for a complete block. ``error`` is None on success."""
    if record_type == "revisit":
        return None, None
    if not (content_type or "").lower().startswith("application/http"):
        return None, block
    try:
        return None, warc_format.parse_http_payload(block)
    except warc_format.WarcFormatError as exc:
        return str(exc), None


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    number = col("number").try_cast("long")
    segment = struct(number.alias("number"), col("payload").alias("block"))
    groups = segments.groupBy(coalesce("origin_id", "record_id").alias("origin")).agg(
        sort_array(collect_set(segment)).alias("pieces"),
        F.min(struct((number != 1).alias("continues"), *_FIELDS, "archive")).alias(
            "head"
        ),
        F.max(col("total_length").try_cast("long")).alias("total_length"),
        greatest(count_if(number == 1), lit(1)).alias("n_deliveries"),
    )
    length = aggregate(
        "pieces", lit(0).cast("long"), lambda acc, x: acc + F.length(x["block"])
    )
    in_sequence = col("pieces.number") == sequence(
        lit(1).cast("long"), F.size("pieces")
    )
    error = (
        when(~in_sequence, "a segment is missing or has two versions")
        .when(isnull("total_length"), "the last segment is missing")
        .when(
            length != col("total_length"),
            "the segments do not add up to the total length",
        )
    )
    payload_udf = make_arrow_udf(
        _extract_segment_payloads, "STRUCT<error: STRING, payload: BINARY>"
    )
    groups = groups.withColumns(
        {
            "error": error,
            "body": payload_udf(
                "head.record_type", "head.content_type", "pieces.block"
            ),
        }
    )
    return groups.select(
        col("origin").alias("record_id"),
        *(f"head.{name}" for name in [*_FIELDS, "archive"] if name != "record_id"),
        coalesce("error", "body.error").alias("error"),
        when(isnull("error"), col("body.payload")).alias("payload"),
        explode(sequence(lit(1), "n_deliveries")).alias("delivery"),
    ).drop("delivery")


def _extract_segment_payloads(
    record_types: pa.Array, content_types: pa.Array, blocks: pa.Array
) -> pa.Array:
    joined = map(b"".join, blocks.to_pylist())
    results = list(
        map(
            _extract_payload,
            record_types.to_pylist(),
            content_types.to_pylist(),
            joined,
        )
    )
    return pa.array(results, pa.struct({"error": pa.string(), "payload": pa.binary()}))


def index_pages(records: DataFrame) -> DataFrame:
    """Index the responses, revisits and errors from :func:`read_archives`, resolving revisits.

    ``payload_bytes`` and the SHA-1 ``payload_digest`` are computed from the bytes that were read.
    A revisit inherits both from the response it references, and ``refers_to`` is that response's
    page id. All three are null if the response is missing.
    """
    is_page = col("record_type").isin("response", "revisit") | col("error").isNotNull()
    content = struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    columns = "page_id", "record_type", "record_id", "refers_to", "error"
    pages = checkpoint_to_parquet(
        records.filter(is_page).select(*columns, content.alias("content"))
    )
    responses = (
        pages.filter(col("record_type") == "response")
        .groupBy(col("record_id").alias("source_id"))
        .agg(F.max(struct("page_id", "content")).alias("source"))
    )
    pages = pages.withColumn("source_id", coalesce("refers_to", "record_id"))
    is_revisit = col("record_type") == "revisit"
    content = when(is_revisit, col("source.content")).otherwise(col("content"))
    return join_aggregates(pages, responses, "source_id", "left").select(
        "page_id",
        content["payload_bytes"].alias("payload_bytes"),
        content["payload_digest"].alias("payload_digest"),
        "record_type",
        when(is_revisit, col("source.page_id")).alias("refers_to"),
        "error",
    )
