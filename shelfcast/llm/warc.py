"""Read and write web pages as Zstandard WARC files.

Reads and writes use Spark's built-in file sources, so any storage that Spark supports works, and
files from failed or duplicate task attempts are never committed. Written archives keep Spark's
output names, ``part-*.txt``, because every rename on an object store is a copy.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.expressions import text_or_empty
from shelfcast.llm.tables import broadcast_if_small
from shelfcast.llm.warc_format import (
    EMPTY_FRAME,
    WarcError,
    serialize_archive,
    labelled_digest,
    read_records,
    serialize_record,
)
from shelfcast.operators.joins import join_lookup
from shelfcast.runtime import checkpoint

ARCHIVE_GLOB = "{*.warc.zst,part-*.txt}"
TARGET_ARCHIVE_BYTES = 64 << 20
# Leaves room for a final record while staying below Spark's 2 GB limit for a single value.
MAX_ARCHIVE_BYTES = 512 << 20
BATCH_BYTES = 8 << 20
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch as soon as its size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _build_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    original_page_id: int | None,
    date: str,
) -> bytes:
    digest = labelled_digest(payload)

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    is_revisit = None not in (original_page_id, page_id) and original_page_id != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, punctuation) or UNKNOWN_URL,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_page_id) if is_revisit else None,
        "WARC-Payload-Digest": digest,
        "Page-Id": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        headers, HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_size: int = TARGET_ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record and the others become revisit records. A file is closed once its uncompressed
    records reach ``archive_size``; larger pages are never split. An ``archive_size`` over 512 MiB
    or a record over 1 GiB is rejected because the output could not be read back.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Whitespace
    and other invalid URL characters are percent-encoded. A page with a null id is always a
    response. Duplicate rows produce duplicate records. Other columns are ignored. Empty input
    produces no records.
    """
    if archive_size > MAX_ARCHIVE_BYTES:
        raise ValueError(f"archive_size may be {MAX_ARCHIVE_BYTES} bytes at most")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last")
    )
    payloads_df = join_lookup(
        payloads_df, broadcast_if_small(checkpoint(duplicates_df)), ["content"]
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(*(value.as_py() for value in row), date)
            for batch in batches
            for row in zip(*batch.columns)
        )
        for archive_records in _batch_by_size(records, len, archive_size):
            yield pa.record_batch({"archive": [serialize_archive(archive_records)]})

    # The text sink writes bytes unchanged. The line separator is a Zstandard skippable frame.
    archives_df = payloads_df.select("page_id", "url", "payload", "first").mapInArrow(
        build_archives, "archive binary"
    )
    writer = archives_df.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(folder, compression="none", lineSep=EMPTY_FRAME.decode())


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``part-*.txt`` and ``.warc.zst`` archives under ``path``, one row per record.

    Returns ``path``, ``offset`` (of the frame), ``headers``, ``payload`` and ``error``, plus the
    header fields ``record_id``, ``record_type``, ``url``, ``payload_digest``, ``refers_to_id`` and
    ``page_id``. Checksums, required headers, lengths and digests are validated. A corrupt record
    fails the job if ``strict``; otherwise it yields a row with only its location and ``error``. An
    empty file or folder yields no rows. Each task holds one compressed file in memory at a time,
    and a file over 2 GB fails the job.
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in read_records(content.as_py()):
                    if strict and record.error:
                        raise WarcError(
                            f"{file_path} at byte {record.offset}: {record.error}"
                        )
                    yield {"path": file_path, **record._asdict()}

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_batches = _batch_by_size(
            iter_records(batches),
            lambda row: 1024 + len(row["payload"] or ""),
            BATCH_BYTES,
        )
        for rows in row_batches:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    options = {"pathGlobFilter": ARCHIVE_GLOB, "recursiveFileLookup": True}
    files_df = spark.read.load(path, "binaryFile", **options).select("path", "content")
    headers = F.col("headers")
    return files_df.mapInArrow(
        decode_archives, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(
        {
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "payload_digest": headers["warc-payload-digest"],
            "refers_to_id": headers["warc-refers-to"],
            "page_id": headers["page-id"].try_cast("long"),
        }
    )


def with_originals(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response a revisit refers to, or null."""
    responses_df = records_df.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.struct(*columns).alias("original")
    )
    records_df = records_df.drop("original")
    has_reference = F.col("refers_to_id").isNotNull()
    responses_df = responses_df.dropDuplicates(["refers_to_id"])
    revisits_df = join_lookup(
        records_df.where(has_reference), responses_df, ["refers_to_id"]
    )
    return records_df.where(~has_reference).unionByName(
        revisits_df, allowMissingColumns=True
    )
