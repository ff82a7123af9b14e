"""Read and write deduplicated WARC archives. Each payload is stored once, and duplicates become revisit records.

Both reads and writes shuffle only headers to find each payload's original. All I/O goes through Spark, so archives can
be stored on any supported file system and task retries leave no duplicate files.

Null html is written as an empty payload, and a null url produces a record without a target URI. Every row becomes a
record. Among identical payloads, the one with the largest ``page_id``, then the largest url, becomes the response, with
nulls sorting lowest. Duplicate rows are the same capture and produce identical records. Payloads are never truncated.
Extra columns are ignored regardless of name. Empty input produces archives with no records.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from newsloom.llm.warc_records import (
    decode_records,
    encode_record,
    escape_header_uri,
    extract_payload,
)
from newsloom.llm.words import SLICE_BYTES, iter_text_slices
from newsloom.operators.skew import join_aggregate
from newsloom.storage import SharedPath, materialize

# Smaller payloads are not deduplicated, because a revisit record would save almost no space.
MIN_REVISIT_BYTES = 1000

# A single task loads each compressed archive into memory. At typical page sizes this is tens of megabytes.
RECORDS_PER_ARCHIVE = 4000

# Renames are I/O-bound, so run this many concurrently.
PARALLEL_RENAMES = 32

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "Page-ID"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_digest": pa.string(),
        "declared_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
    compression_level: int = 1,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory, generating new headers.

    All records are timestamped with ``captured_at``, which defaults to now. A binary ``html`` column is stored
    unchanged, so payloads from ``restore_payloads`` can be archived again.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = struct(
        col("page_id").cast("long").alias("id"), col("url").cast("string").alias("url")
    )
    captures = pages.select(
        page.alias("page"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    captures = captures.withColumn("digest", F.sha1("payload"))
    records = captures.join(
        _find_revisits(captures, min_revisit_bytes), ["digest", "page"], "left"
    )
    members = records.mapInArrow(
        partial(_encode_batches, uuid.uuid4(), date, compression_level), "member binary"
    )

    # Spark's text writer copies bytes unchanged. The NUL separator restores the last byte of each gzip member.
    writer = members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(path, lineSep="\0")
    _rename_archive_files(SharedPath(pages.sparkSession, path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from all archives in a directory or glob, leaving revisits unresolved.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``, ``payload_digest`` (hex
    SHA-1), ``declared_digest`` (``algorithm:value``, using the crawler's algorithm), ``refers_to_record`` and
    ``payload`` (null for revisits). A corrupt archive raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select("content").mapInArrow(
        _decode_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return record headers with ``payload_bytes`` (full payload size) and ``refers_to`` (the original's page id).

    Each revisit is joined to the response it references, falling back to the last response with the same declared
    digest, and inherits that response's ``payload_digest``. Both added columns are null for unmatched revisits.
    """
    headers = records.withColumn("payload_bytes", length("payload").cast("long")).drop(
        "payload"
    )
    headers = materialize(headers, "headers")
    responses, revisits = (
        headers.where(col("record_type") == warc_type)
        for warc_type in ("response", "revisit")
    )

    def join_original(
        df: DataFrame, key: str, response_key: str, alias: str
    ) -> DataFrame:
        matched = responses.withColumn(key, col(response_key)).join(
            revisits.select(key).distinct(), key, "left_semi"
        )
        originals = matched.groupBy(key).agg(
            F.max(struct("page_id", "payload_bytes", "payload_digest")).alias(alias)
        )
        return join_aggregate(df, originals, key, "left")

    resolved = join_original(revisits, "refers_to_record", "record_id", "named")
    resolved = join_original(resolved, "declared_digest", "declared_digest", "alike")
    original = coalesce("named", "alike")
    resolved = resolved.withColumns(
        {
            "payload_bytes": original["payload_bytes"],
            "payload_digest": coalesce(original["payload_digest"], "payload_digest"),
            "refers_to": original["page_id"],
        }
    )
    return responses.unionByName(
        resolved.drop("named", "alike"), allowMissingColumns=True
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its original, leaving it null if ``resolve_revisits`` finds no match."""
    responses = records.where(col("record_type") == "response")
    revisits = (
        resolve_revisits(records)
        .where(col("record_type") == "revisit")
        .drop("payload_bytes", "refers_to")
    )
    matched = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    payloads = matched.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    return responses.unionByName(
        join_aggregate(revisits.drop("payload"), payloads, "payload_digest", "left")
    )


def _find_revisits(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``digest``, ``page`` and ``original`` page of each capture that becomes a revisit.

    Including the page in the join key avoids skew from very frequent payloads when joining back to the captures.
    """
    headers = (
        captures.where(length("payload") >= min_revisit_bytes)
        .select("digest", "page")
        .distinct()
    )
    headers = materialize(headers, "headers")
    originals = headers.groupBy("digest").agg(
        F.max("page").alias("original"), count("*").alias("pages")
    )
    duplicates = join_aggregate(
        headers, originals.where(col("pages") > 1).drop("pages"), "digest"
    )
    return materialize(duplicates.where(col("page") != col("original")), "revisits")


def _rename_archive_files(directory: SharedPath) -> None:
    """Rename the committed ``.txt`` files to ``.warc.gz``, since Spark's text writer has a fixed extension."""

    def rename(name: str) -> None:
        (directory / name).move_to(directory / f"{name.removesuffix('.txt')}.warc.gz")

    with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        list(
            pool.map(
                rename, (name for name in directory.names() if name.endswith(".txt"))
            )
        )


def _encode_batches(
    run: uuid.UUID, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["payload"]):
            members = (
                encode_record(*_build_record(row, run, date), level)[:-1]
                for row in batch[rows].to_pylist()
            )
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _build_record(
    row: dict, run: uuid.UUID, date: str
) -> tuple[dict[str, object], bytes]:
    """Build a record's headers and block. Ids derive from the capture, so any task can reference an original."""

    def get_record_id_and_uri(page: dict) -> tuple[str, str | None]:
        record_uuid = uuid.uuid5(run, repr((row["digest"], page["id"], page["url"])))
        return f"<urn:uuid:{record_uuid}>", page["url"] and escape_header_uri(
            page["url"]
        )

    record_id, uri = get_record_id_and_uri(row["page"])
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
        _PAGE_ID_HEADER: row["page"]["id"],
    }
    http_headers = _HTTP_HEADER_TEMPLATE % len(row["payload"])
    if row["original"] is None:
        return headers, http_headers + row["payload"]
    original_id, original_uri = get_record_id_and_uri(row["original"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": date,
    }
    return headers | revisit_headers, http_headers


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive in (
        content.as_py() for batch in batches for content in batch["content"]
    ):
        for headers, block in decode_records(archive):
            if headers.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(headers, block))
                buffered_bytes += len(block)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    payload = extract_payload(block) if headers["warc-type"] == "response" else None
    algorithm, declared_digest = _parse_declared_digest(headers)
    declared_sha1 = declared_digest if algorithm == "sha1" else None
    sha1 = declared_sha1 if payload is None else hashlib.sha1(payload).hexdigest()
    page_id = headers.get(_PAGE_ID_HEADER.lower())
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "page_id": page_id and int(page_id),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "payload_digest": sha1,
        "declared_digest": (
            f"{algorithm}:{declared_digest}"
            if declared_digest
            else sha1 and f"sha1:{sha1}"
        ),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload,
    }


def _parse_declared_digest(headers: dict[str, str]) -> tuple[str, str]:
    """Parse the payload digest header into ``(algorithm, value)``, converting a Base32 SHA-1 to hex."""
    algorithm, _, digest = headers.get("warc-payload-digest", "").lower().partition(":")
    is_base32_sha1 = algorithm == "sha1" and len(digest) == 32
    return algorithm, (
        base64.b32decode(digest, casefold=True).hex() if is_base32_sha1 else digest
    )
