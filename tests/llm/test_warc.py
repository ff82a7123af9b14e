import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from newsloom.llm.warc import (
    read_archives,
    resolve_revisits,
    restore_payloads,
    write_archives,
)
from newsloom.llm.warc_records import (
    WarcError,
    decode_records,
    encode_record,
    extract_payload,
)
from tests.llm.corpora import as_multiset, random_text, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic pages; some contain text that looks like WARC record framing.
AT_THE_LIMIT = "é" * 500
BELOW_THE_LIMIT = "x" * 999
WARC_FRAMING_TEXT = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 40
CHUNKED_HEAD = b"HTTP/1.1 200\r\nTransfer-Encoding: chunked\r\n\r\n"
PAGES = [
    *(
        (page_id, f"https://a.example/{page_id}", AT_THE_LIMIT)
        for page_id in (3, 9, 3, None, -1)
    ),
    *((page_id, None, BELOW_THE_LIMIT) for page_id in (10, 11)),
    *((page_id, "https://b.example/ü", WARC_FRAMING_TEXT) for page_id in (12, 13, 13)),
    (14, "https://c.example/a b\r\nWARC-Type: revisit", None),
    (15, "", ""),
    (0, "https://d.example/", random_text(1, 300_000)),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "archives")
    pages = with_clashing_columns(spark.createDataFrame(PAGES, PAGE_SCHEMA))
    write_archives(
        pages, archive_dir, datetime(2025, 3, 3, 12, tzinfo=UTC), records_per_archive=2
    )
    return archive_dir


def test_large_payloads_are_deduplicated_to_highest_page_id(spark, archives):
    revisit_targets = {3: 9, None: 9, -1: 9, 12: 13}
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            revisit_targets.get(page_id),
        )
        for page_id, payload in (
            (page_id, (html or "").encode()) for page_id, _, html in PAGES
        )
    ]
    records = resolve_revisits(read_archives(spark, archives))
    assert as_multiset(
        records.select("page_id", "payload_bytes", "payload_digest", "refers_to")
    ) == as_multiset(expected)
    assert all(
        (row.record_type == "revisit") == (row.page_id in revisit_targets)
        for row in records.collect()
    )


def test_round_trip_preserves_payloads(spark, archives):
    restored = restore_payloads(read_archives(spark, archives)).collect()
    assert as_multiset(
        (row.page_id, row.payload.decode()) for row in restored
    ) == as_multiset((row[0], row[2] or "") for row in PAGES)
    urls = {row.page_id: row.url for row in restored}
    assert [urls[10], urls[13], urls[14]] == [
        None,
        PAGES[8][1],
        "https://c.example/a%20b%0D%0AWARC-Type:%20revisit",
    ]


def test_archives_contain_one_gzip_member_per_record(archives):
    records = []
    for path in Path(archives).glob("part-*.warc.gz"):
        remaining_bytes = path.read_bytes()
        while remaining_bytes:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            [record] = decode_records(decompressor.decompress(remaining_bytes))
            records.append(record)
            remaining_bytes = decompressor.unused_data
    headers_by_id = {headers["warc-record-id"]: headers for headers, _ in records}
    assert (len(records), len(headers_by_id)) == (len(PAGES), len(set(PAGES)))
    for headers, block in records:
        assert headers["warc-date"] == "2025-03-03T12:00:00Z"
        if headers["warc-type"] == "revisit":
            original_headers = headers_by_id[headers["warc-refers-to"]]
            assert (
                original_headers["warc-payload-digest"]
                == headers["warc-payload-digest"]
            )
            assert (
                original_headers["warc-target-uri"]
                == headers["warc-refers-to-target-uri"]
            )
            assert block.index(b"\r\n\r\n") == len(block) - 4


def test_revisits_from_other_crawlers_are_resolved_by_digest(spark, tmp_path):
    def make_record(record_type, page_id, payload, block):
        digest = f"sha1:{hashlib.sha1(payload).hexdigest()}"
        return encode_record(
            {
                "WARC-Type": record_type,
                "Page-ID": page_id,
                "WARC-Payload-Digest": digest,
            },
            block,
            1,
        )

    (tmp_path / "one.warc.gz").write_bytes(
        make_record("revisit", 1, b"body", b"")
        + make_record("revisit", 2, b"lost", b"")
    )
    other_archive = make_record("request", 3, b"", b"GET / HTTP/1.1") + make_record(
        "response", 4, b"body", b"HTTP/1.1 200\r\n\r\nbody"
    )
    (tmp_path / "other.warc").write_bytes(gzip.decompress(other_archive))
    records = resolve_revisits(read_archives(spark, str(tmp_path))).select(
        "page_id", "refers_to", "payload_bytes"
    )
    assert as_multiset(records) == as_multiset(
        [(1, 4, 4), (2, None, None), (4, None, 4)]
    )


def test_revisits_without_sha1_inherit_original_payload_and_digest(spark, tmp_path):
    sha256_header = {
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(b'body').hexdigest()}"
    }
    response_headers = {
        "WARC-Type": "response",
        "Page-ID": 1,
        "WARC-Record-ID": "<urn:first>",
    }
    records = [
        (
            response_headers | sha256_header,
            CHUNKED_HEAD + b"2\r\nbo\r\n2\r\ndy\r\n0\r\n\r\n",
        ),
        ({"WARC-Type": "revisit", "Page-ID": 2} | sha256_header, b""),
        (
            {"WARC-Type": "revisit", "Page-ID": 3, "WARC-Refers-To": "<urn:first>"},
            b"HTTP/1.1 304\r\n\r\n",
        ),
        ({"WARC-Type": "revisit", "Page-ID": 4, "WARC-Refers-To": "<urn:lost>"}, b""),
    ]
    (tmp_path / "one.warc.gz").write_bytes(
        b"".join(encode_record(*record, 1) for record in records)
    )
    restored = restore_payloads(read_archives(spark, str(tmp_path))).select(
        "page_id", "payload", "payload_digest"
    )
    expected_resolved = [
        (page_id, b"body", hashlib.sha1(b"body").hexdigest()) for page_id in (1, 2, 3)
    ]
    assert as_multiset(restored) == as_multiset([*expected_resolved, (4, None, None)])


@pytest.mark.parametrize(
    "block, payload",
    [
        (b"HTTP/1.1 200\r\n\r\n\r\n\r\nbody", b"\r\n\r\nbody"),
        (b"HTTP/1.0 200\nServer: old\n\nbody", b"body"),
        (b"HTTP/1.1 204", b""),
        (b"a.example. 60 IN A 192.0.2.1", b"a.example. 60 IN A 192.0.2.1"),
        (
            CHUNKED_HEAD
            + b"A;note=x\r\n0\r\n\r\n56789\r\n1\r\n!\r\n0\r\nTrailer: y\r\n\r\n",
            b"0\r\n\r\n56789!",
        ),
        (CHUNKED_HEAD + b"face\nalready joined", b"face\nalready joined"),
        (
            b"HTTP/1.1 200\r\n\r\n0\r\nTransfer-Encoding: chunked",
            b"0\r\nTransfer-Encoding: chunked",
        ),
    ],
)
def test_extract_payload_strips_http_framing(block, payload):
    assert extract_payload(block) == payload


def test_decodes_header_continuation_lines():
    [(headers, _)] = decode_records(
        b"WARC/1.0\r\nWARC-Refers-To:\r\n\t<urn:a>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    assert headers == {"warc-refers-to": "<urn:a>", "content-length": "0"}


def test_large_record_ends_with_zero_byte():
    record = encode_record({"WARC-Type": "resource"}, bytes(1 << 24), 1)
    assert (
        record[-1] == 0
        and [len(block) for _, block in decode_records(record * 2)] == [1 << 24] * 2
    )


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "archive",
    [
        b"<html>",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut off",
        b"WARC/1.1\r\nContent-Length: many\r\n\r\n\r\n\r\n",
        encode_record({}, b"block", 1)[:-12],
        encode_record({}, b"block", 1) + b"no gzip member",
    ],
)
def test_corrupt_archive_raises_warc_error(archive):
    with pytest.raises(WarcError):
        list(decode_records(archive))


def test_empty_input_produces_no_records(spark, output_dir):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), output_dir)
    assert resolve_revisits(read_archives(spark, output_dir)).count() == 0
