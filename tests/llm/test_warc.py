"""Test WARC round trips, split sizes and corruption handling. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from inclina.llm.warc import read_warc, write_warc
from inclina.llm.warc_records import Archive, encode_record
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(block, compression_level=0):
    return encode_record({"WARC-Type": "resource"}, block, compression_level)


def read_in_splits(data, split_bytes):
    archive = Archive(pa.BufferReader(data))
    splits = [
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    ]
    return [record for split in splits for record in archive.records(*split)]


@pytest.mark.parametrize("size", [211, 4096, 70_000, 10**7])
def test_every_record_is_read_once_even_if_payloads_look_like_records(size):
    rng = random.Random(7)
    fake_headers = [
        b"\x1f\x8b\x08" * 40,
        gzip.compress(b"WARC/1.1"),
        make_gzip_member(b"inner") * 30,
        b"",
    ]
    blocks = [
        rng.choice(fake_headers) + rng.randbytes(rng.choice([0, 9, 9000]))
        for _ in range(50)
    ]
    members = [make_gzip_member(block, rng.choice([0, 0, 6])) for block in blocks]
    records = read_in_splits(b"".join(members), size)
    assert [(r.end, r.block) for r in records] == list(
        zip(accumulate(map(len, members)), blocks)
    )


@pytest.mark.parametrize("size", [1, 100, 10**6])
def test_corrupt_records_do_not_affect_valid_records(size):
    members = [make_gzip_member(b"%d" % i * 20) for i in range(6)]
    # Deliberately corrupt one byte in a record and truncate the last record.
    members[2], members[5] = members[2].replace(b"2222", b"2722", 1), members[5][:-9]
    records = read_in_splits(b"".join(members), size)
    assert [record.block[:1] for record in records] == [
        b"0",
        b"1",
        b"",
        b"3",
        b"4",
        b"",
    ]


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    at_limit = "é" * 50
    below_limit = "x" * 99
    long_html = " ".join(random_words(8, 100_000))
    htmls = [
        *EDGE_CASE_TEXTS,
        below_limit,
        below_limit,
        long_html,
        "\r\n\r\nWARC/1.1\r\n\r\n",
    ]
    responses = [
        (page_id, "http://example.org/ü \r\nX: y", html)
        for page_id, html in enumerate(htmls)
    ]
    responses += [(-5, None, at_limit), (-5, None, at_limit), (None, "", at_limit)]
    revisits = [
        (page_id, "http://example.org/", at_limit)
        for page_id in [100, *range(100, 800)]
    ]
    pages = with_conflicting_columns(
        table(spark, responses + revisits, PAGE_SCHEMA), "digest", "refers_to"
    )
    archive_dir = str(tmp_path / "an archive")
    assert write_warc(pages, archive_dir) == len(responses + revisits)

    def make_expected_row(page_id, html, is_revisit):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", -5, None) if is_revisit else ("response", None, payload)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    records = (
        read_warc(spark, archive_dir, split_bytes=20_000).select(*columns).collect()
    )
    assert Counter(map(tuple, records)) == Counter(
        make_expected_row(page_id, html, rows is revisits)
        for rows in (responses, revisits)
        for page_id, _, html in rows
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert (
        b"WARC-Target-URI: http://example.org/%C3%BC%20%0D%0AX:%20y\r\n" in decompressed
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, archive_dir)


def test_reads_third_party_archives(spark, tmp_path):
    digest = hashlib.sha256(b"x").digest()
    digest_header = f"sha256:{base64.b32encode(digest).decode()}"
    revisit = encode_record(
        {"WARC-Type": "revisit", "WARC-Payload-Digest": digest_header}, b"", 6
    )
    (tmp_path / "other.warc.gz").write_bytes(
        make_gzip_member(b"info") + b"garbage" + revisit
    )
    (tmp_path / "empty.warc.gz").touch()
    records = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.record_type for row in records] == ["resource", "damaged", "revisit"]
    assert (records[0].payload, records[1].length) == (b"info", 7)
    assert records[2].payload_digest == digest.hex()


def test_empty_input_round_trips(spark, tmp_path):
    assert write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path / "none")) == 0
    assert read_warc(spark, str(tmp_path / "none")).collect() == []
