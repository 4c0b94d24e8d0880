"""Write web pages to WARC archives and read archives in splits of any size.

Tasks open archives through ``pyarrow.fs``, which supports shared mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import hexdigits, punctuation
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    sequence,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from inclina.llm.batches import slice_batches
from inclina.llm.intermediates import id_list, materialize
from inclina.llm.warc_records import Archive, Record, encode_record, split_message
from inclina.operators.joins import salted_join
from inclina.session import get_num_shuffle_partitions
from inclina.sources import files

PAGE_ID = "page_id"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        PAGE_ID: pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 3,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new ``folder`` and return the count.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a response record
    and the others become revisit records. A row with a null ID is always a response, duplicate rows
    are all written, and a row without a URL uses its record ID as the target URI. Other columns are
    ignored. Empty input produces a folder with no archives.

    Each task writes one archive, which becomes visible only when it is complete.
    """
    if files.exists(pages.sparkSession, folder):
        raise FileExistsError(folder)
    payload = coalesce("html", lit("")).cast("binary")
    digest = unhex(sha2(payload, 256)).alias("digest")
    pages = pages.select(
        col(PAGE_ID).cast("long"), "url", digest, payload.alias("payload")
    )
    joined_df = pages.join(
        id_list(_find_revisits(pages, min_revisit_bytes)), [PAGE_ID, "digest"], "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, files.qualified(pages.sparkSession, folder), date, level
    )
    records_df = joined_df.select(PAGE_ID, "url", "digest", "refers_to", "payload")
    (num_written,) = (
        records_df.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()
    )
    files.create_marker(pages.sparkSession, f"{folder}/_SUCCESS")
    return num_written or 0


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``folder`` in splits, returning one row per record.

    ``path``, ``offset`` and ``length`` locate the record. The ``payload`` of an HTTP record is its
    body, and ``payload_bytes`` and the hexadecimal SHA-256 ``payload_digest`` are computed from it.
    A revisit record has no payload, so both columns come from its headers and describe the original
    record, whose page ID is ``refers_to``. A corrupt byte range becomes one row with ``record_type``
    'damaged', and reading resumes after it. Missing fields are null.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).where("length > 0")
    split_offsets = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    splits_df = files_df.select("path", explode(split_offsets).alias("start"))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            fs, fs_path = _resolve_path(split["path"])
            with fs.open_input_file(fs_path) as file:
                archive, start = Archive(file), split["start"]
                records = archive.records(start, min(start + split_bytes, archive.size))
                yield from _batch_records(split["path"], records)

    repartitioned_df = splits_df.repartition(get_num_shuffle_partitions(spark))
    return repartitioned_df.mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, digest, refers_to)`` for duplicate pages without shuffling payloads."""
    eligible_df = pages_df.where((length("payload") >= min_bytes) & isnotnull(PAGE_ID))
    digests_df = materialize(eligible_df.select(PAGE_ID, "digest"))
    digest_counts_df = digests_df.groupBy("digest").agg(
        F.min(PAGE_ID).alias("refers_to"), count("*").alias("count")
    )
    duplicates_df = materialize(digest_counts_df.where(col("count") > 1))
    matched_df = salted_join(
        digests_df, duplicates_df.drop("count"), "digest", duplicates_df
    )
    return matched_df.where(col(PAGE_ID) != col("refers_to")).distinct()


def _write_archive(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in slice_batches(batches) for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    fs, output_dir = _resolve_path(folder)
    fs.create_dir(output_dir)
    temp_path = f"{output_dir}/_unfinished-{uuid.uuid4().hex}"
    num_written = 0
    with fs.open_output_stream(temp_path, None, _BATCH_BYTES) as archive:
        for page in chain([first_page], pages):
            archive.write(_encode_page_record(date, level, **page))
            num_written += 1
    fs.move(
        temp_path, f"{output_dir}/part-{TaskContext.get().partitionId():06}.warc.gz"
    )
    yield pa.record_batch({"records": [num_written]})


def _encode_page_record(
    date: str,
    level: int,
    page_id: int | None,
    url: str | None,
    digest: bytes,
    refers_to: int | None,
    payload: bytes,
) -> bytes:
    def make_record_id(source_page_id: int | None) -> str:
        return uuid.uuid5(
            uuid.NAMESPACE_URL, f"{date}/{source_page_id}/{digest.hex()}"
        ).urn

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{make_record_id(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=punctuation) if url else make_record_id(page_id)
        ),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if refers_to is None:
        return encode_record(headers, http_headers + payload, level)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": f"<{make_record_id(refers_to)}>",
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": refers_to,
    }
    return encode_record(headers, http_headers, level)


def _batch_records(path: str, records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append(_record_to_row(path, record))
        buffered_bytes += len(record.block) + record.end - record.offset
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict:
    headers = record.headers
    row = {
        "path": path,
        "offset": record.offset,
        "length": record.end - record.offset,
        "record_type": headers.get("warc-type", "damaged"),
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "url": headers.get("warc-target-uri"),
        PAGE_ID: _parse_long(headers.get("page-id", "")),
        "refers_to": _parse_long(headers.get("refers-to-page-id", "")),
    }
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    if row["record_type"] == "revisit":
        row["payload_bytes"] = _parse_long(http_headers.get("content-length", ""))
        row["payload_digest"] = _parse_sha256_digest(
            headers.get("warc-payload-digest", "")
        )
    elif headers:
        digest = hashlib.sha256(payload).hexdigest()
        row |= {
            "payload_bytes": len(payload),
            "payload_digest": digest,
            "payload": payload,
        }
    return row


def _parse_long(value: str) -> int | None:
    is_integer = len(value) <= 20 and value.removeprefix("-").isdecimal()
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def _parse_sha256_digest(value: str) -> str | None:
    """Parse a digest header into hexadecimal SHA-256, or return None if that is not possible.

    Other WARC writers may use different algorithms, and base32 is as common as hexadecimal.
    """
    algorithm, _, digest = value.lower().partition(":")
    if algorithm != "sha256":
        return None
    if len(digest) == 64 and set(digest) <= set(hexdigits):
        return digest
    try:
        return base64.b32decode(digest.ljust(56, "="), casefold=True).hex()
    except ValueError:
        return None


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path, which is not percent-encoded, to a file system and path."""
    if urlsplit(path).scheme == "file":
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
