"""Read and write WARC 1.1 archives of web pages, with payload deduplication.

Tasks write ``.warc.gz`` files with one gzip member per record, so any record can be read from its offset. Each task
attempt uses new file names, and only files listed in the manifest, a Parquet table committed by Spark, are valid.
An executor failure therefore leaves at worst an orphaned file.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimbook import filesystem
from claimbook.llm.documents import sanitize_text
from claimbook.llm.slabs import split_batches_by_size
from claimbook.operators.joins import join_skew_aware, filter_possible_matches
from claimbook.scratch import stage

MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Target URI for pages without a URL.
NO_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP, _COMPRESSION_LEVEL = 31, 4
_READ_BYTES, _BUFFER_BYTES = 1 << 13, 1 << 20


class Record(NamedTuple):
    """A parsed record: the offset and length of its gzip member, its WARC and HTTP headers, and its payload."""

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes

    def payload_digest(self) -> str:
        """Return the hex SHA-1 of the full payload. For response records, verify it against the payload."""
        expected_digest = base64.b32decode(
            self.headers["warc-payload-digest"].removeprefix("sha1:")
        )
        if (
            self.headers["warc-type"] == "response"
            and hashlib.sha1(self.payload).digest() != expected_digest
        ):
            raise ValueError(
                f"the payload of {self.headers['warc-record-id']} does not match its digest"
            )
        return expected_digest.hex()

    def page_id(self, header: str = "warc-page-id") -> int | None:
        """Return the page id from the given header, or None if the header is missing."""
        return int(self.headers[header]) if header in self.headers else None


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return the manifest.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest id becomes the response
    record and the rest become revisit records. Null ids sort lowest, ties are broken by URL and timestamp, and rows
    tied on all three produce identical records. Null html is written as empty, a null URL becomes ``about:blank``,
    and invalid URL characters are percent-encoded. Missing ``time_column`` timestamps default to the Unix epoch.
    Other columns are ignored. Empty input produces no archive files.
    """
    folder = filesystem.qualify_path(pages.sparkSession, folder)
    micros = F.unix_micros(time_column) if time_column else F.lit(0)
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.make_valid_utf8("url"), F.lit(NO_URL)).alias("url"),
        F.coalesce(micros, F.lit(0)).cast("long").alias("micros"),
    )
    records = pages.select(
        capture.alias("capture"), sanitize_text("html").cast("binary").alias("payload")
    )
    records = records.withColumn("digest", F.sha1("payload"))
    by_digest = records.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = (
        by_digest.agg(F.max("capture").alias("original"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_size(batches, "payload", _BUFFER_BYTES)
            for row in batch.to_pylist()
        )
        members = (
            zlib.compress(_serialize_record(**row), _COMPRESSION_LEVEL, _GZIP)
            for row in rows
        )
        for first_member in members:
            yield _write_file(
                f"{folder}/{uuid.uuid4().hex}.warc.gz",
                chain([first_member], members),
                file_bytes,
            )

    join_skew_aware(records, originals, ["digest"], "left").mapInArrow(
        write_partition, MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest listing a folder's archive files with their record and byte counts."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_pages(manifest: DataFrame) -> DataFrame:
    """Read every record's ``page_id``, ``url`` and ``html``, resolving revisits to their response's payload."""
    schema = pa.schema(
        {
            "page_id": pa.int64(),
            "url": pa.string(),
            "digest": pa.string(),
            "html": pa.string(),
        }
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, n_bytes = [], 0
        for record in chain.from_iterable(map(read_records, iter_file_names(batches))):
            html = (
                record.payload.decode()
                if record.headers["warc-type"] == "response"
                else None
            )
            values = (
                record.page_id(),
                record.headers["warc-target-uri"],
                record.payload_digest(),
                html,
            )
            pages.append(dict(zip(schema.names, values)))
            if (
                n_bytes := n_bytes + record.length + len(record.payload)
            ) > _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(pages, schema)
                pages, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, schema)

    records = stage(
        repartition_by_file(manifest).mapInArrow(
            read_partition, from_arrow_schema(schema)
        )
    )
    responses = records.where(F.col("html").isNotNull())
    revisits = records.where(F.col("html").isNull()).drop("html")
    candidate_responses = filter_possible_matches(responses, revisits, ["digest"])
    payloads = candidate_responses.select("digest", "html").dropDuplicates(["digest"])
    return responses.unionByName(join_skew_aware(revisits, payloads, ["digest"])).drop(
        "digest"
    )


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Select the ``file`` column and repartition it to one file per partition."""
    return manifest.select("file").repartitionByRange(max(manifest.count(), 1), "file")


def iter_file_names(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    """Iterate over the file names in a manifest partition."""
    return chain.from_iterable(batch["file"].to_pylist() for batch in batches)


def read_records(file: str, offset: int = 0) -> Iterator[Record]:
    """Stream an archive file's records starting at ``offset``. Raise on a corrupt or truncated record."""
    fs, path = filesystem.resolve_arrow_path(file)
    with fs.open_input_file(path) as raw:
        raw.seek(offset)
        stream, buffer = pa.BufferedInputStream(raw, _BUFFER_BYTES), b""
        while buffer := buffer or stream.read(_READ_BYTES):
            decompressor, parts, length = zlib.decompressobj(_GZIP), [], 0
            while not decompressor.eof:
                if not (buffer := buffer or stream.read(_READ_BYTES)):
                    raise ValueError(f"{file} ends inside the record at byte {offset}")
                parts.append(decompressor.decompress(buffer))
                length, buffer = (
                    length + len(buffer) - len(decompressor.unused_data),
                    decompressor.unused_data,
                )
            headers, body = _split_headers(b"".join(parts))
            yield Record(
                offset,
                length,
                headers,
                *_split_headers(body[: int(headers["content-length"])]),
            )
            offset += length


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _write_file(file: str, members: Iterator[bytes], file_bytes: int) -> pa.RecordBatch:
    """Write gzip members until the file reaches ``file_bytes``, and return its manifest row."""
    fs, path = filesystem.resolve_arrow_path(file)
    fs.create_dir(path.rpartition("/")[0])
    n_records = n_bytes = 0
    with fs.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for member in members:
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
            if n_bytes >= file_bytes:
                break
    return pa.record_batch(
        {"file": [file], "n_records": [n_records], "n_bytes": [n_bytes]}
    )


def _serialize_record(
    capture: dict, payload: bytes, digest: str, original: dict | None
) -> bytes:
    is_revisit = original is not None and original != capture
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    header_names = ["WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "WARC-Page-ID"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        **dict(zip(header_names, _capture_metadata(digest, **capture))),
    }
    if is_revisit:
        header_names = [
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "WARC-Refers-To-Page-ID",
        ]
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            **dict(zip(header_names, _capture_metadata(digest, **original))),
        }
    else:
        block += payload
    headers |= {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(
        [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (head.encode(), block)


def _capture_metadata(
    digest: str, page_id: int | None, url: str, micros: int
) -> tuple[str, str, str, int | None]:
    """Return a capture's record id, target URI, date and page id.

    The record id is deterministic, so a revisit can compute the id of the response it refers to.
    """
    target_uri = quote(url, safe="%/:?#[]@!$&'()*+,;=")
    date = (EPOCH + timedelta(microseconds=micros)).isoformat().replace("+00:00", "Z")
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {page_id} {digest}').urn}>",
        target_uri,
        date,
        page_id,
    )
