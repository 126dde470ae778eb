"""Extraction of ZIP archives stored in a binary column. Spark cannot decompress them, so this step runs in Python workers."""

import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimbook.functions.text import is_csv_name

# Members are emitted in parts of about this size, so their uncompressed size is not limited by memory.
PART_BYTES = 1 << 20
# Parts are buffered until their archive is validated. An archive that overflows this buffer is decompressed twice.
HELD_BYTES = 256 << 20

_PARTS = pa.schema(
    [
        ("file_path", pa.string()),
        ("is_sound", pa.bool_()),
        ("member_no", pa.int32()),
        ("member_path", pa.string()),
        ("n_bytes", pa.int64()),
        ("part_no", pa.int32()),
        ("header_bytes", pa.binary()),
        ("content", pa.binary()),
    ]
)
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_CSV_LINE = rb'(?:[^"\n]++|(?<![^;\n])"(?:[^"]++|"")*+"|(?<=[^;\n])")*+\n'
_WHOLE_LINES = re.compile(rb"(?:%b)*+" % _CSV_LINE)
_HEADER_LINE = re.compile(rb"(?:\r?\n)*+(%b)?" % _CSV_LINE)

# Pickle these helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unpack(
    archives: DataFrame, csv_only: bool = False, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Extract every archive that decompresses without errors.

    Each archive produces a status row with a null ``member_no`` and an ``is_sound`` validity flag. A valid
    archive also produces one row per part of each member. Concatenating ``content`` in ``part_no`` order
    restores a member's exact bytes. CSV members are split on record boundaries, so ``header_bytes``
    followed by ``content`` is a standalone CSV file.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_batches(
            row
            for batch in batches
            for path, content in zip(*batch.columns)
            for row in _archive_rows(
                path.as_py(), content.as_py(), csv_only, part_bytes
            )
        )

    return archives.select("file_path", "file_bytes").mapInArrow(
        unpack_batches, from_arrow_schema(_PARTS)
    )


def is_sound(content: Column) -> Column:
    """Return whether ``content`` is a ZIP archive whose members all decompress with valid checksums."""

    def validate_archives(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_is_valid_archive(item.as_py()) for item in contents], pa.bool_()
        )

    return F.arrow_udf(validate_archives, "boolean")(content)


def list_members(parts: DataFrame) -> DataFrame:
    """Reduce the output of :func:`unpack` to one row per member of a valid archive and one per corrupt archive."""
    return parts.where((F.col("part_no") == 0) | ~F.col("is_sound")).select(
        "file_path",
        "member_path",
        F.when(F.col("is_sound"), "ok").otherwise("damaged").alias("outcome"),
        "n_bytes",
        is_csv_name(F.col("member_path")).alias("is_csv"),
    )


def _is_valid_archive(content: bytes) -> bool:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for member in archive.infolist():
            with archive.open(member) as stream:
                while stream.read(PART_BYTES):
                    pass
    except _DAMAGE:
        return False
    return True


def _archive_rows(
    path: str, content: bytes, csv_only: bool, part_bytes: int
) -> Iterator[dict]:
    buffer, total_bytes = [], 0
    try:
        for part in _member_parts(content, csv_only, part_bytes):
            buffer.append(part)
            if (total_bytes := total_bytes + _size(part)) > HELD_BYTES:
                buffer.clear()
    except _DAMAGE:
        yield {"file_path": path, "is_sound": False}
        return
    status = {"file_path": path, "is_sound": True}
    yield status
    for part in (
        buffer
        if total_bytes <= HELD_BYTES
        else _member_parts(content, csv_only, part_bytes)
    ):
        yield status | part


def _member_parts(content: bytes, csv_only: bool, part_bytes: int) -> Iterator[dict]:
    """Yield the parts of the selected members. Skipped members are still read to verify their checksums."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    for member_no, member in enumerate(archive.infolist()):
        is_csv = member.filename.lower().endswith(".csv")
        member_metadata = {
            "member_no": member_no,
            "member_path": member.filename,
            "n_bytes": member.file_size,
        }
        header = b""
        with archive.open(member) as stream:
            for part_no, part in enumerate(_parts(stream, part_bytes, is_csv)):
                if not member.is_dir() and (is_csv or not csv_only):
                    yield member_metadata | {
                        "part_no": part_no,
                        "header_bytes": header,
                        "content": part,
                    }
                if is_csv and not header:
                    header = _HEADER_LINE.match(part)[1] or b""


def _parts(
    stream: IO[bytes], part_bytes: int, align_to_records: bool
) -> Iterator[bytes]:
    """Split a stream into one or more parts, optionally on CSV record boundaries."""
    buffer = stream.read(part_bytes)
    while chunk := stream.read(part_bytes):
        split_offset = (
            _WHOLE_LINES.match(buffer).end() if align_to_records else len(buffer)
        )
        is_only_blank_lines = align_to_records and not buffer[:split_offset].strip(
            b"\r\n"
        )
        if not is_only_blank_lines:
            yield buffer[:split_offset]
            buffer = buffer[split_offset:]
        buffer += chunk
    yield buffer


def _to_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _size(row)
        if buffered_bytes >= PART_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _PARTS)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _PARTS)


def _size(row: dict) -> int:
    return len(row.get("content", b"")) + sys.getsizeof(row)
