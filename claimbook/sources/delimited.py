"""Parse CSV files stored as DataFrame rows, each with its own header.

Spark's CSV reader applies one schema to all files and cannot distinguish a missing field from an
empty one. This module parses the text with built-in string functions instead, so any number of
schemas can be read in a single scan that runs entirely in the JVM:

1. :func:`open_files` decodes each file and extracts its header;
2. :func:`with_roles` resolves the positions of the required columns, once per file;
3. :func:`parse_data_records` returns one row per record, shuffling only to avoid skew or idle cores;
4. :func:`get_field` looks up a value by position.

Records end in LF or CRLF, and blank lines are skipped. A field that starts with a double quote
extends to the closing quote and may contain separators and line breaks; ``""`` is an escaped quote.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.roles import Role
from claimbook.functions.text import replace_literal
from claimbook.operators.columns import with_columns_computed_once
from claimbook.operators.partitions import (
    SMALLEST_SPLIT_BYTES,
    estimate_input_splits,
    repartition_across_cores,
)

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"
CONTENT_COLUMNS = ("text", "n_bytes", "separator", "header")

# Files above this size are split into blocks at record boundaries, so they can be parsed in parallel.
BLOCK_BYTES = 64 << 10
# One task parses LARGE_FILE_BYTES in about a second. A file above MAX_FILE_BYTES does not fit in a row.
LARGE_FILE_BYTES = 16 << 20
MAX_FILE_BYTES = 2 << 30

# Patterns are written for ';', which is replaced for other separators. The possessive quantifiers
# (``*+``, ``++``) keep Java's regex engine from recursing, so fields can be of any length.
_QUOTED = r'"(?:[^"]+|"")*+"'
_QUOTED_AT_FIELD_START = rf"(?<![^;\n]){_QUOTED}"
_FIELD = rf"((?:{_QUOTED})?+[^;]*);"
# A record consists of unquoted text, quoted fields, stray quotes, and carriage returns not followed by LF.
_RECORD = rf'(?:[^"\r\n]+|{_QUOTED_AT_FIELD_START}|"|\r(?!\n))++'
_LINE_ENDS = r"(?:\r?\n)*+"
_CHUNK_LENGTH = 128
_CHUNK = rf'[^"]{{1,{_CHUNK_LENGTH}}}+|{_QUOTED_AT_FIELD_START}|"'


def with_size(files: DataFrame) -> DataFrame:
    """Add the file size as ``n_bytes``, unless the file listing already provided it without a read."""
    return (
        files
        if "n_bytes" in files.columns
        else files.withColumn("n_bytes", F.zeroifnull(F.length("file_bytes")))
    )


def open_files(
    files: DataFrame,
    encoding: str,
    comma_fallback: bool = False,
    tidy_name: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Decode ``file_bytes``, replacing it with ``text``, ``n_bytes``, ``separator`` and ``header``.

    ``header`` is an array of column names, or null for an empty file. The separator is ``;``.
    With ``comma_fallback``, ``,`` is used for files where ``;`` would yield a single column.
    """
    text = _decode(F.col("file_bytes"), encoding)
    separator = F.lit(";")
    if comma_fallback:
        separator = F.when(
            text.rlike(rf"\A{_LINE_ENDS}(?:{_QUOTED})?+[^;\n]*+;"), separator
        ).otherwise(",")

    def parse_header(record: Column) -> Column:
        return (
            F.transform(_split_fields(record), tidy_name)
            if tidy_name
            else _split_fields(record)
        )

    # Exploding a single-element array stops the optimizer from inlining the regex into every use of the header.
    header = F.explode(
        F.transform(
            F.array(F.regexp_substr("text", _pattern_for_separator(_RECORD))),
            parse_header,
        )
    )
    decoded_df = with_size(files).withColumns({"text": text, "separator": separator})
    return decoded_df.withColumn("header", header).drop("file_bytes")


def with_roles(decoded_df: DataFrame, **roles: Role) -> DataFrame:
    """Add each role's column position, named after its keyword, and drop files that are missing any role."""
    return with_optional_roles(decoded_df, **roles).dropna(subset=list(roles))


def with_optional_roles(decoded_df: DataFrame, **roles: Role) -> DataFrame:
    """Add each role's column position, named after its keyword, or null if the file has no such column."""
    return decoded_df.withColumns(
        {name: role.position(F.col("header")) for name, role in roles.items()}
    )


def parse_data_records(decoded_df: DataFrame) -> DataFrame:
    """Return one row per data record, replacing the text and header with ``fields``.

    Records with more fields than the header are dropped. Records with fewer are kept, and
    :func:`get_field` returns null for their missing fields.
    """
    return parse_all_records(decoded_df).filter(is_data_record())


def is_data_record() -> Column:
    """Return whether a :func:`parse_all_records` row is a non-header record with no extra fields."""
    return F.expr("NOT is_header AND size(fields) <= n_columns")


def parse_all_records(
    decoded_df: DataFrame, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Return every ``record`` with its ``fields``, an ``is_header`` flag and its file's ``n_columns``.

    An empty file yields one row with nulls in these columns, so every file appears in the output.
    Passing the size of the largest file as ``max_file_bytes`` can avoid an extra scan for oversized files.
    """
    return with_columns_computed_once(
        extract_raw_records(decoded_df, max_file_bytes),
        fields=_split_fields(F.col("record")),
    ).drop("separator")


def extract_raw_records(
    decoded_df: DataFrame, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Return the same records as :func:`parse_all_records`, without splitting them into fields."""
    records = F.regexp_extract_all("block", _pattern_for_separator(_RECORD), 0)
    return (
        _balanced_blocks(decoded_df, max_file_bytes)
        .select("*", F.posexplode_outer(records).alias("record_no", "record"))
        .withColumn("is_header", F.expr("block_no + record_no = 0"))
        .drop("block", "block_no", "record_no")
    )


def get_field(position: Column | str, absent: str | None = None) -> Column:
    """Return the field at a 1-based position, or null if it is empty or missing.

    A null position means the file has no such column, in which case ``absent`` is returned.
    """
    value = F.nullif(F.try_element_at("fields", position), F.lit(""))
    return value if absent is None else F.nvl2(position, value, F.lit(absent))


def _balanced_blocks(decoded_df: DataFrame, max_file_bytes: int) -> DataFrame:
    """Split files into blocks, repartitioning only if the scan leaves cores idle or a large file would cause skew."""
    partition_keys = [
        *(name for name in decoded_df.columns if name not in CONTENT_COLUMNS),
        "block_no",
    ]
    if decoded_df.isStreaming:
        return _split_into_blocks(decoded_df)
    splits_per_core = (
        estimate_input_splits(decoded_df)
        // decoded_df.sparkSession.sparkContext.defaultParallelism
    )
    if not splits_per_core:
        return repartition_across_cores(_split_into_blocks(decoded_df), *partition_keys)
    threshold_bytes = max(LARGE_FILE_BYTES, splits_per_core * SMALLEST_SPLIT_BYTES)
    if threshold_bytes >= max_file_bytes:
        return _split_into_blocks(decoded_df)
    is_large = F.col("n_bytes") > threshold_bytes
    return _split_into_blocks(decoded_df.filter(~is_large)).unionByName(
        repartition_across_cores(
            _split_into_blocks(decoded_df.filter(is_large)), *partition_keys
        )
    )


def _split_into_blocks(decoded_df: DataFrame) -> DataFrame:
    # A block is a bounded number of chunks, none ending inside quotes, extended to the end of the current record.
    chunks_pattern = rf"(?:{_CHUNK}){{0,{max(BLOCK_BYTES // _CHUNK_LENGTH, 1)}}}+"
    block_pattern = _pattern_for_separator(
        rf"(?!\z){_LINE_ENDS}{chunks_pattern}(?:{_RECORD})?+{_LINE_ENDS}"
    )
    blocks = F.when(
        F.col("n_bytes") > BLOCK_BYTES, F.regexp_extract_all("text", block_pattern, 0)
    )
    return decoded_df.select(
        "*",
        F.array_size("header").alias("n_columns"),
        F.posexplode_outer(blocks.otherwise(F.array("text"))).alias(
            "block_no", "block"
        ),
    ).drop("text", "n_bytes", "header")


def _decode(content: Column, encoding: str) -> Column:
    if encoding.upper() == UTF_8:
        return F.ltrim(
            F.make_valid_utf8(content.cast("string")), F.lit("\N{BYTE ORDER MARK}")
        )
    return F.decode(content, encoding)


def _pattern_for_separator(semicolon_pattern: str) -> Column:
    return F.when(F.expr("separator = ';'"), semicolon_pattern).otherwise(
        semicolon_pattern.replace(";", ",")
    )


def _split_fields(record: Column) -> Column:
    """Split a record into fields. Most records contain no quotes and take the fast path."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, "separator"), _pattern_for_separator(_FIELD), 1
    )
    plain_fields = F.split(record, F.col("separator"))
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(raw: Column) -> Column:
    unquoted = F.substring(raw, 2, F.length(raw) - 2)
    return F.when(raw.like('"%"'), replace_literal(unquoted, '""', '"')).otherwise(raw)
