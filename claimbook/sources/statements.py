"""Read raw accounting statements: ``;``-delimited Latin-1 CSV files, standalone or inside archives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.numbers import parse_statement_amount
from claimbook.functions.roles import StatementRoles
from claimbook.functions.text import (
    CLAIM_KEYWORDS,
    base_name,
    is_csv_name,
    contains_any,
    normalize_name,
)
from claimbook.model import DEFAULT_QUARTER, DEFAULT_YEAR, SOURCE_FILE_HEADER
from claimbook.operators.columns import union_by_name
from claimbook.sources.archives import unpack
from claimbook.sources.delimited import (
    LATIN_1,
    MAX_FILE_BYTES,
    parse_all_records,
    get_field,
    is_data_record,
    open_files,
    with_optional_roles,
    with_size,
)

# Reasons for skipping a file or an archive.
DAMAGED_ARCHIVE = "damaged_archive"
EMPTY = "empty"
REPEATED_HEADER = "repeated_header"
NO_DESCRIPTION = "no_description"

ROLE_COLUMNS = ("registro", "descricao", "valor", "ano", "trimestre")


def open_statements(
    archives: DataFrame | None = None,
    files: DataFrame | None = None,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Decode the ``*.csv`` files inside ``archives`` and among the standalone ``files``.

    Each row has ``file_path``, ``member_path``, the base name ``arquivo_origem``, the text, the trimmed and
    upper-cased ``header``, and a ``defect`` that is null if the file is readable. Large archive members are split
    across rows, indexed by ``part_no``. Each archive also gets a status row, which has no text.
    """
    sources = []
    if archives is not None:
        parts = unpack(archives, csv_only=True).withColumn(
            "file_bytes", F.concat("header_bytes", "content")
        )
        sources.append(
            with_size(
                parts.select(
                    "file_path", "member_path", "part_no", "is_sound", "file_bytes"
                )
            )
        )
    if files is not None:
        default_columns = {
            "member_path": F.lit(None).cast("string"),
            "part_no": F.lit(0),
            "is_sound": F.lit(True),
        }
        csv_files = with_size(files).filter(is_csv_name(F.col("file_path")))
        sources.append(
            csv_files.select("file_path", "file_bytes", "n_bytes").withColumns(
                default_columns
            )
        )
    defect = (
        F.when(~F.col("is_sound"), DAMAGED_ARCHIVE)
        .when(F.isnull("header"), F.when(F.isnotnull("part_no"), EMPTY))
        .when(F.size(F.array_distinct("header")) < F.size("header"), REPEATED_HEADER)
    )
    decoded_df = open_files(union_by_name(sources), encoding, tidy_name=normalize_name)
    return decoded_df.withColumns(
        {
            "arquivo_origem": base_name(F.coalesce("member_path", "file_path")),
            "defect": defect,
        }
    )


def require_description(
    statements: DataFrame, roles: StatementRoles = StatementRoles()
) -> DataFrame:
    """Set ``defect`` for statements with no description column, preserving any existing defect."""
    lacks_description = (
        F.col("header").isNotNull()
        & roles.description.position(F.col("header")).isNull()
    )
    return statements.withColumn(
        "defect", F.coalesce("defect", F.when(lacks_description, NO_DESCRIPTION))
    )


def usable(statements: DataFrame) -> DataFrame:
    """Return the statements that have a header and no defect."""
    return statements.filter(F.col("header").isNotNull() & F.col("defect").isNull())


def skipped(statements: DataFrame) -> DataFrame:
    """Return one row per archive or file that has a defect."""
    is_first_part = F.coalesce("part_no", F.lit(0)) == 0
    return statements.filter(F.col("defect").isNotNull() & is_first_part).select(
        "file_path", "member_path", "defect"
    )


def is_archive_status() -> Column:
    """Return whether a row is an archive status row, whose ``is_sound`` reports the archive's integrity."""
    return F.col("part_no").isNull()


def count_files_by_column(statements: DataFrame) -> DataFrame:
    """Count the usable files that contain each ``column_name`` of the merged schema."""
    column_name = F.explode(
        F.array_union("header", F.array(F.lit(SOURCE_FILE_HEADER)))
    ).alias("column_name")
    columns_df = usable(statements).filter(F.col("part_no") == 0).select(column_name)
    return columns_df.groupBy("column_name").agg(F.count("*").alias("n_files"))


def statement_records(
    statements: DataFrame,
    roles: StatementRoles = StatementRoles(),
    with_receipts: bool = False,
    largest_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Return one row per record, with its ``fields`` and file metadata. Files with a defect are not filtered out.

    ``registro``, ``descricao``, ``valor``, ``ano`` and ``trimestre`` hold the raw strings for those
    roles; files without period columns get the default period. ``with_receipts`` also keeps archive status rows.
    """
    resolved_df = with_optional_roles(
        statements,
        key_at=roles.key,
        description_at=roles.description,
        amount_at=roles.amount,
        year_at=roles.year,
        quarter_at=roles.quarter,
    )
    raw_values = (
        get_field("key_at"),
        get_field("description_at"),
        get_field("amount_at"),
        get_field("year_at", absent=str(DEFAULT_YEAR)),
        get_field("quarter_at", absent=DEFAULT_QUARTER),
    )
    row_filter = (
        is_data_record() | is_archive_status() if with_receipts else is_data_record()
    )
    return (
        parse_all_records(resolved_df, largest_bytes)
        .filter(row_filter)
        .withColumns(dict(zip(ROLE_COLUMNS, raw_values)))
    )


def filter_claims(
    lines: DataFrame, keywords: Sequence[str] = CLAIM_KEYWORDS
) -> DataFrame:
    """Keep the :func:`statement_records` with a claim keyword in the description, and parse ``valor`` as an amount.

    Archive status rows are also kept.
    """
    claims = lines.filter(
        is_archive_status() | contains_any(F.col("descricao"), keywords)
    )
    return claims.withColumn("valor", parse_statement_amount(F.col("valor")))
