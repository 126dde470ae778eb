"""Consolidated claims: UTF-8 CSV with a ``;`` delimiter and decimal comma, whose columns are resolved by role."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.numbers import parse_plain_amount, parse_integer
from claimbook.functions.periods import parse_period_from_name
from claimbook.functions.roles import ClaimRoles, Role
from claimbook.model import (
    AMOUNT_COLUMN,
    DEFAULT_QUARTER,
    DEFAULT_YEAR,
    EXPENSE_DESCRIPTION,
    PROVIDER_KEY,
    SOURCE_FILE_HEADER,
)
from claimbook.operators.columns import column_named, with_columns_computed_once
from claimbook.sources.delimited import (
    UTF_8,
    get_field,
    open_files,
    parse_data_records,
    with_optional_roles,
    with_roles,
)

_SOURCE_FILE = Role.named(SOURCE_FILE_HEADER)


class Claims(Protocol):
    """Interface for reading consolidated claim files, regardless of how they are stored."""

    def have(self, **roles: Role) -> bool:
        """Return whether any file has a column for each of the given roles."""

    def texts(self, defaults: Mapping[str, str | None], **roles: Role) -> DataFrame:
        """Return each record's ``file_path``, ``landed_at`` and one string column per role.

        A file with no column for a role uses that role's default, or is skipped if there is no default.
        """


class ClaimFiles:
    """Claim files stored as DataFrame rows, each with its own header."""

    def __init__(self, files: DataFrame):
        self.opened = open_files(files, UTF_8)

    def have(self, **roles: Role) -> bool:
        return not with_roles(self.opened, **roles).isEmpty()

    def texts(self, defaults: Mapping[str, str | None], **roles: Role) -> DataFrame:
        required_roles = [name for name in roles if name not in defaults]
        resolved_df = with_optional_roles(self.opened, **roles).dropna(
            subset=required_roles
        )
        role_columns = [
            get_field(name, absent=defaults.get(name)).alias(name) for name in roles
        ]
        return parse_data_records(resolved_df).select(
            "file_path", "landed_at", *role_columns
        )


class ClaimExport:
    """Claim files with a common header, read as string columns by Spark's CSV reader, which prunes unused columns.

    ``file_path`` and ``landed_at`` come from the reader's file metadata, unless ``origin`` supplies these two columns.
    """

    def __init__(self, table: DataFrame, origin: Sequence[Column] = ()):
        self.table = table
        self._origin = origin or _source_metadata_columns(table)

    def have(self, **roles: Role) -> bool:
        return all(role.find(self.table.columns) is not None for role in roles.values())

    def texts(self, defaults: Mapping[str, str | None], **roles: Role) -> DataFrame:
        header_by_role = {
            name: role.find(self.table.columns) for name, role in roles.items()
        }
        role_columns = [
            (
                F.lit(defaults.get(name)).cast("string")
                if header is None
                else column_named(header)
            ).alias(name)
            for name, header in header_by_role.items()
        ]
        df = self.table.select(*self._origin, *role_columns)
        return (
            df
            if all(
                header_by_role[name] is not None or name in defaults for name in roles
            )
            else df.limit(0)
        )

    @contextmanager
    def read_once(self, roles: ClaimRoles = ClaimRoles()) -> Iterator[Claims]:
        """Yield the claims cached for reuse, so that only the first job parses the files.

        Only the role, source file and metadata columns are persisted, on executor disks and until the block exits.
        """
        matched_headers = {
            role.find(self.table.columns)
            for role in (*vars(roles).values(), _SOURCE_FILE)
        }
        selected_columns = [
            column_named(header)
            for header in self.table.columns
            if header in matched_headers
        ]
        cached_df = self.table.select(*selected_columns, *self._origin).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            yield ClaimExport(cached_df, [F.col("file_path"), F.col("landed_at")])
        finally:
            cached_df.unpersist()


def claim_keys(claims: Claims, roles: ClaimRoles = ClaimRoles()) -> DataFrame:
    """Return the distinct provider keys, including null, from the files that have a key column."""
    return (
        claims.texts({}, key=roles.key)
        .select(parse_integer(F.col("key")).alias(PROVIDER_KEY))
        .distinct()
    )


def summary_lines(claims: Claims, roles: ClaimRoles = ClaimRoles()) -> DataFrame:
    """Parse each record's provider key and amount for the expense summary."""
    parsed_columns = {
        PROVIDER_KEY: parse_integer(F.col("key")),
        AMOUNT_COLUMN: parse_plain_amount(F.col("amount")),
    }
    return with_columns_computed_once(
        claims.texts({}, key=roles.summary_key, amount=roles.amount), **parsed_columns
    ).select(PROVIDER_KEY, AMOUNT_COLUMN)


def conform_expenses(
    claims: Claims,
    default_year: int = DEFAULT_YEAR,
    default_quarter: str = DEFAULT_QUARTER,
    roles: ClaimRoles = ClaimRoles(),
) -> DataFrame:
    """Conform records from files with key and amount columns to the expense table schema, excluding ``id``.

    ``default_year`` and ``default_quarter`` apply only when a file lacks the column, not when a field is empty.
    """
    raw_df = claims.texts(
        {
            "year": str(default_year),
            "trimestre": default_quarter,
            "arquivo_origem": None,
        },
        key=roles.key,
        amount=roles.amount,
        year=roles.year,
        trimestre=roles.quarter,
        arquivo_origem=_SOURCE_FILE,
    )
    return raw_df.select(
        "file_path",
        parse_integer(F.col("key")).alias(PROVIDER_KEY),
        "trimestre",
        parse_integer(F.col("year"), "int").alias("ano"),
        parse_plain_amount(F.col("amount")).alias(AMOUNT_COLUMN),
        F.lit(EXPENSE_DESCRIPTION).alias("descricao"),
        "arquivo_origem",
        F.col("landed_at").alias("recebido_em"),
    )


def date_by_file_name(expenses: DataFrame) -> DataFrame:
    """Override each line's period with the one parsed from ``arquivo_origem``, if any; ``from_name`` flags those lines."""
    year, quarter = parse_period_from_name(F.col("arquivo_origem"))
    return expenses.withColumns(
        {
            "ano": F.coalesce(year, "ano"),
            "trimestre": F.coalesce(quarter, "trimestre"),
            "from_name": year.isNotNull(),
        }
    )


def _source_metadata_columns(table: DataFrame) -> list[Column]:
    metadata = table.metadataColumn("_metadata")
    return [
        metadata["file_path"].alias("file_path"),
        metadata["file_modification_time"].alias("landed_at"),
    ]
