"""Queries that read and inspect delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.analytics import deliveries
from claimbook.functions.aggregates import total_of
from claimbook.model import AMOUNT_COLUMN, PERIOD_COLUMNS, PROVIDER_COLUMNS
from claimbook.plans.ingest import union_statements, unpack_archives
from claimbook.scratch import new_scratch_path
from claimbook.sources import consolidated, registry, statements
from claimbook.sources.tables import load

_RECORD_COLUMNS = ("arquivo_origem", *statements.ROLE_COLUMNS, "defect")


def archive_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract every archive to storage and list its members, flagging any corruption."""
    return unpack_archives(
        load(spark, data_dir, "statement_archives"),
        output or new_scratch_path(spark, "members"),
    )


def archive_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the archive for each delivery and target quarter, or report why none is available."""
    return deliveries.select_archives(load(spark, data_dir, "statement_archives"))


def archived_statement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statement records in valid archives, including non-claims, with columns named by role."""
    statement_files = statements.open_statements(
        archives=load(spark, data_dir, "statement_archives")
    )
    return statements.statement_records(statement_files).select(
        "file_path", "member_path", *_RECORD_COLUMNS
    )


def loose_statement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records in standalone statement files, including non-claims, with columns named by role."""
    statement_files = statements.open_statements(
        files=load(spark, data_dir, "statement_files")
    )
    return statements.statement_records(statement_files).select(
        "file_path", *_RECORD_COLUMNS
    )


def statement_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each standalone file that are well-formed, padded, or dropped as too long."""
    return deliveries.audit_statement_files(load(spark, data_dir, "statement_files"))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dropped or padded records in all statements so they can be returned to their senders."""
    archives = load(spark, data_dir, "statement_archives")
    files = load(spark, data_dir, "statement_files")
    return deliveries.find_malformed_records(archives, files)


def statement_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's inferred column-to-role mapping so errors can be caught before loading."""
    return deliveries.describe_column_roles(load(spark, data_dir, "statement_files"))


def statement_union(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the standalone statements by column name into one raw table, and report column completeness."""
    return union_statements(
        load(spark, data_dir, "statement_files"),
        output or new_scratch_path(spark, "statements"),
    ).fill


def registry_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the copy selected for each registry volume, and which volumes yield no providers."""
    return deliveries.select_registry_files(load(spark, data_dir, "registry_files"))


def conform_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each volume's first readable registry copy to the provider table schema."""
    preferred_copies = registry.open_preferred_copies(
        load(spark, data_dir, "registry_files")
    )
    return registry.conform_providers(preferred_copies).select(
        "volume_id", "copy_kind", *PROVIDER_COLUMNS
    )


def conform_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the consolidated claims to the expense table schema."""
    return consolidated.conform_expenses(_claims(spark, data_dir)).drop("recebido_em")


def distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct provider keys in the consolidated claims, including null."""
    return consolidated.claim_keys(_claims(spark, data_dir))


def periods_from_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum claim lines per period, using the period in the source file name when present."""
    expenses = consolidated.date_by_file_name(
        consolidated.conform_expenses(_claims(spark, data_dir))
    )
    return expenses.groupBy(*PERIOD_COLUMNS, "from_name").agg(
        F.count("*").alias("n_lines"), total_of(AMOUNT_COLUMN).alias("total")
    )


def _claims(spark: SparkSession, data_dir: str) -> consolidated.ClaimFiles:
    return consolidated.ClaimFiles(load(spark, data_dir, "consolidated_files"))
