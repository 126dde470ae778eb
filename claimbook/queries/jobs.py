"""End-to-end jobs that build reports and tables from landed files."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.analytics.rankings import top_providers
from claimbook.plans import ingest
from claimbook.plans.full_run import Workspace
from claimbook.plans.load import load_warehouse
from claimbook.plans.placeholder_registry import write_placeholder_registry
from claimbook.plans.summary_report import write_summary_report
from claimbook.scratch import new_scratch_path
from claimbook.sinks.warehouse import Warehouse
from claimbook.sources.consolidated import ClaimFiles
from claimbook.sources.registry import open_preferred_copies
from claimbook.sources.tables import load

_CLAIM_COLUMNS = ("arquivo_origem", "registro", "descricao", "valor")


def ingest_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate and return the claim lines from all archives and standalone statement files."""
    archives = load(spark, data_dir, "statement_archives")
    files = load(spark, data_dir, "statement_files")
    claims = ingest.ingest_claims(
        archives, files, output or new_scratch_path(spark, "claims")
    ).claims
    return claims.select("file_path", *_CLAIM_COLUMNS)


def ingest_selected_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate and return the claim lines from one valid archive per delivery and target quarter."""
    archives = load(spark, data_dir, "statement_archives")
    claims = ingest.ingest_selected_archives(
        archives, output or new_scratch_path(spark, "claims")
    ).claims
    return claims.select(
        "file_path", claims.ano.cast("int"), "trimestre", *_CLAIM_COLUMNS
    )


def summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the expense summary of the consolidated claims, enriched from the first readable registry copies."""
    claims = ClaimFiles(load(spark, data_dir, "consolidated_files"))
    registry = open_preferred_copies(load(spark, data_dir, "registry_files"))
    return write_summary_report(
        claims, registry, output or new_scratch_path(spark, "summary")
    )


def placeholder_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a placeholder registry covering every provider in the consolidated claims."""
    claims = ClaimFiles(load(spark, data_dir, "consolidated_files"))
    return write_placeholder_registry(
        claims, output or new_scratch_path(spark, "placeholder_registry")
    )


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "claimbook_adhoc",
) -> DataFrame:
    """Create and load both warehouse tables from files, and return the top five providers by expenses."""
    warehouse = Warehouse(
        spark, output or new_scratch_path(spark, "warehouse"), database
    )
    registry = open_preferred_copies(load(spark, data_dir, "registry_files"))
    load_warehouse(
        warehouse, ClaimFiles(load(spark, data_dir, "consolidated_files")), registry
    )
    return top_providers(warehouse.expenses(), warehouse.providers())


def full_run_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run or resume all four pipeline stages, and compare the resulting tables and report per provider."""
    workspace = Workspace(spark, output or new_scratch_path(spark, "workspace"))
    workspace.run(
        load(spark, data_dir, "statement_archives"),
        load(spark, data_dir, "statement_files"),
    )
    return workspace.compare_outputs()
