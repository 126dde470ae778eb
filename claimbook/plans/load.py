"""Load the warehouse from files and apply incremental updates."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimbook.analytics.quality import count_dataset_rows
from claimbook.analytics.registry_changes import (
    merge_updates,
    build_placeholder_providers,
)
from claimbook.analytics.statement_lines import to_expenses
from claimbook.functions.periods import FIRST_YEAR, LAST_YEAR, QUARTERS
from claimbook.functions.roles import ClaimRoles
from claimbook.model import PERIOD_COLUMNS
from claimbook.scratch import checkpoint
from claimbook.sinks.warehouse import Warehouse
from claimbook.sources.consolidated import Claims, conform_expenses, date_by_file_name
from claimbook.sources.registry import conform_providers, filter_usable_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts per table, and the tables that were not refreshed because they had no usable input file."""

    n_rows: dict[str, int]
    not_refreshed: list[str]


def load_warehouse(
    warehouse: Warehouse,
    claims: Claims,
    registry: DataFrame | None,
    period_from_file_name: bool = False,
    roles: ClaimRoles = ClaimRoles(),
) -> LoadReport:
    """Overwrite both tables from consolidated claim files and opened registry files."""
    not_refreshed, observations = [], {}

    def observe_row_count(table: str, df: DataFrame) -> DataFrame:
        observations[table] = Observation()
        return df.observe(observations[table], F.count("*").alias("n"))

    if registry is None or filter_usable_files(registry).isEmpty():
        not_refreshed.append("operadoras")
    else:
        warehouse.replace_providers(
            observe_row_count("operadoras", conform_providers(registry))
        )

    if not claims.have(key=roles.key, amount=roles.amount):
        not_refreshed.append("despesas")
    else:
        expenses = conform_expenses(claims, roles=roles)
        if period_from_file_name:
            expenses = date_by_file_name(expenses)
        # Rebalance to write a few large files per period. Each write task then generates ids in its own
        # range, so ids have gaps but stay unique across task retries.
        rebalanced = expenses.hint("rebalance", *PERIOD_COLUMNS)
        with_ids = rebalanced.withColumn("id", F.monotonically_increasing_id() + 1)
        warehouse.replace_expenses(
            observe_row_count("despesas", with_ids), rebalanced=True
        )

    if not_refreshed:
        warehouse.create_tables()
        log.warning(
            "no usable file for %s; the old rows stay", " and ".join(not_refreshed)
        )
    tables = {"operadoras": warehouse.providers(), "despesas": warehouse.expenses()}
    n_written = {
        table: observation.get["n"] for table, observation in observations.items()
    }
    n_rows = dict(count_dataset_rows(tables, n_written).collect())
    log.info(
        "the warehouse holds %(operadoras)d providers and %(despesas)d expense lines",
        n_rows,
    )
    return LoadReport(n_rows, not_refreshed)


def reload_quarter(
    warehouse: Warehouse, statement_lines: DataFrame, year: int, quarter: str
) -> None:
    """Overwrite one period's expenses with its claim lines; if it has none, the table is unchanged.

    New ids continue from the maximum id of the other periods, so reruns are idempotent.
    """
    if quarter not in QUARTERS or not FIRST_YEAR <= year <= LAST_YEAR:
        raise ValueError(f"not a valid period: {year} {quarter!r}")
    in_period = F.col("ano").eqNullSafe(year) & F.col("trimestre").eqNullSafe(quarter)
    (max_id,) = warehouse.expenses().filter(~in_period).agg(F.max("id")).first()
    warehouse.replace_expense_periods(
        to_expenses(statement_lines.filter(in_period), max_id or 0)
    )


def apply_registry_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge the updates into the provider table and return each row with its merge outcome."""
    merged = checkpoint(merge_updates(warehouse.providers(), updates))
    warehouse.replace_providers(merged)
    return merged


def insert_missing_providers(warehouse: Warehouse, expenses: DataFrame) -> DataFrame:
    """Insert a placeholder for each expense key with no matching provider, and return the inserted rows."""
    providers = warehouse.providers()
    placeholders = checkpoint(build_placeholder_providers(expenses, providers))
    if not placeholders.isEmpty():
        warehouse.replace_providers(providers.unionByName(placeholders))
    return placeholders
