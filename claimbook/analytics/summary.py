"""Expense summary: total, mean and standard deviation of positive amounts per provider name and state.

Expenses are left-joined to providers with null-safe key equality, so a line counts once per matching
provider row, or once if unmatched. Despite its name, ``Media_Trimestral`` is the mean per line.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.analytics.providers import fill_unknown, join_distinct_attributes
from claimbook.analytics.totals import filter_positive_lines
from claimbook.functions.aggregates import (
    MOMENT_COLUMNS,
    mean_of,
    merged_moments,
    moments,
    sample_stddev,
)
from claimbook.functions.roles import RegistryRoles
from claimbook.model import (
    AMOUNT_COLUMN,
    PROVIDER_KEY,
    NO_REGISTRY_NAME,
    UNKNOWN_STATE,
    UNUSABLE_REGISTRY_NAME,
)
from claimbook.operators.columns import select_by_role
from claimbook.operators.joins import join_skew_aware
from claimbook.operators.ordering import top_k

log = logging.getLogger(__name__)

SUMMARY_KEY = ("Razao_Social", "UF")
SUMMARY_SCHEMA = "Razao_Social string, UF string, Total_Despesas double, Media_Trimestral double, Desvio_Padrao double"


def summarize_expenses(expenses: DataFrame, providers: DataFrame | None) -> DataFrame:
    """Summarize expenses. Without a usable provider table, log a warning and return the fallback summary."""
    if providers is None:
        return build_fallback_summary(expenses, NO_REGISTRY_NAME)
    provider_labels = _select_provider_labels(providers)
    if provider_labels is None:
        return build_fallback_summary(expenses, UNUSABLE_REGISTRY_NAME)
    return compute_summary_moments(expenses, provider_labels).select(
        *SUMMARY_KEY, *summary_metric_columns()
    )


def build_fallback_summary(expenses: DataFrame, reason: str) -> DataFrame:
    """Aggregate all positive lines into a single summary row, using ``reason`` as the provider name."""
    log.warning("no usable provider registry; all expenses are reported as %r", reason)
    overall_moments = (
        filter_positive_lines(expenses)
        .agg(*moments(AMOUNT_COLUMN))
        .filter(F.col("n_lines") > 0)
    )
    return overall_moments.select(
        F.lit(reason).alias("Razao_Social"),
        F.lit(UNKNOWN_STATE).alias("UF"),
        *summary_metric_columns()
    )


def compute_summary_moments(
    expenses: DataFrame, providers: DataFrame, *max_columns: str
) -> DataFrame:
    """Compute mergeable moments per provider name and state, plus the maximum of each column in ``max_columns``."""
    max_exprs = [F.max(name).alias(name) for name in max_columns]
    provider_moments = (
        filter_positive_lines(expenses)
        .groupBy(PROVIDER_KEY)
        .agg(*moments(AMOUNT_COLUMN), *max_exprs)
    )
    enriched = join_distinct_attributes(
        provider_moments, providers, ["razao_social", "uf"], as_summary=True
    )
    return (
        fill_unknown(enriched, "razao_social", "uf")
        .withColumns({name: F.col(name) * F.col("copies") for name in MOMENT_COLUMNS})
        .groupBy(F.col("razao_social").alias("Razao_Social"), F.col("uf").alias("UF"))
        .agg(*merged_moments(), *max_exprs)
    )


def summary_metric_columns() -> list[Column]:
    """Return expressions that derive the total, mean and standard deviation from the moment columns."""
    return [
        F.col("total").cast("double").alias("Total_Despesas"),
        mean_of(F.col("total"), F.col("n_lines")).alias("Media_Trimestral"),
        sample_stddev().alias("Desvio_Padrao"),
    ]


def summary_sort_order() -> list[Column | str]:
    """Return the summary's sort order: total descending, then name and state."""
    return [F.desc("Total_Despesas"), *SUMMARY_KEY]


def get_top_summary_rows(summary: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` summary rows by total."""
    return top_k(summary, "Total_Despesas", SUMMARY_KEY, k)


def enrich_expenses(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Left-join positive lines to providers as the summary does, adding the name, state and a ``matched`` flag."""
    provider_labels = providers.select(
        PROVIDER_KEY, "razao_social", "uf", F.lit(True).alias("matched")
    )
    joined = join_skew_aware(
        filter_positive_lines(expenses),
        provider_labels,
        [PROVIDER_KEY],
        "left",
        null_safe=True,
    )
    return fill_unknown(joined, "razao_social", "uf").fillna({"matched": False})


def _select_provider_labels(
    providers: DataFrame, roles: RegistryRoles = RegistryRoles()
) -> DataFrame | None:
    """Select the key, name and state columns by role, or return None if the key or name column is missing."""
    if (
        roles.key.find(providers.columns) is None
        or roles.name.find(providers.columns) is None
    ):
        return None
    if roles.state.find(providers.columns) is None:
        providers = providers.withColumn("uf", F.lit(UNKNOWN_STATE))
    return select_by_role(
        providers, registro_ans=roles.key, razao_social=roles.name, uf=roles.state
    )
