"""Build and write the expense summary from consolidated claims and the registry."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimbook.analytics.summary import (
    summarize_expenses,
    summary_sort_order,
    get_top_summary_rows,
    build_fallback_summary,
)
from claimbook.errors import MissingInputError
from claimbook.functions.roles import ClaimRoles
from claimbook.model import PROVIDER_KEY, NO_REGISTRY_NAME, UNUSABLE_REGISTRY_NAME
from claimbook.scratch import checkpoint, stage
from claimbook.sinks.locale_csv import write_locale_csv
from claimbook.sources.consolidated import Claims, summary_lines
from claimbook.sources.registry import conform_providers, filter_usable_files

log = logging.getLogger(__name__)


def write_summary_report(
    claims: Claims,
    registry: DataFrame | None,
    output: str,
    roles: ClaimRoles = ClaimRoles(),
) -> DataFrame:
    """Write the summary as CSV to ``output``, sorted by total descending, and return it.

    ``registry`` holds opened registry files. If there are none, or none is usable, the summary is still
    written, with a fallback provider name that indicates the reason.
    """
    if not claims.have(key=roles.summary_key, amount=roles.amount):
        raise MissingInputError("no claims file has both a key and an amount column")
    summary = checkpoint(_summarize(summary_lines(claims, roles), registry))
    folder = write_locale_csv(summary.orderBy(*summary_sort_order()), output)
    log.info("wrote the expense summary to %s", folder)
    for row in get_top_summary_rows(summary).collect():
        log.info(
            "%d. %s (%s): %.2f", row.place, row.Razao_Social, row.UF, row.Total_Despesas
        )
    return summary


def _summarize(lines: DataFrame, registry: DataFrame | None) -> DataFrame:
    if registry is None:
        return build_fallback_summary(lines, NO_REGISTRY_NAME)
    provider_lookup = conform_providers(registry).select(
        PROVIDER_KEY, "razao_social", "uf"
    )
    observation = Observation()
    providers = stage(provider_lookup.observe(observation, F.count("*").alias("n")))
    if not observation.get["n"] and filter_usable_files(registry).isEmpty():
        return build_fallback_summary(
            lines, NO_REGISTRY_NAME if registry.isEmpty() else UNUSABLE_REGISTRY_NAME
        )
    return summarize_expenses(lines, providers)
