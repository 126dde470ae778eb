"""Provider and state rankings by total expenses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.analytics.providers import join_distinct_attributes, with_attributes
from claimbook.analytics.totals import (
    filter_positive_lines,
    compute_provider_quarter_totals,
    compute_provider_totals,
)
from claimbook.functions.aggregates import mean_of, ratio, total_of
from claimbook.functions.periods import period_columns
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY
from claimbook.operators.columns import not_null
from claimbook.operators.ordering import rank_with_running_total, top_k, top_k_per_group
from claimbook.scratch import checkpoint


def state_distribution(
    expenses: DataFrame, providers: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` states by total. Despite its name, ``media_por_operadora`` is the mean per line."""
    return _get_top_states_from_totals(
        compute_provider_totals(expenses), providers, k
    ).select(
        "place",
        "uf",
        F.col("total").cast("double").alias("total_despesas"),
        mean_of(F.col("total"), F.col("n_amounts")).alias("media_por_operadora"),
    )


def get_top_states(expenses: DataFrame, providers: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` states and their totals for the dashboard chart."""
    return state_distribution(expenses, providers, k).select(
        "place", "uf", F.col("total_despesas").alias("total")
    )


def dashboard_document(
    expenses: DataFrame, providers: DataFrame, k: int = 5
) -> DataFrame:
    """Return a single row with the sum and mean of all amounts and the ranked array ``top_estados``."""
    provider_totals = checkpoint(compute_provider_totals(expenses))
    ranked_state = F.struct(
        "place",
        F.struct("uf", F.col("total").cast("double").alias("total")).alias("state"),
    )
    top_states = _get_top_states_from_totals(provider_totals, providers, k).agg(
        F.sort_array(F.collect_list(ranked_state))["state"]
    )
    overall_totals = provider_totals.agg(
        total_of("total").alias("total_geral"),
        mean_of(F.sum("total"), F.sum("n_amounts")).alias("media_despesa"),
    )
    return overall_totals.withColumn("top_estados", top_states.scalar())


def top_providers(expenses: DataFrame, providers: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` provider names by total.

    Providers that share a name are grouped together and reported with their alphabetically first state.
    """
    totals_by_name = (
        join_distinct_attributes(
            compute_provider_totals(expenses), providers, ["razao_social", "uf"]
        )
        .groupBy("razao_social")
        .agg(
            F.min("uf").alias("uf"),
            F.sum(F.col("total") * F.col("copies")).alias("total"),
        )
    )
    return top_k(totals_by_name, "total", ["razao_social"], k).withColumn(
        "total", F.col("total").cast("double")
    )


def rank_providers(expenses: DataFrame) -> DataFrame:
    """Rank providers by the sum of their positive amounts, with individual and cumulative shares of the grand total."""
    provider_totals = compute_provider_totals(
        filter_positive_lines(expenses).filter(not_null(PROVIDER_KEY))
    ).select(PROVIDER_KEY, "total")
    return rank_with_running_total(
        provider_totals, [F.desc("total"), PROVIDER_KEY], "total"
    ).select(
        PROVIDER_KEY,
        "place",
        F.col("total").cast("double").alias("total"),
        ratio(F.col("total"), F.col("grand_total")).alias("share"),
        ratio(F.col("running_total"), F.col("grand_total")).alias("cumulative_share"),
    )


def get_top_providers_by_state(
    expenses: DataFrame, providers: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` providers per state and year by the sum of positive amounts, with their market share."""
    yearly_totals = (
        filter_positive_lines(expenses)
        .filter(not_null(PROVIDER_KEY, "ano"))
        .groupBy(PROVIDER_KEY, "ano")
        .agg(F.sum(AMOUNT_COLUMN).alias("total"))
    )
    enriched = with_attributes(yearly_totals, providers, "uf", "razao_social")
    market_totals = enriched.groupBy("uf", "ano").agg(
        F.sum("total").alias("market_total")
    )
    top_ranked = top_k_per_group(
        enriched, ["uf", "ano"], [F.desc("total"), PROVIDER_KEY], k
    )
    return top_ranked.join(market_totals, ["uf", "ano"]).select(
        "uf",
        "ano",
        "place",
        PROVIDER_KEY,
        "razao_social",
        F.col("total").cast("double").alias("total"),
        ratio(F.col("total"), F.col("market_total")).alias("share"),
    )


def compute_market_concentration(
    expenses: DataFrame, providers: DataFrame
) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and the top five providers' market share per state and period."""
    market_keys = ["uf", "quarter"]
    enriched = with_attributes(
        compute_provider_quarter_totals(filter_positive_lines(expenses)),
        providers,
        "uf",
    )
    market_totals = enriched.groupBy(*market_keys).agg(
        F.count("*").alias("n_providers"),
        F.sum("total").alias("market_total"),
        F.sum(F.pow("total", 2)).alias("squared_totals"),
    )
    top5_totals = (
        top_k_per_group(enriched, market_keys, [F.desc("total")], 5)
        .groupBy(*market_keys)
        .agg(F.sum("total").alias("top5"))
    )
    return market_totals.join(top5_totals, market_keys).select(
        "uf",
        *period_columns(F.col("quarter")),
        "n_providers",
        F.col("market_total").cast("double").alias("total"),
        (F.col("squared_totals") / F.pow("market_total", 2)).alias("hhi"),
        ratio(F.col("top5"), F.col("market_total")).alias("top5_share"),
    )


def _get_top_states_from_totals(
    provider_totals: DataFrame, providers: DataFrame, k: int
) -> DataFrame:
    multiplicity = F.col("copies")
    state_totals = (
        join_distinct_attributes(provider_totals, providers, ["uf"])
        .groupBy("uf")
        .agg(
            F.sum(F.col("total") * multiplicity).alias("total"),
            F.sum(F.col("n_amounts") * multiplicity).alias("n_amounts"),
        )
    )
    return top_k(state_totals, "total", ["uf"], k)
