"""Comparisons of expense lines and providers against the market average."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.analytics.providers import join_distinct_attributes, get_min_attributes
from claimbook.analytics.totals import compute_provider_quarter_totals
from claimbook.functions.aggregates import floor_quotient, mean_of
from claimbook.functions.periods import period_columns
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY, MONEY_TYPE
from claimbook.operators.joins import join_skew_aware


def market_average(expenses: DataFrame) -> DataFrame:
    """Compute the mean line amount per raw quarter label, across all years."""
    return _compute_quarter_means(expenses).drop("threshold")


def flag_above_average(expenses: DataFrame) -> DataFrame:
    """Add the quarter mean and ``acima_media`` (1 if strictly above it, else 0), dropping lines with no quarter label."""
    lines_with_mean = join_skew_aware(
        expenses, _compute_quarter_means(expenses).drop("n_amounts"), ["trimestre"]
    )
    is_above = F.when(F.col(AMOUNT_COLUMN) > F.col("threshold"), 1).otherwise(0)
    return lines_with_mean.select(
        *expenses.columns, "media_mercado", is_above.alias("acima_media")
    )


def repeatedly_above_average(
    expenses: DataFrame, providers: DataFrame, minimum: int = 2
) -> DataFrame:
    """Find providers with at least ``minimum`` lines above the mean. This counts lines, not quarters."""
    flagged_lines = flag_above_average(
        expenses.select(PROVIDER_KEY, "trimestre", AMOUNT_COLUMN)
    )
    above_average_counts = (
        flagged_lines.filter(F.col("acima_media") == 1).groupBy(PROVIDER_KEY).count()
    )
    provider_counts = join_distinct_attributes(
        above_average_counts, providers, ["razao_social"]
    ).select(
        PROVIDER_KEY,
        "razao_social",
        (F.col("count") * F.col("copies")).alias("qtd_trimestres_acima"),
    )
    return provider_counts.filter(F.col("qtd_trimestres_acima") >= minimum)


def find_providers_above_market(
    expenses: DataFrame, providers: DataFrame, minimum: int = 2
) -> DataFrame:
    """Find registered providers whose total exceeds the mean provider total in at least ``minimum`` quarters of a year."""
    totals = compute_provider_quarter_totals(expenses)
    thresholds = totals.groupBy("quarter").agg(
        _mean_rounded_down("total").alias("threshold")
    )
    year, _ = period_columns(F.col("quarter"))
    return (
        totals.join(
            F.broadcast(thresholds), "quarter"
        )  # At most one row per valid period.
        .groupBy(PROVIDER_KEY, year)
        .agg(
            F.count("*").cast("int").alias("n_quarters"),
            F.count_if(F.col("total") > F.col("threshold"))
            .cast("int")
            .alias("n_above"),
        )
        .filter(F.col("n_above") >= minimum)
        .join(get_min_attributes(providers, "razao_social"), PROVIDER_KEY)
        .select(PROVIDER_KEY, "ano", "razao_social", "n_quarters", "n_above")
    )


def _compute_quarter_means(expenses: DataFrame) -> DataFrame:
    return expenses.groupBy("trimestre").agg(
        F.count(AMOUNT_COLUMN).alias("n_amounts"),
        mean_of(F.sum(AMOUNT_COLUMN), F.count(AMOUNT_COLUMN)).alias("media_mercado"),
        _mean_rounded_down(AMOUNT_COLUMN).cast(MONEY_TYPE).alias("threshold"),
    )


def _mean_rounded_down(amount_column: str) -> Column:
    """Return the mean floored to the cent. A whole-cent amount exceeds it if and only if it exceeds the exact mean."""
    return F.when(
        F.count(amount_column) > 0,
        floor_quotient(F.sum(amount_column) * 100, F.count(amount_column)) / 100,
    )
