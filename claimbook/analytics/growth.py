"""Quarterly expense growth and trends per provider."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.analytics.providers import join_distinct_attributes
from claimbook.analytics.totals import (
    filter_positive_lines,
    compute_provider_quarter_totals,
)
from claimbook.functions.aggregates import growth_percent, mean_of, total_of
from claimbook.functions.periods import period_columns
from claimbook.model import AMOUNT_COLUMN, DEFAULT_YEAR, PROVIDER_KEY
from claimbook.operators.ordering import top_k

_QUARTER_TOTAL_COLUMNS = ("despesa_t1", "despesa_t3")


def compare_quarter_totals(
    expenses: DataFrame,
    providers: DataFrame,
    year: int = DEFAULT_YEAR,
    start_quarter: str = "1T",
    end_quarter: str = "3T",
) -> DataFrame:
    """Compare two quarters' totals per provider key and name, for providers with lines in ``year``."""
    return _cast_totals_to_double(
        _pivot_quarter_totals(expenses, providers, year, start_quarter, end_quarter)
    )


def top_growth(
    expenses: DataFrame,
    providers: DataFrame,
    year: int = DEFAULT_YEAR,
    start_quarter: str = "1T",
    end_quarter: str = "3T",
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` providers by growth between two quarters, among those with a positive starting total."""
    growth = growth_percent(F.col("despesa_t3"), F.col("despesa_t1"))
    provider_growth = (
        _pivot_quarter_totals(
            expenses.filter(F.col("trimestre").isin(start_quarter, end_quarter)),
            providers,
            year,
            start_quarter,
            end_quarter,
        )
        .filter(F.col("despesa_t1") > 0)
        .withColumn("crescimento_percentual", growth)
    )
    return _cast_totals_to_double(
        top_k(
            provider_growth, "crescimento_percentual", [PROVIDER_KEY, "razao_social"], k
        )
    )


def compute_quarterly_provider_stats(expenses: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each provider's quarterly totals of positive lines."""
    return (
        compute_provider_quarter_totals(filter_positive_lines(expenses))
        .groupBy(PROVIDER_KEY)
        .agg(
            F.count("*").cast("int").alias("n_quarters"),
            total_of("total").alias("total"),
            mean_of(F.sum("total"), F.count("*")).alias("mean_per_quarter"),
            F.stddev_samp("total").alias("stddev_per_quarter"),
        )
    )


def compute_quarterly_growth(expenses: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter growth, year-over-year growth and the trailing-year total per provider quarter.

    The window frames range over calendar quarters, not rows, so an earlier quarter never replaces a missing one.
    """
    provider_window = Window.partitionBy(PROVIDER_KEY).orderBy("quarter")

    def sum_over_range(start_offset: int, end_offset: int) -> Column:
        return F.sum("total").over(
            provider_window.rangeBetween(start_offset, end_offset)
        )

    windowed_totals = compute_provider_quarter_totals(expenses).withColumns(
        {
            "last_quarter": sum_over_range(-1, -1),
            "last_year": sum_over_range(-4, -4),
            "trailing": sum_over_range(-3, 0),
        }
    )
    total = F.col("total")
    return windowed_totals.select(
        PROVIDER_KEY,
        *period_columns(F.col("quarter")),
        total.cast("double").alias("total"),
        growth_percent(total, F.col("last_quarter")).alias("growth_quarter"),
        growth_percent(total, F.col("last_year")).alias("growth_year"),
        F.col("trailing").cast("double").alias("trailing_total"),
    )


def fit_expense_trend(expenses: DataFrame, min_quarters: int = 3) -> DataFrame:
    """Fit a least-squares linear trend to each provider's quarterly totals of positive lines."""
    regression_stats = (
        compute_provider_quarter_totals(filter_positive_lines(expenses))
        .groupBy(PROVIDER_KEY)
        .agg(
            F.count("*").cast("int").alias("n_quarters"),
            (F.min("total") < F.max("total")).alias("varies"),
            F.regr_slope("total", "quarter").alias("fitted_slope"),
            F.regr_r2("total", "quarter").alias("fitted_r2"),
            mean_of(F.sum("total"), F.count("*")).alias("mean_total"),
            (F.max("quarter") - F.avg("quarter")).alias("last_from_middle"),
        )
    )
    slope = F.when(F.col("varies"), F.col("fitted_slope")).otherwise(0.0)
    return regression_stats.filter(F.col("n_quarters") >= min_quarters).select(
        PROVIDER_KEY,
        "n_quarters",
        slope.alias("slope"),
        (F.col("mean_total") + slope * F.col("last_from_middle")).alias("fitted_last"),
        F.when(F.col("varies"), F.col("fitted_r2")).alias("r2"),
    )


def _pivot_quarter_totals(
    expenses: DataFrame,
    providers: DataFrame,
    year: int,
    start_quarter: str,
    end_quarter: str,
) -> DataFrame:
    quarter_sums = [
        F.sum(
            F.when(F.col("trimestre") == quarter, F.col(AMOUNT_COLUMN)).otherwise(0)
        ).alias(name)
        for name, quarter in zip(_QUARTER_TOTAL_COLUMNS, (start_quarter, end_quarter))
    ]
    provider_totals = (
        expenses.filter(F.col("ano") == year).groupBy(PROVIDER_KEY).agg(*quarter_sums)
    )
    return join_distinct_attributes(
        provider_totals, providers, ["razao_social"]
    ).select(
        PROVIDER_KEY,
        "razao_social",
        *(
            (F.col(name) * F.col("copies")).alias(name)
            for name in _QUARTER_TOTAL_COLUMNS
        ),
    )


def _cast_totals_to_double(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {name: F.col(name).cast("double") for name in _QUARTER_TOTAL_COLUMNS}
    )
