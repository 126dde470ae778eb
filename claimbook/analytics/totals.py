"""Core aggregations over the expense table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.analytics.providers import with_attributes
from claimbook.functions.aggregates import mean_of, ratio, total_of
from claimbook.functions.display import format_amount, format_mean
from claimbook.functions.periods import (
    has_valid_period,
    month_index_at,
    period_columns,
    quarter_index,
)
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY, PERIOD_COLUMNS
from claimbook.operators.columns import not_null


def filter_positive_lines(expenses: DataFrame) -> DataFrame:
    """Return the lines with an amount greater than 0."""
    return expenses.filter(F.col(AMOUNT_COLUMN) > 0)


def compute_provider_totals(expenses: DataFrame) -> DataFrame:
    """Compute the exact ``total`` and non-null amount count ``n_amounts`` per provider key, including the null key."""
    return expenses.groupBy(PROVIDER_KEY).agg(
        F.sum(AMOUNT_COLUMN).alias("total"), F.count(AMOUNT_COLUMN).alias("n_amounts")
    )


def compute_provider_quarter_totals(
    expenses: DataFrame, keep_null_key: bool = False
) -> DataFrame:
    """Compute the exact ``total`` and ``n_lines`` per provider and ``quarter`` index, ignoring null amounts.

    Invalid periods are excluded, which bounds the rows per provider so they fit in one window partition.
    """
    valid_lines = expenses.filter(
        has_valid_period()
        & (
            not_null(AMOUNT_COLUMN)
            if keep_null_key
            else not_null(PROVIDER_KEY, AMOUNT_COLUMN)
        )
    )
    by_quarter = valid_lines.groupBy(PROVIDER_KEY, quarter_index().alias("quarter"))
    return by_quarter.agg(
        F.sum(AMOUNT_COLUMN).alias("total"), F.count("*").alias("n_lines")
    )


def compute_overall_totals(expenses: DataFrame) -> DataFrame:
    """Return a single row with the sum and mean of all amounts, regardless of sign or provider key."""
    return expenses.agg(
        total_of(AMOUNT_COLUMN).alias("total_geral"),
        mean_of(F.sum(AMOUNT_COLUMN), F.count(AMOUNT_COLUMN)).alias("media_despesa"),
    )


def compute_period_totals(expenses: DataFrame) -> DataFrame:
    """Compute the line count, distinct provider count and total per period, including invalid periods."""
    provider_totals = expenses.groupBy(*PERIOD_COLUMNS, PROVIDER_KEY).agg(
        F.count("*").alias("n_lines"), F.sum(AMOUNT_COLUMN).alias("total")
    )
    return provider_totals.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("n_lines").alias("n_lines"),
        F.count(PROVIDER_KEY).alias("n_providers"),
        total_of("total").alias("total"),
    )


def format_provider_totals(expenses: DataFrame) -> DataFrame:
    """Return the total and mean per provider key as strings in Brazilian number format."""
    return compute_provider_totals(expenses).select(
        PROVIDER_KEY,
        format_amount(F.col("total")).alias("total_text"),
        format_mean(F.col("total"), F.col("n_amounts")).alias("mean_text"),
    )


def compute_totals_by_arrival_month(expenses: DataFrame) -> DataFrame:
    """Compute each period's incremental and cumulative totals of positive amounts by arrival lag.

    The lag is the number of months from the period's last month to the line's arrival.
    """
    lag_months = month_index_at(F.col("recebido_em")) - (quarter_index() * 3 + 2)
    monthly_totals = (
        filter_positive_lines(expenses)
        .filter(has_valid_period())
        .groupBy(
            quarter_index().alias("quarter"),
            lag_months.cast("int").alias("months_after"),
        )
        .agg(F.count("*").alias("n_lines"), F.sum(AMOUNT_COLUMN).alias("amount"))
    )
    period_window = Window.partitionBy("quarter")
    running_total = F.sum("amount").over(period_window.orderBy("months_after"))
    return monthly_totals.select(
        *period_columns(F.col("quarter")),
        "months_after",
        "n_lines",
        F.col("amount").cast("double").alias("added"),
        running_total.cast("double").alias("known_total"),
        ratio(running_total, F.sum("amount").over(period_window)).alias("completeness"),
    )


def build_expense_cube(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Build a cube of totals by state, category and year; ``rolled_up`` is the ``grouping_id`` bitmask.

    A provider has one state and one category, so it can only be double-counted across years. Counting
    only its first year when years are rolled up gives exact distinct counts without a distinct aggregation.
    """
    yearly_totals = (
        expenses.filter(not_null(PROVIDER_KEY, AMOUNT_COLUMN))
        .groupBy(PROVIDER_KEY, "ano")
        .agg(F.count("*").alias("lines"), F.sum(AMOUNT_COLUMN).alias("amount"))
    )
    is_first_year = (
        F.row_number().over(Window.partitionBy(PROVIDER_KEY).orderBy("ano")) == 1
    )
    base_aggregates = (
        with_attributes(yearly_totals, providers, "uf", "modalidade")
        .withColumn("is_first_year", is_first_year)
        .groupBy("uf", "modalidade", "ano")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("amount").alias("amount"),
            F.count("*").alias("providers"),
            F.count_if("is_first_year").alias("new_providers"),
        )
    )
    n_providers = F.when(F.grouping("ano") == 1, F.sum("new_providers")).otherwise(
        F.sum("providers")
    )
    cube = base_aggregates.cube("uf", "modalidade", "ano").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("lines").alias("n_lines"),
        n_providers.alias("n_providers"),
        total_of("amount").alias("total"),
        mean_of(F.sum("amount"), n_providers).alias("mean_per_provider"),
    )
    return cube.select(
        "rolled_up",
        "uf",
        "modalidade",
        "ano",
        "n_lines",
        "n_providers",
        "total",
        "mean_per_provider",
    )
