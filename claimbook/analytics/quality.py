"""Data quality checks for the stored tables. They report issues without rejecting any rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.analytics.totals import filter_positive_lines
from claimbook.functions.aggregates import ratio, total_or_zero
from claimbook.functions.periods import has_valid_period, period_columns, quarter_index
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY, PERIOD_COLUMNS
from claimbook.operators.columns import not_null, union_by_name
from claimbook.operators.joins import aggregate_high_cardinality, join_null_safe
from claimbook.operators.median import filter_above_median_multiple


def count_dataset_rows(
    datasets: Mapping[str, DataFrame], known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return the row count ``n`` of each named ``dataset``. Datasets in ``known_counts`` are not scanned."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        if known_counts and name in known_counts:
            return df.sparkSession.sql(
                "SELECT ? AS dataset, CAST(? AS bigint) AS n",
                [name, known_counts[name]],
            )
        return df.agg(F.lit(name).alias("dataset"), F.count("*").alias("n"))

    return union_by_name(count_rows(name, df) for name, df in datasets.items())


def audit_keys(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Report duplicate or null provider keys and orphaned expense keys, each with its row count."""
    provider_counts = providers.groupBy(PROVIDER_KEY).agg(F.count("*").alias("n_rows"))
    line_counts = (
        expenses.filter(not_null(PROVIDER_KEY))
        .groupBy(PROVIDER_KEY)
        .agg(F.count("*").alias("n_lines"))
    )
    violation = (
        F.when(F.col("n_rows").isNull(), "orphan_expense")
        .when(F.col(PROVIDER_KEY).isNull(), "null_provider_key")
        .when(F.col("n_rows") > 1, "duplicate_provider")
    )
    audited_keys = provider_counts.join(line_counts, PROVIDER_KEY, "full").select(
        violation.alias("violation"),
        PROVIDER_KEY,
        F.coalesce("n_rows", "n_lines").alias("n"),
    )
    return audited_keys.filter(not_null("violation"))


def find_duplicate_lines(expenses: DataFrame) -> DataFrame:
    """Find duplicate lines by provider, period, amount and description, with the excess amount they contribute."""
    line_counts = aggregate_high_cardinality(
        expenses.filter(not_null(PROVIDER_KEY) & (F.col(AMOUNT_COLUMN) != 0)),
        [PROVIDER_KEY, *PERIOD_COLUMNS, AMOUNT_COLUMN, "descricao"],
        F.min("id").alias("kept_id"),
        F.count("*").alias("n_copies"),
    )
    excess = (
        (F.col(AMOUNT_COLUMN) * (F.col("n_copies") - 1)).cast("double").alias("excess")
    )
    return line_counts.filter(F.col("n_copies") > 1).select(
        "kept_id", PROVIDER_KEY, *PERIOD_COLUMNS, AMOUNT_COLUMN, "n_copies", excess
    )


def reconcile_totals(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Reconcile the stored, ranking and summary totals per period, with a breakdown of the differences."""
    amount = F.col(AMOUNT_COLUMN)
    provider_period_totals = expenses.groupBy(PROVIDER_KEY, *PERIOD_COLUMNS).agg(
        F.sum(amount).alias("total"),
        F.sum(F.when(amount > 0, amount).otherwise(0)).alias("positive"),
    )
    joined = join_null_safe(
        provider_period_totals,
        providers.groupBy(PROVIDER_KEY).agg(F.count("*").alias("copies")),
        [PROVIDER_KEY],
        "left",
    )
    total = F.col("total")
    positive_total = F.col("positive")
    ranking_fanout = F.when(not_null(PROVIDER_KEY), F.col("copies"))
    summary_fanout = F.coalesce("copies", F.lit(1))
    return joined.groupBy(*PERIOD_COLUMNS).agg(
        total_or_zero(total).alias("stored_total"),
        total_or_zero(total - positive_total).alias("non_positive_total"),
        total_or_zero(F.when(ranking_fanout.isNull(), total)).alias("unmatched_total"),
        total_or_zero(total * ranking_fanout).alias("ranking_total"),
        total_or_zero(positive_total * summary_fanout).alias("summary_total"),
        total_or_zero(positive_total * (summary_fanout - 1)).alias("multiplied_total"),
    )


def find_filing_gaps(expenses: DataFrame) -> DataFrame:
    """Find gaps of at least one quarter between a provider's consecutive filings."""
    filed_quarters = expenses.filter(
        not_null(PROVIDER_KEY) & has_valid_period()
    ).select(PROVIDER_KEY, quarter_index().alias("quarter"))
    quarter_pairs = filed_quarters.distinct().withColumn(
        "next",
        F.lead("quarter").over(Window.partitionBy(PROVIDER_KEY).orderBy("quarter")),
    )
    n_missing = (F.col("next") - F.col("quarter") - 1).cast("int")
    return quarter_pairs.filter(n_missing > 0).select(
        PROVIDER_KEY,
        *period_columns(F.col("quarter")),
        *period_columns(F.col("next"), "next_"),
        n_missing.alias("n_missing")
    )


def find_outlier_amounts(expenses: DataFrame, factor: int = 50) -> DataFrame:
    """Find lines whose amount is at least ``factor`` times their provider's median positive amount."""
    lines = (
        filter_positive_lines(expenses)
        .filter(not_null(PROVIDER_KEY))
        .select("id", PROVIDER_KEY, AMOUNT_COLUMN)
    )
    outliers = filter_above_median_multiple(
        lines, PROVIDER_KEY, AMOUNT_COLUMN, factor
    ).withColumnRenamed("median", "median_amount")
    return outliers.withColumn(
        "times_median", ratio(F.col(AMOUNT_COLUMN), F.col("median_amount"))
    )
