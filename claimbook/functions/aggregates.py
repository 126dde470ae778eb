"""Monetary aggregates. Sums stay decimal until the last step, so they do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"
MOMENT_COLUMNS = ("n_lines", "total", "squares")


def total_of(amount: Column | str) -> Column:
    """Return the exact sum cast to double, or null if there are no non-null amounts."""
    return F.sum(amount).cast("double")


def total_or_zero(amount: Column | str) -> Column:
    """Return the exact sum cast to double, or 0 if there are no non-null amounts."""
    return F.coalesce(total_of(amount), F.lit(0.0))


def mean_of(total: Column, count: Column) -> Column:
    """Return the unrounded mean from a sum and a count, or null if the count is 0."""
    return F.try_divide(total.cast("double"), count)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two monetary sums in cents. Whole cents are exact as doubles, so equal ratios compare equal."""
    return F.try_divide(
        (numerator * 100).cast("double"), (denominator * 100).cast("double")
    )


def growth_percent(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is not positive."""
    return F.when(base > 0, ratio(value - base, base) * 100)


def floor_quotient(dividend: Column, divisor: Column) -> Column:
    """Compute the exact floor division of a decimal by a positive integer."""
    return ((dividend - F.pmod(dividend, divisor)) / divisor).cast("decimal(32,0)")


def moments(amount: Column | str) -> list[Column]:
    """Return mergeable partial aggregates: count, sum and sum of squared deviations."""
    return [
        F.count(amount).alias("n_lines"),
        F.sum(amount).cast(MONEY_TOTAL_TYPE).alias("total"),
        (F.var_pop(amount) * F.count(amount)).alias("squares"),
    ]


def merged_moments() -> list[Column]:
    """Merge partial aggregates from :func:`moments` in a single aggregation.

    The between-group sum of squares is derived from covariances. Subtracting raw sums of squares would
    cause catastrophic cancellation when amounts are large and close together.
    """
    n_lines, total = F.col("n_lines"), F.col("total")
    group_mean = mean_of(total, n_lines)
    pooled_mean = mean_of(F.sum(total), F.sum(n_lines))
    between_group_squares = F.count("*") * (
        F.covar_pop(total, group_mean) - pooled_mean * F.covar_pop(n_lines, group_mean)
    )
    return [
        F.sum(n_lines).alias("n_lines"),
        F.sum(total).cast(MONEY_TOTAL_TYPE).alias("total"),
        (F.sum("squares") + F.greatest(between_group_squares, F.lit(0.0))).alias(
            "squares"
        ),
    ]


def sample_stddev() -> Column:
    """Return the sample standard deviation from the :func:`moments` columns, or null for a single line."""
    return F.sqrt(F.try_divide(F.col("squares"), F.col("n_lines") - 1))
