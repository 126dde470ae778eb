"""Brazilian (pt-BR) number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimbook.functions.aggregates import floor_quotient


def format_amount(amount: Column) -> Column:
    """Show an amount with two or three decimals, like ``1.234.567,50`` or ``-0,125``; null is ``0,00``."""
    rounded = F.round(F.coalesce(amount, F.lit(0)), 3)
    return F.translate(
        F.call_function("format_number", rounded, F.lit("#,##0.00#")), ",.", ".,"
    )


def format_mean(total: Column, count: Column) -> Column:
    """Format ``total / count``, rounding the exact quotient once, half away from zero."""
    thousandths = floor_quotient(F.abs(total) * 2000 + count, count * 2)
    return format_amount(
        F.when(count > 0, F.when(total < 0, -thousandths).otherwise(thousandths) / 1000)
    )
