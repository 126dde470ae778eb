"""Parsers for numeric strings. Invalid or out-of-range values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimbook.functions.text import replace_literal
from claimbook.model import MONEY_TYPE

_MANTISSA = r"([0-9]++\.?[0-9]*+|\.[0-9]++)"
# Exclude exponents of five or more digits, which the decimal parser would try to expand.
_NUMBER = rf" *[+-]?{_MANTISSA}([eE][+-]?0*[0-9]{{1,4}})? *\z"
_UNDERFLOW = rf" *[+-]?{_MANTISSA}[eE]-0*+[0-9]{{5,}} *\z"
_ZERO = r" *[+-]?(0++\.?0*+|\.0++)([eE][+-]?[0-9]++)? *\z"
_PLAIN_INTEGER = r" *[+-]?[0-9]++(\.0*+)? *\z"
# No bigint has 20 or more significant digits, but rounding could make such a value look like a valid integer.
_TWENTY_SIGNIFICANT_DIGITS = r"[^1-9]*+[1-9](?:\.?[0-9]){18}[0.]*+[1-9]"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer key or year: ``012``, ``12.0``, ``1.2E1`` and `` 12 `` all become 12; ``12.5`` becomes null."""
    decimal_string = text.try_cast("decimal(38,19)").cast("string")
    digits = (
        F.when(text.rlike(f"^{_PLAIN_INTEGER}"), F.substring_index(text, ".", 1))
        .when(text.rlike(f"^{_ZERO}"), "0")
        .when(
            text.rlike(f"^(?!{_TWENTY_SIGNIFICANT_DIGITS}){_NUMBER}"),
            F.regexp_extract(decimal_string, r"^(-?[1-9][0-9]*)\.0*\z", 1),
        )
    )
    return digits.try_cast(data_type)


def parse_statement_amount(text: Column) -> Column:
    """Parse a statement amount. All dots are stripped, so ``1.234,56`` becomes 1234.56 and ``12.5`` becomes 125."""
    return _parse_money(replace_literal(replace_literal(text, ".", ""), ",", "."))


def parse_plain_amount(text: Column) -> Column:
    """Parse an amount with a decimal comma and no thousands separators; values containing a dot become null."""
    return F.when(~text.contains("."), _parse_money(replace_literal(text, ",", ".")))


def _parse_money(text: Column) -> Column:
    """Parse a string in decimal-point notation as ``MONEY_TYPE``, rounding half away from zero."""
    return F.coalesce(
        F.when(text.rlike(f"^{_NUMBER}"), text.try_cast(MONEY_TYPE)),
        F.when(text.rlike(f"^(?:{_ZERO}|{_UNDERFLOW})"), 0),
    )
