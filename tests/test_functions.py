"""Test column expressions on edge cases and exhaustively generated inputs."""

from datetime import UTC, datetime
from decimal import Decimal
from statistics import stdev

import pytest
from pyspark.sql import functions as F

from claimbook.functions.aggregates import merged_moments, moments, sample_stddev
from claimbook.functions.display import format_amount, format_mean
from claimbook.functions.numbers import (
    parse_plain_amount,
    parse_statement_amount,
    parse_integer,
)
from claimbook.functions.periods import period_columns, quarter_index_at, quarter_start
from tests import by_hand
from tests.awkward import enumerate_strings
from tests.compare import assert_same_rows, collect_rows

EDGE_NUMBERS = (
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808.00",
        "9.223372036854775807E18",
        "2147483648",
    ),
    *(
        "72.00000000000000000000001",
        "72." + "0" * 60,
        "0" * 60 + "72",
        "7200E-2",
        "1E-30",
        "1E19",
        "0E+50",
        "1E+00002",
    ),
    *(
        "9999999999999999,994",
        "9999999999999999,995",
        "-0,005",
        "0,00499999999999999999999999999999999999999999",
    ),
    *(
        "1E-999999999",
        "1E+999999999",
        "0E999999999",
        "nan",
        "Infinity",
        "R$ 5,00",
        "(5,00)",
        "5,00-",
        "1\n",
        "\t1",
    ),
    *("1d", "0x10", "\N{ARABIC-INDIC DIGIT ONE}", "1 000", None),
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numeric_strings(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    inputs = [*enumerate_strings("05.,-+e ", 4), *EDGE_NUMBERS]
    text_col = F.col("text")
    parsed_df = spark.createDataFrame(
        [(value,) for value in inputs], "text string"
    ).select(
        text_col,
        parse_integer(text_col),
        parse_integer(text_col, "int"),
        parse_statement_amount(text_col),
        parse_plain_amount(text_col),
    )
    expected = [
        (
            value,
            by_hand.whole(value),
            by_hand.whole(value, 32),
            by_hand.parse_amount(value),
            by_hand.parse_amount(value, False),
        )
        for value in inputs
    ]
    assert_same_rows(parsed_df, expected)


def test_formats_amounts_and_means(spark):
    cases = [
        (Decimal("1234567.50"), 1, "1.234.567,50", "1.234.567,50"),
        (Decimal("-1.00"), 8, "-1,00", "-0,125"),
        (Decimal("0.05"), 20, "0,05", "0,003"),
        (Decimal("-0.01"), 20, "-0,01", "-0,001"),
        (Decimal("-0.01"), 21, "-0,01", "0,00"),
        (Decimal("499999999999.99"), 10**15, "499.999.999.999,99", "0,00"),
        (
            Decimal("99999999999999999.99"),
            10,
            "99.999.999.999.999.999,99",
            "9.999.999.999.999.999,999",
        ),
        (None, 0, "0,00", "0,00"),
    ]
    df = spark.createDataFrame(
        [case[:2] for case in cases], "total decimal(28,2), n bigint"
    )
    assert_same_rows(
        df.select("*", format_amount(df.total), format_mean(df.total, df.n)), cases
    )


def test_stddev_from_merged_moments_is_numerically_stable(spark):
    amounts = [Decimal(10**9) + Decimal(n * n % 17) / 4 for n in range(50)]
    df = spark.createDataFrame(
        [(n % 7 % 4, amount) for n, amount in enumerate(amounts)],
        "part int, a decimal(18,2)",
    )
    merged_df = df.groupBy("part").agg(*moments("a")).agg(*merged_moments())
    assert merged_df.select(sample_stddev()).first()[0] == pytest.approx(
        float(stdev(amounts)), rel=1e-6
    )


def test_quarters_begin_at_midnight_utc(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2023, 4, 1, tzinfo=UTC),
    ]
    quarter_index = quarter_index_at(F.col("at"))
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "at timestamp"
    )
    expected = [
        (1969, "4T", datetime(1969, 10, 1, tzinfo=UTC)),
        (2023, "2T", timestamps[1]),
    ]
    assert (
        collect_rows(
            df.select(*period_columns(quarter_index), quarter_start(quarter_index))
        )
        == expected
    )
