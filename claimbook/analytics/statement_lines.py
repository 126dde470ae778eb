"""Parsing, validation and analysis of statement lines that are already split into string columns.

A line is identified by ``file_path`` and ``line_no``; rows that share both are duplicates. Later
files may restate individual accounts for a period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.aggregates import ratio, total_of, total_or_zero
from claimbook.functions.numbers import parse_statement_amount, parse_integer
from claimbook.functions.periods import has_valid_period, quarter_index
from claimbook.functions.text import (
    REVENUE_KEYWORDS,
    base_name,
    is_claim,
    contains_any,
    normalize_description,
)
from claimbook.model import (
    AMOUNT_COLUMN,
    EXPENSE_DESCRIPTION,
    PROVIDER_KEY,
    PERIOD_COLUMNS,
)
from claimbook.operators.columns import with_columns_computed_once, not_null
from claimbook.operators.ordering import with_row_number

LINE_ID = ("file_path", "line_no")
ARRIVAL_ORDER = ("landed_at", *LINE_ID)
ACCOUNT_KEY = (PROVIDER_KEY, *PERIOD_COLUMNS, "cd_conta_contabil")

ACCEPTED, NOT_CLAIM = "accepted", "not_claim"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the provider key and the balances ``saldo_inicial`` and ``saldo_final`` as numeric columns."""
    return with_columns_computed_once(
        lines, registro_ans=parse_integer(F.col("reg_ans"))
    ).withColumns(
        {
            "saldo_inicial": parse_statement_amount(F.col("vl_saldo_inicial")),
            "saldo_final": parse_statement_amount(F.col("vl_saldo_final")),
        }
    )


def filter_claim_lines(lines: DataFrame) -> DataFrame:
    """Return the rows whose description identifies a claim."""
    return lines.filter(is_claim(F.col("descricao")))


def check_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate and validate lines, adding the provider key and the opening balance ``valor``.

    ``verdict`` holds the first failed check, or ``accepted`` if all checks pass.
    """
    parsed_lines = with_columns_computed_once(
        lines.distinct(),
        registro_ans=parse_integer(F.col("reg_ans")),
        valor=parse_statement_amount(F.col("vl_saldo_inicial")),
    )
    validation_status = (
        F.when(~is_claim(F.col("descricao")), NOT_CLAIM)
        .when(F.col("valor").isNull(), "bad_amount")
        .when(F.col("valor") <= 0, "not_positive")
        .when(F.col(PROVIDER_KEY).isNull(), "bad_key")
        .otherwise(ACCEPTED)
    )
    return parsed_lines.withColumn("verdict", validation_status)


def parse_claims(lines: DataFrame) -> DataFrame:
    """Parse claim rows into their arrival time, line ID, provider key, period and amount. Supports streaming."""
    return filter_claim_lines(lines).select(
        *ARRIVAL_ORDER,
        parse_integer(F.col("reg_ans")).alias(PROVIDER_KEY),
        *PERIOD_COLUMNS,
        parse_statement_amount(F.col("vl_saldo_inicial")).alias(AMOUNT_COLUMN),
    )


def assign_ids(lines: DataFrame, id_offset: int = 0) -> DataFrame:
    """Deduplicate lines and assign consecutive ``id`` values in arrival order, starting at ``id_offset + 1``."""
    return with_row_number(lines.distinct(), ARRIVAL_ORDER, "id").withColumn(
        "id", F.col("id") + id_offset
    )


def to_expenses(lines: DataFrame, id_offset: int = 0) -> DataFrame:
    """Return the claim lines with the columns of the expense table."""
    return assign_ids(parse_claims(lines), id_offset).withColumns(
        {
            "descricao": F.lit(EXPENSE_DESCRIPTION),
            "arquivo_origem": base_name(F.col("file_path")),
            "recebido_em": F.col("landed_at"),
        }
    )


def get_latest_lines(parsed_lines: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the most recently arrived line per provider, period and account.

    ``n_versions`` is the number of rows in each group.
    """
    latest_lines = (
        parsed_lines.filter(not_null(*ACCOUNT_KEY))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max_by(F.struct(*columns), F.struct(*ARRIVAL_ORDER)).alias("line"),
            F.count("*").alias("n_versions"),
        )
    )
    return latest_lines.select(*ACCOUNT_KEY, "line.*", "n_versions")


def find_balance_mismatches(lines: DataFrame) -> DataFrame:
    """Find accounts whose opening balance differs from the previous calendar quarter's closing balance."""
    latest_lines = get_latest_lines(
        parse_lines(lines.filter(has_valid_period())), "saldo_inicial", "saldo_final"
    )
    account_window = Window.partitionBy(PROVIDER_KEY, "cd_conta_contabil").orderBy(
        "quarter"
    )
    is_consecutive_quarter = (
        F.lag("quarter").over(account_window) == F.col("quarter") - 1
    )
    balances = latest_lines.withColumn("quarter", quarter_index()).select(
        PROVIDER_KEY,
        "cd_conta_contabil",
        *PERIOD_COLUMNS,
        F.when(is_consecutive_quarter, F.lag("saldo_final").over(account_window)).alias(
            "previous_closing"
        ),
        F.col("saldo_inicial").alias("opening"),
    )
    difference = F.col("opening") - F.col("previous_closing")
    return balances.filter(difference != 0).withColumn("difference", difference)


def compute_claims_to_revenue_ratio(lines: DataFrame) -> DataFrame:
    """Compute claims, revenue and their ratio per provider and period from each account's latest closing balance."""
    description = F.col("descricao")
    closing_balance = F.col("saldo_final")
    account_type = F.when(is_claim(description), "claim").when(
        contains_any(description, REVENUE_KEYWORDS), "revenue"
    )
    latest_lines = get_latest_lines(
        parse_lines(lines).withColumn("kind", account_type), "kind", "saldo_final"
    )
    claims, revenue = (
        F.when(F.col("kind") == kind, closing_balance).otherwise(0)
        for kind in ("claim", "revenue")
    )
    return latest_lines.groupBy(PROVIDER_KEY, *PERIOD_COLUMNS).agg(
        total_or_zero(claims).alias("claims"),
        total_or_zero(revenue).alias("revenue"),
        F.when(F.sum(revenue) > 0, ratio(F.sum(claims), F.sum(revenue))).alias(
            "claims_ratio"
        ),
    )


def summarize_by_description(lines: DataFrame) -> DataFrame:
    """Sum opening and closing balances per normalized description, and flag the descriptions that are claims."""
    raw_totals = (
        lines.select(*LINE_ID, "descricao", "vl_saldo_inicial", "vl_saldo_final")
        .distinct()
        .groupBy("descricao")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(parse_statement_amount(F.col("vl_saldo_inicial"))).alias("opening"),
            F.sum(parse_statement_amount(F.col("vl_saldo_final"))).alias("closing"),
        )
    )
    normalized_totals = raw_totals.groupBy(
        normalize_description(F.col("descricao")).alias("wording")
    ).agg(
        F.sum("n_lines").alias("n_lines"),
        total_of("opening").alias("opening_total"),
        total_of("closing").alias("closing_total"),
    )
    return normalized_totals.select(
        "wording",
        is_claim(F.col("wording")).alias("is_claim"),
        "n_lines",
        "opening_total",
        "closing_total",
    )
