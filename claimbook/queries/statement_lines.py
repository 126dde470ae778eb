"""Queries that validate, merge and reload statement lines."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.analytics import statement_lines
from claimbook.analytics.statement_lines import ARRIVAL_ORDER, LINE_ID
from claimbook.analytics.totals import compute_period_totals
from claimbook.model import DEFAULT_YEAR, PROVIDER_KEY
from claimbook.plans import load as loading
from claimbook.plans.restatements import StatementLedger
from claimbook.plans.validation import validate_lines
from claimbook.queries.sql_terms import (
    IS_CLAIM,
    PARSED_LINES,
    QUARTER_INDEX,
    VALID_PERIOD,
)
from claimbook.scratch import new_scratch_path
from claimbook.sinks.warehouse import Warehouse
from claimbook.sources.tables import load

_CURRENT_LINES = f"""(
    SELECT *, count(*) OVER account AS n_versions FROM {PARSED_LINES}
    WHERE registro_ans IS NOT NULL AND ano IS NOT NULL AND trimestre IS NOT NULL AND cd_conta_contabil IS NOT NULL
    WINDOW account AS (PARTITION BY registro_ans, ano, trimestre, cd_conta_contabil)
    QUALIFY row_number() OVER (account ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
)"""


def validate_statement_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every raw line, store the valid claims and quarantine the rest with a rejection reason."""
    validation_results = validate_lines(
        load(spark, data_dir, "statement_lines"),
        output or new_scratch_path(spark, "validated"),
    )
    return validation_results.select(*LINE_ID, PROVIDER_KEY, "valor", "verdict")


VALIDATE_STATEMENT_LINES_SQL = f"""
SELECT file_path, line_no, registro_ans, saldo_inicial AS valor,
       CASE WHEN NOT {IS_CLAIM} THEN 'not_claim' WHEN valor IS NULL THEN 'bad_amount'
            WHEN valor <= 0 THEN 'not_positive' WHEN registro_ans IS NULL THEN 'bad_key' ELSE 'accepted' END AS verdict
FROM {PARSED_LINES}
"""


def assign_expense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each claim line a unique, increasing ID in arrival order."""
    claims = statement_lines.filter_claim_lines(
        load(spark, data_dir, "statement_lines")
    )
    return statement_lines.assign_ids(claims.select(*ARRIVAL_ORDER)).select(
        *LINE_ID, "id"
    )


ASSIGN_EXPENSE_IDS_SQL = f"""
SELECT DISTINCT file_path, line_no, dense_rank() OVER (ORDER BY landed_at, file_path, line_no) AS id
FROM statement_lines WHERE {IS_CLAIM}
"""


def merge_restated_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert statement lines into a stored table, keeping the latest line per provider, period and account."""
    ledger = StatementLedger(spark, output or new_scratch_path(spark, "ledger"))
    ledger.merge(load(spark, data_dir, "statement_lines"))
    return ledger.current()


MERGE_RESTATED_LINES_SQL = f"""
SELECT registro_ans, ano, trimestre, cd_conta_contabil, file_path, line_no, saldo_inicial, saldo_final, n_versions
FROM {_CURRENT_LINES}
"""


def reload_quarter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
    quarter: str = "3T",
) -> DataFrame:
    """Overwrite one quarter in a stored copy of the expense table with a new delivery, and return totals per period."""
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    if not warehouse.has_expenses():
        warehouse.replace_expenses(load(spark, data_dir, "despesas"))
    loading.reload_quarter(
        warehouse, load(spark, data_dir, "statement_lines"), year, quarter
    )
    return compute_period_totals(warehouse.expenses())


RELOAD_QUARTER_SQL = f"""
WITH fresh AS (
    SELECT ano, trimestre, registro_ans, saldo_inicial AS amount FROM {PARSED_LINES}
    WHERE ano = 2023 AND trimestre = '3T' AND {IS_CLAIM}),
kept AS (
    SELECT ano, trimestre, registro_ans, valor_despesa FROM despesas ANTI JOIN fresh USING (ano, trimestre))
SELECT ano, trimestre, count(*) AS n_lines, count(DISTINCT registro_ans) AS n_providers, sum(amount)::DOUBLE AS total
FROM (FROM fresh UNION ALL FROM kept) GROUP BY ALL
"""


def balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance."""
    return statement_lines.find_balance_mismatches(
        load(spark, data_dir, "statement_lines")
    )


BALANCE_CONTINUITY_SQL = f"""
WITH lines AS (SELECT *, {QUARTER_INDEX} AS time FROM {_CURRENT_LINES} WHERE {VALID_PERIOD})
SELECT registro_ans, cd_conta_contabil, now.ano, now.trimestre, past.saldo_final AS previous_closing,
       now.saldo_inicial AS opening, (opening::DECIMAL(19,2) - previous_closing)::DECIMAL(19,2) AS difference
FROM lines now JOIN lines past USING (registro_ans, cd_conta_contabil)
WHERE past.time = now.time - 1 AND now.saldo_inicial <> past.saldo_final
"""


def claim_wording_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum opening and closing balances per account description, flagging the descriptions that count as claims."""
    return statement_lines.summarize_by_description(
        load(spark, data_dir, "statement_lines")
    )


CLAIM_WORDING_BREAKDOWN_SQL = rf"""
SELECT trim(regexp_replace(upper(descricao), '[ \t\r\n]+', ' ', 'g'), ' ') AS wording, {IS_CLAIM} AS is_claim,
       count(*) AS n_lines, sum(saldo_inicial)::DOUBLE AS opening_total, sum(saldo_final)::DOUBLE AS closing_total
FROM {PARSED_LINES} GROUP BY ALL
"""


def claims_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's quarterly claims-to-revenue ratio from the latest version of its statement."""
    return statement_lines.compute_claims_to_revenue_ratio(
        load(spark, data_dir, "statement_lines")
    )


CLAIMS_TO_REVENUE_SQL = f"""
SELECT registro_ans, ano, trimestre, coalesce(sum(saldo_final) FILTER ({IS_CLAIM}), 0)::DOUBLE AS claims,
       coalesce(sum(saldo_final) FILTER (NOT {IS_CLAIM} AND descricao ILIKE '%receita%'), 0)::DOUBLE AS revenue,
       CASE WHEN revenue > 0 THEN claims / revenue END AS claims_ratio
FROM {_CURRENT_LINES} GROUP BY registro_ans, ano, trimestre
"""
