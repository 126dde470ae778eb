"""Summaries and totals of the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.analytics import summary, totals
from claimbook.analytics.providers import join_providers
from claimbook.model import (
    AMOUNT_COLUMN,
    PROVIDER_KEY,
    PERIOD_COLUMNS,
    PROVIDER_ATTRIBUTES,
)
from claimbook.queries.sql_terms import (
    QUARTER_NUMBER,
    MIN_PROVIDER_ATTRIBUTES,
    VALID_PERIOD,
)
from claimbook.sources.tables import load, load_expenses_and_providers

_LINE_COLUMNS = ("id", PROVIDER_KEY, *PERIOD_COLUMNS, AMOUNT_COLUMN)


def enrich_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive expense lines enriched with provider name and state, keeping unmatched lines."""
    expenses, providers = load_expenses_and_providers(spark, data_dir)
    return summary.enrich_expenses(expenses.select(*_LINE_COLUMNS), providers)


ENRICH_EXPENSES_SQL = """
SELECT d.id, d.registro_ans, d.ano, d.trimestre, d.valor_despesa,
       coalesce(o.razao_social, 'OPERADORA DESCONHECIDA') AS razao_social, coalesce(o.uf, 'ND') AS uf,
       o.found IS NOT NULL AS matched
FROM despesas d
LEFT JOIN (SELECT *, 1 AS found FROM operadoras) o ON d.registro_ans IS NOT DISTINCT FROM o.registro_ans
WHERE d.valor_despesa > 0
"""


def registered_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the rankings: expense lines of any sign, inner-joined to all provider attributes."""
    expenses, providers = load_expenses_and_providers(spark, data_dir)
    return join_providers(expenses.select(*_LINE_COLUMNS), providers).select(
        *_LINE_COLUMNS, *PROVIDER_ATTRIBUTES
    )


REGISTERED_EXPENSES_SQL = """
SELECT id, registro_ans, ano, trimestre, valor_despesa, cnpj, razao_social, uf, modalidade
FROM despesas JOIN operadoras USING (registro_ans)
"""


def expense_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean and standard deviation of positive expense lines per provider name and state."""
    return summary.summarize_expenses(*load_expenses_and_providers(spark, data_dir))


EXPENSE_SUMMARY_SQL = f"""
SELECT razao_social AS Razao_Social, uf AS UF, sum(valor_despesa)::DOUBLE AS Total_Despesas,
       avg(valor_despesa) AS Media_Trimestral, stddev_samp(valor_despesa) AS Desvio_Padrao
FROM ({ENRICH_EXPENSES_SQL}) GROUP BY 1, 2
"""


def top_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three rows of the expense summary by total."""
    return summary.get_top_summary_rows(expense_summary(spark, data_dir))


TOP_SUMMARY_SQL = f"""
SELECT (row_number() OVER (ORDER BY Total_Despesas DESC, Razao_Social, UF))::INT AS place, *
FROM ({EXPENSE_SUMMARY_SQL}) QUALIFY place <= 3
"""


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and mean of all expense lines."""
    return totals.compute_overall_totals(load(spark, data_dir, "despesas"))


OVERALL_TOTALS_SQL = """
SELECT sum(valor_despesa)::DOUBLE AS total_geral, avg(valor_despesa) AS media_despesa FROM despesas
"""


def format_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's total and mean as strings in Brazilian number format."""
    return totals.format_provider_totals(load(spark, data_dir, "despesas"))


def _format_amount_sql(thousandths: str) -> str:
    return rf"""
       CASE WHEN {thousandths} < 0 THEN '-' ELSE '' END
       || replace(format('{{:,}}', abs({thousandths}) // 1000), ',', '.')
       || ',' || regexp_replace(lpad((abs({thousandths}) % 1000)::VARCHAR, 3, '0'), '^(..)0', '\1')"""


FORMAT_AMOUNTS_SQL = f"""
WITH exact AS (
    SELECT registro_ans, coalesce(sum(valor_despesa) * 1000, 0)::HUGEINT AS total,
           greatest(count(valor_despesa), 1) AS n,
           sign(total) * (abs(total) // n + (abs(total) % n * 2 >= n)::INT) AS mean
    FROM despesas GROUP BY registro_ans)
SELECT registro_ans, {_format_amount_sql("total")} AS total_text, {_format_amount_sql("mean")} AS mean_text FROM exact
"""


def expense_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expenses by state, category and year, with all subtotals and the mean per distinct provider."""
    return totals.build_expense_cube(*load_expenses_and_providers(spark, data_dir))


EXPENSE_CUBE_SQL = f"""
WITH lines AS (
    SELECT registro_ans, coalesce(uf, 'ND') AS uf, coalesce(modalidade, 'Desconhecida') AS modalidade, ano,
           valor_despesa
    FROM despesas LEFT JOIN {MIN_PROVIDER_ATTRIBUTES} USING (registro_ans)
    WHERE registro_ans IS NOT NULL AND valor_despesa IS NOT NULL)
SELECT grouping(uf, modalidade, ano)::INT AS rolled_up, uf, modalidade, ano, count(*) AS n_lines,
       count(DISTINCT registro_ans) AS n_providers, sum(valor_despesa)::DOUBLE AS total,
       total / n_providers AS mean_per_provider
FROM lines GROUP BY CUBE (uf, modalidade, ano) HAVING count(*) > 0
"""


def totals_by_arrival_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's running total by arrival month, showing the effect of late filings."""
    return totals.compute_totals_by_arrival_month(load(spark, data_dir, "despesas"))


TOTALS_BY_ARRIVAL_MONTH_SQL = f"""
WITH lines AS (
    SELECT *, recebido_em AT TIME ZONE 'UTC' AS received FROM despesas WHERE valor_despesa > 0 AND {VALID_PERIOD}),
months AS (
    SELECT ano, trimestre, (12 * (year(received) - ano) + month(received) - 3 * {QUARTER_NUMBER})::INT AS months_after,
           count(*) AS n_lines, sum(valor_despesa) AS amount
    FROM lines GROUP BY ALL)
SELECT ano, trimestre, months_after, n_lines, amount::DOUBLE AS added,
       (sum(amount) OVER (PARTITION BY ano, trimestre ORDER BY months_after))::DOUBLE AS known_total,
       known_total / sum(amount) OVER (PARTITION BY ano, trimestre) AS completeness
FROM months
"""
