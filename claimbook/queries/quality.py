"""Data quality checks, cleaning and lossless export of the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.analytics import quality
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY, PERIOD_COLUMNS
from claimbook.plans.cleaning import clean_expenses
from claimbook.queries.sql_terms import QUARTER_INDEX, VALID_PERIOD
from claimbook.scratch import new_scratch_path
from claimbook.sinks.locale_csv import read_locale_csv, write_locale_csv
from claimbook.sinks.versions import publish_table
from claimbook.sources.delimited import UTF_8, open_files, extract_raw_records
from claimbook.sources.tables import load, load_expenses_and_providers


def load_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit table with the row counts of the consolidated claims and of both stored tables."""
    expenses, providers = load_expenses_and_providers(spark, data_dir)
    claims = extract_raw_records(
        open_files(load(spark, data_dir, "consolidated_files"), UTF_8)
    ).filter("NOT is_header")
    counts = quality.count_dataset_rows(
        {"consolidado": claims, "operadoras": providers, "despesas": expenses}
    )
    return publish_table(counts, output or new_scratch_path(spark, "load_counts"))


def locale_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the expense table as Brazilian-format CSV and read it back."""
    expenses = load(spark, data_dir, "despesas").drop("recebido_em")
    output = output or new_scratch_path(spark, "export")
    write_locale_csv(expenses, output)
    return read_locale_csv(spark, output, expenses.schema)


LOCALE_CSV_EXPORT_SQL = """
SELECT id, registro_ans, nullif(trimestre, '') AS trimestre, ano, valor_despesa, nullif(descricao, '') AS descricao,
       nullif(arquivo_origem, '') AS arquivo_origem
FROM despesas
"""


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null provider keys, and orphan expenses that reference unknown providers."""
    return quality.audit_keys(*load_expenses_and_providers(spark, data_dir))


AUDIT_KEYS_SQL = """
SELECT 'duplicate_provider' AS violation, registro_ans, count(*) AS n
FROM operadoras WHERE registro_ans IS NOT NULL GROUP BY registro_ans HAVING count(*) > 1
UNION ALL
SELECT 'null_provider_key', registro_ans, count(*) FROM operadoras WHERE registro_ans IS NULL GROUP BY registro_ans
UNION ALL
SELECT 'orphan_expense', registro_ans, count(*)
FROM despesas ANTI JOIN operadoras USING (registro_ans) WHERE registro_ans IS NOT NULL GROUP BY registro_ans
"""


def duplicate_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate expense lines and the amount by which they inflate the totals."""
    return quality.find_duplicate_lines(load(spark, data_dir, "despesas"))


DUPLICATE_EXPENSE_LINES_SQL = """
SELECT min(id) AS kept_id, registro_ans, ano, trimestre, valor_despesa, count(*) AS n_copies,
       (sum(valor_despesa) - valor_despesa)::DOUBLE AS excess
FROM despesas WHERE registro_ans IS NOT NULL AND valor_despesa <> 0
GROUP BY registro_ans, ano, trimestre, valor_despesa, descricao HAVING count(*) > 1
"""


def clean_expense_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an expense table with invalid periods repaired, and quarantine unusable lines and duplicate batches."""
    classified = clean_expenses(
        *load_expenses_and_providers(spark, data_dir),
        output or new_scratch_path(spark, "clean_expenses"),
    )
    return classified.select(
        "id", PROVIDER_KEY, *PERIOD_COLUMNS, AMOUNT_COLUMN, "repaired", "verdict"
    )


CLEAN_EXPENSE_TABLE_SQL = f"""
WITH named AS (
    SELECT *, regexp_extract(arquivo_origem, '[1-4]T ?[1-9][0-9][0-9][0-9]') AS stated,
           ({VALID_PERIOD}) IS NOT TRUE AND coalesce(stated, '') <> '' AS repaired
    FROM despesas),
dated AS (
    SELECT * REPLACE (if(repaired, TRY_CAST(right(stated, 4) AS INT), ano) AS ano,
                      if(repaired, left(stated, 2), trimestre) AS trimestre)
    FROM named),
checked AS (
    SELECT *, CASE WHEN (registro_ans IN (SELECT registro_ans FROM operadoras)) IS NOT TRUE THEN 'no_provider'
                   WHEN valor_despesa IS NULL THEN 'no_amount'
                   WHEN ({VALID_PERIOD}) IS NOT TRUE THEN 'bad_period' END AS fault
    FROM dated),
batches AS (
    SELECT registro_ans, recebido_em, list_sort(list((ano, trimestre, valor_despesa, descricao))) AS lines
    FROM checked WHERE fault IS NULL GROUP BY ALL),
repeats AS (SELECT *, recebido_em > min(recebido_em) OVER (PARTITION BY registro_ans, lines) AS is_repeat FROM batches)
SELECT id, registro_ans, ano, trimestre, valor_despesa, repaired,
       coalesce(fault, if(is_repeat, 'reloaded', 'kept')) AS verdict
FROM checked LEFT JOIN repeats USING (registro_ans, recebido_em)
"""


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the summary, the grand total and the state rankings for each period."""
    return quality.reconcile_totals(*load_expenses_and_providers(spark, data_dir))


RECONCILE_TOTALS_SQL = """
WITH lines AS (
    SELECT ano, trimestre, coalesce(valor_despesa, 0) AS amount,
           (SELECT count(*) FROM operadoras o WHERE o.registro_ans = d.registro_ans) AS equal_rows,
           (SELECT count(*) FROM operadoras o WHERE o.registro_ans IS NOT DISTINCT FROM d.registro_ans) AS alike_rows
    FROM despesas d)
SELECT ano, trimestre, sum(amount)::DOUBLE AS stored_total, sum(least(amount, 0))::DOUBLE AS non_positive_total,
       sum(if(equal_rows = 0, amount, 0))::DOUBLE AS unmatched_total, sum(amount * equal_rows)::DOUBLE AS ranking_total,
       sum(greatest(amount, 0) * greatest(alike_rows, 1))::DOUBLE AS summary_total,
       sum(greatest(amount, 0) * greatest(alike_rows - 1, 0))::DOUBLE AS multiplied_total
FROM lines GROUP BY ALL
"""


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing quarters between each provider's consecutive filings."""
    return quality.find_filing_gaps(load(spark, data_dir, "despesas"))


FILING_GAPS_SQL = f"""
WITH filed AS (SELECT DISTINCT registro_ans, ano, trimestre, {QUARTER_INDEX} AS time FROM despesas WHERE {VALID_PERIOD})
SELECT a.registro_ans, a.ano, a.trimestre, arg_min(b.ano, b.time) AS next_ano,
       arg_min(b.trimestre, b.time) AS next_trimestre, min(b.time - a.time - 1)::INT AS n_missing
FROM filed a JOIN filed b ON a.registro_ans = b.registro_ans AND a.time < b.time GROUP BY ALL HAVING n_missing > 0
"""


def suspect_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts far above the provider's median, which may indicate a missing decimal separator."""
    return quality.find_outlier_amounts(load(spark, data_dir, "despesas"))


SUSPECT_AMOUNTS_SQL = """
WITH medians AS (
    SELECT registro_ans, list_sort(list(valor_despesa))[(count(*) + 1) // 2] AS median_amount
    FROM despesas WHERE valor_despesa > 0 GROUP BY registro_ans)
SELECT id, registro_ans, valor_despesa, median_amount, valor_despesa / median_amount AS times_median
FROM despesas JOIN medians USING (registro_ans) WHERE valor_despesa >= 50 * median_amount::DECIMAL(30,2)
"""
