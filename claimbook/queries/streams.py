"""Streaming jobs that run until all available input is processed. Rerunning with the same ``output`` resumes a job."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.queries.sql_terms import (
    IS_CLAIM,
    LATEST_UPDATES,
    NEXT_QUARTER_START,
    PARSED_LINES,
    VALID_PERIOD,
)
from claimbook.queries.summaries import ENRICH_EXPENSES_SQL
from claimbook.scratch import new_scratch_path
from claimbook.sources.tables import read_stream, load
from claimbook.streaming.arrivals import ArrivalWindows, FilingSessions
from claimbook.streaming.intake import ArchiveIngest, ClaimLoad
from claimbook.streaming.registry import RegistryState, WithdrawalAlerts
from claimbook.streaming.reports import StreamingSummary, StreamingTopStates


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each landed archive's claim lines exactly once and return per-archive results."""
    job = ArchiveIngest(spark, output or new_scratch_path(spark, "archive_ingest"))
    return job.catch_up(read_stream(spark, data_dir, "statement_archives"))


def stream_claim_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each claim in a stream of statement lines exactly once and return totals per provider and period."""
    job = ClaimLoad(spark, output or new_scratch_path(spark, "claim_load"))
    return job.catch_up(read_stream(spark, data_dir, "statement_lines"))


STREAM_CLAIM_LOAD_SQL = f"""
SELECT registro_ans, ano, trimestre, count(*) AS n_lines, sum(saldo_inicial)::DOUBLE AS total
FROM {PARSED_LINES} WHERE {IS_CLAIM} GROUP BY ALL
"""


def stream_expense_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the expense summary as lines arrive."""
    job = StreamingSummary(
        spark,
        output or new_scratch_path(spark, "live_summary"),
        load(spark, data_dir, "operadoras"),
    )
    return job.catch_up(read_stream(spark, data_dir, "despesas"))


STREAM_EXPENSE_SUMMARY_SQL = f"""
SELECT razao_social AS Razao_Social, uf AS UF, count(*) AS n_lines, sum(valor_despesa)::DOUBLE AS Total_Despesas,
       avg(valor_despesa) AS Media_Trimestral, stddev_samp(valor_despesa) AS Desvio_Padrao,
       max(recebido_em) AS last_received
FROM ({ENRICH_EXPENSES_SQL}) JOIN (SELECT id, recebido_em FROM despesas) USING (id) GROUP BY 1, 2
"""


def stream_top_states(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each quarter's state ranking as lines arrive."""
    job = StreamingTopStates(
        spark,
        output or new_scratch_path(spark, "live_top_states"),
        load(spark, data_dir, "operadoras"),
    )
    return job.catch_up(read_stream(spark, data_dir, "despesas"))


STREAM_TOP_STATES_SQL = f"""
SELECT ano, trimestre,
       (row_number() OVER (PARTITION BY ano, trimestre ORDER BY sum(valor_despesa) DESC, uf NULLS FIRST))::INT AS place,
       uf, sum(valor_despesa)::DOUBLE AS total
FROM despesas JOIN operadoras USING (registro_ans) WHERE valor_despesa IS NOT NULL AND {VALID_PERIOD}
GROUP BY ano, trimestre, uf QUALIFY place <= 5
"""


def stream_registry_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each provider's latest record, handling late, duplicate and out-of-order updates."""
    job = RegistryState(spark, output or new_scratch_path(spark, "registry_state"))
    return job.catch_up(read_stream(spark, data_dir, "operadora_updates"))


STREAM_REGISTRY_STATE_SQL = f"""
SELECT registro_ans, update_id, cnpj, razao_social, uf, modalidade, ativa, vigente_em FROM {LATEST_UPDATES}
"""


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor volume, late filings and unusable lines over sliding seven-day windows."""
    job = ArrivalWindows(spark, output or new_scratch_path(spark, "arrival_windows"))
    return job.catch_up(read_stream(spark, data_dir, "despesas"))


STREAM_ARRIVAL_WINDOWS_SQL = f"""
SELECT (date_trunc('day', recebido_em AT TIME ZONE 'UTC') - to_days(days_back)) AT TIME ZONE 'UTC' AS window_start,
       count(*) AS n_lines, count(*) FILTER (recebido_em >= {NEXT_QUARTER_START} + to_hours(90 * 24)) AS n_late,
       count(*) FILTER (registro_ans IS NULL OR valor_despesa IS NULL) AS n_unusable,
       sum(valor_despesa)::DOUBLE AS total
FROM (SELECT *, unnest(range(7)) AS days_back FROM despesas) GROUP BY ALL
"""


def stream_filing_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each provider's incoming lines into submissions."""
    job = FilingSessions(spark, output or new_scratch_path(spark, "filing_sessions"))
    return job.catch_up(read_stream(spark, data_dir, "despesas"))


STREAM_FILING_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, coalesce(recebido_em > lag(recebido_em) OVER timeline + to_hours(168), true) AS starts
    FROM despesas WHERE registro_ans IS NOT NULL WINDOW timeline AS (PARTITION BY registro_ans ORDER BY recebido_em)),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY registro_ans ORDER BY recebido_em) AS session FROM marked)
SELECT registro_ans, min(recebido_em) AS first_received, max(recebido_em) AS last_received, count(*) AS n_lines,
       sum(valor_despesa)::DOUBLE AS total
FROM numbered GROUP BY registro_ans, session
"""


def stream_withdrawn_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each expense line received within 180 days after its provider's withdrawal from the registry."""
    updates = read_stream(spark, data_dir, "operadora_updates")
    job = WithdrawalAlerts(
        spark, output or new_scratch_path(spark, "withdrawal_alerts"), updates
    )
    return job.catch_up(read_stream(spark, data_dir, "despesas"))


STREAM_WITHDRAWN_FILINGS_SQL = """
SELECT DISTINCT update_id, id, registro_ans, vigente_em AS withdrawn_at, d.recebido_em, valor_despesa
FROM despesas d JOIN operadora_updates USING (registro_ans)
WHERE NOT ativa AND d.recebido_em >= vigente_em AND d.recebido_em < vigente_em + to_hours(180 * 24)
"""
