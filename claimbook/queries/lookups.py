"""Batch lookups for provider search, detail and history requests."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.analytics import history, lookups
from claimbook.plans.documents import publish_histories, publish_pages
from claimbook.queries.sql_terms import DEDUPLICATED_PROVIDERS, MIN_PROVIDER_ATTRIBUTES
from claimbook.scratch import new_scratch_path
from claimbook.sources.tables import load, load_expenses_and_providers

_CASE_FOLD_ARGS = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_SEARCH_PREDICATE = f"""
    (coalesce(busca, '') = '' OR translate(razao_social, {_CASE_FOLD_ARGS}) LIKE '%' || translate(busca, {_CASE_FOLD_ARGS}) || '%')"""
_LIST_ORDER = "razao_social NULLS FIRST, registro_ans NULLS FIRST, cnpj NULLS FIRST, uf NULLS FIRST"


def provider_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of sorted name search results for each provider-list request."""
    return lookups.answer_list_requests(*_load_requests_and_providers(spark, data_dir))


PROVIDER_PAGES_SQL = f"""
WITH asked AS (
    SELECT request_id, busca, coalesce(page_size, 10) AS size, (coalesce(page_no, 1)::BIGINT - 1) * size AS skipped,
           coalesce(page_no, 1) >= 1 AND size BETWEEN 1 AND 100 AS is_valid
    FROM provider_requests WHERE route = 'list'),
found AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {_LIST_ORDER}) - skipped AS place, o.*
    FROM asked JOIN operadoras o ON {_SEARCH_PREDICATE} WHERE is_valid QUALIFY place BETWEEN 1 AND size)
SELECT request_id, coalesce(found.place, 0)::INT AS place,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN found.place IS NULL THEN 'empty' ELSE 'ok' END AS outcome,
       registro_ans, cnpj, razao_social, uf
FROM asked LEFT JOIN found USING (request_id)
"""


def page_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the response to each provider-list request as a JSON document with its rows, page and limit."""
    return publish_pages(
        *_load_requests_and_providers(spark, data_dir),
        output or new_scratch_path(spark, "pages"),
    )


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching providers and result pages for each requested search term."""
    return lookups.count_search_matches(*_load_requests_and_providers(spark, data_dir))


SEARCH_MATCH_COUNTS_SQL = f"""
SELECT *, (n_matches + 9) // 10 AS n_pages FROM (
    SELECT *, (SELECT count(*) FROM operadoras WHERE {_SEARCH_PREDICATE}) AS n_matches
    FROM (SELECT busca, count(*) AS n_requests FROM provider_requests WHERE route = 'list' GROUP BY busca))
"""


def provider_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider record, or a not-found outcome, for each provider-detail request."""
    return lookups.answer_detail_requests(
        *_load_requests_and_providers(spark, data_dir)
    )


PROVIDER_DETAILS_SQL = f"""
SELECT request_id, r.registro_ans, if(o.registro_ans IS NULL, 'not_found', 'ok') AS outcome,
       cnpj, razao_social, uf, modalidade
FROM provider_requests r LEFT JOIN {DEDUPLICATED_PROVIDERS} o ON r.registro_ans = o.registro_ans WHERE route = 'detail'
"""


def provider_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the full provider list."""
    return lookups.build_provider_directory(load(spark, data_dir, "operadoras"))


PROVIDER_DIRECTORY_SQL = f"""
SELECT n_before // 10 + 1 AS page_no, (n_before % 10 + 1)::INT AS place, registro_ans, cnpj, razao_social, uf
FROM (SELECT *, row_number() OVER (ORDER BY {_LIST_ORDER}) - 1 AS n_before FROM operadoras)
"""


def provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense lines of each provider with a history request, latest period first."""
    return history.answer_history_requests(
        load(spark, data_dir, "provider_requests"),
        *load_expenses_and_providers(spark, data_dir),
    )


PROVIDER_HISTORY_SQL = f"""
SELECT r.registro_ans,
       if(id IS NULL, 0, row_number() OVER (
           PARTITION BY r.registro_ans ORDER BY ano DESC NULLS LAST, trimestre DESC NULLS LAST, id)) AS place,
       CASE WHEN o.registro_ans IS NULL THEN 'not_found' WHEN id IS NULL THEN 'empty' ELSE 'ok' END AS outcome,
       razao_social AS operadora, ano, trimestre, valor_despesa, descricao
FROM (SELECT DISTINCT registro_ans FROM provider_requests WHERE route = 'history') r
LEFT JOIN {MIN_PROVIDER_ATTRIBUTES} o ON o.registro_ans = r.registro_ans
LEFT JOIN despesas d ON d.registro_ans = o.registro_ans
"""


def history_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each provider's expense history as JSON documents of at most 1,000 expense lines."""
    return publish_histories(
        *load_expenses_and_providers(spark, data_dir),
        output or new_scratch_path(spark, "histories"),
    )


def _load_requests_and_providers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "provider_requests"), load(
        spark, data_dir, "operadoras"
    )
