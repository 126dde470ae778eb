"""Provider registry maintenance queries."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.analytics import registry_changes
from claimbook.plans.load import apply_registry_updates, insert_missing_providers
from claimbook.queries.sql_terms import (
    DEDUPLICATED_PROVIDERS,
    LATEST_UPDATES,
    NEXT_QUARTER_START,
    VALID_PERIOD,
)
from claimbook.scratch import new_scratch_path
from claimbook.sinks.versions import publish_table
from claimbook.sinks.warehouse import Warehouse
from claimbook.sources.tables import load, load_expenses_and_providers


def registry_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert registry updates into a stored copy of the provider table."""
    return apply_registry_updates(
        _create_warehouse_copy(spark, data_dir, output),
        load(spark, data_dir, "operadora_updates"),
    )


REGISTRY_UPSERT_SQL = f"""
SELECT registro_ans, cnpj, razao_social, uf, modalidade,
       if(EXISTS (FROM operadoras o WHERE o.registro_ans = u.registro_ans), 'updated', 'inserted') AS change_kind,
       update_id
FROM {LATEST_UPDATES} u WHERE ativa
UNION ALL
SELECT *, 'kept', NULL FROM {DEDUPLICATED_PROVIDERS} ANTI JOIN operadora_updates USING (registro_ans)
"""


def complete_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert a placeholder into a stored copy of the provider table for each unmatched provider key in expenses."""
    warehouse = _create_warehouse_copy(spark, data_dir, output)
    expenses, registered_providers = load_expenses_and_providers(spark, data_dir)
    insert_missing_providers(warehouse, expenses)
    return registry_changes.mark_placeholders(
        warehouse.providers(), registered_providers
    )


COMPLETE_REGISTRY_SQL = """
SELECT *, false AS is_placeholder FROM operadoras
UNION ALL
SELECT DISTINCT registro_ans, '000000', 'OPERADORA DESCONHECIDA', 'ND', 'Desconhecida', true
FROM despesas ANTI JOIN operadoras USING (registro_ans) WHERE registro_ans IS NOT NULL
"""


def registry_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each provider record with its validity interval (SCD Type 2)."""
    versions = registry_changes.build_version_history(
        load(spark, data_dir, "operadora_updates")
    )
    return publish_table(
        versions, output or new_scratch_path(spark, "registry_history")
    )


REGISTRY_HISTORY_SQL = """
WITH instants AS (
    SELECT *, to_json((cnpj, razao_social, uf, modalidade, ativa))::VARCHAR AS record
    FROM operadora_updates WHERE registro_ans IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY registro_ans, vigente_em ORDER BY update_id DESC) = 1),
starts AS (
    SELECT * FROM instants
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY registro_ans ORDER BY vigente_em))
SELECT registro_ans, (row_number() OVER timeline)::INT AS version_no, cnpj, razao_social, uf, modalidade, ativa,
       vigente_em AS valid_from, lead(vigente_em) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY registro_ans ORDER BY vigente_em)
"""


def registry_copy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored registry copy against a fresh download to find stale records."""
    return registry_changes.diff_registry_copies(
        load(spark, data_dir, "registry_files")
    )


def state_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quarterly expenses by each provider's registered state as of quarter end."""
    updates = load(spark, data_dir, "operadora_updates")
    return registry_changes.compute_state_totals_as_of(
        *load_expenses_and_providers(spark, data_dir), updates
    )


STATE_TOTALS_AS_OF_SQL = f"""
WITH located AS (
    SELECT ano, trimestre, valor_despesa,
           if(update_id IS NULL, (SELECT min(uf) FROM operadoras o WHERE o.registro_ans = d.registro_ans), u.uf)
               AS state
    FROM (SELECT *, {NEXT_QUARTER_START} AS closes FROM despesas WHERE valor_despesa IS NOT NULL AND {VALID_PERIOD}) d
    LEFT JOIN operadora_updates u ON u.registro_ans = d.registro_ans AND vigente_em < closes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY vigente_em DESC, update_id DESC) = 1)
SELECT coalesce(state, 'ND') AS uf, ano, trimestre, count(*) AS n_lines, sum(valor_despesa)::DOUBLE AS total
FROM located GROUP BY ALL
"""


def _create_warehouse_copy(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    if not warehouse.has_providers():
        warehouse.replace_providers(load(spark, data_dir, "operadoras"))
    return warehouse
