"""DuckDB SQL fragments shared across queries."""

VALID_PERIOD = "ano BETWEEN 1000 AND 9999 AND trimestre IN ('1T', '2T', '3T', '4T')"
QUARTER_NUMBER = "TRY_CAST(trimestre[1] AS INT)"
QUARTER_INDEX = f"(4 * ano::BIGINT + {QUARTER_NUMBER})"
NEXT_QUARTER_START = f"CASE WHEN {VALID_PERIOD} THEN (make_date(ano, 1, 1) + to_months(3 * {QUARTER_NUMBER})) AT TIME ZONE 'UTC' END"
IS_CLAIM = "coalesce(regexp_matches(descricao, 'EVENTO|SINISTRO', 'i'), false)"

MIN_PROVIDER_ATTRIBUTES = """(
    SELECT registro_ans, min(razao_social) AS razao_social, min(uf) AS uf, min(modalidade) AS modalidade
    FROM operadoras WHERE registro_ans IS NOT NULL GROUP BY registro_ans
)"""

DEDUPLICATED_PROVIDERS = """(
    SELECT * FROM operadoras WHERE registro_ans IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY registro_ans
        ORDER BY razao_social NULLS LAST, cnpj NULLS LAST, uf NULLS LAST, modalidade NULLS LAST) = 1
)"""

LATEST_UPDATES = """(
    SELECT * FROM operadora_updates WHERE registro_ans IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY registro_ans ORDER BY vigente_em DESC, update_id DESC) = 1
)"""

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _parse_number_sql(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {_NUMBER_PATTERN}) THEN TRY_CAST({expr} AS {data_type}) END"


def _parse_amount_sql(expr: str) -> str:
    decimal_expr = _parse_number_sql(
        f"replace(replace({expr}, '.', ''), ',', '.')", "DECIMAL(38,12)"
    )
    return f"TRY_CAST(round({decimal_expr}, 2) AS DECIMAL(18,2))"


PARSED_LINES = f"""(
    SELECT *, {_parse_number_sql("reg_ans", "DECIMAL(38,12)")} AS key_value,
           CASE WHEN key_value = trunc(key_value) THEN TRY_CAST(key_value AS BIGINT) END AS registro_ans,
           {_parse_amount_sql("vl_saldo_inicial")} AS saldo_inicial,
           {_parse_amount_sql("vl_saldo_final")} AS saldo_final
    FROM (SELECT DISTINCT * FROM statement_lines)
)"""


def quarter_totals_where(condition: str) -> str:
    """Build a subquery that sums the expense lines matching a condition, per provider and valid period."""
    return f"""(
    SELECT registro_ans, ano, trimestre, {QUARTER_INDEX} AS time, sum(valor_despesa) AS total
    FROM despesas WHERE registro_ans IS NOT NULL AND {VALID_PERIOD} AND {condition} GROUP BY ALL
)"""


POSITIVE_QUARTER_TOTALS = quarter_totals_where("valor_despesa > 0")
SIGNED_QUARTER_TOTALS = quarter_totals_where("valor_despesa IS NOT NULL")
