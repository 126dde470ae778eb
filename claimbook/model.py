"""Column names, schemas and default values for the provider and expense tables."""

PROVIDER_KEY = "registro_ans"
AMOUNT_COLUMN = "valor_despesa"
PERIOD_COLUMNS = ("ano", "trimestre")
MONEY_TYPE = "decimal(18,2)"

PROVIDER_ATTRIBUTES = ("cnpj", "razao_social", "uf", "modalidade")
PROVIDER_COLUMNS = (PROVIDER_KEY, *PROVIDER_ATTRIBUTES)
PROVIDER_SCHEMA = "registro_ans bigint, cnpj string, razao_social string, uf string, modalidade string"

EXPENSE_COLUMNS = (
    "id",
    PROVIDER_KEY,
    "trimestre",
    "ano",
    AMOUNT_COLUMN,
    "descricao",
    "arquivo_origem",
    "recebido_em",
)
EXPENSE_SCHEMA = (
    "id bigint, registro_ans bigint, trimestre string, ano int, valor_despesa decimal(18,2), "
    "descricao string, arquivo_origem string, recebido_em timestamp"
)

# Column in a consolidated file that identifies each line's source statement.
SOURCE_FILE_HEADER = "ARQUIVO_ORIGEM"

# Placeholders used in tables and reports for values missing from the source.
UNKNOWN_NAME = "OPERADORA DESCONHECIDA"
UNKNOWN_STATE = "ND"
UNKNOWN_TAX_ID = "000000"
UNKNOWN_CATEGORY = "Desconhecida"
NO_REGISTRY_NAME = "SEM CADASTRO"
UNUSABLE_REGISTRY_NAME = "ERRO COLUNAS"
EXPENSE_DESCRIPTION = "DESPESA ASSISTENCIAL"
DEFAULT_YEAR = 2023
DEFAULT_QUARTER = "1T"
