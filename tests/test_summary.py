"""Tests for the expense summary on a dataset small enough to verify by hand."""

import pytest

from claimbook.analytics.summary import summarize_expenses
from tests.awkward import make_expense_rows, make_df
from tests.compare import assert_same_rows

LINES = [
    (1, 100),
    (1, 150),
    (1, None),
    (2, 400),
    (2, 600),
    (3, 50),
    (3, -20),
    (9, 20),
    (None, 80),
]
PROVIDERS = [
    (1, "ALFA", "SP"),
    (2, "BETA", "RJ"),
    (2, "BETA", "RJ"),
    (3, "ALFA", None),
    (None, "SEM CHAVE", "MG"),
]


@pytest.fixture
def expenses(spark):
    return make_df(
        spark,
        "despesas",
        make_expense_rows((key, 2023, "1T", amount) for key, amount in LINES),
    )


@pytest.fixture
def providers(spark):
    return spark.createDataFrame(
        PROVIDERS, "cd_ops bigint, denominacao string, estado string"
    )


def test_join_fans_out_duplicates_matches_null_keys_and_keeps_unmatched_rows(
    expenses, providers
):
    expected = [
        ("ALFA", "SP", 250.0, 125.0, 1250**0.5),
        ("ALFA", "ND", 50.0, 50.0, None),
        ("BETA", "RJ", 2000.0, 500.0, (40000 / 3) ** 0.5),
        ("OPERADORA DESCONHECIDA", "ND", 20.0, 20.0, None),
        ("SEM CHAVE", "MG", 80.0, 80.0, None),
    ]
    assert_same_rows(summarize_expenses(expenses, providers), expected)


def test_registry_without_state_column_still_resolves_names(expenses, providers):
    summary_df = summarize_expenses(expenses, providers.drop("estado")).filter(
        "Razao_Social = 'ALFA'"
    )
    assert_same_rows(summary_df, [("ALFA", "ND", 300.0, 100.0, 50.0)])


@pytest.mark.parametrize(
    ("lacking", "name"),
    [
        (None, "SEM CADASTRO"),
        ("cd_ops", "ERRO COLUNAS"),
        ("denominacao", "ERRO COLUNAS"),
    ],
)
def test_missing_or_invalid_registry_warns_and_uses_placeholder(
    expenses, providers, caplog, lacking, name
):
    registry_df = lacking and providers.drop(lacking)
    assert_same_rows(
        summarize_expenses(expenses, registry_df).drop("Desvio_Padrao"),
        [(name, "ND", 1400.0, 200.0)],
    )
    assert name in caplog.text
    assert summarize_expenses(
        expenses.filter("valor_despesa < 0"), registry_df
    ).isEmpty()
