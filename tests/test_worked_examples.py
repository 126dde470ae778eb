"""Edge-case tests for queries, using small inputs and hand-computed expected rows."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from claimbook.plans.cleaning import clean_expenses, read_clean, read_quarantine
from claimbook.queries import (
    lookups,
    market,
    quality,
    rankings,
    registry,
    statement_lines,
    streams,
    summaries,
)
from claimbook.sources.tables import load
from tests.awkward import NEW_YEAR, make_expense_rows, write_tables
from tests.compare import assert_same_rows, collect_rows

TICK = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def day(offset):
    return NEW_YEAR + timedelta(days=offset)


def provider(key, name="ALFA", state="SP", category=None):
    return key, None, name, state, category


def update(update_id, key, effective_at, state="SP", active=True):
    return update_id, key, None, "NOVA", state, None, active, effective_at, NEW_YEAR


def make_timestamped_expense_rows(*expenses):
    """Build expense rows from (key, received_at, amount) tuples."""
    rows = make_expense_rows((key, 2023, "1T", amount) for key, _, amount in expenses)
    return [
        (*row[:-1], received_at) for row, (_, received_at, _) in zip(rows, expenses)
    ]


def line(
    path,
    line_number,
    arrival_day,
    period,
    opening,
    closing=None,
    key="7",
    account="41",
    wording="Evento",
):
    return (
        path,
        line_number,
        day(arrival_day),
        *period,
        key,
        account,
        wording,
        opening,
        closing,
    )


def test_quarter_total_is_null_only_if_all_provider_rows_are_in_that_quarter_with_null_amounts(
    run,
):
    expenses = [
        (1, 2023, "1T", None),
        (2, 2023, "1T", None),
        (2, 2023, "2T", 9),
        (3, 2023, "1T", 5),
        (3, 2023, "3T", -1),
    ]
    expenses += [(3, 2022, "1T", 70), (4, 2023, "1T", 8)]
    result = run(
        market.quarter_totals,
        despesas=make_expense_rows(expenses),
        operadoras=map(provider, (1, 2, 3, 3)),
    )
    assert_same_rows(
        result, [(1, "ALFA", None, 0.0), (2, "ALFA", 0.0, 0.0), (3, "ALFA", 10.0, -2.0)]
    )


def test_growth_spans_years_but_requires_consecutive_quarters_and_positive_baseline(
    run,
):
    expenses = [
        (1, 2022, "1T", 50),
        (1, 2022, "4T", 80),
        (1, 2023, "1T", 100),
        (1, 2023, "2T", 0),
        (1, 2023, "3T", 10),
    ]
    expected = [
        (1, 2022, "1T", 50.0, None, None, 50.0),
        (1, 2022, "4T", 80.0, None, None, 130.0),
        (1, 2023, "1T", 100.0, 25.0, 100.0, 180.0),
        (1, 2023, "2T", 0.0, -100.0, None, 180.0),
        (1, 2023, "3T", 10.0, None, None, 190.0),
    ]
    assert_same_rows(
        run(market.quarterly_growth, despesas=make_expense_rows(expenses)), expected
    )


def test_trend_skips_missing_quarters_and_requires_at_least_three(run):
    expenses = [
        (1, 2022, "3T", 10),
        (1, 2022, "4T", 20),
        (1, 2023, "1T", -5),
        (1, 2023, "2T", 40),
    ]
    expenses += [(2, 2023, quarter, 7) for quarter in ("1T", "2T", "3T")] + [
        (3, 2023, "1T", 1),
        (3, 2023, "2T", 2),
    ]
    expenses += [(4, 2023, "1T", 1), (4, 2023, "2T", 3), (4, 2023, "3T", 2)]
    expected = [(1, 3, 10.0, 40.0, 1.0), (2, 3, 0.0, 7.0, None), (4, 3, 0.5, 2.5, 0.25)]
    assert_same_rows(
        run(market.expense_trend, despesas=make_expense_rows(expenses)), expected
    )


def test_cube_distinguishes_null_year_from_subtotal(run):
    expenses = [
        (1, 2023, "1T", 10),
        (1, None, "1T", -4),
        (9, 2023, "1T", 6),
        (None, 2023, "1T", 99),
    ]
    providers = [provider(1, state="SP"), provider(1, state="RJ")]
    cube = run(
        summaries.expense_cube,
        despesas=make_expense_rows(expenses),
        operadoras=providers,
    )
    expected = [
        (0, "RJ", "Desconhecida", 2023, 1, 1, 10.0, 10.0),
        (0, "RJ", "Desconhecida", None, 1, 1, -4.0, -4.0),
        (0, "ND", "Desconhecida", 2023, 1, 1, 6.0, 6.0),
        (6, None, None, 2023, 2, 2, 16.0, 8.0),
        (6, None, None, None, 1, 1, -4.0, -4.0),
        (7, None, None, None, 3, 2, 12.0, 6.0),
    ]
    assert_same_rows(cube.filter("rolled_up IN (0, 6, 7)"), expected)


def test_reconciliation_includes_null_key_in_summary_but_not_rankings(run):
    expenses = [
        (key, 2023, "1T", amount)
        for key, amount in ((1, 100), (1, -10), (None, 5), (9, 2))
    ]
    expenses.append((1, None, None, None))
    result = run(
        quality.reconcile_totals,
        despesas=make_expense_rows(expenses),
        operadoras=map(provider, (1, 1, None, None)),
    )
    assert_same_rows(
        result,
        [(2023, "1T", 97.0, -10.0, 7.0, 180.0, 212.0, 105.0), (None, None, *[0.0] * 6)],
    )


def test_concentration_sums_exactly_five_top_shares_despite_ties(run):
    expenses = [
        (key, 2023, "1T", amount)
        for key, amount in enumerate((50, 10, 10, 10, 10, 10, -30, 4))
    ]
    result = run(
        rankings.market_concentration,
        despesas=make_expense_rows(expenses),
        operadoras=map(provider, range(7)),
    )
    assert_same_rows(
        result,
        [("SP", 2023, "1T", 6, 100.0, 0.3, 0.9), ("ND", 2023, "1T", 1, 4.0, 1.0, 1.0)],
    )


def test_quarter_equal_to_market_mean_is_not_above_market(run):
    totals = {"1T": (30, 20, 10), "2T": (30, 30, 0), "3T": (5, 5, 5), "4T": (0, 0, 90)}
    expenses = [
        (key, 2023, quarter, total)
        for quarter, amounts in totals.items()
        for key, total in zip((1, 2, 9), amounts)
    ]
    result = run(
        market.quarters_above_market,
        despesas=make_expense_rows(expenses),
        operadoras=map(provider, (1, 1, 2)),
    )
    assert_same_rows(result, [(1, 2023, "ALFA", 4, 2)])


def test_upsert_applies_latest_update_and_breaks_ties_by_highest_id(run):
    updates = [
        update(5, 2, day(1), "BA"),
        update(6, 2, day(1), "MG"),
        update(7, 2, day(0), "PE"),
    ]
    updates += [
        update(8, 3, day(1), active=False),
        update(9, 4, day(0), active=False),
        update(1, 4, day(1), None),
    ]
    providers = [
        provider(1, None),
        provider(1, "ZETA"),
        provider(2),
        provider(3),
        provider(None),
    ]
    expected = [
        (1, None, "ZETA", "SP", None, "kept", None),
        (2, None, "NOVA", "MG", None, "updated", 6),
        (4, None, "NOVA", None, None, "inserted", 1),
    ]
    assert_same_rows(
        run(registry.registry_upsert, operadoras=providers, operadora_updates=updates),
        expected,
    )


def test_registry_history_creates_version_only_when_attributes_change(run):
    changes = [(0, None), (1, None), (2, "BA"), (2, "RJ"), (400, None)]
    updates = [
        update(update_id, 1, day(offset), state)
        for update_id, (offset, state) in enumerate(changes)
    ]
    result = run(registry.registry_history, operadora_updates=updates)
    result = result.select("version_no", "uf", "valid_from", "valid_to")
    assert_same_rows(
        result,
        [
            (1, None, day(0), day(2)),
            (2, "RJ", day(2), day(400)),
            (3, None, day(400), None),
        ],
    )


def test_state_change_applies_to_quarter_only_if_effective_before_next_quarter(run):
    expenses = [
        (1, 2022, "4T", 1),
        (1, 2023, "1T", 2),
        (1, 2023, "2T", 4),
        (1, 2023, "3T", 8),
    ]
    updates = [
        update(1, 1, day(90) - TICK, "RJ"),
        update(2, 1, day(90), "MG"),
        update(3, 1, day(181), None),
    ]
    tables = {
        "despesas": make_expense_rows(expenses),
        "operadoras": [provider(1)],
        "operadora_updates": updates,
    }
    expected = [("SP", 2022, "4T", 1, 1.0), ("RJ", 2023, "1T", 1, 2.0)]
    expected += [("MG", 2023, "2T", 1, 4.0), ("ND", 2023, "3T", 1, 8.0)]
    assert_same_rows(run(registry.state_totals_as_of, **tables), expected)


def test_merge_keeps_latest_line_even_with_invalid_amount(run):
    period = 2023, "1T"
    lines = [
        line("z", 9, 0, period, "1"),
        line("B", 9, 1, period, "2", key="07"),
        line("a", 1, 1, period, "3"),
    ]
    lines += [line("a", 2, 1, period, "abc", "1.000,005", key="7.0")] * 2 + [
        line("a", 3, 2, period, "4", key="7.5")
    ]
    result = run(statement_lines.merge_restated_lines, statement_lines=lines)
    assert_same_rows(result, [(7, *period, "41", "a", 2, None, Decimal("1000.01"), 4)])


def test_balances_are_compared_across_years_but_not_across_gaps(run):
    lines = [
        line("a", 1, 0, (2022, "4T"), "0", "5,00"),
        line("b", 1, 1, (2022, "4T"), "0", "7,00"),
    ]
    lines += [
        line("a", 2, 0, (2023, "1T"), "5,00", "1"),
        line("a", 3, 0, (2023, "3T"), "2", "3"),
    ]
    lines += [line("a", 4, 0, (2023, "4T"), "3,004")]
    result = run(statement_lines.balance_continuity, statement_lines=lines)
    assert_same_rows(
        result, [(7, "41", 2023, "1T", Decimal(7), Decimal(5), Decimal(-2))]
    )


def test_account_matching_both_revenue_and_claims_is_classified_as_claims(run):
    accounts = [("1T", "Receita de eventos", "30"), ("1T", "RECEITA", "120")]
    accounts += [("2T", "receita", "-1"), ("3T", "Caixa", "5")]
    lines = [
        line(
            "a",
            index,
            0,
            (2023, quarter),
            "0",
            closing,
            account=str(index),
            wording=description,
        )
        for index, (quarter, description, closing) in enumerate(accounts)
    ]
    expected = [
        (7, 2023, "1T", 30.0, 120.0, 0.25),
        (7, 2023, "2T", 0.0, -1.0, None),
        (7, 2023, "3T", 0.0, 0.0, None),
    ]
    assert_same_rows(
        run(statement_lines.claims_to_revenue, statement_lines=lines), expected
    )


def test_pagination_returns_rows_and_json_documents(run, as_if_large):
    providers = [
        provider(key, name)
        for key, name in enumerate((None, "AB", "AB", "ABÉ", "ab", "b"))
    ]
    request_params = [
        (None, 1, 2),
        ("%", 1, 2),
        ("aB", 2, 3),
        ("___", None, None),
        ("é", 1, 100),
        ("b", 1, 101),
        ("b", 0, 1),
    ]
    requests = [
        (request_id, NEW_YEAR, "list", *params, None)
        for request_id, params in enumerate(request_params)
    ]
    tables = {"operadoras": providers, "provider_requests": requests}
    expected = [
        (0, 1, "ok", 0),
        (0, 2, "ok", 1),
        (1, 1, "ok", 1),
        (1, 2, "ok", 2),
        (2, 1, "ok", 4),
        (3, 1, "ok", 3),
    ]
    expected += [
        (4, 0, "empty", None),
        (5, 0, "invalid", None),
        (6, 0, "invalid", None),
    ]
    assert_same_rows(
        run(lookups.provider_pages, **tables).drop("cnpj", "razao_social", "uf"),
        expected,
    )

    rows = sorted(collect_rows(run(lookups.page_documents, **tables)))
    expected_pages = [
        ("ok", 1, 2, 2),
        ("ok", 1, 2, 2),
        ("ok", 2, 3, 1),
        ("ok", 1, 10, 1),
        ("ok", 1, 100, 0),
    ]
    assert [row[1:5] for row in rows] == [
        *expected_pages,
        ("invalid", 1, 101, None),
        ("invalid", 0, 1, None),
    ]
    expected_provider = {
        "registro_ans": 4,
        "cnpj": None,
        "razao_social": "ab",
        "uf": "SP",
    }
    assert json.loads(rows[2][5]) == {
        "data": [expected_provider],
        "page": 2,
        "limit": 3,
    }
    assert (
        json.loads(rows[4][5]) == {"data": [], "page": 1, "limit": 100}
        and rows[5][5] is None
    )


def test_gap_of_exactly_seven_days_does_not_close_session(run):
    expenses = make_timestamped_expense_rows(
        (1, day(0), 1), (1, day(7), 2), (1, day(14) + TICK, None), (None, day(0), 4)
    )
    expected = [
        (1, day(0), day(7), 2, 3.0),
        (1, day(14) + TICK, day(14) + TICK, 1, None),
    ]
    assert_same_rows(run(streams.stream_filing_sessions, despesas=expenses), expected)


def test_180_day_withdrawal_window_includes_start_and_excludes_end(run):
    expenses = make_timestamped_expense_rows(
        *((1, ts, 5) for ts in (day(0) - TICK, day(0), day(180) - TICK, day(180))),
        (2, day(1), 5),
    )
    updates = [update(8, 1, day(0), active=False)] * 2 + [update(9, 1, day(1))]
    result = run(
        streams.stream_withdrawn_filings, despesas=expenses, operadora_updates=updates
    )
    assert_same_rows(
        result,
        [
            (8, 2, 1, day(0), day(0), Decimal(5)),
            (8, 3, 1, day(0), day(180) - TICK, Decimal(5)),
        ],
    )


def test_cleaning_repairs_periods_and_deduplicates_only_full_reloads(spark, tmp_path):
    cases = [
        (1, "2T", 2023, 5, None, None, 0, "kept"),
        (1, "2T", 2023, 5, None, None, 0, "kept"),
        (1, "2t", 23, 5, None, "1T0023 2T 2023.csv", 1, "reloaded"),
        (1, "2T", 2023, 5, None, "3T2021.csv", 1, "reloaded"),
        (1, "2T", 2023, None, None, None, 1, "no_amount"),
        (1, None, 2021, 5, None, "2T2023.csv", 2, "kept"),
        (1, "2T", 2023, 5, "", None, 3, "kept"),
        (1, "T4", 2023, 5, None, "4t2023.csv", 4, "bad_period"),
        (9, "2T", 2023, None, None, None, 0, "no_provider"),
        (None, "2T", 2023, 5, None, None, 0, "no_provider"),
    ]
    expenses = [
        (i, *case[:3], case[3] and Decimal(case[3]), *case[4:6], day(case[6]))
        for i, case in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path, {"despesas": expenses, "operadoras": map(provider, (1, 1, None))}
    )
    output_dir = f"{tmp_path}/clean"
    result = quality.clean_expense_table(spark, data_dir, output_dir)
    assert_same_rows(
        result.select("id", "verdict"), [(i, case[-1]) for i, case in enumerate(cases)]
    )
    assert_same_rows(
        result.filter("repaired").select("id", "ano", "trimestre"),
        [(2, 2023, "2T"), (5, 2023, "2T")],
    )
    expected_quarantine = [
        (*row, case[-1]) for row, case in zip(expenses, cases) if case[-1] != "kept"
    ]
    assert_same_rows(read_quarantine(spark, output_dir), expected_quarantine)

    clean_df = read_clean(spark, output_dir)
    clean_expenses(clean_df, load(spark, data_dir, "operadoras"), output_dir)
    assert_same_rows(
        read_clean(spark, output_dir),
        [(i, 1, "2T", 2023, *expenses[i][4:]) for i in (0, 1, 5, 6)],
    )
    assert read_quarantine(spark, output_dir).isEmpty()
