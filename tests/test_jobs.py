"""End-to-end job tests covering return values, written output, reruns and recovery from interruption."""

import json
import logging
import statistics
from decimal import Decimal
from pathlib import Path

import pytest

from claimbook.errors import MissingInputError
from claimbook.plans.full_run import Workspace
from claimbook.plans.ingest import (
    ingest_claims,
    ingest_selected_archives,
    read_statement_union,
    union_statements,
)
from claimbook.plans.load import load_warehouse
from claimbook.plans.placeholder_registry import STATES, write_placeholder_registry
from claimbook.plans.summary_report import write_summary_report
from claimbook.queries import jobs, lookups, rankings
from claimbook.sinks.versions import VersionedFolder, read_table
from claimbook.sinks.warehouse import Warehouse
from claimbook.sources.consolidated import ClaimFiles, conform_expenses
from claimbook.sources.files import scan_files
from claimbook.sources.registry import (
    conform_providers,
    open_first_available,
    open_registry,
)
from tests import by_hand
from tests.awkward import (
    ALIASED_COLUMNS_CSV,
    STATEMENT_CSV,
    make_landed_files_df,
    make_zip,
)
from tests.compare import assert_same_rows, collect_rows

CLAIMS = {"c.csv": b"REG;VALOR\n1;2,00\n1;4,00\n2;-1,00\n"}
REGISTRY = {"r.csv": b"REG;NOME\n1;ALFA\n"}


def get_published_path(spark, path) -> str:
    return VersionedFolder(spark, str(path)).require()


def test_ingest_returns_every_claim(spark, data_dir):
    assert_same_rows(
        jobs.ingest_claims(spark, data_dir), by_hand.read_all_claims(data_dir)
    )


def test_ingest_writes_all_columns_reports_skipped_files_and_overwrites_on_rerun(
    spark, tmp_path
):
    archives_df = make_landed_files_df(
        spark,
        {
            "good.zip": make_zip({"in/a.csv": STATEMENT_CSV, "e.csv": b""}),
            "bad.zip": b"?",
        },
    )
    files_df = make_landed_files_df(
        spark, {"b.csv": ALIASED_COLUMNS_CSV, "c.csv": b"X;x\n", "d.csv": b"REG\n1\n"}
    )
    output_path = str(tmp_path / "claims")
    ingest_claims(archives_df, files_df, output_path)
    result = ingest_claims(archives_df, files_df, output_path)

    parsed_csv = by_hand.read_csv_output(get_published_path(spark, output_path))
    assert result.n_rows == len(parsed_csv.rows) == 7
    assert {
        "REG_ANS",
        "DESCRIÇÃO",
        "VL_SALDO_INICIAL",
        "ANO",
        "TRI",
        "CD_OPS",
        "DESC_CONTA",
    } < set(parsed_csv.header)
    projected_rows = set(
        zip(
            *map(
                parsed_csv.column,
                ("ARQUIVO_ORIGEM", "LINHA_VALOR", "VL_SALDO_FINAL", "VALOR"),
            )
        )
    )
    assert {
        ("a.csv", "1234,56", "9,00", None),
        ("b.csv", "7,01", None, "7,005"),
    } < projected_rows
    assert_same_rows(
        read_table(spark, f"{output_path}/skipped"),
        [
            ("good.zip", "e.csv", "empty"),
            ("bad.zip", None, "damaged_archive"),
            ("c.csv", None, "repeated_header"),
            ("d.csv", None, "no_description"),
        ],
    )
    loaded_df = conform_expenses(
        ClaimFiles(scan_files(spark, result.folder, "csv"))
    ).filter("registro_ans = 1")
    expected = [(2023, "1T", Decimal("1234.56")), (2022, "2T", Decimal("7.01"))]
    assert_same_rows(loaded_df.select("ano", "trimestre", "valor_despesa"), expected)


def test_ingest_writes_nothing_without_valid_files(spark, tmp_path):
    result = ingest_claims(
        make_landed_files_df(spark, {"bad.zip": b""}),
        make_landed_files_df(spark, {"a.csv": b"REG\n1\n"}),
        f"{tmp_path}/claims",
    )
    assert (result.folder, result.claims.count(), result.skipped.count()) == (
        None,
        0,
        2,
    )
    assert not list(tmp_path.iterdir())


def test_ingest_and_union_support_wide_schemas(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("claimbook.sinks.locale_csv.RECORDS_PER_FILE", 1)
    names = [f"C{number}" for number in range(10_002)]
    wide_csv = f"DESC;{';'.join(names)}\nevento;{';'.join(names).lower()}\n".encode()
    files_df = make_landed_files_df(
        spark, {"wide.csv": wide_csv, "b.csv": ALIASED_COLUMNS_CSV}
    )
    result = ingest_claims(
        make_landed_files_df(spark, {}), files_df, f"{tmp_path}/claims"
    )
    parsed_csv = by_hand.read_csv_output(result.folder)
    (row,) = (
        dict(zip(parsed_csv.header, row, strict=True))
        for row in parsed_csv.rows
        if "wide.csv" in row
    )
    assert all(row[name] == name.lower() for name in names) and row["VALOR"] == ""
    assert result.claims.count() == 3 and {len(row) for row in parsed_csv.rows} == {
        len(parsed_csv.header)
    }

    completeness_df = union_statements(files_df, f"{tmp_path}/union").fill.filter(
        "column_name RLIKE '^C[0-9]'"
    )
    assert_same_rows(completeness_df, [(name, 1, 1, 2) for name in names])
    union_df = read_statement_union(spark, f"{tmp_path}/union", ["C10001", "VALOR"])
    assert_same_rows(union_df, [("c10001", None), (None, "7,005"), (None, None)])


def test_ingests_one_archive_per_quarter(spark, data_dir):
    valid_paths = {
        archive["file_path"]
        for archive in by_hand.table(data_dir, "statement_archives")
        if by_hand.members(archive["file_bytes"]) is not None
    }
    quarter_by_path = {}
    for folder in {
        path.rpartition("/")[0]
        for path in valid_paths
        if path.split("/")[-2:-1] == ["2023"]
    }:
        for quarter in ("1T", "2T", "3T"):
            names = (
                f"{quarter}2023",
                f"{quarter} 2023",
                f"Demonstracoes_Contabeis_{quarter}2023",
            )
            quarter_by_path[
                next(
                    (
                        path
                        for name in names
                        if (path := f"{folder}/{name}.zip") in valid_paths
                    ),
                    None,
                )
            ] = quarter
    claims = by_hand.claims(by_hand.read_archived_statements(data_dir))
    expected = [
        (path, 2023, quarter_by_path[path], *rest)
        for path, *rest in claims
        if path in quarter_by_path
    ]
    assert_same_rows(jobs.ingest_selected_archives(spark, data_dir), expected)


def test_selective_ingest_reports_skipped_archives_and_overwrites_on_rerun(
    spark, tmp_path, caplog
):
    def ingest(archives):
        return ingest_selected_archives(
            make_landed_files_df(spark, archives), str(tmp_path)
        )

    assert ingest({"d/2023/1T2023.zip": b""}).folder is None and not any(
        tmp_path.iterdir()
    )
    ingest({"d/2023/3T2023.zip": make_zip({"old.csv": b"DESC\nEvento\n"})})
    input_archives = {
        "d/2023/1T2023.zip": b"",
        "d/2023/1T 2023.zip": make_zip(
            {"in/a.CSV": b"REG;DESC;VALOR;ANO\n7;Evento;1.234,5;1999\n7;Caixa;1;1999\n"}
        ),
        "d/2023/2T2023.zip": make_zip({"note.txt": b"no statement"}),
        "d/2023/2T 2023.zip": make_zip({"b.csv": b"DESC;EXTRA\nEvento;x\n"}),
    }
    with caplog.at_level(logging.INFO, "claimbook"):
        result = ingest(input_archives)

    parsed_csv = by_hand.read_csv_output(get_published_path(spark, tmp_path))
    assert parsed_csv.header[6:] == ["ARQUIVO_ORIGEM", "ANO", "DESC", "REG", "VALOR"]
    leading_fields = [
        "d/2023/1T 2023.zip",
        "7",
        "Evento",
        "1234,50",
        "2023",
        "1T",
        "a.CSV",
    ]
    assert [list(row) for row in parsed_csv.rows] == [
        [*leading_fields, "1999", "Evento", "7", "1.234,5"]
    ]
    assert (
        result.n_rows == 1
        and "1 quarters have no sound archive (missing)" in caplog.text
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/skipped"),
        [("d/2023/1T2023.zip", None, "damaged_archive")],
    )
    selection_df = read_table(spark, f"{tmp_path}/selection").select(
        "trimestre", "outcome", "n_damaged"
    )
    assert_same_rows(
        selection_df, [("1T", "found", 1), ("2T", "found", 0), ("3T", "missing", 0)]
    )


def test_summary_report(spark, filled_dir, tmp_path, caplog):
    labels = by_hand.group_by_key(
        (row[2], row[4:6]) for row in by_hand.providers(filled_dir)
    )
    amounts_by_label = by_hand.group_by_key(
        ((name or "OPERADORA DESCONHECIDA", state or "ND"), float(amount))
        for _, key, _, _, amount, _, _ in by_hand.expenses(
            filled_dir, ("REG", "CD_OPS", "CNPJ")
        )
        if amount is not None and amount > 0
        for name, state in labels.get(key, [(None, None)])
    )
    expected = [
        (
            *label,
            sum(amounts),
            statistics.mean(amounts),
            statistics.stdev(amounts) if len(amounts) > 1 else None,
        )
        for label, amounts in amounts_by_label.items()
    ]
    with caplog.at_level(logging.INFO, "claimbook"):
        assert_same_rows(
            jobs.summary_report(spark, filled_dir, str(tmp_path)), expected
        )

    parsed_csv = by_hand.read_csv_output(get_published_path(spark, tmp_path))
    assert parsed_csv.header == [
        "Razao_Social",
        "UF",
        "Total_Despesas",
        "Media_Trimestral",
        "Desvio_Padrao",
    ]
    assert not set(".E") & set(
        "".join(text for row in parsed_csv.rows for text in row[2:])
    )
    output_rows = [
        (
            *row[:2],
            *(float(text.replace(",", ".")) if text else None for text in row[2:]),
        )
        for row in parsed_csv.rows
    ]
    assert_same_rows(output_rows, expected)
    assert output_rows == sorted(output_rows, key=lambda row: -row[2])
    assert f"3. {output_rows[2][0]}" in caplog.text


@pytest.mark.parametrize(
    ("registry_files", "name"),
    [
        (None, "SEM CADASTRO"),
        ({"r.csv": b""}, "SEM CADASTRO"),
        ({"r.csv": b"REG;UF\n1;SP\n"}, "ERRO COLUNAS"),
        ({"r.csv": b"REG;NOME\n"}, "OPERADORA DESCONHECIDA"),
    ],
)
def test_summary_report_fallback_name_reflects_registry_status(
    spark, tmp_path, registry_files, name
):
    registry = registry_files and open_registry(
        make_landed_files_df(spark, registry_files)
    )
    summary_df = write_summary_report(
        ClaimFiles(make_landed_files_df(spark, CLAIMS)), registry, str(tmp_path)
    )
    assert_same_rows(summary_df, [(name, "ND", 6.0, 3.0, 2**0.5)])


def test_jobs_raise_before_writing_without_valid_claim_files(spark, tmp_path):
    claims = ClaimFiles(
        make_landed_files_df(spark, {"c.csv": b"OPERADORA;VALOR\n1;1\n"})
    )
    with pytest.raises(MissingInputError):
        write_summary_report(claims, None, str(tmp_path))
    with pytest.raises(MissingInputError):
        write_placeholder_registry(claims, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_placeholder_registry_covers_all_keys_and_preserves_real_registry(
    spark, filled_dir, tmp_path
):
    real_registry_path = tmp_path / "cadastro.csv"
    real_registry_path.write_bytes(REGISTRY["r.csv"])
    keys = sorted(
        by_hand.read_claim_keys(filled_dir), key=lambda key: (key is not None, key)
    )
    expected = [
        (
            key,
            f"OPERADORA TESTE {n} LTDA",
            f"00.000.000/{999 + n}-00",
            STATES[(n - 1) % 8],
            "Cooperativa Médica",
        )
        for n, key in enumerate(keys, 1)
    ]
    result_df = jobs.placeholder_registry(spark, filled_dir, str(tmp_path))
    assert_same_rows(result_df, expected)

    folder = get_published_path(spark, tmp_path)
    assert (
        ";".join(by_hand.read_csv_output(folder, "latin-1").header)
        == "Registro_ANS;Razao_Social;CNPJ;UF;Modalidade"
    )
    assert_same_rows(
        conform_providers(open_first_available(spark, [folder])).select(
            result_df.columns
        ),
        expected,
    )
    assert real_registry_path.read_bytes() == REGISTRY["r.csv"]


def test_warehouse_load_populates_sql_tables(spark, data_dir, tmp_path):
    providers = [row[2:] for row in by_hand.providers(data_dir)]
    expenses = [row[1:] for row in by_hand.expenses(data_dir)]
    names_by_key = by_hand.group_by_key(
        (row[0], row[2]) for row in providers if row[0] is not None
    )
    amounts_by_name = by_hand.group_by_key(
        (name, line[3]) for line in expenses for name in names_by_key.get(line[0], ())
    )
    totals = [
        (name, by_hand.total(amounts)) for name, amounts in amounts_by_name.items()
    ]
    top_providers = sorted(
        totals, key=lambda row: (row[1] is None, -(row[1] or 0), row[0] or "")
    )[:5]

    result_df = jobs.warehouse_load(spark, data_dir, str(tmp_path), "loaded")
    assert_same_rows(
        result_df.drop("uf"),
        [(rank, *row) for rank, row in enumerate(top_providers, 1)],
    )
    assert_same_rows(spark.sql("SELECT * FROM loaded.operadoras"), providers)
    stored_df = spark.table("loaded.despesas")
    assert_same_rows(stored_df.drop("id", "recebido_em"), expenses)
    assert stored_df.select("id").dropna().distinct().count() == len(expenses)


def test_warehouse_load_is_idempotent_and_preserves_data_on_invalid_input(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    claims = ClaimFiles(make_landed_files_df(spark, CLAIMS))
    registry = open_registry(make_landed_files_df(spark, REGISTRY))
    initial_report = load_warehouse(warehouse, claims, registry)
    assert (initial_report.n_rows, initial_report.not_refreshed) == (
        {"operadoras": 1, "despesas": 3},
        [],
    )
    assert load_warehouse(warehouse, claims, registry) == initial_report

    invalid_files_df = make_landed_files_df(spark, {"x.csv": b"REG;X\n1;2\n"})
    report = load_warehouse(
        warehouse, ClaimFiles(invalid_files_df), open_registry(invalid_files_df)
    )
    assert (report.n_rows, report.not_refreshed) == (
        initial_report.n_rows,
        ["operadoras", "despesas"],
    )


def test_full_run(spark, filled_dir):
    amounts_by_key = by_hand.group_by_key(
        (by_hand.whole(claim[2]), claim[4])
        for claim in by_hand.read_all_claims(filled_dir)
    )
    expected = []
    for n, key in enumerate(
        sorted(amounts_by_key, key=lambda key: (key is not None, key)), 1
    ):
        amounts = amounts_by_key[key]
        positive_amounts = [
            amount for amount in amounts if amount is not None and amount > 0
        ]
        expected.append(
            (
                key,
                f"OPERADORA TESTE {n} LTDA",
                len(amounts),
                by_hand.total(amounts),
                by_hand.total(positive_amounts),
            )
        )
    assert_same_rows(jobs.full_run_with_restart(spark, filled_dir), expected)


def test_full_run_resumes_after_interruption(spark, tmp_path, stop_before_publishing):
    inputs = make_landed_files_df(spark, {}), make_landed_files_df(
        spark,
        {"b.csv": ALIASED_COLUMNS_CSV, "shadow.csv": b"DESC;_metadata\nCaixa;x\n"},
    )
    workspace = Workspace(spark, str(tmp_path))
    claims_path = workspace.ingest(*inputs).folder
    with stop_before_publishing("summary"):
        workspace.run(*inputs)
    assert workspace.claims.current() == claims_path
    assert list(tmp_path.glob("summary/*/*.csv")) and workspace.report.current() is None

    assert workspace.run(*inputs) == ["summary", "load"]
    assert workspace.run(*inputs) == []
    expected = [
        (1, "OPERADORA TESTE 1 LTDA", 1, 7.01, 7.01),
        (8, "OPERADORA TESTE 2 LTDA", 1, None, None),
    ]
    assert_same_rows(workspace.compare_outputs(), expected)

    no_claims_df = make_landed_files_df(spark, {"a.csv": b"REG;DESC\n1;Caixa\n"})
    assert len(workspace.run(inputs[0], no_claims_df)) == 4
    assert workspace.compare_outputs().isEmpty()
    assert Workspace(spark, str(tmp_path), period_from_file_name=True).run(
        inputs[0], no_claims_df
    ) == ["load"]


def test_stages_raise_on_missing_input(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    empty_df = make_landed_files_df(spark, {})
    for stage in (workspace.derive_placeholders, workspace.summarize, workspace.load):
        with pytest.raises(MissingInputError):
            stage()
    with pytest.raises(MissingInputError):
        workspace.run(empty_df, empty_df)


def test_dashboard_writes_single_json_document(spark, awkward_dir, tmp_path):
    rows = sorted(
        rankings.dashboard_statistics(spark, awkward_dir, str(tmp_path)).collect()
    )
    (file,) = Path(get_published_path(spark, tmp_path)).glob("*.json")
    assert json.loads(file.read_bytes()) == {
        "total_geral": rows[0].total_geral,
        "media_despesa": rows[0].media_despesa,
        "top_estados": [{"uf": row.uf, "total": row.total} for row in rows],
    }


def test_history_documents(spark, data_dir, tmp_path):
    def get_recency_key(line):
        return (
            line["ano"] is not None,
            line["ano"],
            line["trimestre"] is not None,
            line["trimestre"],
            -line["id"],
        )

    sorted_lines = sorted(
        by_hand.table(data_dir, "despesas"), key=get_recency_key, reverse=True
    )
    lines_by_key = by_hand.group_by_key(
        (line["registro_ans"], line) for line in sorted_lines
    )
    names_by_key = by_hand.group_by_key(
        (row["registro_ans"], row["razao_social"])
        for row in by_hand.table(data_dir, "operadoras")
    )
    fields = ("ano", "trimestre", "valor_despesa", "descricao")
    expected = []
    for key in set(names_by_key) - {None}:
        name, provider_lines = min(
            set(names_by_key[key]) - {None}, default=None
        ), lines_by_key.get(key, [])
        for chunk_number, start in enumerate(
            range(0, len(provider_lines) or 1, 1000), 1
        ):
            chunk = [
                {field: line[field] for field in fields}
                for line in provider_lines[start : start + 1000]
            ]
            total = by_hand.total(line["valor_despesa"] for line in chunk)
            expected.append(
                (
                    key,
                    chunk_number,
                    name,
                    len(chunk),
                    total,
                    {"operadora": name, "despesas": chunk},
                )
            )

    result = collect_rows(lookups.history_documents(spark, data_dir, str(tmp_path)))
    assert_same_rows(
        [(*row[:-1], json.loads(row[-1], parse_float=Decimal)) for row in result],
        expected,
    )
    json_lines = b"".join(
        file.read_bytes()
        for file in Path(get_published_path(spark, tmp_path)).glob("*.json")
    ).splitlines()
    documents = [
        (json.loads(line, parse_float=Decimal)["documento"],) for line in json_lines
    ]
    assert_same_rows(documents, [row[-1:] for row in expected])
