"""End-to-end CLI tests, from ingesting a landing directory to querying the results."""

import json

import pytest

from claimbook.cli import main
from claimbook.sinks.versions import read_table
from tests.awkward import make_zip

HEADER = "REG_ANS;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n"
FIRST_QUARTER = (
    "1;Evento;0;100\n2;Evento;0;400\n2;Sinistro;0;600\n9;Evento;0;20\n1;Receita;0;5\n"
)
THIRD_QUARTER = "1;Evento;0;150\n3;Evento;0;50\n3;Evento;0;-20\n"
REGISTRY = (
    "Registro_ANS;Razao_Social;UF\n1;ALFA;SP\n2;BETA;RJ\n3;ALFA;MG\n4;MÉDICA;SP\n"
)


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cli")
    (root / "landing").mkdir()
    (root / "landing" / "1T2023.zip").write_bytes(
        make_zip({"1T2023.csv": (HEADER + FIRST_QUARTER).encode()})
    )
    (root / "landing" / "3T 2023.csv").write_text(HEADER + THIRD_QUARTER)
    (root / "registry.csv").write_text(REGISTRY, "latin-1")
    options = [
        "--registry",
        f"{root}/registry.csv",
        "--amount-column",
        "vl_saldo_final",
        "--period-from-file-name",
    ]
    assert main(["run", f"{root}/landing", f"{root}/out", *options]) == 0
    return f"{root}/out"


@pytest.fixture
def ask(workspace, capsys):
    def run_command(command, *arguments):
        assert main([command, workspace, *arguments]) == 0
        return [
            tuple(json.loads(line).values())
            for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_report_commands(ask):
    assert ask("top-growth") == [
        (1, 1, "ALFA", 100, 150, 50),
        (2, 2, "BETA", 1000, 0, -100),
    ]
    assert ask("top-growth", "--year", "2022") == []
    assert ask("state-distribution") == [
        (1, "RJ", 1000, 500),
        (2, "SP", 250, 125),
        (3, "MG", 30, 15),
    ]
    assert ask("above-average") == [(2, "BETA", 2)]
    assert ask("top-providers") == [(1, "BETA", "RJ", 1000), (2, "ALFA", "MG", 280)]
    states = [
        {"uf": "RJ", "total": 1000},
        {"uf": "SP", "total": 250},
        {"uf": "MG", "total": 30},
    ]
    assert ask("statistics") == [(1300, 1300 / 7, states)]


def test_lookup_commands(ask):
    assert [row[0] for row in ask("providers")] == [1, 3, 2, 4]
    assert [row[0] for row in ask("providers", "--search", "m_dica")] == [4]
    assert ask("providers", "--page", "2000000000") == []
    assert ask("provider", "4") == [(4, "000000", "MÉDICA", "SP", "Desconhecida")]
    assert [row[:3] for row in ask("history", "1")] == [
        (2023, "3T", 150),
        (2023, "1T", 100),
    ]
    assert ask("history", "4") == []


@pytest.mark.parametrize("max_direct_offset", [0, 100])
def test_shallow_and_deep_pagination_return_same_page(
    ask, monkeypatch, max_direct_offset
):
    monkeypatch.setattr(
        "claimbook.analytics.lookups.MAX_DIRECT_OFFSET", max_direct_offset
    )
    assert [row[0] for row in ask("providers", "--page", "2", "--limit", "2")] == [2, 4]


def test_invalid_requests_return_error_exit_code(workspace, tmp_path):
    assert main(["provider", workspace, "9"]) == 1
    assert main(["history", workspace, "9"]) == 1
    assert main(["providers", workspace, "--limit", "101"]) == 1
    assert main(["providers", workspace, "--page", "0"]) == 1
    assert main(["statistics", str(tmp_path)]) == 1
    assert main(["summary", str(tmp_path)]) == 1
    assert main(["query", "nothing", str(tmp_path)]) == 1


def test_run_deduplicates_archives_per_quarter_and_falls_back_if_corrupt(
    spark, tmp_path, capsys
):
    folder = tmp_path / "landing" / "_late" / "2022"
    archive = make_zip({"_a.csv": (HEADER + "1;Evento;7;0\n").encode()})
    folder.mkdir(parents=True)
    for name, content in {
        "1T2022": archive,
        "1T 2022": archive,
        "2T2022": b"",
        "2T 2022": archive,
    }.items():
        (folder / f"{name}.zip").write_bytes(content)
    assert (
        main(
            [
                "run",
                f"{tmp_path}/landing",
                f"{tmp_path}/out",
                "--one-archive-per-quarter",
                "2022",
            ]
        )
        == 0
    )
    assert main(["history", f"{tmp_path}/out", "1"]) == 0
    history_rows = [
        tuple(json.loads(line).values())[:3]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert history_rows == [(2022, "2T", 7), (2022, "1T", 7)]
    selection_df = read_table(spark, f"{tmp_path}/out/claims/selection").select(
        "trimestre", "outcome", "n_damaged"
    )
    assert sorted(selection_df.collect()) == [
        ("1T", "found", 0),
        ("2T", "found", 1),
        ("3T", "missing", 0),
    ]
    skipped_df = read_table(spark, f"{tmp_path}/out/claims/skipped")
    assert skipped_df.collect() == [
        (f"file:{folder}/2T2022.zip", None, "damaged_archive")
    ]


def test_lists_and_runs_queries_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "market_average" in capsys.readouterr().out
    assert main(["query", "market_average", awkward_dir, "--save", str(tmp_path)]) == 0
    assert read_table(spark, str(tmp_path)).count() == 8


def test_job_rerun_is_idempotent(spark, awkward_dir, tmp_path, capsys):
    results = []
    for _ in range(2):
        assert (
            main(["query", "complete_registry", awkward_dir, "--output", str(tmp_path)])
            == 0
        )
        results.append(
            (sorted(capsys.readouterr().out.split("\n")), sorted(tmp_path.rglob("*")))
        )
    assert results[0] == results[1]
    assert (
        main(["query", "market_average", awkward_dir, "--output", str(tmp_path)]) == 1
    )
