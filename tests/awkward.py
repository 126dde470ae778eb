"""Small edge-case tables for the tests. All data is synthetic, including the corrupt files."""

import io
import random
import zipfile
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimbook.sources.tables import SCHEMAS

NEW_YEAR = datetime(2023, 1, 1, tzinfo=UTC)
MAX_AMOUNT = Decimal("9999999999999999.99")

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp": pa.timestamp("us", "UTC"),
}
_NAMES = (
    *(
        "ALFA",
        "alfa",
        " ALFA ",
        "ALFE",
        "BETA SAÚDE",
        "Beta Saúde",
        "MÉDICA",
        "100% VIDA",
        "A_B",
        "A\\B",
        "(SUL)",
    ),
    *(
        "DUAS\nLINHAS",
        "\N{HOSPITAL} SUL",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "OPERADORA DESCONHECIDA",
        "",
        None,
    ),
)
_SEARCH_TERMS = (
    None,
    "",
    " ",
    "%",
    "_",
    "__",
    "a",
    "Alf",
    "médica",
    "m_dica",
    "\\",
    "(",
    "a%a",
    "s_l",
    "_ sul",
    ".",
    "zzzz",
)
_STATES = ("SP", "SP", "sp", "RJ", "MG", "BA", "PE", "ND", "", None)
_CATEGORIES = ("Seguradora", "Filantropia", "Desconhecida", None)
_KEY_TEXTS = (
    "1",
    "01",
    "1.0",
    " 2 ",
    "+2",
    "3E0",
    "0.3e1",
    "-4",
    "2.5",
    "N/I",
    "9223372036854775808",
    None,
)
_AMOUNT_TEXTS = (
    "1.234,56",
    "12.5",
    "-0,005",
    "0,004",
    "1,5E+02",
    " 7 ",
    "nan",
    "5,00-",
    "99999999999999999,00",
    None,
)
_DESCRIPTIONS = (
    "Evento",
    " EVENTO\t médico\n",
    "sinistro; retido",
    "Receita",
    "Receita de eventos",
    "Caixa",
    "",
    None,
)

STATEMENT_CSV = (
    " reg_ans ;Descrição;VL_SALDO_INICIAL;VL_SALDO_FINAL\r\n"
    "1;Eventos médicos;1.234,56;9,00\r\n"
    '02;"sinistros; ""retidos""\nem duas linhas";-10,00;9,00\r\n'
    "\r\n"
    "3;Receita;5,00;9,00\r\n"
    '4;"";5,00;9,00\r\n'
    "5;EVENTO;abc;9,00\r\n"
    "6;EVENTO;1,00;9,00;extra\r\n"
    "6;EVENTO;1,00;9,00;\r\n"
    'N/I;evento de 5" \\ ;2,00;"a\r\nb"\r\n'
    "7;EVENTO"
).encode("latin-1")
ALIASED_COLUMNS_CSV = b'\n"ANO";"TRI";"CD_OPS";"DESC_CONTA";"VALOR"\n"2022";"2T";"1.0";"Sinistro";"7,005"\n"";"";"8";"evento";""\n'


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    """Return every string over ``alphabet`` up to ``max_length``, including the empty string."""
    return [
        "".join(letters)
        for length in range(max_length + 1)
        for letters in product(alphabet, repeat=length)
    ]


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, name: str, rows) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_landed_files_df(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    """Build a DataFrame of landed files from a mapping of path to content."""
    return make_df(spark, "statement_files", make_file_rows(contents))


def write_tables(data_dir: Path, rows_by_table: dict) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_file_rows(contents: dict[str, bytes]) -> list[tuple]:
    """Build landed-file rows from a mapping of path to content."""
    return [(path, NEW_YEAR, content) for path, content in contents.items()]


def make_expense_rows(records) -> list[tuple]:
    """Build expense table rows from (key, year, quarter, amount) tuples."""
    return [
        (
            row_id,
            key,
            quarter,
            year,
            None if amount is None else Decimal(str(amount)),
            None,
            None,
            NEW_YEAR,
        )
        for row_id, (key, year, quarter, amount) in enumerate(records, 1)
    ]


def tables() -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "statement_archives": _make_archive_rows(),
        "statement_files": _make_statement_file_rows(),
        "consolidated_files": _make_consolidated_file_rows(),
        "registry_files": _registry(),
        "statement_lines": _random_statement_lines(rng),
        "operadoras": _providers(rng),
        "despesas": _expenses(rng),
        "operadora_updates": _random_updates(rng),
        "provider_requests": _random_requests(rng),
    }


def _make_archive_rows() -> list[tuple]:
    valid_zip = make_zip(
        {
            "d/": b"",
            "d/regiões/1T2023.CSV": STATEMENT_CSV,
            "b.csv": ALIASED_COLUMNS_CSV,
            "e.csv": b"",
            "n.txt": b"\xff\0",
        }
    )
    bad_crc_zip = make_zip(
        {"a.csv": STATEMENT_CSV, "n.txt": b"intact"}, zipfile.ZIP_STORED
    ).replace(b"intact", b"broken")
    return make_file_rows(
        {
            "a/2023/1T2023.zip": valid_zip[:-30],
            "a/2023/1T 2023.zip": valid_zip,
            "a/2023/Demonstracoes_Contabeis_1T2023.zip": b"",
            "a/2023/2T2023.zip": bad_crc_zip,
            "a/2023/2T 2023.zip": b"not an archive",
            "b/2023/other.zip": valid_zip,
            "b/12023/1T2023.zip": make_zip({"only.txt": b"note"}),
            "2023/3T2023.zip": make_zip({}),
            "1T2023.zip": valid_zip,
        }
    )


def _make_statement_file_rows() -> list[tuple]:
    return make_file_rows(
        {
            "x/3T 2023+a%20b.Csv": STATEMENT_CSV,
            "x/renamed.csv": ALIASED_COLUMNS_CSV,
            "x/old.csv.bak": STATEMENT_CSV,
            "empty.csv": b"",
            "blank.csv": b"\n\r\n" * 10,
            "header.csv": b"REG;DESC;SO.AQUI `1`",
            "twice.csv": b"REG;Desc;DESC \n1;evento;evento\n",
            "no_description.csv": b"REG;VALOR\n1;2,00\n",
            "no_key.csv": b"DESCRICAO;;ARQUIVO_ORIGEM;LINHA_VALOR\nevento;x;own.csv;3,00\n \n",
            "no_amount.csv": b"REG;DESCRICAO\n9;#sinistro\n",
            "mark.csv": "REG_ANS;DESCRICAO;VALOR\n1;Evento médico;1,00\n".encode(
                "utf-8-sig"
            ),
            "discount.csv": b"REG;VL_DESCONTO;DESCRICAO;VALOR\n1;0,00;evento;1,00\n",
        }
    )


def _make_consolidated_file_rows() -> list[tuple]:
    csv_with_periods = (
        "REG_ANS;DESCRICAO;VL_SALDO_INICIAL;ANO;TRIMESTRE;ARQUIVO_ORIGEM\n"
        '1;"é;\n""x""";10,505;2023.0;3T;a 2T 2022 4T2021.csv\n'
        "01;x;1.000,00;;;5T2023.csv\n"
        ";x;4,00;99999999999;1t;\n"
        "2;x;-1,00; 2021 ;2T ;2t2021.csv\n"
        "2;x;1E2;2021;2T;1T0023.csv\n"
        "77;x;3,00;2021;2T;b.csv\n"
    )
    return make_file_rows(
        {
            "1.csv": csv_with_periods.encode(),
            "2.csv": b"CNPJ;CD_OPS;PLANO;VL_DESPESA\r\n3;2;ouro;5,00\r\n1.2/3;3;12;6,00\r\n\r\n",
            "3.csv": b"OPERADORA;VALOR\n1;2,00\n",
            "4.csv": b"REG;MONTANTE\n55;2,00\n",
            "5.csv": b"REG;VALOR",
            "6.csv": b"",
            "7.csv": b"REG;VALOR\n1;8\n",
        }
    )


def _registry() -> list[tuple]:
    header = "Registro_ANS;Razao_Social;CNPJ;UF;Modalidade\n"
    snapshots = {
        (1, "local"): header
        + "1;ALFA;007;SP;X\n01;ALFA;007;SP;X\n2;SAÚDE\n3;GAMA;1;RJ;X;\n4;DELTA;;MG;\n;SEM CHAVE;;;",
        (1, "download"): header + "1.0;ALFA;007;SP;Y\n2;SAÚDE;;RJ\n5;NOVA;;;\n",
        (2, "local"): "\n",
        (2, "download"): 'cd_ops,denominacao,cnpj, estado \n3,"A, B; C",1,BA\n2,,2,\n',
        (3, "local"): "Registro_ANS;Razão Social\n77;IGNORADA\n",
        (3, "download"): header + "77;NUNCA LIDA;;;\n",
        (4, "local"): '"REG;X",NOME\n6,SEM ESTADO\n',
        (4, "download"): header,
        (5, "download"): "",
    }
    return [
        (f"{kind}/{volume}.csv", volume, kind, NEW_YEAR, text.encode("latin-1"))
        for (volume, kind), text in snapshots.items()
    ]


def _random_boundary_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp within a microsecond of a day, quarter, one-week inactivity or deadline boundary."""
    days = rng.choice((-400, 0, 7, 14, 22, 90, 180, 181, 270, 273, 363, 365))
    return NEW_YEAR + timedelta(days=days, microseconds=rng.choice((-1, 0, 0, 1)))


def _random_provider_record(rng: random.Random) -> tuple:
    tax_id = rng.choice(
        ("11.222.333/0001-44", "11222333000144", "0" * 14, "000000", None, None, None)
    )
    return tax_id, rng.choice(_NAMES), rng.choice(_STATES), rng.choice(_CATEGORIES)


def _random_statement_lines(rng: random.Random) -> list[tuple]:
    choices = (
        (2022, 2023, 2023, 2023, 23, 2**31 - 1, None),
        ("1T", "2T", "3T", "3T", "4T", "3t", "", None),
        _KEY_TEXTS,
        ("41", "41", "41", "41 ", None),
        _DESCRIPTIONS,
        _AMOUNT_TEXTS,
        _AMOUNT_TEXTS,
    )
    lines = [
        (
            f"{folder}/x.csv",
            line_no,
            NEW_YEAR + timedelta(days=rng.randrange(2)),
            *map(rng.choice, choices),
        )
        for folder in ("a", "B", "é")
        for line_no in range(200)
    ]
    return lines + lines[::7] + lines[:1] * 100


def _providers(rng: random.Random) -> list[tuple]:
    rows = [
        (key, *_random_provider_record(rng))
        for key in (*range(40), 1, 1, 2, 3, -5, 2**63 - 1, None, None)
    ]
    return rows + rows[3:6] + [(41, None, "CÓPIA", "SP", None)] * 25


def _expenses(rng: random.Random) -> list[tuple]:
    keys = (*range(30), *[1] * 15, -5, 41, 90, 91, 2**63 - 1, None, None)
    periods = [
        (year, quarter)
        for year in (2022, 2023, 2023)
        for quarter in ("1T", "2T", "3T", "4T")
    ] * 4
    periods += [
        (23, "1T"),
        (2**31 - 1, "4T"),
        (None, "3T"),
        (2023, "1t"),
        (2023, "2T "),
        (2023, ""),
        (2023, None),
    ]
    records = []
    for _ in range(700):
        amount = Decimal(round(rng.lognormvariate(9, 1))) / 100
        edge_amount = rng.choice(
            (None, Decimal(0), -amount, amount * 1000, Decimal(5), Decimal(5))
        )
        records.append(
            (
                rng.choice(keys),
                *rng.choice(periods),
                edge_amount if rng.random() < 0.3 else amount,
            )
        )
    records += [
        (31, 2023, "1T", None),
        (32, 1000, "1T", Decimal(1)),
        (32, 2022, "1T", Decimal(2)),
    ]
    records += [(33, 9999, "4T", MAX_AMOUNT)] * 12 + [(34, 2021, "1T", -MAX_AMOUNT)]
    records += [
        (35, 2023, quarter, Decimal("0.10")) for quarter in ("1T", "2T", "3T", "4T")
    ]
    records += [(36, 2023, "2T", Decimal("-0.01"))] + [
        (36, 2023, "2T", Decimal(0))
    ] * 19
    texts = (
        *_DESCRIPTIONS,
        '"',
        '""',
        "a\\",
        "a\rb",
        "a\r\nb",
        "\r",
        " ",
        "#",
        "NULL",
        "\N{HOSPITAL}",
    )
    return [
        (
            index * 3 - 50,
            key,
            quarter,
            year,
            amount,
            rng.choice(texts),
            rng.choice(texts),
            _random_boundary_timestamp(rng),
        )
        for index, (key, year, quarter, amount) in enumerate(records)
    ]


def _random_updates(rng: random.Random) -> list[tuple]:
    records = [_random_provider_record(rng) for _ in range(5)] + [(None,) * 4]
    keys = (*range(2, 12), 90, 95, None)
    rows = [
        (
            update_id,
            rng.choice(keys),
            *rng.choice(records),
            rng.random() < 0.7,
            _random_boundary_timestamp(rng),
            NEW_YEAR,
        )
        for update_id in range(60)
    ]
    rows += [
        (
            100 + day,
            1,
            *records[day % 47 < 3],
            True,
            NEW_YEAR + timedelta(days=day * 2),
            NEW_YEAR,
        )
        for day in range(120)
    ]
    return rows + rows[::5]


def _random_requests(rng: random.Random) -> list[tuple]:
    pages = (
        (None, None),
        (2, 3),
        (1, 100),
        (3, None),
        (0, 5),
        (1, 0),
        (1, 101),
        (2**31 - 1, 100),
    )
    requests = [
        ("list", term, *page, None) for term in _SEARCH_TERMS for page in pages
    ] + [("list", None, 1, 2, None)] * 40
    for route in ("detail", "history"):
        requests += [
            (route, None, None, None, key) for key in (1, 1, 1, 3, 39, 90, 99, None)
        ]
    rng.shuffle(requests)
    return [
        (request_id, NEW_YEAR, *request) for request_id, request in enumerate(requests)
    ]
