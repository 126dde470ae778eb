"""Tests for reading directories, archives and CSV files."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from claimbook.errors import MissingInputError
from claimbook.functions.roles import Role, StatementRoles
from claimbook.sources import statements
from claimbook.sources.archives import unpack
from claimbook.sources.delimited import (
    LATIN_1,
    UTF_8,
    parse_all_records,
    open_files,
    parse_data_records,
)
from claimbook.sources.files import scan_files
from claimbook.sources.registry import conform_providers, open_first_available
from tests import by_hand
from tests.awkward import (
    STATEMENT_CSV,
    make_landed_files_df,
    enumerate_strings,
    make_zip,
)
from tests.compare import assert_same_rows, collect_rows


def random_csv(seed: int, n_records: int, encoding: str = LATIN_1) -> bytes:
    rng = random.Random(seed)
    values = enumerate_strings('a;"\n\ré ', 3)
    buffer = io.StringIO()
    quoting = rng.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL))
    writer = csv.writer(
        buffer,
        delimiter=";",
        quoting=quoting,
        lineterminator=rng.choice(("\n", "\r\n")),
    )
    writer.writerows(rng.choices(values, k=rng.randrange(4)) for _ in range(n_records))
    return buffer.getvalue().encode(encoding)


@pytest.mark.parametrize("encoding", [LATIN_1, UTF_8])
def test_parsed_records_match_stdlib_csv(spark, as_if_large, encoding):
    contents = {str(seed): random_csv(seed, seed % 12, encoding) for seed in range(200)}
    contents |= {
        f"plain {width}": (b"a;" + b"b" * width + b'\r\n"c\n";d\r\n') * 3
        for width in range(120, 130)
    }
    expected = []
    for path, content in contents.items():
        sheet = by_hand.Sheet.parse(content, encoding)
        expected.append(
            (path, True, sheet.header) if sheet.header else (path, None, None)
        )
        expected += [(path, False, row) for row in sheet.rows]
    records_df = parse_all_records(
        open_files(make_landed_files_df(spark, contents), encoding)
    )
    assert_same_rows(records_df.select("file_path", "is_header", "fields"), expected)


def test_large_file_is_split_across_partitions_with_long_fields_intact(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    content = b"a;b\n" + b'1;"%b"\n' % (b'x""\n' * 200_000) + b"2;y\n" * 300_000
    records_df = parse_data_records(
        open_files(make_landed_files_df(spark, {"large.csv": content}), LATIN_1)
    )
    partition_stats_df = records_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.length(records_df.fields[1]))
    )
    _, row_counts, max_field_lengths = zip(*partition_stats_df.collect())
    assert (
        sum(row_counts) == 300_001
        and max(row_counts) < 100_000
        and max(max_field_lengths) == 600_000
    )


def test_large_archive_members_are_split_on_record_boundaries(spark):
    members = {f"{seed}.csv": b"\n" * seed + random_csv(seed, 40) for seed in range(30)}
    members |= {"s.csv": STATEMENT_CSV, "notes.bin": bytes(range(256))}
    parts = (
        unpack(make_landed_files_df(spark, {"a.zip": make_zip(members)}), part_bytes=16)
        .dropna()
        .orderBy("part_no")
        .collect()
    )
    for name, content in members.items():
        member_parts = [part for part in parts if part.member_path == name]
        assert (
            len(member_parts) > 3
            and b"".join(part.content for part in member_parts) == content
        )
        if name.endswith(".csv"):
            expected = by_hand.Sheet.parse(content)
            sheets = [
                by_hand.Sheet.parse(part.header_bytes + part.content)
                for part in member_parts
            ]
            assert all(sheet.header == expected.header for sheet in sheets)
            assert [row for sheet in sheets for row in sheet.rows] == expected.rows


def test_corrupt_archives_do_not_fail_job(spark):
    # Simulate corruption: truncate a valid archive at every offset and flip bits in each byte in turn.
    valid_zip = make_zip({"é.csv": STATEMENT_CSV})
    contents = {f"cut {offset}": valid_zip[:offset] for offset in range(len(valid_zip))}
    for offset, byte in enumerate(valid_zip):
        contents |= {
            f"{mask} {offset}": valid_zip[:offset]
            + bytes([byte ^ mask])
            + valid_zip[offset + 1 :]
            for mask in (1, 4, 0xFF)
        }
    parts = unpack(make_landed_files_df(spark, contents)).collect()
    assert {part.file_path for part in parts} == set(contents)
    assert not any(part.is_sound for part in parts if part.file_path.startswith("cut"))
    assert {part.content for part in parts} == {None, STATEMENT_CSV}


def test_scan_is_recursive_and_preserves_file_names(spark, tmp_path):
    (tmp_path / "a b" / "c").mkdir(parents=True)
    for name in ("a b/c/1T 2023+x%20y.CSV", "z.csv", "z.csv.bak"):
        (tmp_path / name).write_bytes(STATEMENT_CSV)
    statements_df = statements.open_statements(
        files=scan_files(spark, str(tmp_path), "csv")
    )
    assert_same_rows(
        statements_df.select("arquivo_origem"), [("1T 2023+x%20y.CSV",), ("z.csv",)]
    )
    with pytest.raises(MissingInputError):
        scan_files(spark, str(tmp_path / "nowhere"), "csv")


def test_scan_includes_hidden_and_empty_files_but_skips_uncommitted_files(
    spark, tmp_path
):
    contents = dict.fromkeys(
        ("a.csv", "_b.csv", ".c.csv", "_lote/d.csv", "x=1/[e]*.csv"), STATEMENT_CSV
    ) | {"0.csv": b""}
    for name, content in (
        contents | {"out/_temporary/0/part.csv": STATEMENT_CSV, ".a.csv.crc": b"?"}
    ).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    files_df = scan_files(spark, str(tmp_path), "csv").select("file_path", "file_bytes")
    assert_same_rows(
        files_df,
        [(f"file:{tmp_path}/{name}", content) for name, content in contents.items()],
    )
    assert scan_files(spark, str(tmp_path), "zip").isEmpty()


def test_explicit_amount_column_overrides_first_balance_column(spark):
    statements_df = statements.open_statements(
        files=make_landed_files_df(spark, {"a.csv": STATEMENT_CSV})
    )
    records_df = statements.statement_records(
        statements_df, StatementRoles(amount=Role.named("VL_SALDO_FINAL"))
    )
    assert (
        statements.filter_claims(records_df).filter("registro = '1'").first().valor == 9
    )


def test_registry_is_read_from_first_available_location(spark, tmp_path):
    contents = {
        "empty.csv": b"\n",
        "commas.csv": b"REG,NOME,CNPJ\n07,SA\xdaDE,001\n",
        "last.csv": b"REG;NOME\n8;B\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    locations = [str(tmp_path / name) for name in ("missing.csv", *contents)]
    providers_df = conform_providers(open_first_available(spark, locations)).drop(
        "file_path", "landed_at"
    )
    assert collect_rows(providers_df) == [(7, "001", "SAÚDE", "ND", "Desconhecida")]
    assert open_first_available(spark, locations[:2]) is None
