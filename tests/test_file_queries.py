"""Test file-based queries against a pure-Python reference implementation."""

import re
from collections import Counter

from claimbook.plans.ingest import read_statement_union
from claimbook.queries import files, quality, registry, streams
from claimbook.sinks.versions import read_table
from tests import by_hand
from tests.compare import assert_same_rows


def test_archive_members_are_listed_and_stored_byte_for_byte(spark, data_dir, tmp_path):
    expected_listing, expected_contents = [], []
    for archive in by_hand.table(data_dir, "statement_archives"):
        path = archive["file_path"]
        members = by_hand.members(archive["file_bytes"])
        if members is None:
            expected_listing.append((path, None, "damaged", None, None))
        for name, content in members or ():
            expected_listing.append(
                (path, name, "ok", len(content), name.lower().endswith(".csv"))
            )
            expected_contents.append((path, name, content))
    assert_same_rows(
        files.archive_members(spark, data_dir, str(tmp_path)), expected_listing
    )
    assert_same_rows(
        read_table(spark, str(tmp_path))
        .select("file_path", "member_path", "content")
        .dropna(),
        expected_contents,
    )


def test_archive_selection(spark, data_dir):
    validity_by_path = {
        archive["file_path"]: by_hand.members(archive["file_bytes"]) is not None
        for archive in by_hand.table(data_dir, "statement_archives")
    }
    expected = []
    for folder in {
        path.rpartition("/")[0]
        for path in validity_by_path
        if path.split("/")[-2:-1] == ["2023"]
    }:
        for quarter in ("1T", "2T", "3T"):
            names = (
                f"{quarter}2023",
                f"{quarter} 2023",
                f"Demonstracoes_Contabeis_{quarter}2023",
            )
            paths = [
                path
                for name in names
                if (path := f"{folder}/{name}.zip") in validity_by_path
            ]
            if selected_path := next(filter(validity_by_path.get, paths), None):
                expected.append(
                    (
                        folder,
                        quarter,
                        "found",
                        selected_path,
                        paths.index(selected_path),
                    )
                )
            else:
                expected.append(
                    (
                        folder,
                        quarter,
                        "damaged" if paths else "missing",
                        None,
                        len(paths),
                    )
                )
    assert_same_rows(files.archive_selection(spark, data_dir), expected)


def test_archived_statement_records(spark, data_dir):
    expected = by_hand.iter_statement_records(
        by_hand.read_archived_statements(data_dir)
    )
    assert_same_rows(files.archived_statement_records(spark, data_dir), expected)


def test_standalone_statement_records(spark, data_dir):
    expected = [
        record[1:]
        for record in by_hand.iter_statement_records(
            by_hand.read_standalone_statements(data_dir)
        )
    ]
    assert_same_rows(files.loose_statement_records(spark, data_dir), expected)


def test_statement_file_audit(spark, data_dir):
    expected = []
    for file in by_hand.table(data_dir, "statement_files"):
        path, parsed_csv = file["file_path"], by_hand.Sheet.parse(file["file_bytes"])
        n_columns = len(parsed_csv.header)
        width_cmp_counts = Counter(
            (len(row) > n_columns) - (len(row) < n_columns) for row in parsed_csv.rows
        )
        outcome = (
            "ignored"
            if not path.lower().endswith(".csv")
            else "read" if n_columns else "empty"
        )
        counts = (
            (n_columns, width_cmp_counts[0], width_cmp_counts[-1], width_cmp_counts[1])
            if outcome == "read"
            else (None,) * 4
        )
        expected.append((path, path.split("/")[-1], outcome, *counts))
    assert_same_rows(files.statement_file_audit(spark, data_dir), expected)


def test_malformed_records(spark, data_dir):
    standalone = [
        (path, None, parsed_csv)
        for path, _, parsed_csv in by_hand.read_standalone_statements(data_dir)
    ]
    expected = [
        (
            path,
            member,
            "dropped" if len(row) > len(parsed_csv.header) else "padded",
            len(parsed_csv.header),
            len(row),
            row,
        )
        for path, member, parsed_csv in (
            *by_hand.read_archived_statements(data_dir),
            *standalone,
        )
        for row in parsed_csv.rows
        if len(row) != len(parsed_csv.header) and not parsed_csv.has_collision()
    ]
    actual = files.malformed_records(spark, data_dir).collect()
    assert_same_rows(
        [
            (*row[:-1], by_hand.Sheet.parse(row.record.encode("latin-1")).header)
            for row in actual
        ],
        expected,
    )


def test_statement_column_roles(spark, data_dir):
    role_keywords = (
        ["DESC"],
        ["SALDO", "VALOR"],
        ["REG", "CD_OPS"],
        ["REG", "CD_OPS", "CNPJ"],
        ["ANO"],
        ["TRI"],
    )
    expected = [
        (
            path,
            ";".join(parsed_csv.header),
            parsed_csv.has_collision(),
            *(parsed_csv.find(*keywords) for keywords in role_keywords),
        )
        for path, _, parsed_csv in by_hand.read_standalone_statements(data_dir)
        if parsed_csv.header
    ]
    assert_same_rows(files.statement_column_roles(spark, data_dir), expected)


def test_statement_union(spark, data_dir, tmp_path):
    n_files, rows = Counter(), []
    for path, _, parsed_csv in by_hand.read_standalone_statements(data_dir):
        if parsed_csv.header and not parsed_csv.has_collision():
            n_files.update({*parsed_csv.header, "ARQUIVO_ORIGEM"})
            for values in zip(*map(parsed_csv.column, parsed_csv.header)):
                rows.append(
                    dict(zip(parsed_csv.header, values))
                    | {"ARQUIVO_ORIGEM": path.split("/")[-1]}
                )
    n_values = Counter(name for row in rows for name, value in row.items() if value)
    expected = [
        (name, count, n_values[name], len(rows) - n_values[name])
        for name, count in n_files.items()
    ]
    assert_same_rows(files.statement_union(spark, data_dir, str(tmp_path)), expected)
    if n_files:
        union_df = read_statement_union(spark, str(tmp_path))
        assert union_df.columns == sorted(n_files)
        assert_same_rows(
            union_df, [tuple(map(row.get, union_df.columns)) for row in rows]
        )


def test_registry_selection(spark, data_dir):
    snapshots = by_hand.read_registry_snapshots(data_dir)
    expected = {}
    for file in sorted(
        by_hand.table(data_dir, "registry_files"),
        key=lambda file: file["copy_kind"] == "local",
    ):
        volume = file["volume_id"]
        kind = file["copy_kind"]
        expected.setdefault(volume, (volume, "empty", None, None, None))
        if (volume, kind) in snapshots:
            outcome = (
                "lacks_key_or_name" if snapshots[volume, kind] is None else "usable"
            )
            separator = (
                ";" if len(by_hand.Sheet.parse(file["file_bytes"]).header) > 1 else ","
            )
            expected[volume] = (volume, outcome, kind, file["file_path"], separator)
    assert_same_rows(files.registry_selection(spark, data_dir), expected.values())


def test_conform_providers(spark, data_dir):
    assert_same_rows(
        files.conform_providers(spark, data_dir), by_hand.providers(data_dir)
    )


def test_conform_expenses(spark, data_dir):
    assert_same_rows(
        files.conform_expenses(spark, data_dir), by_hand.expenses(data_dir)
    )


def test_distinct_providers(spark, data_dir):
    assert_same_rows(
        files.distinct_providers(spark, data_dir),
        [(key,) for key in by_hand.read_claim_keys(data_dir)],
    )


def test_periods_from_file_names(spark, data_dir):
    lines = []
    for _, _, quarter, year, amount, _, source in by_hand.expenses(data_dir):
        match = re.search(r"([1-4]T) ?(\d{4})", source or "")
        lines.append(
            (
                (int(match[2]), match[1], True) if match else (year, quarter, False),
                amount,
            )
        )
    expected = [
        (*period, len(amounts), by_hand.total(amounts))
        for period, amounts in by_hand.group_by_key(lines).items()
    ]
    assert_same_rows(files.periods_from_file_names(spark, data_dir), expected)


def test_registry_copy_diff(spark, data_dir):
    snapshots = by_hand.read_registry_snapshots(data_dir)
    expected = []
    for volume in {volume for volume, _ in snapshots}:
        snapshot_pair = [
            snapshots.get((volume, kind)) for kind in ("local", "download")
        ]
        if None not in snapshot_pair:
            local, download = (
                by_hand.group_by_key((row[0], row[2:4]) for row in rows)
                for rows in snapshot_pair
            )
            for key in {*local, *download} - {None}:
                if set(local.get(key, ())) != set(download.get(key, ())):
                    change_type = (
                        "added"
                        if key not in local
                        else "removed" if key not in download else "changed"
                    )
                    expected.append((volume, key, change_type))
    assert_same_rows(registry.registry_copy_diff(spark, data_dir), expected)


def test_load_counts_are_returned_and_stored(spark, data_dir, tmp_path):
    expected = [
        (name, len(by_hand.table(data_dir, name)))
        for name in ("operadoras", "despesas")
    ]
    expected.append(
        (
            "consolidado",
            sum(
                len(parsed_csv.rows)
                for _, parsed_csv in by_hand.read_consolidated_files(data_dir)
            ),
        )
    )
    assert_same_rows(quality.load_counts(spark, data_dir, str(tmp_path)), expected)
    assert_same_rows(read_table(spark, str(tmp_path)), expected)


def test_stream_archive_ingest(spark, data_dir):
    amounts_by_archive = by_hand.group_by_key(
        (claim[0], claim[-1])
        for claim in by_hand.claims(by_hand.read_archived_statements(data_dir))
    )
    expected = []
    for archive in by_hand.table(data_dir, "statement_archives"):
        amounts = amounts_by_archive.get(archive["file_path"], [])
        outcome = (
            "damaged" if by_hand.members(archive["file_bytes"]) is None else "loaded"
        )
        expected.append(
            (archive["file_path"], outcome, len(amounts), by_hand.total(amounts))
        )
    assert_same_rows(streams.stream_archive_ingest(spark, data_dir), expected)
