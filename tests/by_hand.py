"""Pure-Python reference implementations of the library's logic, processing one file and one row at a time."""

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from os.path import commonprefix
from pathlib import Path

import pyarrow.parquet as pq

_NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def whole(text: str | None, bits: int = 64) -> int | None:
    if text is None or not _NUMBER_PATTERN.fullmatch(text):
        return None
    value = Decimal(text)
    return (
        int(value)
        if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) and value == int(value)
        else None
    )


def parse_amount(text: str | None, allow_dots: bool = True) -> Decimal | None:
    if text is None or ("." in text and not allow_dots):
        return None
    text = text.replace(".", "").replace(",", ".")
    if not _NUMBER_PATTERN.fullmatch(text) or Decimal(text).copy_abs() >= Decimal(
        "9999999999999999.995"
    ):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def total(amounts) -> float | None:
    amounts = [amount for amount in amounts if amount is not None]
    return float(sum(amounts)) if amounts else None


def group_by_key(pairs) -> dict:
    groups = {}
    for key, value in pairs:
        groups.setdefault(key, []).append(value)
    return groups


def edit_distance(left: str, right: str, limit: int = 3) -> int:
    """Return the Levenshtein distance, capped at ``limit``."""
    if abs(len(left) - len(right)) >= limit:
        return limit
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    if not (left and right):
        return len(left) + len(right)
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)


@dataclass
class Sheet:
    """A parsed CSV file."""

    header: list[str]
    rows: list[list[str]]

    @classmethod
    def parse(
        cls, content: bytes, encoding: str = "latin-1", separator: str = ";"
    ) -> "Sheet":
        text = io.StringIO(content.decode(encoding), newline="")
        rows = [row for row in csv.reader(text, delimiter=separator) if row]
        return cls(rows[0] if rows else [], rows[1:])

    def normalized(self) -> "Sheet":
        return Sheet([name.strip(" ").upper() for name in self.header], self.rows)

    def has_collision(self) -> bool:
        return len(set(self.header)) < len(self.header)

    def find(self, *keywords: str) -> str | None:
        return next(
            (
                name
                for name in self.header
                if any(word in name.upper() for word in keywords)
            ),
            None,
        )

    def column(self, name: str | None, default: str | None = None) -> list[str | None]:
        padded_rows = [
            row + [""] * len(self.header)
            for row in self.rows
            if len(row) <= len(self.header)
        ]
        return [
            row[self.header.index(name)] or None if name in self.header else default
            for row in padded_rows
        ]


def read_csv_output(output_dir: str, encoding: str = "utf-8") -> Sheet:
    """Concatenate a directory's CSV files in filename order. All files must have the same header."""
    sheets = [
        Sheet.parse(path.read_bytes(), encoding)
        for path in sorted(Path(output_dir).glob("*.csv"))
    ]
    assert len({tuple(sheet.header) for sheet in sheets}) == 1
    return Sheet(sheets[0].header, [row for sheet in sheets for row in sheet.rows])


def members(content: bytes) -> list[tuple[str, bytes]] | None:
    """Return (name, content) for each file in a ZIP archive, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (entry.filename, archive.read(entry))
                for entry in archive.infolist()
                if not entry.is_dir()
            ]
    except zipfile.BadZipFile:
        return None


def read_archived_statements(data_dir: str) -> Iterator[tuple[str, str, Sheet]]:
    for archive in table(data_dir, "statement_archives"):
        for name, content in members(archive["file_bytes"]) or ():
            if name.lower().endswith(".csv"):
                yield archive["file_path"], name, Sheet.parse(content).normalized()


def read_standalone_statements(data_dir: str) -> Iterator[tuple[str, str, Sheet]]:
    for file in table(data_dir, "statement_files"):
        if file["file_path"].lower().endswith(".csv"):
            yield file["file_path"], file["file_path"], Sheet.parse(
                file["file_bytes"]
            ).normalized()


def iter_statement_records(statements) -> Iterator[tuple]:
    """Yield (path, name, base name, key, description, amount, year, quarter, file defect) per record, as strings."""
    for path, name, sheet in statements:
        columns = (
            sheet.column(sheet.find("REG", "CD_OPS")),
            sheet.column(sheet.find("DESC")),
            sheet.column(sheet.find("SALDO", "VALOR")),
            sheet.column(sheet.find("ANO"), "2023"),
            sheet.column(sheet.find("TRI"), "1T"),
        )
        defect = "repeated_header" if sheet.has_collision() else None
        yield from (
            (path, name, name.split("/")[-1], *values, defect)
            for values in zip(*columns)
        )


def claims(statements) -> list[tuple]:
    """Return (path, base name, raw key, description, amount) for each claim."""
    return [
        (path, base_name, key, description, parse_amount(amount))
        for path, _, base_name, key, description, amount, _, _, defect in iter_statement_records(
            statements
        )
        if not defect
        and description
        and ("evento" in description.lower() or "sinistro" in description.lower())
    ]


def read_all_claims(data_dir: str) -> list[tuple]:
    return claims(
        [*read_archived_statements(data_dir), *read_standalone_statements(data_dir)]
    )


def read_consolidated_files(data_dir: str) -> Iterator[tuple[str, Sheet]]:
    for file in table(data_dir, "consolidated_files"):
        yield file["file_path"], Sheet.parse(file["file_bytes"], "utf-8")


def read_claim_keys(data_dir: str) -> set[int | None]:
    sheet_keys = [
        (sheet, sheet.find("REG", "CD_OPS"))
        for _, sheet in read_consolidated_files(data_dir)
    ]
    return {
        whole(text)
        for sheet, key_column in sheet_keys
        if key_column
        for text in sheet.column(key_column)
    }


def expenses(
    data_dir: str, key_keywords: tuple[str, ...] = ("REG", "CD_OPS")
) -> Iterator[tuple]:
    """Yield (path, key, quarter, year, amount, description, source file) for each consolidated record."""
    for path, sheet in read_consolidated_files(data_dir):
        key_column = sheet.find(*key_keywords)
        amount_column = sheet.find("VALOR", "SALDO", "DESPESA")
        if key_column and amount_column:
            for key, quarter, year, amount, source in zip(
                sheet.column(key_column),
                sheet.column(sheet.find("TRI"), "1T"),
                sheet.column(sheet.find("ANO"), "2023"),
                sheet.column(amount_column),
                sheet.column("ARQUIVO_ORIGEM"),
            ):
                yield path, whole(key), quarter, whole(year, 32), parse_amount(
                    amount, False
                ), "DESPESA ASSISTENCIAL", source


def read_registry_snapshots(data_dir: str) -> dict[tuple[int, str], list[tuple] | None]:
    """Map each non-empty snapshot to its provider rows, or to None if its key or name column is missing."""
    snapshots = {}
    for file in table(data_dir, "registry_files"):
        sheet = Sheet.parse(file["file_bytes"])
        if len(sheet.header) == 1:
            sheet = Sheet.parse(file["file_bytes"], separator=",")
        key = sheet.find("REG", "CD_OPS")
        name = sheet.find("RAZAO", "NOME", "DENOMINACAO")
        columns = (
            map(whole, sheet.column(key)),
            sheet.column("CNPJ", "000000"),
            sheet.column(name),
            sheet.column(sheet.find("UF", "ESTADO"), "ND"),
            sheet.column("Modalidade", "Desconhecida"),
        )
        if sheet.header:
            snapshots[file["volume_id"], file["copy_kind"]] = (
                list(zip(*columns)) if key and name else None
            )
    return snapshots


def providers(data_dir: str) -> list[tuple]:
    """Return (volume, copy kind, key, tax id, name, state, category) per record, preferring local snapshots."""
    snapshots = read_registry_snapshots(data_dir)
    selected = [
        (volume, kind)
        for volume, kind in snapshots
        if kind == "local" or (volume, "local") not in snapshots
    ]
    return [
        (*snapshot_key, *row)
        for snapshot_key in selected
        for row in snapshots[snapshot_key] or ()
    ]
