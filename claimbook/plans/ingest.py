"""Ingest landed archives and statement files into consolidated claims."""

import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimbook.analytics.deliveries import (
    WantedQuarters,
    select_archives_from_valid_paths,
)
from claimbook.functions.roles import StatementRoles
from claimbook.functions.text import replace_literal
from claimbook.model import MONEY_TYPE, SOURCE_FILE_HEADER
from claimbook.operators.columns import with_columns_computed_once
from claimbook.operators.joins import join_skew_aware
from claimbook.scratch import stage
from claimbook.sinks.locale_csv import csv_field, read_locale_csv, write_locale_records
from claimbook.sinks.versions import VersionedFolder, publish_table, read_table
from claimbook.sources import statements
from claimbook.sources.archives import list_members, unpack
from claimbook.sources.delimited import parse_data_records
from claimbook.sources.tables import empty_table

log = logging.getLogger(__name__)

# The first columns of a consolidated file. Downstream stages resolve each role to the leftmost matching header,
# so they pick these regardless of the column names in the source statements.
LEADING_HEADERS = {
    "file_path": "LINHA_CAMINHO",
    "registro": "LINHA_REGISTRO",
    "descricao": "LINHA_DESCRICAO",
    "valor": "LINHA_VALOR",
    "ano": "LINHA_ANO",
    "trimestre": "LINHA_TRIMESTRE",
    "arquivo_origem": SOURCE_FILE_HEADER,
}

_CLAIM_SCHEMA = ", ".join(
    f"{name} {MONEY_TYPE if name == 'valor' else 'string'}" for name in LEADING_HEADERS
)
_CELLS_SCHEMA = "cells map<string, string>"
_COMPLETENESS_SCHEMA = (
    "column_name string, n_files bigint, n_values bigint, n_nulls bigint"
)


@dataclass(frozen=True)
class IngestResult:
    """The written claim lines, skipped files, output ``folder`` (None if nothing was written) and row count."""

    claims: DataFrame
    skipped: DataFrame
    folder: str | None
    n_rows: int


@dataclass(frozen=True)
class UnionResult:
    """The stored union table, its per-column completeness metrics, and the skipped files."""

    table: DataFrame | None
    fill: DataFrame
    skipped: DataFrame


def ingest_claims(
    archives: DataFrame,
    files: DataFrame,
    output: str,
    roles: StatementRoles = StatementRoles(),
) -> IngestResult:
    """Write the claim lines of all statements, with every source column, as CSV to ``output``.

    Archives are extracted once, to shared storage. A first pass collects headers and file errors, and a second
    writes the lines. Skipped files are listed in the table ``<output>/skipped``. If no file is usable, nothing
    is written.
    """
    extracted = stage(statements.open_statements(archives=archives))
    return _consolidate_claims(
        extracted.unionByName(statements.open_statements(files=files)), output, roles
    )


def ingest_selected_archives(
    archives: DataFrame,
    output: str,
    target_quarters: WantedQuarters = WantedQuarters(),
    roles: StatementRoles = StatementRoles(),
) -> IngestResult:
    """Like :func:`ingest_claims`, but ingest only the first valid archive per delivery folder and target quarter.

    This avoids double-counting a quarter delivered under two names. Lines take their period from the archive. The table
    ``<output>/selection`` records the selected archive and the number of corrupt archives skipped for each quarter.
    """
    opened_files = stage(
        statements.open_statements(
            archives=archives.filter(target_quarters.is_candidate())
        )
    )
    valid_archives = opened_files.filter(
        statements.is_archive_status() & F.col("is_sound")
    )
    selection = stage(
        select_archives_from_valid_paths(archives, valid_archives, target_quarters)
    )
    for outcome, count, example in (
        selection.groupBy("outcome").agg(F.count("*"), F.min("folder")).collect()
    ):
        if outcome != "found":
            log.warning(
                "%d quarters have no sound archive (%s), for example in %s",
                count,
                outcome,
                example,
            )

    periods = selection.select(
        "file_path", F.col("trimestre").alias("filed_quarter")
    ).dropna()
    with_periods = join_skew_aware(
        opened_files, periods, ["file_path"], "left"
    ).withColumn("filed_year", F.lit(str(target_quarters.year)))
    result = _consolidate_claims(
        with_periods.filter(F.col("filed_quarter").isNotNull() | ~F.col("is_sound")),
        output,
        roles,
    )
    if result.folder:
        publish_table(selection, f"{output}/selection")
    return result


def union_statements(files: DataFrame, output: str) -> UnionResult:
    """Union all statement records by column name and write them as strings to one table at ``output``.

    Each record is stored as a sparse map of its non-empty cells, so additional column names add no overhead;
    :func:`read_statement_union` expands the map into columns. Skipped files are listed in the table ``<output>/skipped``.
    """
    spark = files.sparkSession
    opened_files = statements.open_statements(files=files)
    files_by_column, skipped, _ = _collect_file_metadata(opened_files)
    if files_by_column.isEmpty():
        log.warning("no usable statement; nothing was written")
        return UnionResult(None, empty_table(spark, _COMPLETENESS_SCHEMA), skipped)

    lines = parse_data_records(
        statements.usable(opened_files).withColumn("names", F.col("header"))
    )
    cells_by_name = F.map_from_entries(F.arrays_zip("names", "fields"))
    non_empty_cells = F.map_filter(
        cells_by_name, lambda name, value: (name != SOURCE_FILE_HEADER) & (value != "")
    )
    cells = F.map_concat(
        non_empty_cells, F.create_map(F.lit(SOURCE_FILE_HEADER), "arquivo_origem")
    )
    with VersionedFolder(spark, output).publishing() as folder:
        lines.select(cells.alias("cells")).write.parquet(folder)
        table = spark.read.schema(_CELLS_SCHEMA).parquet(folder)
        non_null_counts = (
            table.select(F.explode(F.map_keys("cells")).alias("column_name"))
            .groupBy("column_name")
            .count()
        )
        completeness = files_by_column.join(
            non_null_counts.toDF("column_name", "n_values"), "column_name", "left"
        ).fillna(0)
        completeness.withColumn(
            "n_nulls", table.count() - F.col("n_values")
        ).write.parquet(f"{folder}/_columns/fill")
    publish_table(skipped, f"{output}/skipped")
    return UnionResult(table, _read_completeness(spark, folder), skipped)


def read_statement_union(
    spark: SparkSession, output: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the given columns of the :func:`union_statements` table, defaulting to all columns sorted by name."""
    if columns is None:
        completeness = _read_completeness(
            spark, VersionedFolder(spark, output).require()
        )
        columns = sorted(
            name for (name,) in completeness.select("column_name").collect()
        )
    return read_table(spark, output).select(
        [F.col("cells")[name].alias(name) for name in columns]
    )


def unpack_archives(archives: DataFrame, output: str) -> DataFrame:
    """Store the members of all valid archives byte for byte, and return a listing of the members and corrupt archives.

    Members are stored as rows of one Parquet table, keyed by archive and member number, to avoid millions of
    small files. Member names are never used as paths, which prevents name collisions and path traversal.
    """
    return list_members(publish_table(unpack(archives), output))


def _consolidate_claims(
    opened_files: DataFrame, output: str, roles: StatementRoles
) -> IngestResult:
    """Write the claims from opened statements. If present, ``filed_year`` and ``filed_quarter`` override the period."""
    spark = opened_files.sparkSession
    validated_files = statements.require_description(opened_files, roles)
    files_by_column, skipped, largest_bytes = _collect_file_metadata(validated_files)
    # Safe to collect to the driver: these names must fit in the output's header line anyway.
    column_names = {name for (name,) in files_by_column.select("column_name").collect()}
    if not column_names:
        log.warning("no usable statement; nothing was written")
        return IngestResult(empty_table(spark, _CLAIM_SCHEMA), skipped, None, 0)
    columns = sorted(column_names - {SOURCE_FILE_HEADER})
    leading_headers = [
        _make_unique_name(header, columns) for header in LEADING_HEADERS.values()
    ]

    with_layout = with_columns_computed_once(
        statements.usable(validated_files), layout=_build_column_layout(columns)
    )
    claims = statements.filter_claims(
        statements.statement_records(with_layout, roles, largest_bytes=largest_bytes)
    )
    if "filed_year" in opened_files.columns:
        claims = claims.withColumns(
            {"ano": F.col("filed_year"), "trimestre": F.col("filed_quarter")}
        )
    claims = claims.withColumn(
        "valor", replace_literal(F.col("valor").cast("string"), ".", ",")
    )
    record = F.concat(
        F.concat_ws(";", *(csv_field(F.col(name)) for name in LEADING_HEADERS)),
        _source_fields(),
    )
    folder, n_rows = write_locale_records(
        claims.select(record), [*leading_headers, *columns], output
    )
    publish_table(skipped, f"{output}/skipped")
    log.info("wrote %d claim lines to %s", n_rows, folder)

    written_claims = (
        read_locale_csv(spark, output).select(leading_headers).toDF(*LEADING_HEADERS)
    )
    written_claims = written_claims.withColumn(
        "valor", replace_literal(F.col("valor"), ",", ".").cast(MONEY_TYPE)
    )
    return IngestResult(written_claims, skipped, folder, n_rows)


def _build_column_layout(columns: Sequence[str]) -> Column:
    """Return a file's columns in output order, each with its source ``position`` and number of preceding delimiters.

    A final entry with a null position holds the trailing delimiter count, so a column missing from the file
    costs only one delimiter per record.
    """
    output_columns = F.from_json(F.lit(json.dumps(columns)), "array<string>")

    def make_entry(output_position: Column, source_position: Column) -> Column:
        return F.struct(
            output_position.cast("int").alias("place"),
            source_position.cast("int").alias("position"),
        )

    def with_gaps(entries: Column) -> Column:
        prev_positions = F.array_prepend(entries["place"], 0)
        return F.array_compact(
            F.zip_with(
                entries,
                prev_positions,
                lambda entry, prev: entry.withField("gap", entry["place"] - prev),
            )
        )

    file_entries = F.transform(
        "header",
        lambda name, i: make_entry(F.array_position(output_columns, name), i + 1),
    )
    sorted_entries = F.sort_array(
        F.filter(file_entries, lambda entry: entry["place"] > 0)
    )
    return F.transform(
        F.array(
            F.array_append(sorted_entries, make_entry(F.lit(len(columns)), F.lit(None)))
        ),
        with_gaps,
    )[0]


def _source_fields() -> Column:
    def format_field(entry: Column) -> Column:
        return F.concat(
            F.repeat(F.lit(";"), entry["gap"]),
            csv_field(F.try_element_at("fields", entry["position"])),
        )

    return F.array_join(F.transform("layout", format_field), "")


def _collect_file_metadata(opened_files: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the file count per column, the skipped files (also logged), and the largest size in bytes."""
    size_observation = Observation()
    observed = opened_files.observe(size_observation, F.max("n_bytes").alias("largest"))
    metadata = stage(
        observed.select("file_path", "member_path", "part_no", "header", "defect")
    )
    skipped = statements.skipped(metadata)
    for defect, count, example in (
        skipped.groupBy("defect").agg(F.count("*"), F.min("file_path")).collect()
    ):
        log.warning("skipped %d files as %s, for example in %s", count, defect, example)
    return (
        statements.count_files_by_column(metadata),
        skipped,
        size_observation.get["largest"] or 0,
    )


def _read_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_COMPLETENESS_SCHEMA).parquet(f"{folder}/_columns/fill")


def _make_unique_name(name: str, existing_names: Collection[str]) -> str:
    return (
        _make_unique_name(f"{name}_", existing_names)
        if name in existing_names
        else name
    )
