"""Tests that shuffle and write volumes scale with the requested or incoming data, not with stored table size."""

import random
import zipfile
from datetime import timedelta
from itertools import islice, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimbook.analytics.history import answer_history_requests, build_history_blocks
from claimbook.analytics.lookups import answer_list_requests, count_search_matches
from claimbook.plans.full_run import Workspace
from claimbook.plans.ingest import ingest_claims
from claimbook.plans.load import load_warehouse
from claimbook.plans.restatements import StatementLedger
from claimbook.sinks import layers
from claimbook.sinks.warehouse import Warehouse
from claimbook.sources import archives
from claimbook.sources.consolidated import ClaimFiles
from claimbook.sources.delimited import LATIN_1, open_files, parse_data_records
from claimbook.sources.files import scan_files
from claimbook.sources.registry import open_registry
from claimbook.sources.statements import open_statements
from claimbook.sources.tables import read_stream, load
from claimbook.streaming.intake import ArchiveIngest
from claimbook.streaming.tables import AppendTable
from tests.awkward import (
    NEW_YEAR,
    STATEMENT_CSV,
    make_df,
    make_landed_files_df,
    make_zip,
)
from tests.compare import assert_same_rows
from tests.meter import metered


def test_broad_searches_shuffle_only_requested_pages(spark):
    name_col = F.format_string("cooperativa de saude %05d", "id").alias("razao_social")
    providers_df = spark.range(3000).select(
        F.col("id").alias("registro_ans"), name_col, F.lit("").alias("cnpj")
    )
    providers_df = providers_df.withColumn("uf", F.lit("SP"))
    terms = [
        "%".join(letters)
        for letters in islice(product("cop", "erat", "ivds", "aude"), 180)
    ]
    terms += ["_" * n + "%" for n in range(20)]
    request_rows = [
        (i, NEW_YEAR, "list", term, 1 + i % 2 * 102, 10, None)
        for i, term in enumerate(terms)
    ]
    requests_df = make_df(spark, "provider_requests", request_rows)

    with metered(spark) as metrics:
        pages = (
            answer_list_requests(requests_df, providers_df)
            .select("request_id", "place", "registro_ans")
            .toArrow()
        )
        counts = (
            count_search_matches(requests_df, providers_df)
            .select("n_matches")
            .toArrow()
        )
    assert_same_rows(
        pages,
        [
            (n, offset + 1, n % 2 * 1020 + offset)
            for n in range(200)
            for offset in range(10)
        ],
    )
    assert_same_rows(counts, [(3000,)] * 200)
    assert metrics.shuffled + metrics.written < 200 * 3000 / 10


def test_history_requests_shuffle_only_requested_rows(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expenses_df = load(spark, sample_dir, "despesas")
    providers_df = load(spark, sample_dir, "operadoras")
    keys = [
        key
        for (key,) in providers_df.select("registro_ans")
        .dropna()
        .orderBy("registro_ans")
        .tail(20)
    ]
    requests_df = make_df(
        spark,
        "provider_requests",
        [(key, NEW_YEAR, "history", None, None, None, key) for key in keys],
    )
    with metered(spark) as metrics:
        n_returned = (
            answer_history_requests(requests_df, expenses_df, providers_df)
            .toArrow()
            .num_rows
        )
    assert (
        metrics.shuffled
        < 1.5 * n_returned + 2 * providers_df.count()
        < expenses_df.count() / 3
    )


def test_history_blocks_avoid_extra_scans_for_row_counts(spark, sample_dir):
    expenses_df = load(spark, sample_dir, "despesas")
    providers_df = load(spark, sample_dir, "operadoras")
    with metered(spark) as metrics:
        build_history_blocks(expenses_df, providers_df).toArrow()
    n_slices = metrics.written
    assert metrics.read <= 3 * expenses_df.count() + providers_df.count() + 2 * n_slices


@pytest.mark.parametrize("keys", [[], [None], [2], [1, 1, 2, None]])
def test_history_blocks_handle_nulls_duplicates_and_providers_without_expenses(
    spark, as_if_large, monkeypatch, keys
):
    monkeypatch.setattr("claimbook.operators.partitions.ROWS_PER_TASK", 2)
    rows = [
        (5, 1, 2023, 1),
        (5, 1, 2023, 1),
        (4, 1, None, None),
        (6, None, 2023, 7),
        (7, 9, 2023, 8),
    ]
    expenses_df = spark.createDataFrame(
        rows, "id long, registro_ans long, ano int, valor_despesa long"
    ).withColumns({"trimestre": F.lit("1T"), "descricao": F.lit(None).cast("string")})
    providers_df = spark.createDataFrame(
        [(key, None) for key in keys], "registro_ans long, razao_social string"
    )
    blocks_df = build_history_blocks(expenses_df, providers_df, block_size=2).select(
        "registro_ans", "block_no", "n_lines", "total"
    )
    assert_same_rows(
        blocks_df,
        [
            row
            for row in [(1, 1, 2, 2.0), (1, 2, 1, None), (2, 1, 0, None)]
            if row[0] in keys
        ],
    )


def test_run_reads_claims_once_and_leaves_nothing_cached(
    spark, tmp_path, stop_before_publishing
):
    # Synthetic edge cases: duplicates, a missing key, an invalid amount, a short row, and headers that collide with metadata columns.
    edge_cases = b'1;EVENTO;2,50;a;b\n1;EVENTO;2,50;a;b\n;EVENTO;1;;\n2;"EVENTO\n;";x;;\n03;SINISTRO\n'
    inputs = make_landed_files_df(spark, {}), make_landed_files_df(
        spark,
        {"2T2022.csv": b"REG;DESC;VALOR;file_path;landed_at\n" + edge_cases * 100},
    )
    workspace = Workspace(spark, str(tmp_path), period_from_file_name=True)
    n_lines = workspace.ingest(*inputs).n_rows
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with stop_before_publishing("placeholder_registry"):
        workspace.run(*inputs)
    with metered(spark) as metrics:
        assert workspace.run(*inputs) == ["placeholders", "summary", "load"]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids

    expected_totals = [
        (None, 100, 100.0, 100.0),
        (1, 200, 500.0, 500.0),
        (2, 100, None, None),
        (3, 100, None, None),
    ]
    assert_same_rows(workspace.compare_outputs().drop("razao_social"), expected_totals)
    source_counts_df = (
        workspace.warehouse.expenses()
        .groupBy("ano", "trimestre", "arquivo_origem")
        .agg(F.count("recebido_em"))
    )
    assert_same_rows(source_counts_df, [(2022, "2T", "2T2022.csv", 500)])
    assert n_lines <= metrics.read < 1.5 * n_lines


@pytest.mark.parametrize("n_copies", [0, 100])
def test_load_reports_row_counts_without_rereading_output(spark, tmp_path, n_copies):
    files_df = make_landed_files_df(
        spark, {"a.csv": b"REG;NOME;VALOR\n" + b"1;ALFA;2,00\n;;\nx\n" * n_copies}
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with metered(spark) as metrics:
        report = load_warehouse(
            warehouse, ClaimFiles(files_df), open_registry(files_df)
        )
    assert (report.n_rows, report.not_refreshed) == (
        {"operadoras": 3 * n_copies, "despesas": 3 * n_copies},
        [],
    )
    assert warehouse.providers().count() == warehouse.expenses().count() == 3 * n_copies
    assert metrics.read < 100


def test_only_large_files_are_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("claimbook.sources.delimited.LARGE_FILE_BYTES", 100_000)
    monkeypatch.setattr("claimbook.sources.delimited.SMALLEST_SPLIT_BYTES", 25_000)
    small_files_df = make_landed_files_df(
        spark, {f"{n}.csv": STATEMENT_CSV for n in range(500)}
    )
    small_files_df.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/files"
    )
    with metered(spark) as metrics:
        assert (
            parse_data_records(
                open_files(spark.read.parquet(f"{tmp_path}/files"), LATIN_1)
            )
            .toArrow()
            .num_rows
            == 3500
        )
    assert metrics.shuffled == 0

    large_file_df = make_landed_files_df(
        spark, {"large.csv": b"a;b\n" + b"2;yyyyyyyyyyyyyyyyy\n" * 100_000}
    )
    large_file_df.write.parquet(f"{tmp_path}/files", "append")
    records_df = parse_data_records(
        open_files(spark.read.parquet(f"{tmp_path}/files"), LATIN_1)
    )
    with metered(spark) as metrics:
        partition_sizes = [
            size
            for _, size in records_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 103_500
        and max(partition_sizes) < 40_000
        and metrics.shuffled < 100
    )


@pytest.mark.parametrize("has_large_file", [False, True])
def test_ingest_scans_for_large_files_only_when_present(
    spark, tmp_path, monkeypatch, has_large_file
):
    monkeypatch.setattr("claimbook.sources.delimited.LARGE_FILE_BYTES", 500)
    monkeypatch.setattr("claimbook.sources.delimited.SMALLEST_SPLIT_BYTES", 100)
    line_counts = [1] * 199 + [100 if has_large_file else 1]
    files_df = make_landed_files_df(
        spark,
        {
            f"{n}.csv": b"REG;DESC\n" + b"1;EVENTO\n" * count
            for n, count in enumerate(line_counts)
        },
    )
    files_df.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/files"
    )
    with metered(spark) as metrics:
        result = ingest_claims(
            make_landed_files_df(spark, {}),
            spark.read.parquet(f"{tmp_path}/files"),
            f"{tmp_path}/claims",
        )
    assert result.n_rows == sum(line_counts)
    # Three baseline scans: the files once for headers and once for records, then the stored headers for column names.
    assert metrics.read == (3 + has_large_file) * len(line_counts)


def test_scanning_many_files_shuffles_only_file_paths(spark, tmp_path):
    for file_index in range(4 * spark.sparkContext.defaultParallelism):
        (tmp_path / f"{file_index}.csv").write_bytes(
            b"a;b\n" + b"1;%b\n" % random.randbytes(100_000).hex().encode()
        )
    with metered(spark) as metrics:
        n_records = (
            parse_data_records(
                open_statements(files=scan_files(spark, str(tmp_path), "csv"))
            )
            .toArrow()
            .num_rows
        )
    assert n_records == file_index + 1 and metrics.shuffled_bytes < 1000 * n_records


@pytest.mark.parametrize(("held_bytes", "n_inflations"), [(1 << 20, 1), (100, 2)])
def test_member_is_decompressed_once_if_archive_fits_in_memory(
    monkeypatch, held_bytes, n_inflations
):
    content = make_zip({"a.csv": STATEMENT_CSV})
    open_calls = []
    original_open = zipfile.ZipFile.open
    monkeypatch.setattr(archives, "HELD_BYTES", held_bytes)
    monkeypatch.setattr(
        zipfile.ZipFile,
        "open",
        lambda *args: open_calls.append(1) or original_open(*args),
    )
    parts = list(archives._archive_rows("a.zip", content, True, 64))
    assert (
        b"".join(part.get("content", b"") for part in parts) == STATEMENT_CSV
        and len(open_calls) == n_inflations
    )


def test_ingest_reads_each_archive_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    archives_df = make_landed_files_df(
        spark, {"a.zip": make_zip({"a.csv": STATEMENT_CSV}), "b.zip": b""}
    )
    result = ingest_claims(
        archives_df.mapInArrow(count_reads, archives_df.schema),
        make_landed_files_df(spark, {}),
        str(tmp_path),
    )
    assert (result.claims.count(), result.skipped.count(), read_count.value) == (
        5,
        1,
        2,
    )


def test_archive_stream_unpacks_once_without_shuffle(
    spark, awkward_dir, tmp_path, capsys
):
    query = ArchiveIngest(spark, str(tmp_path)).start(
        read_stream(spark, awkward_dir, "statement_archives")
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("Arrow") == 1 and "Exchange" not in plan


def test_correction_writes_only_affected_line_and_account(spark, sample_dir, tmp_path):
    ledger = StatementLedger(spark, str(tmp_path))
    ledger.merge(load(spark, sample_dir, "statement_lines"))
    n_accounts = ledger.current().count()
    original_row = ledger.current().first()
    account_key = (
        original_row.ano,
        original_row.trimestre,
        str(original_row.registro_ans),
        original_row.cd_conta_contabil,
    )
    correction = (
        "late.csv",
        1,
        NEW_YEAR + timedelta(days=3000),
        *account_key,
        "Evento",
        "1,00",
        "2,00",
    )
    with metered(spark) as metrics:
        ledger.merge(make_df(spark, "statement_lines", [correction]))
        current_rows = ledger.current().collect()
    assert metrics.written == 2 and metrics.shuffled < 50
    assert len(current_rows) == n_accounts
    assert [row[5:] for row in current_rows if row.file_path == "late.csv"] == [
        (1, 1, 2, original_row.n_versions + 1)
    ]


def test_append_table_compacts_small_layers_without_rewriting_large_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 3)
    table = AppendTable(
        spark, str(tmp_path), "id bigint, span bigint", partition_by=["span"]
    )
    table.write(spark.range(-50_000, 0).withColumn("span", F.lit(9).cast("bigint")), 0)
    initial_files = set(table.read().inputFiles())
    for batch_id in range(1, 8):
        for _ in range(2):
            table.write(
                spark.range(batch_id, batch_id + 1).withColumn("span", F.col("id") % 2),
                batch_id,
            )
        assert len({Path(path).parents[1] for path in table.read().inputFiles()}) <= 3
    assert initial_files < set(table.read().inputFiles())
    assert_same_rows(table.read(before=7).filter("span = 1"), [(1, 1), (3, 1), (5, 1)])
    assert_same_rows(table.added_by(7), [(7, 1)])
    assert table.read().count() == 50_007
