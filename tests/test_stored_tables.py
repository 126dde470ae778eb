"""Tests that writes to stored tables are atomic, incremental and idempotent."""

import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimbook.errors import MissingInputError
from claimbook.plans.load import (
    apply_registry_updates,
    insert_missing_providers,
    reload_quarter,
)
from claimbook.plans.restatements import StatementLedger
from claimbook.plans.validation import read_validated, validate_lines
from claimbook.queries.statement_lines import MERGE_RESTATED_LINES_SQL
from claimbook.sinks.locale_csv import read_locale_csv, write_locale_csv
from claimbook.sinks.versions import VersionedFolder, publish_table, read_table
from claimbook.sinks.warehouse import Warehouse
from claimbook.sources.tables import load
from tests import by_hand
from tests.awkward import make_expense_rows, make_df, enumerate_strings
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.meter import get_executed_plan, metered


@pytest.fixture
def warehouse(spark, awkward_dir, tmp_path):
    populated_warehouse = Warehouse(spark, str(tmp_path))
    populated_warehouse.replace_providers(load(spark, awkward_dir, "operadoras"))
    populated_warehouse.replace_expenses(load(spark, awkward_dir, "despesas"))
    return populated_warehouse


def test_failed_write_preserves_published_version(
    spark, tmp_path, stop_before_publishing
):
    path = str(tmp_path / "numbers")
    with pytest.raises(MissingInputError):
        read_table(spark, path)
    first_version_df = publish_table(spark.range(2), path)
    with stop_before_publishing("numbers"):
        publish_table(spark.range(3), path)
    assert read_table(spark, path).count() == 2

    publish_table(spark.range(4), path)
    assert (read_table(spark, path).count(), first_version_df.count()) == (4, 2)
    assert len(VersionedFolder(spark, path).superseded()) == 1


def test_locale_csv_round_trips_special_characters(spark, tmp_path):
    texts = enumerate_strings(';"\\\n\r #é\t\0,', 3)
    rows = [(text, Decimal(-i) / 100, text) for i, text in enumerate(texts)]
    schema = "first string, amount decimal(18,2), last string"
    output_dir = write_locale_csv(spark.createDataFrame(rows, schema), str(tmp_path))
    expected = [(text or None, amount, text or None) for text, amount, _ in rows]
    assert_same_rows(read_locale_csv(spark, str(tmp_path), schema), expected)
    expected_csv_rows = [
        (text, f"{amount:.2f}".replace(".", ","), text) for text, amount, _ in rows
    ]
    assert_same_rows(
        map(tuple, by_hand.read_csv_output(output_dir).rows), expected_csv_rows
    )


def test_warehouse_preserves_invalid_periods_and_prunes_by_year(
    spark, awkward_dir, warehouse
):
    expenses_df = load(spark, awkward_dir, "despesas")
    assert_same_rows(warehouse.expenses(), collect_rows(expenses_df))
    assert_same_rows(
        warehouse.expenses(2023), collect_rows(expenses_df.filter("ano = 2023"))
    )
    assert not any(
        "periodo=2022" in path for path in warehouse.expenses(2023).inputFiles()
    )


def test_catalog_tables_reflect_every_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), "followed")

    def make_expenses_df(*rows):
        return make_df(spark, "despesas", make_expense_rows(rows))

    def query_provider_keys():
        return sorted(
            key
            for (key,) in spark.sql(
                "SELECT registro_ans FROM followed.despesas"
            ).collect()
        )

    warehouse.create_tables()
    assert query_provider_keys() == [] and spark.table("followed.operadoras").isEmpty()
    warehouse.replace_expenses(
        make_expenses_df((1, 2023, "1T", 1), (2, 2023, "2T", 1), (3, None, "", 1))
    )
    assert query_provider_keys() == [1, 2, 3]
    warehouse.replace_expense_periods(
        make_expenses_df((4, 2023, "2T", 1), (5, 2024, "1T", 1))
    )
    assert query_provider_keys() == [1, 3, 4, 5]
    warehouse.replace_expenses(make_expenses_df((6, 2023, "1T", 1)))
    warehouse.create_tables()
    assert query_provider_keys() == [6]


def test_sql_prunes_by_year_and_quarter_and_files_are_sorted_by_provider(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    warehouse = Warehouse(spark, str(tmp_path), "pruned")
    expenses_df = load(spark, awkward_dir, "despesas")
    warehouse.replace_expenses(expenses_df)
    assert_same_rows(
        spark.sql("SELECT * FROM pruned.despesas WHERE ano = 2023"),
        collect_rows(expenses_df.filter("ano = 2023")),
    )
    plan = get_executed_plan(
        spark.sql("SELECT * FROM pruned.despesas WHERE ano = 2023 AND trimestre = '1T'")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*ano#\d+ = 2023[^]]*trimestre#\d+ = 1T", plan
    )
    for path in warehouse.expenses().inputFiles():
        keys = pq.ParquetFile(path).read()["registro_ans"].drop_null().to_pylist()
        assert keys == sorted(keys)


def test_reload_quarter_overwrites_one_partition_atomically(
    spark, awkward_dir, warehouse, stop_before_publishing
):
    lines_df = load(spark, awkward_dir, "statement_lines")
    before_df = warehouse.expenses()
    with stop_before_publishing("replacements"):
        reload_quarter(warehouse, lines_df, 2023, "3T")
    reload_quarter(warehouse, lines_df.filter("trimestre != '3T'"), 2023, "3T")
    assert_same_rows(warehouse.expenses(), collect_rows(before_df))

    reload_quarter(warehouse, lines_df, 2023, "3T")
    after_df = warehouse.expenses()
    changed_files = set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    assert changed_files and all("periodo=2023-3T" in path for path in changed_files)
    assert after_df.select("id").distinct().count() == after_df.count()

    reload_quarter(warehouse, lines_df, 2023, "3T")
    assert_same_rows(warehouse.expenses(), collect_rows(after_df))
    with pytest.raises(ValueError, match="period"):
        reload_quarter(warehouse, lines_df, 2023, "3t")


def test_registry_updates_are_atomic_and_idempotent(
    spark, awkward_dir, warehouse, stop_before_publishing
):
    updates_df = load(spark, awkward_dir, "operadora_updates")
    original_rows = collect_rows(warehouse.providers())
    with stop_before_publishing("operadoras"):
        apply_registry_updates(warehouse, updates_df)
    assert_same_rows(warehouse.providers(), original_rows)

    merged_rows = collect_rows(
        apply_registry_updates(warehouse, updates_df).drop("change_kind", "update_id")
    )
    assert_same_rows(warehouse.providers(), merged_rows)
    apply_registry_updates(warehouse, updates_df)
    assert_same_rows(warehouse.providers(), merged_rows)


def test_insert_missing_providers_is_idempotent(warehouse):
    original_rows = collect_rows(warehouse.providers())
    inserted_rows = collect_rows(
        insert_missing_providers(warehouse, warehouse.expenses())
    )
    assert sorted(row[0] for row in inserted_rows) == [90, 91]
    assert insert_missing_providers(warehouse, warehouse.expenses()).isEmpty()
    assert_same_rows(warehouse.providers(), original_rows + inserted_rows)


def test_ledger_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, stop_before_publishing
):
    lines_df = load(spark, awkward_dir, "statement_lines")
    ledger = StatementLedger(spark, str(tmp_path))
    is_latest = F.col("landed_at") == lines_df.agg(F.max("landed_at")).scalar()
    ledger.merge(lines_df.filter(is_latest))
    with stop_before_publishing("current"):
        ledger.merge(lines_df.filter(~is_latest))
    ledger.merge(lines_df.filter(~is_latest))
    files_before = set(ledger.current().inputFiles())
    with metered(spark) as metrics:
        ledger.merge(lines_df.filter("ano = 2022 AND trimestre = '1T'"))

    assert_matches_sql(ledger.current(), MERGE_RESTATED_LINES_SQL, awkward_dir)
    assert files_before <= set(ledger.current().inputFiles()) and metrics.written == 0
    (n_keyed,) = ledger.current().agg(F.sum("n_versions")).first()
    assert n_keyed + ledger.set_aside().count() == lines_df.distinct().count()


def test_validation_writes_accepted_and_quarantined_lines_separately(
    spark, awkward_dir, tmp_path
):
    lines_df = load(spark, awkward_dir, "statement_lines")
    validate_lines(lines_df, str(tmp_path))
    accepted_df, quarantined_df = (
        read_validated(spark, str(tmp_path), name)
        for name in ("accepted", "quarantine")
    )
    assert {row.verdict for row in accepted_df.collect()} == {"accepted"}
    assert {row.verdict for row in quarantined_df.collect()} == {
        "bad_amount",
        "not_positive",
        "bad_key",
    }
    assert set(collect_rows(quarantined_df.select(lines_df.columns))) < set(
        collect_rows(lines_df)
    )
