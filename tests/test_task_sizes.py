"""Tests that rows sorted or aggregated per task stay bounded, even with few input splits and shuffle partitions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimbook.analytics.history import answer_history_requests, build_history_blocks
from claimbook.analytics.quality import find_duplicate_lines
from claimbook.plans.cleaning import (
    classify_lines,
    clean_expenses,
    read_clean,
    read_quarantine,
)
from claimbook.sinks.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.meter import metered

N_LINES, TASK_ROWS = 6000, 250


@pytest.fixture(autouse=True)
def small_tasks(configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr("claimbook.operators.partitions.ROWS_PER_TASK", TASK_ROWS)
    monkeypatch.setattr("claimbook.operators.ordering.ROWS_PER_RUN", 50)


@pytest.fixture
def expenses(spark):
    """Synthetic expenses in one partition, in batches of ten. Provider 0 has the first half; the rest have 20 rows each."""
    return spark.range(N_LINES, numPartitions=1).selectExpr(
        "id",
        "if(id < 3000, 0, id div 20) AS registro_ans",
        "'1T' AS trimestre",
        "2023 AS ano",
        "CAST(id + 1 AS decimal(18,2)) AS valor_despesa",
        "'consulta' AS descricao",
        "'1T2023.csv' AS arquivo_origem",
        "timestamp_seconds(id div 10) AS recebido_em",
    )


@pytest.fixture
def providers(spark):
    return spark.createDataFrame(
        [(key, "a") for key in (0, *range(150, 300))], ["registro_ans", "razao_social"]
    )


def max_per_partition(df, agg_expr):
    return max(n for _, n in df.groupBy(F.spark_partition_id()).agg(agg_expr).collect())


def test_history_numbering_and_nesting_use_bounded_partitions(
    expenses, providers, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    responses_df = answer_history_requests(
        providers.withColumn("route", F.lit("history")), expenses, providers
    )
    assert (
        max_per_partition(responses_df, F.count_if(F.col("place") > 0)) < 4 * TASK_ROWS
    )

    blocks_df = build_history_blocks(expenses, providers, block_size=20)
    assert max_per_partition(blocks_df, F.sum("n_lines")) < 4 * TASK_ROWS
    amounts = {
        (row.registro_ans, row.block_no): [x.valor_despesa for x in row.despesas]
        for row in blocks_df.collect()
    }
    assert amounts == {
        (0, n + 1) if n < 150 else (n, 1): [*range(20 * n + 1, 20 * n + 21)]
        for n in range(300)
    }


def test_duplicate_detection_uses_bounded_partitions(expenses):
    input_df = expenses.unionByName(expenses.withColumn("id", F.col("id") + N_LINES))
    duplicates_df = find_duplicate_lines(input_df)
    assert max_per_partition(duplicates_df, F.sum("n_copies")) < 2 * TASK_ROWS
    assert_same_rows(
        duplicates_df.select("kept_id", "n_copies"), [(n, 2) for n in range(N_LINES)]
    )


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark, expenses, monkeypatch):
    monkeypatch.setattr("claimbook.operators.joins.HOT_KEY_ROWS", 1000)
    constant_cols = {
        "valor_despesa": F.lit(2).cast("decimal(18,2)"),
        "descricao": F.lit(None).cast("string"),
    }
    with metered(spark) as metrics:
        duplicates = (
            find_duplicate_lines(expenses.withColumns(constant_cols))
            .select("kept_id", "valor_despesa", "n_copies")
            .toArrow()
        )
    assert_same_rows(
        duplicates,
        [
            (0, Decimal("2.00"), 3000),
            *((n, Decimal("2.00"), 20) for n in range(3000, 6000, 20)),
        ],
    )
    assert metrics.shuffled < 3500


@pytest.mark.parametrize(
    "replace", [Warehouse.replace_expenses, Warehouse.replace_expense_periods]
)
def test_skewed_period_and_provider_are_sorted_across_tasks(
    spark, expenses, tmp_path, replace
):
    warehouse = Warehouse(spark, str(tmp_path))
    replace(warehouse, expenses)
    stored_df = warehouse.expenses()
    assert (
        max(n for _, n in stored_df.groupBy(F.input_file_name()).count().collect())
        < 2 * TASK_ROWS
    )
    assert_same_rows(stored_df.select("id"), [(n,) for n in range(N_LINES)])


def test_cleaning_writes_rows_without_buffering(spark, expenses, providers, tmp_path):
    output_dir, peak_memory = str(tmp_path), []
    for scale in (1, 100):
        scaled_df = expenses.withColumn(
            "id",
            F.explode(F.sequence(F.col("id") * scale, F.col("id") * scale + scale - 1)),
        )
        with metered(spark) as metrics:
            clean_expenses(
                scaled_df, providers.filter("registro_ans != 150"), output_dir
            )
        assert (
            read_clean(spark, output_dir).count(),
            read_quarantine(spark, output_dir).count(),
        ) == (5980 * scale, 20 * scale)
        peak_memory.append(metrics.held_by_largest_write)
    assert peak_memory[1] <= peak_memory[0]


def test_joining_many_reloaded_batches_uses_bounded_partitions(
    expenses, providers, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    classified_df = classify_lines(
        expenses.withColumn("valor_despesa", F.lit(2).cast("decimal(18,2)")), providers
    )
    assert (
        max_per_partition(classified_df, F.count_if(F.col("verdict") == "reloaded"))
        < 2 * TASK_ROWS
    )
    assert_same_rows(
        classified_df.groupBy("verdict").count(), [("kept", 1510), ("reloaded", 4490)]
    )
