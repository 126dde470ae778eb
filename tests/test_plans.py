"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re
from types import SimpleNamespace

import pytest

from claimbook.errors import ClaimbookError
from claimbook.queries import (
    files,
    lookups,
    market,
    quality,
    rankings,
    statement_lines,
    summaries,
)
from claimbook.scratch import new_scratch_path, checkpoint, get_scratch_dir
from tests.meter import get_executed_plan


def find_amount_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet \[[^]]*valor_despesa.*", plan)


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        summaries.expense_summary,
        summaries.expense_cube,
        rankings.state_distribution,
        rankings.top_providers,
        rankings.state_leaders,
        rankings.market_concentration,
        market.top_growth,
        market.quarters_above_market,
        quality.reconcile_totals,
    ],
)
def test_expenses_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, awkward_dir, query
):
    plan = get_executed_plan(query(spark, awkward_dir))
    (scan,) = find_amount_scans(plan)
    first_stage = plan.partition(scan)[0].rpartition("Exchange")[2]
    assert "partial_" in first_stage and "Join" not in first_stage
    assert "descricao" not in scan


def test_top_growth_pushes_down_period_filter_and_avoids_global_sort(
    spark, awkward_dir
):
    plan = get_executed_plan(market.top_growth(spark, awkward_dir))
    (scan,) = find_amount_scans(plan)
    assert "EqualTo(ano,2023)" in scan and "In(trimestre, [1T,3T])" in scan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_state_leaders_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(rankings.state_leaders(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        files.conform_expenses,
        files.conform_providers,
        lookups.search_match_counts,
        lookups.provider_directory,
        lookups.provider_history,
        rankings.provider_ranking,
        statement_lines.assign_expense_ids,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, awkward_dir, query
):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_intermediate_results_use_checkpoint_dir(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert new_scratch_path(spark, "x").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ClaimbookError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
