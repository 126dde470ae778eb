"""Test sketches against error bounds, and models against brute-force references or holdout accuracy thresholds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations
from statistics import fmean, median, pstdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimbook.analytics.estimates import (
    estimate_active_providers,
    estimate_amount_quantiles,
    sample_lines_for_audit,
)
from claimbook.functions.periods import QUARTERS
from claimbook.models.categories import predict_categories
from claimbook.models.segments import provider_segments
from claimbook.models.spending import forecast_expenses, rank_unusual_filings
from claimbook.models.trimming import trimmed_market_average
from claimbook.queries import estimates
from claimbook.queries.sql_terms import (
    POSITIVE_QUARTER_TOTALS,
    MIN_PROVIDER_ATTRIBUTES,
    VALID_PERIOD,
)
from claimbook.sources.tables import load, load_expenses_and_providers
from tests import by_hand
from tests.awkward import make_expense_rows, make_df
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql


def get_lines_by_period(data_dir):
    sql = f"SELECT ano, trimestre, id, valor_despesa FROM despesas WHERE valor_despesa > 0 AND {VALID_PERIOD}"
    return by_hand.group_by_key(
        (row[:2], row[2:]) for row in collect_rows(run_sql(sql, data_dir))
    )


def get_quarter_totals(data_dir):
    sql = f"SELECT registro_ans, ano, trimestre, total FROM {POSITIVE_QUARTER_TOTALS}"
    return collect_rows(run_sql(sql, data_dir))


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT coalesce(uf, 'ND'), ano, list(valor_despesa ORDER BY valor_despesa)
        FROM despesas LEFT JOIN {MIN_PROVIDER_ATTRIBUTES} USING (registro_ans) WHERE valor_despesa > 0 GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in collect_rows(run_sql(sql, data_dir))}
    result = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(*group, len(amounts)) for group, amounts in groups.items()],
    )
    for state, year, n, *quantiles in result:
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(groups[state, year], amount) + 1
            max_rank = bisect_right(groups[state, year], amount)
            assert (
                min_rank <= max_rank
                and min_rank - 0.002 * n - 1
                <= probability * n
                <= max_rank + 0.002 * n + 1
            )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    n = 1_000_000
    expenses_df = spark.range(1, n + 1).selectExpr(
        "id AS registro_ans",
        "2023 AS ano",
        "'1T' AS trimestre",
        "CAST(id AS decimal(18,2)) AS valor_despesa",
    )
    quantiles = estimate_amount_quantiles(
        expenses_df, make_df(spark, "operadoras", [])
    ).first()
    assert list(map(float, quantiles[3:])) == pytest.approx(
        [0.5 * n, 0.9 * n, 0.99 * n], abs=0.002 * n
    )
    assert [
        row.n_providers for row in estimate_active_providers(expenses_df).collect()
    ] == pytest.approx([n] * 3, rel=0.05)


def test_approx_active_providers(spark, data_dir):
    sql = f"""
        SELECT ano, trimestre, count(*), count(DISTINCT registro_ans) FROM despesas
        WHERE registro_ans IS NOT NULL AND {VALID_PERIOD} GROUP BY ROLLUP (ano, trimestre) HAVING count(*) > 0"""
    exact_counts = {row[:3]: row[3] for row in collect_rows(run_sql(sql, data_dir))}
    approx_counts = {
        row[:3]: row[3]
        for row in collect_rows(estimates.approx_active_providers(spark, data_dir))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_audit_sample_is_stratified_uniform_and_deterministic(spark, data_dir):
    result = collect_rows(estimates.audit_sample(spark, data_dir))
    eligible = get_lines_by_period(data_dir)
    samples = by_hand.group_by_key((row[2:4], row) for row in result)
    assert set(samples) == set(eligible)
    for period, lines in eligible.items():
        sampled_lines = {(row[0], row[4]) for row in samples[period]}
        assert sampled_lines <= set(lines) and len(sampled_lines) == len(
            samples[period]
        ) == min(100, len(lines))
        assert {row[5] for row in samples[period]} == {len(lines) / len(sampled_lines)}
        for sorted_lines in (sorted(lines), sorted(lines, key=lambda line: line[::-1])):
            assert (
                len(sampled_lines) < 100
                or 25 <= len(sampled_lines & set(sorted_lines[: len(lines) // 2])) <= 75
            )
    assert_same_rows(
        sample_lines_for_audit(load(spark, data_dir, "despesas").repartition(5)), result
    )


def test_similar_provider_names(spark, data_dir):
    names = {
        (row["razao_social"] or "").strip(" ").upper()
        for row in by_hand.table(data_dir, "operadoras")
    } - {""}
    distances = [
        (a, b, by_hand.edit_distance(a, b)) for a, b in combinations(sorted(names), 2)
    ]
    assert_same_rows(
        estimates.similar_provider_names(spark, data_dir),
        [pair for pair in distances if pair[2] <= 2],
    )


def reference_trimmed_stats(amounts):
    inliers = sorted(amounts)
    while inliers[0] < inliers[-1]:
        log_amounts = np.log(np.array(inliers, float))
        inlier_mask = abs(log_amounts - log_amounts.mean()) <= 3 * log_amounts.std()
        if inlier_mask.all():
            break
        inliers = [
            amount for amount, is_inlier in zip(inliers, inlier_mask) if is_inlier
        ]
    return len(amounts), len(inliers), fmean(inliers), inliers[0], inliers[-1]


def test_trimmed_average(spark, data_dir):
    expected = [
        (*period, *reference_trimmed_stats([amount for _, amount in lines]))
        for period, lines in get_lines_by_period(data_dir).items()
    ]
    assert_same_rows(estimates.trimmed_market_average(spark, data_dir), expected)


def test_trimming_within_single_bucket_and_at_threshold(spark):
    rng = random.Random(0)
    clustered_amounts = [
        10**8 + round(rng.paretovariate(0.7) % 10**5 * rng.choice((-1, 1)))
        for _ in range(3000)
    ]
    amounts_by_quarter = {
        "1T": clustered_amounts,
        "2T": [7] * 30,
        "3T": [10] * 9 + [500],
        "4T": [10] * 10 + [500],
    }
    lines = [
        (None, 2023, quarter, amount)
        for quarter, amounts in amounts_by_quarter.items()
        for amount in amounts
    ]
    expected = [
        ("1T", *reference_trimmed_stats(clustered_amounts)),
        ("2T", 30, 30, 7, 7, 7),
        ("3T", 10, 10, 59, 10, 500),
        ("4T", 11, 10, 10, 10, 10),
    ]
    assert_same_rows(
        trimmed_market_average(
            make_df(spark, "despesas", make_expense_rows(lines))
        ).drop("ano"),
        expected,
    )


def test_cost_index_matches_two_way_fixed_effects_regression(spark, data_dir):
    log_totals = [
        (key, (year, quarter), math.log(total))
        for key, year, quarter, total in get_quarter_totals(data_dir)
    ]
    n_providers = Counter(period for _, period, _ in log_totals)
    periods = sorted(n_providers)
    connected = set(periods[:1])
    for _ in range(2 * len(periods)):
        connected |= {
            node
            for key, period, _ in log_totals
            if {key, period} & connected
            for node in (key, period)
        }
    effects = dict.fromkeys(periods[:1], 0.0)
    if log_totals:
        regressors = [*periods[1:], *{key for key, _, _ in log_totals}]
        design_matrix = [
            [regressor in (key, period) for regressor in regressors]
            for key, period, _ in log_totals
        ]
        effects |= zip(
            regressors,
            np.linalg.lstsq(
                np.array(design_matrix, float), [y for _, _, y in log_totals]
            )[0],
        )
    expected = [
        (*p, n_providers[p], 100 * math.exp(effects[p]) if p in connected else None)
        for p in periods
    ]
    assert_same_rows(estimates.market_cost_index(spark, data_dir), expected)


def test_forecast_covers_all_providers_and_outperforms_mean_baseline(spark, data_dir):
    sql = f"""
        SELECT registro_ans, (count(*) FILTER (time < 8096))::INT AS n_quarters,
               avg(total) FILTER (time < 8096) AS baseline, max(total::DOUBLE) FILTER (time = 8096) AS actual
        FROM {POSITIVE_QUARTER_TOTALS} GROUP BY ALL HAVING n_quarters > 0"""
    result_df = estimates.expense_forecast(spark, data_dir)
    assert_matches_sql(result_df.drop("forecast"), sql, data_dir)
    rows = result_df.collect()
    assert all(0 < row.forecast < math.inf for row in rows)
    eval_rows = [row for row in rows if row.actual is not None]
    if len(eval_rows) >= 200:
        errors = {
            name: median(abs(row[name] / row.actual - 1) for row in eval_rows)
            for name in ("forecast", "baseline")
        }
        assert errors["forecast"] <= 0.6 * errors["baseline"]


def test_forecast_has_no_leakage_from_target_or_later_periods(spark, awkward_dir):
    expenses_df, providers_df = load_expenses_and_providers(spark, awkward_dir)
    history_df = expenses_df.filter("ano < 2023 OR (ano = 2023 AND trimestre < '3T')")
    result_df, expected_df = (
        forecast_expenses(df, providers_df, 2023, "3T").drop("actual")
        for df in (expenses_df, history_df)
    )
    assert_same_rows(result_df, collect_rows(expected_df))


def test_injected_anomalies_rank_above_seasonality_trend_and_peer_shocks(spark):
    rng, lines = random.Random(0), []
    anomalies = {(3, 2022, "2T"): 4.0, (8, 2023, "4T"): 0.3, (21, 2021, "1T"): 2.5}
    for key in range(40):
        for quarter_index in range(12):
            period = (2021 + quarter_index // 4, QUARTERS[quarter_index % 4])
            seasonality = 3 if key % 2 and period[1] == "4T" else 1
            peer_shock = 2 if not key % 2 and quarter_index == 6 else 1
            baseline = (
                1000
                * (key + 1)
                * (1 + key / 500) ** quarter_index
                * seasonality
                * peer_shock
                * rng.uniform(0.95, 1.05)
            )
            lines.append(
                (key, *period, round(baseline * anomalies.get((key, *period), 1), 2))
            )
    providers_df = make_df(
        spark,
        "operadoras",
        [(key, None, None, None, f"kind {key % 2}") for key in range(40)],
    )
    ranked = sorted(
        rank_unusual_filings(
            make_df(spark, "despesas", make_expense_rows(lines)), providers_df
        ).collect()
    )
    assert {row[1:4]: row.total / row.expected for row in ranked[:3]} == pytest.approx(
        anomalies, rel=0.25
    )


def test_every_provider_quarter_is_ranked(spark, data_dir):
    ranked = sorted(estimates.unusual_filings(spark, data_dir).collect())
    assert_same_rows(
        [row[1:4] for row in ranked], [row[:3] for row in get_quarter_totals(data_dir)]
    )
    assert [row.place for row in ranked] == list(range(1, len(ranked) + 1))
    assert all(
        math.inf > higher.score >= lower.score >= 0
        for higher, lower in zip(ranked, ranked[1:])
    )


def test_segments_are_compact_and_ordered_by_centroid(spark, data_dir):
    log_totals = by_hand.group_by_key(
        (row[0], math.log(row[3])) for row in get_quarter_totals(data_dir)
    )
    result = collect_rows(estimates.provider_segments(spark, data_dir))
    expected = [
        (key, fmean(values), pstdev(values))
        for key, values in log_totals.items()
        if len(values) >= 4
    ]
    assert_same_rows([row[:3] for row in result], expected)
    if result:
        points, labels = np.array([row[1:3] for row in result]), np.array(
            [row[3] - 1 for row in result]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(labels) == set(range(5))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (np.diff(centroids[:, 0]) >= 0).all()
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_segmentation_retries_poor_fit_and_selects_best_model(spark, monkeypatch):
    monkeypatch.setattr("claimbook.models.segments.TIGHT_FIT", 0)
    lines = [
        (key, 2023, quarter, 100 ** (key % 5 + 1) + key)
        for key in range(20)
        for quarter in QUARTERS
    ]
    segments_df = provider_segments(
        make_df(spark, "despesas", make_expense_rows(lines))
    ).select("registro_ans", "segment")
    assert_same_rows(segments_df, [(key, key % 5 + 1) for key in range(20)])


@pytest.mark.parametrize(
    "levels", [[5], [5] * 3, [1, 2, 3], [1000] * 60 + [1001, 1002, 1003, 10**9]]
)
def test_segmentation_with_few_distinct_points(spark, levels):
    lines = [
        (key, 2023, quarter, level)
        for key, level in enumerate(levels)
        for quarter in QUARTERS
    ]
    segments_df = provider_segments(
        make_df(spark, "despesas", make_expense_rows(lines))
    ).select("registro_ans", "segment")
    assert_same_rows(
        segments_df,
        [
            (key, sorted(set(levels)).index(level) + 1)
            for key, level in enumerate(levels)
        ],
    )


def test_category_prediction_outperforms_majority_class_baseline(spark, data_dir):
    sql = """
        SELECT *, if(modalidade IS NULL, 'unknown', if(registro_ans % 5 = 0, 'test', 'train')) AS subset FROM (
            SELECT registro_ans, min(nullif(modalidade, 'Desconhecida')) AS modalidade
            FROM operadoras WHERE registro_ans IS NOT NULL GROUP BY ALL)"""
    result_df = estimates.category_prediction(spark, data_dir)
    assert_matches_sql(result_df.drop("predicted"), sql, data_dir)
    rows = result_df.collect()
    train_label_counts = Counter(
        row.modalidade for row in rows if row.subset == "train"
    )
    assert {row.predicted for row in rows} <= set(train_label_counts)
    holdout_rows = [row for row in rows if row.subset == "test"]
    if len(holdout_rows) >= 50:
        baseline_accuracy = fmean(
            row.modalidade == train_label_counts.most_common(1)[0][0]
            for row in holdout_rows
        )
        assert (
            fmean(row.modalidade == row.predicted for row in holdout_rows)
            >= baseline_accuracy + 0.3
        )


def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir):
    expenses_df, providers_df = load_expenses_and_providers(spark, awkward_dir)
    is_holdout = F.col("registro_ans") % 5 == 0
    relabelled_df = providers_df.withColumn(
        "modalidade", F.when(is_holdout, "Outra").otherwise(F.col("modalidade"))
    )
    original_preds, relabelled_preds, untrained_preds = (
        collect_rows(
            predict_categories(expenses_df, df).select("registro_ans", "predicted")
        )
        for df in (providers_df, relabelled_df, relabelled_df.filter(is_holdout))
    )
    assert_same_rows(relabelled_preds, original_preds)
    assert {predicted for _, predicted in untrained_preds} == {None}


def test_category_prediction_supports_high_cardinality_labels(spark, empty_dir):
    category_code = F.translate(
        (F.col("id") % 1201).cast("string"), "0123456789", "ABCDEFGHIJ"
    )
    name = F.concat_ws(
        " ", *(F.concat(F.lit(letter), category_code) for letter in "VWXYZ")
    )
    providers_df = spark.range(1201 * 3).select(
        "id", name, F.lit(None).cast("string"), category_code
    )
    providers_df = providers_df.toDF("registro_ans", "razao_social", "uf", "modalidade")
    rows = (
        predict_categories(load(spark, empty_dir, "despesas"), providers_df)
        .filter("subset = 'test'")
        .collect()
    )
    assert len(rows) == 721 and all(row.predicted == row.modalidade for row in rows)
