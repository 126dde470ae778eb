"""A like-for-like cost index from a regression of log totals on provider and period fixed effects.

The provider effects, of which there may be millions, are never estimated. Demeaning within each
provider removes them exactly (Frisch-Waugh-Lovell) and leaves one equation per period. This system is
solved by matrix-free conjugate gradients, which needs only vectors with one value per period and the
provider count for each *pattern* (distinct set of filed periods).
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.analytics.totals import (
    filter_positive_lines,
    compute_provider_quarter_totals,
)
from claimbook.errors import ConvergenceError
from claimbook.functions.periods import period_columns
from claimbook.model import PROVIDER_KEY
from claimbook.scratch import checkpoint

# Maximum total periods across patterns collected to the driver. Above this, each iteration runs as a Spark job.
MAX_COLLECTED_PERIODS = 1_000_000
_TOLERANCE = 1e-13

PoolingOperator = Callable[[np.ndarray], np.ndarray]

# Pickle these helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def market_cost_index(expenses: DataFrame) -> DataFrame:
    """Compute the cost index per period, with the earliest period as base 100.

    The index is null for periods not connected to the base period through shared providers.
    """
    filing = F.struct("quarter", F.log("total").alias("log"))
    providers = checkpoint(
        compute_provider_quarter_totals(filter_positive_lines(expenses))
        .groupBy(PROVIDER_KEY)
        .agg(
            F.sort_array(F.collect_list(filing)).alias("filings"),
            F.avg(filing["log"]).alias("mean_log"),
        )
    )
    periods = (
        providers.select("mean_log", F.inline("filings"))
        .groupBy("quarter")
        .agg(F.count("*"), F.sum(F.col("log") - F.col("mean_log")))
    )
    quarters, n_providers, demeaned_sums = (
        column.to_numpy() for column in periods.toArrow().sort_by("quarter").columns
    )
    pooling_op = _build_pooling_operator(
        providers.groupBy(F.col("filings.quarter").alias("pattern")).count(), quarters
    )

    is_base_period = np.arange(len(quarters)) == 0
    is_connected = _find_reachable_periods(pooling_op, is_base_period)
    effects = _solve_period_effects(
        pooling_op, n_providers, demeaned_sums, is_connected & ~is_base_period
    )
    estimates = pa.table(
        {
            "quarter": quarters,
            "n_providers": n_providers,
            "effect": pa.array(effects, mask=~is_connected),
        }
    )
    return expenses.sparkSession.createDataFrame(estimates).select(
        *period_columns(F.col("quarter")),
        "n_providers",
        (100 * F.exp("effect")).alias("cost_index"),
    )


def _sum_provider_means(
    patterns: pa.Table | pa.RecordBatch, quarters: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Average ``values`` over each provider's periods, then sum those means over each period's providers."""
    period_indices = np.searchsorted(
        quarters, pc.list_flatten(patterns["pattern"]).to_numpy()
    )
    pattern_lengths = pc.list_value_length(patterns["pattern"]).to_numpy()
    pattern_indices = np.repeat(np.arange(len(pattern_lengths)), pattern_lengths)
    means = np.bincount(pattern_indices, values[period_indices]) / pattern_lengths
    return np.bincount(
        period_indices,
        (means * patterns["count"].to_numpy())[pattern_indices],
        len(quarters),
    )


def _build_pooling_operator(
    patterns: DataFrame, quarters: np.ndarray
) -> PoolingOperator:
    """Return a function that applies :func:`_sum_provider_means` to all patterns, on the driver if they fit."""
    max_patterns = MAX_COLLECTED_PERIODS // max(len(quarters), 1)
    collected = patterns.limit(max_patterns + 1).toArrow()
    if collected.num_rows <= max_patterns:
        return partial(_sum_provider_means, collected, quarters)
    return partial(_sum_provider_means_distributed, checkpoint(patterns), quarters)


def _sum_provider_means_distributed(
    patterns: DataFrame, quarters: np.ndarray, values: np.ndarray
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "quarter": quarters,
                    "pooled": _sum_provider_means(batch, quarters, values),
                }
            )

    sums = (
        patterns.mapInArrow(compute_partial_sums, "quarter bigint, pooled double")
        .groupBy("quarter")
        .sum("pooled")
    )
    return sums.toArrow().sort_by("quarter").column(1).to_numpy()


def _find_reachable_periods(
    pooling_op: PoolingOperator, reachable: np.ndarray
) -> np.ndarray:
    """Return a mask of the periods transitively connected to the given ones through shared providers."""
    while (expanded := pooling_op(reachable.astype(float)) > 0).sum() > reachable.sum():
        reachable = expanded
    return reachable


def _solve_period_effects(
    pooling_op: PoolingOperator,
    n_providers: np.ndarray,
    demeaned_sums: np.ndarray,
    is_free: np.ndarray,
) -> np.ndarray:
    """Solve ``n_providers * effects - pooling_op(effects) = demeaned_sums`` for the free periods; the rest stay 0."""
    effects = np.zeros(len(demeaned_sums))
    residual = demeaned_sums * is_free
    direction = residual / n_providers
    error = residual @ direction
    error_threshold = error * _TOLERANCE**2
    min_error, n_stalled_steps = error, 0
    while not error <= error_threshold:
        # In exact arithmetic, the method converges in at most one iteration per period.
        if n_stalled_steps > 2 * len(demeaned_sums) + 10:
            raise ConvergenceError("the cost index does not converge")
        matvec = (n_providers * direction - pooling_op(direction)) * is_free
        step_size = error / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        error, previous_error = residual @ (residual / n_providers), error
        direction = residual / n_providers + error / previous_error * direction
        min_error, n_stalled_steps = (
            (error, 0) if error < min_error else (min_error, n_stalled_steps + 1)
        )
    return effects
