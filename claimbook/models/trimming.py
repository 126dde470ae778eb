"""Per-period means with outliers removed by iterative sigma clipping.

Clipping individual rows would scan the table once per iteration, a dozen times or more. Instead, amounts
are aggregated into narrow histogram bins with counts and moments, and all iterations run in memory on a
period's bins. The result is exact as long as no clipping bound falls inside a bin. Bins that contain a
bound are split by another scan and the iterations are rerun; this converges in two to four scans.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.analytics.totals import filter_positive_lines
from claimbook.errors import ConvergenceError
from claimbook.functions.aggregates import mean_of
from claimbook.functions.periods import has_valid_period, period_columns, quarter_index
from claimbook.model import AMOUNT_COLUMN
from claimbook.operators.joins import join_skew_aware
from claimbook.scratch import stage

# Monetary amounts span 42 natural-log units, so a period starts with at most 1,344 bins.
BINS_PER_UNIT = 32
BINS_PER_SPLIT = 512
# Retain values exactly on a clipping bound despite floating-point error.
_TOLERANCE_FACTOR = 1 + 1e-12

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trimmed_market_average(expenses: DataFrame, n_stddevs: float = 3.0) -> DataFrame:
    """Return the mean positive amount per period, after sigma clipping log amounts at ``n_stddevs``."""
    if n_stddevs < 1:
        raise ValueError("with less than one deviation no line might be kept")
    lines = (
        filter_positive_lines(expenses)
        .filter(has_valid_period())
        .select(
            quarter_index().alias("quarter"),
            AMOUNT_COLUMN,
            F.log(AMOUNT_COLUMN).alias("log"),
        )
        .withColumn("band", F.floor(F.col("log") * BINS_PER_UNIT))
    )
    bins = _flag_bins(_summarize_bins(lines, F.lit(0)), n_stddevs)
    prev_n_bins = 0
    count_if_unconverged = F.when(F.bool_or("is_unsure"), F.count("*"))
    while n_bins := bins.agg(count_if_unconverged).first()[0]:
        if n_bins <= prev_n_bins:
            raise ConvergenceError("splitting has made no cell any finer")
        prev_n_bins = n_bins
        bins = _flag_bins(
            bins.filter("not is_unsure").unionByName(
                _split_bins(lines, bins.filter("is_unsure"))
            ),
            n_stddevs,
        )

    def mask_outliers(name: str) -> Column:
        return F.when(F.col("is_kept"), F.col(name))

    period_stats = bins.groupBy("quarter").agg(
        F.sum("n").alias("n_lines"),
        F.sum(mask_outliers("n")).alias("n_kept"),
        mean_of(F.sum(mask_outliers("total")), F.sum(mask_outliers("n"))).alias(
            "trimmed_mean"
        ),
        F.min(mask_outliers("lowest")).alias("lowest"),
        F.max(mask_outliers("highest")).alias("highest"),
    )
    return period_stats.select(*period_columns(F.col("quarter")), "*").drop("quarter")


def _summarize_bins(lines: DataFrame, sub_bin: Column) -> DataFrame:
    grouped = lines.withColumn("part", sub_bin).groupBy("quarter", "band", "part")
    bin_stats = grouped.agg(
        F.count("*").alias("n"),
        F.sum(AMOUNT_COLUMN).alias("total"),
        F.min(AMOUNT_COLUMN).alias("lowest"),
        F.max(AMOUNT_COLUMN).alias("highest"),
        F.min("log").alias("log_low"),
        F.max("log").alias("log_high"),
        F.avg("log").alias("log_mean"),
        F.var_pop("log").alias("log_variance"),
    )
    return bin_stats.drop("part").withColumns(
        {"is_kept": F.lit(True), "is_unsure": F.lit(False)}
    )


def _split_bins(lines: DataFrame, bins: DataFrame) -> DataFrame:
    """Re-aggregate the lines in the given bins into narrower bins."""
    ranges = bins.select(
        "quarter", "band", F.col("lowest").alias("start"), F.col("highest").alias("end")
    )
    amount = F.col(AMOUNT_COLUMN)
    start = F.col("start")
    end = F.col("end")
    matched_lines = join_skew_aware(lines, ranges, ["quarter", "band"]).filter(
        amount.between(start, end)
    )
    relative_position = (amount - start).cast("double") / (end - start).cast("double")
    return _summarize_bins(
        matched_lines, F.struct(start, F.floor(relative_position * BINS_PER_SPLIT))
    )


def _flag_bins(bins: DataFrame, n_stddevs: float) -> DataFrame:
    return stage(
        bins.groupBy("quarter").applyInArrow(
            lambda period_bins: _trim_period_bins(period_bins, n_stddevs), bins.schema
        )
    )


def _trim_period_bins(bins: pa.Table, n_stddevs: float) -> pa.Table:
    """Run sigma clipping on one period's bins, flagging those that contain a clipping bound for splitting."""
    bins = bins.sort_by("lowest")
    counts, low, high, variance = (
        bins[name].to_numpy() for name in ("n", "log_low", "log_high", "log_variance")
    )
    bin_means = np.clip(bins["log_mean"].to_numpy(), low, high)
    is_inlier = np.ones(len(counts), bool)
    spans_bound = np.zeros(len(counts), bool)
    while low[is_inlier].min() < high[is_inlier].max():
        mean = np.average(bin_means[is_inlier], weights=counts[is_inlier])
        stddev = np.sqrt(
            np.average(
                (variance + (bin_means - mean) ** 2)[is_inlier],
                weights=counts[is_inlier],
            )
        )
        lower_bound = mean - n_stddevs * stddev * _TOLERANCE_FACTOR
        upper_bound = mean + n_stddevs * stddev * _TOLERANCE_FACTOR
        spans_bound |= is_inlier & (
            ((low < lower_bound) & (lower_bound <= high))
            | ((low <= upper_bound) & (upper_bound < high))
        )
        is_outlier = is_inlier & ((bin_means < lower_bound) | (bin_means > upper_bound))
        if not is_outlier.any():
            break
        is_inlier &= ~is_outlier
    # Narrower bins shift the bounds slightly, so split the adjacent bins in the same scan.
    near_bound = (
        spans_bound
        | np.append(spans_bound[1:], False)
        | np.append(False, spans_bound[:-1])
    )
    flags = {"is_kept": is_inlier, "is_unsure": near_bound & (low < high)}
    return pa.table(
        {name: flags.get(name, bins[name]) for name in bins.column_names},
        schema=bins.schema,
    )
