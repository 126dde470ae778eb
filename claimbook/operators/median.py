"""Compare rows with the exact median of a group that may be too large to sort in one task."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.operators.joins import join_skew_aware
from claimbook.operators.ordering import SLICE, slice_offsets
from claimbook.scratch import stage

# Amounts within a bin differ by less than 5%, and the full monetary range fits in fewer than 1,000 bins.
BINS_PER_DOUBLING = 16


def filter_above_median_multiple(
    df: DataFrame, group_col: str, amount_col: str, factor: int
) -> DataFrame:
    """Keep rows whose positive amount is at least ``factor`` times their non-null group's median, adding ``median``.

    The median is the amount at rank ceil(n/2). A log-scale histogram locates the bin that contains it.
    A second pass selects only that bin and those far above it, a few percent of the rows.
    """
    bin_id = F.col(SLICE)
    median_bin = F.col("middle_band")
    binned = df.withColumn(SLICE, F.floor(F.log2(amount_col) * BINS_PER_DOUBLING))
    min_bin_offset = math.floor(math.log2(factor) * BINS_PER_DOUBLING) - 1
    in_median_bin = bin_id == median_bin
    is_candidate = bin_id >= median_bin + min_bin_offset
    prefiltered = stage(
        join_skew_aware(
            binned, _find_median_bins(binned, group_col), [group_col]
        ).filter(in_median_bin | is_candidate)
    )
    medians = _compute_medians(prefiltered.filter(in_median_bin), group_col, amount_col)
    candidates = join_skew_aware(
        prefiltered.filter(is_candidate).select(df.columns), medians, [group_col]
    )
    return candidates.filter(F.col(amount_col) >= F.col("median") * factor).select(
        *df.columns, "median"
    )


def _find_median_bins(binned: DataFrame, group_col: str) -> DataFrame:
    """Return each group's median bin and the median's rank within that bin (``wanted``)."""
    median_rank = F.shiftright(
        F.sum("n_rows").over(Window.partitionBy(group_col)) + 1, 1
    )
    return (
        slice_offsets(binned, group_col)
        .withColumn("wanted", median_rank - F.col("n_before"))
        .filter(F.col("wanted").between(1, F.col("n_rows")))
        .select(group_col, F.col(SLICE).alias("middle_band"), "wanted")
    )


def _compute_medians(
    median_bin_rows: DataFrame, group_col: str, amount_col: str
) -> DataFrame:
    """Find each group's median from cumulative counts of the distinct amounts in its median bin."""
    counts = median_bin_rows.groupBy(group_col, "wanted", amount_col).count()
    cumulative_counts = counts.withColumn(
        "reached",
        F.sum("count").over(Window.partitionBy(group_col).orderBy(amount_col)),
    )
    is_median = F.col("wanted").between(
        F.col("reached") - F.col("count") + 1, F.col("reached")
    )
    return cumulative_counts.filter(is_median).select(
        group_col, F.col(amount_col).alias("median")
    )
