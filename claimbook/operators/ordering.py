"""Row numbers and running totals without sorting a whole table or a skewed group in one task.

Rows are range-partitioned into consecutive slices. Each slice is sorted and numbered independently,
then offset by the total row count of the preceding slices.
"""

import math
from collections.abc import Sequence
from decimal import Decimal, localcontext
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.aggregates import MONEY_TOTAL_TYPE
from claimbook.operators.partitions import index_in_partition, repartition_by_row_count
from claimbook.scratch import checkpoint

SortOrder = Sequence[Column | str]

SLICE, INDEX = "slice", "index_in_slice"
# Average rows per range bucket. Buckets grow larger once their number would exceed MAX_RANGE_BUCKETS.
ROWS_PER_RUN = 250_000
MAX_RANGE_BUCKETS = 100_000


def top_k(
    df: DataFrame, sort_col: str, tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` rows with the largest ``sort_col``, nulls last, and their rank (``place``).

    Only those rows are collected into a single task.
    """
    sort_key = F.struct(F.isnull(sort_col), -F.col(sort_col), *tiebreakers)
    top_rows = df.orderBy(F.desc(sort_col), *tiebreakers).limit(k)
    collected = top_rows.agg(
        F.sort_array(
            F.collect_list(F.struct(sort_key, F.struct("*").alias("row")))
        ).alias("leaders")
    )
    return collected.select(F.posexplode("leaders.row")).select(
        (F.col("pos") + 1).alias("place"), "col.*"
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return each group's first ``k`` rows and their rank (``place``). Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_range_slices(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition by ``order_by``, adding the partition ID as ``slice`` and a zero-based ``index_in_slice``.

    Range boundaries are sampled, so the result is checkpointed to give every downstream step the same slices.
    """
    # Break ties by source partition ID so that duplicate sort keys also spread across partitions.
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    position_cols = {SLICE: F.spark_partition_id(), INDEX: index_in_partition()}
    return checkpoint(
        partitioned.sortWithinPartitions(*order_by)
        .withColumns(position_cols)
        .drop("_origin")
    )


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a global row number in the given sort order, starting at 1."""
    return _number_sliced_rows(with_range_slices(df, order_by), output_col).drop(
        SLICE, INDEX
    )


def rank_with_running_total(
    df: DataFrame, order_by: SortOrder, amount_col: str
) -> DataFrame:
    """Add the rank (``place``) and the exact ``running_total`` and ``grand_total`` of a monetary column."""
    sliced = with_range_slices(df, order_by)
    preceding_total, grand_total = _slice_prefix_sums(
        sliced, F.sum(amount_col), MONEY_TOTAL_TYPE
    )
    slice_running_total = F.sum(amount_col).over(
        Window.partitionBy(SLICE).orderBy(INDEX)
    )
    totals = {
        "running_total": preceding_total + slice_running_total,
        "grand_total": grand_total,
    }
    return _number_sliced_rows(sliced, "place").withColumns(totals).drop(SLICE, INDEX)


def with_range_buckets(
    df: DataFrame, input_col: str, output_col: str, rows_per_bucket: int | None = None
) -> DataFrame:
    """Add a bucket ID that increases with a high-cardinality numeric column of any distribution.

    Unlike :func:`with_range_slices`, this does not shuffle rows: sampled values serve as the bucket boundaries.
    """
    sample = df.select(F.col(input_col).cast("double")).sample(
        1 / (rows_per_bucket or ROWS_PER_RUN), seed=0
    )
    boundaries = {
        value
        for (value,) in sample.orderBy(F.xxhash64(input_col)).take(MAX_RANGE_BUCKETS)
    }
    splits = [-math.inf, *sorted(boundaries or {0.0}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
    return bucketed.withColumn(output_col, F.col(output_col).cast("int"))


def slice_offsets(df: DataFrame, group_col: str, descending: bool = False) -> DataFrame:
    """Return the row count (``n_rows``) and the rows in preceding slices (``n_before``) per group and ``slice``."""
    group_window = Window.partitionBy(group_col).orderBy(
        F.desc(SLICE) if descending else F.asc(SLICE)
    )
    slice_counts = df.groupBy(group_col, SLICE).agg(F.count("*").alias("n_rows"))
    cumulative_count = F.sum("n_rows").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return slice_counts.withColumn("n_before", cumulative_count - F.col("n_rows"))


def with_group_row_number(
    df: DataFrame,
    offsets: DataFrame,
    group_col: str,
    order_by: SortOrder,
    output_col: str,
    n_rows: int,
) -> DataFrame:
    """Add a row number within each group, starting at 1 and ordered by slice, then by ``order_by``.

    ``offsets`` comes from :func:`slice_offsets`. Rows whose slice was filtered out of it are dropped,
    and any extra columns in it are passed through. The join and the window share one shuffle, whose
    partition count is derived from ``n_rows``, the total row count of the slices in ``offsets``.
    """
    slice_row_number = F.row_number().over(
        Window.partitionBy(group_col, SLICE).orderBy(*order_by)
    )
    # All fields of a stored slice key are nullable. Cast first, as the join's implicit cast would lose the partitioning.
    df = df.withColumn(SLICE, F.col(SLICE).cast(offsets.schema[SLICE].dataType))
    joined = repartition_by_row_count(df, n_rows, group_col, SLICE).join(
        offsets.drop("n_rows"), [group_col, SLICE]
    )
    return joined.withColumn(output_col, F.col("n_before") + slice_row_number).drop(
        "n_before"
    )


def _number_sliced_rows(sliced: DataFrame, output_col: str) -> DataFrame:
    offset, _ = _slice_prefix_sums(sliced, F.count("*"), "bigint")
    return sliced.withColumn(output_col, offset + F.col(INDEX) + 1)


def _slice_prefix_sums(
    sliced: DataFrame, agg_expr: Column, data_type: str
) -> tuple[Column, Column]:
    """Return the sum of ``agg_expr`` over preceding slices and over all slices. Collects one value per slice."""
    totals_by_slice = dict(sliced.groupBy(SLICE).agg(agg_expr).collect())
    slice_totals = (
        Decimal(totals_by_slice.get(slice_id) or 0)
        for slice_id in range(max(totals_by_slice, default=0) + 1)
    )
    with localcontext(prec=38):
        prefix_sums = [
            f"{value:f}" for value in accumulate(slice_totals, initial=Decimal(0))
        ]
    offsets = F.split(F.lit(",".join(prefix_sums)), ",").cast(f"array<{data_type}>")
    return F.get(offsets, SLICE), F.lit(prefix_sums[-1]).cast(data_type)
