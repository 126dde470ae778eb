"""Partitioning for CPU- or memory-bound stages whose cost is not reflected in their size on disk."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.session import shuffle_partitions

# Spark's default minimum split size for file scans.
SMALLEST_SPLIT_BYTES = 4 << 20
# Target row count for a task that sorts or aggregates rows of a few hundred bytes each.
ROWS_PER_TASK = 500_000


def index_in_partition() -> Column:
    """Return the zero-based row index within a partition, from the low 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_splits(df: DataFrame) -> int:
    """Estimate how many tasks could read the DataFrame's sources in parallel, without triggering a Spark job."""

    def count_splits(plan) -> int:
        if plan.nodeName().startswith("Repartition"):
            return plan.numPartitions()
        if plan.nodeName() == "LogicalRDD":
            return plan.rdd().getNumPartitions()
        if plan.nodeName() == "LogicalRelation":
            return int(plan.stats().sizeInBytes()) // SMALLEST_SPLIT_BYTES
        children = plan.children()
        return sum(count_splits(children.apply(i)) for i in range(children.size()))

    return max(
        count_splits(df._jdf.queryExecution().analyzed()), len(df._jdf.inputFiles())
    )


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition into one partition per core, or the number of shuffle partitions if that is larger.

    The partition count is explicit because adaptive query execution (AQE) coalesces partitions by size, which
    would leave a few tasks with all the work of exploding a small text input into many rows.
    """
    spark = df.sparkSession
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark)), *columns
    )


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *columns: Column | str, in_ranges: bool = False
) -> DataFrame:
    """Hash- or range-partition about ``n_rows`` rows into enough partitions for each to fit in memory.

    Scans and AQE size partitions by compressed bytes, which can be under ten per row, and the session's
    shuffle partition count does not scale with the input. Inputs that fit in one task are returned unchanged.
    """
    if n_rows <= ROWS_PER_TASK:
        return df
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK)
    )
    if in_ranges:
        return df.repartitionByRange(n_partitions, *columns)
    return df.repartition(max(n_partitions, shuffle_partitions(spark)), *columns)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Inputs that already have enough splits are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if estimate_input_splits(df) < n_cores else df
