"""Approximate analytics using sketches and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.analytics.providers import fill_unknown, get_min_attributes
from claimbook.analytics.totals import filter_positive_lines
from claimbook.functions.periods import has_valid_period
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY, MONEY_TYPE, PERIOD_COLUMNS
from claimbook.operators.columns import not_null
from claimbook.operators.joins import join_skew_aware
from claimbook.operators.ordering import top_k_per_group

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error below 0.08% at 99% confidence.
QUANTILE_SKETCH_SIZE = 4096
SKETCHES_PER_MERGE = 1000
# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

_SAMPLE_HASH_RANGE = 1 << 53


def estimate_amount_quantiles(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Estimate quantiles of the positive amounts per state and year. Each estimate is an observed amount."""
    lines = filter_positive_lines(expenses).select(
        PROVIDER_KEY, "ano", (F.col(AMOUNT_COLUMN) * 100).cast("bigint").alias("cents")
    )
    lines_with_state = fill_unknown(
        join_skew_aware(
            lines, get_min_attributes(providers, "uf"), [PROVIDER_KEY], "left"
        ),
        "uf",
    )
    # Merge sketches in two stages; otherwise a single task would receive a state's sketch from every scan task.
    sketches = (
        lines_with_state.withColumn(
            "tasks", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
        )
        .groupBy("uf", "ano", "tasks")
        .agg(
            F.count("*").alias("n_lines"),
            F.kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    estimates = sketches.groupBy("uf", "ano").agg(
        F.sum("n_lines").alias("n_lines"),
        F.kll_sketch_get_quantile_bigint(
            merged_sketch, F.lit(list(QUANTILES.values()))
        ).alias("cents"),
    )
    quantile_columns = [
        (F.get("cents", index).cast("decimal(18,0)") / 100).cast(MONEY_TYPE).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return estimates.select("uf", "ano", "n_lines", *quantile_columns)


def estimate_active_providers(expenses: DataFrame) -> DataFrame:
    """Estimate the number of distinct providers with filings per period, per year and overall.

    One sketch is built per period; yearly and overall estimates come from unions of those sketches.
    """
    period_sketches = (
        expenses.filter(not_null(PROVIDER_KEY) & has_valid_period())
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg(PROVIDER_KEY, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return period_sketches.rollup(*PERIOD_COLUMNS).agg(
        F.sum("n_lines").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_providers"),
    )


def find_heavy_hitter_providers(expenses: DataFrame, share: float = 0.01) -> DataFrame:
    """Find providers that account for more than ``share`` of all lines with a non-null key.

    A frequent-items sketch yields at most ``2 / share`` candidates with no false negatives. Only
    those are then counted, so the shuffle does not grow with the number of providers.
    """
    keys = expenses.filter(not_null(PROVIDER_KEY)).select(PROVIDER_KEY)
    (candidates,) = keys.freqItems([PROVIDER_KEY], share / 2).first()
    candidate_key = F.when(F.col(PROVIDER_KEY).isin(candidates), F.col(PROVIDER_KEY))
    counts = keys.groupBy(candidate_key.alias(PROVIDER_KEY)).agg(
        F.count("*").alias("n_lines")
    )
    counts_with_total = counts.agg(
        F.collect_list(F.struct(PROVIDER_KEY, "n_lines")).alias("counts"),
        F.sum("n_lines").alias("all_lines"),
    )
    is_heavy_hitter = not_null(PROVIDER_KEY) & (
        F.col("n_lines") > F.col("all_lines") * share
    )
    return counts_with_total.select(F.inline("counts"), "all_lines").filter(
        is_heavy_hitter
    )


def sample_lines_for_audit(
    expenses: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of ``size`` positive lines per period, each with its sampling ``weight``.

    Lines with the lowest id hashes are selected (bottom-k sampling), so the result is independent of row order.
    Only about the lowest ``2 * size + 200`` are sorted; the probability that fewer than ``size`` fall below
    that threshold is less than 1e-60.
    """
    lines = (
        filter_positive_lines(expenses)
        .filter(has_valid_period())
        .select("id", PROVIDER_KEY, *PERIOD_COLUMNS, AMOUNT_COLUMN)
    )
    n_eligible = F.col("count")
    candidates = (
        lines.join(
            F.broadcast(lines.groupBy(*PERIOD_COLUMNS).count()), list(PERIOD_COLUMNS)
        )  # At most one row per valid period.
        .withColumn(
            "ticket",
            F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(_SAMPLE_HASH_RANGE))
            / _SAMPLE_HASH_RANGE,
        )
        .filter(F.col("ticket") * n_eligible < 2 * size + 200)
    )
    sampled_lines = top_k_per_group(candidates, PERIOD_COLUMNS, ["ticket", "id"], size)
    return sampled_lines.select(
        *lines.columns, (n_eligible / F.least(n_eligible, F.lit(size))).alias("weight")
    )
