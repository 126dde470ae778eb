"""Expected provider spending, modeled from provider level and trend plus category seasonality.

The model is additive in the log of quarterly totals. Category seasonality and drift are estimated from
the median quarter-over-quarter change. A linear trend is then fitted per provider with iteratively
reweighted least squares to downweight outliers. Fitting uses only aggregates and per-provider windows.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.analytics.providers import with_attributes
from claimbook.analytics.totals import (
    filter_positive_lines,
    compute_provider_quarter_totals,
)
from claimbook.functions.aggregates import mean_of
from claimbook.functions.periods import QUARTERS, period_columns
from claimbook.model import DEFAULT_YEAR, PROVIDER_KEY
from claimbook.operators.joins import join_skew_aware
from claimbook.operators.ordering import with_row_number
from claimbook.scratch import stage

# Prior strength: a peer estimate based on this many observations is shrunk by half.
PEER_PRIOR = 5
# Ridge penalty that shrinks a provider's trend towards its category's; equivalent to about five quarters of data.
TREND_PENALTY = 10
# A quarter with a log residual of this size gets half weight in the next fit.
OUTLIER_SCALE = 0.2
NUM_REFITS = 2
# Noise floor, so that a low-variance provider is not flagged for negligible deviations.
MIN_NOISE = 0.02

_MAD_TO_STDDEV = 1.4826


def forecast_expenses(
    expenses: DataFrame,
    providers: DataFrame,
    year: int = DEFAULT_YEAR,
    quarter: str = "4T",
    max_horizon: int = 8,
) -> DataFrame:
    """Forecast one period from earlier ones, alongside their simple mean (``baseline``) and the ``actual`` total.

    The trend is extrapolated at most ``max_horizon`` quarters past a provider's last filing, then held constant.
    """
    target_quarter = year * 4 + QUARTERS.index(quarter)
    filings = _build_quarterly_features(
        expenses.filter(F.col("ano") <= year), providers
    )
    fitted = _fit_seasonal_trend(filings.filter(F.col("quarter") < target_quarter))
    provider_window = Window.partitionBy(PROVIDER_KEY)
    latest = fitted.withColumns(
        {
            "n_quarters": F.count("*").over(provider_window).cast("int"),
            "baseline": mean_of(
                F.sum("total").over(provider_window), F.count("*").over(provider_window)
            ),
            "is_latest": F.col("quarter") == F.max("quarter").over(provider_window),
        }
    ).filter("is_latest")
    horizon = F.least(target_quarter - F.col("quarter"), F.lit(max_horizon))
    log_change = (
        horizon * (F.col("drift") + F.col("slope"))
        + _seasonal_effect(F.lit(target_quarter))
        - _seasonal_effect(F.col("quarter"))
    )
    actuals = filings.filter(F.col("quarter") == target_quarter).select(
        PROVIDER_KEY, F.col("total").cast("double").alias("actual")
    )
    return latest.join(actuals, PROVIDER_KEY, "left").select(
        PROVIDER_KEY,
        "n_quarters",
        "baseline",
        "actual",
        F.exp(F.col("log") - F.col("residual") + log_change).alias("forecast"),
    )


def rank_unusual_filings(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Return every provider quarter with its ``expected`` total, ranked by descending anomaly ``score``.

    The expected total also accounts for the category-wide shift in that quarter. The score is the absolute
    log deviation from it, divided by a weighted average of the provider's and its peers' noise estimates.
    """
    peer_keys = ["modalidade", "quarter"]
    fitted = stage(
        _fit_seasonal_trend(_build_quarterly_features(expenses, providers)).select(
            PROVIDER_KEY, *peer_keys, "total", "log", "residual"
        )
    )
    peer_stats = fitted.groupBy(*peer_keys).agg(
        _shrunk_median(F.col("residual")).alias("peer_shift"),
        _rounded_median(F.abs("residual")).alias("peer_noise"),
    )
    adjusted = join_skew_aware(fitted, peer_stats, peer_keys).withColumn(
        "surprise", F.col("residual") - F.col("peer_shift")
    )
    provider_window = Window.partitionBy(PROVIDER_KEY)
    n_quarters = F.count("*").over(provider_window)
    provider_noise = F.median(F.abs("surprise")).over(provider_window)
    noise = (
        _MAD_TO_STDDEV
        * (n_quarters * provider_noise + PEER_PRIOR * F.col("peer_noise"))
        / (n_quarters + PEER_PRIOR)
    )
    scored = adjusted.select(
        PROVIDER_KEY,
        *period_columns(F.col("quarter")),
        "modalidade",
        F.col("total").cast("double").alias("total"),
        F.exp(F.col("log") - F.col("surprise")).alias("expected"),
        (F.abs("surprise") / F.greatest(noise, F.lit(MIN_NOISE))).alias("score"),
    )
    return with_row_number(
        scored, [F.desc("score"), PROVIDER_KEY, "ano", "trimestre"], "place"
    ).select("place", *scored.columns)


def _build_quarterly_features(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Return provider quarters with category, log total and quarter-over-quarter log change (``step``)."""
    totals = with_attributes(
        compute_provider_quarter_totals(filter_positive_lines(expenses)),
        providers,
        "modalidade",
    )
    provider_window = Window.partitionBy(PROVIDER_KEY).orderBy("quarter")
    is_consecutive = F.lag("quarter").over(provider_window) == F.col("quarter") - 1
    log_change = F.when(
        is_consecutive, F.col("log") - F.lag("log").over(provider_window)
    )
    return stage(
        totals.drop("n_lines")
        .withColumn("log", F.log("total"))
        .withColumn("step", log_change)
    )


def _fit_seasonal_trend(filings: DataFrame) -> DataFrame:
    """Add the category's ``drift`` and ``seasons``, the provider's ``slope`` and each quarter's ``residual``."""
    provider_window = Window.partitionBy(PROVIDER_KEY)
    time = F.col("time")
    level = F.col("level")
    weight = F.col("weight")
    fitted = (
        join_skew_aware(filings, _estimate_category_effects(filings), ["modalidade"])
        .withColumn("time", F.col("quarter") - F.max("quarter").over(provider_window))
        .withColumns(
            {
                "level": F.col("log")
                - _seasonal_effect(F.col("quarter"))
                - F.col("drift") * time,
                "weight": F.lit(1.0),
            }
        )
    )
    terms = {
        "w": weight,
        "t": weight * time,
        "y": weight * level,
        "tt": weight * time**2,
        "ty": weight * time * level,
    }
    sum_w, sum_t, sum_y, sum_tt, sum_ty = (F.col(f"sum_{name}") for name in terms)
    for _ in range(1 + NUM_REFITS):
        fitted = (
            fitted.withColumns(
                {
                    f"sum_{name}": F.sum(term).over(provider_window)
                    for name, term in terms.items()
                }
            )
            .withColumn(
                "slope",
                (sum_ty - sum_t * sum_y / sum_w)
                / (sum_tt - sum_t * sum_t / sum_w + TREND_PENALTY),
            )
            .withColumn(
                "residual",
                level - sum_y / sum_w - F.col("slope") * (time - sum_t / sum_w),
            )
            .withColumn("weight", 1 / (1 + (F.col("residual") / OUTLIER_SCALE) ** 2))
        )
    return fitted


def _estimate_category_effects(filings: DataFrame) -> DataFrame:
    """Estimate each category's drift (mean change per quarter) and its four detrended seasonal effects."""
    median_changes = [
        _shrunk_median(F.when(F.col("quarter") % 4 == i, F.col("step")))
        for i in range(4)
    ]
    category_changes = filings.groupBy("modalidade").agg(
        F.array(*median_changes).alias("steps")
    )
    cumulative_changes = list(accumulate(F.get("steps", i) for i in range(4)))
    drift = cumulative_changes[-1] / 4
    seasonal_effects = [
        change - i * drift for i, change in enumerate(cumulative_changes, 1)
    ]
    return category_changes.select(
        "modalidade", drift.alias("drift"), F.array(*seasonal_effects).alias("seasons")
    )


def _seasonal_effect(quarter: Column) -> Column:
    return F.get("seasons", (quarter % 4).cast("int"))


def _rounded_median(log_value: Column) -> Column:
    """Return the median of values rounded to three decimals, which bounds the distinct values the aggregate holds."""
    return F.median(F.rint(log_value * 1000)) / 1000


def _shrunk_median(log_value: Column) -> Column:
    """Return the median, shrunk towards 0 for small samples."""
    return (
        F.coalesce(_rounded_median(log_value), F.lit(0.0))
        * F.count(log_value)
        / (F.count(log_value) + PEER_PRIOR)
    )
