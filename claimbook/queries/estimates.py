"""Approximate aggregates, sampling, entity resolution and statistical models."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.analytics import estimates, identity
from claimbook.models import categories, cost_index, segments, spending, trimming
from claimbook.sources.tables import load, load_expenses_and_providers


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of expense line amounts per state and year."""
    return estimates.estimate_amount_quantiles(
        *load_expenses_and_providers(spark, data_dir)
    )


def approx_active_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct providers that filed per quarter, per year and overall."""
    return estimates.estimate_active_providers(load(spark, data_dir, "despesas"))


def approx_heavy_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: providers that account for more than 1% of all expense lines."""
    return estimates.find_heavy_hitter_providers(load(spark, data_dir, "despesas"))


APPROX_HEAVY_PROVIDERS_SQL = """
SELECT registro_ans, count(*) AS n_lines, (sum(count(*)) OVER ())::BIGINT AS all_lines
FROM despesas WHERE registro_ans IS NOT NULL GROUP BY registro_ans QUALIFY n_lines * 100 > all_lines
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 100 lines per quarter, with sampling weights, for manual audit."""
    return estimates.sample_lines_for_audit(load(spark, data_dir, "despesas"))


def similar_provider_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate provider names, such as typos, that reports grouped by name would treat as distinct."""
    return identity.find_similar_names(load(spark, data_dir, "operadoras"))


def provider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into connected components by shared name or tax ID, and sum each group's expenses."""
    return identity.cluster_providers(*load_expenses_and_providers(spark, data_dir))


PROVIDER_GROUPS_SQL = """
WITH RECURSIVE known AS (
    SELECT registro_ans, nullif(upper(trim(razao_social, ' ')), '') AS name,
           regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits
    FROM operadoras WHERE registro_ans IS NOT NULL),
links AS (
    SELECT a.registro_ans AS near, b.registro_ans AS far FROM known a JOIN known b USING (name)
    UNION SELECT a.registro_ans, b.registro_ans FROM known a JOIN known b USING (digits)
    WHERE length(digits) = 14 AND digits <> repeat('0', 14)),
reach AS (
    SELECT registro_ans, registro_ans AS near FROM known
    UNION SELECT registro_ans, far FROM reach JOIN links USING (near)),
totals AS (SELECT registro_ans AS near, sum(valor_despesa) AS total FROM despesas GROUP BY ALL)
SELECT registro_ans, min(near) AS group_id, count(*) AS group_size, coalesce(sum(total), 0)::DOUBLE AS group_total
FROM reach LEFT JOIN totals USING (near) GROUP BY registro_ans
"""


def trimmed_market_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trimmed mean per quarter as a market benchmark that is robust to outliers."""
    return trimming.trimmed_market_average(load(spark, data_dir, "despesas"))


def market_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly claim cost index that is robust to provider entry, exit and filing gaps."""
    return cost_index.market_cost_index(load(spark, data_dir, "despesas"))


def expense_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each provider's Q4 2023 expenses from earlier quarters, and return forecasts with actuals."""
    return spending.forecast_expenses(*load_expenses_and_providers(spark, data_dir))


def unusual_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank quarterly filings by how anomalous they are given the provider's history, seasonality and peers."""
    return spending.rank_unusual_filings(*load_expenses_and_providers(spark, data_dir))


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment providers into five peer groups by spending level and variability."""
    return segments.provider_segments(load(spark, data_dir, "despesas"))


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each provider's category from its name and spending, to impute unknown categories."""
    return categories.predict_categories(*load_expenses_and_providers(spark, data_dir))
