"""Market benchmark, growth and trend queries."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.analytics import growth, market
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY
from claimbook.queries.sql_terms import (
    POSITIVE_QUARTER_TOTALS,
    SIGNED_QUARTER_TOTALS,
    MIN_PROVIDER_ATTRIBUTES,
)
from claimbook.sources.tables import load, load_expenses_and_providers


def market_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market benchmark: the mean expense line amount per quarter label."""
    return market.market_average(load(spark, data_dir, "despesas"))


MARKET_AVERAGE_SQL = """
SELECT trimestre, count(valor_despesa) AS n_amounts, sum(valor_despesa) / n_amounts AS media_mercado
FROM despesas GROUP BY trimestre
"""


def flag_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each expense line exceeds the market mean for its quarter."""
    return market.flag_above_average(
        load(spark, data_dir, "despesas").select(
            "id", PROVIDER_KEY, "trimestre", AMOUNT_COLUMN
        )
    )


FLAG_ABOVE_AVERAGE_SQL = """
SELECT id, registro_ans, trimestre, valor_despesa, avg(valor_despesa) OVER label AS media_mercado,
       coalesce(valor_despesa * count(valor_despesa) OVER label > sum(valor_despesa) OVER label, false)::INT
           AS acima_media
FROM despesas WHERE trimestre IS NOT NULL WINDOW label AS (PARTITION BY trimestre)
"""


def repeatedly_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers with at least two expense lines above the market mean for their quarter."""
    return market.repeatedly_above_average(
        *load_expenses_and_providers(spark, data_dir)
    )


REPEATEDLY_ABOVE_AVERAGE_SQL = f"""
SELECT registro_ans, razao_social, count(*) AS qtd_trimestres_acima
FROM ({FLAG_ABOVE_AVERAGE_SQL}) JOIN operadoras USING (registro_ans)
WHERE acima_media = 1 GROUP BY ALL HAVING count(*) >= 2
"""


def quarters_above_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers whose quarterly total exceeds the mean across providers in at least two quarters of a year."""
    return market.find_providers_above_market(
        *load_expenses_and_providers(spark, data_dir)
    )


QUARTERS_ABOVE_MARKET_SQL = f"""
WITH compared AS (
    SELECT *, total * count(*) OVER period > sum(total) OVER period AS is_above
    FROM {SIGNED_QUARTER_TOTALS} WINDOW period AS (PARTITION BY time))
SELECT registro_ans, ano, razao_social, count(*)::INT AS n_quarters, count_if(is_above)::INT AS n_above
FROM compared JOIN {MIN_PROVIDER_ATTRIBUTES} USING (registro_ans) GROUP BY ALL HAVING n_above >= 2
"""


def quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's Q1 and Q3 2023 expense totals as separate columns."""
    return growth.compare_quarter_totals(*load_expenses_and_providers(spark, data_dir))


QUARTER_TOTALS_SQL = """
SELECT registro_ans, razao_social, sum(if(trimestre = '1T', valor_despesa, 0))::DOUBLE AS despesa_t1,
       sum(if(trimestre = '3T', valor_despesa, 0))::DOUBLE AS despesa_t3
FROM despesas JOIN operadoras USING (registro_ans) WHERE ano = 2023 GROUP BY ALL
"""


def top_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five providers by percentage expense growth from Q1 to Q3 2023."""
    return growth.top_growth(*load_expenses_and_providers(spark, data_dir))


TOP_GROWTH_SQL = f"""
SELECT (row_number() OVER (ORDER BY despesa_t3 / despesa_t1 DESC, registro_ans, razao_social NULLS FIRST))::INT
           AS place,
       *, 100 * (despesa_t3 / despesa_t1 - 1) AS crescimento_percentual
FROM ({QUARTER_TOTALS_SQL}) WHERE despesa_t1 > 0 QUALIFY place <= 5
"""


def quarterly_provider_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each provider's quarterly totals."""
    return growth.compute_quarterly_provider_stats(load(spark, data_dir, "despesas"))


QUARTERLY_PROVIDER_STATS_SQL = f"""
SELECT registro_ans, count(*)::INT AS n_quarters, sum(q.total)::DOUBLE AS total, avg(q.total) AS mean_per_quarter,
       stddev_samp(q.total) AS stddev_per_quarter
FROM {POSITIVE_QUARTER_TOTALS} q GROUP BY registro_ans
"""


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute QoQ growth, YoY growth and the trailing four-quarter total per provider and quarter."""
    return growth.compute_quarterly_growth(load(spark, data_dir, "despesas"))


QUARTERLY_GROWTH_SQL = f"""
WITH totals AS {SIGNED_QUARTER_TOTALS}
SELECT now.registro_ans, now.ano, now.trimestre, now.total::DOUBLE AS total,
       max((now.total - past.total) / past.total * 100) FILTER (past.time = now.time - 1 AND past.total > 0)
           AS growth_quarter,
       max((now.total - past.total) / past.total * 100) FILTER (past.time = now.time - 4 AND past.total > 0)
           AS growth_year,
       (sum(past.total) FILTER (past.time BETWEEN now.time - 3 AND now.time))::DOUBLE AS trailing_total
FROM totals now JOIN totals past USING (registro_ans) GROUP BY ALL
"""


def expense_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each provider's quarterly expense totals."""
    return growth.fit_expense_trend(load(spark, data_dir, "despesas"))


EXPENSE_TREND_SQL = f"""
SELECT registro_ans, count(*)::INT AS n_quarters, regr_slope(total, age) AS slope,
       regr_intercept(total, age) AS fitted_last,
       CASE WHEN min(total) < max(total) THEN corr(total, age) ** 2 END AS r2
FROM (SELECT *, time - max(time) OVER (PARTITION BY registro_ans) AS age FROM {POSITIVE_QUARTER_TOTALS})
GROUP BY registro_ans HAVING count(*) >= 3
"""
