"""Provider and state rankings by expenses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.analytics import rankings
from claimbook.plans.documents import publish_dashboard
from claimbook.queries.sql_terms import POSITIVE_QUARTER_TOTALS, MIN_PROVIDER_ATTRIBUTES
from claimbook.queries.summaries import OVERALL_TOTALS_SQL
from claimbook.scratch import new_scratch_path
from claimbook.sources.tables import load, load_expenses_and_providers


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by expenses, with their total and mean line amount."""
    return rankings.state_distribution(*load_expenses_and_providers(spark, data_dir))


STATE_DISTRIBUTION_SQL = """
SELECT (row_number() OVER (ORDER BY sum(valor_despesa) DESC NULLS LAST, uf NULLS FIRST))::INT AS place, uf,
       sum(valor_despesa)::DOUBLE AS total_despesas, total_despesas / count(valor_despesa) AS media_por_operadora
FROM despesas JOIN operadoras USING (registro_ans) GROUP BY uf QUALIFY place <= 5
"""


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states and their expense totals for the dashboard chart."""
    return rankings.get_top_states(*load_expenses_and_providers(spark, data_dir))


TOP_STATES_SQL = (
    f"SELECT place, uf, total_despesas AS total FROM ({STATE_DISTRIBUTION_SQL})"
)


def dashboard_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the dashboard's JSON document, and return it as one row per top state (place 0 if there are none)."""
    document = publish_dashboard(
        *load_expenses_and_providers(spark, data_dir),
        output or new_scratch_path(spark, "dashboard"),
    )
    return document.select(
        "*", F.posexplode_outer("top_estados").alias("index", "state")
    ).select(
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("place"),
        "state.*",
        "total_geral",
        "media_despesa",
        F.get("top_estados", 0)["uf"].alias("top_estado"),
    )


DASHBOARD_STATISTICS_SQL = f"""
WITH states AS ({TOP_STATES_SQL})
SELECT coalesce(place, 0) AS place, uf, total, total_geral, media_despesa,
       (SELECT uf FROM states WHERE place = 1) AS top_estado
FROM ({OVERALL_TOTALS_SQL}) LEFT JOIN states ON true
"""


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five provider names by total expenses."""
    return rankings.top_providers(*load_expenses_and_providers(spark, data_dir))


TOP_PROVIDERS_SQL = """
SELECT (row_number() OVER (ORDER BY sum(valor_despesa) DESC NULLS LAST, razao_social NULLS FIRST))::INT AS place,
       razao_social, min(uf) AS uf, sum(valor_despesa)::DOUBLE AS total
FROM despesas JOIN operadoras USING (registro_ans) GROUP BY razao_social QUALIFY place <= 5
"""


def provider_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all providers by expenses, with their cumulative share for Pareto analysis."""
    return rankings.rank_providers(load(spark, data_dir, "despesas"))


PROVIDER_RANKING_SQL = """
WITH totals AS (
    SELECT registro_ans, sum(valor_despesa) AS amount FROM despesas
    WHERE registro_ans IS NOT NULL AND valor_despesa > 0 GROUP BY registro_ans)
SELECT registro_ans, row_number() OVER ranking AS place, amount::DOUBLE AS total,
       amount / sum(amount) OVER () AS share, sum(amount) OVER ranking / sum(amount) OVER () AS cumulative_share
FROM totals WINDOW ranking AS (ORDER BY amount DESC, registro_ans)
"""


def state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five providers per state and year, with their share of that group's expenses."""
    return rankings.get_top_providers_by_state(
        *load_expenses_and_providers(spark, data_dir)
    )


STATE_LEADERS_SQL = f"""
WITH totals AS (
    SELECT coalesce(uf, 'ND') AS uf, ano, registro_ans,
           coalesce(razao_social, 'OPERADORA DESCONHECIDA') AS razao_social, sum(valor_despesa) AS amount
    FROM despesas LEFT JOIN {MIN_PROVIDER_ATTRIBUTES} USING (registro_ans)
    WHERE registro_ans IS NOT NULL AND ano IS NOT NULL AND valor_despesa > 0 GROUP BY ALL)
SELECT uf, ano, (row_number() OVER (PARTITION BY uf, ano ORDER BY amount DESC, registro_ans))::INT AS place,
       registro_ans, razao_social, amount::DOUBLE AS total, amount / sum(amount) OVER (PARTITION BY uf, ano) AS share
FROM totals QUALIFY place <= 5
"""


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl-Hirschman index (HHI) and top-five provider share of expenses per state and quarter."""
    return rankings.compute_market_concentration(
        *load_expenses_and_providers(spark, data_dir)
    )


MARKET_CONCENTRATION_SQL = f"""
WITH located AS (
    SELECT coalesce(uf, 'ND') AS uf, ano, trimestre, total
    FROM {POSITIVE_QUARTER_TOTALS} LEFT JOIN {MIN_PROVIDER_ATTRIBUTES} USING (registro_ans)),
shares AS (
    SELECT *, total / sum(total) OVER market AS share, row_number() OVER (market ORDER BY total DESC) AS place
    FROM located WINDOW market AS (PARTITION BY uf, ano, trimestre))
SELECT uf, ano, trimestre, count(*) AS n_providers, sum(total)::DOUBLE AS total, sum(share * share) AS hhi,
       sum(share) FILTER (place <= 5) AS top5_share
FROM shares GROUP BY ALL
"""
