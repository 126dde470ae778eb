"""Entity resolution for provider rows that may refer to the same company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.analytics.totals import compute_provider_totals
from claimbook.functions.aggregates import total_or_zero
from claimbook.functions.text import normalize_name
from claimbook.model import PROVIDER_KEY
from claimbook.operators.components import connected_components
from claimbook.operators.edit_distance import find_similar_pairs
from claimbook.operators.joins import join_skew_aware
from claimbook.scratch import stage

TAX_ID_DIGITS = 14


def find_similar_names(providers: DataFrame) -> DataFrame:
    """Find all pairs of trimmed, upper-cased names with an edit distance of 1 or 2."""
    names = providers.select(
        normalize_name(F.col("razao_social")).alias("name")
    ).filter(F.col("name") != "")
    return find_similar_pairs(names, "name").toDF("name_a", "name_b", "distance")


def cluster_providers(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Cluster providers linked transitively by name or tax id, and attach each cluster's size and expense total."""
    keyed_providers = providers.filter(F.col(PROVIDER_KEY).isNotNull())
    components = connected_components(
        _build_provider_edges(keyed_providers)
    ).withColumnRenamed("node", PROVIDER_KEY)
    members = stage(
        keyed_providers.select(PROVIDER_KEY)
        .distinct()
        .join(components, PROVIDER_KEY, "left")
        .join(compute_provider_totals(expenses), PROVIDER_KEY, "left")
        .select(
            PROVIDER_KEY,
            F.coalesce("component", PROVIDER_KEY).alias("group_id"),
            "total",
        )
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), total_or_zero("total").alias("group_total")
    )
    return join_skew_aware(members, groups, ["group_id"]).select(
        PROVIDER_KEY, "group_id", "group_size", "group_total"
    )


def _build_provider_edges(providers: DataFrame) -> DataFrame:
    """Link each provider to the minimum key with the same name or tax id, avoiding an edge for every pair."""
    name = normalize_name(F.col("razao_social"))
    digits = F.regexp_replace("cnpj", "[^0-9]", "")
    is_tax_id = (F.length(digits) == TAX_ID_DIGITS) & (digits != "0" * TAX_ID_DIGITS)
    match_keys = F.array(F.when(name != "", name), F.when(is_tax_id, digits))
    provider_match_keys = providers.select(
        PROVIDER_KEY, F.posexplode(match_keys).alias("kind", "trait")
    ).dropna()
    shared_match_keys = (
        provider_match_keys.groupBy("kind", "trait")
        .agg(
            F.min(PROVIDER_KEY).alias("smallest"), F.max(PROVIDER_KEY).alias("largest")
        )
        .filter(F.col("smallest") < F.col("largest"))
    )
    return join_skew_aware(
        provider_match_keys, shared_match_keys.drop("largest"), ["kind", "trait"]
    ).select(PROVIDER_KEY, "smallest")
