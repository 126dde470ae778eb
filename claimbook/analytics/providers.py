"""Join and deduplication helpers for the provider table, whose primary key is not enforced."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.model import (
    PROVIDER_KEY,
    PROVIDER_ATTRIBUTES,
    UNKNOWN_CATEGORY,
    UNKNOWN_NAME,
    UNKNOWN_STATE,
    UNKNOWN_TAX_ID,
)
from claimbook.operators.joins import (
    fits_broadcast,
    join_null_safe,
    join_salted,
    join_skew_aware,
)

UNKNOWN_DEFAULTS = {
    "cnpj": UNKNOWN_TAX_ID,
    "razao_social": UNKNOWN_NAME,
    "uf": UNKNOWN_STATE,
    "modalidade": UNKNOWN_CATEGORY,
}


def join_providers(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Inner join each expense line to every provider row with its key, dropping null or unmatched keys."""
    return join_skew_aware(expenses, providers, [PROVIDER_KEY])


def join_distinct_attributes(
    metrics: DataFrame,
    providers: DataFrame,
    columns: Sequence[str],
    as_summary: bool = False,
) -> DataFrame:
    """Join per-provider metrics to each provider's distinct values of ``columns``.

    ``copies`` is the number of provider rows with those values, which is the fan-out of a line-level
    join. Null and unmatched keys are dropped unless ``as_summary`` is set, in which case the join is
    null-safe and unmatched metrics are kept with null attributes and ``copies`` set to 1.
    """
    attribute_counts = providers.groupBy(PROVIDER_KEY, *columns).agg(
        F.count("*").alias("copies")
    )
    can_broadcast = fits_broadcast(attribute_counts)
    if not as_summary:
        return (
            metrics.join(F.broadcast(attribute_counts), PROVIDER_KEY)
            if can_broadcast
            else join_salted(attribute_counts, metrics, [PROVIDER_KEY])
        )
    if can_broadcast:
        joined = join_null_safe(
            metrics, F.broadcast(attribute_counts), [PROVIDER_KEY], "left"
        )
    else:
        joined = join_salted(
            attribute_counts, metrics, [PROVIDER_KEY], "right", null_safe=True
        )
    return joined.fillna({"copies": 1})


def get_min_attributes(providers: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null key, with the minimum non-null value of each column."""
    return (
        providers.filter(F.col(PROVIDER_KEY).isNotNull())
        .groupBy(PROVIDER_KEY)
        .agg(*(F.min(name).alias(name) for name in columns))
    )


def with_attributes(
    metrics: DataFrame, providers: DataFrame, *columns: str
) -> DataFrame:
    """Enrich per-provider metrics with :func:`get_min_attributes` or defaults, without dropping or duplicating rows."""
    enriched = metrics.join(
        get_min_attributes(providers, *columns), PROVIDER_KEY, "left"
    )
    return fill_unknown(enriched, *columns)


def fill_unknown(df: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls in the given provider attribute columns from ``UNKNOWN_DEFAULTS``."""
    return df.fillna({name: UNKNOWN_DEFAULTS[name] for name in columns})


def deduplicate_providers(providers: DataFrame) -> DataFrame:
    """Keep the first row per non-null key, ordered by name, tax id, state and category with nulls last."""
    sort_keys = []
    for name in ("razao_social", "cnpj", "uf", "modalidade"):
        sort_keys += [F.col(name).isNull(), F.col(name)]
    first_records = (
        providers.filter(F.col(PROVIDER_KEY).isNotNull())
        .groupBy(PROVIDER_KEY)
        .agg(F.min(F.struct(*sort_keys)).alias("record"))
    )
    return first_records.select(
        PROVIDER_KEY, *(f"record.{name}" for name in PROVIDER_ATTRIBUTES)
    )
