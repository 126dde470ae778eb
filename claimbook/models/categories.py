"""Predict a provider's category from its name, state and seasonal spending pattern."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.analytics.providers import get_min_attributes
from claimbook.analytics.totals import (
    filter_positive_lines,
    compute_provider_quarter_totals,
)
from claimbook.model import PROVIDER_KEY, UNKNOWN_CATEGORY
from claimbook.operators.joins import join_skew_aware
from claimbook.scratch import stage

# Every fifth provider key is held out of training to measure accuracy.
TEST_SPLIT_MODULUS = 5
# Additive smoothing applied to every (feature, category) count.
SMOOTHING = 0.5
# A calendar quarter is high or low if its mean log total differs from the provider's mean by at least this much.
SEASONALITY_THRESHOLD = 0.08


def predict_categories(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Return every provider with its known category, its ``subset`` and the category ``predicted`` by naive Bayes.

    Only labels in the ``train`` subset are used for fitting; ``test`` is held out and ``unknown`` is unlabeled. The
    model is a table of co-occurring features and categories, so neither has a cardinality limit. Each provider gets
    the most likely category that shares a feature with it, falling back to the most frequent category.
    """
    provider_features = stage(_build_provider_features(expenses, providers))
    training = provider_features.filter(F.col("subset") == "train")
    category_stats = training.groupBy("modalidade").agg(
        F.count("*").alias("size"), F.sum(F.size("traits")).alias("n_all")
    )
    most_frequent = category_stats.orderBy(F.desc("size"), "modalidade").first()

    features = provider_features.select(
        PROVIDER_KEY, F.explode("traits").alias("trait")
    )
    score_terms = (
        join_skew_aware(
            features, _train_naive_bayes(training, category_stats), ["trait"]
        )
        .groupBy(PROVIDER_KEY, "modalidade", "log_prior", "log_unseen")
        .agg(F.sum("lift").alias("lift"), F.sum("is_first").alias("n_firsts"))
    )
    n_known_features = F.sum("n_firsts").over(Window.partitionBy(PROVIDER_KEY))
    scored = score_terms.withColumn(
        "score",
        F.col("log_prior") + n_known_features * F.col("log_unseen") + F.col("lift"),
    )
    predictions = scored.groupBy(PROVIDER_KEY).agg(
        F.min_by("modalidade", F.struct(-F.col("score"), "modalidade")).alias(
            "predicted"
        )
    )
    predicted = F.coalesce(
        "predicted", F.lit(most_frequent and most_frequent.modalidade)
    )
    return provider_features.join(predictions, PROVIDER_KEY, "left").select(
        PROVIDER_KEY, "modalidade", "subset", predicted.alias("predicted")
    )


def _train_naive_bayes(training: DataFrame, category_stats: DataFrame) -> DataFrame:
    """Return each observed (feature, category) pair with its ``lift`` in log-probability over an unseen feature.

    Lifts are decimals so that their sums are order-independent. ``is_first`` is 1 in exactly one row per feature.
    """
    labeled_features = training.select("modalidade", F.explode("traits").alias("trait"))
    counts = stage(labeled_features.groupBy("trait", "modalidade").count())
    vocabulary = counts.groupBy("trait").agg(
        F.min("modalidade").alias("first_category")
    )
    return join_skew_aware(
        join_skew_aware(counts, vocabulary, ["trait"]), category_stats, ["modalidade"]
    ).select(
        "trait",
        "modalidade",
        F.log("size").alias("log_prior"),
        F.log(SMOOTHING / (F.col("n_all") + SMOOTHING * vocabulary.count())).alias(
            "log_unseen"
        ),
        F.log1p(F.col("count") / SMOOTHING).cast("decimal(8,6)").alias("lift"),
        (F.col("modalidade") == F.col("first_category")).cast("int").alias("is_first"),
    )


def _build_provider_features(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Return one row per provider with its category, subset and feature array (``traits``)."""
    cleaned_providers = providers.withColumn(
        "modalidade", F.nullif("modalidade", F.lit(UNKNOWN_CATEGORY))
    )
    is_held_out = F.col(PROVIDER_KEY) % TEST_SPLIT_MODULUS == 0
    subset = (
        F.when(F.col("modalidade").isNull(), "unknown")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    name_tokens = F.regexp_extract_all(
        F.upper(F.coalesce("razao_social", F.lit(""))), F.lit(r"\p{L}{2,}"), 0
    )
    features = F.concat(
        name_tokens,
        F.array(_format_feature("state", F.upper("uf"))),
        F.coalesce("spending", F.array()),
    )
    return (
        get_min_attributes(cleaned_providers, "razao_social", "uf", "modalidade")
        .join(_build_spending_features(expenses), PROVIDER_KEY, "left")
        .select(
            PROVIDER_KEY,
            "modalidade",
            subset.alias("subset"),
            F.array_distinct(F.array_compact(features)).alias("traits"),
        )
    )


def _build_spending_features(expenses: DataFrame) -> DataFrame:
    """Classify each calendar quarter's spending as high, low or flat relative to the provider's mean."""
    log_total = F.log("total")
    features = []
    for quarter_index in range(4):
        seasonal_effect = F.avg(
            F.when(F.col("quarter") % 4 == quarter_index, log_total)
        ) - F.avg(log_total)
        features.append(
            _format_feature(
                f"quarter{quarter_index + 1}",
                F.signum((seasonal_effect / SEASONALITY_THRESHOLD).cast("int")),
            )
        )
    return (
        compute_provider_quarter_totals(filter_positive_lines(expenses))
        .groupBy(PROVIDER_KEY)
        .agg(F.array(*features).alias("spending"))
    )


def _format_feature(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), value.cast("string"))
