"""Provider registry change tracking: upserts, version history, snapshot diffs and placeholder providers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.analytics.providers import (
    UNKNOWN_DEFAULTS,
    deduplicate_providers,
    get_min_attributes,
)
from claimbook.analytics.totals import compute_provider_quarter_totals
from claimbook.functions.aggregates import total_of
from claimbook.functions.periods import period_columns, quarter_index_at
from claimbook.model import PROVIDER_KEY, PROVIDER_ATTRIBUTES, UNKNOWN_STATE
from claimbook.operators.columns import not_null, union_by_name
from claimbook.operators.joins import join_skew_aware
from claimbook.operators.ordering import SLICE, with_range_slices
from claimbook.sources.registry import (
    DOWNLOAD,
    LOCAL,
    conform_providers,
    open_registry,
    filter_usable_files,
)

UPDATE_FIELDS = ("update_id", *PROVIDER_ATTRIBUTES, "ativa", "vigente_em")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each provider's latest update by effective time, breaking ties by highest ID. Supports streaming."""
    latest_updates = (
        updates.filter(not_null(PROVIDER_KEY))
        .groupBy(PROVIDER_KEY)
        .agg(_latest_update_struct(*UPDATE_FIELDS).alias("winner"))
    )
    return latest_updates.select(PROVIDER_KEY, "winner.*")


def merge_updates(providers: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into the provider table and drop deactivated providers.

    The result has one row per key, with ``change_kind`` and the applied ``update_id``.
    """
    existing = deduplicate_providers(providers).select(
        PROVIDER_KEY, F.struct(*PROVIDER_ATTRIBUTES).alias("stored")
    )
    has_no_update = F.col("update_id").isNull()
    change_kind = (
        F.when(has_no_update, "kept")
        .when(F.col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        existing.join(get_latest_updates(updates), PROVIDER_KEY, "full")
        .filter(has_no_update | F.col("ativa"))
        .withColumn(
            "record",
            F.when(has_no_update, F.col("stored")).otherwise(
                F.struct(*PROVIDER_ATTRIBUTES)
            ),
        )
        .select(PROVIDER_KEY, "record.*", change_kind.alias("change_kind"), "update_id")
    )


def build_placeholder_providers(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Build a placeholder row for each provider key in ``expenses`` that is missing from ``providers``."""
    unmatched_keys = (
        expenses.filter(not_null(PROVIDER_KEY))
        .select(PROVIDER_KEY)
        .distinct()
        .join(providers.select(PROVIDER_KEY).distinct(), PROVIDER_KEY, "left_anti")
    )
    return unmatched_keys.withColumns(
        {name: F.lit(UNKNOWN_DEFAULTS[name]) for name in PROVIDER_ATTRIBUTES}
    )


def mark_placeholders(
    providers: DataFrame, registered_providers: DataFrame
) -> DataFrame:
    """Add an ``is_placeholder`` flag, true for non-null keys that are missing from ``registered_providers``."""
    registered_keys = registered_providers.select(
        PROVIDER_KEY, F.lit(False).alias("is_placeholder")
    ).distinct()
    joined = join_skew_aware(providers, registered_keys, [PROVIDER_KEY], "left")
    return joined.withColumn(
        "is_placeholder", F.coalesce("is_placeholder", not_null(PROVIDER_KEY))
    )


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each provider's record.

    A version is valid from its first update until the next update that changes the record. A provider
    with very many updates spans several range slices, so changes are detected within each slice and
    then reconciled across slice boundaries using one summary row per slice.
    """
    tracked_columns = (*PROVIDER_ATTRIBUTES, "ativa")
    deduplicated = (
        updates.filter(not_null(PROVIDER_KEY))
        .groupBy(PROVIDER_KEY, "vigente_em")
        .agg(_latest_update_struct(*tracked_columns).alias("record"))
    )
    slice_window = Window.partitionBy(PROVIDER_KEY, SLICE).orderBy("vigente_em")
    version_starts = (
        with_range_slices(deduplicated, [PROVIDER_KEY, "vigente_em"])
        .withColumn(
            "is_repeat", F.col("record").eqNullSafe(F.lag("record").over(slice_window))
        )
        .filter(~F.col("is_repeat"))
        .withColumns(
            {
                "start_no": F.row_number().over(slice_window),
                "next_start": F.lead("vigente_em").over(slice_window),
            }
        )
    )
    return (
        version_starts.join(
            _resolve_slice_boundaries(version_starts), [PROVIDER_KEY, SLICE]
        )
        .filter(F.col("start_no") > F.col("n_continued"))
        .select(
            PROVIDER_KEY,
            (F.col("n_before") + F.col("start_no") - F.col("n_continued"))
            .cast("int")
            .alias("version_no"),
            "record.*",
            F.col("vigente_em").alias("valid_from"),
            F.coalesce("next_start", "start_after_slice").alias("valid_to"),
        )
    )


def compute_state_totals_as_of(
    expenses: DataFrame, providers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute quarterly totals by each provider's registered state as of the end of the quarter.

    Totals and state updates are each aggregated to one row per provider and quarter, then unioned into
    a timeline where the state is forward-filled. The provider table supplies the initial state.
    """
    initial_states = get_min_attributes(providers, "uf").select(
        PROVIDER_KEY, F.struct("uf").alias("state")
    )
    state_updates = (
        updates.filter(not_null(PROVIDER_KEY))
        .groupBy(PROVIDER_KEY, quarter_index_at(F.col("vigente_em")).alias("quarter"))
        .agg(_latest_update_struct("uf").alias("state"))
    )
    timeline = union_by_name(
        [
            compute_provider_quarter_totals(expenses, keep_null_key=True),
            state_updates,
            initial_states,
        ]
    )
    provider_window = Window.partitionBy(PROVIDER_KEY).orderBy(
        F.asc_nulls_first("quarter"), F.col("state").isNull()
    )
    last_known_state = F.last("state", ignorenulls=True).over(
        provider_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    state_totals = (
        timeline.withColumn(
            "uf", F.coalesce(last_known_state["uf"], F.lit(UNKNOWN_STATE))
        )
        .filter(not_null("n_lines"))
        .groupBy("uf", "quarter")
        .agg(F.sum("n_lines").alias("n_lines"), total_of("total").alias("total"))
    )
    return state_totals.select(
        "uf", *period_columns(F.col("quarter")), "n_lines", "total"
    )


def diff_registry_copies(registry_files: DataFrame) -> DataFrame:
    """Compare each volume's downloaded registry with its local copy.

    Return the providers that were ``added``, ``removed`` or ``changed`` in name or state.
    """
    usable_files = filter_usable_files(open_registry(registry_files))
    files_with_counts = usable_files.withColumn(
        "n_copies", F.count("*").over(Window.partitionBy("volume_id"))
    )
    record_presence = (
        conform_providers(files_with_counts.filter(F.col("n_copies") == 2))
        .filter(not_null(PROVIDER_KEY))
        .groupBy("volume_id", PROVIDER_KEY, "razao_social", "uf")
        .agg(
            *(
                F.bool_or(F.col("copy_kind") == kind).alias(kind)
                for kind in (LOCAL, DOWNLOAD)
            )
        )
    )
    key_presence = record_presence.groupBy("volume_id", PROVIDER_KEY).agg(
        F.bool_or(LOCAL).alias("in_local"),
        F.bool_or(DOWNLOAD).alias("in_download"),
        F.bool_or(F.col(LOCAL) != F.col(DOWNLOAD)).alias("differs"),
    )
    change_kind = (
        F.when(~F.col("in_local"), "added")
        .when(~F.col("in_download"), "removed")
        .otherwise("changed")
    )
    return key_presence.filter("differs").select(
        "volume_id", PROVIDER_KEY, change_kind.alias("change_kind")
    )


def _latest_update_struct(*fields: str) -> Column:
    return F.max_by(F.struct(*fields), F.struct("vigente_em", "update_id"))


def _resolve_slice_boundaries(version_starts: DataFrame) -> DataFrame:
    """Compute the boundary metadata for each provider and slice.

    ``n_continued`` is 1 if the slice's first row continues the previous slice's version, ``n_before``
    counts the versions in earlier slices, and ``start_after_slice`` is the first version start in later ones.
    """
    slice_summaries = version_starts.groupBy(PROVIDER_KEY, SLICE).agg(
        F.count("*").alias("n_starts"),
        F.min_by(F.struct("record", "vigente_em", "next_start"), "start_no").alias(
            "first"
        ),
        F.max_by("record", "start_no").alias("last_record"),
    )
    asc_window = Window.partitionBy(PROVIDER_KEY).orderBy(SLICE)
    desc_window = Window.partitionBy(PROVIDER_KEY).orderBy(F.desc(SLICE))
    is_continuation = F.col("first.record").eqNullSafe(
        F.lag("last_record").over(asc_window)
    )
    n_versions = F.col("n_starts") - F.col("n_continued")
    first_version_start = F.when(
        F.col("n_continued") == 0, F.col("first.vigente_em")
    ).otherwise(F.col("first.next_start"))
    return slice_summaries.withColumn(
        "n_continued", is_continuation.cast("int")
    ).select(
        PROVIDER_KEY,
        SLICE,
        "n_continued",
        (F.sum(n_versions).over(asc_window) - n_versions).alias("n_before"),
        F.min(first_version_start)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("start_after_slice"),
    )
