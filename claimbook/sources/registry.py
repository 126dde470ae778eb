"""Read the published provider registry: one or more copies of a Latin-1 CSV delimited by ``;`` or ``,``."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimbook import filesystem
from claimbook.functions.numbers import parse_integer
from claimbook.functions.roles import RegistryRoles
from claimbook.model import (
    PROVIDER_KEY,
    UNKNOWN_CATEGORY,
    UNKNOWN_STATE,
    UNKNOWN_TAX_ID,
)
from claimbook.sources.delimited import (
    CONTENT_COLUMNS,
    LATIN_1,
    get_field,
    open_files,
    parse_data_records,
    with_optional_roles,
    with_roles,
)
from claimbook.sources.files import scan_files

log = logging.getLogger(__name__)

LOCAL, DOWNLOAD = "local", "download"


def open_registry(files: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Decode the registry files, skipping empty ones."""
    return open_files(files, encoding, comma_fallback=True).filter(
        F.col("header").isNotNull()
    )


def copy_preference() -> Column:
    """Return a sort key that orders a volume's local copy before its downloaded copy."""
    return F.col("copy_kind") != LOCAL


def open_preferred_copies(registry_files: DataFrame) -> DataFrame:
    """Decode each volume's local copy, falling back to its download if the local copy is missing or empty."""
    preference_window = Window.partitionBy("volume_id").orderBy(copy_preference())
    ranked_df = open_registry(registry_files).withColumn(
        "choice", F.row_number().over(preference_window)
    )
    return ranked_df.filter(F.col("choice") == 1).drop("choice")


def open_first_available(
    spark: SparkSession, locations: Sequence[str]
) -> DataFrame | None:
    """Return the decoded registry from the first location (file or directory) that has one, or None."""
    for location in locations:
        if filesystem.exists(spark, location):
            registry = open_registry(scan_files(spark, location, "csv"))
            if not registry.isEmpty():
                return registry
        log.warning("there is no registry at %s", location)
    return None


def filter_usable_files(
    registry: DataFrame, roles: RegistryRoles = RegistryRoles()
) -> DataFrame:
    """Keep the decoded files that have the required provider key and name columns."""
    return with_roles(registry, key_at=roles.key, name_at=roles.name)


def conform_providers(
    registry: DataFrame, roles: RegistryRoles = RegistryRoles()
) -> DataFrame:
    """Conform registry records to the provider schema, with the file metadata columns first.

    Defaults apply only to columns missing from a file, not to empty fields. Tax IDs remain strings.
    """
    resolved_df = with_optional_roles(
        filter_usable_files(registry, roles),
        state_at=roles.state,
        tax_id_at=roles.tax_id,
        category_at=roles.category,
    )
    return parse_data_records(resolved_df).select(
        *(name for name in registry.columns if name not in CONTENT_COLUMNS),
        parse_integer(get_field("key_at")).alias(PROVIDER_KEY),
        get_field("tax_id_at", absent=UNKNOWN_TAX_ID).alias("cnpj"),
        get_field("name_at").alias("razao_social"),
        get_field("state_at", absent=UNKNOWN_STATE).alias("uf"),
        get_field("category_at", absent=UNKNOWN_CATEGORY).alias("modalidade"),
    )
