"""Pre-ingestion checks and selection of delivered files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.roles import ClaimRoles, RegistryRoles, Role, StatementRoles
from claimbook.functions.text import base_name, is_csv_name
from claimbook.model import DEFAULT_YEAR
from claimbook.operators.columns import not_null
from claimbook.sources.archives import is_sound
from claimbook.sources.delimited import (
    LATIN_1,
    parse_all_records,
    open_files,
    with_optional_roles,
)
from claimbook.sources.registry import copy_preference
from claimbook.sources.statements import REPEATED_HEADER, open_statements, usable

# File name templates for a quarter's archive, in order of preference.
ARCHIVE_NAMES = (
    "{quarter}{year}.zip",
    "{quarter} {year}.zip",
    "Demonstracoes_Contabeis_{quarter}{year}.zip",
)


@dataclass(frozen=True)
class WantedQuarters:
    """The quarters to load from each delivery folder named after the target year."""

    year: int = DEFAULT_YEAR
    quarters: tuple[str, ...] = ("1T", "2T", "3T")

    def names(self) -> dict[str, list[str]]:
        """Return the candidate archive names for each quarter."""
        return {
            quarter: [
                template.format(quarter=quarter, year=self.year)
                for template in ARCHIVE_NAMES
            ]
            for quarter in self.quarters
        }

    def is_in_delivery(self) -> Column:
        """Check whether the parent folder of ``file_path`` is named after the target year."""
        return base_name(_folder()) == str(self.year)

    def is_candidate(self) -> Column:
        """Check whether ``file_path`` is in a delivery folder and has a candidate archive name."""
        names = [name for candidates in self.names().values() for name in candidates]
        return self.is_in_delivery() & base_name(F.col("file_path")).isin(names)


def select_archives(
    archives: DataFrame, target_quarters: WantedQuarters = WantedQuarters()
) -> DataFrame:
    """Select the highest-priority valid archive for each delivery folder and target quarter.

    Only archives with a candidate name are decompressed.
    """
    return select_archives_from_valid_paths(
        archives,
        archives.filter(target_quarters.is_candidate()).filter(
            is_sound(F.col("file_bytes"))
        ),
        target_quarters,
    )


def select_archives_from_valid_paths(
    archives: DataFrame, valid_paths: DataFrame, target_quarters: WantedQuarters
) -> DataFrame:
    """Like :func:`select_archives`, but use each valid candidate's ``file_path`` without reading file contents."""
    file_name = base_name(F.col("file_path"))
    names_by_quarter = target_quarters.names()
    delivered = archives.filter(target_quarters.is_in_delivery()).select(
        "file_path", F.lit(False).alias("is_sound")
    )
    folders = (
        delivered.union(valid_paths.select("file_path", F.lit(True)))
        .groupBy(_folder().alias("folder"))
        .agg(
            F.collect_set(F.when(target_quarters.is_candidate(), file_name)).alias(
                "delivered"
            ),
            F.collect_set(F.when(F.col("is_sound"), file_name)).alias("sound"),
        )
    )
    candidates = F.map_from_arrays(
        F.lit(list(names_by_quarter)), F.lit(list(names_by_quarter.values()))
    )
    quarter_matches = folders.select(
        "*", F.explode(candidates).alias("trimestre", "candidates")
    ).select(
        "folder",
        "trimestre",
        F.array_intersect("candidates", "delivered").alias("delivered"),
        F.get(F.array_intersect("candidates", "sound"), 0).alias("chosen"),
    )
    selected_name = F.col("chosen")
    n_delivered = F.size("delivered")
    return quarter_matches.select(
        "folder",
        "trimestre",
        F.when(selected_name.isNotNull(), "found")
        .when(n_delivered > 0, "damaged")
        .otherwise("missing")
        .alias("outcome"),
        F.concat("folder", F.lit("/"), selected_name).alias("file_path"),
        F.coalesce(F.array_position("delivered", selected_name) - 1, n_delivered)
        .cast("int")
        .alias("n_damaged"),
    )


def audit_statement_files(files: DataFrame) -> DataFrame:
    """Report each landed file's read status and its counts of well-formed, too-short and too-long records."""
    is_csv = is_csv_name(F.col("file_path"))
    opened_files = open_files(
        files.select(
            "file_path", F.when(is_csv, F.col("file_bytes")).alias("file_bytes")
        ),
        LATIN_1,
    )
    n_columns = F.col("n_columns")
    field_count_diff = F.when(~F.col("is_header"), F.size("fields") - n_columns)
    count_conditions = {
        "n_whole": field_count_diff == 0,
        "n_short": field_count_diff < 0,
        "n_long": field_count_diff > 0,
    }
    record_counts = (
        parse_all_records(opened_files)
        .groupBy("file_path", "n_columns")
        .agg(
            *(
                F.when(n_columns.isNotNull(), F.count_if(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    outcome = (
        F.when(~is_csv, "ignored").when(n_columns.isNull(), "empty").otherwise("read")
    )
    return record_counts.select(
        "file_path",
        base_name(F.col("file_path")).alias("arquivo_origem"),
        outcome.alias("outcome"),
        n_columns,
        *count_conditions
    )


def find_malformed_records(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Return the raw statement records that are ``dropped`` (too many fields) or ``padded`` (too few) on read."""
    records = parse_all_records(usable(open_statements(archives, files))).withColumn(
        "n_fields", F.size("fields")
    )
    field_count_diff = F.col("n_fields") - F.col("n_columns")
    treatment = F.when(field_count_diff > 0, "dropped").otherwise("padded")
    return records.filter(field_count_diff != 0).select(
        "file_path",
        "member_path",
        treatment.alias("treatment"),
        "n_columns",
        "n_fields",
        "record",
    )


def select_registry_files(
    registry_files: DataFrame, roles: RegistryRoles = RegistryRoles()
) -> DataFrame:
    """Return the selected file and separator for each registry volume, or the reason it yields no providers."""
    opened_files = with_optional_roles(
        open_files(registry_files, LATIN_1, comma_fallback=True),
        key_at=roles.key,
        name_at=roles.name,
    )
    outcome = F.when(not_null("key_at", "name_at"), "usable").otherwise(
        "lacks_key_or_name"
    )
    file_info = F.struct(
        outcome.alias("outcome"), "copy_kind", "file_path", "separator"
    )
    preferred_file = F.min_by(file_info, F.when(not_null("header"), copy_preference()))
    volumes = opened_files.groupBy("volume_id").agg(preferred_file.alias("chosen"))
    return volumes.select("volume_id", "chosen.*").fillna({"outcome": "empty"})


def describe_column_roles(
    files: DataFrame, roles: StatementRoles = StatementRoles()
) -> DataFrame:
    """Report each statement file's header layout and the column each role resolves to."""

    def resolve_column(role: Role) -> Column:
        return F.try_element_at("header", role.position(F.col("header")))

    return (
        open_statements(files=files)
        .filter(F.col("header").isNotNull())
        .select(
            "file_path",
            F.array_join("header", ";").alias("layout"),
            F.col("defect").eqNullSafe(REPEATED_HEADER).alias("has_collision"),
            resolve_column(roles.description).alias("description_column"),
            resolve_column(roles.amount).alias("amount_column"),
            resolve_column(roles.key).alias("key_column"),
            resolve_column(ClaimRoles().summary_key).alias("summary_key_column"),
            resolve_column(roles.year).alias("year_column"),
            resolve_column(roles.quarter).alias("quarter_column"),
        )
    )


def _folder() -> Column:
    return F.regexp_extract("file_path", "(?s)^(.*)/", 1)
