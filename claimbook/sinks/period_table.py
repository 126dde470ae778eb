"""A Parquet table partitioned by period that supports overwriting individual partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook import filesystem
from claimbook.functions.periods import has_valid_period
from claimbook.operators.partitions import repartition_by_row_count
from claimbook.sinks.versions import VersionedFolder
from claimbook.sources.tables import read_parquet

PARTITION = "periodo"
INVALID_PERIOD_PARTITION = "outros"


def partition_name(year: int, quarter: str) -> str:
    """Return the partition name for a valid period, e.g. ``2023-3T``."""
    return f"{year}-{quarter}"


def partition_column() -> Column:
    """Return the partition column. Invalid periods share one partition, so malformed values never become folder names."""
    return (
        F.when(has_valid_period(), F.concat_ws("-", "ano", "trimestre"))
        .otherwise(INVALID_PERIOD_PARTITION)
        .alias(PARTITION)
    )


class PeriodTable:
    """A table made of the latest full load and any later partition overwrites. Files are sorted by ``order``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order: Sequence[str] = ()
    ):
        self.spark = spark
        self.schema = schema
        self.order = order
        self._loads = VersionedFolder(spark, path)

    def folders(self) -> dict[str, str]:
        """Map each partition to its current folder, reading only the latest version and its manifest of retained folders."""
        full_load_folder = self._loads.current()
        if full_load_folder is None:
            return {}
        latest_folder = (
            self._replacements(full_load_folder).current() or full_load_folder
        )
        retained_folders = [
            f"{self._loads.path}/{relative_path}"
            for relative_path in filesystem.read_json(
                self.spark, f"{latest_folder}/_kept.json"
            )
        ]
        new_folders = [
            f"{latest_folder}/{name}"
            for name in filesystem.list_names(self.spark, latest_folder)
            if name.startswith(PARTITION)
        ]
        return {
            folder.rpartition("=")[2]: folder
            for folder in (*retained_folders, *new_folders)
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions."""
        folders = [
            folder
            for name, folder in self.folders().items()
            if partitions is None or name in partitions
        ]
        return read_parquet(self.spark, self.schema, folders)

    def replace(self, df: DataFrame, rebalanced: bool = False) -> None:
        """Overwrite the whole table. Skip repartitioning if the caller has already ``rebalanced`` the data."""
        self._publish(df if rebalanced else self._in_ranges(df), self._loads, [])

    def replace_periods(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged."""
        full_load_folder = self._loads.current()
        self._publish(
            self._in_ranges(df),
            self._replacements(full_load_folder) if full_load_folder else self._loads,
            self.folders().values(),
        )

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` by the table's sort order, sized for one task to sort. A row hash splits skewed keys."""
        range_keys = partition_column(), *self.order, F.xxhash64(*df.columns)
        return repartition_by_row_count(df, df.count(), *range_keys, in_ranges=True)

    def _replacements(self, full_load_folder: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{full_load_folder}/_replacements")

    def _publish(
        self, df: DataFrame, target: VersionedFolder, retained_folders: Collection[str]
    ) -> None:
        sorted_df = df.select("*", partition_column()).sortWithinPartitions(
            PARTITION, *self.order
        )
        with target.publishing() as folder:
            sorted_df.write.partitionBy(PARTITION).parquet(folder)
            relative_paths = [
                path.removeprefix(f"{self._loads.path}/") for path in retained_folders
            ]
            filesystem.write_json(self.spark, f"{folder}/_kept.json", relative_paths)
