"""An append-only Parquet table whose amortized write cost scales with the appended data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook import filesystem
from claimbook.operators.columns import union_by_name
from claimbook.sinks.versions import VersionedFolder
from claimbook.sources.tables import empty_table

# Limits the number of folders a reader has to open.
MAX_LAYERS = 8


class LayeredTable:
    """A table of versioned appends, each published as a separate folder, or *layer*.

    At ``MAX_LAYERS``, an append also compacts the newest layers into its own, stopping at the first that is much larger
    than all newer ones combined. A large layer is thus rewritten only after a comparable volume has been appended.
    ``combine`` may reduce the rows during compaction; it must keep the maximum ``added_in`` of the rows it merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self._schema = f"{schema}, added_in bigint"
        self._partition_by = partition_by
        self._combine = combine

    def next_number(self) -> int:
        """Return the next version number, which equals the number of appends so far."""
        return max(self.folder.versions(1), default=-1) + 1

    def layers(self, before: int | None = None) -> list[DataFrame]:
        """Return the current layers, or those prior to version ``before``, oldest first.

        An empty table has a single empty layer.
        """
        return [self._read(folder) for folder in self._folders(before)] or [
            empty_table(self.spark, self._schema)
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot prior to version ``before``."""
        return union_by_name(self.layers(before)).drop("added_in")

    def added_by(self, version: int) -> DataFrame:
        """Return the rows appended in ``version``."""
        return (
            self._read(self._folder_of(version))
            .filter(F.col("added_in") == version)
            .drop("added_in")
        )

    def append(self, df: DataFrame) -> None:
        """Atomically append ``df`` as the next version."""
        version = self.next_number()
        retained_folders = self._folders()
        layers_to_compact = []
        df = df.withColumn("added_in", F.lit(version).cast("bigint"))
        if len(retained_folders) >= MAX_LAYERS:
            sizes = [filesystem.size(self.spark, folder) for folder in retained_folders]
            while retained_folders and (
                len(layers_to_compact) < 2
                or sizes[len(retained_folders) - 1]
                <= 2 * sum(sizes[len(retained_folders) :])
            ):
                layers_to_compact.append(self._read(retained_folders.pop()))
            df = self._combine(union_by_name([df, *layers_to_compact])).hint(
                "rebalance", *self._partition_by
            )
        with self.folder.publishing(version) as folder:
            df.write.partitionBy(*self._partition_by).parquet(folder)
            filesystem.write_json(
                self.spark,
                f"{folder}/_beneath.json",
                [path.rpartition("/")[2] for path in retained_folders],
            )

    def _folder_of(self, version: int) -> str | None:
        return self.folder.versions(self.next_number() - version).get(version)

    def _folders(self, before: int | None = None) -> list[str]:
        latest_folder = (
            self.folder.current() if before is None else self._folder_of(before - 1)
        )
        if latest_folder is None:
            return []
        older_layer_names = filesystem.read_json(
            self.spark, f"{latest_folder}/_beneath.json"
        )
        return [
            *(f"{self.folder.path}/{name}" for name in older_layer_names),
            latest_folder,
        ]

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(folder)
