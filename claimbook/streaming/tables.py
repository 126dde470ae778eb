"""Parquet tables that commit each micro-batch exactly once.

After a restart, Spark may replay the last micro-batch to ``foreachBatch``. These tables publish one
version per batch ID, so they can detect an already published batch and keep writes idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.errors import ClaimbookError
from claimbook.operators.joins import filter_possible_matches
from claimbook.sinks.layers import LayeredTable
from claimbook.sinks.versions import VersionedFolder
from claimbook.sources.tables import read_parquet

BATCHES_PER_COMPACTION = 20


class BatchTable(ABC):
    """A table with one version per micro-batch. Subclasses define how the versions are combined."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._folder = VersionedFolder(spark, path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to the in-progress batch ID ``before``."""
        return self._assemble(self._versions(before))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch unless it is already published. Can be passed directly to ``foreachBatch``."""
        if _is_published(self._folder, batch_id):
            # A stateful query commits its state only if the batch is fully consumed.
            df.write.format("noop").mode("append").save()
        else:
            with self._folder.publishing(batch_id) as path:
                self._to_store(df, batch_id).write.parquet(path)

    def _versions(self, before: int | None) -> dict[int, str]:
        """Return the versions a read may need. ``before`` is the in-progress batch, which may already be published."""
        recent_versions = self._folder.versions(BATCHES_PER_COMPACTION + 1)
        return {
            version: path
            for version, path in recent_versions.items()
            if before is None or version < before
        }

    def _to_store(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df

    @abstractmethod
    def _assemble(self, versions: dict[int, str]) -> DataFrame:
        """Build the table from a mapping of batch IDs to version directories."""


class AppendTable(LayeredTable):
    """A table to which each batch appends rows."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch unless it is already published."""
        if not _is_published(self.folder, batch_id):
            self.append(df)


class SnapshotTable(BatchTable):
    """A table that each batch overwrites with a full snapshot."""

    def _assemble(self, versions: dict[int, str]) -> DataFrame:
        return read_parquet(self.spark, self.schema, list(versions.values())[-1:])


class UpsertTable(BatchTable):
    """A merge-on-read table in which each batch upserts rows by key.

    A batch normally stores only its own rows. Periodic compaction rewrites the whole table, which
    limits the number of versions a reader has to merge.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = key

    def read_around(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Read the rows matching ``keys_df`` as they were prior to batch ``before``.

        The result may include a few false positives. All other rows are filtered out before the shuffle.
        """
        return self._newest(
            filter_possible_matches(
                self._stored(self._versions(before)), keys_df, self.key
            )
        )

    def _to_store(self, df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
            df = self._newest(
                _with_batch_id(df, batch_id).unionByName(
                    _with_batch_id(self.read(), batch_id - 1)
                )
            )
        return _with_batch_id(df, batch_id)

    def _assemble(self, versions: dict[int, str]) -> DataFrame:
        stored_df = self._stored(versions)
        return (
            self._newest(stored_df)
            if max(versions, default=0) % BATCHES_PER_COMPACTION
            else stored_df.drop("batch_id")
        )

    def _stored(self, versions: dict[int, str]) -> DataFrame:
        last_compacted_version = (
            max(versions, default=0) // BATCHES_PER_COMPACTION * BATCHES_PER_COMPACTION
        )
        paths = [
            path
            for version, path in versions.items()
            if version >= last_compacted_version
        ]
        return read_parquet(self.spark, f"{self.schema}, batch_id bigint", paths)

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        row = F.struct(*stored_df.drop("batch_id").columns)
        return (
            stored_df.groupBy(*self.key)
            .agg(F.max_by(row, "batch_id").alias("newest"))
            .select("newest.*")
        )


def _is_published(folder: VersionedFolder, batch_id: int) -> bool:
    latest_batch_id = max(folder.versions(1), default=-1)
    if batch_id not in (latest_batch_id, latest_batch_id + 1):
        raise ClaimbookError(
            f"{folder.path} is at batch {latest_batch_id}, but its checkpoint at batch {batch_id}"
        )
    return batch_id == latest_batch_id


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
