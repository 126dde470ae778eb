"""Atomic overwrites that never expose partially written output.

Spark's overwrite mode deletes the old files first, so a failed job leaves neither the old nor the new data.
Here a job writes a new subfolder and then creates a commit marker; readers follow the latest marker.
Nothing is deleted: :meth:`VersionedFolder.superseded` lists the folders a retention policy may remove.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimbook import filesystem
from claimbook.errors import MissingInputError


class VersionedFolder:
    """An output location that resolves to its latest published version. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._markers = f"{self.path}/_published"

    def versions(self, limit: int | None = None) -> dict[int, str]:
        """Map published version numbers to folders, oldest first, optionally only for the latest ``limit`` versions."""
        marker_names = filesystem.list_names(self.spark, self._markers, limit)
        return {
            int(name[1:].partition("-")[0]): f"{self.path}/{name}"
            for name in marker_names
            if name.startswith("v")
        }

    def current(self) -> str | None:
        """Return the folder of the latest published version, or ``None`` if there is none."""
        return next(iter(self.versions(1).values()), None)

    def require(self) -> str:
        """Like :meth:`current`, but raise :class:`MissingInputError` if nothing has been published."""
        folder = self.current()
        if folder is None:
            raise MissingInputError(f"nothing has been published in {self.path}")
        return folder

    def superseded(self) -> list[str]:
        """Return the folders of all published versions except the latest."""
        return list(self.versions().values())[:-1]

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new folder to write into, and publish it only if the block succeeds."""
        if version is None:
            version = max(self.versions(1), default=0) + 1
        name = f"v{version:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{name}"
        filesystem.create_marker(self.spark, f"{self._markers}/{name}")


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the new version of the Parquet table at ``path`` and read it back."""
    spark = df.sparkSession
    with VersionedFolder(spark, path).publishing() as folder:
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table that :func:`publish_table` last published at ``path``."""
    return spark.read.parquet(VersionedFolder(spark, path).require())
