"""Track completed pipeline stages and their inputs."""

import hashlib

from pyspark.sql import SparkSession

from claimbook import filesystem


class StageTracker:
    """Tracks stage completion with empty marker files, each named by a hash of the stage's inputs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def record(self, stage: str, inputs: tuple) -> None:
        """Mark a stage as completed with the given inputs."""
        filesystem.create_marker(
            self.spark,
            f"{self.folder}/{stage}/{len(self._entries(stage)):08d}-{_digest(inputs)}",
        )

    def is_finished(self, stage: str, inputs: tuple) -> bool:
        """Check whether the stage's latest completed run used the same inputs."""
        return any(
            marker.endswith(_digest(inputs)) for marker in self._entries(stage)[-1:]
        )

    def _entries(self, stage: str) -> list[str]:
        return filesystem.list_names(self.spark, f"{self.folder}/{stage}")


def _digest(inputs: tuple) -> str:
    return hashlib.sha256(repr(inputs).encode()).hexdigest()
