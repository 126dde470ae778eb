"""Base class for streaming jobs, with shared checkpoint, trigger and state store configuration."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimbook.session import shuffle_partitions

# State grows with the data, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Jobs share the session configuration, so they must start one at a time.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer without starting the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far, read from the job's tables."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, such as ``"5 minutes"``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = STATE_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(shuffle_partitions(self.spark))
        }
        with _QUERY_START_LOCK, _with_default_conf(stream_df.sparkSession, settings):
            return (
                self.writer(stream_df)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.location}/checkpoint")
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the user has not set. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
