"""Streaming jobs that monitor the arrival times of expense lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimbook.functions.aggregates import total_of
from claimbook.functions.periods import (
    to_epoch_day,
    from_epoch_day,
    add_days,
    has_valid_period,
    quarter_index,
    quarter_start,
)
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY
from claimbook.streaming.job import StreamJob
from claimbook.streaming.tables import SnapshotTable, UpsertTable


class ArrivalWindows(StreamJob):
    """Track volume, late filings and unusable lines over sliding windows that start daily at midnight UTC.

    The state has one row per day. Daily aggregates are then rolled up into windows, so each line is
    aggregated once rather than once per window.
    """

    _SCHEMA = "window_start timestamp, n_lines bigint, n_late bigint, n_unusable bigint, total double"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        window_days: int = 7,
        late_after_days: int = 90,
    ):
        super().__init__(spark, location)
        self.window_days = window_days
        self.late_after_days = late_after_days
        self._windows = SnapshotTable(spark, f"{location}/windows", self._SCHEMA)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        received_at = F.col("recebido_em")
        deadline = add_days(quarter_start(quarter_index() + 1), self.late_after_days)
        daily_metrics = stream_df.groupBy(to_epoch_day(received_at).alias("day")).agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.when(has_valid_period(), received_at >= deadline)).alias(
                "n_late"
            ),
            F.count_if(
                F.col(PROVIDER_KEY).isNull() | F.col(AMOUNT_COLUMN).isNull()
            ).alias("n_unusable"),
            F.sum(AMOUNT_COLUMN).alias("total"),
        )
        return daily_metrics.writeStream.outputMode("complete").foreachBatch(
            self._publish
        )

    def result(self) -> DataFrame:
        """Return the metrics for each non-empty window."""
        return self._windows.read()

    def _publish(self, daily_metrics: DataFrame, batch_id: int) -> None:
        window = F.window(
            from_epoch_day(F.col("day")), f"{self.window_days} days", "1 day"
        )
        counts = [
            F.sum(name).alias(name) for name in ("n_lines", "n_late", "n_unusable")
        ]
        window_metrics = daily_metrics.groupBy(
            window["start"].alias("window_start")
        ).agg(*counts, total_of("total").alias("total"))
        self._windows.write(window_metrics, batch_id)


class FilingSessions(StreamJob):
    """Sessionize each provider's lines into submissions, split by inactivity gaps longer than ``gap_days``.

    Without a watermark, Spark's session windows re-emit every session in each micro-batch. Instead, the state
    has one row per provider and fixed time bucket (``span``) of ``gap_days``: lines in one bucket always share
    a session. Only changed buckets are upserted, and adjacent buckets are merged into sessions on read.
    """

    _SCHEMA = (
        "registro_ans bigint, span bigint, first_received timestamp, last_received timestamp, n_lines bigint, "
        "total decimal(28,2)"
    )

    def __init__(self, spark: SparkSession, location: str, gap_days: int = 7):
        super().__init__(spark, location)
        self.gap_days = gap_days
        self._spans = UpsertTable(
            spark, f"{location}/spans", self._SCHEMA, [PROVIDER_KEY, "span"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        received_at = F.col("recebido_em")
        bucket_metrics = (
            stream_df.filter(F.col(PROVIDER_KEY).isNotNull())
            .groupBy(
                PROVIDER_KEY,
                F.floor(to_epoch_day(received_at) / self.gap_days).alias("span"),
            )
            .agg(
                F.min(received_at).alias("first_received"),
                F.max(received_at).alias("last_received"),
                F.count("*").alias("n_lines"),
                F.sum(AMOUNT_COLUMN).alias("total"),
            )
        )
        return bucket_metrics.writeStream.outputMode("update").foreachBatch(
            self._spans.write
        )

    def result(self) -> DataFrame:
        """Return one row per session, including sessions that are still open."""
        provider_window = Window.partitionBy(PROVIDER_KEY).orderBy("span")
        is_new_session = F.col("first_received") > add_days(
            F.lag("last_received").over(provider_window), self.gap_days
        )
        sessions = (
            self._spans.read()
            .withColumn("after_silence", is_new_session)
            .withColumn("session", F.count_if("after_silence").over(provider_window))
            .groupBy(PROVIDER_KEY, "session")
            .agg(
                F.min("first_received").alias("first_received"),
                F.max("last_received").alias("last_received"),
                F.sum("n_lines").alias("n_lines"),
                total_of("total").alias("total"),
            )
        )
        return sessions.drop("session")
