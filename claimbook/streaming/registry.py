"""Streaming jobs for registry updates, which can arrive late, duplicated and out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimbook.analytics.registry_changes import get_latest_updates
from claimbook.functions.periods import to_epoch_day, add_days
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY
from claimbook.operators.joins import join_skew_aware
from claimbook.streaming.job import StreamJob
from claimbook.streaming.tables import AppendTable, UpsertTable

# Lines join to withdrawals on provider and a time bucket of this size, which also reduces skew from large providers.
TIME_BUCKET_DAYS = 30


class RegistryState(StreamJob):
    """Maintain the current record for each provider.

    Withdrawn providers are kept as inactive tombstones, so an older update cannot reactivate them.
    """

    _SCHEMA = (
        "registro_ans bigint, update_id bigint, cnpj string, razao_social string, uf string, modalidade string, "
        "ativa boolean, vigente_em timestamp"
    )

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._providers = UpsertTable(
            spark, f"{location}/providers", self._SCHEMA, [PROVIDER_KEY]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            get_latest_updates(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._providers.write)
        )

    def result(self) -> DataFrame:
        """Return the latest update for each provider."""
        return self._providers.read()


class WithdrawalAlerts(StreamJob):
    """Raise an alert for each line received within ``days`` after its provider withdrew from the registry.

    Either side can arrive first, with unbounded delay, so every line must be retained. A stream-stream join would
    hold the whole expense table in its state store. Instead, both sides are stored as Parquet, and each micro-batch
    joins its new lines to all withdrawals and its new withdrawals to earlier lines in the same time buckets.
    """

    def __init__(
        self, spark: SparkSession, location: str, updates: DataFrame, days: int = 180
    ):
        super().__init__(spark, location)
        self.updates = updates
        self.days = days
        line_schema = "id bigint, registro_ans bigint, recebido_em timestamp, valor_despesa decimal(18,2)"
        # Withdrawals have a null time bucket (``span``), so they are written to their own partition.
        event_schema = (
            f"{line_schema}, update_id bigint, vigente_em timestamp, span bigint"
        )
        self._events = AppendTable(
            spark, f"{location}/events", event_schema, partition_by=["span"]
        )
        self._watches = AppendTable(
            spark,
            f"{location}/watches",
            "update_id bigint, registro_ans bigint, withdrawn_at timestamp, span bigint",
        )
        self._alerts = AppendTable(
            spark,
            f"{location}/alerts",
            f"update_id bigint, withdrawn_at timestamp, {line_schema}",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines = stream_df.select(
            "id",
            PROVIDER_KEY,
            "recebido_em",
            AMOUNT_COLUMN,
            _time_bucket(F.col("recebido_em")).alias("span"),
        )
        withdrawals = self.updates.filter(~F.col("ativa")).select(
            "update_id", PROVIDER_KEY, "vigente_em"
        )
        events = lines.unionByName(withdrawals, allowMissingColumns=True).filter(
            F.col(PROVIDER_KEY).isNotNull()
        )
        return events.writeStream.foreachBatch(self._match)

    def result(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._alerts.read().select(
            "update_id",
            "id",
            PROVIDER_KEY,
            "withdrawn_at",
            "recebido_em",
            AMOUNT_COLUMN,
        )

    def _match(self, events: DataFrame, batch_id: int) -> None:
        self._events.write(events, batch_id)
        new_events = self._events.added_by(batch_id)
        self._watches.write(self._new_watches(new_events, batch_id), batch_id)

        alerts = self._pairs(new_events, self._watches.read())
        if batch_id > 0:
            new_withdrawals = self._watches.added_by(batch_id)
            # The date range bounds the number of buckets collected. Filtering on literals enables partition pruning.
            buckets = [
                bucket
                for (bucket,) in new_withdrawals.select("span").distinct().collect()
            ]
            previous_events = self._events.read(before=batch_id).filter(
                F.col("span").isin(buckets)
            )
            alerts = alerts.unionByName(self._pairs(previous_events, new_withdrawals))
        self._alerts.write(alerts, batch_id)

    def _new_watches(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return previously unseen withdrawals, with one row per time bucket that their alert window overlaps."""
        withdrawn_at = F.col("withdrawn_at")
        return (
            events.filter(F.col("span").isNull())
            .select(
                "update_id", PROVIDER_KEY, F.col("vigente_em").alias("withdrawn_at")
            )
            .distinct()
            .join(self._watches.read(before=batch_id), "update_id", "left_anti")
            .withColumn(
                "span",
                F.explode(
                    F.sequence(
                        _time_bucket(withdrawn_at),
                        _time_bucket(add_days(withdrawn_at, self.days)),
                    )
                ),
            )
        )

    def _pairs(self, events: DataFrame, withdrawals: DataFrame) -> DataFrame:
        received_at = F.col("recebido_em")
        withdrawn_at = F.col("withdrawn_at")
        joined_df = join_skew_aware(
            events.drop("update_id", "vigente_em"), withdrawals, [PROVIDER_KEY, "span"]
        )
        return joined_df.filter(
            (received_at >= withdrawn_at)
            & (received_at < add_days(withdrawn_at, self.days))
        ).drop("span")


def _time_bucket(timestamp: Column) -> Column:
    return F.floor(to_epoch_day(timestamp) / TIME_BUCKET_DAYS)
