"""Reports that are updated incrementally as expense lines arrive.

A stream-static join would shuffle every line by provider. These jobs instead pre-aggregate each
micro-batch by provider, as the batch reports do, and merge the result into the stored aggregates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimbook.analytics.providers import join_distinct_attributes
from claimbook.analytics.summary import (
    SUMMARY_KEY,
    summary_metric_columns,
    compute_summary_moments,
)
from claimbook.analytics.totals import (
    filter_positive_lines,
    compute_provider_quarter_totals,
)
from claimbook.functions.aggregates import MONEY_TOTAL_TYPE, merged_moments
from claimbook.functions.periods import period_columns
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY, PERIOD_COLUMNS
from claimbook.operators.ordering import top_k_per_group
from claimbook.scratch import stage
from claimbook.streaming.job import StreamJob
from claimbook.streaming.tables import SnapshotTable, UpsertTable


class StreamingSummary(StreamJob):
    """Maintain the expense summary. Each micro-batch upserts only the (provider name, state) keys it affects."""

    _SCHEMA = f"Razao_Social string, UF string, n_lines bigint, total {MONEY_TOTAL_TYPE}, squares double, recebido_em timestamp"

    def __init__(self, spark: SparkSession, location: str, providers: DataFrame):
        super().__init__(spark, location)
        self.providers = providers
        self._summary = UpsertTable(
            spark, f"{location}/summary", self._SCHEMA, SUMMARY_KEY
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines = filter_positive_lines(stream_df).select(
            PROVIDER_KEY, AMOUNT_COLUMN, "recebido_em"
        )
        return lines.writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        """Return the summary, with each row's line count and latest received timestamp."""
        last_received = F.col("recebido_em").alias("last_received")
        return self._summary.read().select(
            *SUMMARY_KEY, "n_lines", *summary_metric_columns(), last_received
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_moments = stage(
            compute_summary_moments(batch_df, self.providers, "recebido_em")
        ).withColumn("is_new", F.lit(True))
        merged_df = (
            batch_moments.unionByName(
                self._summary.read_around(batch_moments, before=batch_id),
                allowMissingColumns=True,
            )
            .groupBy(*SUMMARY_KEY)
            .agg(
                *merged_moments(),
                F.max("recebido_em").alias("recebido_em"),
                F.bool_or("is_new").alias("is_new"),
            )
        )
        self._summary.write(merged_df.filter("is_new").drop("is_new"), batch_id)


class StreamingTopStates(StreamJob):
    """Rank the top ``k`` states by total expenses per period, republishing after each micro-batch."""

    def __init__(
        self, spark: SparkSession, location: str, providers: DataFrame, k: int = 5
    ):
        super().__init__(spark, location)
        self.providers = providers
        self.k = k
        self._totals = SnapshotTable(
            spark,
            f"{location}/totals",
            f"quarter bigint, uf string, total {MONEY_TOTAL_TYPE}",
        )
        self._ranking = SnapshotTable(
            spark,
            f"{location}/ranking",
            "ano int, trimestre string, place int, uf string, total double",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(
            PROVIDER_KEY, *PERIOD_COLUMNS, AMOUNT_COLUMN
        ).writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        """Return the most recently published ranking."""
        return self._ranking.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = join_distinct_attributes(
            compute_provider_quarter_totals(batch_df), self.providers, ["uf"]
        ).select("quarter", "uf", (F.col("total") * F.col("copies")).alias("total"))
        combined_totals = batch_totals.unionByName(self._totals.read(before=batch_id))
        self._totals.write(
            combined_totals.groupBy("quarter", "uf").agg(F.sum("total").alias("total")),
            batch_id,
        )
        top_states = top_k_per_group(
            self._totals.read(), ["quarter"], [F.desc("total"), "uf"], self.k
        )
        ranking = top_states.select(
            *period_columns(F.col("quarter")),
            "place",
            "uf",
            F.col("total").cast("double"),
        )
        self._ranking.write(ranking, batch_id)
