"""Streaming ingestion of claims from archives and statement lines."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimbook.analytics.statement_lines import LINE_ID, parse_claims
from claimbook.functions.aggregates import total_of
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY, PERIOD_COLUMNS
from claimbook.sources import statements
from claimbook.streaming.job import StreamJob


class ArchiveIngest(StreamJob):
    """Append each incoming archive's claim lines, plus a status row recording whether the archive was intact.

    Both are extracted in one pass and written to one file sink, so they are committed atomically and exactly once.
    """

    _SCHEMA = (
        "file_path string, member_path string, arquivo_origem string, registro string, descricao string, "
        "valor decimal(18,2), ano string, trimestre string, is_sound boolean, kind string"
    )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        decoded_df = statements.require_description(
            statements.open_statements(archives=stream_df)
        )
        filtered_df = decoded_df.filter(
            statements.is_archive_status() | F.col("defect").isNull()
        )
        claims = statements.filter_claims(
            statements.statement_records(filtered_df, with_receipts=True)
        )
        kind = (
            F.when(statements.is_archive_status(), "receipt")
            .otherwise("claim")
            .alias("kind")
        )
        output_df = claims.select(
            "file_path",
            "member_path",
            "arquivo_origem",
            *statements.ROLE_COLUMNS,
            "is_sound",
            kind,
        )
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("kind")
            .option("path", f"{self.location}/table")
        )

    def claims(self) -> DataFrame:
        """Return the claim lines loaded so far, with their archive and member paths."""
        return self._table().filter(F.col("kind") == "claim").drop("is_sound", "kind")

    def result(self) -> DataFrame:
        """Return the ``outcome``, claim line count and total amount for each archive."""
        return (
            self._table()
            .groupBy("file_path")
            .agg(
                F.when(F.bool_and("is_sound"), "loaded")
                .otherwise("damaged")
                .alias("outcome"),
                F.count_if(F.col("kind") == "claim").alias("n_lines"),
                total_of("valor").alias("total"),
            )
        )

    def _table(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.location}/table")


class ClaimLoad(StreamJob):
    """Append the claims from a stream of statement lines, dropping duplicates however late they arrive.

    The deduplication state holds only the keys of the claim lines seen so far.
    """

    _SCHEMA = (
        "landed_at timestamp, file_path string, line_no bigint, registro_ans bigint, ano int, trimestre string, "
        "valor_despesa decimal(18,2)"
    )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        claims = _deduplicate_within_batches(parse_claims(stream_df)).dropDuplicates(
            list(LINE_ID)
        )
        return claims.writeStream.format("parquet").option(
            "path", f"{self.location}/table"
        )

    def claims(self) -> DataFrame:
        """Return the claim lines loaded so far."""
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.location}/table")

    def result(self) -> DataFrame:
        """Return the loaded line count and total amount per provider and period."""
        return (
            self.claims()
            .groupBy(PROVIDER_KEY, *PERIOD_COLUMNS)
            .agg(F.count("*").alias("n_lines"), total_of(AMOUNT_COLUMN).alias("total"))
        )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Unlike a batch query, a streaming query does no map-side deduplication and would shuffle
    every duplicate of a line to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
