"""Maintain a table of current statement lines, updated incrementally as corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.analytics.statement_lines import (
    ACCOUNT_KEY,
    ARRIVAL_ORDER,
    LINE_ID,
    get_latest_lines,
    parse_lines,
)
from claimbook.operators.columns import not_null, union_by_name
from claimbook.operators.joins import filter_possible_matches, flag_possible_matches
from claimbook.sinks.layers import LayeredTable
from claimbook.sinks.period_table import PARTITION, partition_column
from claimbook.sources.tables import SCHEMAS

# Partition for delivered lines with a missing provider, period or account.
QUARANTINE = "sem_chave"

_LATEST_LINE_COLUMNS = (*ARRIVAL_ORDER, "saldo_inicial", "saldo_final")
_LATEST_LINE_SCHEMA = (
    "registro_ans bigint, ano int, trimestre string, cd_conta_contabil string, landed_at timestamp, file_path string, "
    "line_no bigint, saldo_inicial decimal(18,2), saldo_final decimal(18,2), n_versions bigint"
)


class StatementLedger:
    """Stores all delivered lines, the latest line per account (``current``), and quarantined lines (``set_aside``).

    Uses merge-on-read: a merge appends only new lines and the latest of those per account. Reads deduplicate the
    few accounts updated by later merges and return all others as stored.
    """

    def __init__(self, spark: SparkSession, location: str):
        line_schema = f"{SCHEMAS['statement_lines']}, {PARTITION} string"
        self._delivered = LayeredTable(
            spark, f"{location}/delivered", line_schema, [PARTITION]
        )
        self._winners = LayeredTable(
            spark,
            f"{location}/current",
            _LATEST_LINE_SCHEMA,
            combine=_deduplicate_by_account,
        )

    def merge(self, delivery: DataFrame) -> None:
        """Merge a delivery of statement lines into the ledger.

        Merges are idempotent and order-independent; to recover from an interruption, merge the delivery again.
        """
        existing_lines = self._delivered.read()
        partition = F.when(not_null(*ACCOUNT_KEY), partition_column()).otherwise(
            QUARANTINE
        )
        lines = (
            parse_lines(delivery)
            .withColumn(PARTITION, partition)
            .select(existing_lines.columns)
        )
        if self._delivered.next_number():
            affected_partitions = [
                name for (name,) in lines.select(PARTITION).distinct().collect()
            ]
            possible_duplicates = filter_possible_matches(
                existing_lines.filter(F.col(PARTITION).isin(affected_partitions)),
                delivery,
                ["file_path"],
            )
            lines = lines.join(possible_duplicates, list(LINE_ID), "left_anti")
        self._delivered.append(lines.distinct())
        for append_no in range(
            self._winners.next_number(), self._delivered.next_number()
        ):
            self._winners.append(
                get_latest_lines(
                    parse_lines(self._delivered.added_by(append_no)),
                    *_LATEST_LINE_COLUMNS,
                )
            )

    def current(self) -> DataFrame:
        """Return the latest line for each account by arrival order, with its version count."""
        latest_lines, *delta_layers = self._winners.layers()
        if delta_layers:
            corrections = union_by_name(delta_layers)
            flagged = flag_possible_matches(
                latest_lines, corrections, ACCOUNT_KEY, "is_touched"
            )
            deduplicated = _deduplicate_by_account(
                flagged.filter("is_touched").drop("is_touched").unionByName(corrections)
            )
            latest_lines = (
                flagged.filter("NOT is_touched")
                .drop("is_touched")
                .unionByName(deduplicated)
            )
        return latest_lines.drop("landed_at", "added_in")

    def set_aside(self) -> DataFrame:
        """Return the raw lines quarantined for a missing provider, period or account."""
        return (
            self._delivered.read()
            .filter(F.col(PARTITION) == QUARANTINE)
            .drop(PARTITION)
        )


def _deduplicate_by_account(winners: DataFrame) -> DataFrame:
    """Keep the latest line per account across multiple merges, summing the version counts."""
    accounts = winners.groupBy(*ACCOUNT_KEY).agg(
        F.max(F.struct(*_LATEST_LINE_COLUMNS)).alias("line"),
        F.sum("n_versions").alias("n_versions"),
        F.max("added_in").alias("added_in"),
    )
    return accounts.select(*ACCOUNT_KEY, "line.*", "n_versions", "added_in")
