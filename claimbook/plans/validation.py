"""Validate raw statement lines, accepting valid claims and quarantining invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.analytics.statement_lines import ACCEPTED, NOT_CLAIM, check_lines
from claimbook.sinks.versions import VersionedFolder
from claimbook.sources.tables import SCHEMAS

QUARANTINE = "quarantine"

_SCHEMA = f"{SCHEMAS['statement_lines']}, registro_ans bigint, valor decimal(18,2), verdict string, destination string"


def validate_lines(lines: DataFrame, output: str) -> DataFrame:
    """Validate all lines, write them with their raw fields partitioned by ``destination``, and return them.

    The ``accepted``, ``quarantine`` and ``not_claim`` partitions are written in a single pass,
    so they are always published together.
    """
    verdict = F.col("verdict")
    destination = F.when(verdict.isin(ACCEPTED, NOT_CLAIM), verdict).otherwise(
        QUARANTINE
    )
    with VersionedFolder(lines.sparkSession, output).publishing() as folder:
        check_lines(lines).withColumn("destination", destination).write.partitionBy(
            "destination"
        ).parquet(folder)
    return read_validated(lines.sparkSession, output)


def read_validated(
    spark: SparkSession, output: str, destination: str | None = None
) -> DataFrame:
    """Read the output of :func:`validate_lines`, optionally filtered to one ``destination`` partition."""
    lines = spark.read.schema(_SCHEMA).parquet(VersionedFolder(spark, output).require())
    return (
        lines
        if destination is None
        else lines.filter(F.col("destination") == destination)
    )
