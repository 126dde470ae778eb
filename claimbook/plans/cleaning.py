"""Clean stored expense lines for reporting and quarantine the rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions.periods import has_valid_period, parse_valid_period_from_name
from claimbook.model import (
    AMOUNT_COLUMN,
    EXPENSE_COLUMNS,
    EXPENSE_SCHEMA,
    PROVIDER_KEY,
    PERIOD_COLUMNS,
)
from claimbook.operators.columns import not_null
from claimbook.operators.joins import join_skew_aware
from claimbook.scratch import stage
from claimbook.sinks.versions import VersionedFolder

KEPT, QUARANTINE = "kept", "quarantine"

# A batch is all of a provider's lines with the same received timestamp.
_BATCH_KEY = [PROVIDER_KEY, "recebido_em"]
_FINGERPRINT_COLUMNS = ["n_lines", "hash_sum_1", "hash_sum_2"]


def repair_periods(expenses: DataFrame) -> DataFrame:
    """Replace invalid periods with the first valid one in the source file name, and flag those rows as ``repaired``."""
    fallback_file_name = F.when(
        ~has_valid_period().eqNullSafe(True), F.col("arquivo_origem")
    )
    year, quarter = parse_valid_period_from_name(fallback_file_name)
    return expenses.withColumns(
        {
            "ano": F.coalesce(year, "ano"),
            "trimestre": F.coalesce(quarter, "trimestre"),
            "repaired": year.isNotNull(),
        }
    )


def classify_lines(expenses: DataFrame, providers: DataFrame) -> DataFrame:
    """Repair each line's period and assign the first ``verdict`` that applies.

    The order is ``no_provider``, ``no_amount``, ``bad_period``, then ``reloaded`` if the batch's valid lines duplicate
    an earlier batch from the same provider, and otherwise ``kept``. Provider and duplicate checks run per batch,
    and only the invalid batches are joined back to the lines.
    """
    validation_error = F.when(F.col(AMOUNT_COLUMN).isNull(), "no_amount").when(
        ~has_valid_period().eqNullSafe(True), "bad_period"
    )
    lines = repair_periods(expenses).withColumn("fault", validation_error)
    classified = join_skew_aware(
        lines,
        _find_invalid_batches(lines, providers),
        _BATCH_KEY,
        "left",
        n_rows=expenses.count(),
    )
    verdict = F.coalesce(
        F.when(F.col(PROVIDER_KEY).isNull() | F.col("is_orphan"), "no_provider"),
        "fault",
        F.when(F.col("is_orphan").isNotNull(), "reloaded"),
        F.lit(KEPT),
    )
    return classified.select(*expenses.columns, "repaired", verdict.alias("verdict"))


def clean_expenses(expenses: DataFrame, providers: DataFrame, output: str) -> DataFrame:
    """Write valid lines with repaired periods, quarantine the rest unchanged, and return the :func:`classify_lines` result.

    Both folders belong to one version, so a rerun replaces them together. They are written in separate passes because
    a partitioned write would make every task buffer and sort all of its input lines.
    """
    spark = expenses.sparkSession
    is_valid = F.col("verdict") == KEPT
    classified = classify_lines(
        expenses.select(*EXPENSE_COLUMNS, F.struct(*PERIOD_COLUMNS).alias("filed")),
        providers,
    )
    period_exprs = {
        name: F.when(is_valid, F.col(name)).otherwise(F.col("filed")[name])
        for name in PERIOD_COLUMNS
    }
    output_lines = classified.withColumns(period_exprs).drop("filed")
    with VersionedFolder(spark, output).publishing() as folder:
        output_lines.filter(is_valid).write.parquet(f"{folder}/destination={KEPT}")
        output_lines.filter(~is_valid).write.parquet(
            f"{folder}/destination={QUARANTINE}"
        )
    return _read(spark, output, KEPT).unionByName(
        repair_periods(_read(spark, output, QUARANTINE))
    )


def read_clean(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest expense table written by :func:`clean_expenses`."""
    return _read(spark, output, KEPT).select(*EXPENSE_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines quarantined by the latest :func:`clean_expenses` run, with their original values and ``verdict``."""
    return _read(spark, output, QUARANTINE).drop("repaired")


def _read(spark: SparkSession, output: str, destination: str) -> DataFrame:
    reader = spark.read.schema(
        f"{EXPENSE_SCHEMA}, repaired boolean, verdict string, destination string"
    )
    lines = reader.parquet(VersionedFolder(spark, output).require())
    return lines.filter(F.col("destination") == destination).drop("destination")


def _find_invalid_batches(lines: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the batches that have no matching provider (``is_orphan``) or duplicate an earlier batch.

    A batch's fingerprint is its valid line count plus two sums of those lines' 64-bit hashes. The sums are
    order-independent, account for duplicate lines, and are pre-aggregated before the shuffle regardless of batch size.
    """
    is_valid = F.col("fault").isNull()
    hashes = (
        F.xxhash64(
            F.lit(seed),
            *PERIOD_COLUMNS,
            AMOUNT_COLUMN,
            F.isnull("descricao"),
            "descricao",
        )
        for seed in (1, 2)
    )
    fingerprint = [
        F.count_if(is_valid),
        *(
            F.sum(F.when(is_valid, line_hash).cast("decimal(20,0)"))
            for line_hash in hashes
        ),
    ]
    batches = stage(
        lines.filter(not_null(PROVIDER_KEY))
        .groupBy(_BATCH_KEY)
        .agg(*fingerprint)
        .toDF(*_BATCH_KEY, *_FINGERPRINT_COLUMNS)
    )

    orphan_keys = (
        batches.select(PROVIDER_KEY)
        .distinct()
        .join(providers.select(PROVIDER_KEY).distinct(), PROVIDER_KEY, "left_anti")
    )
    batch_counts = batches.groupBy(PROVIDER_KEY, *_FINGERPRINT_COLUMNS).agg(
        F.min("recebido_em").alias("first_received"), F.count("*").alias("n")
    )
    flagged = join_skew_aware(
        batches,
        orphan_keys.withColumn("is_orphan", F.lit(True)),
        [PROVIDER_KEY],
        "left",
    )
    flagged = join_skew_aware(
        flagged,
        batch_counts.filter(F.col("n") > 1),
        [PROVIDER_KEY, *_FINGERPRINT_COLUMNS],
        "left",
    )
    invalid_batches = flagged.filter(
        F.col("is_orphan") | (F.col("recebido_em") > F.col("first_received"))
    )
    return invalid_batches.select(
        *_BATCH_KEY, F.col("is_orphan").isNotNull().alias("is_orphan")
    )
