"""Read the input tables of a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimbook.model import EXPENSE_SCHEMA, PROVIDER_SCHEMA

FILE_SCHEMA = "file_path string, landed_at timestamp, file_bytes binary"

SCHEMAS = {
    "statement_archives": FILE_SCHEMA,
    "statement_files": FILE_SCHEMA,
    "consolidated_files": FILE_SCHEMA,
    "registry_files": "file_path string, volume_id bigint, copy_kind string, landed_at timestamp, file_bytes binary",
    "statement_lines": (
        "file_path string, line_no bigint, landed_at timestamp, ano int, trimestre string, reg_ans string, "
        "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string"
    ),
    "operadoras": PROVIDER_SCHEMA,
    "despesas": EXPENSE_SCHEMA,
    "operadora_updates": (
        f"update_id bigint, {PROVIDER_SCHEMA}, ativa boolean, vigente_em timestamp, recebido_em timestamp"
    ),
    "provider_requests": (
        "request_id bigint, requested_at timestamp, route string, busca string, page_no int, page_size int, "
        "registro_ans bigint"
    ),
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return read_parquet(spark, SCHEMAS[name], [f"{data_dir}/{name}.parquet"])


def load_expenses_and_providers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the expense table and the provider table."""
    return load(spark, data_dir, "despesas"), load(spark, data_dir, "operadoras")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read one table as a stream that ingests new files as they arrive."""
    # Raise maxFileAge: by default the file source ignores files over a week older than the newest one seen.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The streaming file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read the Parquet paths into one DataFrame, which is empty if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(columns).limit(0)
