"""Publish precomputed JSON documents that a web front end can serve directly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.analytics.history import build_history_blocks
from claimbook.analytics.lookups import get_requested_pages
from claimbook.analytics.rankings import dashboard_document
from claimbook.sinks.versions import VersionedFolder

_HISTORY_SCHEMA = "registro_ans bigint, block_no int, operadora string, n_lines int, total double, documento string"
_PAGE_SCHEMA = "request_id bigint, outcome string, page_no int, page_size int, n_rows int, documento string"


def publish_dashboard(
    expenses: DataFrame, providers: DataFrame, output: str
) -> DataFrame:
    """Write the dashboard metrics as a single JSON document and read it back."""
    document = dashboard_document(expenses, providers)
    return document.sparkSession.read.schema(document.schema).json(
        _publish_json(document, output)
    )


def publish_histories(
    expenses: DataFrame, providers: DataFrame, output: str
) -> DataFrame:
    """Write one JSON line per provider and history block; return the rows with ``documento`` as a JSON string."""
    blocks = build_history_blocks(expenses, providers).withColumn(
        "documento", F.struct("operadora", "despesas")
    )
    return blocks.sparkSession.read.schema(_HISTORY_SCHEMA).json(
        _publish_json(blocks.drop("despesas"), output)
    )


def publish_pages(requests: DataFrame, providers: DataFrame, output: str) -> DataFrame:
    """Write one JSON line per ``list`` request; return the rows with ``documento`` as a JSON string (null if invalid)."""
    is_valid = F.col("data").isNotNull()
    document = F.struct(
        "data", F.col("page_no").alias("page"), F.col("page_size").alias("limit")
    )
    pages = get_requested_pages(requests, providers).withColumns(
        {
            "outcome": F.when(is_valid, "ok").otherwise("invalid"),
            "n_rows": F.array_size("data"),
            "documento": F.when(is_valid, document),
        }
    )
    return pages.sparkSession.read.schema(_PAGE_SCHEMA).json(
        _publish_json(pages.drop("data"), output)
    )


def _publish_json(df: DataFrame, output: str) -> str:
    with VersionedFolder(df.sparkSession, output).publishing() as folder:
        df.write.json(folder, ignoreNullFields=False)
    return folder
