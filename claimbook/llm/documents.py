"""Shared helpers for operators on document tables.

A document has an integer ``doc_id`` and a ``text``. Either may be null or duplicated, so operators use a composite key
built from both. During joins, the original columns are packed into a struct to avoid collisions with temporary columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes and convert null to an empty string before text is passed to tasks."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def build_document_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a non-null composite key that sorts by ID (nulls last), then by text hash."""
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.cast("bigint").alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def document_key() -> Column:
    """Return the composite key of each row. Rows with the same ID and text share a key."""
    return build_document_key(F.col("doc_id"), F.xxhash64("text"))


def to_keyed_rows(documents_df: DataFrame, key: Column) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct containing all of its columns."""
    keyed_df = documents_df.select(key.alias("key"), F.struct("*").alias("row"))
    # Stored keys have all-nullable fields. Cast now, since an implicit cast in a join would lose partitioning by key.
    return keyed_df.withColumn(
        "key", F.col("key").cast(keyed_df.schema["key"].dataType.toNullable())
    )


def deduplicate_by_key(keyed_df: DataFrame) -> DataFrame:
    """Keep one row per key, chosen deterministically. A subsequent join on the key reuses this shuffle."""
    tiebreaker = F.col("row").withField("text", F.lit("")).cast("string")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(tiebreaker))
    )
    return (
        keyed_df.withColumn("copy_no", row_number)
        .filter(F.col("copy_no") == 1)
        .drop("copy_no")
    )
