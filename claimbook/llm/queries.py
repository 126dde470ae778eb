"""Queries that run each operator with production settings on the ``documents``, ``pages`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.llm.capture_index import build_capture_histories
from claimbook.llm.language import identify_languages, train_language_model
from claimbook.llm.main_text import extract_main_text
from claimbook.llm.mixing import mix_sources
from claimbook.llm.neighbours import build_index
from claimbook.llm.packing import pack_documents
from claimbook.llm.repeated_spans import remove_repeated_spans
from claimbook.llm.simhash import find_near_duplicate_groups
from claimbook.llm.tokens import count_tokens
from claimbook.llm.warc import write_archives
from claimbook.operators.partitions import repartition_if_small
from claimbook.scratch import new_scratch_path

# Assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (1, 2, 3)
TOKEN_LIMIT = 1024
N_NEIGHBOURS = 20
QUERY_STRIDE = 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout set that is excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    documents = _load_texts(spark, data_dir, "lang").withColumn(
        "held_out", is_held_out()
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning the deduplicated text and the removed spans."""
    return remove_repeated_spans(_load_texts(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those too long for a short context window."""
    return count_tokens(_load_texts(spark, data_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences that each match the corpus's source mix, and return each piece's position."""
    return with_checksums(pack_documents(_load_texts(spark, data_dir, "source"))).drop(
        "ids"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_load_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th vector id, excluding self-matches."""
    vectors = load(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBOURS
    )


ARCHIVED_CAPTURES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY html) AS last_id
        FROM pages
    ), revisits AS (
        SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id AS is_revisit FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, last_id, NULL) AS refers_to
    FROM revisits
"""


def archived_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and return each record's entry in the capture index."""
    pages = repartition_if_small(load(spark, data_dir, "pages"))
    histories = build_capture_histories(
        write_archives(pages, output_dir or new_scratch_path(spark, "archives"))
    )
    return histories.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text."""
    extracted = extract_main_text(repartition_if_small(load(spark, data_dir, "pages")))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a reweighted mix the same size as the corpus."""
    return mix_sources(_load_texts(spark, data_dir, "source"), SOURCE_WEIGHTS).usage()


def _load_texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return repartition_if_small(load(spark, data_dir, "documents")).select(
        "doc_id", "text", *extra_columns
    )
