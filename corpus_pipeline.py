"""Pipeline that transforms raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve their input columns, regardless of
name. Each stage handles nulls in any column, empty and very long texts, duplicate rows and empty tables as documented
by its operator: the language filter drops null and empty texts, and near-deduplication drops duplicate rows.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.llm.language import train_language_model
from claimbook.llm.mixing import mix_sources
from claimbook.llm.packing import assemble_sequences, pack_documents
from claimbook.llm.queries import SOURCE_WEIGHTS, is_held_out, load, with_checksums
from claimbook.llm.repeated_spans import drop_repeated_spans
from claimbook.llm.simhash import drop_near_duplicates
from claimbook.operators.partitions import repartition_if_small
from claimbook.scratch import stage
from claimbook.session import build_session
from claimbook.sinks.versions import publish_table

# Spark's default 64 MB batch is buffered several times per core, in addition to the heap that the sort stages fill.
ARROW_BATCH_BYTES = "8m"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are unlikely to be in one of the corpus's labeled languages."""
    docs = _prepare_for_python_udfs(docs)
    return docs.filter(
        train_language_model(docs.filter(~is_held_out())).accepts("text")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by a SimHash Hamming distance of at most 2."""
    return drop_near_duplicates(
        _prepare_for_python_udfs(docs), shingle_words=3, radius=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents that end up empty."""
    return _refresh_char_counts(drop_repeated_spans(_prepare_for_python_udfs(docs)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled documents keep their original id."""
    return _refresh_char_counts(mix_sources(docs, SOURCE_WEIGHTS).documents())


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments of 2048-token sequences that each preserve the source mix."""
    return with_checksums(pack_documents(_prepare_for_python_udfs(docs)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Publish the packed sequences of a data folder's documents as a Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("output", help="where the sequences go; a rerun replaces them")
    args = parser.parse_args(argv)
    publish_table(assemble_sequences(run(build_session(), args.data_dir)), args.output)


def _prepare_for_python_udfs(docs: DataFrame) -> DataFrame:
    """Repartition small inputs to use all cores, and reduce the Arrow batch size unless it is already configured."""
    conf = docs.sparkSession.conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    conf.set(key, conf.get(key, ARROW_BATCH_BYTES))
    return repartition_if_small(docs)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after texts have been shortened."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
