"""End-to-end pipeline tests on a corpus that exercises every stage."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from claimbook.scratch import stage
from claimbook.sinks.versions import read_table
from tests.llm.corpus import (
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def test_each_stage_produces_expected_output(spark, tmp_path, library_ids, monkeypatch):
    passage = random_text(20, 60)
    original = random_text(21, 3000)
    duplicates = [
        (20, f"{random_text(22, 30)}\n{passage}"),
        (21, f"{passage}\n{random_text(23, 30)}"),
        (22, passage),
    ]
    duplicates += [(23, original), (24, original), (25, f"{original} Again.")]
    documents = table(
        spark,
        [*make_edge_case_documents(), *((*row, "aa", "web") for row in duplicates)],
    )
    documents = with_conflicting_columns(
        documents.withColumn("n_chars", F.length("text").cast("long")),
        "score",
        "fingerprint",
    )
    documents.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")

    outputs = []
    monkeypatch.setattr(
        corpus_pipeline, "stage", lambda df: outputs.append(stage(df)) or outputs[-1]
    )
    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(output.dtypes == documents.dtypes for output in outputs[:4])
    filtered, near_deduped, span_deduped, mixed = (
        output.collect() for output in outputs[:4]
    )

    def count_dropped_ids(before, after):
        return Counter(row.doc_id for row in before) - Counter(
            row.doc_id for row in after
        )

    assert count_dropped_ids(documents.collect(), filtered) == Counter(
        [3, 4, 5, 6, None, 2**63 - 1]
    )
    assert count_dropped_ids(filtered, near_deduped) == Counter([8, 24, 25])
    assert count_dropped_ids(near_deduped, span_deduped) == Counter([22])
    assert {row[:2] for row in span_deduped} - {row[:2] for row in near_deduped} == {
        (21, random_text(23, 30))
    }
    assert [row.text for row in mixed if row.doc_id == 21] == [random_text(23, 30)] * 3
    assert sum(len(row.text.split()) for row in mixed) == sum(
        len(row.text.split()) for row in span_deduped
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    n_tokens = sum(len(ids) + 1 for ids in library_ids([row.text for row in mixed]))
    assert sum(segment.length for segment in segments) == n_tokens


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"])
    assert read_table(spark, f"{tmp_path}/sequences").isEmpty()
