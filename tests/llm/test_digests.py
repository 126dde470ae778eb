"""Tests for quartile digests against a naive triplet-counting reference, and for similarity scores on known edits."""

import math
from itertools import combinations

from pyspark.sql import functions as F

from claimbook.llm.digests import (
    MAX_DIFFERENCE,
    N_BUCKETS,
    difference,
    digest,
    fingerprint_documents,
    digest_similarity,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def reference_digest(text):
    data = bytes(4) + (text or "").encode()
    counts = [0] * N_BUCKETS
    for pos in range(4, len(data)):
        for salt, (near, far) in enumerate(combinations(range(1, 5), 2), 1):
            hashed = (
                int.from_bytes([salt, data[pos - far], data[pos - near], data[pos]])
                * 0x9E3779B1
                % 2**32
            )
            counts[(hashed ^ hashed >> 15) * 0x85EBCA77 % 2**32 * N_BUCKETS >> 32] += 1
    quartiles = [sorted(counts)[n * N_BUCKETS // 4 - 1] for n in (1, 2, 3)]
    header = [
        math.floor(4 * math.log2(len(data) - 3)),
        *(16 * q // max(quartiles[2], 1) for q in quartiles[:2]),
    ]
    levels = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return (bytes(header) + int(levels, 4).to_bytes(N_BUCKETS // 4)).hex()


def test_digests_match_reference_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr("claimbook.llm.slabs.SLAB_BYTES", 11)
    texts = [
        None,
        "",
        "a",
        "b",
        "abc",
        "a" * 99,
        "\N{HOSPITAL}中é" * 20,
        random_text(0, 300),
        "",
        "abc",
    ]
    actual = fingerprint_documents(table(spark, enumerate(texts)).coalesce(1)).select(
        "text", "fingerprint"
    )
    assert_same_rows(actual, [(text, reference_digest(text)) for text in texts])


def test_similarity_decreases_with_edit_size_and_is_bounded(spark):
    text = random_text(0, 400)
    replacement = random_text(1, 400)
    edits = [
        text[: len(text) - n] + replacement[:n] for n in (0, 30, 300, 1000, 2400)
    ] + [""]
    pairs = table(spark, enumerate(edits)).withColumns(
        {"a": digest("text"), "b": F.lit(reference_digest(text))}
    )
    rows = sorted(
        pairs.select(
            "doc_id", digest_similarity("a", "b"), difference("b", "a")
        ).collect()
    )
    scores = [row[1] for row in rows]
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )
    assert all(score == 1 - distance / MAX_DIFFERENCE for _, score, distance in rows)


def test_similarity_is_null_for_invalid_digests(spark):
    values = [None, "", "ab", "x" * len(reference_digest("")), reference_digest("")]
    scores = (
        table(spark, enumerate(values))
        .coalesce(1)
        .select("doc_id", digest_similarity("text", "text"))
    )
    assert_same_rows(scores, enumerate([None, None, None, None, 1.0]))


def test_edge_case_digests_match_only_for_identical_texts(spark):
    rows = fingerprint_documents(
        with_conflicting_columns(
            table(spark, make_edge_case_documents()), "fingerprint"
        )
    ).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(rows) == len(make_edge_case_documents()) and len(pairs) == len(
        dict(pairs)
    ) == len(set(dict(pairs).values()))
    assert fingerprint_documents(table(spark, [])).collect() == []
