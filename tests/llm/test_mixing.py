"""Tests for source mixing: targets match a reference, and blocks, documents and the usage report are consistent."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimbook.llm import queries
from claimbook.llm.mixing import mix_sources, permuted
from tests.by_hand import group_by_key
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    sample,
    count_shuffles_above_first_scan,
    table,
    with_conflicting_columns,
)
from tests.meter import get_executed_plan


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: 1 + i % 3 for i, name in enumerate(names)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = {
            name: 3 * sizes[name] for name in weights if shares[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | shares
        capped, weights = capped | over_cap, {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def assert_meets_targets(usage, documents):
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in documents
    ]
    sizes = {
        source: sum(counts)
        for source, counts in group_by_key(
            (row[2], row[1]) for row in doc_sizes
        ).items()
    }
    targets = compute_redistributed_targets(sizes)
    expected = [
        (doc_id, size, sizes[source], float(targets[source]), source)
        for doc_id, size, source in doc_sizes
    ]
    assert_same_rows([(*row[:4], row.source) for row in usage], expected)
    for source, rows in group_by_key((row.source, row) for row in usage).items():
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 0.5
        epochs = targets[source] // max(sizes[source], 1)
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in rows
        )


def test_permutations_are_bijections_that_differ_by_key(spark):
    cases = spark.createDataFrame(
        [(size, key) for size in (1, 2, 7, 64, 500) for key in (0, 1)],
        "size long, key long",
    )
    cases = cases.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    )
    rows = cases.select(
        "*", permuted(F.col("number"), F.col("size"), F.col("key"))
    ).collect()
    permutations = group_by_key((row[:2], row[3]) for row in sorted(rows))
    assert all(
        sorted(permutation) == list(range(size))
        for (size, _), permutation in permutations.items()
    )
    assert sum(map(int.__eq__, permutations[500, 0], permutations[500, 1])) < 10
    assert 100 < sum(position < 250 for position in permutations[500, 0][:250]) < 150


def test_sample_mix_meets_targets(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"], row["source"])
        for row in sample(sample_dir, "documents")
    ]
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), documents)


def test_outputs_are_consistent_for_edge_case_rows_with_capped_sources(
    spark, scattered
):
    rows = [*make_edge_case_documents(), (20, None, None, "void")]
    mixture = mix_sources(
        with_conflicting_columns(table(spark, rows), "taken"),
        (1, 2, 3),
        block_words=500,
        shard_blocks=16,
    )
    usage, documents = mixture.usage().collect(), mixture.documents()
    assert_meets_targets(usage, [(row[0], row[1], row[3]) for row in rows])
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(documents)
    )
    assert (
        count_shuffles_above_first_scan(documents) == 2
    ), "one to join the texts, and one to put them in order"

    documents = documents.collect()
    word_counts = Counter(
        (row.source, word) for row in documents for word in row.text.split()
    )
    assert word_counts == Counter(
        (row.source, word) for row in mixture.blocks().collect() for word in row.words
    )
    assert word_counts.total() == sum(row.taken for row in usage)
    assert [row.text for row in documents if row.doc_id == 8] == [rows[7][1]] * 6
    assert all(
        row[name] == {"own": name} for row in documents for name in CONFLICTING_COLUMNS
    )


def test_shards_are_full_randomly_mixed_and_independent_of_partitioning(spark):
    rows = [
        (n, " ".join(f"{n}-{word}" for word in range(n % 9)), None, "abc"[n % 3])
        for n in range(1000)
    ]
    weights = {"a": 1, "c": 3}
    settings = {"block_words": 4, "shard_blocks": 40}
    mixture = mix_sources(table(spark, rows), weights, **settings)
    reordered = mix_sources(table(spark, rows[::-1]).coalesce(1), weights, **settings)
    blocks = sorted(mixture.blocks().collect())
    assert (
        blocks == sorted(reordered.blocks().collect())
        and mixture.documents().collect() == reordered.documents().collect()
    )
    assert [block[:2] for block in blocks] == [
        divmod(position, 40) for position in range(len(blocks))
    ]
    assert sum(len(block.words) != 4 for block in blocks) <= 3
    words_by_source = group_by_key(
        (block.source, word) for block in blocks for word in block.words
    )
    source_stats = {
        source: (len(words), max(Counter(words).values()))
        for source, words in words_by_source.items()
    }
    assert source_stats == {"a": (999, 1), "c": (2997, 2)}
    counts = Counter(block.shard for block in blocks if block.source == "a")
    assert sum((counts[shard] - 10) ** 2 for shard in range(25)) / 25 == pytest.approx(
        40 * 0.25 * 0.75, rel=0.7
    )


def test_empty_input_yields_empty_mix(spark):
    assert mix_sources(table(spark, []), (1, 2, 3)).usage().collect() == []
