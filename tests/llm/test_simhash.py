"""Tests for SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from claimbook.llm import queries
from claimbook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
    simhash,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    random_text,
    sample,
    count_shuffles_above_first_scan,
    table,
    with_conflicting_columns,
)

MASK_64 = (1 << 64) - 1


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_duplicate_groups(documents):
    """Return each document's ID, its fingerprint and the smallest ID in its near-duplicate group."""
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in documents}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    return [
        (doc_id, bits, min(groups[doc_id])) for doc_id, bits in fingerprints.items()
    ]


def test_fingerprints_match_reference_for_short_and_multi_slab_texts(
    spark, monkeypatch
):
    monkeypatch.setattr("claimbook.llm.slabs.SLAB_BYTES", 4)
    texts = [
        None,
        "",
        " \v",
        "One",
        "one \t\f TWO",
        "É é\xa0x y",
        "a b c d",
        "a a a a a b",
        " " * 30 + "x",
    ]
    texts.append(random_text(0, 200))
    actual = table(spark, enumerate(texts)).select("text", simhash("text")).collect()
    assert {text: value & MASK_64 for text, value in actual} == {
        text: reference_simhash(text) for text in texts
    }


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_finds_each_pair_once_when_most_fingerprints_share_a_section(
    spark, monkeypatch, radius
):
    monkeypatch.setattr("claimbook.llm.simhash.SECTION_SIZE", 50)
    monkeypatch.setattr("claimbook.llm.simhash.TILE_SIZE", 30)
    rng, values = random.Random(0), set()
    for centre, n_variants in (
        (0, 40),
        (MASK_64, 40),
        (rng.getrandbits(64), 600),
        (rng.getrandbits(64), 40),
    ):
        for _ in range(n_variants):
            value = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randrange(4))
            )
            values.add(value - (value >> 63 << 64))
    expected = [
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) & MASK_64).bit_count() <= radius
    ]
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    assert_same_rows(find_near_duplicate_pairs(fingerprints, radius), expected)


def test_sample_groups_match_reference(spark, sample_dir):
    expected = reference_duplicate_groups(
        (row["doc_id"], row["text"]) for row in sample(sample_dir, "documents")
    )
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        [(n, f"{bits:016x}", group_id) for n, bits, group_id in expected],
    )


def test_groups_texts_transitively_beyond_hamming_radius(spark):
    words = random_text(0, 1000).split()
    rows = [
        (start * 37 % 101, " ".join(words[2 * start : 2 * start + 800]))
        for start in range(100)
    ]
    expected = reference_duplicate_groups(rows)
    fingerprints = {doc_id: bits for doc_id, bits, _ in expected}
    assert any(
        (bits ^ fingerprints[group_id]).bit_count() > 2
        for _, bits, group_id in expected
    )
    assert_same_rows(
        find_near_duplicate_groups(table(spark, rows)).drop("fingerprint"),
        [row[::2] for row in expected],
    )


def test_deduplicates_edge_case_rows_to_one_per_group(spark, scattered):
    rows = make_edge_case_documents()
    duplicates = [
        (50, rows[6][1].upper() + " more"),
        (None, rows[0][1]),
        *((100 + n, rows[1][1]) for n in range(30)),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(table(spark, [*rows, *duplicates]), "fingerprint")
    )
    assert count_shuffles_above_first_scan(result) == 1
    deduped_rows = result.collect()
    assert_same_rows(
        [row[:4] for row in deduped_rows],
        [rows[n] for n in (0, 1, 2, 5, 6, 7, 9, 10, 11, 13)],
    )
    assert all(
        row[name] == {"own": name}
        for row in deduped_rows
        for name in (*CONFLICTING_COLUMNS, "fingerprint")
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    rows = [(None, "a"), (5, "A"), (5, "A"), (None, "b"), (7, None), (6, " ")]
    expected = [(None, 5), (5, 5), (5, 5), (None, None), (7, 6), (6, 6)]
    assert_same_rows(
        find_near_duplicate_groups(table(spark, rows)).drop("fingerprint"), expected
    )
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
