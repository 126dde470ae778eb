"""Tests for the compiled tokenizer against the reference tokenizer library."""

import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimbook.llm import queries
from claimbook.llm.tokens import DEFAULT_TOKENIZER, CompiledTokenizer, count_tokens
from claimbook.llm.transducers import scan_entry_states
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_edge_case_documents,
    random_text,
    sample,
    table,
    with_conflicting_columns,
)

FRAGMENTS = (
    *"'strvel \n\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}é1²!中",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
)


@pytest.fixture(scope="module")
def assert_agrees(tokenizer_dir, library_ids):
    tokenizer = CompiledTokenizer((tokenizer_dir / DEFAULT_TOKENIZER).read_text())

    def assert_matches_library(texts):
        expected = library_ids(texts)
        array = pa.array(texts, pa.string())
        ids, sizes = tokenizer.encode(array)
        assert (
            tokenizer.count(array).tolist()
            == sizes.tolist()
            == list(map(len, expected))
        )
        assert ids.tolist() == [
            token_id for token_ids in expected for token_id in token_ids
        ]

    return assert_matches_library


@pytest.mark.parametrize("n_chunks", [0, 1, 2, 7, 64, 1001])
def test_prefix_scan_matches_sequential_scan(n_chunks):
    transitions = np.random.default_rng(0).permuted(
        np.tile(np.arange(5), (n_chunks, 1)), axis=1
    )
    entry_states = scan_entry_states(
        transitions,
        lambda first, second: np.take_along_axis(second, first, 1),
        lambda rows, states: rows[range(len(states)), states],
    )
    assert (
        entry_states.tolist()
        == list(accumulate(transitions, lambda state, row: row[state], initial=0))[:-1]
    )


def test_tokenizes_all_short_combinations_of_edge_case_fragments(assert_agrees):
    assert_agrees(
        [
            None,
            *(
                "".join(parts)
                for n in range(4)
                for parts in product(FRAGMENTS, repeat=n)
            ),
        ]
    )
    assert_agrees(["".join(parts) for parts in product("'lre \n!", repeat=5)])


@settings(database=None, deadline=None)
@given(st.lists(st.text(), max_size=5))
def test_tokenizes_arbitrary_unicode(assert_agrees, texts):
    assert_agrees(texts)


def test_tokenizes_multi_chunk_words_whose_tokens_depend_on_first_byte(assert_agrees):
    random_word = "".join(random.Random(0).choices("abcdeth", k=20_000))
    assert_agrees(
        [
            "b" + "a" * 100_001,
            " " + "=" * 9_999,
            " " * 5_000 + "x",
            "中文字" * 3_000,
            "the" * 999,
            random_word,
        ]
    )


def test_small_slabs_and_small_transition_cache_do_not_change_tokens(
    assert_agrees, monkeypatch
):
    monkeypatch.setattr("claimbook.llm.tokens.TOKEN_SLAB_BYTES", 5)
    monkeypatch.setattr("claimbook.llm.transducers.MAX_TRANSITIONS", 50)
    monkeypatch.setattr("claimbook.llm.transducers.CHUNK_SYMBOLS", 3)
    assert_agrees(
        ["".join(random.Random(0).choices(FRAGMENTS, k=3000)), "", random_text(0, 100)]
    )


def test_sample_token_counts_match_library(spark, sample_dir, library_ids):
    documents = sample(sample_dir, "documents")
    sizes = map(len, library_ids([row["text"] for row in documents]))
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 1024)
        for row, n in zip(documents, sizes)
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_empty_input(spark, library_ids):
    rows = make_edge_case_documents()
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows), "n_tokens")
    ).select("doc_id", "n_tokens")
    assert_same_rows(counts_df, [(row[0], len(*library_ids([row[1]]))) for row in rows])
    assert count_tokens(table(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="normalizer"):
        count_tokens(table(spark, []), str(tokenizer_dir / "word_bpe_49k.json"))
