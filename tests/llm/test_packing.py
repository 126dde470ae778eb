"""Tests for sequence packing: order matches a token-level round-robin simulation, and all token IDs round-trip."""

import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from claimbook.llm import queries
from claimbook.llm.packing import DeficitRoundRobin, assemble_sequences, pack_documents
from tests.by_hand import group_by_key
from tests.llm.corpus import (
    make_edge_case_documents,
    sample,
    table,
    with_conflicting_columns,
)


def simulate_deficit_round_robin(lengths, weights, window, min_run):
    """Yield (queue, cycle, position) for every token in deficit round-robin order."""
    consumed, deficits, cycle = [0] * len(lengths), [Fraction(0)] * len(lengths), 0
    while active_queues := [
        queue for queue, length in enumerate(lengths) if consumed[queue] < length
    ]:
        for queue in active_queues:
            deficits[queue] += Fraction(
                window * weights[queue], sum(weights[other] for other in active_queues)
            )
            n_tokens = min(
                deficits[queue] // min_run * min_run, lengths[queue] - consumed[queue]
            )
            yield from (
                (queue, cycle, consumed[queue] + offset) for offset in range(n_tokens)
            )
            consumed[queue] += n_tokens
            deficits[queue] -= n_tokens
        cycle += 1


def assert_contiguous(pieces, window):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, window) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= window - piece.offset
        position += piece.length


@pytest.mark.parametrize(("window", "min_run"), [(3, 1), (13, 1), (13, 5), (400, 1)])
def test_schedule_matches_simulated_deficit_round_robin(window, min_run):
    lengths = [900, 40, 0, 1500, 300]
    weights = [1, 4, 9, 1, 2]
    queues, cycles, positions = np.array(
        list(simulate_deficit_round_robin(lengths, weights, window, min_run))
    ).T
    schedule = DeficitRoundRobin(lengths, weights, window, min_run)
    assert (
        schedule.turns(queues, positions, np.ones_like(queues))[1].tolist()
        == cycles.tolist()
    )
    assert schedule.stream_positions(queues, cycles, positions).tolist() == list(
        range(sum(lengths))
    )
    _, turns = schedule.turns(np.array([3]), np.array([7]), np.array([1400]))
    assert turns.tolist() == sorted(set(cycles[queues == 3][7:1407]))


def test_packs_all_sample_tokens_and_preserves_source_proportions_per_window(
    spark, sample_dir, library_ids
):
    documents = sample(sample_dir, "documents")
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert_contiguous(pieces, 2048)
    pieces_by_doc = group_by_key((piece.doc_id, piece) for piece in pieces)
    for document, ids in zip(
        documents, library_ids([row["text"] for row in documents])
    ):
        ids, position = np.array([*ids, 1], "<u4"), 0
        for piece in sorted(pieces_by_doc[document["doc_id"]]):
            assert (piece.start, piece.doc_tokens) == (position, len(ids))
            position += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : position])
        assert position == len(ids)

    totals, window_counts = Counter(), Counter()
    for piece in pieces:
        totals[piece.source] += piece.length
        window_counts[piece.sequence_id, piece.source] += piece.length
    for source, total in totals.items():
        errors = [
            window_counts[n, source] - 2048 * total / totals.total()
            for n in range(totals.total() // 2048)
        ]
        assert np.abs(errors).max() < len(totals) and np.abs(
            np.cumsum(errors)
        ).max() < len(totals)


def test_explicit_proportions_hold_across_partitions_until_queue_is_exhausted(spark):
    rows = [
        (n, " a" * 9, None, source)
        for n, source in enumerate(["web"] * 30 + [None] * 9 + ["x", "y"] * 3)
    ]
    pieces = pack_documents(
        table(spark, rows).repartition(5), window=20, proportions={"web": 1, None: 3}
    ).collect()
    assert_contiguous(pieces, 20)
    token_sources = group_by_key(
        (piece.sequence_id, piece.source)
        for piece in pieces
        for _ in range(piece.length)
    )
    source_counts = [
        (token_sources[n].count(None), token_sources[n].count("web"))
        for n in (*range(7), 8, 20)
    ]
    assert source_counts == [(12, 4)] * 7 + [(0, 10), (0, 20)]


def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, scattered, library_ids, monkeypatch
):
    monkeypatch.setattr("claimbook.llm.packing.MAX_QUEUES", 2)
    rows = make_edge_case_documents()
    pieces = pack_documents(
        with_conflicting_columns(table(spark, rows), "ids", "start"),
        window=1000,
        end_id=70_000,
        min_run=4,
    )
    actual = Counter()
    for sequence in assemble_sequences(pieces, window=1000, pad_id=99_999).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [99_999] * (1000 - sequence.n_tokens)
        for part in sequence.layout:
            actual.update(
                (part.doc_id, part.start + n, ids[part.offset + n])
                for n in range(part.length)
            )
    expected = zip(rows, library_ids([row[1] for row in rows]))
    assert actual == Counter(
        (row[0], *token) for row, ids in expected for token in enumerate([*ids, 70_000])
    )


def test_empty_input_yields_no_pieces_and_power_of_two_length_is_not_padded(spark):
    assert pack_documents(table(spark, [])).collect() == []
    (sequence,) = assemble_sequences(
        pack_documents(table(spark, [(1, None), (2, "")]))
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [1, 1]
