"""A byte-level BPE tokenizer implemented as two vectorized deterministic transducers.

:class:`WordSplitter` reads characters and emits word boundaries. :class:`MergeTransducer` reads the bytes of words,
and each of its transitions is annotated with the tokens it emits and their count. Neither processes a long input
sequentially: the input is split into chunks, each chunk is summarized as a map from entry state to exit state, and
:func:`scan_entry_states` composes these maps to find each chunk's actual entry state.
"""

from array import array
from collections import defaultdict
from collections.abc import Callable
from enum import IntEnum
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimbook.llm.slabs import (
    CharacterTable,
    Slab,
    to_binary_array,
    buffers,
    concat_ranges,
)

CHUNK_SYMBOLS = 32
# The merge transducer clears its transition cache once it exceeds this size. This does not affect results.
MAX_TRANSITIONS = 1 << 20

Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]


def scan_entry_states(
    state_maps: np.ndarray, compose: Combine, apply: Combine
) -> np.ndarray:
    """Compute each chunk's entry state with a work-efficient parallel prefix scan, starting from state 0.

    ``compose(first, second)`` composes state maps pairwise, and ``apply(state_maps, states)`` applies them to states.
    """
    states = np.zeros(len(state_maps), state_maps.dtype)
    if len(state_maps) > 1:
        first = state_maps[:-1:2]
        second = state_maps[1::2]
        composed = np.concatenate(
            [compose(first, second), state_maps[2 * len(first) :]]
        )
        states[::2] = scan_entry_states(composed, compose, apply)
        states[1::2] = apply(first, states[:-1:2])
    return states


# Letters that occur in the contractions 's 't 'm 'd 're 've 'll get their own character classes.
Kind = IntEnum("Kind", "SPACE WHITE DIGIT OTHER QUOTE LETTER STMD RV E L")
State = IntEnum(
    "State", "BETWEEN SPACE WHITE DIGITS OTHERS QUOTE LETTERS QUOTE_RV QUOTE_L", start=0
)

_NAMED_KINDS = {
    " ": Kind.SPACE,
    "'": Kind.QUOTE,
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
}
# Added to a character's kind to end the current text and start a new one at that character.
_RESTART_FLAG = 16
_CUT_HERE, _CUT_ONE_BACK = 1, 2


def _split_step(state: State, kind: Kind, restart: bool) -> tuple[State, int]:
    """Return the next state and bit flags for the word boundaries that this character confirms.

    A word is a contraction; a run of letters, of digits or of other symbols with at most one leading space; or a
    run of whitespace, excluding its last character if more text follows.
    """
    new_word_state = State.LETTERS if kind >= Kind.LETTER else State(kind)
    if state in (State.QUOTE_RV, State.QUOTE_L):
        if not restart and kind == (Kind.E if state == State.QUOTE_RV else Kind.L):
            return State.BETWEEN, 0
        next_state, cut_flags = _split_step(State.LETTERS, kind, restart)
        return next_state, cut_flags | _CUT_ONE_BACK
    if restart:
        return new_word_state, _CUT_HERE
    if state == State.QUOTE:
        contraction_states = {
            Kind.STMD: State.BETWEEN,
            Kind.RV: State.QUOTE_RV,
            Kind.L: State.QUOTE_L,
        }
        return (
            (contraction_states[kind], 0)
            if kind in contraction_states
            else _split_step(State.OTHERS, kind, restart)
        )
    run_state = State.OTHERS if kind == Kind.QUOTE else new_word_state
    if state in (State.SPACE, State.WHITE):
        if kind in (Kind.SPACE, Kind.WHITE):
            return new_word_state, 0
        return (
            (run_state, _CUT_ONE_BACK)
            if state == State.SPACE
            else (new_word_state, _CUT_ONE_BACK | _CUT_HERE)
        )
    return (run_state, 0) if run_state == state else (new_word_state, _CUT_HERE)


class WordSplitter:
    """Pre-tokenizes text into the words within which BPE merges apply.

    There are fewer than twenty distinct state maps across all possible chunks. They are assigned ids up front, so a
    chunk's map fits in one byte and composing two maps is a table lookup.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._kinds = CharacterTable(self._kind, np.uint8)
        self._cuts, self._product, self._exit = np.zeros((3, 256, 256), np.uint8)
        self._map_of_symbol = np.zeros(256, np.uint8)

        map_ids: dict[tuple[int, ...], int] = {}
        for kind in Kind:
            for restart_flag in (0, _RESTART_FLAG):
                exit_states, cut_flags = zip(
                    *(_split_step(state, kind, bool(restart_flag)) for state in State)
                )
                self._cuts[kind + restart_flag, : len(State)] = cut_flags
                self._map_of_symbol[kind + restart_flag] = map_ids.setdefault(
                    exit_states, len(map_ids)
                )
        n_known = 0
        while n_known < len(map_ids):
            known_maps, n_known = list(map_ids), len(map_ids)
            for first_id, first in enumerate(known_maps):
                self._exit[first_id, : len(State)] = first
                for second_id, second in enumerate(known_maps):
                    self._product[first_id, second_id] = map_ids.setdefault(
                        tuple(second[s] for s in first), len(map_ids)
                    )

    def borders(self, slab: Slab, atomic_spans: list[tuple[int, int]]) -> np.ndarray:
        """Return the byte offsets of all word starts and the slab's end. Each of ``atomic_spans`` is its own word."""
        positions = np.flatnonzero(np.append(slab.starts_character(), True))
        symbols = np.append(self._kinds.translate(slab), np.uint8(Kind.OTHER))
        atomic_spans = np.searchsorted(
            positions, np.array(atomic_spans, np.int64).reshape(-1, 2)
        )
        symbols[
            concat_ranges(atomic_spans[:, 0], atomic_spans[:, 1] - atomic_spans[:, 0])
        ] = Kind.OTHER
        symbols[
            np.append(atomic_spans, np.searchsorted(positions, slab.offsets))
        ] |= _RESTART_FLAG

        states = scan_entry_states(
            self._map_of_symbol.take(symbols),
            _make_table_lookup(self._product),
            _make_table_lookup(self._exit),
        )
        cut_flags = _make_table_lookup(self._cuts)(symbols, states)
        cut_flags[:-1] |= cut_flags[1:] // _CUT_ONE_BACK
        return positions.take(np.flatnonzero((cut_flags & _CUT_HERE).view(bool)))

    def _kind(self, character: str) -> int:
        """Classify a character with the tokenizer's own pattern, since Unicode versions differ on what a letter is."""
        for members, kind in _NAMED_KINDS.items():
            if character in members:
                return kind
        for example, kind in (("a", Kind.LETTER), ("0", Kind.DIGIT), ("!", Kind.OTHER)):
            if len(self._pre_tokenizer.pre_tokenize_str(example + character)) == 1:
                return kind
        return Kind.WHITE


def _make_table_lookup(table: np.ndarray) -> Combine:
    return lambda rows, columns: table.take(rows.astype(np.uint16) << 8 | columns)


_START, _END_OF_WORD, _SYMBOL_BITS = 0, 256, 9


class MergeTransducer:
    """Applies the BPE merges to words, one byte per transition.

    A state holds the pending bytes whose tokenization may still change. For any continuation of a word, the current
    token starts where the remaining bytes are a prefix of some token, and the text before a token boundary is
    tokenized independently. Boundaries shared by all these candidate segmentations are therefore final, and the
    transition emits the tokens before them. The full table would be enormous, so transitions are compiled lazily.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._model = tokenizer.model
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._beginnings = {
            token[:length] for token in vocabulary for length in range(1, len(token))
        }
        # Vocabulary files encode visible Latin-1 bytes as themselves and the rest as code points starting at 256.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        self._spelling = [
            chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
            for byte in range(256)
        ] + [""]
        self._forget()

    def transduce(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated transition ids of all words and the token count of each word."""
        if len(self._targets) > MAX_TRANSITIONS:
            self._forget()
        data, offsets = buffers(words)
        symbols = np.insert(data.astype(np.uint16), offsets[1:], _END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))

        n_chunks = -(-np.diff(offsets) // CHUNK_SYMBOLS)
        starts = (
            np.repeat(offsets[:-1], n_chunks)
            + concat_ranges(np.zeros_like(n_chunks), n_chunks) * CHUNK_SYMBOLS
        )
        chunks = to_binary_array(symbols, np.append(starts, len(symbols)))
        entry_states = np.full(len(chunks), _START)
        if (in_long_word := np.repeat(n_chunks > 1, n_chunks)).any():
            entry_states[in_long_word] = self._entry_states(chunks.filter(in_long_word))
        transitions, _ = self._run(chunks, entry_states)
        return transitions, np.add.reduceat(
            _as_int_array(self._n_emitted).take(transitions), offsets[:-1]
        )

    def emitted(self, transitions: np.ndarray) -> np.ndarray:
        """Return the token ids emitted by the given transitions."""
        transitions = transitions[_as_int_array(self._n_emitted).take(transitions) > 0]
        return _as_int_array(self._ids).take(
            concat_ranges(
                _as_int_array(self._first_emitted).take(transitions),
                _as_int_array(self._n_emitted).take(transitions),
            )
        )

    def _entry_states(self, chunks: pa.Array) -> np.ndarray:
        """Compute the entry states of consecutive chunks.

        A chunk's map covers the start state and all exit states of the preceding maps. Identical chunks share a map.
        """
        encoded = chunks.dictionary_encode()
        chunk_ids = encoded.indices.to_pylist()
        successors = defaultdict(set)
        for chunk_id, next_id in pairwise(chunk_ids):
            successors[chunk_id].add(next_id)
        state_maps: list[dict[int, int]] = [{} for _ in encoded.dictionary]
        worklist = [(chunk_id, _START) for chunk_id in range(len(state_maps))]
        while worklist:
            pending_ids, entry_states = np.array(worklist).T
            exit_states = self._run(encoded.dictionary.take(pending_ids), entry_states)[
                1
            ].tolist()
            for (chunk_id, entry_state), state in zip(worklist, exit_states):
                state_maps[chunk_id][entry_state] = state
            reached = {
                (next_id, state)
                for (chunk_id, _), state in zip(worklist, exit_states)
                for next_id in successors[chunk_id]
            }
            worklist = [
                (chunk_id, state)
                for chunk_id, state in reached
                if state not in state_maps[chunk_id]
            ]

        # For the scan, encode each state as its index among its chunk's entry states.
        domains = [list(state_map) for state_map in state_maps]
        table = np.zeros((len(chunk_ids), max(map(len, domains))), np.int32)
        for row, (chunk_id, next_id) in zip(table, pairwise(chunk_ids)):
            row[: len(state_maps[chunk_id])] = [
                domains[next_id].index(state) for state in state_maps[chunk_id].values()
            ]
        state_indices = scan_entry_states(
            table,
            lambda first, second: np.take_along_axis(second, first, axis=1),
            lambda rows, states: rows[np.arange(len(rows)), states],
        )
        return np.array(
            [
                domains[chunk_id][index]
                for chunk_id, index in zip(chunk_ids, state_indices)
            ]
        )

    def _run(
        self, chunks: pa.Array, entry_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks through the transducer in lockstep. Return each symbol's transition and the exit states."""
        data, offsets = buffers(chunks)
        symbols = data.view(np.uint16)
        offsets = offsets // 2
        lengths = np.diff(offsets).astype(np.uint16)
        order = np.argsort(lengths, kind="stable")
        positions = offsets[order]
        states = entry_states[order].astype(np.int64)
        transitions = np.empty(len(symbols), np.int32)
        for step, n_done in enumerate(np.cumsum(np.bincount(lengths))[:-1]):
            cursors = positions[n_done:] + step
            transitions[cursors] = step_transitions = self._transitions(
                states[n_done:] << _SYMBOL_BITS | symbols.take(cursors)
            )
            states[n_done:] = _as_int_array(self._targets).take(step_transitions)
        return transitions, _as_int_array(self._targets).take(
            transitions[offsets[1:] - 1]
        )

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Return the transition id for each packed (state, symbol) key, compiling any that are missing."""
        transition_ids = self._numbers.find(keys)
        if (missing := np.flatnonzero(transition_ids < 0)).size:
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            transition_ids[missing] = len(self._targets) + inverse
            self._numbers.append(new_keys)
            for key in new_keys.tolist():
                self._compile(*divmod(key, 1 << _SYMBOL_BITS))
        return transition_ids

    def _compile(self, state: int, symbol: int) -> None:
        """Add a transition. Each candidate is a bitmask of token boundaries whose last token may still grow."""
        text = self._pending[state] + self._spelling[symbol]
        ids, boundary_mask, end = [], 1, 0
        for token in self._model.tokenize(text):
            ids.append(token.id)
            end += len(token.value)
            boundary_mask |= 1 << end
        final_mask = boundary_mask
        candidates = [boundary_mask]
        if symbol != _END_OF_WORD:
            for candidate in self._alternatives[state]:
                if text[candidate.bit_length() - 1 :] in self._beginnings:
                    candidates.append(candidate)
                    final_mask &= candidate

        n_tokens = final_mask.bit_count() - 1
        n_bytes = final_mask.bit_length() - 1
        target = self._states.setdefault(suffix := text[n_bytes:], len(self._pending))
        if target == len(self._pending):
            self._pending.append(suffix)
            self._alternatives.append(
                tuple([candidate >> n_bytes for candidate in candidates])
            )
        self._targets.append(target)
        self._n_emitted.append(n_tokens)
        self._first_emitted.append(len(self._ids))
        self._ids.extend(ids[:n_tokens])

    def _forget(self) -> None:
        self._states, self._pending, self._alternatives = {"": _START}, [""], [(1,)]
        self._numbers = _KeyIndexer()
        self._targets, self._n_emitted, self._first_emitted, self._ids = (
            array("i") for _ in range(4)
        )


def _as_int_array(values: array) -> np.ndarray:
    return np.frombuffer(values, np.intc)


class _KeyIndexer:
    """A vectorized hash table with linear probing that assigns sequential ids to keys in insertion order."""

    def __init__(self) -> None:
        self._size = 0
        self._allocate(16)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or -1 if it is missing."""
        return self._numbers.take(self._slots(keys))

    def append(self, keys: np.ndarray) -> None:
        """Insert keys and assign their ids. Keys must be distinct and not already present."""
        ids = np.arange(self._size, self._size + len(keys))
        self._size += len(keys)
        if 3 * self._size > len(self._keys):
            occupied = self._keys >= 0
            keys = np.append(self._keys[occupied], keys)
            ids = np.append(self._numbers[occupied], ids)
            self._allocate((3 * self._size).bit_length())
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._numbers[slots[inserted]] = ids[inserted]
            keys, ids = keys[~inserted], ids[~inserted]

    def _allocate(self, bits: int) -> None:
        self._bits = bits
        self._keys, self._numbers = np.full(1 << bits, -1, np.int64), np.full(
            1 << bits, -1, np.int32
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot that holds each key, or the empty slot where it would be inserted."""
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - self._bits)
        ).view(np.int64)
        probing = np.flatnonzero(self._keys.take(slots) != keys)
        while probing.size:
            stored_keys = self._keys.take(slots[probing])
            probing = probing[(stored_keys >= 0) & (stored_keys != keys[probing])]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return slots
