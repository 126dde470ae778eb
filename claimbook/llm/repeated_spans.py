"""Deduplicate passages across a corpus by hashing sliding windows of sentences, called runs.

Each sentence starts one run and ends another, each just long enough to meet the thresholds. Runs from all documents
are matched by hash, and the sentences covered by any occurrence after the first are removed. Only hashes and offsets
go through that shuffle; the texts are read a second time to remove the spans.

A passage may start or end inside a long sentence, or have no sentence terminator at all. Long sentences are therefore
split into clauses at content-defined boundaries, which depend only on nearby words. Runs can also start and end there.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.documents import (
    WORD_PATTERN,
    document_key,
    build_document_key,
    sanitize_text,
)
from claimbook.llm.slabs import split_batches_by_size, buffers, lengths_to_offsets
from claimbook.operators.joins import join_skew_aware
from claimbook.scratch import stage

# A sentence ends at a newline, at a CJK terminator, or at . ! ? plus any closing quotes or brackets before whitespace.
# Trailing whitespace is part of the sentence.
_SENTENCE_END = re.compile(
    r"""(?:\n|[.!?](?:["')\]]|”|’|»)*+\s|。|！|？)\s*+""".encode()
)
_CLAUSE_MARKS = list(b",;:")
_RUNS_SCHEMA = "doc_id long, text_hash long, start int, end int, hash_high long, hash_low long, known_repeat boolean"
_BATCH_BYTES = 4 << 20
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class RunThresholds:
    """Minimum run length: either ``sentences`` whole sentences totalling ``words`` words, or ``long_words`` words.

    The ``words`` threshold avoids false positives on short sentences that appear together by chance. ``long_words``
    catches passages within one or two long sentences, which are split into clauses of at most ``clause_words`` words.
    A repeated passage of ``long_words + 2 * clause_words`` words is removed regardless of alignment, except for at
    most one clause at each end.
    """

    sentences: int = 3
    words: int = 15
    long_words: int = 25
    clause_words: int = 12

    def __post_init__(self) -> None:
        if min(self.sentences, self.words, self.long_words, self.clause_words) < 1:
            raise ValueError(
                "a run must have at least one sentence, and a run and a clause at least one word"
            )

    def shortest_runs(
        self, sentences: np.ndarray, clauses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted ``[start, end)`` word ranges of the shortest runs from and to each clause boundary.

        ``sentences`` and ``clauses`` hold boundaries as word indices, from 0 to the word count. No returned run is
        strictly contained in another.
        """
        n_words = clauses[-1]
        starts = np.concatenate(
            [
                clauses,
                n_words
                - self._shortest_ends(
                    n_words - sentences[::-1], n_words - clauses[::-1]
                ),
            ]
        )
        ends = np.concatenate([self._shortest_ends(sentences, clauses), clauses[::-1]])
        in_bounds = (starts >= 0) & (ends <= n_words)
        return np.divmod(
            _sorted_distinct(starts[in_bounds] * (n_words + 1) + ends[in_bounds]),
            n_words + 1,
        )

    def _shortest_ends(self, sentences: np.ndarray, clauses: np.ndarray) -> np.ndarray:
        sentinel = clauses[-1] + 1
        first_sentence = np.searchsorted(sentences, clauses)
        min_words_index = np.searchsorted(
            sentences, sentences[first_sentence] + self.words
        )
        sentence_ends = np.append(sentences, sentinel).take(
            np.maximum(first_sentence + self.sentences, min_words_index), mode="clip"
        )
        return np.minimum(
            sentence_ends,
            np.append(clauses, sentinel)[
                np.searchsorted(clauses, clauses + self.long_words)
            ],
        )


def find_repeated_runs(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return the spans covered by duplicate runs: the document ``key`` and UTF-8 byte offsets ``start`` and ``end``.

    Within a batch, all but one occurrence of a run are already known to be duplicates. These are merged where they
    overlap or touch, then salted to avoid skew: however common a passage is, the task that ranks its hash receives
    at most one unsalted row per batch.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            yield _hash_runs(batch, thresholds)

    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        sanitize_text("text").cast("binary").alias("text"),
    )
    key = build_document_key(F.col("doc_id"), F.col("text_hash"))
    salt = F.when(F.col("known_repeat"), F.hash("doc_id", "text_hash", "start"))
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash", "start"
    occurrence = F.rank().over(
        Window.partitionBy("hash_high", "hash_low", salt).orderBy(*sort_keys)
    )
    runs = texts.mapInArrow(hash_partition, _RUNS_SCHEMA).withColumn(
        "occurrence", occurrence
    )
    return runs.filter(F.col("known_repeat") | (F.col("occurrence") > 1)).select(
        key.alias("key"), "start", "end"
    )


def remove_repeated_spans(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove runs from ``text`` that meet the thresholds and occur earlier in the same or another document.

    Runs match if they have the same words. Occurrences are ordered by ``doc_id`` (nulls last, ties broken by text
    hash), then by offset. Rows with the same id and text are treated as one document and get the same result.

    All rows and other columns are preserved. Adds or overwrites ``n_removed_chars`` and ``removed_spans``, the sorted,
    disjoint byte ranges removed from the original text. Null text stays null, text without duplicates is unchanged,
    and fully duplicated text becomes empty.
    """
    n_removed = F.coalesce(F.col("n_chars_before") - F.length("text"), F.lit(0)).cast(
        "long"
    )
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_removed_chars", n_removed)
    )
    row = row.withField("removed_spans", F.coalesce("spans", F.array()))
    return (
        _strip_repeated_runs(documents, thresholds)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_spans(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Like :func:`remove_repeated_spans`, but add no columns and drop rows whose text is fully duplicated."""
    retained = _strip_repeated_runs(documents, thresholds).filter(
        F.col("spans").isNull() | F.col("text").rlike(WORD_PATTERN)
    )
    return retained.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _strip_repeated_runs(documents: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return each ``row`` with its deduplicated ``text``, plus ``spans`` and ``n_chars_before`` if any was removed."""
    sorted_endpoints = (
        F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")
    )
    runs_by_doc = (
        find_repeated_runs(documents, thresholds).groupBy("key").agg(*sorted_endpoints)
    )
    spans_by_doc = runs_by_doc.select(
        "key", _merge_overlapping_spans(F.col("start"), F.col("end")).alias("spans")
    )
    keyed_rows = documents.select(
        document_key().alias("key"),
        F.struct("*").withField("text", F.lit("")).alias("row"),
        F.make_valid_utf8("text").cast("binary").alias("bytes"),
    )
    original_text = F.col("bytes").cast("string")
    has_repeats = F.col("spans").isNotNull()
    return join_skew_aware(keyed_rows, stage(spans_by_doc), ["key"], "left").select(
        "row",
        "spans",
        F.when(has_repeats, F.length(original_text)).alias("n_chars_before"),
        F.when(has_repeats, _remove_spans(F.col("bytes"), F.col("spans")))
        .otherwise(original_text)
        .alias("text"),
    )


def _merge_overlapping_spans(starts: Column, ends: Column) -> Column:
    """Merge ranges into disjoint spans. ``starts`` and ``ends`` must each be sorted independently."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans from ``data`` and return the remaining text."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "")


class _WordIndex:
    """Index of words, numbered consecutively across texts. ``sentences`` holds sentence boundaries as word indices."""

    def __init__(self, texts: pa.Array) -> None:
        data, self._bounds = buffers(texts)
        sentence_ends = (
            match.end()
            for span in pairwise(self._bounds)
            for match in _SENTENCE_END.finditer(data, *span)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[np.append(self._bounds, np.fromiter(sentence_ends, np.int64))] = (
            True
        )

        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        self._starts = np.flatnonzero(
            np.append(in_word & (is_boundary[:-1] | ~np.roll(in_word, 1)), True)
        )
        lengths = (
            np.flatnonzero(in_word & (is_boundary[1:] | ~np.roll(in_word, -1)))
            + 1
            - self._starts[:-1]
        )
        # Normalize whitespace so that each word is followed by exactly one space.
        self._plain = np.insert(data[in_word], np.cumsum(lengths), 0x20)
        self._offsets = lengths_to_offsets(lengths + 1)
        self._first_words = np.searchsorted(self._starts, self._bounds)
        self.sentences = _sorted_distinct(
            np.searchsorted(self._starts, np.flatnonzero(is_boundary))
        )

    def clauses(self, max_words: int) -> np.ndarray:
        """Return clause boundaries as word indices.

        In every window of ``max_words`` words, one word ends a clause. In order of priority, it is a word that ends a
        sentence, the first ending in a comma, semicolon or colon, or the first with the minimum hash. This is
        winnowing (Schleimer, Wilkerson and Aiken, 2003), so a passage is split the same way wherever it appears.
        """
        hashes = (
            np.add.reduceat(self._plain, self._offsets[:-1], dtype=np.uint16)
            * np.uint32(0x9E3779B1)
            >> 16
        )
        ranks = np.where(
            np.isin(self._plain[self._offsets[1:] - 2], _CLAUSE_MARKS), 1, hashes + 2
        ).astype(np.int64)
        ranks[self.sentences[1:] - 1] = 0
        ranked_boundaries = np.pad(
            ranks << 32 | np.arange(1, len(ranks) + 1), (0, max_words)
        )
        window_mins = reduce(
            np.minimum,
            (
                ranked_boundaries[shift : shift + len(ranks)]
                for shift in range(max_words)
            ),
        )
        return _sorted_distinct(np.append(self.sentences, window_mins & 0xFFFFFFFF))

    def rows(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return np.searchsorted(self._first_words, word_indices, "right") - 1

    def hashes(self, run_starts: np.ndarray, run_ends: np.ndarray) -> pa.Array:
        """Return the 128-bit hash of each run of words."""
        normalized = self._plain.tobytes()
        digests = bytearray()
        for start, end in zip(
            self._offsets[run_starts].data, self._offsets[run_ends].data
        ):
            digests += xxhash.xxh3_128_digest(normalized[start:end])
        return pa.Array.from_buffers(
            pa.binary(_DIGEST_BYTES), len(run_starts), [None, pa.py_buffer(digests)]
        )

    def byte_ranges(
        self, run_starts: np.ndarray, run_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's byte range in its text, including whitespace after the run or at the start of the text."""
        rows = self.rows(run_starts)
        byte_starts = np.where(
            run_starts == self._first_words[rows],
            0,
            self._starts[run_starts] - self._bounds[rows],
        )
        byte_ends = (
            np.minimum(self._starts[run_ends], self._bounds[rows + 1])
            - self._bounds[rows]
        )
        return byte_starts.astype(np.int32), byte_ends.astype(np.int32)


def _hash_runs(batch: pa.RecordBatch, thresholds: RunThresholds) -> pa.RecordBatch:
    """Deduplicate a batch's rows, then return each run's first occurrence and the merged spans of its repeats."""
    batch = batch.take(
        pc.sort_indices(batch, [("doc_id", "ascending"), ("text_hash", "ascending")])
    )
    keys = [None, *zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())]
    batch = batch.filter(
        pa.array([prev_key != key for prev_key, key in pairwise(keys)])
    )

    word_index = _WordIndex(batch["text"])
    run_starts, run_ends = thresholds.shortest_runs(
        word_index.sentences, word_index.clauses(thresholds.clause_words)
    )
    in_single_text = word_index.rows(run_starts) == word_index.rows(run_ends - 1)
    run_starts = run_starts[in_single_text]
    run_ends = run_ends[in_single_text]
    rows = word_index.rows(run_starts)
    hashes = word_index.hashes(run_starts, run_ends)
    # Dictionary indices follow first-occurrence order, so one that does not raise the running maximum is a duplicate.
    is_new = (
        np.diff(
            np.maximum.accumulate(hashes.dictionary_encode().indices.to_numpy()),
            prepend=-1,
        )
        > 0
    )

    repeats = np.flatnonzero(~is_new)
    is_span_start = (np.diff(rows[repeats], prepend=-1) > 0) | (
        run_starts[repeats] > np.roll(run_ends[repeats], 1)
    )
    run_ends[repeats[is_span_start]] = run_ends[repeats[np.roll(is_span_start, -1)]]
    output_indices = np.append(np.flatnonzero(is_new), repeats[is_span_start])

    byte_starts, byte_ends = word_index.byte_ranges(
        run_starts[output_indices], run_ends[output_indices]
    )
    hash_halves = np.frombuffer(hashes.buffers()[1], np.int64).reshape(-1, 2)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows[output_indices]),
            "text_hash": batch["text_hash"].take(rows[output_indices]),
            "start": byte_starts,
            "end": byte_ends,
            "hash_high": hash_halves[output_indices, 0],
            "hash_low": hash_halves[output_indices, 1],
            "known_repeat": ~is_new[output_indices],
        }
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative values. On nearly sorted input, merge sort beats hash-based ``np.unique``."""
    values = np.sort(values, kind="stable")
    return values[np.diff(values, prepend=-1) > 0]
