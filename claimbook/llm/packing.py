"""Pack documents into fixed-length token windows, mixing all sources in set proportions.

Each source is a token queue. Deficit round-robin merges the queues into one stream, which is split into windows.
A queue's deficit depends only on the cycle number, so each task can compute the deficits carried into its part of
the stream and split its documents independently. Texts are tokenized once, and tokens are not shuffled until
:func:`assemble_sequences` groups the pieces of each window.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.documents import sanitize_text
from claimbook.llm.slabs import (
    to_binary_array,
    split_batches_by_size,
    buffers,
    lengths_to_offsets,
    concat_ranges,
)
from claimbook.llm.tokens import TOKEN_SLAB_BYTES, SharedTokenizer
from claimbook.operators.joins import join_skew_aware
from claimbook.scratch import stage

# Default limit on the number of sources with a dedicated queue. Smaller sources share one additional queue.
MAX_QUEUES = 127

_TOKENIZED_SCHEMA = "doc_id long, source string, slice int, before_in_slice long, doc_tokens long, ids binary"
_PIECES_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SPLIT_BATCH_BYTES = 2 << 20


class DeficitRoundRobin:
    """Deficit round-robin schedule for interleaving token queues.

    In each cycle, every queue is credited its quantum and spends the credit on whole runs of ``min_run`` tokens. The
    remainder is its deficit, which carries over to the next cycle. The quanta sum to one window. Once a queue is
    exhausted, its quantum is redistributed to the others by weight, starting from the next cycle.
    """

    def __init__(
        self,
        lengths: Sequence[int],
        weights: Sequence[float],
        window: int,
        min_run: int = 1,
    ) -> None:
        self._lengths = np.array(lengths, np.int64)
        self._weights = np.array(weights, float)
        self._min_run = min_run
        queues = np.arange(len(lengths))
        exhausted_at = -(-self._lengths // min_run) * min_run / self._weights
        # A phase ends when a queue is exhausted. The clock is the credit accumulated by a queue of weight 1.
        phases, self._n_cycles, clock = [], 0, 0.0
        while (is_active := self._served_at(queues, clock) < self._lengths).any():
            tick = window / self._weights[is_active].sum()
            phases.append((self._n_cycles, clock, tick))
            n_cycles = max(1, math.ceil((exhausted_at[is_active].min() - clock) / tick))
            self._n_cycles = self._n_cycles + n_cycles
            clock = clock + n_cycles * tick
        self._first_cycles, self._clocks, self._ticks = (
            np.array(phases, float).reshape(-1, 3).T
        )

    def served(self, queues: np.ndarray, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens served from each queue before the given cycle."""
        return self._served_at(queues, self._clock(cycles))

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(range_indices, cycles)``, listing in order the cycles that serve each range of queued tokens."""
        # The probe stride is smaller than the shortest turn, so no turn is missed.
        strides = (
            np.maximum(self._weights * self._ticks[0] // self._min_run - 1, 1).astype(
                np.int64
            )
            * self._min_run
        )
        n_probes = (sizes - 1) // strides[queues] + 2
        range_indices = np.repeat(np.arange(len(sizes)), n_probes)
        queues = queues[range_indices]
        offsets = np.minimum(
            concat_ranges(np.zeros_like(sizes), n_probes) * strides[queues],
            sizes[range_indices] - 1,
        )
        positions = starts[range_indices] + offsets
        cycles = np.zeros(len(range_indices), np.int64)
        for bit in reversed(range(self._n_cycles.bit_length())):
            cycles[self.served(queues, cycles + (1 << bit)) <= positions] += 1 << bit
        is_new_turn = (np.diff(range_indices, prepend=-1) != 0) | (
            np.diff(cycles, prepend=-1) != 0
        )
        return range_indices[is_new_turn], cycles[is_new_turn]

    def stream_positions(
        self, queues: np.ndarray, cycles: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Map the queue positions of tokens served in the given cycles to positions in the merged stream."""
        before = self._clock(cycles)
        after = self._clock(cycles + 1)
        for other in range(len(self._lengths)):
            positions = positions + (queues != other) * self._served_at(
                other, np.where(other < queues, after, before)
            )
        return positions

    def _clock(self, cycles: np.ndarray) -> np.ndarray:
        phase = np.searchsorted(self._first_cycles, cycles, "right") - 1
        return (
            self._clocks[phase]
            + (cycles - self._first_cycles[phase]) * self._ticks[phase]
        )

    def _served_at(
        self, queues: np.ndarray | int, clock: np.ndarray | float
    ) -> np.ndarray:
        n_runs = (self._weights[queues] * clock / self._min_run).astype(np.int64)
        return np.minimum(self._lengths[queues], n_runs * self._min_run)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 2048,
    end_id: int = 1,
    proportions: Mapping[str | None, float] | None = None,
    min_run: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``window``-token sequences.

    Returns one row per piece: ``doc_id``, ``source``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``offset`` in sequence ``sequence_id``, and its ``ids`` as little-endian 32-bit integers. Each
    token belongs to exactly one piece, and every sequence except the last is full. Documents are queued in storage
    order.

    By default, a source's share of each window equals its share of all tokens, so all queues are exhausted together.
    If given, ``proportions`` sets the source weights, and unlisted sources share one queue with the smallest listed
    weight. A larger ``min_run`` produces longer pieces, but the proportions then hold across several windows rather
    than within each one.

    Null or empty text is encoded as just ``end_id``, and a null source is treated as a regular source. Rows with null
    or duplicate ids are still packed. Other columns are not read. Empty input produces empty output.
    """
    if (
        window < 1
        or min_run < 1
        or any(weight <= 0 for weight in (proportions or {}).values())
    ):
        raise ValueError("window, min_run and all proportions must be positive")
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    id_dtype = np.dtype("<u2" if max(tokenizer.largest_id, end_id) < 1 << 16 else "<u4")
    tokenized = stage(_tokenize(documents, tokenizer, end_id, id_dtype))

    token_counts = tokenized.groupBy("slice", "source").agg(
        F.sum("doc_tokens").alias("n_tokens")
    )
    sources, lengths, weights = _plan_queues(token_counts, proportions)
    schedule = DeficitRoundRobin(lengths, weights, window, min_run)
    queued = join_skew_aware(
        tokenized,
        stage(_queue_offsets(token_counts, sources)),
        ["slice", "source"],
        null_safe=True,
    )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "ids", _SPLIT_BATCH_BYTES):
            yield _split_into_pieces(batch, schedule, window, id_dtype)

    position = (F.col("before_slice") + F.col("before_in_slice")).alias("position")
    return queued.select(
        "doc_id", "source", "queue", position, "doc_tokens", "ids"
    ).mapInArrow(split_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Group pieces into one row per sequence, with ``n_tokens``, the concatenated ``ids`` and the piece ``layout``.

    The ids keep the pieces' encoding and are padded to ``window`` tokens, unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            concatenated_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("layout"),
    )


def _tokenize(
    documents: DataFrame, tokenizer: SharedTokenizer, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize each document and record its token offset within its source and partition (``slice``)."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_by_source: Counter[str | None] = Counter()
        for batch in split_batches_by_size(batches, "text", TOKEN_SLAB_BYTES):
            ids, sizes = tokenizer.compiled().encode(batch["text"])
            ids = np.insert(ids.astype(id_dtype), np.cumsum(sizes), end_id)
            sizes = sizes + 1
            doc_offsets = []
            for source, size in zip(batch["source"].to_pylist(), sizes.tolist()):
                doc_offsets.append(tokens_by_source[source])
                tokens_by_source[source] += size
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "source": batch["source"],
                    "slice": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "before_in_slice": doc_offsets,
                    "doc_tokens": sizes,
                    "ids": to_binary_array(ids, lengths_to_offsets(sizes)),
                }
            )

    columns = (
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        sanitize_text("text").alias("text"),
    )
    return documents.select(*columns).mapInArrow(tokenize_partition, _TOKENIZED_SCHEMA)


def _plan_queues(
    token_counts: DataFrame, proportions: Mapping[str | None, float] | None
) -> tuple[list[str | None], list[int], list[float]]:
    """Return the sources with a dedicated queue, and the lengths and weights of all queues (shared queue last)."""
    per_source = token_counts.rollup("source").agg(
        F.sum("n_tokens").alias("n"), (F.grouping("source") == 1).alias("is_all")
    )
    if proportions:
        per_source = per_source.filter(
            F.col("is_all") | (_queue_index(list(proportions)) < len(proportions))
        )
    n_dedicated = len(proportions) if proportions else MAX_QUEUES
    top_rows = per_source.orderBy(F.desc("is_all"), F.desc("n"), "source").take(
        1 + n_dedicated
    )
    sources = [row.source for row in top_rows[1:]]
    lengths = [row.n for row in top_rows[1:]]
    lengths.append(sum(row.n for row in top_rows[:1]) - sum(lengths))
    if proportions:
        return (
            sources,
            lengths,
            [*(proportions[source] for source in sources), min(proportions.values())],
        )
    return sources, lengths, [max(length, 1) for length in lengths]


def _queue_index(sources: list[str | None]) -> Column:
    source_cases = (
        F.when(F.col("source").eqNullSafe(source), queue)
        for queue, source in enumerate(sources)
    )
    return F.coalesce(*source_cases, F.lit(len(sources)))


def _queue_offsets(token_counts: DataFrame, sources: list[str | None]) -> DataFrame:
    """Return the queue index and the starting token offset in that queue for each (slice, source) pair."""
    token_counts = token_counts.withColumn("queue", _queue_index(sources))
    slice_totals = token_counts.groupBy("queue", "slice").agg(
        F.sum("n_tokens").alias("n")
    )
    slice_offset = F.sum("n").over(
        Window.partitionBy("queue").orderBy("slice")
    ) - F.col("n")
    source_offset = F.sum("n_tokens").over(
        Window.partitionBy("queue", "slice").orderBy("source")
    ) - F.col("n_tokens")
    joined = token_counts.join(
        slice_totals.withColumn("earlier", slice_offset), ["queue", "slice"]
    )
    return joined.select(
        "slice",
        "source",
        "queue",
        (F.col("earlier") + source_offset).alias("before_slice"),
    )


def _split_into_pieces(
    batch: pa.RecordBatch, schedule: DeficitRoundRobin, window: int, id_dtype: np.dtype
) -> pa.RecordBatch:
    """Split documents at window boundaries and wherever the schedule switches to another queue."""
    queues, doc_starts, sizes = (
        batch[name].to_numpy() for name in ("queue", "position", "doc_tokens")
    )
    rows, cycles = schedule.turns(queues, doc_starts, sizes)
    queue_pos = np.maximum(schedule.served(queues[rows], cycles), doc_starts[rows])
    stream_pos = schedule.stream_positions(queues[rows], cycles, queue_pos)

    is_piece_start = (np.diff(rows, prepend=-1) != 0) | (
        np.diff(stream_pos - queue_pos, prepend=-1) != 0
    )
    rows, starts, stream_pos = (
        rows[is_piece_start],
        (queue_pos - doc_starts[rows])[is_piece_start],
        stream_pos[is_piece_start],
    )
    batch_offsets = lengths_to_offsets(sizes)
    lengths = np.diff(batch_offsets[rows] + starts, append=batch_offsets[-1])

    n_windows = (stream_pos + lengths - 1) // window - stream_pos // window + 1
    sequence_ids = concat_ranges(stream_pos // window, n_windows)
    rows, starts, stream_pos = (
        np.repeat(values, n_windows) for values in (rows, starts, stream_pos)
    )
    starts = starts + np.maximum(sequence_ids * window - stream_pos, 0)
    piece_offsets = np.append(batch_offsets[rows] + starts, batch_offsets[-1])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "source": batch["source"].take(rows),
            "start": starts,
            "length": np.diff(piece_offsets),
            "doc_tokens": sizes[rows],
            "sequence_id": sequence_ids,
            "offset": np.maximum(stream_pos - sequence_ids * window, 0),
            "ids": to_binary_array(
                buffers(batch["ids"])[0].view(id_dtype).astype("<u4"), piece_offsets
            ),
        }
    )
