"""Locality-sensitive text digests based on the quartiles of byte-triplet counts.

The method follows Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash" (2013), but uses more buckets and a
different hash function, so the digests are not TLSH-compatible. A digest is lowercase hex: one byte for the text
length, two for the quartile ratios, and two bits per bucket for the quartile of that bucket's count.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.documents import sanitize_text
from claimbook.llm.slabs import SLAB_ROWS, Slab, to_binary_array, buffers, slabs

BUCKET_BITS = 9
N_BUCKETS = 1 << BUCKET_BITS
DIGEST_BYTES = 3 + N_BUCKETS // 4
# A triplet consists of the current byte and two of the four preceding bytes.
WINDOW = 5
LENGTH_STEPS_PER_DOUBLING = 4
RATIO_STEPS = 16

# Distance penalty per bucket when the quartiles differ by 0, 1, 2 or 3.
_QUARTILE_COSTS = np.array([0, 1, 2, 6])
# Distance penalty per step for the length and each ratio, and the cap on the number of steps.
_HEADER_COSTS = np.array([6, 2, 2])
_HEADER_STEPS = 16
# Expected distance between two unrelated digest bodies, plus the maximum header distance.
MAX_DIFFERENCE = int(1.625 * N_BUCKETS + _HEADER_STEPS * _HEADER_COSTS.sum())

_SHIFTS = np.array([6, 4, 2, 0], np.uint8)


def digest(text: Column | str) -> Column:
    """Compute the digest of the full text. Only null or empty text produces an all-zero digest."""

    @F.arrow_udf("binary")
    def quartile_digest(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_digests(texts.slice(start, SLAB_ROWS))
            for start in range(0, len(texts), SLAB_ROWS)
        ]
        return to_binary_array(
            np.concatenate(chunks, axis=None), np.arange(len(texts) + 1) * DIGEST_BYTES
        )

    return F.lower(F.hex(quartile_digest(sanitize_text(text))))


def difference(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DIFFERENCE``, or null if either is invalid."""

    @F.arrow_udf("long")
    def digest_difference(pairs: pa.Array) -> pa.Array:
        pair_bytes = buffers(pairs)[0].reshape(-1, 2, DIGEST_BYTES)
        is_valid = pairs.is_valid().to_numpy(zero_copy_only=False)
        distances = np.zeros(len(pairs), np.int64)
        distances[is_valid] = _compute_digest_distances(
            pair_bytes[:, 0], pair_bytes[:, 1]
        )
        return pa.array(distances, mask=~is_valid)

    decoded = (
        F.when(F.length(hex_digest) == 2 * DIGEST_BYTES, F.unhex(hex_digest))
        for hex_digest in (left, right)
    )
    return digest_difference(F.concat(*decoded))


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert the distance between two digests to a similarity score from 0 (unrelated texts) to 1 (equal digests)."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def fingerprint_documents(documents_df: DataFrame) -> DataFrame:
    """Add or overwrite a ``fingerprint`` column with the :func:`digest` of each row's ``text``.

    Preserves all rows and requires no shuffle. No other column is read or modified.
    """
    return documents_df.withColumn("fingerprint", digest("text"))


def _compute_digests(texts: pa.Array) -> np.ndarray:
    counts = np.zeros((len(texts), N_BUCKETS), np.int64)
    # Request three extra bytes of context because it is trimmed to character boundaries.
    for slab in slabs(texts, context=WINDOW + 2):
        counts[slab.rows] += _bucket_counts(slab)

    quartiles = np.sort(counts, axis=1)[:, np.arange(1, 4) * N_BUCKETS // 4 - 1]
    levels = sum(
        (counts > quartile[:, None]).view(np.uint8) for quartile in quartiles.T
    )
    body = np.bitwise_or.reduce(levels.reshape(len(texts), -1, 4) << _SHIFTS, axis=2)
    log_lengths = np.floor(
        np.log2(np.diff(buffers(texts)[1]) + 1) * LENGTH_STEPS_PER_DOUBLING
    )
    ratios = quartiles[:, :2] * RATIO_STEPS // np.maximum(quartiles[:, 2:], 1)
    return np.column_stack(
        [log_lengths.astype(np.uint8), ratios.astype(np.uint8), body]
    )


def _bucket_counts(slab: Slab) -> np.ndarray:
    """Count triplets per text and bucket. Texts are left-padded with zeros, so even a single byte yields triplets."""
    current_bytes = slab.data.astype(np.uint32)
    lagged_bytes = [current_bytes]
    for _ in range(WINDOW - 1):
        lagged_bytes.append(np.roll(lagged_bytes[-1], 1))
        lagged_bytes[-1][slab.offsets[slab.offsets < len(current_bytes)]] = 0

    n_cells = (len(slab.offsets) - 1) * N_BUCKETS
    row_offsets = slab.row_of_bytes() << BUCKET_BITS
    counts = np.zeros(n_cells, np.int64)
    for salt, (near_bytes, far_bytes) in enumerate(
        combinations(lagged_bytes[1:], 2), 1
    ):
        hashes = (
            salt << 24 | far_bytes << 16 | near_bytes << 8 | current_bytes
        ) * np.uint32(0x9E3779B1)
        buckets = (hashes ^ hashes >> 15) * np.uint32(0x85EBCA77) >> (32 - BUCKET_BITS)
        counts += np.bincount((row_offsets | buckets)[slab.lead :], minlength=n_cells)
    return counts.reshape(-1, N_BUCKETS)


def _compute_digest_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    levels = np.arange(256)[:, None] >> _SHIFTS & 3
    byte_costs = _QUARTILE_COSTS[np.abs(levels[:, None] - levels)].sum(axis=2)
    header_distances = (
        np.minimum(np.abs(left[:, :3].astype(np.int64) - right[:, :3]), _HEADER_STEPS)
        @ _HEADER_COSTS
    )
    return np.minimum(
        header_distances + byte_costs[left[:, 3:], right[:, 3:]].sum(axis=1),
        MAX_DIFFERENCE,
    )
