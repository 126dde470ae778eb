"""Group near-duplicate documents by SimHash, using exact tiled comparison to find every matching pair.

Distinct fingerprints are grouped into tiles by popcount. Two tiles are compared exhaustively by Hamming distance (XOR
and bit count), unless their popcounts differ by more than the radius. To keep the number of tile pairs linear rather
than quadratic in corpus size, tiles are built within hash buckets. The 64 bits are split into radius + 1 bands
(``part``), so matching fingerprints agree on at least one, and each band's value selects a bucket (``section``) of a
few thousand fingerprints.
"""

import math
import re
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.documents import (
    document_key,
    to_keyed_rows,
    deduplicate_by_key,
    sanitize_text,
)
from claimbook.llm.slabs import slabs
from claimbook.operators.components import connected_components
from claimbook.operators.joins import join_skew_aware
from claimbook.operators.partitions import repartition_across_cores
from claimbook.scratch import stage

SHINGLE_SEED = 42
# Average number of fingerprints per bucket, and the size above which a tile is split.
SECTION_SIZE = 8192
TILE_SIZE = 1024

_WHITE_SPACE = re.compile(rb"\s")
_SECTION_KEY = ["part", "section"]


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed with XXH64. A bit
    is set if it is set in more than half of the hashes. Shorter text forms one shingle; null or blank text returns 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_fingerprints(texts, shingle_words))

    return fingerprint(sanitize_text(text))


def find_near_duplicate_pairs(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return (``low``, ``high``) pairs at Hamming distance 1 to ``radius``. ``fingerprint`` values must be distinct."""
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    band_boundaries = [64 * band // (radius + 1) for band in range(radius + 2)]
    band_masks = np.array(
        [(1 << high) - (1 << low) for low, high in pairwise(band_boundaries)], np.uint64
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, left, right in zip(
                batch["part"].to_pylist(), batch["left"], batch["right"]
            ):
                matches = _compare_tiles(
                    left.values.to_numpy(),
                    right.values.to_numpy(),
                    radius,
                    band_masks,
                    band,
                )
                if len(matches):
                    yield matches

    return _pair_tiles(_build_tiles(fingerprints, band_masks), radius).mapInArrow(
        compare_tile_pairs, "low long, high long"
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, so all texts without words form
    one group. Duplicate rows are preserved. Rows with a null id are grouped as usual, and ``component_id`` is null
    only if every id in the group is null. Other columns are not read.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, radius)
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one full row per group from :func:`find_near_duplicate_groups`, choosing the smallest id."""
    canonical_keys = (
        _assign_duplicate_groups(documents, shingle_words, radius)
        .filter(F.col("key") == F.col("first"))
        .select("key")
        .distinct()
    )
    return (
        deduplicate_by_key(to_keyed_rows(documents, document_key()))
        .join(canonical_keys, "key")
        .select("row.*")
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's ``first`` key, comparing distinct fingerprints only."""
    fingerprinted = stage(
        documents.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct = stage(
        fingerprinted.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    # Materialize the pairs: two Python operators in one task would double the workers each executor keeps alive.
    components = connected_components(
        stage(find_near_duplicate_pairs(distinct.select("fingerprint"), radius))
    )

    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    canonical_keys = members.groupBy("component").agg(F.min("key").alias("first"))
    labels = join_skew_aware(members.drop("key"), canonical_keys, ["component"]).select(
        "fingerprint", "first"
    )
    return join_skew_aware(fingerprinted, labels, ["fingerprint"])


def _build_tiles(fingerprints: DataFrame, band_masks: np.ndarray) -> DataFrame:
    """Group fingerprints into tiles of ``members`` by band, bucket, popcount (``ones``) and ``split``."""
    fingerprint = F.col("fingerprint")
    n_buckets = max(1, math.ceil(fingerprints.count() / SECTION_SIZE))
    buckets = [
        F.pmod(F.xxhash64(fingerprint.bitwiseAND(mask)), n_buckets)
        for mask in band_masks.view(np.int64).tolist()
    ]
    exploded_buckets = F.posexplode(F.array(buckets)).alias(*_SECTION_KEY)
    bucketed = fingerprints.select(
        fingerprint, F.bit_count(fingerprint).alias("ones"), exploded_buckets
    )

    tile_sizes = bucketed.groupBy(*_SECTION_KEY, "ones").count()
    split_counts = tile_sizes.groupBy(_SECTION_KEY).agg(
        F.ceil(F.max("count") / TILE_SIZE).cast("int").alias("n_splits")
    )
    bucketed = join_skew_aware(
        bucketed,
        stage(split_counts.filter(F.col("n_splits") > 1)),
        _SECTION_KEY,
        "left",
    ).fillna({"n_splits": 1})
    split = F.pmod(F.hash(fingerprint), "n_splits").alias("split")
    return bucketed.groupBy(*_SECTION_KEY, "ones", split, "n_splits").agg(
        F.collect_list(fingerprint).alias("members")
    )


def _pair_tiles(tiles: DataFrame, radius: int) -> DataFrame:
    """Pair tiles in the same bucket whose popcounts differ by at most ``radius``. Each pair has a unique join key."""
    join_keys = [*_SECTION_KEY, "ones", "gap", "left_split", "right_split"]
    replicated = tiles.withColumn("gap", F.explode(F.sequence(F.lit(0), F.lit(radius))))
    replicated = replicated.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_splits") - 1))
    )
    left = replicated.select(
        *_SECTION_KEY, "ones", "gap", "split", "partner", "members"
    ).toDF(*join_keys, "left")
    left_popcount = F.col("ones") - F.col("gap")
    right = replicated.select(
        *_SECTION_KEY, left_popcount, "gap", "partner", "split", "members"
    ).toDF(*join_keys, "right")
    pairs = repartition_across_cores(left, *join_keys).join(
        repartition_across_cores(right, *join_keys).hint("merge"), join_keys
    )
    is_canonical_order = (F.col("gap") > 0) | (
        F.col("left_split") <= F.col("right_split")
    )
    return pairs.filter(is_canonical_order).select("part", "left", "right")


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int, band_masks: np.ndarray, band: int
) -> pa.RecordBatch:
    """Return the near-duplicate pairs between two tiles. Each pair is emitted only for its first matching band."""
    diff_bits = left.view(np.uint64)[:, None] ^ right.view(np.uint64)
    rows, columns = np.divmod(
        np.flatnonzero(np.bitwise_count(diff_bits) <= radius), len(right)
    )
    should_emit = (
        np.argmax(diff_bits[rows, columns][:, None] & band_masks == 0, axis=1) == band
    )
    if left.min() == right.min():
        should_emit &= left[rows] < right[columns]
    endpoints = left[rows[should_emit]], right[columns[should_emit]]
    return pa.record_batch(
        {"low": np.minimum(*endpoints), "high": np.maximum(*endpoints)}
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros((len(texts), 64), np.int64)
    n_shingles = np.zeros(len(texts), np.int64)

    def add_shingles(row: int, shingles: Iterator[bytes]) -> None:
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts[row] += bits.sum(axis=0, dtype=np.int32)
        n_shingles[row] += len(hashes)

    trailing_words: dict[int, list[bytes]] = {}
    for slab in slabs(texts, border=_WHITE_SPACE):
        lowercased = slab.data.tobytes().lower()
        for row, (start, end) in enumerate(
            pairwise(slab.offsets.tolist()), slab.rows.start
        ):
            words = trailing_words.get(row, []) + lowercased[start:end].split()
            add_shingles(
                row,
                map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))),
            )
            trailing_words[row] = words[max(0, len(words) - shingle_words + 1) :]
    for row, words in trailing_words.items():
        if words and not n_shingles[row]:
            add_shingles(row, iter([b" ".join(words)]))
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
