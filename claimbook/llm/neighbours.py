"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes.

Vectors are encoded as 64-bit codes with a rotation learned by iterative quantization (Gong and Lazebnik, 2011). Each
code is split into four substrings, each indexed in its own hash table. Any code within a Hamming radius has a substring
within a quarter of that radius, so probing the tables finds them all (Norouzi, Punjani and Fleet, 2012). Candidates are
then reranked using their full vectors.

The index is hash-partitioned into shards and the queries into blocks, and each task searches one shard for one block.
Each query expands its radius until it is likely to cover any vector that beats its k-th best score. An initial narrow
probe of all shards gives a lower bound on that score, so shards with no nearby vectors exit early. The candidate count
is unbounded: when neighbours are barely closer than other vectors, the search slows down rather than losing recall.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from claimbook.llm.slabs import lengths_to_offsets, concat_ranges
from claimbook.operators.ordering import top_k_per_group
from claimbook.operators.partitions import repartition_across_cores
from claimbook.scratch import stage

CODE_BITS, SUBSTRING_BITS = 64, 16
N_SUBSTRINGS = CODE_BITS // SUBSTRING_BITS
# Upper bound on the mean size of a shard or query block, in vector components.
SHARD_COMPONENTS = 1 << 22
# Hamming radius of the initial probe.
NARROW_RADIUS = 11
# Queries are probed in batches sized to produce at most about this many candidate pairs.
_PROBE_PAIRS = 1 << 21
_SCORED_COMPONENTS = 1 << 17

_SCORES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as sign bits after normalizing, mean-centring and rotating them."""

    mean: np.ndarray
    rotation: np.ndarray

    @classmethod
    def learn(
        cls, sample: np.ndarray, iterations: int = 30, seed: int = 0
    ) -> "BinaryCoder":
        """Project onto the top principal components, then fit a rotation that minimizes quantization error."""
        unit_vectors = _normalize_vectors(sample)
        mean = unit_vectors.sum(axis=0) / max(len(sample), 1)
        centred = unit_vectors - mean
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        projected = centred @ axes
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(CODE_BITS, CODE_BITS))
        ).Q[: axes.shape[1]]
        for _ in range(iterations):
            u, _, vt = np.linalg.svd(
                projected.T @ np.sign(projected @ rotation), full_matrices=False
            )
            rotation = u @ vt
        return cls(mean, axes @ rotation)

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize the vectors and subtract the fitted mean."""
        return _normalize_vectors(vectors) - self.mean

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit code of each vector."""
        return (
            np.packbits(self.centre(vectors) @ self.rotation > 0, axis=1)
            .view("<i8")
            .ravel()
        )


@dataclass(frozen=True)
class CodeIndex:
    """A fitted coder and the staged table of indexed rows, with ``vec_id``, ``embedding`` and ``code`` columns."""

    coder: BinaryCoder
    rows: DataFrame
    n_rows: int

    def search(self, queries: DataFrame, k: int, confidence: float = 0.9) -> DataFrame:
        """Return the approximate top ``k`` neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same columns and validity rules as the indexed table. The score is the inner product in
        double precision, with ties broken by the smaller id. Rows with the query's own id are excluded, and if fewer
        than ``k`` rows remain, all are returned. Distinct queries with the same id share one result list.

        ``confidence`` is the probability of finding a vector as close as the k-th; it is higher for closer vectors.
        """
        coder = self.coder
        z_score = NormalDist().inv_cdf(confidence)
        queries = self._prepare(queries)

        def probe(df: DataFrame, steps: range) -> DataFrame:
            return self._scores(
                df,
                lambda shard, block: _ProbedShard(shard, coder, z_score, steps).search(
                    block, k
                ),
            )

        initial = stage(_select_top_k(probe(queries, range(NARROW_RADIUS + 1)), k))
        bounds = initial.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id"), F.col("score").alias("floor")
        )
        bounded = stage(
            queries.drop("floor")
            .join(bounds, "vec_id", "left")
            .fillna({"floor": -math.inf})
        )
        return _select_top_k(
            probe(bounded, range(NARROW_RADIUS + 1, CODE_BITS + 1)).unionByName(
                initial.drop("rank")
            ),
            k,
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force version of :meth:`search` that scores every row."""
        return _select_top_k(
            self._scores(
                self._prepare(queries),
                lambda shard, block: _Shard(shard).search(block, k),
            ),
            k,
        )

    def recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Return recall@k, the fraction of the queries' true ``k`` nearest neighbours present in ``results``."""
        hits = results.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
        ground_truth = self.exact_search(queries, k).join(
            hits, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
        ).first()[0]

    def _prepare(self, queries: DataFrame) -> DataFrame:
        """Return the valid, deduplicated queries, each with an initial minimum score (``floor``)."""
        valid_df = _filter_valid_vectors(queries).filter(
            F.size("embedding") == len(self.coder.mean)
        )
        return stage(valid_df.distinct()).withColumn("floor", F.lit(-math.inf))

    def _scores(
        self, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table]
    ) -> DataFrame:
        sizes = (n * len(self.coder.mean) for n in (self.n_rows, queries.count()))
        n_shards, n_blocks = (
            max(1, math.ceil(size / SHARD_COMPONENTS)) for size in sizes
        )
        # The whole index is replicated for each query block, so add blocks only if cores would otherwise be idle.
        n_blocks = max(
            n_blocks, queries.sparkSession.sparkContext.defaultParallelism // n_shards
        )

        def distribute(
            df: DataFrame,
            hash_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> GroupedData:
            df = df.withColumn(
                hash_col,
                F.pmod(F.xxhash64("vec_id", "embedding"), n_buckets).cast("int"),
            )
            df = df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            return repartition_across_cores(df, "shard", "block").groupBy(
                "shard", "block"
            )

        shards = distribute(self.rows, "shard", n_shards, "block", n_blocks)
        return shards.cogroup(
            distribute(queries, "block", n_blocks, "shard", n_shards)
        ).applyInArrow(search, _SCORES_SCHEMA)


def build_index(
    vectors: DataFrame, sample_rows: int = 10_000, seed: int = 0
) -> CodeIndex:
    """Fit a coder on at most ``sample_rows`` rows and use it to index every ``vec_id`` and ``embedding``.

    A row is dropped if its id or vector is null, if the vector is zero or has a null or non-finite component, or if its
    dimension differs from the most common one. Duplicate rows are indexed once. Other columns are not read.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("dimensions")).count()
    dimensions, n_rows = dimension_counts.orderBy(
        F.desc("count"), "dimensions"
    ).first() or (1, 0)
    valid_df = valid_df.filter(F.size("embedding") == dimensions)

    row_hash = F.xxhash64("vec_id", "embedding", F.lit(seed))
    sample_df = (
        valid_df.filter(F.pmod(row_hash, max(n_rows, 1)) < sample_rows)
        .orderBy(row_hash)
        .limit(sample_rows)
    )
    coder = BinaryCoder.learn(
        _to_matrix(sample_df.toArrow()["embedding"]).reshape(-1, dimensions), seed=seed
    )

    @F.arrow_udf("long")
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(coder.encode(_to_matrix(embeddings)))

    return CodeIndex(
        coder,
        stage(valid_df.distinct().withColumn("code", encode("embedding"))),
        n_rows,
    )


class SubstringTables:
    """One hash table per substring position, mapping each substring value to the codes that contain it."""

    def __init__(self, codes: np.ndarray) -> None:
        substrings = _split_codes(codes).T
        self._rows = np.argsort(substrings, axis=1, kind="stable")
        self._codes = codes.view(np.uint64)[self._rows]
        self._sizes = [
            np.bincount(values, minlength=1 << SUBSTRING_BITS) for values in substrings
        ]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]
        values = np.arange(1 << SUBSTRING_BITS)
        self._flips = [
            values[np.bitwise_count(values) == n] for n in range(SUBSTRING_BITS + 1)
        ]

    def probe(
        self, codes: np.ndarray, step: int, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs within each query's radius that are first found at this step.

        Steps probe the tables round-robin, flipping one more bit on each pass. Together, steps 0 to r find every code
        within Hamming distance r.
        """
        n_flipped, table = divmod(step, N_SUBSTRINGS)
        buckets = _split_codes(codes)[:, table, None] ^ self._flips[n_flipped]
        sizes = self._sizes[table].take(buckets)
        non_empty = np.flatnonzero(sizes)
        entries = concat_ranges(
            self._starts[table].take(buckets.take(non_empty)), sizes.take(non_empty)
        )
        queries = np.repeat(np.arange(len(codes)), sizes.sum(axis=1))

        diff_bits = self._codes[table].take(entries) ^ codes.view(np.uint64).take(
            queries
        )
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radii.take(queries))
        for table_index, distances in enumerate(
            np.bitwise_count(_split_codes(diff_bits.take(matches))).T
        ):
            matches = np.where(
                distances * N_SUBSTRINGS + table_index >= step, matches, -1
            )
        matches = matches[matches >= 0]
        return queries.take(matches), self._rows[table].take(entries.take(matches))


class _TopKResults:
    """Tracks each query's top ``k`` rows and k-th best score, which is its minimum score until ``k`` rows are found."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self._k = k
        self.queries = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)
        self.kth_score = min_scores.copy()

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_candidate = scores >= self.kth_score[queries]
        queries = np.append(self.queries, queries[is_candidate])
        ids = np.append(self.ids, ids[is_candidate])
        scores = np.append(self.scores, scores[is_candidate])
        order = np.lexsort((ids, -scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_indices = order[ranks < self._k]
        kth_indices = order[ranks == self._k - 1]
        self.queries, self.ids, self.scores = (
            queries[top_indices],
            ids[top_indices],
            scores[top_indices],
        )
        self.kth_score[queries[kth_indices]] = scores[kth_indices]


class _Shard:
    """An index shard searched by brute force."""

    def __init__(self, rows: pa.Table) -> None:
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"])

    def search(self, block: pa.Table, k: int) -> pa.Table:
        ids = block["vec_id"].to_numpy()
        vectors = _to_matrix(block["embedding"])
        min_scores = block["floor"].to_numpy()
        results = [{"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)}]
        batch_size = max(1, _PROBE_PAIRS // max(len(self._ids), 1 << SUBSTRING_BITS))
        for start in range(0, len(ids) if len(self._ids) else 0, batch_size):
            batch = slice(start, start + batch_size)
            top_k = _TopKResults(min_scores[batch], k)
            self._fill(top_k, ids[batch], vectors[batch])
            results.append(
                {
                    "query_id": ids[batch][top_k.queries],
                    "vec_id": top_k.ids,
                    "score": top_k.scores,
                }
            )
        return pa.concat_tables(map(pa.table, results))

    def _fill(self, top_k: _TopKResults, ids: np.ndarray, vectors: np.ndarray) -> None:
        for rows in np.array_split(np.arange(len(self._ids)), 16):
            self._rank(
                top_k,
                ids,
                vectors,
                np.repeat(np.arange(len(ids)), len(rows)),
                np.tile(rows, len(ids)),
            )

    def _rank(
        self,
        top_k: _TopKResults,
        ids: np.ndarray,
        vectors: np.ndarray,
        queries: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        """Score (query, row) pairs and update ``top_k``.

        Pairwise scoring gives identical vectors identical scores, which matrix multiplication does not guarantee.
        """
        not_self_match = self._ids.take(rows) != ids.take(queries)
        queries = queries[not_self_match]
        rows = rows[not_self_match]
        scores = np.empty(len(rows))
        batch_size = max(1, _SCORED_COMPONENTS // vectors.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i",
                self._vectors.take(rows[batch], 0),
                vectors.take(queries[batch], 0),
            )
        top_k.offer(queries, self._ids.take(rows), scores)


class _ProbedShard(_Shard):
    """An index shard searched by probing its substring tables over a range of steps."""

    def __init__(
        self, rows: pa.Table, coder: BinaryCoder, z_score: float, steps: range
    ) -> None:
        super().__init__(rows)
        self._coder = coder
        self._margin = z_score
        self._steps = steps
        self._tables = SubstringTables(rows["code"].to_numpy())
        vectors = self._vectors.reshape(-1, len(coder.mean))
        self._norms = _norm_range(vectors)
        self._centred_norms = _norm_range(coder.centre(vectors))

    def _fill(self, top_k: _TopKResults, ids: np.ndarray, vectors: np.ndarray) -> None:
        codes = self._coder.encode(vectors)
        radii = self._radii(vectors, top_k.kth_score)
        for step in self._steps:
            if not (active := np.flatnonzero(radii >= step)).size:
                break
            queries, rows = self._tables.probe(codes[active], step, radii[active])
            self._rank(top_k, ids, vectors, active[queries], rows)
            radii = np.minimum(radii, self._radii(vectors, top_k.kth_score))

    def _radii(self, vectors: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Estimate each query's Hamming radius, which is likely to contain any row scoring at least ``min_scores``.

        The score bounds the distance between the unit vectors, which in turn bounds their angle after mean-centring.
        Each bit differs with probability angle / pi.
        """
        norms = np.linalg.norm(vectors, axis=1) * np.where(
            min_scores > 0, self._norms[1], self._norms[0]
        )
        squared_distance = 2 - 2 * np.clip(min_scores / norms, -1, 1)
        query_norm = np.linalg.norm(self._coder.centre(vectors), axis=1)
        row_norm = np.clip(
            np.sqrt(np.maximum(query_norm**2 - squared_distance, 0)),
            *self._centred_norms,
        )
        cosine = (query_norm**2 + row_norm**2 - squared_distance) / np.maximum(
            2 * query_norm * row_norm, 1e-12
        )
        flip_prob = np.arccos(np.clip(np.nan_to_num(cosine, nan=-1), -1, 1)) / np.pi
        radii = np.ceil(
            CODE_BITS * flip_prob
            + self._margin * np.sqrt(CODE_BITS * flip_prob * (1 - flip_prob))
        )
        return np.where(
            np.isfinite(min_scores), radii.clip(0, CODE_BITS), CODE_BITS
        ).astype(np.uint8)


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    if k < 1:
        raise ValueError("k must be positive")
    top_k = top_k_per_group(scores, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    components = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    return components.reshape(len(embeddings), -1 if len(embeddings) else 0)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _norm_range(vectors: np.ndarray) -> tuple[float, float]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms.min(initial=np.inf), norms.max(initial=0)


def _split_codes(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(codes).view("<u2").reshape(-1, N_SUBSTRINGS)
