"""Language identification using multinomial naive Bayes over hashed character n-grams.

Tasks convert slabs of text into sparse n-gram count matrices. Training aggregates them per language, first within each
partition and then across partitions. Prediction multiplies them by the broadcast log-probability matrix.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.documents import sanitize_text
from claimbook.llm.slabs import CharacterTable, Slab, slabs

UNDETERMINED = "und"
# Caps the broadcast matrix at 64 MB. More languages means fewer buckets each; no language is dropped.
MAX_MODEL_CELLS = 1 << 24
MIN_BUCKET_BITS, MAX_BUCKET_BITS = 8, 22

_SEPARATOR = 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class _SparseCounts(NamedTuple):
    """A sparse (row, bucket) count matrix, sorted by row. ``lettered`` lists the rows whose text contains a letter."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    lettered: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Counts lowercase n-grams of up to ``longest`` characters. Anything but a letter or mark is a word separator."""

    longest: int
    bucket_bits: int

    def count(
        self, texts: pa.Array, rows: np.ndarray | None = None
    ) -> Iterator[_SparseCounts]:
        """Yield n-gram counts for each slab. A long text spans several slabs, whose counts must be summed.

        ``rows`` maps texts to output rows and defaults to one row per text. Texts sharing a row are counted together.
        """
        char_table = CharacterTable(_encode_character, np.uint32)
        rows = np.arange(len(texts)) if rows is None else rows
        for slab in slabs(texts, context=4 * (self.longest - 1)):
            yield self._count_slab(slab, char_table.translate(slab), rows[slab.rows])

    def _count_slab(
        self, slab: Slab, symbols: np.ndarray, rows: np.ndarray
    ) -> _SparseCounts:
        is_char_start = slab.starts_character()
        text_ids = slab.row_of_bytes()[is_char_start]
        n_overlap = np.count_nonzero(is_char_start[: slab.lead])
        text_starts, lengths = _find_runs(text_ids)
        rows, min_row = rows[text_ids[text_starts]], rows.min()
        letter_rows = rows[np.bitwise_or.reduceat(symbols, text_starts) % 2 == 1]

        cells = self._buckets(symbols)
        cells |= np.repeat(
            (rows - min_row).astype(np.uint32) << self.bucket_bits, lengths
        )
        cells, counts = _count_unique_values(
            cells.ravel(), self._is_ngram(symbols, text_ids, n_overlap).ravel()
        )
        return _SparseCounts(
            (cells >> self.bucket_bits) + min_row,
            cells & ((1 << self.bucket_bits) - 1),
            counts,
            letter_rows,
        )

    def _buckets(self, symbols: np.ndarray) -> np.ndarray:
        """Return the hash bucket for each n-gram length and end position."""
        hashes = np.zeros((self.longest, len(symbols)), np.uint32)
        np.multiply(symbols, _HASH_MULTIPLIER, out=hashes[0])
        for prefix_hashes, ngram_hashes in zip(hashes[:-1, :-1], hashes[1:, 1:]):
            np.multiply(
                (prefix_hashes >> 15) ^ prefix_hashes ^ symbols[1:],
                _HASH_MULTIPLIER,
                out=ngram_hashes,
            )
        hashes >>= 32 - self.bucket_bits
        return hashes

    def _is_ngram(
        self, symbols: np.ndarray, text_ids: np.ndarray, n_overlap: int
    ) -> np.ndarray:
        """Flag valid n-grams in :meth:`_buckets`: new to this slab, within one text, and no consecutive separators."""
        in_word = symbols != _SEPARATOR
        is_valid_bigram = (text_ids[:-1] == text_ids[1:]) & (in_word[:-1] | in_word[1:])
        is_valid = np.zeros((self.longest, len(symbols)), bool)
        is_valid[0] = in_word
        for n in range(1, self.longest):
            is_valid[n, 1:] = (
                is_valid_bigram & is_valid[n - 1, :-1] if n > 1 else is_valid_bigram
            )
        is_valid[:, :n_overlap] = False
        return is_valid


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted languages, their log-priors, and a broadcast (language, bucket) log-probability matrix.

    The matrix is 0 for buckets unseen in training. Each language has two ``noise_offsets``, for seen and unseen
    buckets. Adding the matching offset for each n-gram gives a text's log-odds against a uniform noise baseline.
    """

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: Broadcast
    noise_offsets: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Predict the most likely language of the full text, as a struct of ``lang_pred``, ``score`` and ``fit``.

        ``score`` is the probability among the trained languages, so it is high even for text in none of them. ``fit``
        detects that case: it is the mean log-odds per n-gram against noise, and is negative for an unknown script.

        Returns ``und``, 0 and 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the first language in code point order.
        """

        @F.arrow_udf("lang_pred string, score double, fit double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return self._predict_batch(texts)

        return predict_language(_pad_text(text))

    def accepts(
        self, text: Column | str, min_score: float = 0.5, min_fit: float = 0.0
    ) -> Column:
        """Return whether text is in a trained language: by default, one likelier than noise and than all the others."""
        pred = self.predict(text)
        return (
            (pred["lang_pred"] != UNDETERMINED)
            & (pred["score"] >= min_score)
            & (pred["fit"] >= min_fit)
        )

    def _predict_batch(self, texts: pa.Array) -> pa.Array:
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        n_ngrams = np.zeros((len(texts), 2))
        is_scorable = np.zeros(len(texts), bool)
        is_unseen = ~self.log_probabilities.value.any(axis=0)
        for rows, buckets, counts, letter_rows in self.hasher.count(texts):
            is_scorable[letter_rows] = bool(self.languages)
            row_starts, _ = _find_runs(rows)
            unique_rows = rows[row_starts]
            counts = counts.astype(np.float64)
            n_unseen = np.add.reduceat(is_unseen.take(buckets) * counts, row_starts)
            n_ngrams[unique_rows] += np.column_stack(
                [np.add.reduceat(counts, row_starts) - n_unseen, n_unseen]
            )
            for log_likelihood, weights in zip(
                log_likelihoods, self.log_probabilities.value
            ):
                log_likelihood[unique_rows] += np.add.reduceat(
                    weights.take(buckets) * counts, row_starts
                )

        label_ids, (score, fit) = np.full(len(texts), len(self.languages)), np.zeros(
            (2, len(texts))
        )
        if is_scorable.any():
            # Every n-gram length covers the same text, so average their log-likelihoods instead of summing them.
            log_joint = (
                log_likelihoods[:, is_scorable] + self.log_priors[:, None]
            ) / self.hasher.longest
            label_ids[is_scorable] = log_joint.argmax(axis=0)
            score[is_scorable] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
            log_odds = log_likelihoods + self.noise_offsets @ n_ngrams.T
            fit[is_scorable] = log_odds[label_ids[is_scorable], is_scorable] / n_ngrams[
                is_scorable
            ].sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score), pa.array(fit)], ["lang_pred", "score", "fit"]
        )


def train_language_model(
    training_df: DataFrame,
    max_ngram_length: int = 4,
    bucket_bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the full ``text`` and ``lang`` of rows where both are non-null. Rows are not deduplicated.

    No other column is read. If no rows qualify, the model has no languages.
    """
    if not MIN_BUCKET_BITS <= bucket_bits <= MAX_BUCKET_BITS:
        raise ValueError(
            f"bucket_bits must be from {MIN_BUCKET_BITS} to {MAX_BUCKET_BITS}"
        )
    examples_df = training_df.select(F.col("lang").cast("string"), "text").dropna()
    n_examples = _count_examples_per_language(examples_df)
    languages = sorted(n_examples)
    bucket_bits_limit = (MAX_MODEL_CELLS // max(len(languages), 1)).bit_length() - 1
    hasher = NgramHasher(max_ngram_length, min(bucket_bits, bucket_bits_limit))

    counts = _count_ngrams(examples_df, languages, hasher)
    # Exclude buckets unseen in training: they carry no signal, and smoothing them would favor the rarest language.
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + np.float32(smoothing)
    log_probabilities = np.zeros_like(counts)
    log_probabilities[:, is_seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
    )
    log_priors = np.log(
        [n_examples[language] / sum(n_examples.values()) for language in languages]
    )
    mean_count = counts.mean(axis=1, dtype=np.float64) + smoothing
    noise_offsets = np.log(
        [smoothed.sum(axis=1, dtype=np.float64) / mean_count, smoothing / mean_count]
    ).T
    broadcast_matrix = training_df.sparkSession.sparkContext.broadcast(
        log_probabilities
    )
    return LanguageModel(hasher, languages, log_priors, broadcast_matrix, noise_offsets)


def identify_languages(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` columns using :meth:`LanguageModel.predict`."""
    pred = model.predict("text")
    return documents_df.withColumns(
        {"lang_pred": pred["lang_pred"], "score": pred["score"]}
    )


def _count_examples_per_language(examples_df: DataFrame) -> dict[str, int]:
    max_languages = MAX_MODEL_CELLS >> MIN_BUCKET_BITS
    language_counts = (
        examples_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} different values, so it cannot be a column of languages"
        )
    return dict(language_counts)


def _count_ngrams(
    examples_df: DataFrame, languages: list[str], hasher: NgramHasher
) -> np.ndarray:
    """Count n-grams per language and bucket. Map-side aggregation means a task emits each cell at most once."""
    n_cells = len(languages) << hasher.bucket_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, np.int64)
        for batch in batches:
            label_ids = (
                pc.index_in(batch["lang"], pa.array(languages, pa.string()))
                .to_numpy()
                .astype(np.int64)
            )
            for rows, buckets, counts, _ in hasher.count(batch["text"], label_ids):
                np.add.at(totals, rows << hasher.bucket_bits | buckets, counts)
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "n": totals[nonzero_cells]})

    partial_df = examples_df.select("lang", _pad_text("text").alias("text")).mapInArrow(
        count_partition, "cell long, n long"
    )
    cell_totals = (
        partial_df.groupBy("cell").agg(F.sum("n").cast("float").alias("n")).toArrow()
    )
    counts = np.zeros(n_cells, np.float32)
    counts[cell_totals["cell"].to_numpy()] = cell_totals["n"].to_numpy()
    return counts.reshape(len(languages), 1 << hasher.bucket_bits)


def _count_unique_values(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values selected by ``mask``, and their counts.

    ``values`` must be unsigned and is modified in place. Filtering it for ``np.unique`` would copy nearly all values
    twice, which is slower than sorting them. Instead, excluded values are zeroed and skipped after the sort.
    """
    values *= mask
    values.sort()
    values = values[len(values) - np.count_nonzero(mask) :]
    run_starts, counts = _find_runs(values)
    return values.take(run_starts).astype(np.int64), counts


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[:-1], values[1:], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)


def _pad_text(text: Column | str) -> Column:
    """Pad text with spaces so its first and last words produce word-boundary n-grams like any other word."""
    return F.concat(F.lit(" "), sanitize_text(text), F.lit(" "))


def _encode_character(character: str) -> int:
    """Encode a letter or mark as twice its lowercase code point, plus one for letters. Others map to ``_SEPARATOR``."""
    category = unicodedata.category(character)[0]
    return (
        2 * ord(character.lower()[0]) + (category == "L")
        if category in "LM"
        else _SEPARATOR
    )
