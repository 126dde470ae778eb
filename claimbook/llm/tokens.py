"""Token counting and encoding of full texts, using a byte-level BPE tokenizer compiled into transducers.

Results match the ``tokenizers`` library with special token insertion, truncation and padding disabled. As in that
library, a special token's string inside a text is encoded as that single token.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimbook.llm.documents import sanitize_text
from claimbook.llm.slabs import (
    Slab,
    to_binary_array,
    lengths_to_offsets,
    release_memory,
    slabs,
)
from claimbook.llm.transducers import MergeTransducer, WordSplitter

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each distinct word is tokenized once per slab, so larger slabs save work but use about 30x their size in memory.
TOKEN_SLAB_BYTES = 1 << 19

# ASCII whitespace after a non-whitespace character always starts a word, so it is safe to split slabs there.
_WHITE_SPACE = [
    character.encode() for character in map(chr, range(0x3001)) if character.isspace()
]
_SAFE_SPLIT_BOUNDARY = re.compile(
    rb"[\t-\r ]" + b"".join(rb"(?<!%b.)" % re.escape(space) for space in _WHITE_SPACE),
    re.DOTALL,
)


class CompiledTokenizer:
    """Tokenizes Arrow arrays of texts. Nulls are treated as empty strings."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._splitter = WordSplitter(tokenizer)
        self._merger = MergeTransducer(tokenizer)
        added_tokens = {
            token.content.encode(): token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._added_words = pa.array(added_tokens.keys(), pa.binary())
        self._added_ids = np.array(list(added_tokens.values()), np.int32)
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, summed over the transitions it takes."""
        token_counts = np.zeros(len(texts), np.int64)
        for rows, n_tokens, _ in self._transduce(texts, with_ids=False):
            token_counts[rows] += n_tokens
        return token_counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        token_counts = np.zeros(len(texts), np.int64)
        id_chunks = [np.zeros(0, np.int32)]
        for rows, n_tokens, ids in self._transduce(texts, with_ids=True):
            token_counts[rows] += n_tokens
            id_chunks.append(ids)
        return np.concatenate(id_chunks), token_counts

    def _transduce(
        self, texts: pa.Array, with_ids: bool
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray | None]]:
        for slab in slabs(texts, TOKEN_SLAB_BYTES, border=_SAFE_SPLIT_BOUNDARY):
            added_spans = list(self._added_spans(slab))
            boundaries = self._splitter.borders(slab, added_spans)
            words = to_binary_array(slab.data, boundaries).dictionary_encode()
            transitions, tokens_per_word = self._merger.transduce(words.dictionary)

            # Added tokens are indexed after the slab's dictionary, and matching words are remapped to them.
            word_indices = words.indices.to_numpy()
            if added_spans:
                added_indices = (
                    pc.index_in(words.dictionary, self._added_words)
                    .fill_null(-1)
                    .to_numpy()
                    .take(word_indices)
                )
                word_indices = np.where(
                    added_indices < 0,
                    word_indices,
                    len(tokens_per_word) + added_indices,
                )
            tokens_per_word = np.append(tokens_per_word, np.ones_like(self._added_ids))
            n_tokens = np.diff(
                lengths_to_offsets(tokens_per_word.take(word_indices))[
                    np.searchsorted(boundaries, slab.offsets)
                ]
            )
            ids = None
            if with_ids:
                ids_by_word = to_binary_array(
                    np.append(self._merger.emitted(transitions), self._added_ids),
                    lengths_to_offsets(tokens_per_word),
                )
                ids = np.frombuffer(
                    ids_by_word.take(word_indices).buffers()[2],
                    np.int32,
                    n_tokens.sum(),
                )
            yield slab.rows, n_tokens, ids

    def _added_spans(self, slab: Slab) -> Iterator[tuple[int, int]]:
        position = 0
        while len(self._added_ids) and (
            first_match := self._added.search(slab.data, position)
        ):
            end_of_text = slab.offsets[
                np.searchsorted(slab.offsets, first_match.start(), "right")
            ]
            yield from (
                match.span()
                for match in self._added.finditer(
                    slab.data, first_match.start(), end_of_text
                )
            )
            position = end_of_text


class SharedTokenizer:
    """A tokenizer definition broadcast to the executors, compiled once per worker process and reused across tasks.

    ``path`` points to a ``tokenizers`` JSON file on the submitting machine. It defaults to ``byte_bpe_50k.json`` in
    the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        _check_supported(config)
        self.largest_id = max(
            [
                *config["model"]["vocab"].values(),
                *(token["id"] for token in config["added_tokens"]),
            ]
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def compiled(self) -> CompiledTokenizer:
        """Return the compiled tokenizer, cached for the lifetime of this worker's copy of the broadcast."""
        cache = self._shared.value
        if "compiled" not in cache:
            cache["compiled"] = CompiledTokenizer(cache["definition"])
            release_memory()
        return cache["compiled"]


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text``, without a shuffle.

    Null and empty texts have 0 tokens. Rows are counted independently, and all other columns pass through unchanged.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(tokenizer.compiled().count(texts))

    return documents.withColumn("n_tokens", token_count(sanitize_text("text")))


def _check_supported(config: dict) -> None:
    """Raise ``ValueError`` if the transducers cannot reproduce this tokenizer's output."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "a model other than plain BPE": model.get("type") != "BPE"
        or any(map(model.get, model_options)),
        "a vocabulary that lacks some bytes": sum(
            len(token) == 1 for token in model["vocab"]
        )
        < 256,
        "a normalizer": config["normalizer"],
        "a split other than the byte-level one": pre_tokenizer.get("type")
        != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        "added tokens that hold or take white space": any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        ),
    }
    if unsupported := [feature for feature, present in checks.items() if present]:
        raise ValueError(f"cannot compile a tokenizer with {', '.join(unsupported)}")
