"""Mix data sources to target weights in fixed-length word blocks, using only built-in Spark functions.

1. Concatenate each source's documents in hash order and split them into numbered blocks.
2. Sample the number of blocks each output shard gets from each source. Sampling is multinomial, conditioned on the
   source totals: individual shards vary randomly, but the overall mixture matches its target word counts exactly.
3. Number each source's slots across all shards and map them to blocks with a pseudorandom permutation that changes
   every epoch. Blocks are therefore sampled without replacement within an epoch.
4. Join slots to blocks on source and block number.

These steps shuffle only sizes and positions. Text is joined once, at the end, and only when requested.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.documents import (
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    deduplicate_by_key,
)
from claimbook.operators.joins import join_skew_aware
from claimbook.operators.ordering import INDEX, SLICE, with_range_slices
from claimbook.operators.partitions import repartition_across_cores
from claimbook.scratch import stage

# Number of swap-or-not rounds, enough to shuffle up to about a trillion values.
SHUFFLE_STEPS = 64
# Each source's blocks are enumerated in batches of this size to spread the work across tasks.
DRAWS_PER_BATCH = 4096

Weights = Mapping[str | None, float] | Sequence[float]

_SOURCE_KEY = "source_key"
_POSITION_COLUMNS = [SLICE, INDEX]


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which is a bijection for every size.
    """

    def swap_or_not(value: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - value, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_STEPS)), index.cast("long"), swap_or_not
    )


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture that can be read as a usage report, as documents or as blocks.

    ``spans`` has one row per document span assigned to a slot, with its ``epoch``, ``shard`` and ``slot``. A span
    covers ``n_words`` words, starting at ``first_word`` in the document and at ``offset`` in the block.
    """

    corpus: DataFrame
    sources: DataFrame
    placed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each corpus row's ``size`` and sampled words (``taken``), with its source's size and ``target``."""
        sampled_counts = self.spans.groupBy(_POSITION_COLUMNS).agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = self.placed.join(sampled_counts, _POSITION_COLUMNS, "left").fillna(
            {"taken": 0}
        )
        usage_df = join_skew_aware(
            usage_df,
            self.sources.select(_SOURCE_KEY, "source_size", "target"),
            [_SOURCE_KEY],
        )
        return usage_df.select(
            "key.doc_id", "size", "source_size", "target", "taken", "key.source"
        )

    def documents(self) -> DataFrame:
        """Return each corpus row once per epoch in which it is sampled, with only the sampled words as ``text``.

        Partitions are sorted in mixture order, so a document's repeats are spread out and reruns write the same files.
        """
        samples = self.spans.groupBy(*_POSITION_COLUMNS, "epoch", "key", "size").agg(
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "spans"
            ),
            F.sum("n_words").alias("taken"),
            F.min(F.struct("shard", "slot", "offset")).alias("turn"),
        )
        partial_spans = F.when(F.col("taken") < F.col("size"), F.col("spans"))
        joined = self._with_rows(
            samples.select("key", "turn", partial_spans.alias("spans"))
        )
        words = F.regexp_extract_all(
            "row.text", F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )
        excerpt = F.btrim(
            F.array_join(F.flatten(_extract_span_words(words, "spans")), ""),
            F.lit(" \t\n\v\f\r"),
        )
        text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(excerpt)
        output_df = joined.select(
            "turn", F.col("row").withField("text", text).alias("row")
        )
        return (
            repartition_across_cores(output_df, "turn")
            .sortWithinPartitions("turn")
            .select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return one row per block, with its ``shard``, ``slot`` within the shard, ``source`` and ``words``."""
        spans = F.collect_list(
            F.struct("shard", "slot", "offset", "first_word", "n_words")
        ).alias("spans")
        joined = self._with_rows(
            self.spans.groupBy(*_POSITION_COLUMNS, "key").agg(spans)
        )
        span_words = _extract_span_words(
            F.regexp_extract_all("row.text", F.lit(WORD_PATTERN), 0), "spans"
        ).alias("words")
        exploded = joined.select(
            "key.source", F.inline(F.arrays_zip("spans", span_words))
        )
        ordered = F.sort_array(F.collect_list(F.struct("spans.offset", "words")))
        return exploded.groupBy("spans.shard", "spans.slot", "source").agg(
            F.flatten(ordered["words"]).alias("words")
        )

    def _with_rows(self, samples: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            to_keyed_rows(self.corpus, _source_document_key())
        ).join(samples.hint("merge"), "key")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Sample a mixture of ``share`` times the corpus word count, weighted by ``source``.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a list assigned cyclically
    to the sources in code point order, nulls last. Each source's target is capped at ``max_epochs`` times its size, and
    the excess is redistributed to the others by weight. A source contributes its target, rounded to a whole word, in
    blocks of ``block_words``. Only its final block and the last one sampled may be shorter. The result is independent
    of the input partitioning.

    Null or blank texts have size 0 and are never sampled. Null is treated as a regular source. Rows with null or
    duplicate ids all count; rows with the same id, text and source take their other columns from one of the duplicates.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, share) < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "weights and share must be given and not negative, and the other sizes positive"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = stage(
        documents.select(_source_document_key().alias("key"), word_count.alias("size"))
    )
    sizes = sizes.withColumn(
        _SOURCE_KEY,
        F.struct(F.isnull("key.source").alias("is_null"), F.col("key.source")),
    )

    targets = _targets(
        sizes.groupBy(_SOURCE_KEY).agg(F.sum("size").alias("source_size")),
        weights,
        share,
        max_epochs,
    )
    sources = stage(_add_quotas(targets, block_words))
    doc_offsets = _assign_word_offsets(sizes, seed)
    slots = _assign_blocks_to_slots(
        allocate_shard_slots(sources, shard_blocks, seed), block_words, seed
    )
    return Mixture(
        documents, sources, doc_offsets, _join_blocks(slots, doc_offsets, block_words)
    )


def allocate_shard_slots(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Return the ``slots`` allocated to each source in each ``shard``, and their count as ``n_slots``.

    Each block to be sampled gets a global index, and a single permutation maps these indices to output slots.
    """
    active_sources = sources.filter(F.col("n_draws") > 0)
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("n_draws") - 1, F.lit(DRAWS_PER_BATCH)
    )
    batches = repartition_across_cores(
        active_sources.withColumn("batch", F.explode(starts)), _SOURCE_KEY, "batch"
    )
    batch_end = F.least(F.col("batch") + DRAWS_PER_BATCH, "n_draws") - 1
    draws = batches.withColumn("ticket", F.explode(F.sequence("batch", batch_end)))
    global_slot = permuted(
        F.col("first_ticket") + F.col("ticket"), F.col("n_tickets"), F.lit(seed)
    )
    assigned = draws.withColumn("place", global_slot)
    shards = assigned.groupBy(
        _SOURCE_KEY,
        "source_size",
        "quota",
        _integer_divide(F.col("place"), shard_blocks).alias("shard"),
    )
    slots = F.sort_array(F.collect_list(F.col("place") % shard_blocks))
    return shards.agg(F.count("*").alias("n_slots"), slots.alias("slots"))


def _source_document_key() -> Column:
    return document_key().withField("source", F.col("source").cast("string"))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _n_blocks(n_words: Column, block_words: int) -> Column:
    return _integer_divide(n_words + (block_words - 1), block_words)


def _extract_span_words(words: Column, spans_col: str) -> Column:
    """Return the words of each span. The outer transform makes Spark split the text once instead of once per span."""

    def slice_spans(word_array: Column) -> Column:
        return F.transform(
            spans_col,
            lambda span: F.slice(word_array, span["first_word"] + 1, span["n_words"]),
        )

    return F.transform(F.array(words), slice_spans)[0]


def _targets(
    sources: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling. The windows process only one row per source.

    Sources are sorted in the order they reach their caps. For each source, assume that all earlier ones are capped and
    the rest split the remaining budget by weight. The maximum of these levels is the actual words per unit of weight.
    """
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col(f"{_SOURCE_KEY}.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        weight_index = (F.row_number().over(Window.orderBy(_SOURCE_KEY)) - 1) % len(
            weights
        )
        weight = F.get(F.lit([float(value) for value in weights]), weight_index)
    sources = sources.withColumn("weight", weight)
    sources = sources.withColumn(
        "cap",
        F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(0),
    )

    cap_window = Window.orderBy(F.try_divide("cap", "weight"), _SOURCE_KEY)
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = share * F.sum("source_size").over(full_window) - (
        F.sum("cap").over(cap_window) - F.col("cap")
    )
    remaining_weight = F.sum("weight").over(
        cap_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    target = F.least(
        F.col("cap").cast("double"), F.col("weight") * F.max("level").over(full_window)
    )
    return levels.select(_SOURCE_KEY, "source_size", target.alias("target"))


def _add_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, the blocks needed to fill it (``n_draws``) and their global index range."""
    quota = F.col("quota")
    size = F.greatest("source_size", F.lit(1))
    n_draws = _integer_divide(quota, size) * _n_blocks(size, block_words) + _n_blocks(
        quota % size, block_words
    )
    quotas = targets.withColumn("quota", F.round("target").cast("long")).withColumn(
        "n_draws", n_draws
    )
    index_columns = {
        "first_ticket": F.sum("n_draws").over(Window.orderBy(_SOURCE_KEY))
        - F.col("n_draws"),
        "n_tickets": F.sum("n_draws").over(Window.partitionBy()),
    }
    return quotas.withColumns(index_columns)


def _assign_word_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``position``, each document's word offset within its source. A large source spans many range slices."""
    sliced = with_range_slices(
        sizes, [_SOURCE_KEY, F.xxhash64("key", F.lit(seed)), "key"]
    )
    totals = sliced.groupBy(_SOURCE_KEY, SLICE).agg(F.sum("size").alias("n_words"))
    slice_offset = F.sum("n_words").over(
        Window.partitionBy(_SOURCE_KEY).orderBy(SLICE)
    ) - F.col("n_words")
    joined = sliced.join(
        totals.select(_SOURCE_KEY, SLICE, slice_offset.alias("before")),
        [_SOURCE_KEY, SLICE],
    )
    offset_in_slice = F.sum("size").over(
        Window.partitionBy(_SOURCE_KEY, SLICE).orderBy(INDEX)
    ) - F.col("size")
    return stage(
        joined.withColumn("position", F.col("before") + offset_in_slice).drop("before")
    )


def _assign_blocks_to_slots(
    allocations: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each slot an ``epoch``, a source ``block`` and the number of words to read from it (``block_length``)."""
    first_draw = F.sum("n_slots").over(
        Window.partitionBy(_SOURCE_KEY).orderBy("shard")
    ) - F.col("n_slots")
    shards = repartition_across_cores(
        allocations.withColumn("first_draw", first_draw), _SOURCE_KEY, "shard"
    )
    slots = shards.select("*", F.posexplode("slots").alias("draw_in_shard", "slot"))

    size = F.col("source_size")
    draw = F.col("first_draw") + F.col("draw_in_shard")
    epoch = _integer_divide(draw, _n_blocks(size, block_words))
    index = draw % _n_blocks(size, block_words)
    # Keep a partial final block last, so the number of words already sampled can be derived from the draw index.
    n_full = _integer_divide(size, block_words)
    block = F.when(
        index < n_full,
        permuted(index, n_full, F.xxhash64(_SOURCE_KEY, epoch, F.lit(seed))),
    ).otherwise(index)
    length = F.least(
        F.lit(block_words), F.col("quota") - epoch * size - index * block_words
    )
    block_columns = (
        epoch.alias("epoch"),
        block.alias("block"),
        length.alias("block_length"),
    )
    return slots.select(_SOURCE_KEY, "shard", "slot", *block_columns)


def _join_blocks(
    slots: DataFrame, doc_offsets: DataFrame, block_words: int
) -> DataFrame:
    doc_start = F.col("position")
    doc_end = F.col("position") + F.col("size")
    blocks = F.sequence(
        _integer_divide(doc_start, block_words),
        _integer_divide(doc_end - 1, block_words),
    )
    doc_blocks = doc_offsets.filter(F.col("size") > 0).withColumn(
        "block", F.explode(blocks)
    )

    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_end, block_start + F.col("block_length"))
    span_columns = {
        "offset": start - block_start,
        "first_word": start - doc_start,
        "n_words": end - start,
    }
    spans = doc_blocks.join(stage(slots), [_SOURCE_KEY, "block"]).filter(end > start)
    base_columns = *_POSITION_COLUMNS, "key", "size", "epoch", "shard", "slot"
    return spans.select(
        *base_columns,
        *(column.cast("int").alias(name) for name, column in span_columns.items()),
    )
