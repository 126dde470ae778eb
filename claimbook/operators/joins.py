"""Skew-aware equi-joins and aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.operators.columns import not_null
from claimbook.operators.partitions import estimated_bytes, repartition_by_row_count
from claimbook.scratch import checkpoint, stage

# Keys with more rows than this are considered hot and split across tasks.
HOT_KEY_ROWS = 200_000
# Expected number of sampled rows for a key at that threshold; determines the sampling fraction.
HOT_KEY_SAMPLE_COUNT = 50
# Salts can collide when hashed to partitions, so use many small salt buckets per key rather than a few large ones.
ROWS_PER_SALT = 25_000
MAX_SALTS = 100_000
# Caps the broadcast list of hot keys. Any other key has under 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Caps the Bloom filter size; only non-zero words are broadcast. Ten million keys give a 6% false positive rate.
BLOOM_WORDS = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or right join on identically named columns using null-safe equality."""
    key_aliases = {name: f"_other_{name}" for name in on}
    if how == "right":
        left = left.withColumnsRenamed(key_aliases)
    else:
        right = right.withColumnsRenamed(key_aliases)
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right, condition, how).drop(*key_aliases.values())


def join_skew_aware(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    n_rows: int = 0,
) -> DataFrame:
    """Perform an inner or left join without sending all rows of a hot key in ``df`` to one task.

    Broadcasts ``lookup`` if it fits the broadcast threshold, and otherwise uses :func:`join_salted`. A lookup
    estimated above the threshold is first staged and measured, because Spark greatly overestimates aggregates.
    It underestimates the output of an explode, so the caller must stage such a lookup.
    """
    if not fits_broadcast(lookup):
        lookup = stage(lookup)
    if not fits_broadcast(lookup):
        return join_salted(df, lookup, on, how, null_safe, n_rows)
    join_fn = join_null_safe if null_safe else DataFrame.join
    return join_fn(df, F.broadcast(lookup), list(on), how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    n_rows: int = 0,
) -> DataFrame:
    """Perform an inner, left or right join, salting the hot keys of ``df`` and replicating only their lookup rows.

    If ``n_rows``, the row count of ``df``, is given, enough partitions are used for each to be sorted in memory.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"unsupported join type: {how}")
    join_fn = join_null_safe if null_safe else DataFrame.join
    if how != "left" and not null_safe:
        df = df.filter(not_null(*on))
    hot_keys = F.broadcast(checkpoint(_find_hot_keys(df, on)))
    n_salts = F.coalesce("_n_salts", F.lit(1))
    # The salt is independent of row order, so a retried task sends its rows to the same partitions.
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.pmod(F.xxhash64(*hashable_cols, F.spark_partition_id()), n_salts)
    salted = join_null_safe(df, hot_keys, on, "left").withColumns(
        {"_salt": salt, "_found": F.lit(True)}
    )
    replicated_lookup = join_null_safe(lookup, hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    )
    salted = repartition_by_row_count(salted.drop("_n_salts"), n_rows, *on, "_salt")
    joined = join_fn(salted, replicated_lookup.hint("merge"), [*on, "_salt"], how)
    if how == "right":
        # A hot key always exists in ``df``, so drop the unmatched replicas for salts that received no rows.
        joined = joined.filter(F.col("_found") | F.col("_n_salts").isNull())
    return joined.drop("_salt", "_n_salts", "_found")


def aggregate_high_cardinality(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by a high-cardinality key, with a bounded number of groups per task.

    Map-side aggregation saves little on such keys and holds a whole input split in memory, so rows are shuffled
    first. Only hot keys are still aggregated before the shuffle, to avoid sending all their rows to one task.
    """
    n_rows = df.count()
    if (
        n_rows <= HOT_KEY_ROWS
        or (hot_keys := checkpoint(_find_hot_keys(df, group_cols))).isEmpty()
    ):
        return (
            repartition_by_row_count(df, n_rows, *group_cols)
            .groupBy(*group_cols)
            .agg(*aggregates)
        )
    flagged = join_null_safe(df, F.broadcast(hot_keys), group_cols, "left")
    is_hot = not_null("_n_salts")
    non_hot_aggregated = (
        repartition_by_row_count(flagged.filter(~is_hot), n_rows, *group_cols)
        .groupBy(*group_cols)
        .agg(*aggregates)
    )
    return non_hot_aggregated.unionByName(
        flagged.filter(is_hot).groupBy(*group_cols).agg(*aggregates)
    )


def flag_possible_matches(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], output_col: str
) -> DataFrame:
    """Flag rows whose key may be in ``lookup`` using a Bloom filter, without shuffling ``df``.

    There are no false negatives and few false positives. Matching is null-safe, and the key columns must have the
    same types on both sides. Each lookup key sets three bits in one word of the filter.
    """
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("long")
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, F.shiftright(key_hash, n).cast("int"))
        for n in (40, 46, 52)
    )
    word_index = F.pmod(key_hash, BLOOM_WORDS)
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return probed.withColumn(
        output_col, F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    ).drop("_word", "_bits")


def filter_possible_matches(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Use a Bloom filter to drop most rows with no match in ``lookup`` before a later join shuffles them."""
    return (
        flag_possible_matches(df, lookup, on, "_may_match")
        .filter("_may_match")
        .drop("_may_match")
    )


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hot keys and their salt counts. Sampling affects only partitioning, never the query result."""
    fraction = min(1.0, HOT_KEY_SAMPLE_COUNT / HOT_KEY_ROWS)
    key_counts = (
        df.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .agg((F.count("*") / fraction).alias("_n_rows"))
    )
    hot_keys = (
        key_counts.filter(F.col("_n_rows") > HOT_KEY_ROWS)
        .orderBy(F.desc("_n_rows"))
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(
        *on,
        F.least(F.ceil(F.col("_n_rows") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
            "_n_salts"
        ),
    )
