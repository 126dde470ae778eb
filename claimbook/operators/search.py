"""Substring search with wildcards, for a single term or a DataFrame of terms.

In a term, ``%`` matches any sequence of characters and ``_`` matches exactly one; all other characters,
including the backslash, are literals. Matching is case-insensitive for A-Z only. A null or empty term
matches every row, including rows with null text.
"""

from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.text import replace_literal
from claimbook.operators.joins import join_skew_aware
from claimbook.operators.partitions import repartition_across_cores
from claimbook.scratch import stage

# Terms are indexed by n-grams of these lengths. An n-gram's frequency is estimated from its least frequent trigram.
NGRAM_LENGTHS = (8, 3, 2, 1)
_FREQUENCY_NGRAM_LENGTH = 3


def fold_case(text: Column) -> Column:
    """Normalize a term or text for comparison: lowercase A-Z and replace null with an empty string."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def search(df: DataFrame, text_column: str, term: str | None) -> DataFrame:
    """Return the rows whose ``text_column`` matches ``term``."""
    if not term:
        return df
    return df.filter(
        F.col(text_column).isNotNull()
        & F.rlike(fold_case(F.col(text_column)), _expression(fold_case(F.lit(term))))
    )


def fold_case_nullable(text: Column) -> Column:
    """Lowercase A-Z and preserve nulls, as :func:`is_match` expects."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def prepare_terms(terms: DataFrame) -> DataFrame:
    """Precompute the literal parts and regex of each case-folded ``term``, so :func:`is_match` can reuse them."""
    term = F.col("term")
    literal_parts = F.array_remove(F.split(term, "[%_]"), "")
    return terms.withColumns(
        {
            "_parts": literal_parts,
            "_expression": F.when(term.rlike("[%_]"), _expression(term)),
        }
    )


def is_match(text: Column) -> Column:
    """Check whether text normalized by :func:`fold_case_nullable` matches the row's prepared term.

    The regex is recompiled whenever the term changes, so it only runs on text that contains all the literal parts.
    """
    contains_all_parts = F.forall("_parts", lambda part: text.contains(part))
    return (
        F.when(F.col("term") == "", True)
        .when(F.col("_expression").isNull(), text.contains(F.col("term")))
        .otherwise(
            contains_all_parts & (F.regexp_instr(text, F.col("_expression")) > 0)
        )
    )


def aggregate_matches(
    df: DataFrame,
    text_column: str,
    terms: DataFrame,
    group_by: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate matching rows by ``term`` and ``group_by`` with sum, min or max, omitting groups with no matches.

    ``terms`` has a single column, ``term``, of distinct :func:`fold_case` values. To avoid a cross join, each term is
    indexed by its least frequent literal n-gram and joined only to rows containing it. Matches are partially aggregated
    in the task that finds them. Wildcard-only terms just require a minimum length, so they join to per-length aggregates.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    has_literal = F.col("term").rlike("[^%_]")

    normalized = repartition_across_cores(df, *df.columns).withColumn(
        "_text", fold_case_nullable(F.col(text_column))
    )
    ngrams = F.array_distinct(
        F.concat(
            *(_extract_ngrams(F.col("_text"), ".", length) for length in NGRAM_LENGTHS)
        )
    )
    term_index = stage(_index_terms(terms.filter(has_literal), normalized))
    candidates = join_skew_aware(
        normalized.withColumn("_piece", F.explode(ngrams)), term_index, ["_piece"]
    )
    literal_matches = (
        candidates.filter(is_match(F.col("_text")))
        .groupBy("term", *group_by)
        .agg(*agg_exprs)
    )

    # Null text gets length -1, so only the empty term (minimum length -1) matches it.
    by_length = df.groupBy(
        *group_by, F.coalesce(F.length(text_column), F.lit(-1)).alias("_length")
    ).agg(*agg_exprs)
    exploded_lengths = by_length.withColumn(
        "_length", F.explode(F.sequence(F.lit(-1), "_length"))
    )
    by_min_length = exploded_lengths.groupBy(*group_by, "_length").agg(*agg_exprs)
    min_length = F.when(F.col("term") == "", -1).otherwise(
        F.length(replace_literal(F.col("term"), "%", ""))
    )
    wildcard_terms = terms.filter(~has_literal).withColumn("_length", min_length)
    wildcard_matches = by_min_length.join(wildcard_terms.hint("merge"), "_length")
    return literal_matches.unionByName(wildcard_matches.drop("_length"))


def _index_terms(terms: DataFrame, normalized: DataFrame) -> DataFrame:
    """Return each prepared term with its least frequent n-gram as the join key."""
    term = F.col("term")
    long_ngrams, trigrams, *short_ngrams = (
        _extract_ngrams(term, "[^%_]", length) for length in NGRAM_LENGTHS
    )
    ngrams_by_priority = [
        F.when(F.size(ngrams) > 0, ngrams)
        for ngrams in (F.concat(long_ngrams, trigrams), *short_ngrams)
    ]
    candidates = terms.select(
        "term", F.explode(F.coalesce(*ngrams_by_priority)).alias("_piece")
    ).withColumn(
        "_counted",
        F.explode_outer(_extract_ngrams(F.col("_piece"), ".", _FREQUENCY_NGRAM_LENGTH)),
    )
    occurrences = normalized.select(
        F.explode(_extract_ngrams(F.col("_text"), ".", _FREQUENCY_NGRAM_LENGTH)).alias(
            "_counted"
        )
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("_piece"), "_piece")
    return (
        candidates.join(occurrences.groupBy("_counted").count(), "_counted", "left")
        .groupBy("term")
        .agg(F.min_by("_piece", sort_key).alias("_piece"))
        .transform(prepare_terms)
    )


def _extract_ngrams(text: Column, char_pattern: str, length: int) -> Column:
    """Extract all n-grams of ``length`` characters matching ``char_pattern``, including overlapping ones."""
    return F.regexp_extract_all(
        text, F.lit(f"(?s)(?=({char_pattern}{{{length}}}))."), 1
    )


def _expression(term: Column) -> Column:
    """Convert a term to a regex. Atomic groups prevent catastrophic backtracking on terms with many ``%``."""
    escaped = F.regexp_replace(term, r"[\\.^$|?*+()\[\]{}]", r"\\$0")
    return F.concat(
        F.lit(r"(?s)\A(?>.*?"),
        replace_literal(replace_literal(escaped, "_", "."), "%", ")(?>.*?"),
        F.lit(")"),
    )
