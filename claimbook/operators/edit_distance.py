"""Exact similarity self-join for strings within an edit distance of two.

If the longer string of a matching pair is split into any three segments, two edits leave at least one
intact, and it appears in the other string at nearly the same position (Li, Deng, Wang and Feng,
"Pass-Join", 2011). Only strings that share a segment therefore need to be compared.

Names often share long common phrases, which would skew those buckets. However, removing the shared segment
from both strings leaves remainders that are also at most two edits apart. An oversized bucket is therefore
split recursively on the region where its remainders differ, until it is small enough or the remainders are
so short that all its pairs match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.operators.columns import with_columns_computed_once, union_by_name
from claimbook.operators.joins import join_skew_aware
from claimbook.operators.partitions import repartition_across_cores
from claimbook.scratch import checkpoint, stage

MAX_DISTANCE = 2
# Up to about this size, pairwise comparison within a bucket is cheaper than splitting it again.
MAX_BUCKET_ROWS = 512


def find_similar_pairs(
    df: DataFrame, column: str, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return every pair ``text_a < text_b`` of the column's values whose edit ``distance`` is 1 or 2."""
    distinct_texts = checkpoint(
        repartition_across_cores(
            df.select(F.col(column).alias("text")).dropna().distinct(), "text"
        )
    )
    entries = _build_initial_entries(distinct_texts)
    finalized_dfs = []
    while True:
        entries = _bucket_by_segment(entries)
        oversized_buckets = stage(_find_oversized_buckets(entries, max_bucket_rows))
        if oversized_buckets.isEmpty():
            return _verify_candidate_pairs(union_by_name([*finalized_dfs, entries]))
        entries = join_skew_aware(entries, oversized_buckets, ["bucket"], "left")
        finalized_dfs.append(entries.filter(F.col("has_anchor").isNull()))
        entries = checkpoint(
            repartition_across_cores(
                entries.filter("has_anchor").drop("has_anchor"), "text"
            ).distinct()
        )
        entries = join_skew_aware(entries, _choose_split_points(entries), ["bucket"])


def _build_initial_entries(texts: DataFrame) -> DataFrame:
    """Create one entry per string and possible match length, with split points at the thirds of that length.

    An entry matches candidates whose remainder is ``shortfall`` characters longer than its own. An
    *anchor* has never been split at a shifted position and can be the longer side of a pair.
    """
    length_diff = F.explode(F.sequence(F.lit(0), F.lit(MAX_DISTANCE)))
    match_length = F.length("text") + F.col("shortfall")
    return texts.withColumn("shortfall", length_diff).withColumns(
        {
            "remainder": F.col("text"),
            "bucket": F.lit(0).cast("bigint"),
            "is_anchor": F.col("shortfall") == 0,
            "cuts": F.array(*(match_length * i / 3 for i in range(4))).cast(
                "array<int>"
            ),
        }
    )


def _bucket_by_segment(entries: DataFrame) -> DataFrame:
    """Bucket each entry by every segment it could share with a match, removing that segment from its remainder."""
    remainder, length_diff, segment, shift = map(
        F.col, ("remainder", "shortfall", "segment", "shift")
    )
    # The first segment is left-aligned and the last is right-aligned. The middle one matters only if both
    # others contain an edit, so it shifts by at most one position.
    segment_shifts = [(0, 0), (1, -1), (1, 0), (1, 1), (2, length_diff)]
    alignments = F.array(
        *(
            F.struct(F.lit(i).alias("segment"), F.lit(offset).alias("shift"))
            for i, offset in segment_shifts
        )
    )
    segments = (
        entries.select("*", F.inline(alignments))
        .filter((segment != 1) | (length_diff - shift <= 1))
        .withColumns(
            {
                "start": F.get("cuts", segment) - shift,
                "end": F.get("cuts", segment + 1) - shift,
            }
        )
    )
    start, end = F.col("start"), F.col("end")
    return segments.filter((start >= 0) & (end <= F.length(remainder))).select(
        "text",
        F.concat(F.left(remainder, start), F.substr(remainder, end + 1)).alias(
            "remainder"
        ),
        F.xxhash64(
            "bucket", "cuts", segment, F.substr(remainder, start + 1, end - start)
        ).alias("bucket"),
        "shortfall",
        (F.col("is_anchor") & (shift == 0)).alias("is_anchor"),
    )


def _find_oversized_buckets(entries: DataFrame, max_bucket_rows: int) -> DataFrame:
    """Return the buckets that need another split. Those without an anchor produce no pairs."""
    splittable = entries.filter(
        F.length("remainder") + F.col("shortfall") > MAX_DISTANCE
    )
    bucket_sizes = splittable.groupBy("bucket").agg(
        F.count("*").alias("n_rows"), F.bool_or("is_anchor").alias("has_anchor")
    )
    return bucket_sizes.filter(F.col("n_rows") > max_bucket_rows).drop("n_rows")


def _choose_split_points(entries: DataFrame) -> DataFrame:
    """Choose three non-empty segments per bucket, dividing the positions where its min and max anchors differ."""
    anchors_by_bucket = entries.filter("is_anchor").groupBy("bucket")
    diff_mask = F.zip_with(
        F.split(F.min("remainder"), ""),
        F.split(F.max("remainder"), ""),
        lambda a, b: a != b,
    )
    diff_positions = F.array_compact(
        F.transform(
            diff_mask, lambda is_different, position: F.when(is_different, position)
        )
    )
    bucket_diffs = anchors_by_bucket.agg(
        diff_positions.alias("places"), F.length(F.min("remainder")).alias("length")
    )

    length, split_points = F.col("length"), [F.lit(0)]
    for i in (1, 2):
        diff_position = F.get("places", (F.size("places") * i / 3).cast("int"))
        target_position = F.coalesce(diff_position, (length * i / 3).cast("int"))
        split_points.append(
            F.least(F.greatest(target_position, split_points[-1] + 1), length - 3 + i)
        )
    return bucket_diffs.select("bucket", F.array(*split_points, length).alias("cuts"))


def _verify_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Prefilter each bucket's pairs on their short remainders, then verify the candidates on the full strings."""
    bucketed = repartition_across_cores(
        entries.select("bucket", "is_anchor", "text", "remainder"), "bucket"
    )
    anchors = (
        bucketed.filter("is_anchor")
        .drop("is_anchor")
        .toDF("bucket", "anchor", "anchor_remainder")
    )
    is_within_distance = (
        F.levenshtein("anchor_remainder", "remainder", MAX_DISTANCE) >= 0
    )
    candidate_pairs = (
        bucketed.join(anchors.hint("merge"), "bucket")
        .filter((F.col("anchor") != F.col("text")) & is_within_distance)
        .select(
            F.least("anchor", "text").alias("text_a"),
            F.greatest("anchor", "text").alias("text_b"),
        )
        .distinct()
    )
    return with_columns_computed_once(
        candidate_pairs, distance=F.levenshtein("text_a", "text_b", MAX_DISTANCE)
    ).filter("distance > 0")
