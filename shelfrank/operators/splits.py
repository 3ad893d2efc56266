"""Train/test splits with exact sizes, independent of input order and partitioning.

The splits read their input more than once, so pass a stored or materialized table.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from shelfrank.functions.sampling import (
    as_ratio,
    seeded_hash,
    floor_fraction,
    round_fraction,
)
from shelfrank.operators.joins import skew_join
from shelfrank.operators.numbering import number_rows, rank_within_groups
from shelfrank.sources.scratch import materialize

SmallUserSplit = Literal["train", "test"]

# Default fraction of each user's items to hold out.
TEST_FRACTION = 0.1

MAX_COPIES_PER_TASK = 100_000
_HISTOGRAM_BITS = 12


def holdout_size(
    n_items: Column, fraction: float, small_users: SmallUserSplit
) -> Column:
    """Return the number of a user's items to hold out.

    ``small_users`` is the split that gets all items of a user whose holdout size rounds down to zero.
    """
    if small_users not in ("train", "test"):
        raise ValueError(f"small_users must be 'train' or 'test', not {small_users!r}")
    n_test = floor_fraction(n_items, fraction)
    return (
        when(n_test == 0, n_items).otherwise(n_test)
        if small_users == "test"
        else n_test
    )


def holdout_last(
    pairs: DataFrame,
    order_by: Sequence[str],
    fraction: float,
    small_users: SmallUserSplit,
) -> DataFrame:
    """Add ``split``: ``test`` for each user's last ``n_test`` pairs by ``order_by``, ``train`` for the rest.

    Also adds ``n_test`` and ``position``, the pair's zero-based index in that order.
    """
    is_test = col("position") >= col("group_size") - col("n_test")
    return (
        rank_within_groups(pairs, ["user_id"], order_by)
        .withColumn("n_test", holdout_size(col("group_size"), fraction, small_users))
        .withColumn("split", when(is_test, "test").otherwise("train"))
        .drop("group_size")
    )


def holdout_tail(
    pairs: DataFrame,
    fraction: float = TEST_FRACTION,
    small_users: SmallUserSplit = "test",
    arrival_col: str = "first_date",
) -> DataFrame:
    """Hold out each user's newest items, by when each item first appeared in the data.

    An item's first appearance is its minimum ``arrival_col`` value across all users.
    """
    item_first_seen = pairs.groupBy("item_id").agg(F.min(arrival_col).alias("_entered"))
    with_first_seen = skew_join(pairs, item_first_seen, "item_id", "left").select(
        *pairs.columns, "_entered"
    )
    return holdout_last(
        with_first_seen, ["_entered", "item_id"], fraction, small_users
    ).drop("_entered")


def holdout_recent(
    pairs: DataFrame,
    fraction: float = TEST_FRACTION,
    small_users: SmallUserSplit = "train",
) -> DataFrame:
    """Hold out the items that each user clicked most recently."""
    return holdout_last(pairs, ["last_date", "item_id"], fraction, small_users)


def holdout_random(
    pairs: DataFrame,
    fraction: float = TEST_FRACTION,
    small_users: SmallUserSplit = "train",
    seed: int = 0,
) -> DataFrame:
    """Hold out a uniform sample of each user's items."""
    hashed_df = pairs.withColumn("_draw", seeded_hash(seed, "user_id", "item_id"))
    return holdout_last(hashed_df, ["_draw", "item_id"], fraction, small_users).drop(
        "_draw"
    )


def compute_split_totals(holdout: DataFrame, key: str) -> DataFrame:
    """Compute ``n_train``, ``n_test``, ``train_weight`` and ``test_weight`` per ``key`` (user or item)."""
    split_conditions = {split: col("split") == split for split in ("train", "test")}
    counts = [
        count_if(condition).alias(f"n_{split}")
        for split, condition in split_conditions.items()
    ]
    weights = [
        F.sum(when(condition, col("weight")).otherwise(0)).alias(f"{split}_weight")
        for split, condition in split_conditions.items()
    ]
    return holdout.groupBy(key).agg(*counts, *weights)


def split_in_order(
    df: DataFrame, order_by: Sequence[str], train_fraction: float = 0.8
) -> DataFrame:
    """Add ``row_idx`` and ``split``: ``TRAIN`` for the first rows by ``order_by``, ``VALIDATION`` for the rest."""
    numbered_df, n_rows = number_rows(df, order_by, "row_idx")
    n_train = math.floor(n_rows * as_ratio(train_fraction))
    return numbered_df.withColumn(
        "split", when(col("row_idx") < n_train, "TRAIN").otherwise("VALIDATION")
    )


def split_stratified(
    df: DataFrame, stratum_col: str, fraction: float = 0.2, seed: int = 0
) -> DataFrame:
    """Add ``n_test`` and ``split``, randomly assigning the same fraction of every stratum to ``test``.

    No unique key is required: duplicate rows are sampled independently.
    """
    other_cols = [column for column in df.columns if column != stratum_col]
    hashed_df = materialize(_number_duplicate_rows(df)).withColumn(
        "_draw", seeded_hash(seed, *df.columns, "_copy")
    )
    return (
        rank_within_groups(hashed_df, [stratum_col], ["_draw", *other_cols, "_copy"])
        .withColumn("n_test", round_fraction(col("group_size"), fraction))
        .withColumn(
            "split", when(col("position") < col("n_test"), "test").otherwise("train")
        )
        .select(*df.columns, "n_test", "split")
    )


def _number_duplicate_rows(df: DataFrame) -> DataFrame:
    """Add a ``_copy`` index to duplicate rows. Large duplicate groups are counted once and exploded across tasks."""
    duplicate_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    small_groups = duplicate_counts.filter(
        col("_copies") <= MAX_COPIES_PER_TASK
    ).withColumn("_from", lit(1).cast("long"))
    large_groups = (
        duplicate_counts.filter(col("_copies") > MAX_COPIES_PER_TASK)
        .withColumn(
            "_from", explode(sequence(lit(1), "_copies", lit(MAX_COPIES_PER_TASK)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_from"
        )
    )
    chunk_end = least("_copies", col("_from") + (MAX_COPIES_PER_TASK - 1))
    return small_groups.unionByName(large_groups).select(
        *df.columns, explode(sequence("_from", chunk_end)).alias("_copy")
    )


def split_masked(pairs: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Mask a uniform sample of all pairs for training, and keep every pair for testing.

    Adds ``masked``, ``train_weight``, ``test_label`` and ``user_altered``, which flags all rows of users
    with at least one masked pair.
    """
    hashed_df = pairs.withColumn("_draw", seeded_hash(seed, "user_id", "item_id"))
    flagged_df = hashed_df.withColumn(
        "masked", _lowest_draws_condition(hashed_df, fraction)
    ).drop("_draw")
    altered_users = (
        flagged_df.filter("masked")
        .select("user_id", lit(True).alias("_altered"))
        .distinct()
    )
    return skew_join(flagged_df, altered_users, "user_id", "left").select(
        *flagged_df.columns,
        when(col("masked"), 0).otherwise(col("weight")).alias("train_weight"),
        lit(1).alias("test_label"),
        col("_altered").isNotNull().alias("user_altered"),
    )


def _lowest_draws_condition(hashed_df: DataFrame, fraction: float) -> Column:
    """Return a predicate that matches exactly the ``ceil(fraction * n)`` pairs with the lowest ``_draw`` hashes.

    A fixed-size histogram of the hashes locates the bin containing the cutoff, so only that bin is sorted.
    """
    order_by = ["_draw", "user_id", "item_id"]
    hash_bin = shiftright("_draw", 64 - _HISTOGRAM_BITS)
    histogram = sorted(hashed_df.groupBy(hash_bin).count().collect())
    n_remaining = math.ceil(
        sum(bin_size for _, bin_size in histogram) * as_ratio(fraction)
    )
    for bin_id, bin_size in histogram:
        if 0 < n_remaining <= bin_size:
            bin_df = number_rows(
                hashed_df.filter(hash_bin == bin_id).select(order_by),
                order_by,
                "_place_in_bin",
                1,
            ).rows
            cutoff_row = bin_df.filter(col("_place_in_bin") == n_remaining).first()
            return struct(*order_by) <= struct(
                *(lit(cutoff_row[name]).alias(name) for name in order_by)
            )
        n_remaining -= bin_size
    return lit(False)
