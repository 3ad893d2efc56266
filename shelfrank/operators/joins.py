"""Join helpers for skewed keys and tables that are too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

BROADCAST_LIMIT_BYTES = 64 << 20
_BYTES_PER_VALUE = 32

# Maximum number of rows in the broadcast Bloom filter, each holding two longs.
_FILTER_WORDS = 1 << 21


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, while allowing adaptive query execution (AQE) to handle skewed keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator relies
    on the join's partitioning. Joining to an aggregate on the same key violates the first condition, and grouping
    by that key afterwards violates the second. Adding a hash of the key to the join keys leaves the result unchanged
    but gives the join a partitioning that no other operator shares. A small side is still broadcast.

    In a left, semi or anti join only ``left`` can be split, so ``right`` should have one row per key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Cast to string so that an int and a bigint with the same value get the same hash.
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)}) AS _route"
    return (
        left.selectExpr("*", key_hash)
        .join(right.selectExpr("*", key_hash), ["_route", *keys], how)
        .drop("_route")
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table of scalar columns and return whether its estimated size is within the broadcast limit."""
    size_exprs = [
        f"ifnull(octet_length(string(`{name}`)), 0L) + {_BYTES_PER_VALUE}"
        for name in table.columns
    ]
    return (
        table.selectExpr(f"ifnull(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= BROADCAST_LIMIT_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough; otherwise return it unchanged for a shuffle join.

    Intended for selective filters over large tables. Spark estimates their output to be as large as their input
    until it has already shuffled the other side.
    """
    return broadcast(table) if fits_broadcast(table) else table


def bloom_prefilter(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table to the rows that may match ``keys`` on its columns, without shuffling the table.

    Uses a Bloom filter of bounded size, so the result includes a few false positives, and more with tens of
    millions of keys. Follow it with an exact join.
    """
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys.columns)})"
    word_index = expr(f"{key_hash} & {_FILTER_WORDS - 1}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({key_hash}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return table.join(broadcast(bloom_filter), might_contain, "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
