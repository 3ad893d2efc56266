"""Map ids to contiguous integer indices and build sparse matrices in coordinate (COO) format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from shelfrank.operators.joins import skew_join
from shelfrank.operators.numbering import number_rows

USER_ORDER = ("user_id",)
ITEM_ORDER = ("first_date", "item_id")


def build_user_index(users: DataFrame) -> DataFrame:
    """Return ``(user_id, user_idx)`` for distinct users, indexed in id order."""
    return number_rows(users.select("user_id"), USER_ORDER, "user_idx").rows


def build_item_index(items: DataFrame) -> DataFrame:
    """Return ``(item_id, item_idx, first_date)`` for distinct items, indexed by first click date across all users."""
    return number_rows(items, ITEM_ORDER, "item_idx").rows.select(
        "item_id", "item_idx", "first_date"
    )


def build_new_index_entries(
    index: DataFrame,
    current: DataFrame,
    key_col: str,
    index_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Return entries for keys in ``current`` missing from ``index``, continuing its numbering in ``order_by`` order."""
    new_rows = current.join(index, key_col, "left_anti")
    return number_rows(new_rows, order_by, index_col, start=index.count()).rows


def build_interaction_matrix(
    interactions: DataFrame, user_index: DataFrame, item_index: DataFrame
) -> DataFrame:
    """Encode interactions as ``(user_idx, item_idx, weight)`` using the user and item indexes."""
    encoded = skew_join(
        skew_join(interactions, user_index, "user_id"), item_index, "item_id"
    )
    return encoded.select("user_idx", "item_idx", "weight")


def build_feature_matrix(
    features: DataFrame, index: DataFrame, key_col: str, index_col: str
) -> tuple[DataFrame, DataFrame]:
    """Build a feature matrix with rows aligned to ``index``, along with its feature vocabulary.

    Rows are joined on ``key_col`` rather than matched by position, so row indices are consistent across matrices.

    Returns:
        The matrix ``(row_idx, feature_idx, feature, weight)`` and the vocabulary ``(feature, feature_idx)``.
    """
    entries = skew_join(features, index, key_col).select(
        col(index_col).alias("row_idx"), "feature", "weight"
    )
    vocabulary = number_rows(
        entries.select("feature").distinct(), ["feature"], "feature_idx"
    ).rows
    return (
        skew_join(entries, vocabulary, "feature").select(
            "row_idx", "feature_idx", "feature", "weight"
        ),
        vocabulary,
    )


def shape(
    name: str, totals: DataFrame, n_rows: Column, n_cols: Column, n_cells: Column
) -> DataFrame:
    """Return ``(matrix, n_rows, n_cols, n_cells, density)``. The expressions must yield one row over ``totals``."""
    sizes = totals.select(
        lit(name).alias("matrix"),
        n_rows.cast("long").alias("n_rows"),
        n_cols.cast("long").alias("n_cols"),
        coalesce(n_cells, lit(0)).cast("long").alias("n_cells"),
    )
    return sizes.withColumn(
        "density", expr("try_divide(n_cells, double(n_rows) * n_cols)")
    )
