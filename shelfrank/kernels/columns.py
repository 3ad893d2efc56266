"""Conversions between Arrow columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_values(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_offsets(lists: pa.ChunkedArray) -> np.ndarray:
    """Return each list's start offset in :func:`flatten_values`, plus the final end offset. Nulls count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return flatten_values(lists).reshape(len(lists), -1)


def split_into_lists(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Build a list column by splitting ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    return split_into_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_single_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap ``values`` in a single-row list column."""
    return split_into_lists(values, [len(values)])


def filter_rows(table: pa.Table, mask: pa.ChunkedArray) -> pa.Table:
    """Filter like ``table.filter(mask)``, but without copying batches in which every row matches."""
    batches = table.append_column("_wanted", mask).to_batches()
    filtered = [
        (
            batch
            if batch["_wanted"].true_count == len(batch)
            else batch.filter(batch["_wanted"])
        )
        for batch in batches
    ]
    return pa.Table.from_batches(
        [batch.drop_columns("_wanted") for batch in filtered], table.schema
    )


def sorted_distinct(values: pa.ChunkedArray) -> pa.Array:
    """Return the distinct values in ascending order. String ordering matches Spark's."""
    return pc.unique(values).sort()


def find_indices(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges into two flat arrays: the range index of each element, and the elements themselves."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, np.arange(len(range_indices)) + (
        starts + sizes - np.cumsum(sizes)
    ).take(range_indices)
