"""Cluster vectors into cells and compare them with cell centroids for inverted file (IVF) search."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from shelfrank.kernels.columns import split_into_lists, to_matrix

_ROWS_PER_BATCH = 1024


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield batch.slice(offset, _ROWS_PER_BATCH)


def nearest_cell(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Add a ``cell`` column with the index of the centroid nearest to each ``vector``."""
    half_squared_norms = (centres**2).sum(axis=1) / 2
    for batch in _slice_batches(batches):
        similarity = to_matrix(batch["vector"]) @ centres.T - half_squared_norms
        yield batch.append_column(
            "cell", pa.array(similarity.argmax(axis=1), pa.int32())
        )


def promising_cells(
    batches: Iterable[pa.RecordBatch],
    centres: np.ndarray,
    sizes: np.ndarray,
    depth: int,
) -> Iterator[pa.RecordBatch]:
    """Add a ``cells`` column with the cells to probe, by descending centroid score, to cover ``depth`` candidates."""
    for batch in _slice_batches(batches):
        order = np.argsort(-(to_matrix(batch["vector"]) @ centres.T), axis=1)
        probe_mask = np.cumsum(sizes[order], axis=1) - sizes[order] < depth
        yield batch.append_column(
            "cells",
            split_into_lists(
                order[probe_mask].astype(np.int32), probe_mask.sum(axis=1)
            ),
        )


def cluster_vectors(vectors: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
    """Yield clusters as sorted row indices, bisecting any larger than ``max_size`` on its first principal component."""
    clusters = [np.arange(len(vectors))]
    while clusters:
        members = clusters.pop()
        if len(members) <= max_size:
            yield np.sort(members)
            continue
        centred = vectors.take(members, axis=0)
        centred -= centred.mean(axis=0)
        projections = centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        order = np.argsort(projections)
        min_size = max(len(members) // 16, 1)
        splits = np.arange(min_size, len(members) - min_size + 1)
        best_split = splits[
            np.argmax(
                np.cumsum(projections[order])[splits - 1] ** 2
                / (splits * (len(members) - splits))
            )
        ]
        clusters += np.split(members[order], [best_split])
