"""Per-tile normal equations for implicit ALS. Each system is stored as its matrix plus a right-hand-side row.

Every id is assigned to a home tile, whose *block* stores the factors of its ids in ascending id order. Tiles on the
opposite side look up partner factors by position in the messages they receive from the blocks, so after the initial
partitioning, factors are shuffled without their ids. An id is *split* (the ``divided`` column) if its pairs are spread
over several tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfrank.kernels.columns import (
    to_single_list,
    find_indices,
    sorted_distinct,
    to_lists,
    to_matrix,
)

# Factors are rounded to multiples of this step, so sums of their products are exact in any aggregation order.
QUANTIZATION_STEP = 2.0**-16

_IDS_PER_BATCH = 1024
_PAIRS_PER_BATCH = 16_384


def _compress_array(values: np.ndarray, dtype: str) -> bytes:
    """Compress losslessly with byte shuffling and zstd. Bytes of equal significance are similar, so they are grouped."""
    byte_planes = (
        values.astype(dtype, order="C", copy=False)
        .reshape(-1, 1)
        .view(np.uint8)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_array(compressed: pa.Scalar, dtype: str) -> np.ndarray:
    data = compressed.as_buffer()
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes()), "zstd"), np.uint8
    )
    return (
        np.stack(byte_planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        .view(dtype)
        .ravel()
    )


def pack_pairs(pairs: pa.Table) -> pa.Table:
    """Pack a tile's ``(tile, id, home, divided, partner, partner_home, weight)`` pairs into one row, sorted by id."""
    ids = sorted_distinct(pairs["id"])
    partners = sorted_distinct(pairs["partner"])
    id_indices = find_indices(pairs["id"], ids)
    partner_indices = find_indices(pairs["partner"], partners)
    senders = np.empty(len(partners), np.int32)
    senders[partner_indices] = pairs["partner_home"].to_numpy()
    received_positions = np.argsort(np.argsort(senders, kind="stable")).astype(np.int32)
    split_ids = (
        pairs.select(["id", "home"])
        .filter(pairs["divided"])
        .group_by(["id", "home"])
        .aggregate([])
    )
    order = np.argsort(id_indices)
    columns = {
        "tile": pairs["tile"][:1],
        "sizes": [_compress_array(np.bincount(id_indices), "<i4")],
        "partners": [
            _compress_array(received_positions[partner_indices[order]], "<i4")
        ],
        "weights": [_compress_array(pairs["weight"].to_numpy()[order], "<f8")],
        "divided": to_single_list(find_indices(split_ids["id"], ids)),
        "ids": to_single_list(split_ids["id"].combine_chunks()),
        "homes": to_single_list(split_ids["home"].combine_chunks()),
    }
    return pa.table(columns)


def pack_routes(needs: pa.Table) -> pa.Table:
    """Pack a home tile's distinct ``(tile, id, divided, reader)`` records into one row.

    The row holds the ``ids``, the indices of split ids (``divided``), and the ``routes`` that map factors to the tiles
    that read them.
    """
    ids = sorted_distinct(needs["id"])
    id_indices = find_indices(needs["id"], ids)
    route_keys = np.sort(needs["reader"].to_numpy().astype(np.int64) << 32 | id_indices)
    split_indices = to_single_list(np.unique(id_indices[needs["divided"].to_numpy()]))
    routes = [_compress_array(np.diff(route_keys, prepend=0), "<i8")]
    return pa.table(
        {
            "tile": needs["tile"][:1],
            "ids": to_single_list(ids),
            "divided": split_indices,
            "routes": routes,
        }
    )


def _build_factor_block(home: pa.Table, factors: np.ndarray) -> pa.Table:
    batches = (
        batch.astype(np.float64)
        for batch in np.array_split(factors, len(factors) // _PAIRS_PER_BATCH + 1)
    )
    gram = to_single_list(sum(batch.T @ batch for batch in batches).ravel())
    compressed = [_compress_array(factors, "<f4")]
    return pa.table(
        {
            "tile": home["tile"],
            "routes": home["routes"],
            "factors": compressed,
            "gram": gram,
        }
    )


def to_block(home: pa.Table, rows: pa.Table) -> pa.Table:
    """Pack a home tile's ``(id, factors)`` rows into a block, with their Gram matrix in ``gram``."""
    return _build_factor_block(home, to_matrix(rows.sort_by("id")["factors"]))


def from_block(home: pa.Table, block: pa.Table) -> pa.Table:
    """Unpack a home tile's block into ``(id, factors)`` rows."""
    ids = home["ids"][0].values
    return pa.table(
        {
            "id": ids,
            "factors": to_lists(
                _decompress_array(block["factors"][0], "<f4").reshape(len(ids), -1)
            ),
        }
    )


def send(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Yield a ``(tile, sender, factors)`` message per block and destination tile, with each required vector once."""
    for batch in batches:
        for sender, routes, compressed in zip(
            batch["tile"], batch["routes"], batch["factors"]
        ):
            route_keys, factors = np.cumsum(
                _decompress_array(routes, "<i8")
            ), _decompress_array(compressed, "<f4").reshape(-1, length)
            starts = np.flatnonzero(np.diff(route_keys >> 32, prepend=-1))
            messages = [
                _compress_array(factors[indices], "<f4")
                for indices in np.split(route_keys & 0xFFFFFFFF, starts[1:])
            ]
            tiles = (route_keys[starts] >> 32).astype(np.int32)
            yield pa.record_batch(
                {
                    "tile": tiles,
                    "sender": pa.repeat(sender, len(tiles)),
                    "factors": messages,
                }
            )


def _iter_normal_equations(
    packed: pa.Table, sizes: np.ndarray, fixed_factors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(id indices, normal equation terms)`` for batches of ids with the same number of pairs in the tile."""
    partners = _decompress_array(packed["partners"][0], "<i4")
    weights = _decompress_array(packed["weights"][0], "<f8")
    starts = np.cumsum(sizes) - sizes
    size_order = np.argsort(sizes)
    for size_group in np.split(
        size_order, np.flatnonzero(np.diff(sizes[size_order])) + 1
    ):
        size = sizes[size_group[0]]
        batch_size = min(_IDS_PER_BATCH, _PAIRS_PER_BATCH // size + 1)
        for id_indices in np.split(
            size_group, range(batch_size, len(size_group), batch_size)
        ):
            pairs = starts[id_indices, None] + np.arange(size)
            partner_factors = fixed_factors.take(partners[pairs], axis=0).astype(
                np.float64
            )
            weight = weights[pairs][..., None]
            yield id_indices, np.concatenate(
                [partner_factors * weight, 1 + weight], axis=2
            ).transpose(0, 2, 1) @ partner_factors


def _solve_normal_equations(
    terms: np.ndarray, n_pairs: np.ndarray, gram: np.ndarray, penalty: float
) -> np.ndarray:
    matrices = terms[:, :-1] + (
        gram + penalty * n_pairs[:, None, None] * np.eye(len(gram))
    )
    return (
        np.rint(
            np.linalg.solve(matrices, terms[:, -1, :, None])[..., 0] / QUANTIZATION_STEP
        )
        * QUANTIZATION_STEP
    ).astype("f4")


def solve_tile(
    packed: pa.Table, parcels: pa.Table, gram: np.ndarray, penalty: float
) -> pa.Table:
    """Solve a tile's normal equations, returning one ``(tile, factors)`` row for all of its unsplit ids.

    Each split id gets a ``(tile, id, n_pairs, terms)`` row of partial sums instead. ``tile`` is always the home tile.
    """
    sorted_messages = (
        parcels["factors"][row] for row in np.argsort(parcels["sender"].to_numpy())
    )
    fixed_factors = np.concatenate(
        [_decompress_array(message, "<f4") for message in sorted_messages]
    ).reshape(-1, len(gram))
    sizes = _decompress_array(packed["sizes"][0], "<i4")
    split_indices = packed["divided"][0].values.to_numpy()
    partial_indices = np.full(len(sizes), -1)
    partial_indices[split_indices] = np.arange(len(split_indices))
    factors = np.empty((len(sizes), len(gram)), "f4")
    partial_terms = np.empty((len(split_indices), gram.size + len(gram)))
    for id_indices, terms in _iter_normal_equations(packed, sizes, fixed_factors):
        factors[id_indices] = _solve_normal_equations(
            terms, sizes[id_indices], gram, penalty
        )
        is_split = partial_indices[id_indices] >= 0
        partial_terms[partial_indices[id_indices[is_split]]] = terms.reshape(
            len(id_indices), -1
        )[is_split]
    solved = pa.table(
        {
            "tile": packed["tile"],
            "factors": [_compress_array(factors[partial_indices < 0], "<f4")],
        }
    )
    homes = packed["homes"][0].values
    ids = packed["ids"][0].values
    partials = pa.table(
        {
            "tile": homes,
            "id": ids,
            "n_pairs": sizes[split_indices],
            "terms": to_lists(partial_terms),
        }
    )
    return pa.concat_tables([solved, partials], promote_options="default")


def finish_block(
    home: pa.Table, results: pa.Table, gram: np.ndarray, penalty: float
) -> pa.Table:
    """Build a home tile's block from :func:`solve_tile` results, merging and solving the partial sums of split ids."""
    unsplit_factors = [
        _decompress_array(compressed, "<f4")
        for compressed in results["factors"].drop_null()
    ]
    factors = np.concatenate([np.empty(0, "f4"), *unsplit_factors]).reshape(
        -1, len(gram)
    )
    partials = results.filter(results["factors"].is_null()).sort_by("id")
    if partials.num_rows:
        _, starts = np.unique(
            find_indices(partials["id"], sorted_distinct(partials["id"])),
            return_index=True,
        )
        terms = np.add.reduceat(to_matrix(partials["terms"]), starts).reshape(
            len(starts), -1, len(gram)
        )
        split_factors = _solve_normal_equations(
            terms,
            np.add.reduceat(partials["n_pairs"].to_numpy(), starts),
            gram,
            penalty,
        )
        factors = np.insert(
            factors,
            home["divided"][0].values.to_numpy() - np.arange(len(split_factors)),
            split_factors,
            axis=0,
        )
    return _build_factor_block(home, factors)
