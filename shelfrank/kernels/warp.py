"""Gradient updates for a single tile of training pairs.

Uses the WARP loss (Weston, Bengio and Usunier, 2011) and Adagrad learning rates (Duchi, Hazan and Singer,
2011) with one accumulator per vector and one per bias. A weight row is an embedding vector followed by its bias.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.columns import (
    to_single_list,
    flatten_values,
    find_indices,
    filter_rows,
    sorted_distinct,
    expand_ranges,
    to_lists,
    to_matrix,
)

# WARP loss parameters: the margin by which a positive should outscore a negative, the maximum number of draws
# to find a margin violation, and the cap on the loss weight of a single update.
MARGIN = 1.0
MAX_DRAWS = 10
MAX_LOSS_WEIGHT = 10.0

# Reported updates are rounded to a multiple of this, so sums are exact regardless of Spark's aggregation order.
QUANTIZATION_STEP = 2.0**-20

_PAIRS_PER_BATCH = 2048
_MIN_BATCHES = 4
_NEGATIVES_PER_BATCH = 191
_ROWS_PER_SLICE = 4096

# Indices of the negatives drawn by each pair in a batch, and their flat indices in the batch's score matrix.
_DRAW_INDICES = np.resize(
    np.arange(_NEGATIVES_PER_BATCH), (_PAIRS_PER_BATCH, MAX_DRAWS)
)
_FLAT_DRAW_INDICES = (
    _DRAW_INDICES + np.arange(_PAIRS_PER_BATCH)[:, None] * _NEGATIVES_PER_BATCH
)

# Below this row count, the overhead of one array operation per column or per link outweighs the speedup.
_SMALL_ROW_COUNT = 48

# Up to this many links per entity, recomputing the sums of duplicate entities is faster than deduplicating them.
_SMALL_LINK_COUNT = 8

# Up to this fraction of entities, a masked update is faster than adding zeros to all the others.
_RARE_FRACTION = 1 / 8

# Approximate number of rows summed per chunk, small enough to fit in the CPU cache.
_LINKS_PER_STEP = 4096

# Links share few distinct (row * weight) products. Up to this many are precomputed and reused across links.
_MAX_PRODUCTS = 8192

# How strongly a row's accumulated squared gradients indicate convergence to the tile's optimum.
_CURVATURE = 3.0


@dataclass(frozen=True)
class LocalPassConfig:
    """Settings for a tile's local training: a full pass between merges, or a resumable part if ``pauses`` is set."""

    epochs: range
    learning_rate: float
    alpha: float
    seed: int
    n_items: int
    train_items: bool = True
    pauses: bool = False


def pack(pairs: pa.Table, links: pa.Table) -> pa.Table:
    """Encode the IDs in a tile's tables as local indices and pack both tables into a single row.

    Args:
        pairs: ``(tile, user, item)``, where users and items are entity IDs. A null user is encoded as -1.
        links: ``(entity, key, weight)``, mapping these entities to their weight rows.
    """
    entities = sorted_distinct(
        pa.chunked_array(pairs["user"].chunks + pairs["item"].chunks).drop_null()
    )
    keys = sorted_distinct(links["key"])
    arrays = {
        "entities": entities,
        "users": find_indices(pairs["user"], entities),
        "items": find_indices(pairs["item"], entities),
        "link_owners": find_indices(links["entity"], entities),
        "link_keys": find_indices(links["key"], keys),
        "link_weights": links["weight"].to_numpy(),
        "keys": keys,
    }
    return pa.table(
        {
            "tile": pairs["tile"][:1],
            **{name: to_single_list(a) for name, a in arrays.items()},
        }
    )


def pack_lots(pairs: pa.Table, links: pa.Table) -> pa.Table:
    """Flatten ``(tile, lot)`` tables, where ``lot`` is a list of records, and apply :func:`pack`."""
    flat_pairs, flat_links = (
        pa.Table.from_struct_array(pc.list_flatten(table["lot"]))
        for table in (pairs, links)
    )
    return pack(
        flat_pairs.append_column("tile", pa.repeat(pairs["tile"][0], len(flat_pairs))),
        flat_links,
    )


class _UnpackedRow:
    """The contents of a packed row, reindexed against the entities and keys of the whole tile."""

    def __init__(self, packed: pa.Table, entities: pa.Array, keys: pa.Array) -> None:
        entity_indices = find_indices(
            pc.list_flatten(packed["entities"]), entities
        ).astype(np.int64)
        users = flatten_values(packed["users"])
        items = entity_indices[flatten_values(packed["items"])]
        self.pairs = np.sort(_encode_pairs(entity_indices[users], items)[users >= 0])
        self.lone_items = np.sort(items[users < 0])
        slots = find_indices(pc.list_flatten(packed["keys"]), keys)[
            flatten_values(packed["link_keys"])
        ]
        self.links = _encode_pairs(
            entity_indices[flatten_values(packed["link_owners"])], slots
        )
        self.scales = flatten_values(packed["link_weights"])


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each pair of local indices as a single int64 that preserves the pairs' sort order."""
    return first.astype(np.int64, copy=False) << 32 | second


class _PairCodeSet:
    """A set of encoded pairs, with a hash prefilter that skips the binary search for most non-members."""

    def __init__(self, codes: np.ndarray) -> None:
        self._ascending = np.sort(codes)
        self._bits = len(codes).bit_length() + 3
        self._taken = np.zeros(1 << self._bits, bool)
        self._taken[self._hashes(codes)] = True

    def _hashes(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self._bits).view(
            np.int64
        )

    def hold(self, codes: np.ndarray) -> np.ndarray:
        """Return a boolean mask indicating which codes are in the set."""
        found = self._taken.take(self._hashes(codes))
        candidates = codes[found]
        found[found.nonzero()] = (
            self._ascending.take(self._ascending.searchsorted(candidates), mode="clip")
            == candidates
        )
        return found


def _scatter_add(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Compute ``target[rows] += values`` in single precision, accumulating over duplicate row indices."""
    if len(rows) < _SMALL_ROW_COUNT:
        np.add.at(target, rows, values)
        return
    # Viewing adjacent columns as complex numbers adds two values for the cost of one.
    even_width = target.shape[1] & ~1
    for sums, terms in zip(
        target[:, :even_width].view(np.complex64).T,
        values[:, :even_width].view(np.complex64).T,
    ):
        np.add.at(sums, rows, terms)
    if even_width < target.shape[1]:
        np.add.at(target[:, -1], rows, values[:, -1])


def _scatter_add_gradients(
    target: np.ndarray,
    rows: np.ndarray,
    gradients: np.ndarray,
    gradient_indices: np.ndarray,
    factors: list[np.ndarray],
) -> None:
    """Add ``gradients[gradient_indices]``, multiplied by each factor in turn, to ``target[rows]``.

    Only two columns of the product are held in memory at a time.
    """
    even_width = target.shape[1] & ~1
    paired_factors = [np.column_stack([factor, factor]).ravel() for factor in factors]
    terms = np.empty(len(rows), np.complex64)
    float_view = terms.view(np.float32)
    for sums, column in zip(
        target[:, :even_width].view(np.complex64).T,
        gradients[:, :even_width].view(np.complex64).T.copy(),
    ):
        column.take(gradient_indices, out=terms, mode="clip")
        for factor in paired_factors:
            float_view *= factor
        np.add.at(sums, rows, terms)
    if even_width < target.shape[1]:
        np.add.at(
            target[:, -1],
            rows,
            reduce(np.multiply, factors, gradients[:, -1].take(gradient_indices)),
        )


# Returns each link's weight row multiplied by its scale, or zeros where the link doesn't exist.
_TermReader = Callable[[np.ndarray, np.ndarray | bool], np.ndarray]


def _sum_short_segments(
    starts: np.ndarray, sizes: np.ndarray, read_terms: _TermReader
) -> np.ndarray:
    """Sum each entity's links one offset at a time, using a masked update when few entities have links left."""
    sums = read_terms(starts, sizes > 0)
    for offset in range(1, sizes.max()):
        if np.count_nonzero(has_link := sizes > offset) > _RARE_FRACTION * len(sizes):
            sums += read_terms(starts + offset, has_link)
        else:
            sums[has_link] += read_terms(starts[has_link] + offset, True)
    return sums


class _TileWeights:
    """A tile's local copy of its weight rows, and the links that aggregate them into user and item embeddings."""

    def __init__(
        self,
        positives: _UnpackedRow,
        negatives: _UnpackedRow,
        n_entities: int,
        rows: pa.Table,
        homes: np.ndarray | None = None,
    ) -> None:
        """Index the links. ``homes`` maps each key index to its position in ``rows`` and defaults to the identity."""
        is_new = ~np.isin(negatives.links >> 32, positives.links >> 32)
        links = np.r_[positives.links, negatives.links[is_new]]
        scales = np.r_[positives.scales, negatives.scales[is_new]]
        order = np.lexsort([scales, links])
        self.bounds = (links[order] >> 32).searchsorted(np.arange(n_entities + 1))
        self.slots = links[order] & 0xFFFFFFFF
        self.scales = scales[order]
        if homes is not None:
            self.slots = homes.take(self.slots)
        self._term_slots, self._product_links = self._shared_products(rows.num_rows)
        chunks = [to_matrix(chunk) for chunk in rows["values"].chunks if len(chunk)]
        # Precomputed products are stored after the weight rows. A final row of zeros pads missing links.
        padding = np.zeros((len(self._product_links) + 1, chunks[0].shape[1]), "f4")
        self._padded = np.concatenate([*chunks, padding], dtype="f4")
        self.values = self._padded[: rows.num_rows]
        self.squares = to_matrix(rows["squares"]).T.astype(np.float64, order="C")
        self._visits = np.zeros(n_entities, np.int64)
        self._is_scaled = (
            np.diff(np.flatnonzero(self.scales != 1).searchsorted(self.bounds)) > 0
        )
        self.one_to_one = not self._is_scaled.any() and bool(
            np.all(np.diff(self.bounds) == 1)
        )
        self.elsewhere: np.ndarray | None = None
        self._places = np.empty(n_entities, np.int32)

    def _shared_products(self, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot of each link's (row * scale) product, and one representative link per distinct product.

        Products are not shared if there are more than ``_MAX_PRODUCTS`` of them.
        """
        scaled_links = np.flatnonzero(self.scales != 1)
        codes = _encode_pairs(
            self.slots[scaled_links],
            np.unique(self.scales[scaled_links], return_inverse=True)[1],
        )
        _, first_indices, product_indices = np.unique(
            codes, return_index=True, return_inverse=True
        )
        if not 0 < len(first_indices) <= _MAX_PRODUCTS:
            return self.slots, np.empty(0, np.int64)
        term_slots = self.slots.astype(np.int32)
        term_slots[scaled_links] = n_rows + product_indices
        return term_slots, scaled_links[first_indices]

    def complete(self, entities: np.ndarray, full_vectors: np.ndarray) -> None:
        """Set the full vectors of entities that also have features in other tiles. The remote part stays fixed."""
        remote_sums = np.zeros((len(self.bounds) - 1, self.values.shape[1]), np.float32)
        remote_sums[entities] = full_vectors - self.vectors(entities)
        self.elsewhere, self.one_to_one = remote_sums, False

    def _spans(self, entities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and the number of links for each entity."""
        starts = self.bounds.take(entities)
        return starts, self.bounds[1:].take(entities) - starts

    def _distinct(self, entities: np.ndarray) -> np.ndarray:
        """Return the distinct entities in ascending order."""
        ordered = np.sort(entities.astype(np.int32))
        return np.concatenate(
            [ordered[:1], ordered[1:].compress(ordered[1:] != ordered[:-1])],
            dtype=np.int64,
        )

    def _places_among(self, distinct: np.ndarray, entities: np.ndarray) -> np.ndarray:
        self._places[distinct] = np.arange(len(distinct), dtype=np.int32)
        return self._places.take(entities).astype(np.int64)

    def _terms(self, slots: np.ndarray, scales: np.ndarray | None) -> np.ndarray:
        rows = self._padded.take(slots, axis=0)
        return (
            rows if scales is None else np.multiply(rows, scales[..., None], out=rows)
        )

    def vectors(self, entities: np.ndarray) -> np.ndarray:
        """Return the current vector and bias of each entity."""
        if self.one_to_one:
            return self.values.take(self.slots.take(entities), axis=0)
        starts, sizes = self._spans(entities)
        read_terms = self._term_reader(entities, sizes.sum())
        is_short = 0 < sizes.max(initial=0) <= _SMALL_LINK_COUNT
        sums = (
            _sum_short_segments(starts, sizes, read_terms)
            if is_short
            else self._long_sums(entities, read_terms)
        )
        if self.elsewhere is not None:
            sums += self.elsewhere.take(entities, axis=0)
        return sums

    def _term_reader(self, entities: np.ndarray, n_links: int) -> _TermReader:
        """Return a reader for the terms of these entities, valid until the next weight update.

        If the links outnumber the distinct products, the products are precomputed and reused.
        """
        slots, scales = self.slots, (
            self.scales if self._is_scaled.take(entities).any() else None
        )
        if (
            scales is not None
            and 0 < len(product_links := self._product_links) < n_links
        ):
            self._padded[len(self.values) : -1] = self._terms(
                slots.take(product_links), scales.take(product_links)
            )
            slots, scales = self._term_slots, None

        def read_terms(links: np.ndarray, has_link: np.ndarray | bool) -> np.ndarray:
            row_indices = np.where(
                has_link, slots.take(links, mode="clip"), len(self._padded) - 1
            )
            return self._terms(
                row_indices, None if scales is None else scales.take(links, mode="clip")
            )

        return read_terms

    def _long_sums(self, entities: np.ndarray, read_terms: _TermReader) -> np.ndarray:
        """Sum the links of each distinct entity once, batching entities with similar link counts."""
        distinct = self._distinct(entities)
        distinct = (
            np.sort(_encode_pairs(self._spans(distinct)[1], distinct)) & 0xFFFFFFFF
        )
        starts, sizes = self._spans(distinct)
        sums = np.zeros((len(distinct), self.values.shape[1]), np.float32)
        stop = len(distinct)
        while stop and (max_size := int(sizes[stop - 1])):
            chunk = slice(
                max(
                    sizes.searchsorted(max_size * 3 // 4, "right"),
                    stop - _LINKS_PER_STEP // max_size - 1,
                ),
                stop,
            )
            offsets = np.arange(max_size)[:, None]
            np.add.reduce(
                read_terms(starts[chunk] + offsets, offsets < sizes[chunk]),
                out=sums[chunk],
            )
            stop = chunk.start
        return sums.take(self._places_among(distinct, entities), axis=0)

    def descend(
        self, entities: np.ndarray, gradients: np.ndarray, plan: LocalPassConfig
    ) -> None:
        """Apply an Adagrad update to the weight rows of ``entities``. May overwrite ``gradients``."""
        np.add.at(self._visits, entities, 1)
        vector_grads = gradients[:, :-1]
        squared_grads = (
            np.einsum("ij,ij->i", vector_grads, vector_grads) / vector_grads.shape[1],
            gradients[:, -1] ** 2,
        )
        if not self.one_to_one:
            self._descend_along_links(entities, gradients, squared_grads, plan)
            return
        slots = self.slots.take(entities)
        for accumulator, squared_grad in zip(self.squares, squared_grads):
            np.add.at(accumulator, slots, squared_grad.astype(np.float64))
        bias_updates = gradients[:, -1] * _compute_learning_rates(
            self.squares[1], slots, plan
        )
        gradients *= _compute_learning_rates(self.squares[0], slots, plan)[:, None]
        gradients[:, -1] = bias_updates
        _scatter_add(self.values, slots, gradients)

    def _descend_along_links(
        self,
        entities: np.ndarray,
        gradients: np.ndarray,
        squared_grads: tuple[np.ndarray, np.ndarray],
        plan: LocalPassConfig,
    ) -> None:
        """Sum gradients per entity and propagate them to its rows: vector first, then bias, skipping all-zero parts."""
        distinct = self._distinct(entities)
        inverse = self._places_among(distinct, entities)
        grad_sums = np.zeros((len(distinct), gradients.shape[1]), np.float32)
        _scatter_add(grad_sums, inverse, gradients)
        entity_indices, links = expand_ranges(*self._spans(distinct))
        slots = self.slots.take(links)
        scales = self.scales.take(links) if self._is_scaled[distinct].any() else None
        for columns, accumulator, squared_grad in zip(
            (slice(-1), slice(-1, None)), self.squares, squared_grads
        ):
            if squared_grad.any() or grad_sums[:, columns].any():
                increments = np.bincount(inverse, squared_grad).take(entity_indices)
                np.add.at(
                    accumulator,
                    slots,
                    increments if scales is None else increments * scales**2,
                )
                rates = _compute_learning_rates(accumulator, slots, plan)
                factors = [rates] if scales is None else [scales, rates]
                _scatter_add_gradients(
                    self.values[:, columns],
                    slots,
                    grad_sums[:, columns],
                    entity_indices,
                    factors,
                )

    def shrink(self, plan: LocalPassConfig) -> np.ndarray:
        """Apply the L2 penalty accumulated since the last call and return its strength per row.

        Unlike a gradient step on the penalty, division can't overshoot zero, however often a row was updated.
        """
        update_counts = np.bincount(
            self.slots, np.repeat(self._visits, np.diff(self.bounds)), len(self.values)
        )
        strength = (
            plan.alpha * plan.learning_rate * update_counts / np.sqrt(self.squares)
        )
        self.values[:, :-1] /= 1 + strength[0, :, None]
        self.values[:, -1] /= 1 + strength[1]
        self._visits[:] = 0
        return strength


def _compute_learning_rates(
    accumulator: np.ndarray, slots: np.ndarray, plan: LocalPassConfig
) -> np.ndarray:
    """Return the negated Adagrad learning rate for each slot, computed per row or per slot, whichever is cheaper."""
    if len(slots) > len(accumulator):
        return (-plan.learning_rate / np.sqrt(accumulator)).astype("f4").take(slots)
    return (-plan.learning_rate / np.sqrt(accumulator.take(slots))).astype("f4")


def _broadcast_to_weight_rows(values: np.ndarray, width: int) -> np.ndarray:
    """Broadcast one value per vector and one per bias to full-width weight rows."""
    return np.repeat(values.T, [width - 1, 1], axis=1)


def _train_batch(
    weights: _TileWeights,
    batch: np.ndarray,
    negatives: np.ndarray,
    known_pairs: _PairCodeSet,
    plan: LocalPassConfig,
) -> None:
    """Apply one update for each pair in ``batch`` that has a sampled negative violating the margin.

    ``batch`` holds encoded pairs, and ``known_pairs`` holds all interactions of its users. The batch shares one
    uniform sample of ``negatives``, from which each pair draws its own slice.
    """
    users, items = batch >> 32, batch & 0xFFFFFFFF
    user_vecs = weights.vectors(users)
    pos_vecs = weights.vectors(items)
    neg_vecs = weights.vectors(negatives)
    # The user bias cancels out when comparing two items. Setting it to 1 makes the dot product include the item bias.
    user_vecs[:, -1] = 1
    thresholds = np.einsum("ij,ij->i", user_vecs, pos_vecs) - MARGIN
    violations = (user_vecs @ neg_vecs.T).take(
        _FLAT_DRAW_INDICES[: len(batch)]
    ) > thresholds[:, None]

    # Items the user has interacted with are not valid negatives. Usually only the first violation needs checking.
    first_draw = violations.argmax(axis=1)
    offsets = np.arange(0, violations.size, MAX_DRAWS)
    active = np.flatnonzero(violations.take(offsets + first_draw))
    recheck = active[
        known_pairs.hold(
            _encode_pairs(
                users[active],
                negatives[_DRAW_INDICES.take((offsets + first_draw)[active])],
            )
        )
    ]
    if len(recheck):
        violations[recheck] &= ~known_pairs.hold(
            _encode_pairs(users[recheck, None], negatives[_DRAW_INDICES[recheck]])
        )
        first_draw[recheck] = violations[recheck].argmax(axis=1)
        active = np.flatnonzero(violations.take(offsets + first_draw))

    # An earlier violation implies a worse estimated rank for the positive item, so the update is larger.
    loss_weights = np.minimum(
        np.log1p((plan.n_items - 1) // np.arange(1, MAX_DRAWS + 1)), MAX_LOSS_WEIGHT
    )
    loss_weight = loss_weights.astype(np.float32)[first_draw[active], None]
    neg_indices = _DRAW_INDICES.take((offsets + first_draw)[active])
    user_grads = loss_weight * (
        neg_vecs.take(neg_indices, axis=0) - pos_vecs.take(active, axis=0)
    )
    user_grads[:, -1] = 0
    weights.descend(users[active], user_grads, plan)
    if plan.train_items:
        item_grads = loss_weight * user_vecs.take(active, axis=0)
        weights.descend(
            np.concatenate([items[active], negatives[neg_indices]]),
            np.concatenate([-item_grads, item_grads]),
            plan,
        )


def _prepare_tile(
    packs: pa.Table, rows: pa.Table, totals: pa.Table
) -> tuple[_TileWeights, np.ndarray, np.ndarray, _PairCodeSet]:
    """Return a tile's weights, encoded training pairs, candidate negatives, and pairs to exclude from sampling."""
    entities = sorted_distinct(pc.list_flatten(packs["entities"]))
    key_order = pc.sort_indices(rows["key"])
    keys = rows["key"].take(key_order).combine_chunks()
    positives, negatives = (
        _UnpackedRow(packs.slice(row, 1), entities, keys) for row in (0, 1)
    )
    # Links are sorted by key, which makes the summation order deterministic. Rows keep their input order;
    # if both packs requested the same row, only the first copy is used.
    weights = _TileWeights(
        positives, negatives, len(entities), rows, key_order.to_numpy().astype(np.int64)
    )
    if totals.num_rows:
        weights.complete(
            find_indices(totals["key"], entities), to_matrix(totals["values"])
        )
    return (
        weights,
        positives.pairs,
        negatives.lone_items,
        _PairCodeSet(np.r_[positives.pairs, negatives.pairs]),
    )


def train_tile(packs: pa.Table, rows: pa.Table, plan: LocalPassConfig) -> pa.Table:
    """Train on a tile and return the update for each weight row that changed.

    Args:
        packs: Two rows produced by :func:`pack`. One holds the training pairs. The other, flagged as ``rivals``, holds
            the candidate negatives and additional pairs to exclude from negative sampling.
        rows: ``(kind, key, values, squares, paused)``. Kind ``weight`` is a row referenced by the packs, as of the
            start of the pass. ``total`` is the full vector of a user with only some of their features in this tile.
            ``paused`` is the local state this tile returned when it paused mid-pass.
        plan: The epochs to run. Epoch numbers seed the sampling, so task retries are deterministic.

    Returns:
        ``(tile, key, report, paused)``. ``report`` holds the row's delta times ``1 + convergence``, then
        ``convergence``, then the increase in ``squares``; the last two each have one value for the vector and one for
        the bias. ``convergence`` is near 0 for a row with a few small updates, and large for a row that had enough
        updates to reach this tile's optimum.
    """
    if packs.num_rows < 2:
        return pa.table({})
    rows, totals, paused = (
        filter_rows(rows, pc.equal(rows["kind"], kind))
        for kind in ("weight", "total", "paused")
    )
    tile = packs["tile"][0]
    keys = rows["key"].combine_chunks()
    weights, pairs, negatives, known_pairs = _prepare_tile(
        packs.sort_by("rivals"), rows, totals
    )
    pa.default_memory_pool().release_unused()
    initial_squares = weights.squares.copy()
    penalties = np.zeros_like(initial_squares)
    if paused.num_rows:
        slots = find_indices(paused["key"], keys)
        state = to_matrix(paused["paused"])
        weights.values[slots] = state[:, :-4]
        weights.squares[:, slots], penalties[:, slots] = (
            state[:, -4:-2].T,
            state[:, -2:].T,
        )

    n_batches = max(-(-len(pairs) // _PAIRS_PER_BATCH), _MIN_BATCHES)
    for epoch in plan.epochs:
        rng = np.random.default_rng([plan.seed % 2**64, epoch, tile.as_py()])
        for batch in np.array_split(rng.permutation(pairs), n_batches):
            _train_batch(
                weights,
                np.sort(batch),
                rng.choice(negatives, _NEGATIVES_PER_BATCH),
                known_pairs,
                plan,
            )
        penalties += weights.shrink(plan)

    def build_report(chunk: slice) -> pa.Table:
        values = weights.values[chunk]
        squares = weights.squares[:, chunk]
        old_squares = initial_squares[:, chunk]
        convergence = penalties[:, chunk] + _CURVATURE * plan.learning_rate * (
            np.sqrt(squares) - np.sqrt(old_squares)
        )
        deltas = (
            values - to_matrix(rows["values"][chunk]).astype("f4")
        ) * _broadcast_to_weight_rows(1 + convergence, values.shape[1])
        updates = np.hstack([deltas, convergence.T, (squares - old_squares).T])
        changed = np.flatnonzero(updates.any(axis=1))
        state = (
            np.hstack([values, squares.T, penalties[:, chunk].T])
            if plan.pauses
            else updates[:, :0]
        )
        reports = to_lists(
            np.rint(updates[changed] / QUANTIZATION_STEP) * QUANTIZATION_STEP
        )
        columns = [
            pa.repeat(tile, len(changed)),
            keys[chunk].take(changed),
            reports,
            to_lists(state[changed]),
        ]
        return pa.table(columns, ["tile", "key", "report", "paused"])

    return pa.concat_tables(
        build_report(slice(i, i + _ROWS_PER_SLICE))
        for i in range(0, len(keys), _ROWS_PER_SLICE)
    )
