"""Tests that single-tile training matches the reference formulas and uses little memory beyond its weight rows."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.kernels import warp
from shelfrank.kernels.columns import to_lists
from tests.support import stop_at_call, measure_peak_memory


@pytest.mark.parametrize("width", [20, 21])
def test_features_are_summed_in_order_without_materializing_a_row_per_link(width):
    rng = np.random.default_rng(0)
    feature_counts = np.r_[0, 900, rng.integers(80, size=2000)]
    entity_idx = np.repeat(np.arange(len(feature_counts)), feature_counts)
    feature_idx = np.concatenate(
        [np.sort(rng.choice(1000, count, replace=False)) for count in feature_counts]
    )
    scales = rng.integers(1, 5, len(feature_idx)).astype("f4")
    values = rng.normal(size=(1000, width)).astype("f4")
    links = SimpleNamespace(links=entity_idx << 32 | feature_idx, scales=scales)
    weight_rows = pa.table(
        {"values": to_lists(values), "squares": to_lists(np.ones((1000, 2)))}
    )
    weights = warp._TileWeights(links, links, len(feature_counts), weight_rows)
    entities = rng.integers(len(feature_counts), size=3000)
    entities[:2] = 0, 1

    terms = values[feature_idx] * scales[:, None]
    expected = np.zeros((len(feature_counts), width), "f4")
    np.add.at(expected, entity_idx, terms)
    actual, peak_bytes = measure_peak_memory(weights.vectors, entities)
    assert np.array_equal(actual, expected[entities]) and peak_bytes < terms.nbytes / 4


def test_pair_code_set_membership_is_exact():
    codes = np.random.default_rng(0).integers(2**50, size=(2000, 10))
    assert np.array_equal(
        warp._PairCodeSet(codes[::3].ravel()).hold(codes), np.isin(codes, codes[::3])
    )


def make_id_only_tile(n_items: int) -> tuple[pa.Table, pa.Table]:
    """Build the packs and weight rows for a tile whose 100 users each interacted with ten of ``n_items`` items."""
    users = [f"u{i % 100}" for i in range(1000)]
    items = [f"i{i}" for i in range(n_items)]
    packs = []
    for pack_users, pack_items in ((users, items[:1000]), ([None] * n_items, items)):
        entity_ids = sorted({*pack_users, *pack_items} - {None})
        pairs = pa.table(
            {
                "tile": [0] * len(pack_items),
                "user": pa.array(pack_users, pa.string()),
                "item": pack_items,
            }
        )
        packs.append(
            warp.pack(
                pairs,
                pa.table(
                    {
                        "entity": entity_ids,
                        "key": entity_ids,
                        "weight": np.ones(len(entity_ids), "f4"),
                    }
                ),
            )
        )
    keys = users[:100] + items
    values = to_lists(
        np.random.default_rng(0).normal(size=(len(keys), 101)).astype("f4") / 10
    )
    squares = to_lists(np.ones((len(keys), 2)))
    weight_rows = pa.table(
        {
            "kind": ["weight"] * len(keys),
            "key": keys,
            "values": values,
            "squares": squares,
        }
    )
    return pa.concat_tables(packs).append_column(
        "rivals", [[False, True]]
    ), pa.Table.from_batches(weight_rows.to_batches(999))


def test_tile_peak_memory_is_a_small_multiple_of_weight_size():
    packs, weight_rows = make_id_only_tile(60_000)
    updates, peak_bytes = measure_peak_memory(
        warp.train_tile,
        packs,
        weight_rows,
        warp.LocalPassConfig(range(2), 0.05, 0.0, 0, 60_000),
    )
    assert {f"u{i}" for i in range(100)} < set(updates["key"].to_pylist())
    assert peak_bytes < 3.5 * weight_rows["values"].nbytes


def test_tile_copies_weight_rows_once_and_ignores_order_and_duplicates():
    (packs, weight_rows), config = make_id_only_tile(120_000), warp.LocalPassConfig(
        range(2), 0.05, 0.0, 0, 120_000
    )
    updates, peak_bytes = measure_peak_memory(
        warp.train_tile, packs, weight_rows, config
    )
    assert peak_bytes < 2 * weight_rows["values"].nbytes
    shuffled_rows = weight_rows.take(
        np.random.default_rng(0).permutation(weight_rows.num_rows + 2000)
        % weight_rows.num_rows
    )
    assert (
        warp.train_tile(packs, shuffled_rows, config)
        .sort_by("key")
        .equals(updates.sort_by("key"))
    )


@pytest.mark.parametrize("largest_scale", [1, 4])
def test_entities_with_few_features_are_summed_and_updated_without_np_unique(
    monkeypatch, largest_scale
):
    rng = np.random.default_rng(0)
    entity_idx, feature_idx = np.nonzero(rng.random((500, 8)) < 0.3)
    scales = rng.integers(1, largest_scale + 1, len(feature_idx)).astype("f4")
    values = rng.normal(size=(8, 5)).astype("f4")
    links = SimpleNamespace(links=entity_idx << 32 | feature_idx, scales=scales)
    weight_rows = pa.table(
        {"values": to_lists(values), "squares": to_lists(np.ones((8, 2)))}
    )
    weights = warp._TileWeights(links, links, 501, weight_rows)
    entities = np.r_[500, rng.integers(500, size=900)]
    expected_sums = np.zeros((501, 5), "f4")
    design_matrix = np.zeros((501, 8))
    np.add.at(expected_sums, entity_idx, values[feature_idx] * scales[:, None])
    design_matrix[entity_idx, feature_idx] = scales
    steps = (
        0.1
        * design_matrix[entities].sum(axis=0)
        / np.sqrt(1 + (design_matrix[entities] ** 2).sum(axis=0))
    )

    stop_at_call(monkeypatch, np, "unique")
    assert np.array_equal(weights.vectors(entities), expected_sums[entities])
    weights.descend(
        entities,
        np.ones((len(entities), 5), "f4"),
        warp.LocalPassConfig(range(1), 0.1, 0.0, 0, 500),
    )
    assert weights.values == pytest.approx(values - steps[:, None], abs=1e-4)


@pytest.mark.parametrize("width, moves_bias", [(100, True), (101, True), (101, False)])
def test_features_are_updated_in_order_without_materializing_a_row_per_link(
    width, moves_bias
):
    rng = np.random.default_rng(0)
    entity_idx, feature_idx = np.nonzero(rng.random((900, 300)) < 0.1)
    scales = rng.integers(1, 5, len(feature_idx)).astype("f4")
    values = rng.normal(size=(300, width)).astype("f4")
    links = SimpleNamespace(links=entity_idx << 32 | feature_idx, scales=scales)
    weight_rows = pa.table(
        {"values": to_lists(values), "squares": to_lists(np.ones((300, 2)))}
    )
    weights = warp._TileWeights(links, links, 900, weight_rows)
    gradients = rng.choice([-3, 3], (900, width)).astype("f4")
    gradients[:, -1] *= moves_bias

    rates = (-0.1 / np.sqrt(1 + np.bincount(feature_idx, 9 * scales**2))).astype("f4")
    steps = gradients[entity_idx] * scales[:, None] * rates[feature_idx, None]
    expected = values.copy()
    np.add.at(expected, feature_idx, steps)
    _, peak_bytes = measure_peak_memory(
        weights.descend,
        np.arange(900),
        gradients,
        warp.LocalPassConfig(range(1), 0.1, 0.0, 0, 900),
    )
    assert np.array_equal(weights.values, expected)
    assert peak_bytes < steps.nbytes / 2


@pytest.fixture
def rows_read(monkeypatch) -> Counter:
    """Count the weight rows read during the test, split into unscaled (``plain``) and ``scaled`` reads."""
    counts = Counter()
    original_terms = warp._TileWeights._terms

    def counting_terms(weights, feature_idx, scales):
        counts["plain" if scales is None else "scaled"] += feature_idx.size
        return original_terms(weights, feature_idx, scales)

    monkeypatch.setattr(warp._TileWeights, "_terms", counting_terms)
    return counts


def _check_sums_before_and_after_step(design_matrix: np.ndarray) -> None:
    """Check the entity vectors of an entity-by-feature weight matrix before and after a gradient step."""
    rng, (entity_idx, feature_idx), all_entities = (
        np.random.default_rng(0),
        design_matrix.nonzero(),
        np.arange(len(design_matrix)),
    )
    links = SimpleNamespace(
        links=entity_idx << 32 | feature_idx,
        scales=design_matrix[entity_idx, feature_idx].astype("f4"),
    )
    values = rng.normal(size=(design_matrix.shape[1], 5)).astype("f4")
    weight_rows = pa.table(
        {"values": to_lists(values), "squares": to_lists(np.ones((len(values), 2)))}
    )
    weights = warp._TileWeights(links, links, len(design_matrix), weight_rows)
    config = warp.LocalPassConfig(range(1), 0.1, 0.0, 0, 500)
    for _ in range(2):
        expected = np.zeros((len(design_matrix), 5), "f4")
        np.add.at(
            expected, entity_idx, weights.values[feature_idx] * links.scales[:, None]
        )
        assert np.array_equal(weights.vectors(all_entities), expected)
        weights.descend(
            all_entities, rng.normal(size=expected.shape).astype("f4"), config
        )


def test_feature_is_scaled_once_per_distinct_weight(rows_read):
    _check_sums_before_and_after_step(
        np.random.default_rng(0).choice([0, 1, 2, -0.3], (1000, 40))
    )
    assert rows_read["scaled"] == 2 * 2 * 40


def test_sums_are_correct_when_all_weights_are_distinct():
    _check_sums_before_and_after_step(
        np.random.default_rng(0).normal(size=(1000, 40)).clip(0)
    )


def test_skewed_feature_count_adds_no_reads_for_other_entities(rows_read):
    design_matrix = np.zeros((1000, 8))
    design_matrix[:, :2] = design_matrix[500] = 1
    _check_sums_before_and_after_step(design_matrix)
    assert rows_read == {"plain": 2 * np.count_nonzero(design_matrix)}
