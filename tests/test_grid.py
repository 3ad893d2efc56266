"""Test that the scoring grid bounds block sizes and avoids task waves that leave most cores idle."""

from types import SimpleNamespace

import pytest

from shelfrank.operators.scoring import VECTORS_PER_BLOCK, plan_scoring_grid
from shelfrank.operators.tiles import TileGrid


@pytest.mark.parametrize(
    "cores, query_blocks, columns, rows",
    [(12, 5, 3, 8), (12, 13, 1, 24), (8, 1, 3, 2), (8, 1, 1, 8), (4, 3, 9, 3)],
)
def test_grid_fills_last_task_wave_without_adding_a_wave(
    cores, query_blocks, columns, rows
):
    spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=cores))
    assert plan_scoring_grid(
        spark, query_blocks * VECTORS_PER_BLOCK, columns * VECTORS_PER_BLOCK
    ) == TileGrid(rows, columns)
