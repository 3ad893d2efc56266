"""Test that ALS solves its normal equations exactly, regardless of how a heavy user's pairs are partitioned."""

import random

import numpy as np

from shelfrank.sources.scratch import ScratchTable
from shelfrank.training.least_squares import fit_least_squares
from tests.support import frame, rows, count_shuffled_rows


def test_item_factors_match_dense_solution_regardless_of_partitioning_and_batch_size(
    spark, uncoalesced
):
    rng = random.Random(0)
    weights = np.array(
        [
            [rng.choice([0, 0, 0, 1, 3]) or user == 0 for _ in range(30)]
            for user in range(12)
        ],
        int,
    )
    pairs = [
        (2**40 + user, f"{item:02d}", weights[user, item])
        for user, item in zip(*weights.nonzero())
    ]
    train = frame(spark, pairs, "user_id bigint, item_id string, weight bigint")
    baseline = rows(fit_least_squares(train, n_components=3, iterations=2).rows)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        partitioned_model = fit_least_squares(
            train.repartition(3), n_components=3, iterations=2, pairs_per_part=3
        )
        assert rows(partitioned_model.rows) == baseline
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    items, users = (
        np.array([row[2] for row in baseline if row[0] == side])
        for side in ("item", "user")
    )
    for factors, column in zip(items, weights.T, strict=True):
        matrix = (users.T * (1 + column)) @ users + 0.05 * np.count_nonzero(
            column
        ) * np.eye(3)
        assert np.allclose(
            factors,
            np.linalg.solve(matrix, users.T @ ((1 + column) * (column > 0))),
            atol=1e-4,
        )


def test_model_is_identical_on_many_tiles_with_split_and_unsplit_ids(spark):
    pairs = [
        (f"ü{user}", str(item), 1 + user % 3)
        for user in range(1, 40)
        for item in range(0, 60, user)
    ]
    train = frame(spark, pairs, "user_id string, item_id string, weight bigint")
    baseline = rows(fit_least_squares(train, n_components=3, iterations=1).rows)
    assert len(baseline) == 39 + 60
    assert (
        rows(
            fit_least_squares(
                train, 3, iterations=1, pairs_per_part=5, pairs_per_tile=40
            ).rows
        )
        == baseline
    )


def test_iteration_shuffles_far_fewer_rows_than_training_pairs(spark, monkeypatch):
    train = spark.range(20_000).selectExpr(
        "id % 200 AS user_id", "id div 200 AS item_id", "1 + id % 7 AS weight"
    )
    shuffled_row_counts = []
    original_replace = ScratchTable.replace

    def replace_spy(table, df):
        df.collect()
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_replace(table, df)

    monkeypatch.setattr(ScratchTable, "replace", replace_spy)
    assert fit_least_squares(train, iterations=1).rows.count() == 300
    assert 0 < max(shuffled_row_counts) < 1000
