"""Test that distributed row numbering matches a local sort."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from shelfrank.operators.numbering import number_rows, rank_within_groups
from tests.support import frame, sort_rows, rows

pytestmark = pytest.mark.usefixtures("uncoalesced")


def test_row_numbers_follow_code_point_order_across_partitions(spark):
    ids = [str(number) for number in range(500)] + ["", " ", "Z", "a", "é", "�", "😀"]
    numbered = number_rows(
        frame(spark, [(key,) for key in ids], "id string").repartition(5),
        ["id"],
        "n",
        start=7,
    )
    assert numbered.n_rows == len(ids)
    assert rows(numbered.rows) == [
        (key, number) for number, key in enumerate(sorted(ids), 7)
    ]


def test_number_rows_handles_empty_input(spark):
    numbered = number_rows(frame(spark, [], "id string"), ["id"], "n")
    assert (numbered.n_rows, rows(numbered.rows)) == (0, [])


@pytest.mark.parametrize("max_window_rows", [1, 50, 10_000])
def test_ranks_are_independent_of_large_group_threshold(spark, max_window_rows):
    rng = random.Random(3)
    records = [
        (rng.choice(["hot"] * 4 + [None] * 3 + list("abcdef")), value)
        for value in range(600)
    ] + [("z", 0)]
    rng.shuffle(records)
    groups = [
        list(members)
        for _, members in groupby(sort_rows(records), lambda record: record[0])
    ]
    expected = [
        (*record, rank, len(group))
        for group in groups
        for rank, record in enumerate(group)
    ]
    df = frame(spark, records, "key string, value int")
    assert rows(rank_within_groups(df, ["key"], ["value"], max_window_rows)) == expected


def test_large_group_is_split_across_partitions(spark):
    ranked = rank_within_groups(
        spark.range(4000).withColumn("key", lit("hot")),
        ["key"],
        ["id"],
        max_window_rows=100,
    )
    assert (
        max(size for _, size in ranked.groupBy(spark_partition_id()).count().collect())
        < 4000
    )
