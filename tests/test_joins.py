"""Test that joins stay parallel when the join key is skewed and neither side can be broadcast."""

import pytest

from shelfrank.operators import joins
from shelfrank.operators.joins import broadcast_if_small, bloom_prefilter, skew_join
from shelfrank.plans import serving, serving_sql
from shelfrank.streaming import feedback, feedback_sql
from tests.support import assert_same_rows, get_physical_plan, rows, fetch_sql_rows

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    original_conf = {key: spark.conf.get(key) for key in LARGE_TABLE_CONF}
    for key, value in LARGE_TABLE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    facts = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "sha1(string(id)) AS value"
    )
    key_counts = facts.filter("key < 500").groupBy("key").count()
    baseline_df, skew_join_df = (
        joined.groupBy("key").agg(dict.fromkeys(joined.columns[1:], "max"))
        for joined in (
            facts.join(key_counts, "key", how),
            skew_join(facts, key_counts, "key", how),
        )
    )
    assert rows(skew_join_df) == rows(baseline_df)
    assert "skew=true" in get_physical_plan(
        skew_join_df
    ) and "skew=true" not in get_physical_plan(baseline_df)


def test_skew_join_matches_int_and_bigint_keys(spark):
    assert rows(
        skew_join(spark.range(2), spark.range(3).selectExpr("int(id) AS id"), "id")
    ) == [(0,), (1,)]


def test_broadcasts_only_tables_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    large_df = spark.range(10**9)
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_join(large_df, broadcast_if_small(spark.range(10)), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        skew_join(large_df, broadcast_if_small(spark.range(100)), "id")
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives_unless_saturated(
    spark, monkeypatch
):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 1000).selectExpr("int(id) AS id")
    filtered_df = bloom_prefilter(df, keys_df)
    assert rows(filtered_df) == rows(
        keys_df
    ) and "SortMergeJoin" not in get_physical_plan(filtered_df)
    monkeypatch.setattr(joins, "_FILTER_WORDS", 4)
    assert set(rows(keys_df)) < set(rows(bloom_prefilter(df, keys_df)))


@pytest.mark.parametrize(
    "job, definition",
    [
        pytest.param(
            feedback.stream_interactions, feedback_sql.STREAM_INTERACTIONS, id="clicks"
        ),
        pytest.param(
            feedback.stream_recent_orders,
            feedback_sql.STREAM_RECENT_ORDERS,
            id="orders",
        ),
        pytest.param(
            serving.recommend_all_users,
            serving_sql.RECOMMEND_ALL_USERS,
            id="recommendations",
        ),
    ],
)
def test_jobs_match_sql_definition_with_broadcast_disabled(
    spark, messy_dir, monkeypatch, job, definition
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert_same_rows(job(spark, messy_dir), fetch_sql_rows(messy_dir, definition))
